"""The corpus operators over a folder of tables, each with its production settings.

Every function takes the session and the folder, reads whole tables and returns
the whole result. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretrial_analytics.llm import (
    centroids,
    decontamination,
    importance,
    merkle,
    near_vectors,
    packing,
    personal_data,
    repeated_text,
    simhash,
    simple8b,
    token_counts,
    toxicity,
    url_filter,
)
from pretrial_analytics.llm.shared_storage import new_folder

#: Texts with these labels are kept from training, to measure the model on them.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
#: Sites whose pages are taken or left whatever their address says.
SITE_RULES = (
    url_filter.SiteRule(url_filter.BLOCK, "net"),
    url_filter.SiteRule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.SiteRule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.SiteRule(url_filter.ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled by their likeness to all those labelled as good, with their weights."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    # The ids of good documents grow with the corpus: both sides are dealt by id, and no texts are sorted.
    good = labels.where("quality = 1").select("doc_id").hint("shuffle_hash")
    return importance.importance_resample(docs, docs.join(good, "doc_id", "left_semi"))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written from all texts."""
    docs = table(spark, folder, "documents")
    path = new_folder(docs, "token-files")
    simple8b.write_token_files(docs, path, tokenizer_path())
    return simple8b.read_token_files(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth's labels."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by fixed pattern, and all spans as kind:start:end."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    fixed = F.filter("spans", lambda s: s["kind"] != personal_data.ACCOUNT)
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def deduplicated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages cost each document, and a digest of the bytes that remain."""
    cut = repeated_text.remove_repeated_text(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, also where words were replaced."""
    return decontamination.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows, a row per piece."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every sentence-like section of every document."""
    return token_counts.count_section_tokens(table(spark, folder, "documents"), tokenizer_path())


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance, the clusters' inertia and a digest of the centroid."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    total = int(found.inertia.sum())
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in found.centroids.tolist()]
    rows = [(k, int(own), total, digest) for k, (own, digest) in enumerate(zip(found.inertia, digests, strict=True))]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.judge_urls(table(spark, folder, "pages"), SITE_RULES)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree over all documents, and a trial of it: a third of the rows is checked with altered text.

    The text of these rows is put in lower case (A-Z alone), and each row's hash is followed
    to the root with its original siblings. Only rows that the change leaves alike lead there.
    """
    docs = table(spark, folder, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle.digest_of_values(*others, F.col("text")).alias("leaf"),
        F.when(F.expr("crc32(cast(doc_id as string)) % 3 = 0"), merkle.digest_of_values(*others, altered)).alias("altered_leaf"),
    )
    proofs = merkle.merkle_proofs(leaves)
    folded = merkle.folded_root(F.coalesce("altered_leaf", "leaf"), F.col("siblings"))
    checked = proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
