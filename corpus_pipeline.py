"""Cleaning and packing of a text corpus for training, as a chain of stages.

Each stage is a function of the session, the documents that the stage before kept,
and the folder of tables. It returns what it keeps, with the columns of the
documents; the last one returns the packed pieces. ``run`` writes each result as
Parquet and reads it back for the next stage, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretrial_analytics.llm import decontamination, packing, personal_data, simhash, toxicity
from pretrial_analytics.llm.queries import table, tokenizer_path
from pretrial_analytics.llm.shared_storage import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near-duplicates.

    Of rows that share a doc_id, the one whose text has the lowest hash stays. Rows without
    a doc_id belong to no group and stay.
    """
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    rows = docs.join(kept, docs.doc_id == kept.kept_id, "left_semi")
    chosen = rows.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("chosen_row")).select("chosen_row.*")
    return chosen.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training windows."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(docs, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
