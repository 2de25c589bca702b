"""A manifest that proves what a dataset holds: a hash tree over its rows.

Every row is a leaf. Within a group of rows (a language, say), each run of eight
neighbouring nodes has their common hash as its parent, level by level, until one node is
left. The groups' last nodes are joined to one root in the same way. A row can then be
checked on its own against the root: its siblings on the way up, which ``merkle_proofs``
returns, lead to the root only if the row is unchanged.

Within a level, the siblings of a node stand at fixed distances before and after it, so
window functions find them. Windows span blocks of a few thousand nodes, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pretrial_analytics.llm.shared_storage import stored

#: Children of a node.
RUN = 8
#: Nodes that a window spans; whole runs.
BLOCK = RUN**4

SIBLINGS = "array<struct<left:string,right:string>>"


def digest_of_values(*values: Column) -> Column:
    """SHA-256 of the values' texts, each with its length in bytes before it; ``-`` stands for null."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked), 256)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's ``place`` in its ``group``, from 0, and the group's number of ``nodes``.

    Nodes are sorted by ranges, so a group can fill many tasks. Only the numbers of rows
    per task and group are added up.
    """
    dealt = stored(nodes.orderBy("group", *order).withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)))
    tasks = dealt.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    group = Window.partitionBy("group")
    before = F.sum("held").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("group", "task", (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"), F.sum("held").over(group).alias("nodes"))
    return dealt.join(tasks, ["group", "task"]).withColumn("place", F.col("at") - F.col("shift")).drop("at", "task", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the digests of a node's siblings before (``left``) and after it (``right``), concatenated."""
    slot = F.col("place") % RUN
    left_in_group = F.col("nodes") - F.col("place") + slot  # from the run's first node on
    block = Window.partitionBy("group", F.floor(F.col("place") / BLOCK)).orderBy("place")
    left = [F.when(slot >= back, F.lag("digest", back).over(block)) for back in range(RUN - 1, 0, -1)]
    right = [F.when(slot + ahead < F.least(F.lit(RUN), left_in_group), F.lead("digest", ahead).over(block)) for ahead in range(1, RUN)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, leaves first; each has group, place, nodes and digest."""
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        runs = _with_siblings(levels[-1].select("group", "place", "nodes", "digest").where("nodes > 1"))
        parents = runs.where(F.col("place") % RUN == 0).select(
            "group",
            (F.col("place") / RUN).cast("long").alias("place"),
            F.ceil(F.col("nodes") / RUN).alias("nodes"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        levels.append(stored(parents))
        most = -(-most // RUN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each group."""
    tops = levels[0].select("group", "nodes", "digest").where("nodes = 1")
    for level in levels[1:]:
        tops = tops.unionByName(level.select("group", "nodes", "digest").where("nodes = 1"))
    return tops.drop("nodes")


def _ways_up(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The leaves with the ``siblings`` of each level up to the root, and the ``tops`` they pass.

    ``above`` holds, per group, the siblings and tops from its last node on, if that is not
    the root. Each level hands its way down to its children.
    """
    found = None
    for nodes in reversed(levels):
        ways = nodes.where("nodes = 1")
        if above is None:
            ways = ways.withColumns({"siblings": F.array().cast(SIBLINGS), "tops": F.array("digest")})
        else:
            ways = ways.join(above, "group").withColumn("tops", F.concat(F.array("digest"), "tops"))
        if found is not None:
            parents = found.select("group", F.col("place").alias("parent"), F.col("siblings").alias("higher"), "tops")
            below = _with_siblings(nodes.where("nodes > 1")).withColumn("parent", (F.col("place") / RUN).cast("long")).join(parents, ["group", "parent"])
            siblings = F.concat(F.array(F.struct("left", "right")), "higher")
            ways = ways.unionByName(below.withColumn("siblings", siblings).drop("left", "right", "parent", "higher"))
        found = ways
    return found


def merkle_proofs(leaves: DataFrame, digest: str = "leaf", group: str = "lang", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The rows of ``leaves`` with the root, their group's ``subroot`` and their ``siblings``.

    The column ``digest`` holds each row's hash, ``group`` its group (null is one, the first)
    and ``order`` the columns that sort a group; rows equal in these are sorted by their hash,
    so the order of the input never matters. ``siblings`` has an entry per level, the leaf's
    own first: the digests before and after the node, concatenated. ``folded_root`` takes them.

    Repeated rows are leaves of their own. Columns named subroot, root or siblings are
    replaced; an empty table gives none.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    own = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    nodes = leaves.select(
        key.alias("group"), F.col(digest).alias("digest"), F.struct(*[F.col(c) for c in order]).alias("rank"), F.struct(*[F.col(c) for c in own]).alias("row")
    )
    levels = _levels(_placed(nodes, ["rank", "digest"]).drop("rank"))
    subroots = _tops(levels).select(F.lit("").alias("group"), F.col("group").alias("member"), "digest")
    upper = _levels(_placed(subroots, ["member"]))
    above = _ways_up(upper).select(F.col("member").alias("group"), "siblings", "tops")
    ways = _ways_up(levels, stored(above))
    return ways.select("row.*", F.element_at("tops", 1).alias("subroot"), F.element_at("tops", -1).alias("root"), "siblings")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's hash leads to with the siblings of its original."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One hash over all siblings, from the leaf's level up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)
