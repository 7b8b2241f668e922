"""A manifest that proves, row by row, that a table is still what it was.

Every row is a leaf: a digest of its fields. The leaves of each group, in the order of their ids, are the bottom
of a tree: every 8 neighbours have a parent, a digest of theirs, up to one node for the group. The groups' nodes, in
the groups' order, form a tree of the same kind above them, whose last node is the root.

A node is labelled with the interval of leaf ranks that it covers. Nodes of one level cover intervals of one
width, so the interval that holds a node on the level above starts at the node's own start, rounded down to that width:
an equality, by which ancestors are joined level by level from the root down. What a parent's interval covers outside a
node's own are the node's siblings. They make up its proof: folding a row's digest with them must give the root.

Only a table's ranks and counts of groups are looked at as a whole; leaves and nodes are stored in the shared folder.
A missing group is one of its own and comes first. Rows with the same id are ordered by their digests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import stored

CHILDREN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def encoded(field: str) -> Column:
    """A value that cannot run into its neighbours: its length in bytes before it, or '-' for null."""
    value = F.col(field).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def digest(parts: Column) -> Column:
    return F.sha2(parts.cast("binary"), 256)


def row_digest(fields: Sequence[str]) -> Column:
    return digest(F.concat(*map(encoded, fields)))


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `start`, each row's rank from 0 within its group, and `size`, the group's number of rows.

    Rows are sorted over all tasks. Each task's share of a group is counted, and the shares before it give the rest.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33).alias("task")
    shares = placed.groupBy("group", task).agg(F.min("at").alias("first"), F.count("*").alias("share"))
    group = Window.partitionBy("group")
    before = F.sum("share").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shares.select("group", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"), F.sum("share").over(group).alias("size"))
    return placed.withColumn("task", task).join(offsets, ["group", "task"]).withColumn("start", F.col("at") + F.col("offset")).drop("task", "at", "offset")


def grown(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ranked leaves, lowest first. The last has one node for each group.

    The node of a group that is complete already goes up unchanged, so that all groups end on the same level.
    """
    levels, width = [leaves], 1
    most = leaves.agg(F.max("size")).first()[0] or 0
    while width < most:
        start = F.col("start") - F.col("start") % (width * CHILDREN)
        children = F.sort_array(F.collect_list(F.struct("start", "digest"))).alias("children")
        parents = levels[-1].groupBy("group", "size", start.alias("start")).agg(children)
        joined = digest(F.array_join("children.digest", ""))
        levels.append(stored(parents.withColumn("digest", F.when(F.col("size") > width, joined).otherwise(F.col("children")[0]["digest"]))))
        width *= CHILDREN
    return levels


def with_proofs(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Hand the proofs of the last level's nodes down to the leaves; `top` has them, with all they hand down."""
    handed = [name for name in top.columns if name not in ("group", "start", "proof")]
    for depth in reversed(range(len(levels) - 1)):
        width = CHILDREN ** depth
        above = levels[depth + 1].join(top, ["group", "start"]).select(
            "group", F.col("start").alias("parent"), F.col("children").alias("run"), F.col("proof").alias("above"), *handed)
        parent = F.col("start") - F.col("start") % (width * CHILDREN)

        def siblings(beside: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter("run", lambda node: beside(node["start"])), lambda node: node["digest"]), "")

        step = F.struct(siblings(lambda start: start < F.col("start")).alias("before"), siblings(lambda start: start > F.col("start")).alias("after"))
        proof = F.when(F.col("size") > width, F.concat(F.array(step), "above")).otherwise(F.col("above"))
        kept = levels[depth].columns if depth == 0 else ["group", "start"]
        top = levels[depth].withColumn("parent", parent).join(above, ["group", "parent"]).select(*kept, proof.alias("proof"), *handed)
    return top if len(levels) > 1 else levels[0].join(top, ["group", "start"])


class Manifest(NamedTuple):
    """Levels of the groups' trees, and of the tree above them."""

    groups: list[DataFrame]
    upper: list[DataFrame]

    def proofs(self, leaves: DataFrame) -> DataFrame:
        """Add its proof, its group's node and the root to every leaf."""
        no_proof = F.array().cast("array<struct<before:string,after:string>>").alias("proof")
        root = self.upper[-1].select("group", "start", no_proof, F.col("digest").alias("root"))
        tops = with_proofs(self.upper, root).select(
            F.col("member").alias("group"), F.lit(0).cast("long").alias("start"), "proof", F.col("digest").alias("subroot"), "root")
        return with_proofs([leaves, *self.groups[1:]], tops)


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id: str = "doc_id", group: str = "lang") -> Manifest:
    rows = docs.select(encoded(group).alias("group"), F.col(group).alias("label"), F.col(id).alias("id"), row_digest(fields).alias("digest"))
    groups = grown(ranked(rows, ["label", "id", "digest"]))
    nodes = groups[-1].select("group", "digest")
    labels = groups[0].where("start = 0").select("group", "label")
    members = nodes.join(labels, "group").select(F.lit("").alias("group"), F.col("group").alias("member"), "label", "digest")
    return Manifest(groups, grown(ranked(members, ["label"])))


def verify(manifest: Manifest, docs: DataFrame, fields: Sequence[str] = FIELDS, id: str = "doc_id") -> DataFrame:
    """Check a table's present rows against its manifest: one row for each leaf.

    `folded_root` is what the present row's digest and its siblings in the manifest give, null if the row is gone, and
    `verified` tells whether that is the root. Where rows share an id, the one with the smallest digest is checked.
    """
    present = docs.select(F.col(id).alias("present_id"), row_digest(fields).alias("present")).groupBy("present_id").agg(F.min("present").alias("present"))
    leaves = manifest.groups[0]
    checked = manifest.proofs(leaves.join(present, leaves["id"].eqNullSafe(present["present_id"]), "left").drop("present_id"))
    folded = F.aggregate("proof", F.col("present"), lambda own, step: digest(F.concat(step["before"], own, step["after"])))
    return checked.withColumn("folded_root", folded).select(
        F.col("id").alias(id), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
