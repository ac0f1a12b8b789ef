"""A Merkle manifest of a document table, and proofs that single documents belong to it.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, are joined in
runs of 16 into parents until one node is left, the source's subroot; the subroots are
joined likewise into the root. Whoever knows the root can check any document with the
few digests beside its path, without the other documents.

Inner nodes are kept as content-addressed records, from a digest to its children's
digests. Proofs are found by going down from the root: at each level the digits of a
leaf's place, in base 16, name the child to follow, and the other children join the path.
Leaves below one node share the way down to it, so each record is opened once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.storage import stored

FAN_OUT = 16

# What a leaf vouches for, in the order in which it is hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<before: string, after: string>>"


def _field(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest() -> Column:
    """SHA-256 of a document: each field as its length in bytes, a colon and its value; ``-`` if null."""
    return F.sha2(F.concat(*[_field(name) for name in FIELDS]), 256)


@dataclass(frozen=True)
class Manifest:
    """A manifest's stored tables.

    ``leaves`` has ``(doc_id, leaf, tree, at)``: the number of the document's source and its
    place there. ``source_levels`` and ``root_levels`` hold the inner nodes of the source
    trees and of the tree above them, the lowest level first, with their ``digest`` and
    ``children``. ``root`` is None for an empty table.
    """

    root: str | None
    leaves: DataFrame
    source_levels: list[DataFrame]
    root_levels: list[DataFrame]


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, each row's position in the given order, and ``part``, its partition.

    The rows are sorted over all tasks and stored; only one row per partition is needed
    to know how many rows come before each partition.
    """
    rows = stored(rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"),
                                              F.monotonically_increasing_id().alias("row")), "sorted")
    parts = rows.groupBy(F.col("part").alias("of")).agg(F.count("*").alias("size"), F.min("row").alias("first"))
    before = F.sum("size").over(Window.orderBy("of")) - F.col("size") - F.col("first")
    return (rows.join(F.broadcast(parts.select("of", before.alias("shift"))), F.col("part") == F.col("of"))
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "of", "shift"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join ``(tree, at, size, digest)`` nodes into parents until each tree has one node.

    Returns the levels above the given one and the last node of every tree. ``size`` is
    the number of nodes that a tree starts with.
    """
    levels, tops, width = [], nodes.where("size = 1").select("tree", "digest"), 1
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while width < largest:
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda node: node["digest"])
        nodes = stored(nodes.where(F.col("size") > width)
                       .groupBy("tree", "size", F.expr(f"at div {FAN_OUT}").alias("at")).agg(children.alias("children"))
                       .withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-level")
        width *= FAN_OUT
        levels.append(nodes)
        tops = tops.unionByName(nodes.where(F.col("size") <= width).select("tree", "digest"))
    return levels, tops


def build_manifest(documents: DataFrame) -> Manifest:
    """The manifest of a table with the columns of :data:`FIELDS`; other columns are ignored.

    Sources are ordered by their bytes, a null source first. Documents that share a
    ``doc_id`` are ordered by their digests, those without one come first; repeated rows
    are leaves of their own.
    """
    found = stored(documents.select("doc_id", "source", leaf_digest().alias("leaf")), "leaves")
    rows = _numbered(found, "source", "doc_id", "leaf")
    sources = _numbered(rows.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("size")), "start")
    # A very common source spans many partitions, so the join on both spreads it.
    blocks = (rows.select(F.col("source").alias("of_source"), F.col("part").alias("of_part")).distinct()
              .join(sources.select("source", "start", "size", F.col("place").alias("tree")),
                    F.col("of_source").eqNullSafe(F.col("source"))).drop("source"))
    leaves = stored(rows.join(blocks, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source")))
                    .select("doc_id", "leaf", "tree", "size", (F.col("place") - F.col("start")).alias("at")), "places")
    source_levels, subroots = _levels(leaves.select("tree", "at", "size", F.col("leaf").alias("digest")))
    subroots = stored(subroots, "subroots")
    root_levels, root = _levels(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"),
                                                F.lit(subroots.count()).cast("long").alias("size"), "digest"))
    top = root.first()
    return Manifest(top and top["digest"], leaves, source_levels, root_levels)


def _opened(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """Adds the ``children`` of each node; null for nodes of trees that do not reach the level."""
    records = level.select(F.col("digest").alias("of"), "children").dropDuplicates(["of"])
    return nodes.join(records, F.col("digest") == F.col("of"), "left").drop("of")


def _segment(children: Column, digit: Column) -> Column:
    """The digests before and after the chosen child."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "").alias("after"))


def _one_level_down(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """All children of the nodes, each with its siblings at the end of its path."""
    children = F.coalesce("children", F.array("digest"))
    below = _opened(nodes, level).select("*", F.posexplode(children).alias("digit", "child"))
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.array_append("path", _segment(F.col("children"), F.col("digit"))))
    kept = [c for c in nodes.columns if c not in ("at", "digest", "path")]
    return below.select(*kept, (F.col("at") * FAN_OUT + F.col("digit")).alias("at"), F.col("child").alias("digest"),
                        path.alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path, from the leaf upwards, lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check a delivered copy of the documents against a manifest, one row per given row.

    Returns ``(doc_id, leaf, subroot, root, path, folded_root, verified)``: ``leaf`` and
    ``path`` are the manifest's for this ``doc_id``, ``folded_root`` is what the delivered
    document and that path lead to, and ``verified`` says whether this is the root. The
    path runs from the leaf to the root. Where several leaves share the ``doc_id``, the one
    equal to the delivered document counts, else the first. A document that the manifest
    does not know has nulls and is not verified.
    """
    spark = documents.sparkSession
    claims = documents.select("doc_id", leaf_digest().alias("claim"))
    exact = (manifest.leaves.groupBy(F.col("doc_id").alias("known_id"), "leaf")
             .agg(F.min(F.struct("tree", "at", "leaf")).alias("place")))
    first = manifest.leaves.groupBy(F.col("doc_id").alias("first_id")).agg(F.min(F.struct("tree", "at", "leaf")).alias("else"))
    claims = (claims.join(exact, F.col("doc_id").eqNullSafe(F.col("known_id")) & (F.col("claim") == F.col("leaf")), "left")
              .drop("leaf")
              .join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
              .select("doc_id", "claim", F.coalesce("place", "else").alias("place")).select("doc_id", "claim", "place.*"))

    nodes = spark.createDataFrame([(0, manifest.root, [])], f"at long, digest string, path {PATH}")
    for level in reversed(manifest.root_levels):
        nodes = _one_level_down(nodes, level)
    nodes = nodes.select(F.col("at").alias("of_tree"), F.lit(0).cast("long").alias("at"), "digest", "path",
                         F.col("digest").alias("subroot"))
    for level in reversed(manifest.source_levels[1:]):
        nodes = _one_level_down(nodes, level)
    # The lowest level is opened beside the claims, so that paths are not spelled out before the join.
    runs = _opened(nodes, manifest.source_levels[0]) if manifest.source_levels else nodes.withColumn(
        "children", F.lit(None).cast("array<string>"))
    runs = runs.withColumnRenamed("at", "run")
    last = _segment(F.col("children"), (F.col("at") % FAN_OUT).cast("int"))
    path = F.reverse(F.when(F.col("children").isNull(), F.col("path")).otherwise(F.array_append("path", last)))
    root = F.lit(manifest.root)
    found = claims.join(runs, (F.col("tree") == F.col("of_tree")) & (F.expr(f"at div {FAN_OUT}") == F.col("run")), "left")
    return (found.select("doc_id", "claim", "leaf", "subroot", F.when(F.col("leaf").isNotNull(), root).alias("root"),
                         path.alias("path"))
            .withColumn("folded_root", folded(F.col("claim"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", "path", "folded_root",
                    F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")))
