"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has one bit for each majority among the hashes of a text's word
shingles, so texts with nearly the same shingles get nearly the same bits. Two
fingerprints link when they differ in few bits, and linked documents form
components.

A BK-tree keeps a fingerprint in each node and hangs every other one below it, on
the edge labelled with its Hamming distance to the node. By the triangle inequality
a search with radius r needs only the edges within r of the distance just measured.
One tree over all fingerprints fits no machine, so fingerprints first meet in groups
that agree on some blocks of bits, which no linked pair can avoid, and large groups
are split into shards of bounded size. Each shard's tree is searched by the whole
group, one other shard at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.components import connected_components
from chisel.llm.storage import stored

BITS = 64
HASH_SEED = 42

# Linked fingerprints must agree on this many of the blocks of bits.
MATCHING_BLOCKS = 2

# Largest number of fingerprints in one tree.
SHARD_SIZE = 4096

# Rows of candidate groups that one task gets, about.
TASK_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: ASCII letters lower-cased, words split at ASCII white space.

    Fewer words than a shingle count as one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:max(0, len(words) - shingle_words)]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])],
                      dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += part.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, bits)`` of ``(doc_id, text)``; ``bits`` is the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in part], np.uint64).view(np.int64))

    return documents.select("doc_id", bits("text").alias("bits"))


class BKForest:
    """BK-trees over the rows of one or more groups, built and searched for all groups at once.

    Node numbers are row numbers. ``keys`` lists the edges sorted by parent and
    distance, ``children`` the node each edge leads to.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        order = np.argsort(groups, kind="stable")
        keys, children = [], []
        # Every segment of ``order`` is a subtree: its first row is the node, and the
        # others are sorted by their distance to it into the segments of the next level.
        first = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0]) if len(order) else np.empty(0, int)
        self.root_groups, self.root_nodes = groups[order[first]], order[first]
        while len(order):
            sizes = np.diff(np.r_[first, len(order)])
            parents = np.repeat(order[first], sizes)
            rest = np.ones(len(order), bool)
            rest[first] = False
            order, parents = order[rest], parents[rest]
            edges = parents.astype(np.int64) * (BITS + 1) + np.bitwise_count(values[order] ^ values[parents])
            by_edge = np.argsort(edges, kind="stable")
            order, edges = order[by_edge], edges[by_edge]
            first = np.flatnonzero(np.r_[True, np.diff(edges) != 0]) if len(order) else np.empty(0, int)
            keys.append(edges[first])
            children.append(order[first])
        self.keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
        self.children = np.concatenate(children) if children else np.empty(0, np.int64)
        by_key = np.argsort(self.keys)
        self.keys, self.children = self.keys[by_key], self.children[by_key]

    def within(self, queries: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of arrays (query rows, nodes) at most ``radius`` bits apart in the same group."""
        at = np.searchsorted(self.root_groups, groups)
        known = at < len(self.root_groups)
        known[known] = self.root_groups[at[known]] == groups[known]
        who = np.flatnonzero(known)
        node = self.root_nodes[at[who]]
        while len(who):
            apart = np.bitwise_count(queries[who] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            yield who[near], node[near]
            low = np.searchsorted(self.keys, node * (BITS + 1) + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, node * (BITS + 1) + np.minimum(apart + radius, BITS), side="right")
            count = high - low
            who = np.repeat(who, count)
            node = self.children[np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of every pair in place; a label is the smallest row of its set."""
    while True:
        la, lb = labels[a], labels[b]
        open_ = la != lb
        if not open_.any():
            return
        a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def linked_rows(values: np.ndarray, groups: np.ndarray, in_tree: np.ndarray, radius: int,
                step: int = 4096) -> np.ndarray:
    """Smallest row reachable from each row over links inside its group.

    A group's rows marked ``in_tree`` build its tree; all of its rows search it.
    """
    in_tree = np.flatnonzero(in_tree)
    forest = BKForest(values[in_tree], groups[in_tree])
    labels = np.arange(len(values))
    for start in range(0, len(values), step):
        part = slice(start, start + step)
        for who, node in forest.within(values[part], groups[part], radius):
            _merge(labels, who + start, in_tree[node])
    return labels


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``(bits, id)`` rows at most ``radius`` bits apart.

    ``bits`` are distinct. Cut into ``radius + MATCHING_BLOCKS`` blocks, two linked
    fingerprints differ in at most ``radius`` of them, so they agree on
    ``MATCHING_BLOCKS`` and share a group for that choice of blocks. A group returns a
    spanning forest of its links, never all pairs.
    """
    cuts = np.linspace(0, BITS, radius + MATCHING_BLOCKS + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [np.uint64(sum(c)).astype(np.int64).item() for c in combinations(blocks, MATCHING_BLOCKS)]
    keyed = prints.select(
        "id", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
        .alias("mask", "shared"))
    sizes = (keyed.groupBy(F.col("mask").alias("large_mask"), F.col("shared").alias("large_shared")).count()
             .where(F.col("count") > SHARD_SIZE))
    shard_count = F.ceil(F.coalesce("count", F.lit(1)) / SHARD_SIZE)
    sharded = (keyed.join(sizes, (F.col("mask") == F.col("large_mask")) & (F.col("shared") == F.col("large_shared")),
                          "left")
               .withColumn("shards", shard_count)
               .withColumn("own", F.pmod(F.xxhash64("id"), "shards")))
    # Each pair of a group's shards meets once: the tree of the first, searched by both.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    meetings = (sharded.select("id", "bits", "mask", "shared", "own", other.alias("other"))
                .select("id", "bits", (F.col("own") <= F.col("other")).alias("in_tree"),
                        F.xxhash64("mask", "shared", F.least("own", "other"), F.greatest("own", "other"))
                        .alias("meeting")))
    tasks = max(1, -(-prints.count() * len(masks) // TASK_ROWS))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["id"].to_numpy()
        labels = linked_rows(part["bits"].to_numpy().view(np.uint64), part["meeting"].to_numpy(),
                             part["in_tree"].to_numpy(), radius)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    return (meetings.withColumn("task", F.pmod("meeting", F.lit(tasks)))
            .groupBy("task").applyInPandas(search, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Component of every document: ``(doc_id, bits, component_id)``, one row per input row.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits. Null, empty and blank texts have fingerprint 0 and link
    like any other; texts shorter than a shingle hash as a whole; equal texts are
    always together; other columns are ignored; an empty table gives an empty result.
    Rows without a ``doc_id`` belong to the component of equal fingerprints, if any.
    """
    found = stored(with_fingerprints(documents, shingle_words), "fingerprints")
    prints = stored(found.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(prints.where("id is not null"), radius))
    named = (prints.join(components, F.col("id") == F.col("node"), "left")
             .select(F.col("bits").alias("known_bits"), F.coalesce("component", "id").alias("component_id")))
    return found.join(named, F.col("bits") == F.col("known_bits")).select("doc_id", "bits", "component_id")


def without_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep one document of each component, the one with the smallest ``doc_id``, columns unchanged.

    Rows that repeat a kept ``doc_id`` are repeats of one document and are kept once.
    Rows without a ``doc_id`` all stay.
    """
    kept = (near_duplicates(documents, **settings).where("doc_id = component_id")
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return (documents.join(kept, documents.doc_id == kept.kept_id, "left_semi").dropDuplicates(["doc_id"])
            .unionByName(documents.where(documents.doc_id.isNull())))
