"""Near-duplicate documents by shared word shingles, found with MinHash and odd sketches.

Two documents link when their sets of word shingles have a Jaccard similarity of at least
a threshold. The smallest value of a text's shingles under each of many hash functions
agrees between two texts with the probability of their similarity, so texts that link
agree on at least one band of such values almost surely.

Sharing a band is weak evidence. An odd sketch folds all of a text's smallest values into
a short bitmap, flipping one bit for each. What two texts have in common cancels out when
their bitmaps are XORed, so the bits that are left count the differences, and precisely so
for similar texts. Texts of a band whose bitmaps are close form a family. Within a family,
links are confirmed on the full sets.

A link is never looked for twice in vain: in a band or family, each text in turn
gathers the texts linked to it that no other text has gathered yet. A large group of copies
is gathered by a few of them, without comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.components import connected_components
from chisel.llm.storage import stored

SHINGLE_WORDS = 5

# Texts of similarity 0.85 agree on one of 24 bands of 5 values but for one pair in a million.
BANDS, BAND_VALUES = 24, 5
SAMPLES = BANDS * BAND_VALUES

SKETCH_BITS = 512

# Texts whose bitmaps differ in more bits are not compared further. Of SAMPLES values, those of
# linked texts differ in 18 on average and in over 40 for one pair in ten million.
SKETCH_RADIUS = 80

# Texts of larger bands are a family without a look at their bitmaps.
LARGE_BAND = 2048

# Rows of bands, and shingles of families, that one task gets, about.
TASK_ROWS = 50_000
TASK_SHINGLES = 2_000_000

# Texts whose signatures a worker holds at once.
PIECE_ROWS = 500

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)

SIGNATURE = "n_shingles long, digest binary, hashes binary, bands array<long>, sketch binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * WORD_FACTOR
    return values ^ (values >> np.uint64(29))


class WordHashes(dict):
    """Hashes of words, worked out once for each word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words split at ASCII white space. Fewer words than a shingle
    make one shingle; no words, none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(hashes))
    if not size:
        return hashes
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for at in range(size):
        joined = _mixed(joined * WORD_FACTOR + hashes[at:at + len(joined)])
    return np.unique(joined)


def smallest_values(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        part = hashes[at:at + 1024, None] * FACTORS + OFFSETS
        least = np.minimum(least, part.min(axis=0))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which every sample has flipped one bit."""
    bits = _mixed(samples ^ OFFSETS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1)


def _signature(text: str | None, known: WordHashes) -> tuple:
    hashes = shingle_hashes(text, known)
    if not len(hashes):
        return 0, None, None, None, None
    samples = smallest_values(hashes)
    data = hashes.tobytes()
    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=number) for number, band in
             enumerate(samples.reshape(BANDS, BAND_VALUES))]
    return (len(hashes), xxhash.xxh3_128_digest(data), data, np.array(bands, np.uint64).view(np.int64),
            odd_sketch(samples).tobytes())


def with_signatures(documents: DataFrame) -> DataFrame:
    """``(doc_id, row)`` of every document with its set of shingles and what is derived from it."""

    @F.pandas_udf(SIGNATURE)
    def signature(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in SIGNATURE.split(", ")]
        for part in texts:
            # Results go out in small pieces, so that a worker never holds those of a whole batch.
            for at in range(0, len(part), PIECE_ROWS):
                known = WordHashes()
                yield pd.DataFrame([_signature(text, known) for text in part[at:at + PIECE_ROWS]], columns=columns)

    return (documents.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*")
            .withColumn("row", F.monotonically_increasing_id()))


def gathered(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect ``count`` texts as all of their links would.

    ``linked(one, others)`` tells which of the others link with the one.
    """
    free = np.arange(count)
    while len(free) > 1:
        waiting, free = [free[0]], free[1:]
        while waiting and len(free):
            one = waiting.pop()
            found = linked(one, free)
            for other in free[found]:
                yield one, other
            waiting.extend(free[found])
            free = free[~found]


def _groups(keys: np.ndarray) -> Iterator[np.ndarray]:
    """The positions of each key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0, True])
    for start, end in zip(edges, edges[1:]):
        if end - start > 1:
            yield order[start:end]


def _links(part: pd.DataFrame, key: str, linked: Callable[[np.ndarray], Callable]) -> pd.DataFrame:
    rows = part["row"].to_numpy()
    pairs = [(rows[group[a]], rows[group[b]]) for group in _groups(part[key].to_numpy())
             for a, b in gathered(len(group), linked(group))]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _close(sketches: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1) <= SKETCH_RADIUS


def _sketches(part: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(part["sketch"]), np.uint64).reshape(len(part), -1)


def band_links(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between rows of distinct ``sets (first, bands)`` that share a band and have close bitmaps."""
    banded = sets.select(F.col("first").alias("row"), F.explode("bands").alias("band"))
    shared = stored(banded.groupBy(F.col("band").alias("of_band"))
                    .agg(F.count("*").alias("size"), F.min("row").alias("first")).where("size > 1"), "bands")
    held = banded.join(shared, F.col("band") == F.col("of_band")).select("row", "band", "size", "first")
    held = stored(held, "texts-of-bands")
    tasks = max(1, -(-held.count() // TASK_ROWS))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        sketches = _sketches(part)
        return _links(part, "band", lambda group: lambda one, others: _close(sketches[group], one, others))

    small = (held.where(F.col("size") <= LARGE_BAND).join(texts.select(F.col("row").alias("of"), "sketch"), F.col("row") == F.col("of"))
             .select("row", "band", "sketch", F.pmod("band", F.lit(tasks)).alias("task"))
             .groupBy("task").applyInPandas(search, "a long, b long"))
    return small.unionByName(held.where(F.col("size") > LARGE_BAND).select(F.col("row").alias("a"), F.col("first").alias("b")))


def _similar(hashes: list[np.ndarray], one: int, other: int, percent: int) -> bool:
    a, b = hashes[one], hashes[other]
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(a, b)
    both = int((a[np.minimum(at, len(a) - 1)] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def family_links(texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between the rows of ``(node, component)`` families.

    A family too large for one task is dealt out in shards. Every two shards meet in a
    task of their own, so that no link is missed.
    """
    members = texts.join(families, F.col("row") == F.col("node")).select("row", "n_shingles", "hashes", "sketch", "component")
    sizes = families.join(texts.select("row", "n_shingles"), F.col("row") == F.col("node")).groupBy(
        F.col("component").alias("family")).agg(F.sum("n_shingles").alias("weight"))
    sizes = stored(sizes.withColumn("shards", F.ceil(F.col("weight") / TASK_SHINGLES)), "family-sizes")
    tasks = max(1, -(-(sizes.agg(F.sum("weight")).first()[0] or 0) // TASK_SHINGLES))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    meetings = (members.join(sizes, F.col("component") == F.col("family"))
                .withColumn("own", F.pmod(F.xxhash64("row"), "shards")).withColumn("other", other)
                .withColumn("meeting", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))))
    # Meetings of large families fill a task each; small families share tasks.
    task = F.when(F.col("shards") > 1, F.col("meeting")).otherwise(F.pmod("meeting", F.lit(tasks)))

    def confirm(part: pd.DataFrame) -> pd.DataFrame:
        sketches, hashes = _sketches(part), [np.frombuffer(h, np.uint64) for h in part["hashes"]]

        def linked(group: np.ndarray) -> Callable:
            own = [hashes[at] for at in group]

            def test(one: int, others: np.ndarray) -> np.ndarray:
                found = _close(sketches[group], one, others)
                found[found] = [_similar(own, one, other, percent) for other in others[found]]
                return found
            return test

        return _links(part, "meeting", linked)

    return (meetings.select("row", "hashes", "sketch", "meeting", task.alias("task"))
            .groupBy("task").applyInPandas(confirm, "a long, b long"))


def shingle_components(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per input row.

    Documents link if their sets of shingles share at least ``percent`` of all that either
    has. ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without
    words, null ones included, link with nothing. Equal sets always link, whatever the
    length of the text. Other columns are ignored, an empty table gives an empty result,
    and rows without a ``doc_id`` link like others but name no component unless alone.
    """
    signed = stored(with_signatures(documents), "signatures")
    # Equal sets are one text from here on, however many documents hold it.
    sets = stored(signed.where("n_shingles > 0").groupBy("digest")
                  .agg(F.min("row").alias("first"), F.min("doc_id").alias("least_id"), F.any_value("bands").alias("bands")), "distinct-sets")
    families = connected_components(band_links(signed, sets))
    families = stored(families.unionByName(families.select(F.col("component").alias("node"), "component").distinct()), "families")
    links = family_links(signed, families, percent)
    joined = sets.join(connected_components(links), F.col("first") == F.col("node"), "left").select(
        "digest", "least_id", F.coalesce("component", "first").alias("component"))
    names = joined.groupBy(F.col("component").alias("named")).agg(F.min("least_id").alias("component_id"))
    named = (joined.join(names, F.col("component") == F.col("named"))
             .select(F.col("digest").alias("known"), "component_id"))
    return (signed.join(named, F.col("digest") == F.col("known"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
