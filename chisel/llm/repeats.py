"""Removing long passages that a corpus repeats, byte for byte.

Every string of ``length`` bytes that starts at two or more places of the corpus is
found with suffix arrays, in three steps that spread over the cluster:

1. Each string picks one of its short substrings as anchor, the one with the smallest
   hash. Neighbouring strings mostly pick the same one and form a context: the text
   from the first string's start to the last one's end. Equal strings pick equal
   anchors, so only contexts of anchors that occur twice need comparing.
2. Contexts that are equal as a whole are repeated throughout.
3. Different contexts of an anchor are gathered, a few megabytes to a task, and a
   Burrows-Wheeler transform of them tells which strings they have in common.

The search on the transform goes breadth-first over common prefix lengths. Two
neighbours in suffix order that start with the same byte share one more byte than the
suffixes after that byte do. So all places where neighbours share 0 bytes give those
where they share 1, these give those where they share 2, and so on by backward
extension. It stops at ``length``; what was not reached by then shares that much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored

REPEAT_BYTES = 200
ANCHOR_BYTES = 32

# Texts are cut into blocks of so many string starts, which bounds memory.
BLOCK = 1 << 20

# Bytes of contexts compared in one transform, about.
TRANSFORM_BYTES = 1 << 21

# Anchors with more different contexts than fit one transform are compared string by string.
LARGE_GROUP = TRANSFORM_BYTES // (2 * REPEAT_BYTES)


def _anchor_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``width`` bytes, a power of two."""
    hashes, factor, size = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size < width:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def contexts(data: bytes, length: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, start and size of every context of one text, in blocks."""
    span = length - width + 1
    place_bits = (BLOCK + length).bit_length()
    for offset in range(0, len(data) - length + 1, BLOCK):
        block = np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - offset), offset)
        hashes = _anchor_hashes(block, width)
        # Hash and place in one number: the minimum is the leftmost of the smallest hashes.
        least = (hashes >> np.uint64(place_bits) << np.uint64(place_bits)) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < span:
            least = np.minimum(least[:size - span], least[span - size:])
        place = (least & np.uint64((1 << place_bits) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sizes = np.diff(np.r_[first, len(place)]) + length - 1
        yield hashes[place[first]].view(np.int64), first + offset, sizes


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffix array of strings laid end to end, each closed by a 0 at ``ends``.

    No string holds a 0. Suffixes compare up to the end of their string, and equal ones
    keep the order of the strings. Sorting by doubled prefix lengths touches only the
    suffixes that are still tied.
    """
    n, size = len(text), 7
    left = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(n)
    padded = np.r_[text, np.zeros(size, np.uint8)].astype(np.int64)
    key = np.zeros(n, np.int64)
    for at in range(size):
        key = key << 8 | np.where(at < left, padded[at:at + n], 0)
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order[1:]] != key[order[:-1]]] | (left[order] < size)
    rank = np.empty(n, np.int64)
    while True:
        # A suffix's rank is the first row of its group of ties.
        first = np.flatnonzero(new)
        counts = np.diff(np.r_[first, len(new)])
        if size == 7:
            rows = np.arange(n)
        rank[order[rows]] = np.repeat(rows[first], counts)
        rows = rows[np.repeat(counts > 1, counts)]
        if not len(rows):
            return order
        tied = order[rows]
        key = rank[tied] * n + rank[tied + size]
        by_key = np.argsort(key, kind="stable")
        order[rows], key = tied[by_key], key[by_key]
        new = np.r_[True, key[1:] != key[:-1]]
        size *= 2


def repeated_starts(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Places of the joined strings where a substring starts that also starts elsewhere.

    Works on the transform alone: ``before[row]`` is the byte before the row's suffix,
    and sorting these bytes maps each suffix to the one without its first byte. A row is
    ``apart`` once the prefix it shares with the row above is known to be shorter than
    the current length.
    """
    order = suffix_order(text, ends)
    before = text[order - 1]
    shorter = np.argsort(before, kind="stable")
    symbols = before[shorter]
    apart = np.r_[True, symbols[1:] != symbols[:-1]] | (symbols == 0)
    longer = np.empty_like(shorter)
    longer[shorter] = np.arange(len(shorter))
    # Most rows continue neighbouring rows, and are reached exactly when the lower one
    # of these was reached just before. Only the others need a search in between.
    gaps = np.r_[0, np.diff(shorter)]
    wide = np.flatnonzero(~apart & (gaps > 1))
    low, high = shorter[wide - 1], shorter[wide]
    fresh = np.flatnonzero(apart)
    for _ in range(1, length):
        onward = longer[fresh]
        onward = onward[~apart[onward] & (gaps[onward] == 1)]
        if len(wide):
            breaks = np.cumsum(apart, dtype=np.int32)
            reached = breaks[high] > breaks[low]
            onward = np.r_[onward, wide[reached]]
            wide, low, high = wide[~reached], low[~reached], high[~reached]
        if not len(onward):
            break
        apart[onward] = True
        fresh = onward
    rows = np.flatnonzero(~apart)
    return np.unique(np.r_[order[rows], order[rows - 1]])


def _anchored_contexts(documents: DataFrame, length: int) -> DataFrame:
    """``(anchor, context, doc_id, start, size)``: contexts of all texts, hashed."""

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found: list[tuple] = []
            for doc_id, text in zip(part["doc_id"].tolist(), part["text"]):
                data = (text or "").encode()
                for anchors, starts, sizes in contexts(data, length, ANCHOR_BYTES):
                    whole = [xxhash.xxh3_64_intdigest(data[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
                    found.append((anchors, np.array(whole, np.uint64).view(np.int64),
                                  np.full(len(starts), doc_id), starts, sizes.astype(np.int32)))
            if found:
                yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(
                    ("anchor", "context", "doc_id", "start", "size"), zip(*found))})

    return documents.select("doc_id", "text").mapInPandas(
        find, "anchor long, context long, doc_id long, start long, size int")


def _common_spans(compared: DataFrame, length: int, tasks: int) -> DataFrame:
    """Repeated span of each ``(anchor, doc_id, start, data)``, from transforms of bounded size."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        joined = np.frombuffer(b"\xff".join(part["data"]) + b"\xff", np.uint8) + np.uint8(1)
        ends = np.cumsum(part["data"].map(len).to_numpy() + 1) - 1
        starts = repeated_starts(joined, ends, length)
        # The strings of one context overlap, so what they cover is a single span.
        owner = np.searchsorted(ends, starts)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
        last = np.r_[first[1:], len(owner)] - 1 if len(owner) else owner
        place = part["start"].to_numpy()[owner[first]] - np.r_[0, ends[:-1] + 1][owner[first]]
        return pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[owner[first]],
                             "start": starts[first] + place, "end": starts[last] + place + length})

    return (compared.withColumn("task", F.pmod("anchor", F.lit(tasks)))
            .groupBy("task").applyInPandas(compare, "doc_id long, start long, end long"))


def _spans_by_string(compared: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many contexts: each string is counted by its hash."""
    strings = (compared.select("anchor", "doc_id", "start", "data",
                               F.explode(F.sequence(F.lit(0), F.length("data") - length)).alias("at"))
               .select("anchor", "doc_id", (F.col("start") + F.col("at")).alias("start"),
                       F.xxhash64(F.substring("data", F.col("at") + 1, F.lit(length))).alias("string")))
    again = (strings.groupBy(F.col("anchor").alias("a"), F.col("string").alias("s")).count()
             .where("count > 1"))
    return (strings.join(again, (F.col("anchor") == F.col("a")) & (F.col("string") == F.col("s")), "left_semi")
            .select("doc_id", "start", (F.col("start") + length).alias("end")))


def repeated_spans(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Byte spans ``(doc_id, start, end)`` covering all repeated strings; spans may overlap."""
    found = stored(_anchored_contexts(documents, length), "contexts")
    # Stored, so that the join reads plain tables on both sides and a very common anchor is split.
    again = stored(found.groupBy(F.col("anchor").alias("again")).count().where("count > 1"), "repeated-anchors")
    shared = stored(found.join(again, F.col("anchor") == F.col("again"), "left_semi"), "shared-contexts")
    distinct = stored(shared.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "size")).alias("sample")), "distinct-contexts")

    copied = distinct.where("copies > 1").select(F.col("anchor").alias("a"), F.col("context").alias("c"))
    whole = (shared.join(copied, (F.col("anchor") == F.col("a")) & (F.col("context") == F.col("c")), "left_semi")
             .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")))

    groups = distinct.groupBy(F.col("anchor").alias("a")).agg(F.count("*").alias("kinds")).where("kinds > 1")
    places = (distinct.join(groups, F.col("anchor") == F.col("a"))
              .groupBy(F.col("sample.doc_id").alias("place_id"))
              .agg(F.collect_list(F.struct("anchor", "kinds", "sample.start", "sample.size")).alias("places")))
    data = F.encode("text", "utf-8")
    compared = stored(
        documents.join(places, F.col("doc_id") == F.col("place_id"))
        .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
            p["anchor"].alias("anchor"), p["kinds"].alias("kinds"), p["start"].alias("start"),
            F.substring(data, (p["start"] + 1).cast("int"), p["size"]).alias("data")))).alias("p"))
        .select("doc_id", "p.*"), "compared-contexts")

    large = compared.where(F.col("kinds") > LARGE_GROUP)
    small = compared.where(F.col("kinds") <= LARGE_GROUP)
    amount = small.agg(F.sum(F.length("data"))).first()[0] or 0
    return (whole.unionByName(_common_spans(small, length, 1 + amount // TRANSFORM_BYTES))
            .unionByName(_spans_by_string(large, length)))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    kept, merged = [], []
    for text, found in zip(texts, spans):
        data = (text or "").encode()
        runs: list[dict] = []
        for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        cuts = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        merged.append(runs)
    return pd.DataFrame({"kept": kept, "spans": merged})


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes found at two or more places.

    All places lose it, and strings are judged on the input. Returns the input columns
    of ``documents`` with ``kept`` (the remaining UTF-8 bytes, which may start or end
    inside a character) and ``spans`` (the removed runs). Null and short texts lose
    nothing; rows that share a ``doc_id`` must be copies of one row, and count as repeats
    of each other. Rows without a ``doc_id`` stay whole and repeat nothing.
    """
    named = documents.select("doc_id", "text").where("doc_id is not null")
    spans = (repeated_spans(named, length).groupBy(F.col("doc_id").alias("span_id"))
             .agg(F.collect_set(F.struct("start", "end")).alias("found")))
    cut = F.pandas_udf(_cut, "kept binary, spans array<struct<start: long, end: long>>")
    own = [documents[c] for c in documents.columns if c not in ("kept", "spans")]
    cuts = documents.join(spans, documents.doc_id == spans.span_id, "left").select(
        F.struct(*own).alias("own"), cut(documents.text, spans.found).alias("cut"))
    return cuts.select("own.*", "cut.*")


def whole_characters(kept: Column) -> Column:
    """What is kept of a text, as a string without the bytes of characters that a cut has split.

    Such bytes become replacement characters, and those are deleted. The text's own ones are
    written as another character and a digit meanwhile.
    """
    own, other = F.lit("\uFFFD"), "\uFDD0"
    marked = F.replace(F.replace(kept.cast("string"), F.lit(other), F.lit(other + "0")), own, F.lit(other + "1"))
    valid = F.replace(F.make_valid_utf8(marked), own, F.lit(""))
    return F.replace(F.replace(valid, F.lit(other + "1"), own), F.lit(other + "0"), F.lit(other))
