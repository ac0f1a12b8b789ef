"""Language identification that allows for texts in several languages.

A text is modelled as a mixture: each character trigram comes from one of its
languages. Expectation-maximisation finds the languages' shares. Starting from the
single best one, a language joins the text's set only if it raises the likelihood by
more than a penalty that grows with the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 2048
STEPS = 12

# Up to this many documents of each language teach its trigram frequencies.
TRAINING_DOCUMENTS = 300

# Log-likelihood a further language must add, for each unit of log(trigrams).
PENALTY = 5.0

UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the text's character trigrams; only letters and word breaks count."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Signs such as ½ and Ⅷ count as word characters but are no letters.
    if letters.replace(" ", "").isnumeric() or not letters:
        return np.zeros(BUCKETS, np.float32)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    return np.bincount(mixed * np.uint32(0x27D4EB2F) >> np.uint32(21), minlength=BUCKETS).astype(np.float32)


def shares(counts: np.ndarray, likelihood: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, using its ``allowed`` languages only."""
    share = allowed / allowed.sum(1, keepdims=True)
    total = counts.sum(1, keepdims=True)
    for _ in range(STEPS):
        share = share * ((counts / (share @ likelihood)) @ likelihood.T) / total
    return share, (counts * np.log(share @ likelihood)).sum(1)


def identify(counts: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text's set; a text needs at least one trigram."""
    alone = counts @ np.log(likelihood).T
    allowed = np.zeros_like(alone)
    allowed[np.arange(len(alone)), alone.argmax(1)] = 1
    best, value = allowed.copy(), alone.max(1)
    if len(likelihood) < 2:
        return best
    ranking = np.argsort(-shares(counts, likelihood, np.ones_like(alone))[0] - 2 * allowed, axis=1)
    growing = np.arange(len(counts))
    for at in range(1, len(likelihood)):
        allowed[growing, ranking[growing, at]] = 1
        share, gained = shares(counts[growing], likelihood, allowed[growing])
        better = gained - value[growing] > PENALTY * np.log(counts[growing].sum(1) + 1)
        growing = growing[better]
        if not len(growing):
            break
        best[growing], value[growing] = share[better], gained[better]
    return best


def detect_languages(documents: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Main language of every text: ``(doc_id, lang_pred, score, languages)``, one row per input row.

    Learns from rows with text and ``lang`` where ``learn_from`` holds. ``languages``
    maps each language of the text's set to its share and ``score`` is the main one's.
    Texts without a letter, null included, are ``und`` with score 0, and so is every
    text when there is nothing to learn from.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    # About twice as many as needed are drawn by hash, so that few rows of a common language are ranked.
    amounts = known.groupBy(F.col("lang").alias("known_lang")).agg(F.count("*").alias("amount"))
    drawn = (known.select("doc_id", "lang").join(F.broadcast(amounts), F.col("lang") == F.col("known_lang"))
             .where(F.pmod(F.xxhash64("doc_id"), "amount") < 2 * TRAINING_DOCUMENTS))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (drawn.withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= TRAINING_DOCUMENTS).select(F.col("doc_id").alias("chosen_id")))
    counts: dict[str, np.ndarray] = {}
    for row in (known.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"), "left_semi")
                .select("lang", "text").toLocalIterator()):
        counts[row["lang"]] = counts.get(row["lang"], 0) + trigram_counts(row["text"])
    names = sorted(lang for lang, seen in counts.items() if seen.sum())
    likelihood = np.array([(counts[n] + 0.5) / (counts[n].sum() + 0.5 * BUCKETS) for n in names], np.float32)

    def detect(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = np.zeros((len(part), len(names)), np.float32)
            for start in range(0, len(part) if names else 0, 512):
                seen = np.array([trigram_counts(t) for t in part.iloc[start:start + 512]])
                filled = np.flatnonzero(seen.sum(1))
                if len(filled):
                    found[start + filled] = identify(seen[filled], likelihood)
            sets = [{names[i]: float(row[i]) for i in np.flatnonzero(row > 0)} for row in found]
            main = [max(s, key=s.get, default=UNKNOWN) for s in sets]
            yield pd.DataFrame({"lang_pred": main, "score": [min(1.0, s.get(m, 0.0)) for s, m in zip(sets, main)],
                                "languages": sets})

    answer = F.pandas_udf(detect, "lang_pred string, score double, languages map<string, double>")
    return documents.select("doc_id", answer("text").alias("found")).select("doc_id", "found.*")
