"""Document fingerprints from closed syncmers.

A run of words is an anchor when the smallest hash among its inner word pairs lies at
one of its two ends. That depends on the run alone, so an edit elsewhere in the text
neither adds nor removes it, and equal passages have equal anchors wherever they are.
With the first and last run of a text, which are anchors too, every word lies in one, so
any edit shows. A fingerprint keeps all anchors with their places, and two texts are
alike as far as they share anchors at about the same places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_WORDS = 6
INNER_WORDS = 2

# A packed anchor has its first word's place in this many low bits, and its hash in 31 bits above them.
PLACE_BITS = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _hashes(words: Column, size: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.xxhash64(F.slice(words, at, size)))


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order, each a long with the anchor's hash and place.

    A text with fewer words than an anchor is one anchor as a whole. Null and blank
    texts have none.
    """
    inner = ANCHOR_WORDS - INNER_WORDS + 1

    def closed(hashes: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(hashes) - inner + 1), lambda at: _let(
            F.array_min(F.slice(hashes, at, inner)),
            lambda least: (hashes[at - 1] == least) | (hashes[at + inner - 2] == least)
            | (at == 1) | (at == F.size(hashes) - inner + 1)))

    def of(words: Column) -> Column:
        places = F.when(F.size(words) < ANCHOR_WORDS, F.slice(F.array(F.lit(1)), 1, F.least(F.size(words), F.lit(1)))
                        ).otherwise(_let(_hashes(words, INNER_WORDS), closed))
        return F.transform(places, lambda at: F.shiftleft(
            F.xxhash64(F.slice(words, at, ANCHOR_WORDS)).bitwiseAND(F.lit((1 << 31) - 1)), PLACE_BITS) + at)

    return _let(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""), of)


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS)


def _distinct(anchors: Column) -> Column:
    """The first anchor of each hash, sorted by hash."""
    return _let(F.sort_array(anchors), lambda all_: F.filter(
        all_, lambda anchor, i: (i == 0) | (_hash(F.get(all_, i - 1)) != _hash(anchor))))


def likeness(left: Column, right: Column) -> Column:
    """How much of two fingerprints is the same and in the same place, from 0 to 1.

    A shared anchor counts in full where both texts have it at the same place, and less
    the further apart its places are, measured by the longer text. The sum is divided by
    the number of distinct anchors of both. Repeats of a passage add nothing. Two empty
    fingerprints are alike.
    """
    def score(both: Column) -> Column:
        length = F.array_max(F.transform(both, lambda anchor: anchor.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))
        shared = F.zip_with(both, F.slice(both, F.lit(2), F.size(both)), lambda a, b: F.when(
            _hash(a) == _hash(b), F.abs(a - b)))
        return _let(F.struct(length.alias("length"), F.filter(shared, lambda apart: apart.isNotNull()).alias("apart")),
                    lambda found: F.aggregate(found["apart"], F.lit(0.0), lambda sum_, apart: sum_ + 1 - apart / found["length"])
                    / (F.size(both) - F.size(found["apart"])))

    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        _let(F.sort_array(F.concat(_distinct(left), _distinct(right))), score))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits: for each anchor 8 for its hash, then 1 for how far it is from the last."""
    def digits(anchor: Column, i: Column) -> Column:
        gap = F.when(i == 0, 0).otherwise(anchor.bitwiseAND(15) - F.get(prints, i - 1).bitwiseAND(15)).bitwiseAND(15)
        return F.concat(F.lpad(F.hex(_hash(anchor)), 8, "0"), F.hex(gap))

    return F.lower(F.array_join(F.transform(prints, digits), ""))
