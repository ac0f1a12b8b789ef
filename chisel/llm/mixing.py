"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how many copies of it the mix takes on average. Each
source should come to its target of words, and words should stand in texts as long as
they do in the corpus, although long texts gather in some sources. Among all rates
that do so, the ones closest to 1 in relative entropy over words are exponentials: of
a level for the source plus a tilt times the logarithm of the text's length, up to the
highest rate allowed. Level and tilt minimise a convex function, the dual, whose
gradient is what the mix takes now minus what it should. Newton steps on it run as
Spark aggregations; the rates are then rounded into whole copies so that each source
still comes out near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.storage import stored

# Words are maximal runs of anything but the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The tilt is settled in so many steps; after them only levels move, so that sources always meet their targets.
TILT_STEPS = 12

# How much a tilt costs, as a share of all words. Sources may leave the length of texts no room.
TILT_COST = 0.01

# Rounding handles documents in groups of about this many.
ROUNDING_GROUP = 512


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Share the corpus size out among sources by weight: ``(source, source_size, documents, target)``.

    Sources in code-point order, null last, take the ``weights`` in turn, again and
    again. No target exceeds ``max_repeat`` times its source's size; what is over is
    shared among the others by weight until none is above. A source without words
    gets 0. The windows without a key run over one row per source, not documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Sources fill up in the order of limit per weight; each is judged against the
    # level the rest would reach once all before it are full.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    judged = (weighted.withColumn("limit", F.col("source_size") * float(max_repeat))
              .withColumn("level", level)
              .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight")))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return judged.select(
        "source", "source_size", "documents",
        F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("weight")).alias("target"))


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def length_band(size: Column) -> Column:
    """Logarithm of a text's number of words, rounded down; null for a text without words."""
    return F.when(size > 0, F.floor(F.log2(size)))


def balanced_rates(sizes: DataFrame, targets: DataFrame, max_rate: float, tolerance: float = 1e-6,
                   max_steps: int = 60) -> DataFrame:
    """Solve the dual: the ``rate`` of the documents of each ``(source, band)`` with words.

    ``sizes`` has ``source`` and ``size``, ``targets`` has ``source`` and ``target``, at
    most ``max_rate`` times the source's size. Documents alike in source and length band
    have equal rates, so the steps run over their summed sizes. In the second derivative
    only the tilt is linked to all levels: it is solved first, from one row of sums, and
    each source then gets its own level.
    """
    cells = stored(sizes.where("size > 0").groupBy("source", length_band(F.col("size")).alias("band"))
                   .agg(F.sum("size").alias("tokens")), "mix-cells")
    total, mean = cells.agg(F.sum("tokens"), F.try_divide(F.sum(F.col("tokens") * F.col("band")), F.sum("tokens"))).first()
    levels = targets.select(F.col("source").alias("level_source"), "target", F.lit(0.0).alias("level"))
    length, tilt = F.col("band") - F.lit(mean or 0.0), 0.0
    cost = TILT_COST * (total or 1)

    def rated() -> DataFrame:
        return (cells.join(levels, _same(F.col("source"), F.col("level_source")))
                .withColumn("rate", F.least(F.exp(F.col("level") + F.lit(tilt) * length), F.lit(float(max_rate)))))

    for step in range(max_steps):
        taken = F.col("tokens") * F.col("rate")
        moving = F.when(F.col("rate") < max_rate, taken).otherwise(0.0)
        sums = stored(rated().groupBy("source", "target", "level").agg(
            (F.col("target") - F.sum(taken)).alias("gap"), F.sum(taken * length).alias("length"), F.sum(moving).alias("moving"),
            F.sum(moving * length).alias("linked"), F.sum(moving * length * length).alias("spread")), "mix-step")
        per_level = F.try_divide(F.col("linked"), F.col("moving"))
        worst, lengths, spread, shifted = sums.agg(
            F.max(F.abs("gap") / F.greatest("target", F.lit(1.0))), F.sum("length"),
            F.sum(F.col("spread") - F.col("linked") * per_level), F.sum(F.col("gap") * per_level)).first()
        turn = 0.0
        if step < TILT_STEPS:
            turn = -((lengths or 0.0) + (shifted or 0.0) + cost * tilt) / ((spread or 0.0) + cost)
            turn = max(-0.5, min(0.5, turn))
        if (worst or 0.0) <= tolerance and abs(turn) <= 1e-4:
            break
        tilt += turn
        # As a factor on the rates a step never passes its target from below, limit included.
        factor = F.coalesce(1 + F.try_divide(F.col("gap") - F.col("linked") * turn, F.col("moving")),
                            F.when(F.col("gap") < 0, 0.5).otherwise(1.0))
        levels = sums.select(F.col("source").alias("level_source"), "target",
                             (F.col("level") + F.log(F.greatest(factor, F.lit(0.1)))).alias("level"))
    return rated().select("source", "band", F.round("rate", 6).alias("rate"))


def whole_copies(documents: DataFrame, max_copies: int) -> DataFrame:
    """Round each document's ``rate`` into ``copies`` so that the words taken from its source stay on target.

    The documents of a source are hashed into parts of about ``ROUNDING_GROUP``. In a
    part, from the largest document down, each gets its rate rounded down, or one more
    when the words still owed reach half its size. What is owed at the end is less than
    a small document, and running it again gives the same copies.
    """
    parts = F.ceil(F.col("documents") / ROUNDING_GROUP)
    item = F.struct((-F.col("size")).alias("order"), "doc_id", "size", "rate")
    grouped = (documents.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
               .groupBy("source", "source_size", "target", "part").agg(F.array_sort(F.collect_list(item)).alias("items")))

    def take(state: Column, one: Column) -> Column:
        least = F.floor(one["rate"]).cast("int")
        owed = state["owed"] + (one["rate"] - least) * one["size"]
        extra = ((owed * 2 >= one["size"]) & (one["size"] > 0) & (least < max_copies)).cast("int")
        return F.struct((owed - extra * one["size"]).alias("owed"),
                        F.concat(state["copies"], F.array(least + extra)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))
    copies = F.aggregate("items", start, take, lambda state: state["copies"])
    return (grouped.select("source_size", "target", F.explode(F.arrays_zip("items", copies.alias("copies"))).alias("d"))
            .select("d.items.doc_id", "d.items.size", "source_size", "target", "d.items.rate", "d.copies"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                max_repeat: int = 3) -> DataFrame:
    """How often the mix takes each document of ``(doc_id, text, source)``.

    Returns one row per input row: ``doc_id, size, source_size, target, taken, copies,
    rate``; ``taken`` is ``copies`` times ``size``. Null texts and texts without words
    have size 0 and take nothing; a null source is a source of its own; other columns
    are ignored; an empty table gives an empty result.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_repeat), "mix-targets")
    rates = stored(balanced_rates(sizes, targets, max_repeat), "mix-rates")
    shares = targets.withColumnRenamed("source", "target_source")
    rated = (sizes.join(shares, _same(F.col("source"), F.col("target_source")))
             .join(rates.select(F.col("source").alias("rate_source"), "band", F.col("rate").alias("own_rate")),
                   _same(F.col("source"), F.col("rate_source")) & (length_band(F.col("size")) == F.col("band")), "left")
             .withColumn("rate", F.coalesce("own_rate", F.lit(1.0))))
    return (whole_copies(rated, max_repeat)
            .select("doc_id", "size", "source_size", F.col("target").cast("double"),
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document repeated as often as the mix takes it.

    Adds the column ``copy``, counting from 1. Documents that take no words because
    they have none are kept once. Rows that share a ``doc_id`` share one decision.
    """
    decisions = (mix_sources(documents, **settings)
                 .groupBy(F.col("doc_id").alias("mixed_id"))
                 .agg(F.max(F.when(F.col("size") > 0, F.col("copies")).otherwise(1)).alias("copies")))
    kept = [c for c in documents.columns if c != "copy"]
    return (documents.join(decisions.where("copies > 0"), _same(documents.doc_id, decisions.mixed_id))
            .select(*[documents[c] for c in kept], F.explode(F.sequence(F.lit(1), decisions.copies)).alias("copy")))
