"""Ranking and top-k selection of scored terms within each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 75


def _ranking() -> Window:
    # Total order: score descending, then term by code point (binary string order).
    return Window.partitionBy("category").orderBy(F.col("chi2").desc(), F.col("term").asc())


# Most (partition, category) blocks whose offsets are broadcast; beyond it they are joined
# with a shuffle. A block row is a category label and three numbers.
MAX_BROADCAST_BLOCKS = 1_000_000


def ranked_terms(scores: DataFrame) -> DataFrame:
    """Every scored pair with its 1-based rank in its category; no ties, no gaps.

    A category can hold most of the vocabulary, so it is not ranked in one window
    task. The pairs are sorted globally by (category, score descending, term):
    range partitioning spreads a large category, ties included, over many tasks,
    each holding a contiguous run of ranks. Every row's position within its
    partition is fixed by materializing the sorted rows in the session's
    checkpoint folder. The rows per (partition, category) block then give each
    block's first rank with a small window, and rank = block start + position.
    """
    from chisel.plans.workspace import checkpoint_root

    spark = scores.sparkSession
    checkpoint_root(spark)
    ordered = (scores.select("category", "term", "chi2")
               .orderBy(F.col("category").asc(), F.col("chi2").desc(), F.col("term").asc())
               .select("category", "term", "chi2",
                       F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_row"))
               .checkpoint(eager=True))
    blocks = ordered.groupBy("_part", "category").agg(F.count(F.lit(1)).alias("_rows"),
                                                       F.min("_row").alias("_first"))
    before = Window.partitionBy("category").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocks.select("_part", "category", "_first",
                           (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).alias("_start"))
    starts = starts.checkpoint(eager=True)
    if starts.count() <= MAX_BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    return (ordered.join(starts, ["_part", "category"], "inner")
            .select("category",
                    (F.col("_start") + F.col("_row") - F.col("_first")).cast("bigint").alias("rank"),
                    "term", "chi2"))


def top_terms(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best terms of each category, or all of them when there are fewer.

    A ``row_number() <= k`` filter lets Spark plan a WindowGroupLimit that keeps
    only ``k`` rows per category in each task before the shuffle by category, so
    a category with a huge vocabulary never reaches one reducer whole.
    """
    ranked = scores.select("category", "term", "chi2",
                           F.row_number().over(_ranking()).alias("rank"))
    return (ranked.where(F.col("rank") <= F.lit(k))
            .select("category", F.col("rank").cast("bigint").alias("rank"), "term", "chi2"))


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(category, term, old_rank, new_rank)`` of every term in either of two top-term lists.

    A rank is null where its list lacks the term.
    """
    before = old.select("category", "term", F.col("rank").alias("old_rank"))
    after = new.select("category", "term", F.col("rank").alias("new_rank"))
    return before.join(after, ["category", "term"], "full_outer")


def explain_terms(top: DataFrame, inputs: DataFrame) -> DataFrame:
    """How common each top term is inside and outside its category.

    ``inputs`` holds ``a, df, n_c, n`` and an ``example`` document of every pair. A high
    score alone does not say whether a term is frequent or unusually rare in the
    category: ``over`` does, from the exact counts.
    """
    a, rest, n_c, others = (c.cast("decimal(19,0)") for c in (
        F.col("a"), F.col("df") - F.col("a"), F.col("n_c"), F.col("n") - F.col("n_c")))
    return (top.select("category", "rank", "term").join(inputs, ["category", "term"])
            .select("category", "rank", "term", (F.col("a") / F.col("n_c")).alias("share_in"),
                    ((F.col("df") - F.col("a")) / (F.col("n") - F.col("n_c"))).alias("share_out"),
                    (a * others > rest * n_c).alias("over"), "example"))
