"""Terms whose category uses them more than chance allows, over all tests at once.

Each term is tested against each category: had the category's documents been drawn at
random from the corpus, how likely would so many of them hold the term? With millions of
tests some small probabilities are bound to occur, so they are corrected to keep the
share of false discoveries among the reported terms down (Benjamini and Hochberg).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chisel.operators import counting
from chisel.operators.scoring import scoring_inputs
from chisel.plans.workspace import checkpoint_root

FALSE_DISCOVERIES = 0.05

# Smaller probabilities count as 0.
LEAST = 1e-300

_log_factorial = np.vectorize(lambda x: math.lgamma(x + 1.0), otypes=[float])


def upper_tail(a: np.ndarray, df: np.ndarray, n_c: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Chance that ``n_c`` of ``n`` documents, drawn at random, hold at least ``a`` of ``df``.

    The hypergeometric probability of exactly ``a``, times the sum of the ratios of the
    following ones to it. Meant for ``a`` above its mean, where the ratios fall below 1.
    """
    a, df, n_c, n = (x.astype(float) for x in (a, df, n_c, n))
    first = (_log_factorial(df) - _log_factorial(a) - _log_factorial(df - a)
             + _log_factorial(n - df) - _log_factorial(n_c - a) - _log_factorial(n - df - n_c + a)
             - _log_factorial(n) + _log_factorial(n_c) + _log_factorial(n - n_c))
    total, ratio, x = np.ones_like(a), np.ones_like(a), a.copy()
    open_ = np.arange(len(a))
    while len(open_):
        at = x[open_]
        ratio[open_] *= (df[open_] - at) * (n_c[open_] - at) / ((at + 1) * (n[open_] - df[open_] - n_c[open_] + at + 1))
        total[open_] += ratio[open_]
        x[open_] += 1
        open_ = open_[ratio[open_] > 1e-17 * total[open_]]
    found = np.exp(np.minimum(first + np.log(total), 0))
    return np.where(found < LEAST, 0.0, found)


@F.pandas_udf(DoubleType())
def tail_probability(a: pd.Series, df: pd.Series, n_c: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(upper_tail(*[x.to_numpy() for x in (a, df, n_c, n)]))


def adjusted(p_values: DataFrame, tests: int) -> DataFrame:
    """``(p_value, q_value)`` of each distinct value in a ``p_value`` column, over ``tests`` tests.

    The tests not given must have larger values. The distinct values are sorted over all
    tasks. Each partition then works out its running counts and minima, and one row per
    partition carries them on to the others.
    """
    checkpoint_root(p_values.sparkSession)
    ordered = (p_values.groupBy("p_value").agg(F.count("*").alias("equal")).orderBy("p_value")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    up, down = Window.partitionBy("part").orderBy("p_value"), Window.partitionBy("part").orderBy(F.desc("p_value"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").agg(F.sum("equal").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    share = F.col("p_value") * F.lit(float(tests)) / (F.col("start") + F.sum("equal").over(up))
    shares = (ordered.join(F.broadcast(starts), "part").withColumn("share", share)
              .withColumn("least", F.min("share").over(down)))
    later = shares.groupBy("part").agg(F.min("share").alias("own")).select("part", F.min("own").over(after).alias("later"))
    return shares.join(F.broadcast(later), "part").select("p_value", F.least("least", "later", F.lit(1.0)).alias("q_value"))


def significant_terms(counts: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``(category, term, p_value, q_value)`` of every term that is typical of a category.

    ``counts`` is a count table. Every term counts as tested against every category, even
    where it does not occur. A term no more common in a category than in the corpus has a
    probability near or above one half, which no correction can make significant.
    """
    checkpoint_root(counts.sparkSession)
    inputs = scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))
    a, df, n_c, n = (F.col(c).cast("decimal(19,0)") for c in ("a", "df", "n_c", "n"))
    pairs = (inputs.where(a * n > df * n_c)
             .select("category", "term", tail_probability("a", "df", "n_c", "n").alias("p_value"))
             .where(F.col("p_value") <= false_discoveries).checkpoint())
    tests = counts.agg(F.count_distinct("term") * F.count_distinct(F.when(F.col("kind") == "c", F.col("category")))).first()[0]
    return (pairs.join(adjusted(pairs.select("p_value"), tests), "p_value").where(F.col("q_value") <= false_discoveries)
            .select("category", "term", "p_value", "q_value"))
