"""One-against-rest chi-square scores of (term, category) pairs.

For a term t and category c, with n documents in all and n_c in c:

    a  = documents of c holding t          b = df - a      (other documents holding t)
    df = documents of any category with t  c = n_c - a     (documents of c without t)
                                           d = n - n_c - b (other documents without t)

    chi2 = n * (a*n - df*n_c)^2 / (df * (n - df) * n_c * (n - n_c))

which is the uncorrected 2x2 statistic (a*d - b*c = a*n - df*n_c). Only counted
pairs (a >= 1) are scored; a pair is undefined, and left out, when its term is
in every document or its category is the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A category's pairs are joined to its statistics in this many parts.
CATEGORY_PARTS = 64

# Exact integer products: a*n and df*(n-df) stay exact up to n of about 1e19.
_EXACT = "decimal(20,0)"


def chi_square(a: Column, df: Column, n_c: Column, n: Column) -> Column:
    """The chi-square score as a double, without integer overflow at any corpus size.

    The difference and the two denominator products are computed exactly in
    DECIMAL, then converted to double once each, so identical inputs always give
    identical scores.
    """
    a, df, n_c, n = (c.cast(_EXACT) for c in (a, df, n_c, n))
    diff = (a * n - df * n_c).cast("double")
    return (n.cast("double") * (diff * diff)
            / ((df * (n - df)).cast("double") * (n_c * (n - n_c)).cast("double")))


def with_term_totals(term_counts: DataFrame) -> DataFrame:
    """Adds ``df``, the sum of ``a`` over all rows of the same term.

    A window partitioned by term: a term has at most one row per category, so
    even the most common term is a small partition group.
    """
    return term_counts.withColumn(
        "df", F.sum("a").over(Window.partitionBy("term")).cast("bigint"))


def attach_term_frequency(term_counts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Adds ``df`` by looking each term up in a ``(term, df)`` table (an equi-join)."""
    return term_counts.join(frequencies.select("term", "df"), "term", "inner") \
        .select("term", "category", "a", "df")


def attach_category_size(term_counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds ``n_c``; pairs whose category has no size are dropped."""
    return join_by_category(term_counts, sizes.select("category", "n_c"))


def join_by_category(pairs: DataFrame, per_category: DataFrame) -> DataFrame:
    """Join pairs to one row per category, with each category dealt out by term.

    The small side repeats its rows once per part, so a category with most of the
    vocabulary does not end up in one task when the join has to shuffle.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(CATEGORY_PARTS - 1)))
    return (pairs.withColumn("_part", F.pmod(F.hash("term"), F.lit(CATEGORY_PARTS)))
            .join(per_category.withColumn("_part", parts), ["category", "_part"], "inner").drop("_part"))


def attach_corpus_size(term_counts: DataFrame, size: DataFrame) -> DataFrame:
    """Adds ``n`` from a one-row ``(n)`` table, as a scalar subquery."""
    return term_counts.withColumn("n", size.select("n").scalar())


def scoring_inputs(term_counts: DataFrame, stats: DataFrame) -> DataFrame:
    """``(term, category, a, df, n_c, n)`` for every counted pair with known statistics.

    ``df`` is taken over all of the term's rows before pairs without category
    statistics are dropped.
    """
    return join_by_category(with_term_totals(term_counts), stats.select("category", "n_c", "n"))


def contingency_table(inputs: DataFrame) -> DataFrame:
    """The 2x2 document counts of every pair, undefined ones included."""
    b = F.col("df") - F.col("a")
    return inputs.select(
        "category", "term", "a", b.alias("b"),
        (F.col("n_c") - F.col("a")).alias("c"),
        (F.col("n") - F.col("n_c") - b).alias("d"))


def is_defined(df: Column, n_c: Column, n: Column) -> Column:
    """Whether the score's denominator is positive; merged counts can also cancel to 0."""
    return (df < n) & (n_c < n) & (df > 0) & (n_c > 0)


def chi_square_scores(inputs: DataFrame) -> DataFrame:
    """``(category, term, chi2)`` for every pair with a defined score."""
    return (inputs.where(is_defined(F.col("df"), F.col("n_c"), F.col("n")) & (F.col("a") >= 1))
            .select("category", "term",
                    chi_square(F.col("a"), F.col("df"), F.col("n_c"), F.col("n")).alias("chi2")))


def undefined_score_pairs(inputs: DataFrame) -> DataFrame:
    """Counted pairs left unscored: the term is in every document or the category is all."""
    return (inputs.where((F.col("df") >= F.col("n")) | (F.col("n_c") >= F.col("n")))
            .select("category", "term", "a", "df", "n_c", "n"))
