"""Terms that a category uses more and more over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions import json as J
from chisel.operators.documents import LABEL_FIELD, TEXT_FIELD, has_label, parse_once
from chisel.operators.scoring import join_by_category
from chisel.operators.terms import Stopwords, term_rows

TIME_FIELD = "unixReviewTime"

# Seconds since 1970 at the start of year 1 and the end of year 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799

_EXACT = "decimal(20,0)"


def dated_documents(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(category, text, year)`` of labelled reviews whose time is a whole number of seconds.

    The year is the calendar year in UTC. Times that are strings or written with a fraction
    or exponent, and years beyond 1 to 9999, give no document.
    """
    parsed = parse_once(lines, value, [LABEL_FIELD, TEXT_FIELD, TIME_FIELD], ()).where(F.col("_r").isNotNull())
    time = F.col("_r")[TIME_FIELD]
    seconds = F.when(J.variant_type(time) == "BIGINT", F.variant_get(time, "$", "bigint"))
    text = J.string_or_number_text(F.col("_r")[TEXT_FIELD], F.col("_line"), TEXT_FIELD)
    return (parsed.select(J.string_value(F.col("_r")[LABEL_FIELD]).alias("category"),
                          F.coalesce(text, F.lit("")).alias("text"), seconds.alias("seconds"))
            .where(has_label(F.col("category")) & F.col("seconds").between(FIRST_SECOND, LAST_SECOND))
            .select("category", "text",
                    F.year(F.date_from_unix_date(F.floor(F.col("seconds") / 86400).cast("int"))).cast("bigint").alias("year")))


def trend(a: Column, s: Column, n: Column, m: Column, q: Column) -> Column:
    """The Cochran-Armitage statistic of a term's share over the years; null if it is undefined.

    ``a`` of ``n`` documents hold the term; ``s`` and ``m`` are the sums of their years, and
    ``q`` is the sum of all squared years. Differences are exact, so large sums do not cancel.
    """
    a, s, n, m, q = (c.cast(_EXACT) for c in (a, s, n, m, q))
    spread = (a * (n - a)).cast("double") * (n * q - m * m).cast("double")
    return F.when(spread > 0, F.sqrt(n.cast("double")) * (n * s - a * m).cast("double") / F.sqrt(spread))


def rising_terms(docs: DataFrame, stopwords: Stopwords, k: int) -> DataFrame:
    """``(category, rank, term, trend)``: the k terms of each category with the strongest rise.

    One pass gives the counts and year sums of terms and categories alike. Trends that agree
    to nine decimals rank in code-point order of their terms.
    """
    year = F.col("year")
    sums = (term_rows(docs, stopwords, ("year",), with_document_marker=True).groupBy("term", "category")
            .agg(F.count("*").alias("a"), F.sum(year).alias("s"), F.sum(year * year).alias("q"),
                 F.max(F.col("term").isNull()).alias("whole")))
    whole = sums.where("whole").select("category", F.col("a").alias("n"), F.col("s").alias("m"), F.col("q").alias("all_q"))
    trends = (join_by_category(sums.where("not whole").select("term", "category", "a", "s"), whole)
              .select("category", "term", trend(*[F.col(c) for c in ("a", "s", "n", "m", "all_q")]).alias("trend"))
              .where("trend > 0"))
    best = Window.partitionBy("category").orderBy(F.round("trend", 9).desc(), "term")
    return (trends.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(k))
            .select("category", F.col("rank").cast("bigint").alias("rank"), "term", "trend"))
