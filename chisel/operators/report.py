"""The text report: one line per category, then the merged dictionary line.

    <category> term:score term:score ...      (categories in code-point order)
    ...
    term term term ...                          (sorted distinct top terms, always last)

Everything here works on the top-k rows, at most k per category, so grouping a
category's terms into one line or the dictionary into one row is bounded by
k times the number of categories, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions.format import term_score_pair


def merged_dictionary(top: DataFrame) -> DataFrame:
    """Distinct terms over all categories' top-term lists."""
    return top.select("term").distinct()


def category_order(top: DataFrame) -> DataFrame:
    """``(category, position)``: 1-based place in code-point order of the reported categories."""
    categories = top.select("category").distinct()
    return categories.select(
        "category",
        F.row_number().over(Window.orderBy("category")).cast("bigint").alias("position"))


def _category_line(terms: Column) -> Column:
    """The category, then ``term:score`` pairs in rank order; ``terms`` are rows of the group."""
    pairs = F.array_sort(F.collect_list(terms))
    return F.concat_ws(" ", F.first("category"), F.transform(pairs, lambda s: s["p"]))


def _dictionary_line(term: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(term)), " ")


def _ranked_pair() -> Column:
    return F.struct("rank", term_score_pair(F.col("term"), F.col("chi2")).alias("p"))


def category_lines(top: DataFrame) -> DataFrame:
    """``(category, line)``: the category, then ``term:score`` pairs in rank order."""
    return top.groupBy("category").agg(_category_line(_ranked_pair()).alias("line"))


def dictionary_line(top: DataFrame) -> DataFrame:
    """One row: every dictionary term sorted by code point, joined by spaces ('' if none)."""
    return top.agg(_dictionary_line(F.col("term")).alias("line"))


def report_lines(top: DataFrame) -> DataFrame:
    """``(line_no, line)``: category lines in code-point order, the dictionary line last.

    With no scored pair at all the report is a single empty line. Both kinds of line come
    from one grouping, so that Spark scores and ranks the terms once.
    """
    in_dictionary = F.col("section") == 1
    # One row without a term, so that the dictionary line is there even when no term is.
    none = top.sparkSession.range(1).select(F.lit(1).alias("section"))
    lines = (top.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("section"), "category", "rank", "term", "chi2")
             .unionByName(none, allowMissingColumns=True)
             .withColumn("category", F.when(~in_dictionary, F.col("category")))
             .groupBy("section", "category")
             .agg(_category_line(F.when(~in_dictionary, _ranked_pair())).alias("terms"),
                  _dictionary_line(F.when(in_dictionary, F.col("term"))).alias("dictionary")))
    order = Window.orderBy("section", "category")
    return lines.select(F.row_number().over(order).cast("bigint").alias("line_no"),
                        F.when(in_dictionary, F.col("dictionary")).otherwise(F.col("terms")).alias("line"))
