"""Documents as sets of numbered dictionary terms, ready for training a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.operators.report import merged_dictionary
from chisel.operators.terms import Stopwords, term_rows


def numbered_dictionary(top: DataFrame) -> DataFrame:
    """``(term, number)`` of the terms in any category's list, from 0 in code-point order.

    The lists hold k terms per category, so one task can number them.
    """
    number = F.row_number().over(Window.orderBy("term")) - 1
    return merged_dictionary(top).select("term", number.cast("bigint").alias("number"))


def term_features(docs: DataFrame, stopwords: Stopwords, dictionary: DataFrame,
                  key: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``(*key, category, features)``: the ascending numbers of the terms each document holds.

    Documents without any keep their row with an empty array, and documents that share a
    key stay apart. All terms of a document come from one task, where they are gathered
    before the shuffle.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    found = (term_rows(rows, stopwords, ("_row", *key), with_document_marker=True)
             .join(dictionary, "term", "left")
             # The marker keeps a row for every document; other words are not needed.
             .where(F.col("number").isNotNull() | F.col("term").isNull()))
    return (found.groupBy("_row", *key, "category").agg(F.array_sort(F.collect_list("number")).alias("features"))
            .drop("_row"))
