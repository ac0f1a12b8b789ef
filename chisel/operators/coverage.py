"""How many documents the first terms of each category's list reach, inside and outside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.operators.terms import Stopwords, term_rows
from chisel.plans.workspace import stored

# Longer lists, all categories taken together, are joined with a shuffle.
MAX_BROADCAST_TERMS = 200_000


def list_coverage(docs: DataFrame, stopwords: Stopwords, top: DataFrame, stats: DataFrame) -> DataFrame:
    """``(category, rank, term, covered_in, covered_out, share_in, share_out)`` of each top term.

    A document is covered by a list from the best rank among its terms on, so one row per
    document and list is enough, and ranks add up. ``stats`` has ``(category, n_c, n)``.
    """
    top = stored(top, "top-terms")
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    lists = top.select("term", F.col("category").alias("list"), "rank")
    # Left to itself, Spark may broadcast the documents' terms: it judges them by the size of the compressed texts.
    lists = F.broadcast(lists) if lists.count() <= MAX_BROADCAST_TERMS else lists.hint("merge")
    reached = (term_rows(rows, stopwords, ("_row",)).join(lists, "term")
               .groupBy("_row", "category", "list").agg(F.min("rank").alias("rank")))
    inside = F.col("category") == F.col("list")
    new = (reached.groupBy("list", "rank").agg(F.count_if(inside).alias("new_in"), F.count_if(~inside).alias("new_out"))
           .withColumnRenamed("list", "category"))
    so_far = Window.partitionBy("category").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    covered = [F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(name)
               for c, name in (("new_in", "covered_in"), ("new_out", "covered_out"))]
    return (top.join(new, ["category", "rank"], "left").select("category", "rank", "term", *covered)
            .join(stats, "category")
            .select("category", "rank", "term", "covered_in", "covered_out", (F.col("covered_in") / F.col("n_c")).alias("share_in"),
                    (F.col("covered_out") / (F.col("n") - F.col("n_c"))).alias("share_out")))
