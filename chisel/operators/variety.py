"""Term lists in which every term adds something: no two terms come from mostly the same documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.operators.selection import TOP_K
from chisel.operators.terms import Stopwords, term_rows
from chisel.plans.workspace import new_run_folder


def distinct_candidates(docs: DataFrame, stopwords: Stopwords, ranking: DataFrame, key: str) -> DataFrame:
    """The ranked terms ``(category, rank, term, chi2, df)``, but one only of those with the same documents.

    Terms with the same documents overlap the same terms, so none but the best of them can
    enter a list. Sets of documents are compared by their size and 128 bits of hashes.
    """
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), key)).alias(name) for seed, name in ((1, "one"), (2, "two"))]
    held = term_rows(docs, stopwords, (key,)).groupBy("term").agg(F.count("*").alias("df"), *digest)
    best = F.min(F.struct("rank", "term", "chi2")).alias("best")
    return ranking.join(held, "term").groupBy("category", "df", "one", "two").agg(best).select("category", "best.*", "df")


def overlapping_terms(docs: DataFrame, stopwords: Stopwords, lists: DataFrame, key: str) -> DataFrame:
    """``(category, rank, better)``: for terms of a list, the ranks of better ones that overlap them.

    Two terms overlap if over half of the documents with either have both. Of ``df`` documents
    each, that takes a common third of their sum, so terms of very unequal ``df`` are not paired.
    """
    def may_overlap(x: Column, y: Column) -> Column:
        return 2 * F.least(x["df"], y["df"]) > F.greatest(x["df"], y["df"])

    wanted = lists.select("term", F.col("category").alias("list"), "rank", "df")
    found = (term_rows(docs, stopwords, (key,)).join(wanted, "term").groupBy(key, "list")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "df"))).alias("found")))
    later = F.filter("found", lambda y: (y["rank"] > F.col("x.rank")) & may_overlap(F.col("x"), y))
    pairs = (found.select("list", "found", F.explode("found").alias("x")).select("list", "x", F.explode(later).alias("y"))
             .groupBy("list", F.col("x.rank").alias("better"), F.col("y.rank").alias("rank"))
             .agg(F.count("*").alias("both"), F.max(F.col("x.df") + F.col("y.df")).alias("total")))
    return (pairs.where(3 * F.col("both") > F.col("total")).groupBy(F.col("list").alias("category"), "rank")
            .agg(F.collect_list("better").alias("better")))


def choose(candidates: DataFrame, overlaps: DataFrame, k: int) -> DataFrame:
    """The candidates left when each category takes, from the best on, what overlaps nothing taken, up to ``k``."""
    def take(taken: Column, one: Column) -> Column:
        fits = (F.size(taken) < k) & ~F.coalesce(F.arrays_overlap(taken, one["better"]), F.lit(False))
        return F.when(fits, F.array_append(taken, one["rank"])).otherwise(taken)

    ordered = F.array_sort(F.collect_list(F.struct("rank", "better")))
    taken = (candidates.join(overlaps, ["category", "rank"], "left").groupBy("category").agg(ordered.alias("ordered"))
             .select("category", F.explode(F.aggregate("ordered", F.array().cast("array<bigint>"), take)).alias("rank")))
    return candidates.join(taken, ["category", "rank"], "left_semi")


def distinct_lists(docs: DataFrame, stopwords: Stopwords, ranking: DataFrame, k: int = TOP_K,
                   key: str = "line_id", batch: int | None = None) -> DataFrame:
    """``(category, place, rank, term, chi2)``: the ``k`` best terms of each category that do not overlap.

    ``ranking`` has every ``(category, rank, term, chi2)`` and ``key`` identifies a document. The
    best ``batch`` terms of each category, twice ``k`` by default, are looked at first. Categories
    whose lists are not full then go on with twice as many each time, until their ranking is used up.
    """
    spark, work = docs.sparkSession, new_run_folder(docs.sparkSession, "distinct-lists")
    batch = batch or 2 * k

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    waiting = saved(distinct_candidates(docs, stopwords, ranking, key), "candidates")
    lists, step = waiting.limit(0), 0
    while not waiting.isEmpty():
        place = F.row_number().over(Window.partitionBy("category").orderBy("rank"))
        new = saved(waiting.withColumn("place", place).where(F.col("place") <= batch << step).drop("place"), f"new-{step}")
        reached = new.groupBy("category").agg(F.max("rank").alias("reached"))
        tried = saved(new.unionByName(lists.join(reached, "category", "left_semi")), f"tried-{step}")
        chosen = choose(tried, overlapping_terms(docs, stopwords, tried, key), k)
        lists = saved(chosen.unionByName(lists.join(reached, "category", "left_anti")), f"lists-{step}")
        short = lists.groupBy("category").agg(F.count("*").alias("size")).where(F.col("size") < k).join(reached, "category")
        waiting = saved(waiting.join(short, "category").where(F.col("rank") > F.col("reached")).select(*new.columns), f"waiting-{step}")
        step += 1
    place = F.row_number().over(Window.partitionBy("category").orderBy("rank")).cast("bigint")
    return lists.select("category", place.alias("place"), "rank", "term", "chi2")
