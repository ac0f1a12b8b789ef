"""Document counts at three grains, as one table of tagged count records.

``kind`` is ``t`` for (term, category) -> documents of the category holding the
term, ``c`` for category -> documents of the category, and ``n`` for the whole
corpus. All three come from one scan and one aggregation: every document emits
its distinct terms plus one marker row with a null term, and a single
``groupBy(term, category)`` with map-side partial aggregation counts both.
Hot terms and hot categories are combined within each task before the shuffle,
so skew in the data does not reach a single reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.operators.terms import Stopwords, term_rows, word_rows

COUNT_SCHEMA = "kind string, term string, category string, docs bigint"
COUNT_COLUMNS = ["kind", "term", "category", "docs"]


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row ``n``: the number of documents, term-less ones included; 0 when empty."""
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def category_sizes(docs: DataFrame) -> DataFrame:
    """Documents per category (exact labels)."""
    return docs.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n_c"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Corpus size and number of distinct categories, as one row."""
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                    F.count_distinct("category").cast("bigint").alias("categories"))


def term_category_counts(docs: DataFrame, stopwords: Stopwords) -> DataFrame:
    """``(term, category, a)``: documents of the category whose term set holds the term."""
    return (term_rows(docs, stopwords).groupBy("term", "category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("a")))


def term_document_frequency(docs: DataFrame, stopwords: Stopwords) -> DataFrame:
    """``(term, df)``: documents of any category whose term set holds the term."""
    return (term_rows(docs, stopwords).groupBy("term")
            .agg(F.count(F.lit(1)).cast("bigint").alias("df")))


def count_documents(docs: DataFrame, stopwords: Stopwords, example: str | None = None) -> DataFrame:
    """All counts as tagged records ``(kind, term, category, docs)``.

    The ``n`` record is present only when there is at least one document. With
    ``example``, the name of a key column, records also carry as ``example`` the lowest
    key among the documents they count.
    """
    return with_corpus_record(count_pairs(docs, stopwords, example))


def count_pairs(docs: DataFrame, stopwords: Stopwords, example: str | None = None) -> DataFrame:
    """The ``t`` and ``c`` records of :func:`count_documents`, from one pass.

    Spark may split the texts anew for every use of the result, as filters of one use move
    below the aggregation. Who uses it more than once should store it first.
    """
    keep = () if example is None else (example,)
    lowest = [F.min(key).alias("example") for key in keep]
    # The kind is read from an aggregate output, not from the grouping key: a filter
    # on a grouping key would be pushed below the aggregation and split it into one
    # tokenizing scan per kind, while this way every kind shares one aggregation. The
    # marker comes first, as in the records below: Spark only shares an aggregation whose
    # functions are in the same order.
    grouped = (term_rows(docs, stopwords, keep, with_document_marker=True)
               .groupBy("term", "category")
               .agg(F.max(F.col("term").isNull()).alias("_marker"),
                    F.count(F.lit(1)).cast("bigint").alias("docs"), *lowest))
    return grouped.select(
        F.when(F.col("_marker"), F.lit("c")).otherwise(F.lit("t")).alias("kind"),
        "term", "category", "docs", *["example" for _ in keep])


def with_corpus_record(pairs: DataFrame) -> DataFrame:
    """Adds the ``n`` record, the sum of the ``c`` records, to a table of ``t`` and ``c`` records."""
    total = (pairs.where(F.col("kind") == "c")
             .agg(F.sum("docs").cast("bigint").alias("docs"))
             .where(F.col("docs") > 0)
             .select(F.lit("n").alias("kind"), F.lit(None).cast("string").alias("term"),
                     F.lit(None).cast("string").alias("category"), "docs"))
    return pairs.unionByName(total, allowMissingColumns=True)


def with_corpus_parts(pairs: DataFrame) -> DataFrame:
    """Adds one ``n`` record for every ``c`` record, in the same pass.

    :func:`merge_counts` adds them up to the size of the corpus.
    """
    part = F.struct(F.lit("n").alias("kind"), F.lit(None).cast("string").alias("term"),
                    F.lit(None).cast("string").alias("category"), "docs")
    own = F.struct(*COUNT_COLUMNS)
    return pairs.select(F.inline(F.when(F.col("kind") == "c", F.array(own, part)).otherwise(F.array(own))))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Add count tables per (kind, term, category); null keys match null keys."""
    union = reduce(lambda left, right: left.unionByName(right),
                   [t.select(*COUNT_COLUMNS) for t in tables])
    return (union.groupBy("kind", "term", "category")
            .agg(F.sum("docs").cast("bigint").alias("docs")))


def subtract_counts(counts: DataFrame, gone: DataFrame) -> DataFrame:
    """Take counts out of a count table; keys with no documents left vanish."""
    return merge_counts(counts, gone.withColumn("docs", -F.col("docs"))).where(F.col("docs") > 0)


def count_words(docs: DataFrame, words: Stopwords) -> DataFrame:
    """The ``t`` records of the given words alone."""
    return (word_rows(docs, words).groupBy("term", "category").agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
            .select(F.lit("t").alias("kind"), *COUNT_COLUMNS[1:]))


def term_counts(counts: DataFrame) -> DataFrame:
    """The ``t`` records as ``(term, category, a)``."""
    return counts.where(F.col("kind") == "t").select("term", "category",
                                                     F.col("docs").alias("a"))


def term_totals(counts: DataFrame) -> DataFrame:
    """``(term, df)`` from the ``t`` records of a count table."""
    return (term_counts(counts).groupBy("term")
            .agg(F.sum("a").cast("bigint").alias("df")))


def corpus_total(counts: DataFrame) -> DataFrame:
    """One row ``n``, the sum of the ``n`` records of a count table; 0 without any."""
    return counts.where(F.col("kind") == "n").agg(
        F.coalesce(F.sum("docs"), F.lit(0)).cast("bigint").alias("n"))


def corpus_stats(counts: DataFrame) -> DataFrame:
    """``(category, n_c, n)`` from the ``c`` and ``n`` records of a count table.

    Records with the same key are added. ``n`` is attached to every category row as
    a scalar subquery (one value, computed once).
    """
    return (counts.where(F.col("kind") == "c")
            .groupBy("category").agg(F.sum("docs").cast("bigint").alias("n_c"))
            .select("category", "n_c", corpus_total(counts).scalar().alias("n")))
