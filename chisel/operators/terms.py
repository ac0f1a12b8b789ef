"""Documents to terms: tokens, stopword removal, per-document term sets.

A term counts once per document (document frequency, not term frequency), so
each document's tokens are de-duplicated inside its own row with
``array_distinct`` before anything is exploded or shuffled.

Stopwords come in a :class:`Stopwords` value. A list of known, bounded size is
inlined as a literal set and tested inside the tokenizing expression; a larger
one stays a table and is removed with a join, which Spark broadcasts when its
measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.functions import text as T

# Largest stopword list inlined as a literal; beyond it stopwords are joined.
MAX_LITERAL_STOPWORDS = 50_000


@dataclass(frozen=True)
class Stopwords:
    """A stopword set: the ``word`` table, plus the words themselves when few enough."""

    table: DataFrame
    words: tuple[str, ...] | None

    @classmethod
    def of(cls, table: DataFrame, max_literal: int = MAX_LITERAL_STOPWORDS) -> "Stopwords":
        """Wrap a one-column ``word`` table; inline it when it has at most ``max_literal`` rows."""
        probe = [r[0] for r in table.select("word").limit(max_literal + 1).collect()]
        words = tuple(sorted(probe)) if len(probe) <= max_literal else None
        return cls(table.select("word"), words)

    @classmethod
    def from_list(cls, spark, words) -> "Stopwords":
        distinct = tuple(sorted(set(words)))
        table = spark.createDataFrame([(w,) for w in distinct], "word string")
        return cls(table, distinct)

    @property
    def literal(self) -> list[str] | None:
        return list(self.words) if self.words is not None else None

    @cached_property
    def terms_of_text(self) -> Column:
        """Distinct terms of the column ``text``, without the inlined stopwords.

        It is built once, as handing hundreds of words to Spark takes about as long as
        counting a small file.
        """
        return T.candidate_terms(F.col("text"), self.literal)


def load_stopwords(lines: DataFrame, value: str = "value") -> DataFrame:
    """Stopword file lines to distinct words: strip white space, lowercase, skip blanks."""
    word = T.lowercase(T.strip_whitespace(F.col(value)))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def lowercase_text(docs: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return docs.select(*keep, T.lowercase(F.col("text")).alias("text_lower"))


def split_tokens(lowered: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per non-empty piece of the lowercased text, ``pos`` 1-based in text order."""
    return (lowered.select(*keep, F.posexplode(T.split_pieces(F.col("text_lower"))))
            .select(*keep, (F.col("pos") + 1).cast("bigint").alias("pos"),
                    F.col("col").alias("token")))


def tokenize(docs: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token of at least two code points, ``pos`` 1-based among kept tokens."""
    return (docs.select(*keep, F.posexplode(T.tokens(F.col("text"))))
            .select(*keep, (F.col("pos") + 1).cast("bigint").alias("pos"),
                    F.col("col").alias("token")))


def remove_stopwords(token_rows: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Token rows whose token is not a stopword; positions are kept as they were."""
    if stopwords.literal is not None:
        return token_rows.where(~F.col("token").isin(stopwords.literal))
    return token_rows.join(stopwords.table.withColumnRenamed("word", "token"),
                           "token", "left_anti").select(*token_rows.columns)


def document_term_sets(docs: DataFrame, stopwords: Stopwords,
                       key: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per document with its distinct terms sorted by code point.

    Documents without terms keep their row with an empty array, and documents that
    share a key stay apart.
    """
    if stopwords.literal is not None:
        terms = F.array_sort(stopwords.terms_of_text)
        return docs.select(*key, "category", terms.alias("terms"))
    # The row number comes before the explode, so that all terms of a document share it.
    exploded = docs.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *key, "category", F.explode_outer(T.candidate_terms(F.col("text"), None)).alias("term"))
    flagged = exploded.join(stopwords.table.withColumnRenamed("word", "term")
                            .withColumn("_stop", F.lit(True)), "term", "left")
    kept = F.when(F.col("_stop").isNull(), F.col("term"))
    return (flagged.groupBy("_row", *key, "category")
            .agg(F.array_sort(F.collect_set(kept)).alias("terms")).drop("_row"))


def term_rows(docs: DataFrame, stopwords: Stopwords, keep: tuple[str, ...] = (),
              with_document_marker: bool = False) -> DataFrame:
    """One row per (document, distinct term): ``(*keep, category, term)``.

    With ``with_document_marker`` every document also gives one row whose term is
    null, so that a single aggregation counts documents per category as well as
    documents per term and category, and term-less documents still count.
    """
    distinct_terms = stopwords.terms_of_text
    if with_document_marker:
        distinct_terms = F.concat(distinct_terms, F.array(F.lit(None).cast("string")))
    # explode_outer: Spark adds no size() > 0 filter before it, which would run the
    # tokenizer a second time; an empty array gives one null row, dropped below.
    rows = docs.select(*keep, "category", F.explode_outer(distinct_terms).alias("term"))
    if not with_document_marker:
        rows = rows.where(F.col("term").isNotNull())
    if stopwords.literal is None:
        rows = rows.join(stopwords.table.withColumnRenamed("word", "term"), "term", "left_anti") \
            .select(*keep, "category", "term")
    return rows


def document_terms(docs: DataFrame, stopwords: Stopwords,
                   keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per document and distinct term; documents without terms give none."""
    return term_rows(docs, stopwords, keep=keep)


def word_rows(docs: DataFrame, words: Stopwords) -> DataFrame:
    """One row ``(category, term)`` per document and distinct term that is one of ``words``."""
    found = T.tokens(F.col("text"))
    if words.literal is not None:
        found = F.filter(found, lambda token: token.isin(words.literal))
    rows = docs.select("category", F.explode(F.array_distinct(found)).alias("term"))
    if words.literal is None:
        rows = rows.join(words.table.withColumnRenamed("word", "term"), "term", "left_semi")
    return rows
