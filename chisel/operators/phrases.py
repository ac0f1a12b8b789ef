"""Two-word phrases: neighbouring words that meet far more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.functions import text as T
from chisel.operators.terms import Stopwords
from chisel.plans.workspace import stored

# A phrase occurs at least this often, and chance explains its count with a probability under 0.1%.
MIN_OCCURRENCES = 5
MIN_LIKELIHOOD_RATIO = 10.83

# Joins the two words. It separates words in texts, so no single word contains it.
JOINT = "_"

_EXACT = "decimal(20,0)"


def word_pairs(docs: DataFrame, stopwords: Stopwords, keep: tuple[str, ...], distinct: bool = False) -> DataFrame:
    """One row ``(*keep, first, second)`` per two neighbouring words of a document that both count.

    Any delimiters may part them. Short pieces and stopwords do not count, and do not
    make neighbours of the words around them. With ``distinct`` each pair gives one row a
    document.
    """
    def counted(piece: Column) -> Column:
        counts = F.length(piece) >= T.MIN_TERM_LENGTH
        return F.when(counts & ~piece.isin(stopwords.literal) if stopwords.literal else counts, piece)

    pieces = F.transform(T.split_pieces(T.lowercase(F.col("text"))), counted)
    # Exploding a one-row array fixes the pieces, which would else be split again for each pair.
    pieced = docs.select(*keep, F.explode(F.array(pieces)).alias("pieces"))
    after = F.slice("pieces", F.lit(2), F.size("pieces"))
    pairs = F.filter(F.zip_with("pieces", after, lambda x, y: F.struct(x.alias("first"), y.alias("second"))),
                     lambda pair: pair["first"].isNotNull() & pair["second"].isNotNull())
    rows = pieced.select(*keep, F.explode(F.array_distinct(pairs) if distinct else pairs).alias("pair")).select(*keep, "pair.*")
    if stopwords.literal is None:
        for word in ("first", "second"):
            rows = rows.join(stopwords.table.withColumnRenamed("word", word), word, "left_anti")
    return rows.select(*keep, "first", "second")


def likelihood_ratio(k: Column, r: Column, s: Column, n: Column) -> Column:
    """G2 of the 2x2 table of pairs that have the first word or not, and the second word or not."""
    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen.cast("double") * n / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (cell(k, r, s) + cell(r - k, r, n - s) + cell(s - k, n - r, s) + cell(n - r - s + k, n - r, n - s))


def find_phrases(docs: DataFrame, stopwords: Stopwords) -> DataFrame:
    """``(first, second, phrase, occurrences, g2)`` of every phrase in the documents."""
    # Stored, so that the texts are split once and joins know how large the pairs are.
    pairs = stored(word_pairs(docs, stopwords, ()).groupBy("first", "second").agg(F.count("*").alias("k")), "word-pairs")
    firsts = pairs.groupBy("first").agg(F.sum("k").alias("r"))
    seconds = pairs.groupBy("second").agg(F.sum("k").alias("s"))
    total = pairs.agg(F.sum("k").alias("n")).scalar()
    k, r, s, n = (F.col(c) for c in "krsn")
    return (pairs.where(k >= MIN_OCCURRENCES).join(firsts, "first").join(seconds, "second").withColumn("n", total)
            .where(k.cast(_EXACT) * n.cast(_EXACT) > r.cast(_EXACT) * s.cast(_EXACT))
            .select("first", "second", F.concat_ws(JOINT, "first", "second").alias("phrase"), k.alias("occurrences"),
                    likelihood_ratio(k, r, s, n).alias("g2"))
            .where(F.col("g2") >= MIN_LIKELIHOOD_RATIO))


def count_phrases(docs: DataFrame, stopwords: Stopwords, phrases: DataFrame) -> DataFrame:
    """``t`` count records of the phrases: how many documents of each category hold them.

    Pairs are counted before the join, which never broadcasts them: Spark would judge them
    by the size of the compressed texts, and there are far more of them.
    """
    pairs = (word_pairs(docs, stopwords, ("category",), distinct=True)
             .groupBy("first", "second", "category").agg(F.count("*").alias("docs")))
    named = phrases.select("first", "second", F.col("phrase").alias("term"))
    return (pairs.join(named.hint("merge"), ["first", "second"])
            .select(F.lit("t").alias("kind"), "term", "category", "docs"))
