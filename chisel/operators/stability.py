"""How surely a term belongs in its category's list, had other reviews of the same kind come in.

The corpus is drawn anew many times. In each draw a document counts as often as a Poisson
variable of mean 1 says, which is what drawing with replacement from a large corpus comes to.
The variable depends on the document's key and the draw alone, so that reruns agree and no
task needs to know of another. All draws are counted in one scan.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.operators import scoring, selection
from chisel.operators.terms import Stopwords, term_rows
from chisel.plans.workspace import stored

# With 200 draws, a share is off by over 0.1 in one of 200 cases at most.
DRAWS = 200

# Draws that are added up side by side in one row.
BLOCK = 50

# A document counts 0, 1, 2, ... times up to these chances, and never over 9 times.
CHANCES = list(accumulate(math.exp(-1) / math.factorial(times) for times in range(9)))

# Scores of a draw are taken to stay within so many standard deviations: one in a million does not.
DEVIATIONS = 5

# Most terms that are looked up in a broadcast table; with more of them, all terms are counted.
MAX_CONTENDERS = 1_000_000


def times_drawn(key: str, draw: Column) -> Column:
    """How often a draw holds the document with this key."""
    chance = F.pmod(F.xxhash64(key, draw), F.lit(1 << 32)) / float(1 << 32)
    # The first limits decide most cases, and the others are then not looked at.
    below = [(chance < limit, times) for times, limit in enumerate(CHANCES)]
    return reduce(lambda case, one: case.when(*one), below[1:], F.when(*below[0])).otherwise(len(CHANCES))


def contenders(inputs: DataFrame, k: int) -> DataFrame:
    """The terms that can be among the ``k`` best of some category in a draw; others need no counts there.

    ``inputs`` has ``(term, category, a, df, n_c, n)``. The square root of a score is a sum over
    the term's documents, each drawn on its own; that gives its deviation, and 1 more covers the
    draw's category sizes. A term is out if even its highest root stays below the lowest roots of
    ``k`` others. One in every document has no score in any draw.
    """
    share, others = F.col("n_c") / F.col("n"), F.col("df") - F.col("a")
    deviation = 1 + F.sqrt((F.col("a") * (1 - share) ** 2 + others * share ** 2) / (F.col("df") * share * (1 - share)))
    defined = inputs.where(scoring.is_defined(F.col("df"), F.col("n_c"), F.col("n")))
    roots = defined.select("category", "term", F.sqrt(scoring.chi_square(*map(F.col, ("a", "df", "n_c", "n")))).alias("root"),
                           (DEVIATIONS * deviation).alias("reach"))
    lowest = selection.top_terms(roots.select("category", "term", (F.col("root") - F.col("reach")).alias("chi2")), k)
    # Without a limit where a category has fewer terms than its list has places.
    limits = lowest.groupBy("category").agg(F.max(F.when(F.col("rank") == k, F.col("chi2"))).alias("limit"))
    return (scoring.join_by_category(roots, limits).where("limit is null or root + reach >= limit")
            .select("term").distinct())


def drawn_counts(docs: DataFrame, stopwords: Stopwords, key: str, draws: int, wanted: DataFrame | None = None) -> DataFrame:
    """``(draw, term, category, a, df)`` of every draw; a null term stands for the category's documents.

    With ``wanted``, a small table of terms, only these are counted.
    """
    numbers = [F.sequence(F.lit(at), F.lit(min(at + BLOCK, draws) - 1)) for at in range(0, draws, BLOCK)]
    times = F.array(*[F.transform(block, lambda draw: times_drawn(key, draw)) for block in numbers])
    rows = term_rows(docs.withColumn("_times", times), stopwords, ("_times",), with_document_marker=True)
    if wanted is not None:
        found = F.broadcast(wanted.select("term", F.lit(True).alias("_wanted")))
        rows = rows.join(found, "term", "left").where("term is null or _wanted")
    names = [f"_{at}" for at in range(min(BLOCK, draws))]
    counts = (rows.select("term", "category", F.posexplode("_times").alias("block", "times")).groupBy("block", "term", "category")
              .agg(*[F.sum(F.get("times", F.lit(at))).alias(name) for at, name in enumerate(names)]))
    # Scores take these counts and, from the rows without a term, the sizes: no text is split twice.
    counts = stored(counts, "drawn-counts")
    of_term = Window.partitionBy("block", "term")
    both = F.array(*[F.struct(F.col(name).alias("a"), F.sum(name).over(of_term).alias("df")) for name in names])
    return (counts.select("block", "term", "category", both.alias("both"))
            .select("block", "term", "category", F.posexplode("both").alias("at", "one")).where("one.a > 0")
            .select((F.col("block") * BLOCK + F.col("at")).alias("draw"), "term", "category", "one.a", "one.df"))


def rank_stability(docs: DataFrame, stopwords: Stopwords, top: DataFrame, k: int = selection.TOP_K,
                   key: str = "line_id", draws: int = DRAWS, inputs: DataFrame | None = None) -> DataFrame:
    """``(category, rank, term, kept)``: in what share of the draws a top term is among the ``k`` best again.

    ``key`` identifies a document. Each draw is scored and ranked by the rules of the list itself.
    With ``inputs``, the numbers that the scores of ``docs`` are made of, terms that cannot get
    into a list are not counted in the draws.
    """
    wanted = None if inputs is None else stored(contenders(inputs, k), "contenders")
    if wanted is not None and wanted.count() > MAX_CONTENDERS:
        wanted = None
    counts = drawn_counts(docs, stopwords, key, draws, wanted).withColumn("category", F.struct("draw", "category"))
    # The rows without a term have the draw's corpus size where others have their term's frequency.
    sizes = counts.where("term is null").select("category", F.col("a").alias("n_c"), F.col("df").alias("n"))
    inputs = scoring.join_by_category(counts.where("term is not null"), sizes)
    again = (selection.top_terms(scoring.chi_square_scores(inputs), k)
             .groupBy("category.category", "term").agg((F.count("*") / draws).alias("kept")))
    return (top.select("category", "rank", "term").join(again, ["category", "term"], "left")
            .select("category", "rank", "term", F.coalesce("kept", F.lit(0.0)).alias("kept")))
