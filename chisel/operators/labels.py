"""Categories whose label comes in several spellings.

Spellings are compared and merged on the count table, which has one record per label:
documents of different spellings are different documents, so their counts simply add up
and no text is read again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chisel.functions.text import WHITESPACE_CLASS, lowercase
from chisel.operators import counting, scoring


@F.pandas_udf(StringType())
def composed(labels: pd.Series) -> pd.Series:
    """Unicode composition (NFC), which Spark has no function for."""
    return labels.str.normalize("NFC")


def label_spellings(counts: DataFrame) -> DataFrame:
    """``(spelling, docs, category)`` of every label in a count table.

    Spellings are the same label if only case, Unicode composition, or white space and
    underscores tell them apart. ``category`` is the spelling with most documents, on a tie
    the first in code-point order. It is null for labels that consist of white space and
    underscores alone, which are no labels.
    """
    plain = F.regexp_replace(lowercase(composed(F.col("category"))), f"[{WHITESPACE_CLASS}_]+", " ")
    spelled = (counts.where("kind = 'c'").groupBy("category").agg(F.sum("docs").alias("docs"))
               .select(F.col("category").alias("spelling"), "docs", F.trim(plain).alias("label")))
    names = (spelled.where("label <> ''").groupBy("label")
             .agg(F.min(F.struct(-F.col("docs"), "spelling"))["spelling"].alias("category")))
    return spelled.join(names, "label", "left").select("spelling", "docs", "category")


def merge_labels(counts: DataFrame, spellings: DataFrame) -> DataFrame:
    """A count table with the spellings of each category added up.

    Documents whose label is no label leave all counts.
    """
    known = spellings.where("category is not null").select(F.col("spelling").alias("category"),
                                                           F.col("category").alias("merged"))
    merged = (scoring.join_by_category(counts.where("kind <> 'n'"), known)
              .select("kind", "term", F.col("merged").alias("category"), "docs"))
    return counting.with_corpus_record(counting.merge_counts(merged))
