"""Saved counts: a Parquet table partitioned by kind, and the older text record format.

The Parquet table keeps every record exactly (nulls as nulls, any Unicode in
terms and labels) and lets a reader load only the kinds it needs: the ``kind``
partition filter prunes the other folders without opening them.

The text format has one record per line: the key as a JSON array
(``["t", term, category]``, ``["c", category]`` or ``["n"]``), a tab, and the
count as a decimal integer. Strings are JSON-escaped, so tabs and line breaks in
labels never break a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.functions import json as J
from chisel.operators.counting import COUNT_COLUMNS

KINDS = ("t", "c", "n")


def write_counts_table(counts: DataFrame, path: str) -> None:
    """Save a count table as Parquet partitioned by ``kind``, replacing ``path``."""
    counts.select(*COUNT_COLUMNS).write.mode("overwrite").partitionBy("kind").parquet(path)


def read_counts_table(spark: SparkSession, path: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Load saved counts, reading only the partitions of the given kinds."""
    schema = "term string, category string, docs bigint, kind string"
    table = (spark.read.schema(schema).option("basePath", path).parquet(path)
             .where(F.col("kind").isin(*kinds)))
    return table.select(*COUNT_COLUMNS)


def count_record_key(kind, term, category):
    return (F.when(kind == "t", F.to_json(F.array(kind, term, category)))
            .when(kind == "c", F.to_json(F.array(kind, category)))
            .when(kind == "n", F.to_json(F.array(kind))))


def count_record_lines(counts: DataFrame) -> DataFrame:
    """Count records as text lines: JSON key, tab, count."""
    key = count_record_key(F.col("kind"), F.col("term"), F.col("category"))
    return counts.select(F.concat(key, F.lit("\t"), F.col("docs").cast("string")).alias("value"))


def write_count_lines(counts: DataFrame, path: str) -> None:
    """Write count records as a folder of text part files, replacing ``path``."""
    count_record_lines(counts).write.mode("overwrite").option("lineSep", "\n").text(path)


def parse_count_lines(lines: DataFrame, value: str = "value",
                      keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Count record lines to ``(*keep, kind, term, category, docs)``; malformed lines give no row.

    A record splits at its first tab into a key, which must be exactly one JSON array
    of strings shaped ``["t", term, category]``, ``["c", category]`` or ``["n"]``,
    and a count, which must be a JSON integer. Repeated keys stay separate rows.
    """
    raw = F.col(value)
    tab = F.instr(raw, "\t")
    key = J.string_array(F.substring(raw, F.lit(1), tab - 1))
    count = J.strict_json_integer(F.expr(f"substring(`{value}`, instr(`{value}`, '\\t') + 1)"))
    parsed = lines.select(*keep, F.when(tab > 0, key).alias("_key"),
                          F.when(tab > 0, count).alias("docs"))
    tag, size = F.get(F.col("_key"), 0), F.size("_key")
    shaped = (((tag == "t") & (size == 3)) | ((tag == "c") & (size == 2))
              | ((tag == "n") & (size == 1)))
    return (parsed.where(shaped & F.col("docs").isNotNull())
            .select(*keep, tag.alias("kind"),
                    F.when(tag == "t", F.get(F.col("_key"), 1)).alias("term"),
                    F.when(tag == "t", F.get(F.col("_key"), 2))
                    .when(tag == "c", F.get(F.col("_key"), 1)).alias("category"),
                    "docs"))


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of count record text files (``line_id`` is not kept)."""
    return parse_count_lines(spark.read.text(path), keep=())

