"""The corpus statistics side file: corpus size and category sizes as tab-separated text.

    n<TAB><n>
    c<TAB><category><TAB><n_c>        (one line per category, in code-point order)

Fields that hold a tab, a quote or a line break are quoted CSV-style (quotes
doubled), so every label survives the round trip; all other labels are written
as they are; an empty label is written as ``""``. The file is small (one line
per category) and written by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chisel.sources.text_files import write_single_text_file

NULL_MARKER = "\u0000"

_CSV = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def side_file_lines(stats: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the side file for ``(category, n_c, n)`` rows."""
    total = stats.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"))
    header = total.select(F.lit(0).alias("section"), F.lit(None).cast("string").alias("category"),
                          F.to_csv(F.struct(F.lit("n"), F.col("n").cast("string")), _CSV)
                          .alias("line"))
    rows = stats.select(F.lit(1).alias("section"), "category",
                        F.to_csv(F.struct(F.lit("c"), "category", F.col("n_c").cast("string")),
                                 _CSV).alias("line"))
    order = Window.orderBy("section", "category")
    return header.unionByName(rows).select(
        F.row_number().over(order).alias("line_no"), "line")


def write_side_file(stats: DataFrame, path: str) -> None:
    """Write the statistics side file under ``path``, replacing it."""
    write_single_text_file(side_file_lines(stats), path)


def read_side_file(spark: SparkSession, path: str) -> DataFrame:
    """``(category, n_c, n)`` read back from a side file."""
    # Every field of the file is a value: an empty label is written as "" and must
    # not read back as null, so the null marker is a lone NUL, which no label is.
    fields = (spark.read.options(**_CSV).option("multiLine", "true")
              .option("nullValue", NULL_MARKER)
              .schema("tag string, f1 string, f2 string").csv(path))
    n = fields.where(F.col("tag") == "n").agg(F.max(F.col("f1").cast("bigint")).alias("n"))
    return (fields.where(F.col("tag") == "c")
            .select(F.col("f1").alias("category"), F.col("f2").cast("bigint").alias("n_c"),
                    F.coalesce(n.scalar(), F.lit(0)).cast("bigint").alias("n")))
