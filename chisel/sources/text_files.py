"""Folders of text files read as numbered lines, and single ordered text files.

Line numbers are computed without sending a file through one task: every file
split is read in parallel, the lines of each split are counted, a small window
over the splits of each file turns those counts into offsets, and each line
adds its index within its split. Spark's text reader ends lines at LF, CR LF
or a lone CR, and keeps every other character.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chisel.plans.workspace import checkpoint_root


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString()


# Most file splits whose line offsets are broadcast to every task (about 250 bytes
# each); beyond it the offsets are joined with a shuffle.
MAX_BROADCAST_SPLITS = 200_000


def read_numbered_lines(spark: SparkSession, folder: str, relative_to: str | None = None,
                        recursive: bool = True) -> DataFrame:
    """``(file, line_no, value)``: every physical line of every file under ``folder``.

    ``file`` is the file's path relative to ``relative_to`` (default: the folder),
    ``line_no`` the 1-based line number within the file. Empty lines are rows too.
    """
    # Spark reports each file as an encoded URI whose scheme and authority may be
    # spelled differently from the folder's (file:/x versus file:///x), so only the
    # path parts are compared; the relative rest is then percent-decoded.
    base = urlparse(qualified_path(spark, relative_to or folder)).path.rstrip("/") + "/"
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(folder).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        "value")
    # Rows of one split are consecutive within a partition, so their ids are too.
    splits = raw.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_lines"),
                                                F.min("_row").alias("_first"))
    per_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_split", "_first",
                            F.coalesce(F.sum("_lines").over(per_file), F.lit(0)).alias("_offset"))
    # One row per file split: materialize it (a full pass that only counts lines) so
    # that its size is known, and broadcast it only when that size is bounded.
    checkpoint_root(spark)
    offsets = offsets.checkpoint(eager=True)
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["_path", "_split"], "inner")
    path_part = F.regexp_replace("_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rest = F.when(path_part.startswith(base), F.substring(path_part, len(base) + 1, 1 << 30))
    # url_decode reads '+' as a space, so a literal '+' is protected first.
    relative = F.coalesce(F.url_decode(F.replace(rest, F.lit("+"), F.lit("%2B"))), F.col("_path"))
    return numbered.select(
        relative.alias("file"),
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value")


def write_single_text_file(lines: DataFrame, path: str, order: str = "line_no",
                           text: str = "line") -> None:
    """Write ``lines`` as one UTF-8 text file under ``path``, in ``order``, replacing it.

    For small outputs such as reports and side files: the rows go to one task.
    Each line ends with a line feed. A ``_SUCCESS`` marker shows a complete write.
    """
    (lines.repartition(1).sortWithinPartitions(order).select(text)
     .write.mode("overwrite").option("lineSep", "\n").text(path))


def withdraw_text_file(spark: SparkSession, path: str) -> None:
    """Replace the file at ``path`` by an empty one without a ``_SUCCESS`` marker."""
    (spark.createDataFrame([], "line string").write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path))


def read_single_text_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a text file written by :func:`write_single_text_file`.

    Only a line feed ends a line, so a carriage return in a label survives.
    """
    whole = spark.read.text(path, wholetext=True).where("value <> ''")
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return (whole.select(F.posexplode(lines).alias("at", "line"))
            .select((F.col("at") + 1).cast("bigint").alias("line_no"), "line"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder (recursively). Callers pass only paths they created."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
