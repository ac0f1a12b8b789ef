"""Named queries over a folder of Parquet tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.llm import decontamination, languages, licenses, mixing, pages, repeats, shingles, simhash, toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix of sources takes from every document."""
    return mixing.mix_sources(table(spark, root, "documents"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once long repeated passages are cut."""
    cut = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def _share(modulus: int) -> Column:
    """Which of ``modulus`` equal shares a document falls into, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents = table(spark, root, "documents")
    scores = toxicity.toxicity_scores(documents, table(spark, root, "labels"), learn_from=_share(5) != 0)
    return scores.select("doc_id", (_share(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learnt from two thirds of the labelled ones."""
    found = languages.detect_languages(table(spark, root, "documents"), learn_from=_share(3) != 1)
    return found.select("doc_id", (_share(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return (pages.extract_pages(table(spark, root, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, with their licence family."""
    return licenses.license_notices(table(spark, root, "documents"))


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document that shares most word shingles with others, and whether it stays."""
    return (shingles.shingle_components(table(spark, root, "documents"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
