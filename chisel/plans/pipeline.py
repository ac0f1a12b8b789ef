"""Chi-square term selection as lazy DataFrame plans, single-pass or staged.

Single pass: documents -> one aggregation of counts at three grains -> per-term
totals (window by term) -> category statistics (broadcast-sized join) -> scores
-> top k per category (WindowGroupLimit before the shuffle) -> report lines.

Staged, as two jobs with saved output in between: a count job saves the counts table,
a statistics job writes the small side file from the ``c`` and ``n`` records,
and a scoring job reads only the ``t`` records and the side file. Each stage's
output is complete when Spark's ``_SUCCESS`` marker is present, which lets a
stopped run resume without repeating finished stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.operators import counting, report, scoring, selection
from chisel.operators.documents import review_documents
from chisel.operators.terms import Stopwords, load_stopwords
from chisel.sources import counts as saved
from chisel.sources import stats as side
from chisel.sources.text_files import (
    is_complete,
    list_children,
    read_single_text_file,
    withdraw_text_file,
    write_single_text_file,
)
from chisel.plans.workspace import new_run_folder, stored

TOP_K = selection.TOP_K


def scores_from_counts(counts: DataFrame) -> DataFrame:
    """``(category, term, chi2)`` from a count table with ``t``, ``c`` and ``n`` records."""
    inputs = scoring.scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))
    return scoring.chi_square_scores(inputs)


def stored_counts(docs: DataFrame, stopwords: Stopwords) -> DataFrame:
    """The counts of a document table, stored so that every text is split once however often they are used."""
    return counting.with_corpus_record(stored(counting.count_pairs(docs, stopwords), "counts"))


def top_terms_of_documents(docs: DataFrame, stopwords: Stopwords, k: int = TOP_K) -> DataFrame:
    """``(category, rank, term, chi2)``: the k most distinctive terms of each category."""
    return selection.top_terms(scores_from_counts(stored_counts(docs, stopwords)), k)


def report_of_documents(docs: DataFrame, stopwords: Stopwords, k: int = TOP_K) -> DataFrame:
    """``(line_no, line)`` of the report for a document table, with nothing stored in between."""
    return report.report_lines(selection.top_terms(scores_from_counts(counting.count_documents(docs, stopwords)), k))


def merged_shard_counts(shards: list[DataFrame], stopwords: Stopwords) -> DataFrame:
    """Count each shard of review lines on its own and add the partial counts per key.

    The result equals the counts of all shards' lines together, whatever the cut:
    every count is a number of documents, and documents are never split.
    """
    partials = [counting.count_documents(review_documents(shard, keep=()), stopwords)
                for shard in shards]
    return counting.merge_counts(*partials)


def read_stopword_file(spark: SparkSession, path: str) -> Stopwords:
    """Stopwords from a text file, one word per line."""
    return Stopwords.of(load_stopwords(spark.read.text(path)))


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every review file under ``path`` (local or distributed storage)."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


# ---------------------------------------------------------------- staged jobs


def run_count_job(lines: DataFrame, stopwords: Stopwords, counts_path: str) -> None:
    """Stage 1: parse review lines, count documents at three grains, save the counts."""
    docs = review_documents(lines, keep=())
    saved.write_counts_table(counting.count_documents(docs, stopwords), counts_path)


def run_corpus_stats_job(spark: SparkSession, counts_path: str, stats_path: str) -> DataFrame:
    """Stage 2: corpus and category sizes from the saved ``c`` and ``n`` records only.

    Writes the side file and returns the run summary ``(n, categories)``.
    """
    stats = counting.corpus_stats(saved.read_counts_table(spark, counts_path, kinds=("c", "n")))
    side.write_side_file(stats, stats_path)
    return run_summary_of_stats(side.read_side_file(spark, stats_path))


def run_summary_of_stats(stats: DataFrame) -> DataFrame:
    """``(n, categories)`` of a statistics table, 0 and 0 when it is empty."""
    return stats.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"),
                     F.count(F.lit(1)).cast("bigint").alias("categories"))


def run_scoring_job(spark: SparkSession, counts_path: str, stats_path: str, report_path: str,
                    k: int = TOP_K) -> None:
    """Stage 3: score the saved ``t`` records with the side file, keep the top k, write the report."""
    terms = counting.term_counts(saved.read_counts_table(spark, counts_path, kinds=("t",)))
    inputs = scoring.scoring_inputs(terms, side.read_side_file(spark, stats_path))
    top = selection.top_terms(scoring.chi_square_scores(inputs), k)
    write_single_text_file(report.report_lines(top), report_path)


@dataclass(frozen=True)
class RunLayout:
    """Where one staged run keeps its stage outputs. Each stage writes a new attempt folder."""

    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def stats(self) -> str:
        return f"{self.root}/stats"

    @property
    def report(self) -> str:
        return f"{self.root}/report"


def _complete_attempt(spark: SparkSession, stage_folder: str) -> str | None:
    done = [name for name in list_children(spark, stage_folder)
            if is_complete(spark, f"{stage_folder}/{name}")]
    return f"{stage_folder}/{done[-1]}" if done else None


def _new_attempt(stage_folder: str) -> str:
    import time
    import uuid
    return f"{stage_folder}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def resume_term_selection(spark: SparkSession, lines: DataFrame | None, stopwords_path: str,
                          work_folder: str, report_path: str, k: int = TOP_K) -> DataFrame:
    """Run or resume a staged run in ``work_folder``; returns the report read back.

    A stage whose output has a complete attempt is not repeated; otherwise it is
    redone into a new attempt folder, never mixed with partial output of an
    earlier attempt. Once a stage is redone, every later stage is redone too.
    ``lines`` is only scanned when the counts have to be made. The report is kept in
    the work folder as well; one that an earlier run left at ``report_path`` is
    withdrawn before the first stage.
    """
    layout = RunLayout(work_folder)
    counts_path = _complete_attempt(spark, layout.counts)
    redo = counts_path is None
    report_attempt = _complete_attempt(spark, layout.report)
    if report_attempt is None or redo:
        withdraw_text_file(spark, report_path)
    if redo:
        if lines is None:
            raise ValueError("the saved counts are incomplete and no input lines were given")
        counts_path = _new_attempt(layout.counts)
        run_count_job(lines, read_stopword_file(spark, stopwords_path), counts_path)
    stats_path = None if redo else _complete_attempt(spark, layout.stats)
    if stats_path is None:
        redo = True
        stats_path = _new_attempt(layout.stats)
        run_corpus_stats_job(spark, counts_path, stats_path)
    if redo or report_attempt is None:
        report_attempt = _new_attempt(layout.report)
        run_scoring_job(spark, counts_path, stats_path, report_attempt, k)
    write_single_text_file(read_single_text_file(spark, report_attempt), report_path)
    return read_single_text_file(spark, report_path)


def run_summary_of_run(spark: SparkSession, work_folder: str) -> DataFrame | None:
    """``(n, categories)`` of a staged run's saved statistics; None before they are complete."""
    stats_path = _complete_attempt(spark, RunLayout(work_folder).stats)
    if stats_path is None:
        return None
    return run_summary_of_stats(side.read_side_file(spark, stats_path))


def term_selection_job(spark: SparkSession, input_path: str, report_path: str,
                       stopwords_path: str, k: int = TOP_K,
                       work_folder: str | None = None) -> DataFrame:
    """End-to-end staged term selection over a folder of JSON-lines review files.

    Uses a fresh working folder per run (or ``work_folder`` when given, which must
    be new); counts, then the side file, then the report are saved in order, and
    the first failing stage stops the run with its error before any report is
    written. Returns the report read back.
    """
    work = work_folder or new_run_folder(spark, "term-selection")
    return resume_term_selection(spark, read_review_files(spark, input_path), stopwords_path,
                                 work, report_path, k)


def term_selection_single_pass(spark: SparkSession, input_path: str, report_path: str,
                               stopwords_path: str, k: int = TOP_K) -> DataFrame:
    """The same report from one job: no counts or statistics are saved in between."""
    withdraw_text_file(spark, report_path)
    docs = review_documents(read_review_files(spark, input_path), keep=())
    stopwords = read_stopword_file(spark, stopwords_path)
    write_single_text_file(report_of_documents(docs, stopwords, k), report_path)
    return read_single_text_file(spark, report_path)


def incremental_term_selection(new_counts: DataFrame, earlier_counts: DataFrame,
                               saved_counts_path: str, report_path: str,
                               k: int = TOP_K) -> DataFrame:
    """Add a new batch's counts to earlier counts, save them, and report on all of them."""
    spark = new_counts.sparkSession
    saved.write_counts_table(counting.merge_counts(new_counts, earlier_counts), saved_counts_path)
    merged = saved.read_counts_table(spark, saved_counts_path)
    top = selection.top_terms(scores_from_counts(merged), k)
    write_single_text_file(report.report_lines(top), report_path)
    return read_single_text_file(spark, report_path)
