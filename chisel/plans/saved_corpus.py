"""Saved counts of a corpus that outlive the run, and the changes they allow.

Counts can be brought up to date without reading the whole corpus again: a faulty file
is counted once more and taken out, and an edited stopword file costs at most a search
for the words that left it. For both, the counts must remember how they were made, so a
version keeps three tables together: the counts, the stopwords they were made with, and
the files withdrawn from them.

Every change writes a new version into a folder of its own. A version counts once its
last table is complete, so a job that stops half way leaves the version before it in
force and can simply be run again. One job at a time may change a corpus.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.operators import counting, report, selection
from chisel.operators.documents import review_documents
from chisel.operators.terms import Stopwords
from chisel.plans.pipeline import TOP_K, scores_from_counts
from chisel.plans.workspace import stored
from chisel.sources import counts as saved
from chisel.sources.text_files import is_complete, list_children, write_single_text_file


@dataclass(frozen=True)
class SavedCorpus:
    """The saved counts under ``folder``, on storage that every executor can reach."""

    spark: SparkSession
    folder: str

    def _current(self) -> str:
        complete = [name for name in list_children(self.spark, self.folder)
                    if is_complete(self.spark, f"{self.folder}/{name}/withdrawn")]
        if not complete:
            raise FileNotFoundError(f"no saved counts in {self.folder}")
        return f"{self.folder}/{complete[-1]}"

    def counts(self) -> DataFrame:
        """The saved count records ``(kind, term, category, docs)``."""
        return saved.read_counts_table(self.spark, f"{self._current()}/counts")

    def stopwords(self) -> DataFrame:
        """The distinct words ``(word)`` that the counts leave out."""
        return self.spark.read.schema("word string").parquet(f"{self._current()}/stopwords")

    def withdrawn(self) -> DataFrame:
        """The files ``(file)`` that were taken out of the counts."""
        return self.spark.read.schema("file string").parquet(f"{self._current()}/withdrawn")

    def replace(self, counts: DataFrame, stopwords: DataFrame, withdrawn: DataFrame) -> None:
        """Save a new version, which is in force from now on."""
        version = f"{self.folder}/{time.time_ns():020d}"
        saved.write_counts_table(counts, f"{version}/counts")
        stopwords.select("word").write.parquet(f"{version}/stopwords")
        withdrawn.select("file").write.parquet(f"{version}/withdrawn")

    def write_report(self, path: str, k: int = TOP_K) -> None:
        """Write the report of the saved counts as one text file, replacing an earlier one."""
        top = selection.top_terms(scores_from_counts(self.counts()), k)
        write_single_text_file(report.report_lines(top), path)


def save_corpus(lines: DataFrame, stopwords: DataFrame, folder: str) -> SavedCorpus:
    """Count all review ``lines`` and save the counts, with no file withdrawn."""
    corpus = SavedCorpus(lines.sparkSession, folder.rstrip("/"))
    # Used twice, and finding them can take as long as counting does.
    stopwords = stored(stopwords.select("word"), "stopwords")
    counts = counting.count_documents(review_documents(lines, keep=()), Stopwords.of(stopwords))
    corpus.replace(counts, stopwords, corpus.spark.createDataFrame([], "file string"))
    return corpus


def withdraw_file(corpus: SavedCorpus, lines: DataFrame, file: str, report_path: str, k: int = TOP_K) -> None:
    """Take every review of one file out of the saved counts and write the report anew.

    ``lines`` are the corpus's review lines ``(file, value)``; only those of the file are
    read. The same reviews in other files stay. A file withdrawn before is left alone, so
    repeating the call, or running it again after a failure, changes nothing.
    """
    withdrawn = corpus.withdrawn()
    if withdrawn.where(F.col("file") == file).isEmpty():
        gone = counting.count_documents(review_documents(lines.where(F.col("file") == file), keep=()),
                                        Stopwords.of(corpus.stopwords()))
        name = corpus.spark.createDataFrame([(file,)], "file string")
        corpus.replace(counting.subtract_counts(corpus.counts(), gone), corpus.stopwords(), withdrawn.unionByName(name))
    corpus.write_report(report_path, k)


def change_stopwords(corpus: SavedCorpus, lines: DataFrame, stopwords: DataFrame, report_path: str, k: int = TOP_K) -> None:
    """Bring the saved counts in line with another stopword list and write the report anew.

    Terms that are stopwords now leave the counts. Reviews are read only if words left the
    list, and only those words are counted; files withdrawn earlier stay out. A list with
    the same words changes nothing.
    """
    before, after = corpus.stopwords(), stopwords.select("word").distinct()
    added, released = after.join(before, "word", "left_anti"), before.join(after, "word", "left_anti")
    releases = not released.isEmpty()
    if releases or not added.isEmpty():
        counts = corpus.counts().join(added.withColumnRenamed("word", "term"), "term", "left_anti")
        if releases:
            inside = lines.join(corpus.withdrawn(), "file", "left_anti")
            found = counting.count_words(review_documents(inside, keep=()), Stopwords.of(released))
            counts = counts.unionByName(found)
        corpus.replace(counts, after, corpus.withdrawn())
    corpus.write_report(report_path, k)
