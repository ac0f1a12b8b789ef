"""Named queries over a folder of Parquet tables, each a function of ``(spark, root)``.

``root`` holds one ``<name>.parquet`` per table: ``review_lines`` (raw JSON review
lines), ``review_records`` (a typed review export), ``count_lines`` (count records
of earlier runs), ``stopword_lines`` (the stopword file), and the shared
``documents``, ``labels`` and ``conversations`` tables. Queries that write files
do so in a fresh folder under the session's checkpoint storage and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.operators import (
    counting,
    coverage,
    documents,
    features,
    labels,
    phrases,
    report,
    scoring,
    selection,
    significance,
    stability,
    terms,
    trends,
    variety,
)
from chisel.operators.terms import Stopwords
from chisel.plans import classifier, pipeline
from chisel.plans.workspace import new_run_folder, spread_if_small, stored
from chisel.sources import counts as saved
from chisel.sources import stats as side
from chisel.sources.text_files import read_single_text_file, write_single_text_file

K = selection.TOP_K


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, spread over the cluster's cores when it is small."""
    return spread_if_small(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


# ------------------------------------------------------------------ inputs


def review_lines(spark, root) -> DataFrame:
    return table(spark, root, "review_lines").select("line_id", "file", "arrived_at", "value")


def stopwords(spark, root) -> Stopwords:
    return Stopwords.of(load_stopwords(spark, root))


def review_docs(spark, root) -> DataFrame:
    """The labelled documents of the raw review lines: ``(line_id, category, text)``."""
    return documents.review_documents(review_lines(spark, root).select("line_id", "value"))


def review_counts(spark, root) -> DataFrame:
    return counting.count_documents(review_docs(spark, root), stopwords(spark, root))


def stored_review_counts(spark, root) -> DataFrame:
    """The same counts, stored for queries that use them several times."""
    return pipeline.stored_counts(review_docs(spark, root), stopwords(spark, root))


def review_scoring_inputs(spark, root) -> DataFrame:
    counts = review_counts(spark, root)
    return scoring.scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))


def review_scores(spark, root) -> DataFrame:
    return scoring.chi_square_scores(review_scoring_inputs(spark, root))


def review_top_terms(spark, root) -> DataFrame:
    return selection.top_terms(review_scores(spark, root), K)


def earlier_counts(spark, root) -> DataFrame:
    """Count records of earlier runs, parsed and added per key."""
    records = saved.parse_count_lines(table(spark, root, "count_lines"), keep=())
    return counting.merge_counts(records)


# ------------------------------------------------------------- ingest queries


def load_stopwords(spark, root) -> DataFrame:
    return terms.load_stopwords(table(spark, root, "stopword_lines"))


def parse_review_lines(spark, root) -> DataFrame:
    return documents.parse_review_lines(review_lines(spark, root))


def review_fields(spark, root) -> DataFrame:
    return documents.review_fields(parse_review_lines(spark, root))


def labelled_documents(spark, root) -> DataFrame:
    return review_docs(spark, root)


def record_documents(spark, root) -> DataFrame:
    return documents.table_documents(table(spark, root, "review_records"), "category",
                                     "review_text", keep=("review_id",))


def rejected_review_lines(spark, root) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table and read back."""
    rejected = documents.rejected_review_lines(review_lines(spark, root).select("line_id", "value"))
    path = new_run_folder(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_file_audit(spark, root) -> DataFrame:
    """Skipped and repeated lines of every review file, to notice a faulty delivery."""
    return documents.audit_files(review_lines(spark, root))


def run_summary(spark, root) -> DataFrame:
    return counting.run_summary(review_docs(spark, root))


# ---------------------------------------------------------------- text queries


def lowercase_text(spark, root) -> DataFrame:
    return terms.lowercase_text(review_docs(spark, root))


def split_tokens(spark, root) -> DataFrame:
    return terms.split_tokens(lowercase_text(spark, root))


def tokenize_text(spark, root) -> DataFrame:
    return terms.tokenize(review_docs(spark, root))


def remove_stopwords(spark, root) -> DataFrame:
    return terms.remove_stopwords(tokenize_text(spark, root), stopwords(spark, root))


def document_term_sets(spark, root) -> DataFrame:
    return terms.document_term_sets(review_docs(spark, root), stopwords(spark, root))


def document_terms(spark, root) -> DataFrame:
    return terms.document_terms(review_docs(spark, root), stopwords(spark, root))


# --------------------------------------------------------------- count queries


def corpus_size(spark, root) -> DataFrame:
    return counting.corpus_size(review_docs(spark, root))


def category_sizes(spark, root) -> DataFrame:
    return counting.category_sizes(review_docs(spark, root))


def term_category_counts(spark, root) -> DataFrame:
    return counting.term_category_counts(review_docs(spark, root), stopwords(spark, root))


def term_document_frequency(spark, root) -> DataFrame:
    return counting.term_document_frequency(review_docs(spark, root), stopwords(spark, root))


def one_pass_counts(spark, root) -> DataFrame:
    return review_counts(spark, root)


def term_totals_per_row(spark, root) -> DataFrame:
    return scoring.with_term_totals(term_category_counts(spark, root))


def attach_term_frequency(spark, root) -> DataFrame:
    counts = review_counts(spark, root)
    return scoring.attach_term_frequency(counting.term_counts(counts), counting.term_totals(counts))


def attach_category_size(spark, root) -> DataFrame:
    counts = review_counts(spark, root)
    return scoring.attach_category_size(counting.term_counts(counts), counting.corpus_stats(counts)) \
        .select("term", "category", "a", "n_c")


def attach_corpus_size(spark, root) -> DataFrame:
    counts = review_counts(spark, root)
    return scoring.attach_corpus_size(counting.term_counts(counts), counting.corpus_total(counts))


def contingency_table(spark, root) -> DataFrame:
    return scoring.contingency_table(review_scoring_inputs(spark, root))


def chi_square_scores(spark, root) -> DataFrame:
    return review_scores(spark, root)


def undefined_score_pairs(spark, root) -> DataFrame:
    return scoring.undefined_score_pairs(review_scoring_inputs(spark, root))


# ------------------------------------------------------- selection and report


def ranked_terms(spark, root) -> DataFrame:
    return selection.ranked_terms(review_scores(spark, root))


def top_terms_per_category(spark, root) -> DataFrame:
    return review_top_terms(spark, root)


def merged_dictionary(spark, root) -> DataFrame:
    return report.merged_dictionary(review_top_terms(spark, root))


def category_order(spark, root) -> DataFrame:
    return report.category_order(review_top_terms(spark, root))


def category_lines(spark, root) -> DataFrame:
    return report.category_lines(review_top_terms(spark, root))


def dictionary_line(spark, root) -> DataFrame:
    return report.dictionary_line(review_top_terms(spark, root))


def report_lines(spark, root) -> DataFrame:
    return report.report_lines(review_top_terms(spark, root))


def explain_report(spark, root) -> DataFrame:
    """Whether a category uses each reported term more than the rest, with a review to read."""
    counts = counting.count_documents(review_docs(spark, root), stopwords(spark, root), example="line_id")
    pairs = counts.where("kind = 't'").select("term", "category", F.col("docs").alias("a"), "example")
    inputs = scoring.scoring_inputs(pairs, counting.corpus_stats(counts))
    return selection.explain_terms(selection.top_terms(scoring.chi_square_scores(inputs), K), inputs)


def write_report_file(spark, root) -> DataFrame:
    """The report written as one ordered text file, then read back."""
    path = new_run_folder(spark, "report") + "/report.txt"
    write_single_text_file(report_lines(spark, root), path)
    return read_single_text_file(spark, path)


# ------------------------------------------------------- saved counts and stats


def counts_round_trip(spark, root) -> DataFrame:
    """Counts saved as a table partitioned by kind and loaded back."""
    path = new_run_folder(spark, "counts") + "/counts"
    saved.write_counts_table(review_counts(spark, root), path)
    return saved.read_counts_table(spark, path)


def corpus_stats_round_trip(spark, root) -> DataFrame:
    """Corpus and category sizes written as the side file and read back."""
    sizes = counting.category_sizes(review_docs(spark, root))
    total = sizes.agg(F.sum("n_c").cast("bigint").alias("n"))
    stats = sizes.select("category", "n_c", total.scalar().alias("n"))
    path = new_run_folder(spark, "stats") + "/stats"
    side.write_side_file(stats, path)
    return side.read_side_file(spark, path)


def export_count_lines(spark, root) -> DataFrame:
    """Counts written as text records (JSON key, tab, count) and parsed back."""
    path = new_run_folder(spark, "count-lines") + "/counts"
    saved.write_count_lines(review_counts(spark, root), path)
    return saved.read_count_lines(spark, path)


def parse_count_lines(spark, root) -> DataFrame:
    return saved.parse_count_lines(table(spark, root, "count_lines"))


def term_count_records(spark, root) -> DataFrame:
    records = parse_count_lines(spark, root)
    return records.where(F.col("kind") == "t").select("line_id", "term", "category",
                                                       F.col("docs").alias("a"))


def merge_count_runs(spark, root) -> DataFrame:
    return earlier_counts(spark, root)


def count_lines_stats(spark, root) -> DataFrame:
    """Corpus and category sizes of earlier runs, written as the side file and read back."""
    stats = counting.corpus_stats(earlier_counts(spark, root))
    path = new_run_folder(spark, "stats") + "/stats"
    side.write_side_file(stats, path)
    return side.read_side_file(spark, path)


def count_lines_report(spark, root) -> DataFrame:
    """The report of the merged earlier counts, with no corpus, written and read back."""
    top = selection.top_terms(pipeline.scores_from_counts(earlier_counts(spark, root)), K)
    path = new_run_folder(spark, "report") + "/report.txt"
    write_single_text_file(report.report_lines(top), path)
    return read_single_text_file(spark, path)


# ----------------------------------------------------------------- staged jobs


def count_job(spark, root) -> DataFrame:
    """Stage 1 over the review lines: counts saved partitioned by kind, read back."""
    path = new_run_folder(spark, "count-job") + "/counts"
    lines = review_lines(spark, root).select("value")
    pipeline.run_count_job(lines, stopwords(spark, root), path)
    return saved.read_counts_table(spark, path)


def corpus_stats_job(spark, root) -> DataFrame:
    """Stages 1 and 2: counts saved, then the side file from their c and n records."""
    work = new_run_folder(spark, "stats-job")
    lines = review_lines(spark, root).select("value")
    pipeline.run_count_job(lines, stopwords(spark, root), f"{work}/counts")
    pipeline.run_corpus_stats_job(spark, f"{work}/counts", f"{work}/stats")
    return side.read_side_file(spark, f"{work}/stats")


def scoring_job(spark, root) -> DataFrame:
    """All three stages; the report is scored from saved counts and the side file."""
    work = new_run_folder(spark, "scoring-job")
    lines = review_lines(spark, root).select("value")
    pipeline.run_count_job(lines, stopwords(spark, root), f"{work}/counts")
    pipeline.run_corpus_stats_job(spark, f"{work}/counts", f"{work}/stats")
    pipeline.run_scoring_job(spark, f"{work}/counts", f"{work}/stats", f"{work}/report")
    return read_single_text_file(spark, f"{work}/report")


def incremental_term_selection(spark, root) -> DataFrame:
    """New review lines added to the earlier runs' counts, saved, scored and reported."""
    work = new_run_folder(spark, "incremental")
    return pipeline.incremental_term_selection(review_counts(spark, root),
                                               earlier_counts(spark, root),
                                               f"{work}/counts", f"{work}/report.txt")


def report_changes(spark, root) -> DataFrame:
    """Terms that entered, left or moved once the review lines join the earlier runs."""
    earlier = earlier_counts(spark, root)
    both = counting.merge_counts(earlier, review_counts(spark, root))
    old, new = (selection.top_terms(pipeline.scores_from_counts(c), K) for c in (earlier, both))
    return selection.list_changes(old, new)


def merged_label_report(spark, root) -> DataFrame:
    """The report with the spellings of each category merged, written and read back.

    The table of spellings and their categories is written beside it.
    """
    work = new_run_folder(spark, "merged-labels")
    counts = review_counts(spark, root)
    labels.label_spellings(counts).write.parquet(f"{work}/spellings")
    merged = labels.merge_labels(counts, spark.read.parquet(f"{work}/spellings"))
    top = selection.top_terms(pipeline.scores_from_counts(merged), K)
    write_single_text_file(report.report_lines(top), f"{work}/report.txt")
    return read_single_text_file(spark, f"{work}/report.txt")


def review_features_job(spark, root) -> DataFrame:
    """Which dictionary terms each review holds, by number; the dictionary is written beside it."""
    work = new_run_folder(spark, "features")
    features.numbered_dictionary(review_top_terms(spark, root)).write.parquet(f"{work}/dictionary")
    found = features.term_features(review_docs(spark, root), stopwords(spark, root),
                                   spark.read.parquet(f"{work}/dictionary"))
    found.write.parquet(f"{work}/features")
    return spark.read.parquet(f"{work}/features")


def category_classifier_job(spark, root) -> DataFrame:
    """Categories predicted for a fifth of the reviews, held out, and for those without one.

    The model and its accuracy are written beside the predictions.
    """
    work = new_run_folder(spark, "classifier")
    reviews = review_fields(spark, root)
    held_out = F.col("line_id") % 5 == 0
    labelled = documents.has_label(F.col("category"))
    model = classifier.train(reviews.where(labelled & ~held_out), stopwords(spark, root), f"{work}/model", K)
    if model is None:
        return spark.createDataFrame([], "line_id bigint, category string, predicted string")
    unseen = reviews.select("line_id", F.when(labelled, F.col("category")).alias("category"), "text").where(
        held_out | F.col("category").isNull())
    classifier.predict(model, unseen, stopwords(spark, root)).write.parquet(f"{work}/predictions")
    predictions = spark.read.parquet(f"{work}/predictions")
    classifier.accuracy(predictions).write.parquet(f"{work}/accuracy")
    return predictions


def rising_terms(spark, root) -> DataFrame:
    """The terms that reviews of each category use more and more over the years."""
    return trends.rising_terms(trends.dated_documents(review_lines(spark, root)), stopwords(spark, root), K)


def significant_terms(spark, root) -> DataFrame:
    """Every term typical of a category, with 5% false discoveries over all tests."""
    return significance.significant_terms(stored_review_counts(spark, root))


def phrase_selection_job(spark, root) -> DataFrame:
    """Top words and two-word phrases of each category; the phrases found are written for later use."""
    path = new_run_folder(spark, "phrases") + "/phrases"
    docs, stop = review_docs(spark, root), stopwords(spark, root)
    phrases.find_phrases(docs, stop).write.parquet(path)
    found = phrases.count_phrases(docs, stop, spark.read.parquet(path))
    counts = counting.with_corpus_record(stored(counting.count_pairs(docs, stop).unionByName(found), "counts"))
    return selection.top_terms(pipeline.scores_from_counts(counts), K)


def term_list_coverage(spark, root) -> DataFrame:
    """How many reviews the first terms of each category reach, in it and elsewhere."""
    counts = stored_review_counts(spark, root)
    top = selection.top_terms(pipeline.scores_from_counts(counts), K)
    return coverage.list_coverage(review_docs(spark, root), stopwords(spark, root), top, counting.corpus_stats(counts))


def distinct_term_lists(spark, root) -> DataFrame:
    """The best terms of each category, without those found in mostly the same reviews as a better one."""
    ranking = selection.ranked_terms(pipeline.scores_from_counts(stored_review_counts(spark, root)))
    return variety.distinct_lists(review_docs(spark, root), stopwords(spark, root), ranking, K)


def rank_stability(spark, root) -> DataFrame:
    """How likely each top term is to be in its category's list again with other reviews of the same kind."""
    counts = stored_review_counts(spark, root)
    inputs = scoring.scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))
    top = selection.top_terms(scoring.chi_square_scores(inputs), K)
    return stability.rank_stability(review_docs(spark, root), stopwords(spark, root), top, K, inputs=inputs)


# ------------------------------------------------------------ other labellings


def _top(docs: DataFrame, spark, root) -> DataFrame:
    return pipeline.top_terms_of_documents(docs, stopwords(spark, root), K)


def top_terms_by_rating(spark, root) -> DataFrame:
    lines = review_lines(spark, root).select("line_id", "value")
    return _top(documents.rating_documents(lines), spark, root)


def top_terms_of_summaries(spark, root) -> DataFrame:
    lines = review_lines(spark, root).select("line_id", "value")
    return _top(documents.json_field_documents(lines, "summary"), spark, root)


def top_terms_from_records(spark, root) -> DataFrame:
    return _top(record_documents(spark, root), spark, root)


def top_terms_by_helpfulness(spark, root) -> DataFrame:
    """Terms that separate reviews most voters found helpful from the others (typed reviews)."""
    records = table(spark, root, "review_records")
    return _top(documents.helpfulness_documents(records), spark, root)


def report_from_records(spark, root) -> DataFrame:
    """The full report of the typed review table, written as one file and read back."""
    path = new_run_folder(spark, "report") + "/report.txt"
    write_single_text_file(report.report_lines(top_terms_from_records(spark, root)), path)
    return read_single_text_file(spark, path)


def _shared_documents(spark, root, label: str) -> DataFrame:
    return documents.table_documents(table(spark, root, "documents"), label, "text",
                                     keep=("doc_id",))


def top_terms_by_language(spark, root) -> DataFrame:
    return _top(_shared_documents(spark, root, "lang"), spark, root)


def top_terms_by_source(spark, root) -> DataFrame:
    return _top(_shared_documents(spark, root, "source"), spark, root)


def _judged_documents(spark, root, judgement: str) -> DataFrame:
    return documents.labelled_by_join(table(spark, root, "documents"),
                                      table(spark, root, "labels"), "doc_id", judgement)


def top_terms_by_quality(spark, root) -> DataFrame:
    return _top(_judged_documents(spark, root, "quality"), spark, root)


def top_terms_by_toxicity(spark, root) -> DataFrame:
    return _top(_judged_documents(spark, root, "toxic"), spark, root)


def top_terms_by_page_language(spark, root) -> DataFrame:
    """The most distinctive visible words of raw web pages per declared page language."""
    return _top(documents.page_documents(table(spark, root, "pages")), spark, root)


def top_terms_by_role(spark, root) -> DataFrame:
    turns = table(spark, root, "conversations")
    return _top(documents.table_documents(turns, "role", "text", keep=("conv_id", "turn")),
                spark, root)
