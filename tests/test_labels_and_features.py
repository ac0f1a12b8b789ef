"""Merged category labels, term features and the category classifier, against plain Python rules."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

import brute
from chisel.operators import counting, labels
from chisel.operators.terms import Stopwords
from chisel.plans import classifier, queries


def _documents(spark, root):
    """``line_id -> (category, text)`` of every labelled review."""
    rows = queries.labelled_documents(spark, root).collect()
    return {r["line_id"]: (r["category"], r["text"]) for r in rows}


def _stopwords(spark, root):
    return {r[0] for r in queries.load_stopwords(spark, root).collect()}


def _plain(label):
    return re.sub(r"[\s_]+", " ", unicodedata.normalize("NFC", label).lower()).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_with_merged_labels(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs = _documents(spark, root).values()
    spellings = defaultdict(Counter)
    for category, _ in docs:
        spellings[_plain(category)][category] += 1
    names = {key: min(found, key=lambda s: (-found[s], s)) for key, found in spellings.items()}
    merged = [(names[_plain(c)], text) for c, text in docs if _plain(c)]
    expected = brute.report(brute.top_terms(brute.scores(*brute.counts(merged, _stopwords(spark, root)))))
    rows = queries.merged_label_report(spark, root).orderBy("line_no").collect()
    assert [r["line"] for r in rows] == expected
    table = labels.label_spellings(queries.review_counts(spark, root)).collect()
    assert {(r["spelling"], r["docs"], r["category"]) for r in table} == {
        (s, n, names[key] if key else None) for key, found in spellings.items() for s, n in found.items()}


def test_labels_without_letters_leave_the_corpus(spark):
    # Made-up labels: a composed and a decomposed accent, one that is blank, and a tie.
    docs = spark.createDataFrame([("É_a", "x"), ("É A", "x"), (" _\t", "x"), ("b", "y")], "category string, text string")
    counts = counting.count_documents(docs, Stopwords.from_list(spark, []))
    merged = labels.merge_labels(counts, labels.label_spellings(counts)).where("kind <> 't'")
    assert {(r["category"], r["docs"]) for r in merged.collect()} == {("É A", 2), ("b", 1), (None, 3)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_number_the_dictionary_terms(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    dictionary = sorted(r["term"] for r in queries.merged_dictionary(spark, root).collect())
    number, stopwords = {term: i for i, term in enumerate(dictionary)}, _stopwords(spark, root)
    expected = {i: (category, [number[t] for t in brute.term_set(text, stopwords) if t in number])
                for i, (category, text) in _documents(spark, root).items()}
    rows = queries.review_features_job(spark, root).collect()
    assert len(rows) == len(expected)
    assert {r["line_id"]: (r["category"], r["features"]) for r in rows} == expected


def test_classifier_predicts_held_out_reviews(spark, data_dir):
    predictions = queries.category_classifier_job(spark, f"{data_dir}/sf0.01")
    overall = classifier.accuracy(predictions).where("category is null").first()
    assert overall["documents"] > 300 and overall["share"] > 0.8
    reviews = queries.review_fields(spark, f"{data_dir}/sf0.01").where(
        "category is null or category = '' or line_id % 5 = 0")
    assert predictions.where("predicted is not null").count() == reviews.count()


def test_saved_classifier_and_small_corpora(spark, scratch):
    # Made-up reviews.
    none = Stopwords.from_list(spark, [])
    docs = spark.createDataFrame([(i, "A" if i % 3 else "B", "red car" if i % 3 else "blue boat") for i in range(30)],
                                 "line_id long, category string, text string")
    unseen = spark.createDataFrame([(1, None, "a boat"), (2, "A", ""), (3, "C", "red red")], docs.schema)
    model = classifier.train(docs, none, f"{scratch}/two")
    expected = [(1, None, "B"), (2, "A", "A"), (3, "C", "A")]
    for loaded in (model, PipelineModel.load(f"{scratch}/two")):
        assert sorted(tuple(r) for r in classifier.predict(loaded, unseen, none).collect()) == expected
    one = classifier.train(docs.where("category = 'A'"), none, f"{scratch}/one")
    assert {r["predicted"] for r in classifier.predict(one, unseen, none).collect()} == {"A"}
    assert classifier.train(docs.where(F.lit(False)), none, f"{scratch}/none") is None
