"""Saved counts after withdrawals and stopword changes equal counts made anew; all reviews are made up."""

import os

import pytest
from pyspark.sql import functions as F

from chisel.operators import counting, documents
from chisel.operators.terms import Stopwords
from chisel.plans import pipeline, saved_corpus
from chisel.sources.text_files import read_single_text_file

LINES = [("a", '{"category":"A","reviewText":"red car fast"}'), ("a", '{"category":"B","reviewText":"red boat"}'),
         ("b", '{"category":"A","reviewText":"red car fast"}'), ("b", "broken"), ("c", '{"category":"C","reviewText":"the only one"}')]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _lines(spark, files="abc"):
    return spark.createDataFrame([line for line in LINES if line[0] in files], "file string, value string")


def _words(spark, *words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def _anew(spark, files, *stopwords):
    """Counts and report of some files, without saved counts."""
    docs = documents.review_documents(_lines(spark, files), keep=())
    stop = Stopwords.of(_words(spark, *stopwords))
    return _rows(counting.count_documents(docs, stop)), _rows(pipeline.report_of_documents(docs, stop))


def _saved(spark, corpus, report):
    return _rows(corpus.counts()), _rows(read_single_text_file(spark, report))


def test_withdrawn_files_leave_the_counts_once(spark, scratch):
    corpus = saved_corpus.save_corpus(_lines(spark), _words(spark, "the"), f"{scratch}/corpus")
    report = f"{scratch}/report"
    for _ in range(2):
        saved_corpus.withdraw_file(corpus, _lines(spark), "a", report)
        assert _saved(spark, corpus, report) == _anew(spark, "bc", "the")
    assert _rows(corpus.withdrawn()) == [("a",)]
    for file in ("b", "c"):
        saved_corpus.withdraw_file(corpus, _lines(spark), file, report)
    assert _rows(corpus.counts()) == []


def test_stopword_changes_both_ways(spark, scratch, monkeypatch):
    corpus = saved_corpus.save_corpus(_lines(spark), _words(spark, "the", "red"), f"{scratch}/corpus")
    report = f"{scratch}/report"
    saved_corpus.withdraw_file(corpus, _lines(spark), "b", report)
    saved_corpus.change_stopwords(corpus, _lines(spark), _words(spark, "the", "car", "the"), report)
    assert _saved(spark, corpus, report) == _anew(spark, "ac", "the", "car")
    # Neither new stopwords nor the same ones need the reviews.
    monkeypatch.setattr(saved_corpus, "review_documents", None)
    saved_corpus.change_stopwords(corpus, None, _words(spark, "car", "the", "one"), report)
    versions = saved_corpus.list_children(spark, corpus.folder)
    saved_corpus.change_stopwords(corpus, None, _words(spark, "one", "the", "car", "one"), report)
    assert saved_corpus.list_children(spark, corpus.folder) == versions
    assert _saved(spark, corpus, report) == _anew(spark, "ac", "the", "car", "one")


def test_an_unfinished_version_is_ignored(spark, scratch):
    corpus = saved_corpus.save_corpus(_lines(spark), _words(spark), f"{scratch}/corpus")
    before = _rows(corpus.counts())
    _words(spark, "x").write.parquet(f"{corpus.folder}/{9:020d}/stopwords")
    _words(spark, "x").write.parquet(f"{corpus.folder}/9{9:019d}/stopwords")
    assert _rows(corpus.counts()) == before
    with pytest.raises(FileNotFoundError):
        saved_corpus.SavedCorpus(spark, f"{scratch}/other").counts()


def test_saved_stopwords_are_those_of_the_counts(spark, scratch):
    # A made-up list that comes out differently each time it is read.
    terms = [f"word{a}{b}" for a in "abcdefgh" for b in "abcde"]
    chosen = F.udf(lambda: os.urandom(1)[0] < 128, "boolean").asNondeterministic()
    lines = spark.createDataFrame([("a", f'{{"category":"A","reviewText":"{" ".join(terms)}"}}')], "file string, value string")
    corpus = saved_corpus.save_corpus(lines, _words(spark, *terms).where(chosen()), f"{scratch}/corpus")
    counted = [r["term"] for r in corpus.counts().where("kind = 't'").collect()]
    assert sorted(counted + [r["word"] for r in corpus.stopwords().collect()]) == sorted(terms)
