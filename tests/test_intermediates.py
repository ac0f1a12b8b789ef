"""Intermediate queries over the given tables equal the plain-Python rules step by step."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from chisel.plans import queries as Q

SCALES = ["sf0.001", "odd"]


def _table(data_dir, scale, name):
    return pq.read_table(f"{data_dir.rstrip('/')}/{scale}/{name}.parquet").to_pylist()


def _root(data_dir, scale):
    return f"{data_dir.rstrip('/')}/{scale}"


def _parsed(data_dir, scale):
    out = {}
    for row in _table(data_dir, scale, "review_lines"):
        parsed = brute.parse_line(row["value"])
        if parsed is not None:
            out[row["line_id"]] = parsed
    return out


def _docs(data_dir, scale):
    return {i: (c, t or "") for i, (c, t) in _parsed(data_dir, scale).items() if c}


def _stop(data_dir, scale):
    return brute.stopword_set(r["value"] for r in _table(data_dir, scale, "stopword_lines"))


@pytest.mark.parametrize("scale", SCALES)
def test_parsing_and_documents(spark, data_dir, scale):
    root = _root(data_dir, scale)
    parsed = _parsed(data_dir, scale)
    assert {r.line_id: (r.category, r.review_text)
            for r in Q.parse_review_lines(spark, root).collect()} == parsed
    assert {r.line_id: (r.category, r.text) for r in Q.review_fields(spark, root).collect()} == \
        {i: (c, t or "") for i, (c, t) in parsed.items()}
    assert {r.line_id: (r.category, r.text)
            for r in Q.labelled_documents(spark, root).collect()} == _docs(data_dir, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_sizes_and_frequencies(spark, data_dir, scale):
    root = _root(data_dir, scale)
    docs, stop = _docs(data_dir, scale), _stop(data_dir, scale)
    a, n_c, n = brute.counts(docs.values(), stop)
    df = Counter()
    for (term, _), count in a.items():
        df[term] += count
    assert Q.corpus_size(spark, root).first().n == n
    assert {r.category: r.n_c for r in Q.category_sizes(spark, root).collect()} == dict(n_c)
    assert {(r.term, r.category): r.a for r in Q.term_category_counts(spark, root).collect()} == dict(a)
    assert {r.term: r.df for r in Q.term_document_frequency(spark, root).collect()} == dict(df)
    cells = {(r.category, r.term): (r.a, r.b, r.c, r.d)
             for r in Q.contingency_table(spark, root).collect()}
    assert cells == {(c, t): (x, df[t] - x, n_c[c] - x, n - n_c[c] - (df[t] - x))
                     for (t, c), x in a.items()}
    totals = {(r.term, r.category): (r.a, r.df) for r in Q.term_totals_per_row(spark, root).collect()}
    assert totals == {(t, c): (x, df[t]) for (t, c), x in a.items()}
    undefined = {(r.category, r.term) for r in Q.undefined_score_pairs(spark, root).collect()}
    assert undefined == {(c, t) for (t, c) in a if df[t] == n or n_c[c] == n}


@pytest.mark.parametrize("scale", SCALES)
def test_term_sets_and_document_terms(spark, data_dir, scale):
    root = _root(data_dir, scale)
    docs, stop = _docs(data_dir, scale), _stop(data_dir, scale)
    expected = {i: brute.term_set(t, stop) for i, (_, t) in docs.items()}
    assert {r.line_id: list(r.terms) for r in Q.document_term_sets(spark, root).collect()} == expected
    assert {(r.line_id, r.term) for r in Q.document_terms(spark, root).collect()} == \
        {(i, term) for i, terms in expected.items() for term in terms}


@pytest.mark.parametrize("scale", SCALES)
def test_dictionary_and_category_order(spark, data_dir, scale):
    root = _root(data_dir, scale)
    a, n_c, n = brute.counts(_docs(data_dir, scale).values(), _stop(data_dir, scale))
    top = brute.top_terms(brute.scores(a, n_c, n))
    assert {r.term for r in Q.merged_dictionary(spark, root).collect()} == {t for _, _, t, _ in top}
    order = sorted({c for c, _, _, _ in top}, key=brute.code_point_key)
    assert {r.category: r.position for r in Q.category_order(spark, root).collect()} == \
        {c: i for i, c in enumerate(order, 1)}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,label", [("top_terms_by_source", "source"),
                                         ("top_terms_by_role", "role")])
def test_shared_table_labellings(spark, data_dir, scale, query, label):
    table = "documents" if label == "source" else "conversations"
    docs = [(str(r[label]), r["text"] or "") for r in _table(data_dir, scale, table)
            if r[label] is not None and str(r[label]) != ""]
    a, n_c, n = brute.counts(docs, _stop(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    assert sorted(tuple(r) for r in getattr(Q, query)(spark, _root(data_dir, scale)).collect()) == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("judgement", ["quality", "toxic"])
def test_judged_labellings(spark, data_dir, scale, judgement):
    labels = {r["doc_id"]: r[judgement] for r in _table(data_dir, scale, "labels")
              if r[judgement] is not None}
    docs = [(str(labels[r["doc_id"]]), r["text"] or "") for r in _table(data_dir, scale, "documents")
            if r["doc_id"] in labels]
    a, n_c, n = brute.counts(docs, _stop(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    query = Q.top_terms_by_quality if judgement == "quality" else Q.top_terms_by_toxicity
    assert sorted(tuple(r) for r in query(spark, _root(data_dir, scale)).collect()) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_attach_steps(spark, data_dir, scale):
    root = _root(data_dir, scale)
    a, n_c, n = brute.counts(_docs(data_dir, scale).values(), _stop(data_dir, scale))
    df = Counter()
    for (term, _), count in a.items():
        df[term] += count
    assert {(r.term, r.category): (r.a, r.df) for r in Q.attach_term_frequency(spark, root).collect()} \
        == {(t, c): (x, df[t]) for (t, c), x in a.items()}
    assert {(r.term, r.category): (r.a, r.n_c) for r in Q.attach_category_size(spark, root).collect()} \
        == {(t, c): (x, n_c[c]) for (t, c), x in a.items()}
    assert {(r.term, r.category): (r.a, r.n) for r in Q.attach_corpus_size(spark, root).collect()} \
        == {(t, c): (x, n) for (t, c), x in a.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_lowercase_and_split(spark, data_dir, scale):
    root = _root(data_dir, scale)
    docs = _docs(data_dir, scale)
    assert {r.line_id: r.text_lower for r in Q.lowercase_text(spark, root).collect()} == \
        {i: t.lower() for i, (_, t) in docs.items()}
    assert {(r.line_id, r.pos, r.token) for r in Q.split_tokens(spark, root).collect()} == \
        {(i, pos, piece) for i, (_, t) in docs.items()
         for pos, piece in enumerate(brute.pieces(t), 1)}


@pytest.mark.parametrize("scale", SCALES)
def test_records_and_report_lines_of_records(spark, data_dir, scale):
    root = _root(data_dir, scale)
    records = [r for r in _table(data_dir, scale, "review_records") if r["category"]]
    got = sorted((r.review_id, r.category, r.text) for r in Q.record_documents(spark, root).collect())
    assert got == sorted((r["review_id"], r["category"], r["review_text"] or "") for r in records)
    a, n_c, n = brute.counts([(r["category"], r["review_text"] or "") for r in records],
                             _stop(data_dir, scale))
    expected = brute.report(brute.top_terms(brute.scores(a, n_c, n)))
    lines = [r.line for r in Q.report_from_records(spark, root).orderBy("line_no").collect()]
    assert lines == expected


@pytest.mark.parametrize("scale", SCALES)
def test_category_and_dictionary_lines(spark, data_dir, scale):
    root = _root(data_dir, scale)
    a, n_c, n = brute.counts(_docs(data_dir, scale).values(), _stop(data_dir, scale))
    top = brute.top_terms(brute.scores(a, n_c, n))
    report = brute.report(top)
    categories = sorted({c for c, _, _, _ in top}, key=brute.code_point_key)
    got = {r.category: r.line for r in Q.category_lines(spark, root).collect()}
    assert got == dict(zip(categories, report[:-1]))
    assert Q.dictionary_line(spark, root).first().line == report[-1]
