"""File audit, explained terms and list changes, against the plain-Python rules."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from chisel.operators import selection
from chisel.plans import queries as Q


def _rows(data_dir, scale, name):
    return pq.read_table(f"{data_dir.rstrip('/')}/{scale}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def scale(request):
    return request.param


def test_file_audit(spark, data_dir, scale):
    expected, seen = defaultdict(Counter), set()
    for row in sorted(_rows(data_dir, scale, "review_lines"), key=lambda r: (r["arrived_at"], r["line_id"])):
        parsed, found = brute.parse_line(row["value"]), expected[row["file"]]
        found["lines"] += 1
        found["unparsable" if parsed is None else "documents" if parsed[0] else "unlabelled"] += 1
        if parsed and parsed[0]:
            found["repeated"] += row["value"] in seen
            seen.add(row["value"])
    names = ("lines", "documents", "unparsable", "unlabelled", "repeated")
    got = {r["file"]: tuple(r[n] for n in names) for r in Q.review_file_audit(spark, f"{data_dir}/{scale}").collect()}
    assert got == {file: tuple(found[n] for n in names) for file, found in expected.items()}
    assert sum(x[-1] for x in got.values()) > 0


def test_explained_terms(spark, data_dir, scale):
    stop = brute.stopword_set(r["value"] for r in _rows(data_dir, scale, "stopword_lines"))
    docs = [(r["line_id"], *parsed) for r in _rows(data_dir, scale, "review_lines")
            if (parsed := brute.parse_line(r["value"])) and parsed[0]]
    a, n_c, n = brute.counts([(c, t or "") for _, c, t in docs], stop)
    df, example = Counter(), {}
    for (term, _), count in a.items():
        df[term] += count
    for line_id, category, text in sorted(docs, reverse=True):
        example |= {(category, term): line_id for term in brute.term_set(text or "", stop)}
    expected = []
    for category, rank, term, _ in brute.top_terms(brute.scores(a, n_c, n)):
        here, there = a[term, category], df[term] - a[term, category]
        size, rest = n_c[category], n - n_c[category]
        expected.append((category, rank, term, here / size, there / rest, here * rest > there * size,
                         example[category, term]))
    got = [tuple(r) for r in Q.explain_report(spark, f"{data_dir}/{scale}").collect()]
    assert sorted(got) == sorted(expected)


def test_changes_between_two_lists(spark):
    lists = [spark.createDataFrame(rows, "category string, rank long, term string") for rows in (
        [("A", 1, "x"), ("A", 2, "y"), ("B", 1, "x")], [("A", 1, "y"), ("A", 2, "z"), ("C", 1, "x")])]
    assert {tuple(r) for r in selection.list_changes(*lists).collect()} == {
        ("A", "x", 1, None), ("A", "y", 2, 1), ("A", "z", None, 2), ("B", "x", 1, None), ("C", "x", None, 1)}


def test_changes_cover_both_reports(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    changes = Q.report_changes(spark, root).collect()
    for rank, report in (("old_rank", Q.count_lines_report), ("new_rank", Q.incremental_term_selection)):
        dictionary = max(report(spark, root).collect(), key=lambda r: r["line_no"])["line"].split(" ")
        assert sorted({r["term"] for r in changes if r[rank] is not None}) == dictionary
