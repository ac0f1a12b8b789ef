"""The review queries over the given tables equal a plain-Python run of the same rules."""

import pyarrow.parquet as pq
import pytest

import brute
from chisel.plans import queries as Q

SCALES = ["sf0.001", "odd"]


def _table(data_dir, scale, name):
    return pq.read_table(f"{data_dir.rstrip('/')}/{scale}/{name}.parquet").to_pylist()


def _stopwords(data_dir, scale):
    return brute.stopword_set(r["value"] for r in _table(data_dir, scale, "stopword_lines"))


def _review_docs(data_dir, scale):
    docs = []
    for row in _table(data_dir, scale, "review_lines"):
        parsed = brute.parse_line(row["value"])
        if parsed is not None and parsed[0]:
            docs.append((parsed[0], parsed[1] or ""))
    return docs


def _root(data_dir, scale):
    return f"{data_dir.rstrip('/')}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_report_lines(spark, data_dir, scale):
    a, n_c, n = brute.counts(_review_docs(data_dir, scale), _stopwords(data_dir, scale))
    expected = brute.report(brute.top_terms(brute.scores(a, n_c, n)))
    got = [r.line for r in Q.report_lines(spark, _root(data_dir, scale)).orderBy("line_no").collect()]
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_one_pass_counts(spark, data_dir, scale):
    a, n_c, n = brute.counts(_review_docs(data_dir, scale), _stopwords(data_dir, scale))
    expected = {("t", t, c): d for (t, c), d in a.items()}
    expected.update({("c", None, c): d for c, d in n_c.items()})
    if n:
        expected[("n", None, None)] = n
    got = {(r.kind, r.term, r.category): r.docs
           for r in Q.one_pass_counts(spark, _root(data_dir, scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_chi_square_scores(spark, data_dir, scale):
    a, n_c, n = brute.counts(_review_docs(data_dir, scale), _stopwords(data_dir, scale))
    expected = brute.scores(a, n_c, n)
    got = {(r.category, r.term): r.chi2
           for r in Q.chi_square_scores(spark, _root(data_dir, scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_top_terms_from_records(spark, data_dir, scale):
    docs = [(r["category"], r["review_text"] or "") for r in _table(data_dir, scale, "review_records")
            if r["category"]]
    a, n_c, n = brute.counts(docs, _stopwords(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    got = sorted(tuple(r) for r in Q.top_terms_from_records(spark, _root(data_dir, scale)).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_top_terms_by_language(spark, data_dir, scale):
    docs = [(r["lang"], r["text"] or "") for r in _table(data_dir, scale, "documents") if r["lang"]]
    a, n_c, n = brute.counts(docs, _stopwords(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    got = sorted(tuple(r) for r in Q.top_terms_by_language(spark, _root(data_dir, scale)).collect())
    assert got == expected


def _helpfulness(votes):
    if votes is None or len(votes) != 2 or votes[0] is None or votes[1] is None:
        return None
    yes, total = votes
    if total <= 0 or yes < 0 or yes > total:
        return None
    return "helpful" if 2 * yes > total else "unhelpful"


@pytest.mark.parametrize("scale", SCALES)
def test_top_terms_by_helpfulness(spark, data_dir, scale):
    docs = [(_helpfulness(r["helpful"]), r["review_text"] or "")
            for r in _table(data_dir, scale, "review_records")]
    docs = [d for d in docs if d[0] is not None]
    a, n_c, n = brute.counts(docs, _stopwords(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    got = sorted(tuple(r) for r in Q.top_terms_by_helpfulness(spark, _root(data_dir, scale)).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_report_equals_scoring_all_counts_together(spark, data_dir, scale):
    import duckdb
    from collections import Counter
    from chisel.plans import reference_sql as R

    a, n_c, n = brute.counts(_review_docs(data_dir, scale), _stopwords(data_dir, scale))
    a, n_c = Counter(a), Counter(n_c)
    con = duckdb.connect()
    con.execute("CREATE VIEW count_lines AS SELECT * FROM read_parquet("
                f"'{_root(data_dir, scale)}/count_lines.parquet')")
    for kind, term, category, docs in con.execute(R.MERGED_COUNT_RUNS).fetchall():
        if kind == "t":
            a[(term, category)] += docs
        elif kind == "c":
            n_c[category] += docs
        else:
            n += docs
    expected = brute.report(brute.top_terms(brute.scores(a, n_c, n)))
    got = [r.line for r in
           Q.incremental_term_selection(spark, _root(data_dir, scale)).orderBy("line_no").collect()]
    assert got == expected


def _parsed_lines(data_dir, scale):
    import json
    out = []
    for row in _table(data_dir, scale, "review_lines"):
        try:
            record = json.loads(row["value"])
        except (ValueError, TypeError):
            record = None
        out.append((row["line_id"], row["value"], record if isinstance(record, dict) else None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_rejected_review_lines(spark, data_dir, scale):
    expected = set()
    for line_id, value, record in _parsed_lines(data_dir, scale):
        if record is None:
            expected.add((line_id, "unparsable", value))
        elif not (isinstance(record.get("category"), str) and record["category"]):
            expected.add((line_id, "unlabelled", value))
    got = {tuple(r) for r in Q.rejected_review_lines(spark, _root(data_dir, scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_run_summary(spark, data_dir, scale):
    docs = _review_docs(data_dir, scale)
    got = Q.run_summary(spark, _root(data_dir, scale)).first()
    assert (got.n, got.categories) == (len(docs), len({c for c, _ in docs}))


@pytest.mark.parametrize("scale", SCALES)
def test_top_terms_by_rating(spark, data_dir, scale):
    docs = []
    for _, value, record in _parsed_lines(data_dir, scale):
        if record is not None and brute.is_finite_rating(record.get("overall")):
            docs.append((str(int(record["overall"])), brute.parse_line(value)[1] or ""))
    a, n_c, n = brute.counts(docs, _stopwords(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    got = sorted(tuple(r) for r in Q.top_terms_by_rating(spark, _root(data_dir, scale)).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_top_terms_of_summaries(spark, data_dir, scale):
    docs = []
    for _, _, record in _parsed_lines(data_dir, scale):
        if record is not None and isinstance(record.get("category"), str) and record["category"]:
            summary = record.get("summary")
            docs.append((record["category"], summary if isinstance(summary, str) else ""))
    a, n_c, n = brute.counts(docs, _stopwords(data_dir, scale))
    expected = sorted(brute.top_terms(brute.scores(a, n_c, n)))
    got = sorted(tuple(r) for r in Q.top_terms_of_summaries(spark, _root(data_dir, scale)).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_tokens_and_stopword_removal(spark, data_dir, scale):
    stop = _stopwords(data_dir, scale)
    expected_tokens, expected_kept = [], []
    for line_id, value, _ in _parsed_lines(data_dir, scale):
        parsed = brute.parse_line(value)
        if parsed is None or not parsed[0]:
            continue
        for pos, token in enumerate(brute.tokens(parsed[1] or ""), start=1):
            expected_tokens.append((line_id, pos, token))
            if token not in stop:
                expected_kept.append((line_id, pos, token))
    root = _root(data_dir, scale)
    for query, expected in ((Q.tokenize_text, expected_tokens), (Q.remove_stopwords, expected_kept)):
        got = query(spark, root).select("line_id", "pos", "token").collect()
        assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_joined_stopword_table_gives_the_same_results(spark, data_dir, scale):
    from chisel.operators import counting, report, terms
    from chisel.operators.terms import Stopwords
    from chisel.plans.pipeline import top_terms_of_documents

    root = _root(data_dir, scale)
    words = Q.load_stopwords(spark, root)
    inline, joined = Stopwords.of(words), Stopwords.of(words, max_literal=1)
    assert inline.literal is not None and joined.literal is None
    docs = Q.review_docs(spark, root)
    for grain in (lambda s: counting.count_documents(docs, s),
                  lambda s: terms.document_term_sets(docs, s),
                  lambda s: report.report_lines(top_terms_of_documents(docs, s))):
        assert sorted(map(repr, grain(joined).collect())) == sorted(map(repr, grain(inline).collect()))
