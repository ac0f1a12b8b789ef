"""Lists without overlapping terms, and how stable lists are, against plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import brute
from chisel.operators import stability, variety
from chisel.operators.terms import Stopwords
from chisel.plans import queries

SCALES = ["sf0.001", "odd"]


def _documents(spark, root):
    return [(r["category"], r["text"]) for r in queries.review_docs(spark, root).collect()]


def _plain_lists(ranking, held, k):
    """Greedy lists from ``(category, rank, term, chi2)`` rows and each term's set of documents."""
    lists = defaultdict(list)
    for category, rank, term, chi2 in sorted(ranking):
        own = lists[category]
        if len(own) < k and not any(2 * len(held[term] & held[t]) > len(held[term] | held[t]) for _, _, _, t, _ in own):
            own.append((category, len(own) + 1, rank, term, chi2))
    return [row for own in lists.values() for row in own]


@pytest.mark.parametrize("scale", SCALES)
def test_lists_without_overlaps(spark, data_dir, scale):
    root, held = f"{data_dir}/{scale}", defaultdict(set)
    stopwords = queries.stopwords(spark, root).words
    for at, (_, text) in enumerate(_documents(spark, root)):
        for term in brute.term_set(text, set(stopwords)):
            held[term].add(at)
    ranking = [(r["category"], r["rank"], r["term"], r["chi2"]) for r in queries.ranked_terms(spark, root).collect()]
    got = [tuple(r) for r in queries.distinct_term_lists(spark, root).collect()]
    assert sorted(got) == sorted(_plain_lists(ranking, held, 75))
    assert any(place < rank for _, place, rank, _, _ in got)


def test_lists_go_on_until_full_or_used_up(spark):
    # Made-up documents: the first terms nearly always come together, the later ones less often.
    texts = [" ".join("w" + "xyz"[t // 10 - 1] + "abcdefghij"[t % 10] for t in range(10, 40) if (at * 7 + t * t) % (2 + t // 6) or at == t) for at in range(40)]
    docs = spark.createDataFrame([(i, "A", text) for i, text in enumerate(texts)], "line_id long, category string, text string")
    terms = sorted({t for text in texts for t in text.split()}, reverse=True)
    ranking = [(c, rank, term, 100.0 - rank) for c in "AB" for rank, term in enumerate(terms[:20 if c == "A" else 30], 1)]
    held = {t: {i for i, text in enumerate(texts) if t in text.split()} for t in terms}
    rows = spark.createDataFrame(ranking, "category string, rank long, term string, chi2 double")
    for k, batch in ((6, 2), (50, 3), (4, None)):
        got = variety.distinct_lists(docs, Stopwords.from_list(spark, ["none"]), rows, k, batch=batch).collect()
        assert sorted(map(tuple, got)) == sorted(_plain_lists(ranking, held, k))


def test_no_reviews_no_lists(spark):
    docs = spark.createDataFrame([], "line_id long, category string, text string")
    ranking = spark.createDataFrame([], "category string, rank long, term string, chi2 double")
    stopwords = Stopwords.from_list(spark, ["none"])
    assert variety.distinct_lists(docs, stopwords, ranking).count() == 0
    assert stability.rank_stability(docs, stopwords, ranking).count() == 0


def test_documents_are_drawn_once_on_average(spark):
    from pyspark.sql import functions as F
    times = [r[0] for r in spark.range(20000).select(stability.times_drawn("id", F.lit(3))).collect()]
    shares = Counter(times)
    assert np.mean(times) == pytest.approx(1, abs=0.03) and np.var(times) == pytest.approx(1, abs=0.05)
    assert shares[0] / 20000 == pytest.approx(0.368, abs=0.015)


def test_stability_of_the_lists(spark, data_dir):
    root, draws = f"{data_dir}/sf0.001", 300
    docs, stopwords = _documents(spark, root), set(queries.stopwords(spark, root).words)
    held = [(category, brute.term_set(text, stopwords)) for category, text in docs]
    random, again = np.random.default_rng(5), Counter()
    for _ in range(draws):
        a, n_c = Counter(), Counter()
        for at in random.integers(0, len(held), len(held)):
            category, terms = held[at]
            n_c[category] += 1
            a.update((term, category) for term in terms)
        again.update((c, term) for c, _, term, _ in brute.top_terms(brute.scores(a, n_c, len(held))))
    got = queries.rank_stability(spark, root).collect()
    off = [abs(r["kept"] - again[r["category"], r["term"]] / draws) for r in got]
    # Both sides are estimates, so their difference may be somewhat larger than either's error.
    assert np.mean(np.array(off) <= 0.12) >= 0.95 and max(off) <= 0.25
    assert {(r["category"], r["rank"], r["term"]) for r in got} == {
        (r["category"], r["rank"], r["term"]) for r in queries.top_terms_per_category(spark, root).collect()}


def test_stability_ignores_the_order_of_rows(spark):
    # Made-up reviews.
    rows = [(i, "AB"[i % 2], f"term{'abcde'[i % 5]} word{'abc'[i % 3]} same{'ab'[i % 2]}") for i in range(60)]
    top = spark.createDataFrame([("A", 1, "samea"), ("B", 2, "wordb")], "category string, rank long, term string")
    results = []
    for some in (rows, rows[::-1]):
        docs = spark.createDataFrame(some, "line_id long, category string, text string").repartition(3)
        results.append(sorted(map(tuple, stability.rank_stability(docs, Stopwords.from_list(spark, ["none"]), top, 2).collect())))
    assert results[0] == results[1] and results[0][0] == ("A", 1, "samea", 1.0)


def test_distinct_lists_take_their_ranking_from_stored_counts(spark, data_dir, monkeypatch, capsys):
    ranked = queries.selection.ranked_terms
    monkeypatch.setattr(queries.selection, "ranked_terms", lambda scores: (scores.explain(), ranked(scores))[1])
    queries.distinct_term_lists(spark, f"{data_dir}/sf0.001")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "split(" not in plan


def test_terms_out_of_reach_are_not_counted_in_draws(spark):
    from chisel.operators import counting, scoring, selection
    # Made-up reviews: "plain" and "dull" are as common in one category as in the other.
    rows = [(i, "AB"[i % 2], ["alpha", "beta"][i % 2] + [" plain", " dull", ""][i % 3]) for i in range(3000)]
    docs, none = spark.createDataFrame(rows, "line_id long, category string, text string"), Stopwords.from_list(spark, ["none"])
    counts = counting.count_documents(docs, none)
    inputs = scoring.scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))
    assert sorted(r["term"] for r in stability.contenders(inputs, 1).collect()) == ["alpha", "beta"]
    assert len(stability.contenders(inputs, 4).collect()) == 4
    top = selection.top_terms(scoring.chi_square_scores(inputs), 2)
    some, everything = (sorted(map(tuple, stability.rank_stability(docs, none, top, 2, draws=20, inputs=given).collect()))
                        for given in (inputs, None))
    assert some == everything and len(some) == 4
