"""Trends, significance, phrases and coverage of terms, against plain Python rules."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

import brute
from chisel.operators import counting, coverage, phrases, selection, significance
from chisel.operators.terms import Stopwords
from chisel.plans import pipeline, queries

SCALES = ["sf0.001", "odd"]


def _documents(spark, root):
    return [(r["category"], r["text"]) for r in queries.labelled_documents(spark, root).collect()]


def _stopwords(spark, root):
    return {r[0] for r in queries.load_stopwords(spark, root).collect()}


def _close(got, expected):
    """Equal rows, with floating-point numbers to nine digits."""
    got, expected = sorted(map(tuple, got)), sorted(expected)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert all(x == (pytest.approx(y, rel=1e-9) if isinstance(y, float) else y) for x, y in zip(a, b)), (a, b)


class _Written(float):
    """A number written with a fraction or exponent."""


@pytest.mark.parametrize("scale", SCALES)
def test_rising_terms(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    stopwords, years = _stopwords(spark, root), defaultdict(list)
    for row in queries.review_lines(spark, root).select("value").collect():
        parsed = brute.parse_line(row["value"])
        if not parsed or not parsed[0]:
            continue
        time = json.loads(row["value"], parse_float=_Written).get("unixReviewTime")
        if type(time) is int and abs(time) < 1e12:
            year = (datetime(1970, 1, 1) + timedelta(seconds=time)).year
            years[parsed[0]].append((year, set(brute.term_set(parsed[1] or "", stopwords))))
    expected = []
    for category, docs in years.items():
        n, m, q = len(docs), sum(y for y, _ in docs), sum(y * y for y, _ in docs)
        a, s = Counter(), Counter()
        for year, held in docs:
            a.update(held)
            for term in held:
                s[term] += year
        found = [(math.sqrt(n) * (n * s[t] - a[t] * m) / math.sqrt(a[t] * (n - a[t]) * (n * q - m * m)), t)
                 for t in a if a[t] * (n - a[t]) * (n * q - m * m) > 0 and n * s[t] > a[t] * m]
        for rank, (trend, term) in enumerate(sorted(found, key=lambda x: (-round(x[0], 9), x[1]))[:75], 1):
            expected.append((category, rank, term, trend))
    _close(queries.rising_terms(spark, root).collect(), expected)


def _tail(a, df, n_c, n):
    return Fraction(sum(math.comb(df, x) * math.comb(n - df, n_c - x) for x in range(a, min(df, n_c) + 1)), math.comb(n, n_c))


@pytest.mark.parametrize("scale", SCALES)
def test_significant_terms(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    a, n_c, n = brute.counts(_documents(spark, root), _stopwords(spark, root))
    df = Counter()
    for (term, _), docs in a.items():
        df[term] += docs
    tests, known = len(df) * len(n_c), {}
    p = {}
    for (term, category), docs in a.items():
        key = docs, df[term], n_c[category]
        if key not in known:
            known[key] = float(_tail(*key, n))
        p[category, term] = known[key]
    least, expected, ranked = 1.0, [], sorted(p.items(), key=lambda x: -x[1])
    smaller = Counter()
    total = 0
    for value, equal in sorted(Counter(float(f"{v:.11e}") for v in p.values()).items()):
        total += equal
        smaller[value] = total
    for (category, term), value in ranked:
        least = min(least, value * tests / smaller[float(f"{value:.11e}")])
        if least <= 0.05:
            expected.append((category, term, value, least))
    got = [tuple(r) for r in queries.significant_terms(spark, root).collect()]
    assert len(got) == len(expected) > 0
    for x, y in zip(sorted(got), sorted(expected)):
        assert x[:2] == y[:2] and x[2:] == pytest.approx(y[2:], rel=1e-6)


def test_adjusted_values_over_many_partitions(spark):
    # Made-up probabilities with ties, sorted over several partitions.
    values = [(i * 7919 % 400) ** 2 / 4e6 for i in range(900)]
    ordered, least, expected = sorted(values), 1.0, {}
    for at in range(len(ordered), 0, -1):
        if at == len(ordered) or ordered[at] != ordered[at - 1]:
            least = min(least, ordered[at - 1] * 5000 / at)
        expected[ordered[at - 1]] = least
    rows = spark.createDataFrame([(v,) for v in values], "p_value double")
    got = {r["p_value"]: r["q_value"] for r in significance.adjusted(rows, 5000).collect()}
    assert got == pytest.approx(expected)


def _brute_phrases(docs, stopwords):
    pairs = [[(x, y) for x, y in zip(p, p[1:]) if len(x) > 1 and len(y) > 1 and not {x, y} & stopwords]
             for p in (brute.pieces(text) for _, text in docs)]
    k = Counter(pair for found in pairs for pair in found)
    r, s, n = Counter(), Counter(), sum(k.values())
    for (x, y), times in k.items():
        r[x] += times
        s[y] += times
    kept = set()
    for (x, y), times in k.items():
        cells = [(times, r[x], s[y]), (r[x] - times, r[x], n - s[y]), (s[y] - times, n - r[x], s[y]),
                 (n - r[x] - s[y] + times, n - r[x], n - s[y])]
        g2 = 2 * sum(o * math.log(o * n / (row * column)) for o, row, column in cells if o)
        if times >= 5 and times * n > r[x] * s[y] and g2 >= 10.83:
            kept.add((x, y))
    return pairs, kept


@pytest.mark.parametrize("scale", SCALES)
def test_phrases_among_the_top_terms(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs, stopwords = _documents(spark, root), _stopwords(spark, root)
    pairs, kept = _brute_phrases(docs, stopwords)
    a, n_c, n = brute.counts(docs, stopwords)
    for (category, _), found in zip(docs, pairs):
        a.update(("_".join(pair), category) for pair in set(found) & kept)
    _close(queries.phrase_selection_job(spark, root).collect(), brute.top_terms(brute.scores(a, n_c, n)))


def test_phrases_with_a_table_of_stopwords(spark):
    # Made-up reviews; a stopword or a single letter between two words keeps them apart.
    docs = spark.createDataFrame([("A", "hot-dog, hot dog the stand x dog")] * 6 + [("B", "a stand")] * 9, "category string, text string")
    table = spark.createDataFrame([("the",)], "word string")
    for most in (10, 0):
        stopwords = Stopwords.of(table, max_literal=most)
        found = phrases.find_phrases(docs, stopwords)
        assert {(r["phrase"], r["occurrences"]) for r in found.collect()} == {("hot_dog", 12), ("dog_hot", 6)}
        counts = phrases.count_phrases(docs, stopwords, found).collect()
        assert sorted(tuple(r) for r in counts) == [("t", "dog_hot", "A", 6), ("t", "hot_dog", "A", 6)]


@pytest.mark.parametrize("scale", SCALES)
def test_coverage_of_the_lists(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs, stopwords = _documents(spark, root), _stopwords(spark, root)
    held = [(category, set(brute.term_set(text, stopwords))) for category, text in docs]
    sizes, lists = Counter(c for c, _ in docs), defaultdict(list)
    for row in queries.top_terms_per_category(spark, root).orderBy("category", "rank").collect():
        lists[row["category"]].append(row["term"])
    expected = []
    for category, terms in lists.items():
        reached = set()
        for rank, term in enumerate(terms, 1):
            reached |= {i for i, (_, own) in enumerate(held) if term in own}
            inside = sum(held[i][0] == category for i in reached)
            expected.append((category, rank, term, inside, len(reached) - inside, inside / sizes[category],
                             (len(reached) - inside) / (len(docs) - sizes[category])))
    _close(queries.term_list_coverage(spark, root).collect(), expected)


def _broadcast_texts(df):
    """How many broadcasts of the plan hold single rows that were made by splitting texts, not counts of them."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    inside = [next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines)) for i in range(len(lines))]
    broadcasts = ["\n".join(lines[i:inside[i]]) for i, line in enumerate(lines) if "- BroadcastExchange" in line]
    return sum("Generate explode" in held and "Aggregate" not in held for held in broadcasts)


def _review_table(spark, folder):
    # Made-up reviews.
    rows = [(i, "AB"[i % 2], f"hot dog number{'abcde'[i % 5]} word{'abc'[i % 3]}") for i in range(60)]
    spark.createDataFrame(rows, "line_id long, category string, text string").write.parquet(f"{folder}/reviews")
    return spark.read.parquet(f"{folder}/reviews")


def test_word_pairs_of_reviews_are_not_broadcast(spark, scratch):
    docs, stopwords = _review_table(spark, scratch), Stopwords.from_list(spark, ["none"])
    # More phrases than the few reviews hold, as when texts are far better compressed than lists of words.
    named = [("hot", "dog", "hot_dog"), *[(f"first{i}", f"second{i}", f"first{i}_second{i}") for i in range(2000)]]
    found = phrases.count_phrases(docs, stopwords, spark.createDataFrame(named, "first string, second string, phrase string"))
    assert {(r["term"], r["category"], r["docs"]) for r in found.collect()} == {("hot_dog", "A", 30), ("hot_dog", "B", 30)}
    assert _broadcast_texts(found) == 0


def test_terms_of_reviews_are_not_broadcast_to_their_lists(spark, scratch):
    docs, stopwords = _review_table(spark, scratch), Stopwords.from_list(spark, ["none"])
    counts = counting.count_documents(docs, stopwords)
    top = selection.top_terms(pipeline.scores_from_counts(counts)).localCheckpoint()
    reached = coverage.list_coverage(docs, stopwords, top, counting.corpus_stats(counts).localCheckpoint())
    assert reached.count() == top.count() > 0
    assert _broadcast_texts(reached) == 0
