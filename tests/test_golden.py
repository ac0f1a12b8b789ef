"""Small hand-checked cases: ingest, terms, scores, ties, degenerate corpora, formatting."""

import pytest
from pyspark.sql import functions as F
from chisel.operators import counting, documents, report, scoring, selection, terms
from chisel.operators.terms import Stopwords
from chisel.plans.pipeline import report_of_documents, scores_from_counts, top_terms_of_documents

STOP = ["the", "and", "book"]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


INGEST = [
    ('{"category":"A","reviewText":"x"}', ("A", "x")),
    ('{"category":"A"}', ("A", "")),
    ('{"category":"A","reviewText":null}', ("A", "")),
    ('{"category":"A","reviewText":"x","overall":NaN}', ("A", "x")),
    ('{"category":"A","category":"B","reviewText":"x"}', ("B", "x")),
    ('{"category":"A","reviewText":50}', ("A", "50")),
    (' {"category":"A","reviewText":"x"}\r', ("A", "x")),
    ('{"category":"","reviewText":"x"}', None),
    ('{"reviewText":"x"}', None),
    ('{"Category":"A"}', None),
    ('{"category":false,"reviewText":"x"}', None),
    ('{"category":0,"reviewText":"x"}', None),
    ('{"category":"A","reviewText":"x"', None),
    ("{'category':'A','reviewText':'x'}", None),
    ('{"category":"A","reviewText":"x"} junk', None),
    ('{"category":"A"}] junk', None),
    ('[{"category":"A","reviewText":"x"}]', None),
    ('{"category":"A"}{"category":"B"}', None),
    ("null", None),
    ("5", None),
    ("", None),
    ("   ", None),
]


def test_ingest_keeps_exactly_one_object_per_line(spark):
    lines = _lines(spark, [v for v, _ in INGEST])
    got = {r.line_id: (r.category, r.text) for r in documents.review_documents(lines).collect()}
    expected = {i: e for i, (_, e) in enumerate(INGEST) if e is not None}
    assert got == expected


def test_rejected_lines_give_reasons_and_cover_the_rest(spark):
    lines = _lines(spark, [v for v, _ in INGEST])
    rejected = {r.line_id: r.reason for r in documents.rejected_review_lines(lines).collect()}
    docs = {r.line_id for r in documents.review_documents(lines).collect()}
    assert docs.isdisjoint(rejected) and docs | set(rejected) == set(range(len(INGEST)))
    assert rejected[7] == "unlabelled" and rejected[10] == "unlabelled"
    assert rejected[12] == "unparsable" and rejected[20] == "unparsable"


TERMS = [
    ("The PLOT, the plot!", ["plot"]),
    ("mp3player 4K x2", ["mp", "player"]),
    ("don't re-read", ["don", "re", "read"]),
    ("a<b>c x|y ^^ <br />", ["<br", "^^", "a<b>c", "x|y"]),
    ("5€uro §law back\\slash", ["back", "law", "slash", "uro"]),
    ("Café ÜBER", ["café", "über"]),
    ("aa bb\u001ccc٣dd", ["aa", "bb", "cc", "dd"]),
    ("it’s “ok”", ["it’s", "“ok”"]),
    ("İ", ["i̇"]),
    ("ΟΔΟΣ", ["οδος"]),
    ("😀 😀😀", ["😀😀"]),
    ("x\U00016AC1y kawi\U00011F52nag", ["kawi", "nag"]),
    (None, []),
]


@pytest.mark.parametrize("literal", [True, False])
def test_document_term_sets(spark, literal):
    docs = spark.createDataFrame([(i, "c", t) for i, (t, _) in enumerate(TERMS)],
                                 "line_id long, category string, text string")
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    stop = Stopwords.from_list(spark, STOP)
    if not literal:
        stop = Stopwords(stop.table, None)
    got = {r.line_id: list(r.terms) for r in terms.document_term_sets(docs, stop).collect()}
    assert got == {i: e for i, (_, e) in enumerate(TERMS)}


def test_split_tokens_keeps_one_character_pieces(spark):
    docs = spark.createDataFrame([(1, "mp3player 4k"), (2, "don't re-read"), (3, "a<b>c <br />")],
                                 "line_id long, text string")
    got = {}
    for r in terms.split_tokens(terms.lowercase_text(docs)).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    assert got == {1: [(1, "mp"), (2, "player"), (3, "k")],
                   2: [(1, "don"), (2, "t"), (3, "re"), (4, "read")],
                   3: [(1, "a<b>c"), (2, "<br"), (3, ">")]}


def test_stopword_file_lines(spark):
    lines = spark.createDataFrame([(" The ",), ("",), ("and",), ("AND",), ("book",), ("\t  ",),
                                   ("à propos\t",)], "value string")
    assert sorted(r.word for r in terms.load_stopwords(lines).collect()) == \
        ["and", "book", "the", "à propos"]


F3 = [
    ("Book", "The plot, the PLOT and great characters!"),
    ("Book", "Great plot; a 5star book"),
    ("Book", "slow characters"),
    ("Music", "great sound & great lyrics"),
    ("Music", "Sound-quality: slow"),
    ("Music", None),
    ("Toy", "great blocks"),
    ("Void", "a 1 the"),
]


@pytest.fixture()
def f3(spark):
    return spark.createDataFrame(F3, "category string, text string") \
        .withColumn("text", F.coalesce("text", F.lit("")))


def test_counts_and_scores_of_a_small_corpus(spark, f3):
    stop = Stopwords.from_list(spark, STOP)
    counts = counting.count_documents(f3, stop)
    rows = {(r.kind, r.term, r.category): r.docs for r in counts.collect()}
    assert rows[("n", None, None)] == 8
    assert {k[2]: v for k, v in rows.items() if k[0] == "c"} == {"Book": 3, "Music": 3, "Toy": 1,
                                                                 "Void": 1}
    inputs = scoring.scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))
    table = {(r.category, r.term): (r.a, r.b, r.c, r.d)
             for r in scoring.contingency_table(inputs).collect()}
    assert table[("Book", "great")] == (2, 2, 1, 3)
    assert table[("Toy", "blocks")] == (1, 0, 0, 7)
    assert all(sum(cells) == 8 for cells in table.values())
    scores = {(r.category, r.term): r.chi2 for r in scores_from_counts(counts).collect()}
    assert scores[("Book", "characters")] == pytest.approx(40 / 9)
    assert scores[("Book", "star")] == pytest.approx(40 / 21)
    assert scores[("Music", "great")] == pytest.approx(8 / 15)
    assert scores[("Toy", "blocks")] == pytest.approx(8.0)
    assert scores[("Toy", "great")] == pytest.approx(8 / 7)
    assert len(scores) == 12


def test_report_with_k_3_and_k_1(spark, f3):
    stop = Stopwords.from_list(spark, STOP)
    lines3 = [r.line for r in sorted(report_of_documents(f3, stop, 3).collect())]
    assert lines3 == ["Book characters:4.4444 plot:4.4444 star:1.9048",
                      "Music sound:4.4444 lyrics:1.9048 quality:1.9048",
                      "Toy blocks:8.0000 great:1.1429",
                      "blocks characters great lyrics plot quality sound star"]
    lines1 = [r.line for r in sorted(report_of_documents(f3, stop, 1).collect())]
    assert lines1 == ["Book characters:4.4444", "Music sound:4.4444", "Toy blocks:8.0000",
                      "blocks characters sound"]


def test_degenerate_corpora(spark):
    stop = Stopwords.from_list(spark, STOP)

    def report_for(rows):
        docs = spark.createDataFrame(rows, "category string, text string")
        return [r.line for r in sorted(report_of_documents(docs, stop).collect())]

    assert report_for([("X", "common alpha"), ("Y", "common beta")]) == \
        ["X alpha:2.0000", "Y beta:2.0000", "alpha beta"]
    assert report_for([("X", "alpha"), ("X", "beta")]) == [""]
    assert report_for([]) == [""]


def test_undefined_pairs_are_exactly_the_unscored_ones(spark):
    docs = spark.createDataFrame([("X", "common alpha"), ("Y", "common beta")],
                                 "category string, text string")
    counts = counting.count_documents(docs, Stopwords.from_list(spark, STOP))
    inputs = scoring.scoring_inputs(counting.term_counts(counts), counting.corpus_stats(counts))
    undefined = {(r.category, r.term) for r in scoring.undefined_score_pairs(inputs).collect()}
    assert undefined == {("X", "common"), ("Y", "common")}


def test_score_does_not_overflow(spark):
    row = spark.createDataFrame([(2000, 5000, 4000, 78829)], "a long, df long, n_c long, n long")
    value = row.select(scoring.chi_square(F.col("a"), F.col("df"), F.col("n_c"), F.col("n"))).first()[0]
    assert value == 13519.542804599105
    huge = spark.createDataFrame([(2 * 10**9, 5 * 10**9, 4 * 10**9, 10**11)],
                                 "a long, df long, n_c long, n long")
    big = huge.select(scoring.chi_square(F.col("a"), F.col("df"), F.col("n_c"), F.col("n"))).first()[0]
    a, df, n_c, n = 2 * 10**9, 5 * 10**9, 4 * 10**9, 10**11
    assert big == pytest.approx(n * (a * n - df * n_c) ** 2 / (df * (n - df) * n_c * (n - n_c)))


def test_categories_in_code_point_order(spark):
    top = spark.createDataFrame([(c, 1, "t", 1.0) for c in ["b", "Z", "é", "CDs", "Cell"]],
                                "category string, rank long, term string, chi2 double")
    order = sorted((r.position, r.category) for r in report.category_order(top).collect())
    assert [c for _, c in order] == ["CDs", "Cell", "Z", "b", "é"]


def test_ties_at_the_cut_follow_term_order(spark):
    scores = spark.createDataFrame([("c", t, 1.0) for t in ["d", "b", "a", "c"]] + [("c", "z", 2.0)],
                                   "category string, term string, chi2 double")
    top = [(r.rank, r.term) for r in sorted(selection.top_terms(scores, 3).collect(),
                                            key=lambda r: r.rank)]
    assert top == [(1, "z"), (2, "a"), (3, "b")]


def test_top_terms_keep_all_when_fewer_than_k(spark, f3):
    top = top_terms_of_documents(f3, Stopwords.from_list(spark, STOP), 75).collect()
    assert len(top) == 12


def test_ranked_terms_equal_a_window_ranking_with_many_ties(spark):
    import random
    rng = random.Random(3)
    # Made-up scores for the test: one large category with long runs of equal scores.
    rows = [("big", f"t{i:05d}", float(rng.choice([1.0, 2.5, 2.5, 7.0, rng.random()])))
            for i in range(3000)]
    rows += [("small", f"s{i}", float(i % 3)) for i in range(7)] + [("Big", "x", 1.0)]
    scores = spark.createDataFrame(rows, "category string, term string, chi2 double") \
        .repartition(5)
    got = sorted(tuple(r) for r in selection.ranked_terms(scores).collect())
    expected = []
    for category in {c for c, _, _ in rows}:
        items = sorted(((-chi2, term) for c, term, chi2 in rows if c == category))
        expected += [(category, rank, term, -neg) for rank, (neg, term) in enumerate(items, 1)]
    assert got == sorted(expected)
