"""Inputs at the edge of what is accepted, with expected rows written by hand (all made up)."""

from pyspark.sql import functions as F

from chisel.functions import html, json
from chisel.operators import counting, scoring, selection, terms
from chisel.plans import pipeline
from chisel.sources import text_files


def test_lines_hold_exactly_one_object(spark):
    lines = ['{"category":"A"}', ' {"category":"A"}\t', '{"category":"A"},{}] junk', '{"category":"A"} {}',
             '{"category":"A"},{"end":1}]', "", "null", '[{"category":"A"}]']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    kept = rows.where(json.parse_object(F.col("line"), ["category"]).isNotNull())
    assert sorted(r["i"] for r in kept.collect()) == [0, 1]


def test_number_text_is_kept_as_written(spark):
    numbers = ["1.50", "1e2", "NaN", "50", "-0.10"]
    rows = spark.createDataFrame([(n, '{"text": %s}' % n) for n in numbers], "n string, line string")
    value = json.parse_object(F.col("line"), ["text"])["text"]
    got = rows.select("n", json.string_or_number_text(value, F.col("line"), "text").alias("t")).collect()
    assert [(r["n"], r["t"]) for r in got] == [(n, n) for n in numbers]


def test_number_text_of_the_top_level_field_counts(spark):
    lines = ['{"text":5.0,"n":{"text":5}}', '{"n":[{"text":5},{"x":"}"}],"text":5.0}', '{"a":"\\"text\\":5,{[","text":5.0}',
             '{"text":5,"text" : 5.0 }', '{"b":"text","text":5.0,"c":"' + '\\n{' * 20000 + '"}']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    value = json.parse_object(F.col("line"), ["text"])["text"]
    got = rows.select(json.string_or_number_text(value, F.col("line"), "text").alias("t")).collect()
    assert [r["t"] for r in got] == ["5.0"] * len(lines)


def test_keys_are_exactly_one_array_of_strings(spark):
    texts = ['["n"]', '["c", "A"]', '["n"] junk', '["n"]]', '["c", null]', '["c", 1]', "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json.string_array(F.col("t")).alias("a"))
    assert {r["t"]: r["a"] for r in rows.collect() if r["a"] is not None} == {'["n"]': ["n"], '["c", "A"]': ["c", "A"]}
    counts = spark.createDataFrame([("7",), (" 7\n",), ("7\u0085",), ("7.0",)], "t string")
    assert [r[0] for r in counts.select(json.strict_json_integer(F.col("t"))).collect()] == [7, 7, None, None]


def test_documents_with_equal_keys_stay_apart(spark):
    docs = spark.createDataFrame([(1, "A", "red car"), (1, "A", "blue car"), (2, "A", "the")],
                                 "line_id long, category string, text string")
    table = spark.createDataFrame([("the",)], "word string")
    for most in (10, 0):
        rows = terms.document_term_sets(docs, terms.Stopwords.of(table, max_literal=most)).collect()
        assert sorted((r["line_id"], r["terms"]) for r in rows) == [(1, ["blue", "car"]), (1, ["car", "red"]), (2, [])]


def test_pairs_without_a_positive_denominator_are_skipped(spark):
    inputs = spark.createDataFrame([("A", "x", 1, 2, 3, 10), ("B", "y", 1, 2, 0, 10), ("A", "z", 1, 0, 3, 10)],
                                   "category string, term string, a long, df long, n_c long, n long")
    assert [r["term"] for r in scoring.chi_square_scores(inputs).collect()] == ["x"]


def test_a_hot_category_is_cut_before_the_shuffle(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.range(400).select(F.when(F.col("id") % 10 == 0, "B").otherwise("A").alias("category"),
                                       F.concat_ws(" ", F.lit("word"), F.concat(F.lit("w"), F.col("id") % 97)).alias("text"))
        none = terms.Stopwords.from_list(spark, ["a"])
        top = selection.top_terms(pipeline.scores_from_counts(counting.count_documents(docs, none)), 5)
        top.collect()
        plan = top._jdf.queryExecution().executedPlan().toString()
        final = plan.split("Initial Plan")[0]
        assert "row_number(), 5, Partial" in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_report_lines_end_at_line_feeds_only(spark, scratch):
    lines = spark.createDataFrame([(1, "a\rb x:1"), (2, ""), (3, "x")], "line_no long, line string")
    text_files.write_single_text_file(lines, f"{scratch}/report")
    assert [tuple(r) for r in text_files.read_single_text_file(spark, f"{scratch}/report").collect()] == [
        (1, "a\rb x:1"), (2, ""), (3, "x")]
    text_files.withdraw_text_file(spark, f"{scratch}/report")
    assert not text_files.is_complete(spark, f"{scratch}/report")


def test_character_references(spark):
    page = "<p>a &copy; b &#233;t&#xe9; &amp;copy; &lt;x&#0;y</p>"
    text = spark.createDataFrame([(page,)], "h string").select(html.visible_text(F.col("h"))).first()[0]
    assert text.split() == ["a", "b", "été", "&copy;", "<x", "y"]
