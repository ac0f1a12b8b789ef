"""Plan shape of the term selection, and the score checked against Spark ML's chi-square test."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest

from chisel.operators import counting
from chisel.operators.terms import Stopwords
from chisel.plans import queries as Q
from chisel.plans.pipeline import scores_from_counts, top_terms_of_documents


def _executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_terms_plan_runs_in_the_jvm_and_shares_one_aggregation(spark, data_dir):
    top = Q.top_terms_per_category(spark, f"{data_dir.rstrip('/')}/sf0.001")
    planned = top._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in planned and "ArrowEvalPython" not in planned
    assert planned.count("WindowGroupLimit") >= 2
    plan = _executed_plan(top)
    assert "ReusedExchange" in plan


def test_counting_splits_every_text_once(spark, data_dir):
    counts = Q.one_pass_counts(spark, f"{data_dir.rstrip('/')}/sf0.001")
    plan = _executed_plan(counts).split("== Initial Plan ==")[0]
    assert "ReusedExchange [term#" in plan


def test_saved_counts_scan_reads_only_the_term_partition(spark, scratch):
    from chisel.sources import counts as saved
    # Made-up counts for the test.
    rows = [("t", "cat", "A", 3), ("c", None, "A", 4), ("n", None, None, 4)]
    saved.write_counts_table(spark.createDataFrame(rows, counting.COUNT_SCHEMA), f"{scratch}/c")
    plan = saved.read_counts_table(spark, f"{scratch}/c", kinds=("t",))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "(kind" in plan


DOCS = [("A", "red apple"), ("A", "red cherry"), ("A", "green apple"), ("B", "red car"),
        ("B", "blue car"), ("B", "fast car"), ("C", "green tea"), ("C", "black tea apple")]


@pytest.mark.parametrize("term,category", [("red", "A"), ("apple", "A"), ("car", "B"),
                                           ("tea", "C"), ("green", "C")])
def test_score_equals_spark_ml_chi_square(spark, term, category):
    docs = spark.createDataFrame(DOCS, "category string, text string")
    stop = Stopwords.from_list(spark, [])
    counts = counting.count_documents(docs, stop)
    ours = {(r.category, r.term): r.chi2 for r in scores_from_counts(counts).collect()}
    rows = [(float(c == category), Vectors.dense([float(term in t.split())])) for c, t in DOCS]
    frame = spark.createDataFrame(rows, ["label", "features"])
    ml = ChiSquareTest.test(frame, "features", "label").first().statistics[0]
    assert ours[(category, term)] == pytest.approx(ml, rel=1e-12)


def test_documents_without_terms_still_count(spark):
    docs = spark.createDataFrame([("A", "x"), ("A", "word"), ("B", "other word")],
                                 "category string, text string")
    top = top_terms_of_documents(docs, Stopwords.from_list(spark, []))
    assert {(r.category, r.term) for r in top.collect()} == {("A", "word"), ("B", "other"),
                                                             ("B", "word")}
    sizes = {r.category: r.n_c for r in counting.category_sizes(docs).collect()}
    assert sizes == {"A": 2, "B": 1}


def test_top_terms_of_documents_split_no_text_again(spark, capsys):
    docs = spark.createDataFrame(DOCS, "category string, text string")
    top_terms_of_documents(docs, Stopwords.from_list(spark, ["none"])).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "split(" not in plan
