"""The count-record and stopword queries equal their plain-SQL statements run by DuckDB."""

import duckdb
import pytest

from chisel.plans import queries as Q
from chisel.plans import reference_sql as R

STATEMENTS = {
    "load_stopwords": R.STOPWORD_SET,
    "parse_count_lines": R.COUNT_RECORDS,
    "term_count_records": R.TERM_COUNT_RECORDS,
    "merge_count_runs": R.MERGED_COUNT_RUNS,
    "count_lines_stats": R.COUNT_RUN_STATS,
    "count_lines_report": R.COUNT_RUN_REPORT,
}


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_equals_sql(spark, data_dir, scale, name):
    root = f"{data_dir.rstrip('/')}/{scale}"
    con = duckdb.connect()
    for table in ("stopword_lines", "count_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = _rows(con.execute(STATEMENTS[name]).fetchall())
    assert _rows(getattr(Q, name)(spark, root).collect()) == expected


def test_report_sql_on_made_up_records(spark, scratch):
    # Made-up count records for the test, with junk lines and a repeated key.
    values = ['["n"]\t10', '["c","A"]\t4', '["c","B"]\t6', '["t","cat","A"]\t3',
              '["t","cat","B"]\t1', '["t","dog","B"]\t5', '["t","dog","B"]\t1 ',
              '["t","eel","A"]\t4', "junk", '["x","A"]\t1', '["t","cat"]\t2', '["c","A"]\t2x']
    spark.createDataFrame(list(enumerate(values)), "line_id long, value string") \
        .write.parquet(f"{scratch}/count_lines.parquet")
    con = duckdb.connect()
    con.execute("CREATE VIEW count_lines AS SELECT * FROM read_parquet("
                f"'{scratch.removeprefix('file:')}/count_lines.parquet')")
    expected = _rows(con.execute(R.COUNT_RUN_REPORT).fetchall())
    got = _rows(Q.count_lines_report(spark, scratch).collect())
    assert got == expected
    assert [line for _, line in got][-1] == "cat dog eel"
