"""The text queries against SQL statements of their results over the delivered tables."""

import duckdb
import pytest
from frames import diff, spark_rows, sql_rows

from stayframe.llm import queries, queries_sql

CASES = [
    (queries.texts_without_repeated_lines, queries_sql.LINES_WITHOUT_REPEATS),
    (queries.fixed_phrases, queries_sql.FIXED_PHRASES),
]


@pytest.mark.parametrize("table_set", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, table_set, query, sql):
    data_dir = f"{data_root}/{table_set}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    problem = diff(spark_rows(query(spark, data_dir)), sql_rows(con, sql))
    assert problem is None, problem
