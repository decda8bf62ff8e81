from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import plan_of, to_arrow
from windrow import plans
from windrow.sources import schemas

QUERIES = plans.catalog()
STATEMENTS = plans.sql_definitions()


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(to_arrow([], schema), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        yield connection


def to_rounded_multiset(rows) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def test_every_sql_statement_has_a_query_and_every_query_has_a_docstring():
    assert STATEMENTS.keys() <= QUERIES.keys()
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_and_matches_reference_sql_if_defined(
    spark, tables, database, stored_steps, name
):
    result_df = QUERIES[name](spark, tables)
    rows = result_df.collect()
    assert rows
    physical_plans = "".join(map(plan_of, [*stored_steps, result_df]))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plans
    if name in STATEMENTS:
        expected = database.sql(STATEMENTS[name])
        assert result_df.columns == expected.columns
        assert to_rounded_multiset(rows) == to_rounded_multiset(expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_tables, name):
    expected_row_count = 6 if name == "grace_period_sweep" else 0
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_row_count
