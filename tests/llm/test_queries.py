"""Check that corpus reports with a DuckDB reference query return the same columns and rows as that query."""

import duckdb
import pytest

from loglantern.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates", "archives", "exact duplicates"],
)
def test_report_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{queries.table_path(sample_dir, name)}'"
            )
        expected = connection.sql(statement).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names and expected.num_rows
    assert_same_rows(collect_rows(result_df), collect_rows(expected))
