import duckdb
import pytest

from claimsieve.llm import definitions, jobs


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.archived_pages, "pages", definitions.ARCHIVED_PAGES),
        (jobs.near_duplicate_groups, "documents", definitions.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["archived_pages", "near_duplicate_groups"],
)
def test_job_matches_sql_definition(spark, medium_dir, job, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = job(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
