"""Check a job's result against its plain SQL or brute-force reference implementation."""

from pyspark.sql import DataFrame

from quarterbook.plain_sql import has_plain_sql, plain_sql
from tests.support import brute_force
from tests.support.tables import assert_same_rows, query_duckdb


def has_exact_result(job_name: str) -> bool:
    return has_plain_sql(job_name) or hasattr(brute_force, job_name)


def assert_expected_result(job_name: str, result_df: DataFrame, data_dir: str) -> None:
    if has_plain_sql(job_name):
        expected_columns, expected_rows = query_duckdb(data_dir, plain_sql(job_name))
        assert result_df.columns == expected_columns
        assert_same_rows(result_df, expected_rows)
    else:
        # Exclude the error detail column from the comparison because it is free text.
        assert_same_rows(
            result_df.drop("detail"), list(getattr(brute_force, job_name)(data_dir))
        )
