"""Tests for jobs that modify stored tables: preserving existing data, quarantining rows and retrying after failure."""

from datetime import datetime
from decimal import Decimal

import pytest

from quarterbook.errors import IntegrityError, MissingInputError
from quarterbook.functions.money import total
from quarterbook.operators.quarters import period_keys
from quarterbook.plans import load
from quarterbook.plans.backfill import run_backfill_archives
from quarterbook.plans.summary import run_refresh_quarter_summary, summarize_quarters
from quarterbook.registry.merge import run_upsert_insurers
from quarterbook.sources.files import read_metrics
from quarterbook.sources.stored import KeyedTable, QuarterTable
from quarterbook.sources.tables import read_table, read_tables, seed_warehouse
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.dashboard import run_stream_top_insurers
from tests.support.expected import assert_expected_result
from tests.support.stops import list_parquet_files, stopped_at
from tests.support.tables import (
    assert_same_rows,
    append_rows,
    read_rows,
    collect_sorted_rows,
    table,
    write_tables,
    build_zip,
)


def test_load_is_idempotent_after_failure_between_dimension_and_fact_writes(
    spark, awkward_dir, tmp_path
):
    with stopped_at(QuarterTable, "replace_quarters"):
        load.run_load_star_schema(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.expenses.read().isEmpty() and not warehouse.insurers.read().isEmpty()
    )
    for _ in range(2):
        result = load.run_load_star_schema(spark, awkward_dir, str(tmp_path))
    assert_expected_result("load_star_schema", result, awkward_dir)
    violations = (
        spark.read.parquet(f"{warehouse.path}/size_violations")
        .select("column_name", "rule_name")
        .distinct()
    )
    assert {("period_label", "too_long"), ("registry_id", "int_overflow")} <= set(
        collect_sorted_rows(violations)
    )


def test_load_rejects_primary_and_foreign_key_violations(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = table(spark, "expenses", [(1, 7, "1T", 2025, 1)]).withColumnRenamed(
        "expense_id", "line_no"
    )
    with pytest.raises(IntegrityError, match="2 row"):
        load.load_star_schema(warehouse, table(spark, "insurers", [(7,), (7,)]), lines)
    with pytest.raises(IntegrityError, match="Insurer 7"):
        load.load_star_schema(warehouse, table(spark, "insurers", [(8,)]), lines)
    with pytest.raises(MissingInputError, match="registry_id"):
        load.build_insurer_dimension(lines.drop("registry_id"))
    assert warehouse.expenses.read().isEmpty()


def test_refresh_overwrites_only_staged_quarters_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    with stopped_at(QuarterTable, "replace_quarters"):
        load.run_refresh_warehouse(spark, awkward_dir, str(tmp_path))
    (tmp_path / "warehouse" / "expenses").mkdir()
    with stopped_at(Warehouse, "add_insurers", after=True):
        load.run_refresh_warehouse(spark, awkward_dir, str(tmp_path))
    historical_files = list_parquet_files(
        tmp_path / "warehouse" / "expenses" / "fiscal_year=2022"
    )
    for _ in range(2):
        result = load.run_refresh_warehouse(spark, awkward_dir, str(tmp_path))
        assert_expected_result("refresh_warehouse", result, awkward_dir)
    assert historical_files and historical_files < list_parquet_files(tmp_path)
    fact = read_table(spark, str(tmp_path), "expenses")
    assert (
        len(
            set(
                fact.selectExpr(
                    "count(*)", "count(DISTINCT expense_id)", "count(loaded_at)"
                ).first()
            )
        )
        == 1
    )


def test_existing_warehouse_is_not_overwritten_by_input_tables(
    spark, awkward_dir, tmp_path
):
    loaded = (
        load.run_load_star_schema(spark, awkward_dir, str(tmp_path))
        .select("expense_id", "amount")
        .collect()
    )
    load.run_append_new_quarters(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), "expenses").select("expense_id", "amount"),
        loaded,
    )


def test_append_is_idempotent_and_preserves_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    first_run = load.run_append_new_quarters(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    files_before = list_parquet_files(tmp_path / "warehouse")
    second_run = load.run_append_new_quarters(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert list_parquet_files(tmp_path / "warehouse") == files_before
    assert (
        sum(row.appended_count for row in first_run)
        > 0
        == sum(row.appended_count for row in second_run)
    )
    reason_counts = dict(
        spark.read.parquet(f"{tmp_path}/quarantine/rejected")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert set(reason_counts) == {"missing_id", "unknown_insurer"}
    assert sum(reason_counts.values()) == sum(row.rejected_count for row in first_run)


def test_keep_latest_quarters_drops_previously_stored_older_quarters(
    spark, awkward_dir, tmp_path
):
    load.run_keep_latest_quarters(spark, awkward_dir, str(tmp_path))
    result = load.run_keep_latest_quarters(
        spark, awkward_dir, str(tmp_path), quarters=1
    )
    assert collect_sorted_rows(
        result.select("fiscal_year", "fiscal_quarter").distinct()
    ) == [(2024, 4)]


def test_backfill_resumes_with_pending_quarters(spark, awkward_dir, tmp_path):
    with stopped_at(QuarterTable, "replace_quarters", call=3, after=True):
        run_backfill_archives(spark, awkward_dir, str(tmp_path), quarters_per_step=4)
    assert_expected_result(
        "backfill_archives",
        run_backfill_archives(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
    )
    assert read_metrics(spark, str(tmp_path))["quarters_loaded"] == 2
    assert not spark.read.parquet(f"{tmp_path}/quarantine/backfill").isEmpty()
    archives_without_quarter = spark.read.parquet(
        f"{tmp_path}/quarantine/without_quarter"
    ).collect()
    assert {row.url[-6:] for row in archives_without_quarter} == {"3T.pdf", "as.zip"}


def test_backfill_clears_quarter_when_latest_download_is_unreadable(spark, tmp_path):
    url = "https://data.example/2025/1T.zip"
    archive = build_zip({"a.csv": "CD_CONTA_CONTABIL;VL_SALDO_FINAL\n4;1"})
    data_dir = append_rows(
        tmp_path, "ledger_archives", [(1, url, datetime(2025, 5, 1), archive)]
    )
    assert collect_sorted_rows(
        run_backfill_archives(spark, data_dir, f"{tmp_path}/out")
    ) == [(2025, 1, 1, 1, 1)]
    append_rows(tmp_path, "ledger_archives", [(2, url, datetime(2025, 5, 2), None)])
    assert run_backfill_archives(spark, data_dir, f"{tmp_path}/out").isEmpty()


def test_summary_applies_each_batch_once_and_includes_late_arriving_rows(
    spark, awkward_dir, tmp_path
):
    data_dir = append_rows(tmp_path, "expenses", read_rows(awkward_dir, "expenses"))
    out_dir = f"{tmp_path}/out"
    with stopped_at(KeyedTable, "accumulate", call=2, after=True):
        run_refresh_quarter_summary(spark, data_dir, out_dir)
    assert_expected_result(
        "refresh_quarter_summary",
        run_refresh_quarter_summary(spark, data_dir, out_dir),
        data_dir,
    )
    assert read_metrics(spark, out_dir) == {
        "deliveries_applied": [2025],
        "quarters_rebuilt": [],
    }
    append_rows(
        tmp_path,
        "expenses",
        [(10**6, 1, "3T", 2022, 3, Decimal(5), datetime(2025, 12, 1))],
    )
    assert_expected_result(
        "refresh_quarter_summary",
        run_refresh_quarter_summary(spark, data_dir, out_dir),
        data_dir,
    )


def test_summary_processes_new_files_regardless_of_load_time(spark, tmp_path):
    totals = []
    for key, (amount, year) in enumerate([(10, 2025), (5, 2025), (7, 2023)]):
        data_dir = append_rows(
            tmp_path,
            "expenses",
            [(key, 1, "3T", 2022, 3, Decimal(amount), datetime(year, 1, 1))],
        )
        totals += collect_sorted_rows(
            run_refresh_quarter_summary(spark, data_dir, f"{tmp_path}/out")[
                "line_count", "total_amount"
            ]
        )
    assert totals == [(1, 10), (2, 15), (3, 22)]


def test_summary_and_dashboard_match_warehouse_after_quarters_are_overwritten(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    for load_step in (seed_warehouse, load.run_refresh_warehouse):
        load_step(spark, awkward_dir, out_dir)
        fact = read_table(spark, out_dir, "expenses")
        assert (
            run_stream_top_insurers(spark, out_dir, out_dir).first().total_amount
            == fact.agg(total()).first()[0]
        )
        assert_same_rows(
            run_refresh_quarter_summary(spark, out_dir, out_dir),
            summarize_quarters(fact),
        )
    stored, staged = map(
        period_keys, read_tables(spark, awkward_dir, "expenses", "staged_expenses")
    )
    assert (
        read_metrics(spark, out_dir)["quarters_rebuilt"]
        == sorted(stored & staged)
        != sorted(stored)
    )


def test_load_logs_empty_registry(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, staged_expenses=[(1, "N/D", "Reg. ANS 7", "1T", 2025, 1, "5")]
    )
    assert (
        load.run_load_star_schema(spark, data_dir, f"{tmp_path}/out").first().cnpj
        == "N/D"
    )
    assert (
        "no usable entry" in caplog.text
        and read_metrics(spark, f"{tmp_path}/out")["registry_entries"] == 0
    )


def test_failed_upsert_leaves_dimension_unchanged_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with stopped_at(KeyedTable, "upsert", call=2):
        run_upsert_insurers(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), "insurers"),
        read_table(spark, awkward_dir, "insurers"),
    )
    first_run = run_upsert_insurers(spark, awkward_dir, str(tmp_path))
    second_run = run_upsert_insurers(spark, awkward_dir, str(tmp_path))
    assert_same_rows(second_run.drop("merge_action"), first_run.drop("merge_action"))
    assert collect_sorted_rows(second_run.select("merge_action").distinct()) == [
        ("retained",),
        ("unchanged",),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/registry_rows")
    assert collect_sorted_rows(quarantined.select("reason").distinct()) == [
        ("missing_id",),
        ("repeated_id",),
    ]
