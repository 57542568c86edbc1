"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import random
from datetime import datetime

import pytest

from quarterbook.catalog import jobs
from quarterbook.sources.stored import KeyedTable, QuarterTable
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.streaming.batches import DeduplicatedLedgerTable
from quarterbook.streaming.ingest import ingest_new_periods, run_ingest_new_periods
from tests.support.expected import assert_expected_result
from tests.support.stops import list_parquet_files, stopped_at
from tests.support.tables import append_rows, read_rows, collect_sorted_rows, build_zip

# Job name -> (source table, sink class, write method after which the test injects a failure).
STREAMS = {
    "ingest_new_periods": ("ledger_archives", QuarterTable, "append"),
    "stream_consolidate_expenses": ("ledger_lines", DeduplicatedLedgerTable, "add"),
    "stream_landing_monitor": ("ledger_lines", KeyedTable, "upsert"),
    "stream_latest_filing_totals": ("ledger_lines", KeyedTable, "upsert"),
    "stream_new_archive_links": ("listing_pages", KeyedTable, "upsert"),
    "stream_registry_upserts": ("registry_snapshots", KeyedTable, "upsert"),
    "stream_state_totals": ("staged_expenses", KeyedTable, "upsert"),
    "stream_top_insurers": ("expenses", KeyedTable, "upsert"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_rows_and_recovers_from_failed_batch(
    spark, awkward_dir, tmp_path, name
):
    source_table, sink_cls, method_name = STREAMS[name]
    rows = read_rows(awkward_dir, source_table)
    random.Random(0).shuffle(rows)
    for static_table in ("registry_rows", "insurers"):
        data_dir = append_rows(
            tmp_path, static_table, read_rows(awkward_dir, static_table)
        )

    def append_and_run(new_rows):
        append_rows(tmp_path, source_table, new_rows)
        return jobs()[name](spark, data_dir, f"{tmp_path}/out")

    assert_expected_result(name, append_and_run(rows[0::3]), data_dir)
    with stopped_at(sink_cls, method_name, after=True):
        append_and_run(rows[1::3])
    assert_expected_result(name, append_and_run(rows[2::3]), data_dir)


def make_archive_row(archive_id, name, day, amount):
    content = (
        build_zip({"a.csv": f"REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n1;4;{amount}"})
        if amount
        else None
    )
    return (
        archive_id,
        f"https://data.example/2025/{name}.zip",
        datetime(2025, 9, day),
        content,
    )


def test_ingest_appends_new_archives_and_replaces_only_corrected_archives(
    spark, tmp_path
):
    data_dir = append_rows(tmp_path, "registry_rows", [])
    out_dir = f"{tmp_path}/out"
    append_rows(
        tmp_path,
        "ledger_archives",
        [make_archive_row(1, "1T", 5, 10), make_archive_row(2, "2T", 5, 20)],
    )
    run_ingest_new_periods(spark, data_dir, out_dir)
    initial_files = list_parquet_files(tmp_path / "out" / "warehouse")

    append_rows(tmp_path, "ledger_archives", [make_archive_row(3, "1T_b", 6, 30)])
    append_rows(tmp_path, "ledger_archives", [make_archive_row(4, "1T", 1, 999)])
    archive_stream = stream_table(spark, data_dir, "ledger_archives", files_per_batch=1)
    warehouse = ingest_new_periods(
        archive_stream, read_table(spark, data_dir, "registry_rows"), out_dir
    )
    assert collect_sorted_rows(warehouse.expenses.read().select("amount")) == [
        (10,),
        (20,),
        (30,),
    ]
    assert initial_files < list_parquet_files(tmp_path / "out" / "warehouse")

    append_rows(
        tmp_path,
        "ledger_archives",
        [make_archive_row(5, "1T", 7, 11), make_archive_row(6, "2T", 7, None)],
    )
    with stopped_at(QuarterTable, "replace_quarters", after=True):
        run_ingest_new_periods(spark, data_dir, out_dir)
    run_ingest_new_periods(spark, data_dir, out_dir)
    assert collect_sorted_rows(warehouse.expenses.read().select("amount")) == [
        (11,),
        (30,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine/ingest").select("archive_id")
    ) == [(6,)]
