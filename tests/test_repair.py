"""Tests for warehouse repair on a small, hand-checkable dataset, including recovery from a failure after each write."""

from datetime import datetime
from decimal import Decimal

import pytest

from quarterbook.plans import repair
from quarterbook.sources.files import read_metrics
from quarterbook.sources.stored import QuarterTable
from quarterbook.sources.tables import seed_warehouse
from quarterbook.sources.warehouse import FACT_SCHEMA, Warehouse
from tests.support.stops import list_parquet_files, stopped_at
from tests.support.tables import collect_sorted_rows, table, write_tables

EARLY = datetime(2025, 5, 1)
LATE = datetime(2025, 6, 1)
# (registry_id, fiscal_quarter, amount, loaded_at)
LINES = [
    (1, 1, 10, EARLY),
    (1, 1, 7, LATE),
    (1, 1, 7, LATE),
    (None, 1, 1, EARLY),
    (2, 1, 3, EARLY),
    (3, 2, 4, EARLY),
]
EXPECTED_REPAIRED_ROWS = [
    (1, 2025, 1, 2, 14, 1, 10, "1", "ONE", "SP", False),
    (2, 2025, 1, 1, 3, 0, 0, "22", "TWO", "RJ", True),
    (3, 2025, 2, 1, 4, 0, 0, "N/D", "Reg. ANS 3", None, True),
    (None, 2025, 1, 1, 1, 0, 0, None, None, None, False),
]


@pytest.fixture
def folders(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        insurers=[(1, "1", "ONE", None, "SP")],
        expenses=[
            (n, line[0], "", 2025, line[1], Decimal(line[2]), line[3])
            for n, line in enumerate(LINES)
        ],
        registry_rows=[
            (1, "1", "9", "RENAMED"),
            (2, "02", "2.2", "TWO", None, "RJ/BR"),
        ],
    )
    seed_warehouse(spark, data_dir, f"{tmp_path}/out")
    return data_dir, f"{tmp_path}/out"


def test_repair_recovers_from_failure_after_each_write(spark, folders):
    for target, attr_name in [
        (repair, "set_aside"),
        (QuarterTable, "replace_quarters"),
        (Warehouse, "add_insurers"),
    ]:
        with stopped_at(target, attr_name, after=True):
            repair.run_repair_warehouse(spark, *folders)
    assert (
        collect_sorted_rows(repair.run_repair_warehouse(spark, *folders))
        == EXPECTED_REPAIRED_ROWS
    )
    removed_df = spark.read.parquet(f"{folders[1]}/quarantine/replaced_loads")
    assert collect_sorted_rows(
        removed_df.selectExpr("int(expense_id)", "loaded_at", "repair_no")
    ) == [(0, EARLY, 1)]


def test_repair_rewrites_only_affected_quarters_and_appends_to_quarantine(
    spark, folders, tmp_path
):
    warehouse_dir = tmp_path / "out" / "warehouse"
    unaffected_files = list_parquet_files(
        warehouse_dir / "expenses" / "fiscal_year=2025" / "fiscal_quarter=2"
    )
    repair.run_repair_warehouse(spark, *folders)
    files_after_repair = list_parquet_files(warehouse_dir)
    repair.run_repair_warehouse(spark, *folders)
    assert (
        unaffected_files
        and unaffected_files < files_after_repair == list_parquet_files(warehouse_dir)
    )
    assert read_metrics(spark, folders[1]) == {"lines_removed": 0, "insurers_added": 0}

    Warehouse(spark, folders[1]).expenses.append(
        table(spark, FACT_SCHEMA, [("9", 2, "", 2025, 1, Decimal(5), LATE)])
    )
    totals_df = repair.run_repair_warehouse(spark, *folders).select(
        "registry_id", "total_amount", "removed_amount"
    )
    assert collect_sorted_rows(totals_df) == [
        (1, 14, 10),
        (2, 5, 3),
        (3, 4, 0),
        (None, 1, 0),
    ]
