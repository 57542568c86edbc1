"""Tests for ingesting raw files into input tables. All URLs and files are synthetic."""

import os

import pytest

from quarterbook.errors import JobError, MissingInputError
from quarterbook.plans import landing
from quarterbook.plans.consolidate import parse_staged, run_consolidate_expenses
from quarterbook.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    write_mirror,
    build_zip,
)

ROOT = "https://data.example/"
LEDGER = "REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n7;41;1,5\n7;41;1,5\n"
PORTAL = {
    f"{ROOT}index.html": '<a href="ação/">'.encode(),
    f"{ROOT}a b/2025/1T2025.zip": build_zip({"a.csv": LEDGER, "b.csv": LEDGER}),
    f"{ROOT}operadoras_ativas/index.html": b"\xff",
    f"{ROOT}operadoras_ativas/cadastro.zip": build_zip({"c.csv": "REG_ANS\n7\n"}),
    f"{ROOT}leiame.pdf": b"%PDF",
}


def test_import_mirror_routes_files_to_tables_and_reimports_only_modified_files(
    spark, tmp_path
):
    mirror = write_mirror(tmp_path / "the mirror", PORTAL)
    data_dir = str(tmp_path / "data")
    counts = landing.import_mirror(spark, mirror, data_dir)
    assert counts == {"listing_pages": 2, "ledger_archives": 1, "registry_files": 1}
    pages = read_table(spark, data_dir, "listing_pages").select("url", "html")
    assert collect_sorted_rows(pages) == [
        (ROOT, '<a href="ação/">'),
        (f"{ROOT}operadoras_ativas/", "\N{REPLACEMENT CHARACTER}"),
    ]

    os.utime(f"{mirror}/data.example/a b/2025/1T2025.zip", (0, 2 * 10**9))
    counts = landing.import_mirror(spark, f"{mirror}/", data_dir)
    assert counts == {"listing_pages": 0, "ledger_archives": 1, "registry_files": 0}
    archives = read_table(spark, data_dir, "ledger_archives")
    assert (
        collect_sorted_rows(archives.select("url"))
        == [(f"{ROOT}a b/2025/1T2025.zip",)] * 2
    )


def test_import_archives_assigns_unique_line_ids_to_duplicate_records(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    landing.import_mirror(spark, write_mirror(tmp_path / "mirror", PORTAL), data_dir)
    assert landing.import_archives(spark, data_dir, data_dir) == {"ledger_lines": 4}
    lines = read_table(spark, data_dir, "ledger_lines")
    assert collect_sorted_rows(
        lines.selectExpr("count(DISTINCT line_id)", "count(DISTINCT source_file)")
    ) == [(4, 2)]
    claims = run_consolidate_expenses(spark, data_dir).select(
        "registry_id", "period_label", "amount"
    )
    assert collect_sorted_rows(claims) == [(7, "1T2025.zip", 1.5)] * 4


def test_imports_uncompressed_ledger_and_registry_files(spark, tmp_path):
    contents = {
        "ledgers/fiscal_year=2024/fiscal_quarter=3/a.csv": LEDGER.encode(),
        "r.csv": b"UF;REGISTRO\nSP;07\n",
    }
    raw_dir = write_mirror(tmp_path / "raw", contents)
    data_dir = str(tmp_path / "data")
    assert landing.import_ledgers(spark, f"{raw_dir}/ledgers", data_dir) == {
        "ledger_lines": 2
    }
    assert landing.import_registry(spark, f"{raw_dir}/r.csv", data_dir) == {
        "registry_rows": 1,
        "skipped_records": 0,
    }
    assert (
        collect_sorted_rows(
            read_table(spark, data_dir, "ledger_lines").select("period_label")
        )
        == [("3T2024",)] * 2
    )
    assert collect_sorted_rows(read_table(spark, data_dir, "registry_rows")) == [
        (1, "07", None, None, None, "SP")
    ]
    with pytest.raises(JobError, match="exists already"):
        landing.import_registry(spark, f"{raw_dir}/r.csv", data_dir)


def test_consolidated_file_round_trips_to_staged_expenses(spark, awkward_dir, tmp_path):
    consolidated = run_consolidate_expenses(spark, awkward_dir, str(tmp_path))
    counts = landing.import_consolidated(
        spark, f"{tmp_path}/consolidated.csv", str(tmp_path)
    )
    labelled = consolidated.filter("period_label <> ''").drop("line_id")
    staged = parse_staged(read_table(spark, str(tmp_path), "staged_expenses"))
    assert_same_rows(staged.select(labelled.columns), labelled)
    assert staged.select("line_no").distinct().count() == counts["staged_expenses"]
    assert (
        counts["lines_without_quarter"] == consolidated.count() - labelled.count() > 0
    )


@pytest.mark.parametrize("kind", landing.IMPORTERS)
def test_missing_source_error_includes_path(spark, tmp_path, kind):
    with pytest.raises(MissingInputError, match="nowhere"):
        landing.IMPORTERS[kind](spark, str(tmp_path / "nowhere"), str(tmp_path))
