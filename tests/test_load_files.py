"""Tests for loading the warehouse from externally produced CSV files. All files are synthetic."""

from decimal import Decimal

import pytest

from quarterbook import cli
from quarterbook.errors import MissingInputError
from quarterbook.plans.load_files import load_stage_files
from quarterbook.sources.stored import QuarterTable
from quarterbook.sources.tables import read_table
from tests.support.stops import stopped_at
from tests.support.tables import collect_sorted_rows, write_mirror

FILES = {
    "enriched/a.csv": '\ufeff UF ;X;"RegistroANS";RazaoSocial\r\nSP/BR;x;007;"A;\nB"\r\nRJ;x;7;later\r\n;x;;no id\r\n',
    "enriched/more/b.csv": "RegistroANS;CNPJ;Modalidade\n7;1;later\n8;2;\n",
    "consolidated/a.csv": "Ano;Trimestre;ValorDespesas;RazaoSocial\n2025;1T;1.5;Reg. ANS 7\n2025;1T;9;Desconhecida\n",
    "consolidated/b.csv": "ValorDespesas;RegistroANS;Ano;Trimestre\n2,5;8;2025;anual\n3;;2024;4t2024\n3;;2024;4t2024\n",
}


@pytest.fixture
def paths(tmp_path):
    write_mirror(tmp_path, {name: text.encode() for name, text in FILES.items()})
    return f"{tmp_path}/enriched", f"{tmp_path}/consolidated", f"{tmp_path}/out"


def test_load_uses_per_file_headers_and_retry_adds_no_duplicates(spark, paths):
    with stopped_at(QuarterTable, "replace_quarters", after=True):
        load_stage_files(spark, *paths)
    assert load_stage_files(spark, *paths) == {
        "insurers_added": 0,
        "lines_loaded": 4,
        "oversized_values": 0,
    }
    insurers, fact = (
        read_table(spark, paths[2], name) for name in ("insurers", "expenses")
    )
    assert collect_sorted_rows(insurers) == [
        (7, None, "A;\nB", None, "SP"),
        (8, "2", None, None, None),
    ]
    assert collect_sorted_rows(
        fact.select("line_no", "registry_id", "fiscal_year", "fiscal_quarter", "amount")
    ) == [
        (1, 7, 2025, 1, Decimal("1.5")),
        (3, 8, 2025, None, None),
        (4, None, 2024, 4, 3),
        (5, None, 2024, 4, 3),
    ]
    assert collect_sorted_rows(
        fact.selectExpr("count(DISTINCT expense_id)", "count(loaded_at)")
    ) == [(4, 4)]


def test_cli_parses_brazilian_amounts(spark, paths):
    flags = [
        arg
        for pair in zip(("--enriched", "--consolidated", "--output"), paths)
        for arg in pair
    ]
    assert cli.main(["load-files", *flags, "--brazilian-amounts"]) == 0
    assert collect_sorted_rows(
        read_table(spark, paths[2], "expenses").select("amount")
    ) == [(2.5,), (3,), (3,), (15,)]


def test_missing_directory_or_id_column_fails_before_any_write(spark, paths, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        load_stage_files(spark, paths[0], f"{tmp_path}/nowhere", paths[2])
    (tmp_path / "enriched" / "c.csv").write_text("CNPJ; Registro \n1;7\n")
    with pytest.raises(
        MissingInputError, match="RegistroANS, but .*c.csv has CNPJ;Registro"
    ):
        load_stage_files(spark, *paths)
    assert not (tmp_path / "out").exists()
