"""End-to-end pipeline tests on a small, hand-checkable data portal. All names and tax IDs are fictitious."""

import json
import shutil
from datetime import datetime
from decimal import Decimal as D
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook import cli
from quarterbook.analytics.above_mean import run_consistently_above_mean
from quarterbook.analytics.growth import run_top_growth
from quarterbook.analytics.states import run_top_states
from quarterbook.errors import MissingInputError
from quarterbook.plans import stages
from quarterbook.plans.extract import run_extract_latest_claims
from quarterbook.plans.load import stored_quarter_totals
from quarterbook.plans.load_files import load_stage_files
from quarterbook.quality.fact import run_audit_sample
from quarterbook.schemas import INSURER_ATTRIBUTES
from quarterbook.serving.overview import run_expense_overview
from quarterbook.serving.questions import search_insurers
from quarterbook.sources.files import read_metrics
from quarterbook.sources.stored import QuarterTable
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.ingest import run_ingest_new_periods
from tests.support.stops import stopped_at
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    append_rows,
    collect_sorted_rows,
    write_mirror,
    write_tables,
    build_zip,
)

ROOT = "https://data.example/"
DATASET = f"{ROOT}Demonstracoes_Contabeis/"
NOW = datetime(2025, 9, 1)
LINKS = {
    ROOT: [
        "../",
        "demonstracoes/",
        "Demonstracoes_Contabeis/",
        "demonstracoes_contabeis_old/",
    ],
    DATASET: ["2024/", "2025/", "20255/"],
    f"{DATASET}2024/": ["3T2024.zip", "4T2024.zip"],
    f"{DATASET}2025/": ["1T2025.zip", "2t2025.ZIP", "notas.pdf"],
    f"{ROOT}operadoras_ativas/": ["z.zip", "cad_a.csv", "cad_b.CSV"],
}
HEADER = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"
LEDGERS = {
    "2024/3T2024.zip": [HEADER, "100001;411;EVENTOS;5,00"],
    "2024/4T2024.zip": [
        HEADER,
        "100001;411;EVENTOS CONHECIDOS;1.000,00",
        "100001;412;Sinistros a liquidar;500,00",
        "100002;411;EVENTOS;200,00",
        "100003;411;EVENTOS;2.000,00",
        "100004;411;EVENTOS;-50,00",
        "100001;311;EVENTOS;9.999,00",
        "100001;461;Administração;9.999,00",
    ],
    "2025/1T2025.zip": [
        HEADER,
        "100001;411;EVENTOS;2.000,00",
        "100002;411;EVENTOS;0,00",
        "100003;411;EVENTOS;920,00",
        "100005;411;EVENTOS;300,00",
        ";411;EVENTOS;77,00",
        "100001;411;EVENTOS;1,00;one field too many",
    ],
    "2025/2t2025.ZIP": [
        "vl_saldo_final; reg_ans ;cd_conta_contabil",
        "3.000,00;100001;411",
        "700,50;100002;411",
        "100,00;100004;411",
    ],
}
REGISTRY = """REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF
100001;11.222.333/0001-81;ALFA SAÚDE;Medicina de Grupo;SP
100002;11444777000161;BETA ODONTO;Odontologia de Grupo;SP
100003;11222333000182;GAMA VIDA;Cooperativa Médica;RJ
100004;00000000000000;DELTA SAUDE;;
100006;00000001000136;ZETA PLANOS;Autogestão;MG
"""


def build_portal_files():
    contents = {
        f"{url}index.html": "".join(
            f'<a href="{href}">' for href in LINKS[url]
        ).encode()
        for url in LINKS
    }
    contents |= {
        DATASET + name: build_zip({"ledger.csv": "\n".join(lines)})
        for name, lines in LEDGERS.items()
    }
    contents[f"{ROOT}operadoras_ativas/cad_b.CSV"] = REGISTRY.encode("latin-1")
    return contents


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    mirror = write_mirror(tmp_path_factory.mktemp("mirror"), build_portal_files())
    data_dir = str(tmp_path_factory.mktemp("data"))
    assert cli.main(["import", "mirror", "--input", mirror, "--output", data_dir]) == 0
    return data_dir


@pytest.fixture(scope="module")
def output(spark, landing, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("output"))
    assert cli.main(["stages", "--input", landing, "--output", out_dir]) == 0
    return out_dir


def chain(spark, data_dir, out_dir, **settings):
    return stages.Pipeline(
        stages.read_landed_tables(spark, data_dir), str(out_dir), **settings
    )


def get_pending_stages(spark, data_dir, out_dir, **settings):
    pipeline = chain(spark, data_dir, out_dir, **settings)
    return [name for name in stages.STAGES if not pipeline.finished_run(name)]


def ask(capsys, output, *query_args):
    capsys.readouterr()
    exit_code = cli.main(["ask", *query_args, "--input", output])
    captured = capsys.readouterr()
    return (
        [json.loads(line) for line in captured.out.splitlines()]
        if exit_code == 0
        else captured.err
    )


def read_part_file_lines(directory):
    parts = [
        path.read_text("utf-8-sig").splitlines()
        for path in sorted(Path(directory).glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def test_report_file(output):
    assert read_part_file_lines(f"{output}/report.csv") == [
        "RazaoSocial;UF;CNPJ;DespesaTotal;MediaTrimestral;DesvioPadraoTrimestral",
        "ALFA SAÚDE;SP;11222333000181;6500.00;2166.67;763.76",
        "GAMA VIDA;RJ;11222333000182;2920.00;1460.00;763.68",
        "BETA ODONTO;SP;11444777000161;900.50;300.17;360.83",
        "Reg. ANS 100005;N/D;N/D;300.00;300.00;0.00",
        "DELTA SAUDE;N/D;00000000000000;50.00;25.00;106.07",
    ]


def test_consolidated_and_enriched_files(output):
    assert "N/D;Desconhecida;1T2025.zip;2025;77.00" in read_part_file_lines(
        f"{output}/consolidated.csv"
    )
    header, *lines = read_part_file_lines(f"{output}/enriched.csv")
    assert (
        header
        == "CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;RegistroANS;Modalidade;UF;CNPJ_Valido"
    )
    assert (
        "11222333000182;GAMA VIDA;1T2025.zip;2025;920.00;100003;Cooperativa Médica;RJ;False"
        in lines
    )


def test_metrics_per_stage(spark, output):
    assert read_metrics(spark, output) == {
        "extract": {
            "lines": 13,
            "zero_lines": 1,
            "archive_faults": 1,
            "portals_without_dataset": 0,
        },
        "enrich": {
            "usable_lines": 12,
            "enriched_lines": 12,
            "invalid_or_unmatched_lines": 5,
            "registry_faults": 0,
        },
        "report": {"report_rows": 5},
        "load": {"insurers_added": 5, "lines_loaded": 12, "oversized_values": 0},
    }


def test_reports_run_on_loaded_warehouse(spark, output):
    growth_df = run_top_growth(spark, output).select(
        "growth_rank", "legal_name", "growth_percent"
    )
    assert_same_rows(
        growth_df,
        [
            (1, "BETA ODONTO", 250.25),
            (2, "ALFA SAÚDE", 100.0),
            (3, "GAMA VIDA", -100.0),
        ],
    )
    assert collect_sorted_rows(run_top_states(spark, output)) == [
        ("RJ", D(2920), 1, 2920, 2),
        ("SP", D("7400.5"), 2, 3700.25, 1),
    ]
    above_mean_df = run_consistently_above_mean(spark, output).select(
        "registry_id", "quarters_above"
    )
    assert collect_sorted_rows(above_mean_df) == [(100001, 3), (100003, 2)]
    matches_df = search_insurers(read_table(spark, output, "insurers"), "saude")
    assert collect_sorted_rows(matches_df.select("registry_id", "state_code")) == [
        (100001, "SP"),
        (100004, None),
    ]
    assert (
        sum(row.hit_count for row in run_audit_sample(spark, output).collect()) == 300
    )


def test_ask_list_searches_and_paginates_insurers(output, capsys):
    def list_insurers(*options):
        (response,) = ask(capsys, output, "list", *options)
        return [insurer["registry_id"] for insurer in response["data"]], response[
            "total"
        ]

    assert list_insurers("--search", "saude") == ([100001, 100004], 2)
    assert list_insurers("--page", "2", "--limit", "2") == ([100003, 100004], 5)
    assert list_insurers("--page", "9") == ([], 5)
    assert list_insurers("--search", "b_ta%to") == ([], 0)
    assert list_insurers("--search", "b_ta%to", "--wildcards") == ([100002], 1)
    assert "Pages count from 1" in ask(capsys, output, "list", "--page", "0")


def test_ask_returns_detail_history_and_overview(output, capsys):
    (insurer,) = ask(capsys, output, "detail", "00000000000000")
    assert (insurer["legal_name"], insurer["state_code"]) == ("DELTA SAUDE", None)
    assert "No insurer has the tax id" in ask(
        capsys, output, "detail", "11.222.333/0001-81"
    )
    assert [
        line["amount"] for line in ask(capsys, output, "history", "11222333000181")
    ] == [3000, 2000, 1000, 500]
    assert ask(capsys, output, "overview")[0]["total_amount"] == 10670.5


def test_overview_is_one_json_record(spark, output, tmp_path):
    run_expense_overview(spark, output, str(tmp_path))
    (record,) = map(json.loads, read_part_file_lines(tmp_path / "overview.json"))
    assert (record["total_amount"], record["mean_text"]) == (10670.5, "R$ 889,208")
    assert [insurer["name_total"] for insurer in record["top_insurers"]] == [
        6500,
        2920,
        900.5,
        300,
        50,
    ]


def test_interrupted_pipeline_resumes_and_produces_same_warehouse(
    spark, landing, output, tmp_path
):
    out_dir = str(tmp_path)
    with stopped_at(stages, "write_enriched"):
        chain(spark, landing, out_dir).execute()
    extract_run = chain(spark, landing, out_dir).finished_run("extract")
    with stopped_at(QuarterTable, "replace_quarters", after=True):
        chain(spark, landing, out_dir).execute()
    assert_same_rows(
        stages.run_all_stages(spark, landing, out_dir),
        chain(spark, landing, output).read("report"),
    )
    assert chain(spark, landing, out_dir).finished_run("extract") == extract_run
    for name in ("insurers", "expenses"):
        assert_same_rows(
            *(
                read_table(spark, path, name).drop("loaded_at")
                for path in (out_dir, output)
            )
        )

    chain(spark, landing, out_dir).execute(only="enrich")
    assert get_pending_stages(spark, landing, out_dir) == ["report", "load"]


def test_new_input_file_invalidates_dependent_stages(spark, landing, output, tmp_path):
    data_dir = str(shutil.copytree(landing, tmp_path / "data"))
    assert get_pending_stages(spark, data_dir, output) == []
    append_rows(
        Path(data_dir),
        "registry_files",
        [(2, f"{ROOT}operadoras_ativas/cad_b.CSV", NOW, b"")],
    )
    assert get_pending_stages(spark, data_dir, output) == ["enrich", "report", "load"]


def test_corrected_input_with_same_file_size_updates_report(
    spark, landing, output, tmp_path
):
    data_dir = shutil.copytree(
        landing, tmp_path / "data", ignore=shutil.ignore_patterns("registry_files*")
    )
    out_dir = str(shutil.copytree(output, tmp_path / "out"))
    file_sizes = set()
    for state in ("SP", "RJ"):
        file_row = (
            1,
            f"{ROOT}operadoras_ativas/cad_b.CSV",
            NOW,
            REGISTRY.replace("SP", state).encode("latin-1"),
        )
        pq.write_table(
            build_arrow_table("registry_files", [file_row]),
            data_dir / "registry_files.parquet",
            compression=None,
        )
        file_sizes.add((data_dir / "registry_files.parquet").stat().st_size)
        assert (
            stages.run_all_stages(spark, str(data_dir), out_dir)
            .filter("report_rank = 1")
            .first()
            .state_code
            == state
        )
    assert len(file_sizes) == 1


def test_changed_settings_invalidate_affected_stages(spark, landing, output):
    assert get_pending_stages(spark, landing, output, registry_folder="other") == [
        "enrich",
        "report",
        "load",
    ]
    assert get_pending_stages(spark, landing, output, quarters=4) == list(stages.STAGES)


def test_pipeline_supports_mirror_with_url_path_prefix(spark, tmp_path):
    def rewrite_url(url):
        return url.replace(ROOT, f"{ROOT}open/data/").replace(
            "operadoras_ativas", "cadastro"
        )

    contents = {
        rewrite_url(url): content for url, content in build_portal_files().items()
    }
    mirror = write_mirror(
        tmp_path / "mirror",
        contents | {"https://bare.example/open/data/index.html": b"<a href=x>"},
    )
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "import",
                "mirror",
                "--input",
                mirror,
                "--output",
                data_dir,
                "--registry-folder",
                "cadastro",
            ]
        )
        == 0
    )
    options = [
        "--start-path",
        "open/data",
        "--registry-folder",
        "cadastro",
        "--quarters",
        "4",
    ]
    assert cli.main(["stages", "--input", data_dir, "--output", out_dir, *options]) == 0
    assert read_part_file_lines(f"{out_dir}/report.csv")[1].startswith(
        "ALFA SAÚDE;SP;11222333000181;6505.00;"
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/portals")
    assert collect_sorted_rows(quarantined_df) == [
        ("https://bare.example/open/data/", None, "no_dataset_link")
    ]


def test_warehouse_can_be_rebuilt_from_stage_files_alone(spark, output, tmp_path):
    load_stage_files(
        spark, f"{output}/enriched.csv", f"{output}/consolidated.csv", str(tmp_path)
    )
    totals = (
        stored_quarter_totals(Warehouse(spark, path), *INSURER_ATTRIBUTES)
        for path in (output, str(tmp_path))
    )
    assert_same_rows(*totals)


def test_incremental_load_updates_warehouse_built_by_batch_pipeline(
    spark, landing, output, tmp_path
):
    def ingest_and_sum_by_quarter():
        by_quarter = run_ingest_new_periods(spark, data_dir, out_dir).groupBy(
            "fiscal_quarter"
        )
        return collect_sorted_rows(by_quarter.sum("line_count", "total_amount"))

    data_dir = append_rows(
        shutil.copytree(landing, tmp_path / "data"), "registry_rows", []
    )
    out_dir = str(shutil.copytree(output, tmp_path / "out"))
    corrected_zip = build_zip({"ledger.csv": f"{HEADER}\n100001;411;EVENTOS;1,00"})
    downloads = [
        (1, f"{DATASET}2025/2t2025.ZIP", datetime(2999, 1, 1), corrected_zip),
        (2, f"{ROOT}x.zip", NOW, b""),
    ]
    append_rows(Path(data_dir), "ledger_archives", downloads)
    # Q3, which the batch pipeline skipped, is added and Q2 is corrected. Q1 and Q4 must not change.
    assert ingest_and_sum_by_quarter() == [
        (1, 4, 3220),
        (2, 1, 1),
        (3, 1, 5),
        (4, 5, 3650),
    ]
    assert read_metrics(spark, out_dir) == {
        "insurers_added": 0,
        "archive_faults": 1,
        "downloads_without_quarter": 1,
        "registry_entries": 0,
    }


def test_cli_prints_results_in_rank_order_and_exposes_tables_to_sql(
    spark, output, capsys
):
    def run_cli(*args):
        assert cli.main([*args, "--input", output]) == 0
        rows = [
            line.replace(" ", "").split("|")
            for line in capsys.readouterr().out.splitlines()
            if "|" in line
        ]
        return [" ".join(row[1:4]).strip() for row in rows[1:]]

    assert run_cli("publish_business_answers") == [
        *("states 1 NULL", "states 2 NULL"),
        *("growth 1 100002", "growth 2 100001", "growth 3 100003"),
        *("above_mean 1 100001", "above_mean 2 100003"),
    ]
    query = "SELECT count(*) FROM warehouse_expenses JOIN warehouse_insurers USING (registry_id)"
    assert collect_sorted_rows(spark.sql(query)) == [(12,)] and run_cli(
        "sql", query
    ) == ["12"]


def test_missing_input_error_names_required_upstream_stage(spark, landing, tmp_path):
    with pytest.raises(MissingInputError, match="output of the enrich stage"):
        chain(spark, landing, tmp_path).execute(only="load")


def test_extract_skips_write_when_no_claims_are_found(spark, tmp_path, caplog):
    run_extract_latest_claims(spark, write_tables(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "consolidated.csv").exists()
    assert "No claims line was found" in caplog.text


def test_cli_forwards_options_and_writes_result(spark, landing, tmp_path):
    assert (
        cli.main(
            [
                "discover_latest_archives",
                "--input",
                landing,
                "--output",
                str(tmp_path),
                "--quarters",
                "1",
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/discover_latest_archives")
    assert collect_sorted_rows(result_df.select("period_label")) == [("2t2025.ZIP",)]


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert cli.main(["top_growth", "--input", str(tmp_path)]) == 1
    assert "The input table expenses is missing" in capsys.readouterr().err
