"""Tests for readers, writers and stored tables. All malformed files are synthetic."""

import json
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.errors import MissingInputError
from quarterbook.sources import files, unpack
from quarterbook.sources.archives import (
    select_errors,
    read_landed_files,
    select_valid_records,
    unpack_ledgers,
    unpack_registries,
)
from quarterbook.sources.json_files import as_json
from quarterbook.sources.layouts import CONSOLIDATED_HEADER, LEDGER_LAYOUT
from quarterbook.sources.plain_files import (
    _header_lines,
    _read_raw_lines,
    read_ledger_folder,
    read_registry_csv,
)
from quarterbook.sources.stage_files import (
    read_consolidated_file,
    read_stage_file,
    write_stage_file,
)
from quarterbook.sources.stored import KeyedTable, QuarterTable
from quarterbook.sources.tables import read_table, stream_table
from tests.support.stops import list_parquet_files, stopped_at
from tests.support.tables import assert_same_rows, collect_sorted_rows, table, build_zip

HEADER = "\N{ZERO WIDTH NO-BREAK SPACE}CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas"


def make_consolidated_lines(spark, num_rows):
    lines_df = spark.range(0, num_rows, 1, 3).selectExpr(
        "'N/D'", "concat('Reg. ANS ', id)", "'1T'", "2025", "id"
    )
    return lines_df.toDF(*CONSOLIDATED_HEADER)


def test_stage_writer_adds_bom_and_header_to_each_part_and_overwrites_output(
    spark, tmp_path
):
    write_stage_file(
        make_consolidated_lines(spark, 30), str(tmp_path), CONSOLIDATED_HEADER
    )
    assert [
        path.read_text("utf-8").splitlines()[0] for path in tmp_path.glob("part-*")
    ] == [HEADER] * 3
    write_stage_file(
        make_consolidated_lines(spark, 6),
        str(tmp_path),
        CONSOLIDATED_HEADER,
        single_file=True,
    )
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert collect_sorted_rows(
        read_consolidated_file(spark, str(tmp_path)).select("registry_id")
    ) == [(n,) for n in range(6)]


def test_reads_stage_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "stage.csv").write_bytes(
        f"{HEADER}\r\nN/D;Reg. ANS 7;1T;2025;1.5\r\n".encode()
    )
    expected = [("N/D", "Reg. ANS 7", "1T", 2025, Decimal("1.5"), 7)]
    assert (
        collect_sorted_rows(read_consolidated_file(spark, str(tmp_path / "stage.csv")))
        == expected
    )


def test_rejects_stage_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "stage.csv").write_text(
        "Ano;CNPJ;RazaoSocial;Trimestre;ValorDespesas\n2025;N/D;x;1T;1\n"
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_stage_file(spark, str(tmp_path), CONSOLIDATED_HEADER).collect()


@pytest.mark.parametrize(
    "read",
    [
        read_consolidated_file,
        read_ledger_folder,
        read_registry_csv,
        lambda spark, path: read_table(spark, path, "staged_expenses"),
        lambda spark, path: stream_table(spark, path, "ledger_lines"),
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_unpack_reads_in_batches_and_reports_corrupt_archive_without_failing(
    spark, tmp_path
):
    num_records = 2 * unpack.BATCH_ROWS + 5
    ledger = "CD_CONTA_CONTABIL;VL_SALDO_FINAL;DESCRICAO\n" + "".join(
        f"4;{n + 1}\n" for n in range(num_records - 1)
    )
    (tmp_path / "1T.zip").write_bytes(
        build_zip({"a.csv": f"{ledger}4;{num_records};{'x' * 300_000}"})
    )
    (tmp_path / "2T.zip").write_bytes(b"PK cut off")
    unpacked_df = unpack_ledgers(read_landed_files(spark, str(tmp_path)))
    summary_df = select_valid_records(unpacked_df).selectExpr(
        "count_if(balance_text = record_no)", "max(length(description))"
    )
    assert collect_sorted_rows(summary_df) == [(num_records, 300_000)]
    assert [
        (row.url[-6:], row.error_kind) for row in select_errors(unpacked_df).collect()
    ] == [("2T.zip", "bad_archive")]


def test_registry_missing_id_column_error_lists_actual_columns(spark):
    downloads_df = table(
        spark, "url STRING, file_bytes BINARY", [("a.csv", b"cnpj; uf\n1;SP\n")]
    )
    error = select_errors(unpack_registries(downloads_df)).first()
    assert (error.error_kind, error.detail) == (
        "missing_columns",
        "the columns are CNPJ;UF",
    )


def test_download_encoding_is_configurable(spark):
    downloads_df = table(
        spark,
        "url STRING, file_bytes BINARY",
        [("a.csv", "REG_ANS;RAZAO_SOCIAL\n1;SAÚDE".encode())],
    )
    assert (
        unpack_registries(downloads_df, encoding="UTF-8").first().legal_name == "SAÚDE"
    )


def test_ledger_csv_columns_are_mapped_by_file_header_across_splits(spark, tmp_path):
    partition_dir = tmp_path / "fiscal_year=2025" / "fiscal_quarter=1"
    partition_dir.mkdir(parents=True)
    contents = {
        "a.csv": 'REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n007;41;"ação; ""x""";1,5\n8;42\n9;4;x;1;\n',
        "b.csv": '\r\n" vl_saldo_final ";cd_conta_contabil\r\n'
        + "".join(f'{n};""\r\n' for n in range(500)),
        "c.csv": "REG_ANS;CD_CONTA_CONTABIL\n1;41\n",
        "d.csv": "nota\nCD_CONTA_CONTABIL;VL_SALDO_FINAL\n1;2\n",
    }
    for name, text in contents.items():
        (partition_dir / name).write_bytes(text.encode("latin-1"))
    expected = [("007", "41", 'ação; "x"', "1,5", True), ("8", "42", None, None, True)]
    expected += [(None, None, None, str(n), False) for n in range(500)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_ledger_folder(spark, str(tmp_path))
        assert_same_rows(
            lines_df.drop("source_file", "landed_at"),
            [(*row, 2025, 1) for row in expected],
        )
        assert collect_sorted_rows(
            lines_df.groupBy(F.right("source_file", F.lit(5))).count()
        ) == [("a.csv", 2), ("b.csv", 500)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def large_files(spark, tmp_path):
    """Yield a quarter partition directory where files over 100 bytes count as large and one task reads all files."""
    settings = {
        "spark.sql.files.openCostInBytes": "100",
        "spark.sql.files.maxPartitionNum": "1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    partition_dir = tmp_path / "fiscal_year=2025" / "fiscal_quarter=1"
    partition_dir.mkdir(parents=True)
    yield partition_dir
    settings_after_test = {name: spark.conf.get(name) for name in settings}
    for name in settings:
        spark.conf.unset(name)
    assert settings_after_test == settings


def test_header_detection_avoids_full_scan_of_large_ledger(
    spark, tmp_path, large_files
):
    header = "CD_CONTA_CONTABIL;VL_SALDO_FINAL"
    (large_files / "a.csv").write_text(f"{header}\n" + "41;1\n" * 100 + "end\n")
    lines_df = _read_raw_lines(spark, str(tmp_path)).filter(
        "assert_true(value <> 'end') IS NULL"
    )
    assert collect_sorted_rows(
        _header_lines(lines_df, LEDGER_LAYOUT).select("header")
    ) == [(header,)]


def test_reads_large_and_small_ledgers_with_different_headers_and_malformed_lines(
    spark, tmp_path, large_files
):
    # The malformed files are synthetic.
    contents = {
        "a.csv": "\r\n\nDATA;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n" * 2 + "x;41;\n" * 30,
        "b.csv": "vl_saldo_final;cd_conta_contabil\n" + "2;ç\n\n1;2;3\n" * 30,
        "c.csv": "CD_CONTA_CONTABIL;VL_SALDO_FINAL\n43;3\n",
        "d.csv": "nota\nCD_CONTA_CONTABIL;VL_SALDO_FINAL\n" + "44;4\n" * 30,
        "e.csv": "\n" * 200,
        "f.csv": "",
    }
    for name, text in contents.items():
        (large_files / name).write_bytes(text.encode("latin-1"))
    lines_df = read_ledger_folder(spark, str(tmp_path)).select(
        "account_code", "balance_text"
    )
    assert_same_rows(lines_df, [("41", None), ("ç", "2")] * 30 + [("43", "3")])


def test_ledger_reader_allows_empty_folder_but_rejects_unpartitioned_files(
    spark, tmp_path
):
    assert read_ledger_folder(spark, str(tmp_path)).isEmpty()
    (tmp_path / "a.csv").write_text("CD_CONTA_CONTABIL;VL_SALDO_FINAL\n1;2\n")
    with pytest.raises(MissingInputError, match="fiscal_year="):
        read_ledger_folder(spark, str(tmp_path))


def test_registry_csv_preserves_row_order_and_leading_zeros(spark, tmp_path):
    (tmp_path / "r.csv").write_bytes(
        "Registro_ANS; razao_social \n009;SAÚDE\n1;B\n".encode("latin-1")
    )
    expected = [(1, "009", None, "SAÚDE", None, None), (2, "1", None, "B", None, None)]
    assert (
        collect_sorted_rows(read_registry_csv(spark, str(tmp_path / "r.csv"))[0])
        == expected
    )


def test_registry_csv_skips_long_rows_pads_short_rows_and_preserves_line_breaks(
    spark, tmp_path
):
    records = [
        "REG_ANS;CNPJ;RAZAO_SOCIAL;MODALIDADE;UF",
        "1;11;A;B;Coop;SP",
        "2;22",
        '3;33;"X\nY";Coop;RJ',
    ]
    (tmp_path / "r.txt").write_text("\n".join(records))
    valid_df, skipped_df = read_registry_csv(spark, str(tmp_path / "r.txt"))
    assert collect_sorted_rows(valid_df) == [
        (1, "2", "22", None, None, None),
        (2, "3", "33", "X\nY", "Coop", "RJ"),
    ]
    assert collect_sorted_rows(skipped_df.select("record_no", "error_kind")) == [
        (1, "extra_fields")
    ]
    (tmp_path / "r.txt").write_text("CNPJ;UF\n1;SP\n")
    with pytest.raises(MissingInputError, match="CNPJ;UF"):
        read_registry_csv(spark, str(tmp_path / "r.txt"))


@pytest.mark.parametrize("held_bytes", [0, 100])
def test_corrupt_archive_member_emits_no_records_regardless_of_size(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(unpack, "HELD_MEMBER_BYTES", held_bytes)
    content = build_zip(
        {"a.csv": "intact", "b.csv": "spoilt"}, zipfile.ZIP_STORED
    ).replace(b"spoilt", b"SPOILT")
    blocks = unpack.read_archive(
        {"file_bytes": content},
        (".csv",),
        False,
        lambda member: [{"text": member.read()}],
    )
    assert [block.get("text") or block["error_kind"] for block in blocks] == [
        b"intact",
        "bad_member",
    ]


def test_json_preserves_null_fields(spark):
    assert json.loads(
        as_json(table(spark, "a INT, b STRING", [(1, None)])).first().value
    ) == {"a": 1, "b": None}


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"run_id": ')
    assert files.read_json_file(spark, str(tmp_path / "note.json")) is None


def test_replace_quarters_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    schema = "value INT, fiscal_year INT, fiscal_quarter INT"
    quarter_table = QuarterTable(spark, str(tmp_path / "t"), schema)
    quarter_table.append(
        table(spark, schema, [(1, 2024, 1), (2, 2024, 2), (3, 2024, 3)])
    )
    unaffected_files = list_parquet_files(
        tmp_path / "t" / "fiscal_year=2024" / "fiscal_quarter=1"
    )
    quarter_table.replace_quarters(
        table(spark, schema, [(9, 2024, 2)]), periods=[20243]
    )
    assert collect_sorted_rows(quarter_table.read()) == [(1, 2024, 1), (9, 2024, 2)]
    assert unaffected_files < list_parquet_files(tmp_path)


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    schema = "key INT, value INT"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], whole_every=3)
    expected = {}
    for version in range(5):
        changes = {None: version, version: version, version // 2: version}
        assert keyed_table.upsert(table(spark, schema, list(changes.items())), version)
        expected |= changes
        assert dict(
            keyed_table.read().collect()
        ) == expected and keyed_table.read().count() == len(expected)
    assert not keyed_table.accumulate(
        table(spark, schema, [(1, 100)]), [F.sum("value").alias("value")], version=4
    )
    assert dict(keyed_table.read().collect()) == expected


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    schema = "key INT, value INT"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    keyed_table.upsert(table(spark, schema, [(1, 1)]))
    with stopped_at(files, "write_note"):
        keyed_table.upsert(table(spark, schema, [(1, 2)]))
    assert collect_sorted_rows(keyed_table.read()) == [(1, 1)]
    keyed_table.upsert(table(spark, schema, [(2, 2)]))
    assert collect_sorted_rows(keyed_table.read()) == [(1, 1), (2, 2)]
