"""Round-trip tests for the file formats that jobs exchange, using randomly generated strings."""

import csv
import io
import random

import pytest

from quarterbook.sources.archives import select_valid_records, unpack_ledgers
from quarterbook.sources.json_files import publish_json
from quarterbook.sources.layouts import LEDGER_LAYOUT
from quarterbook.sources.plain_files import read_ledger_folder
from quarterbook.sources.stage_files import read_stage_file, write_stage_file
from tests.support.tables import assert_same_rows, table, build_zip

INLINE_CHARS = 'a0;;""\\\' \t#,\x00\x1a\x85\xa0é'
LINE_BREAKS = "\r\n"
NON_LATIN_1_CHARS = "\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}\N{HOSPITAL}"
COLUMNS = list(LEDGER_LAYOUT.aliases)
SCHEMA = ", ".join(f"{name} STRING" for name in COLUMNS)


def generate_random_records(alphabet):
    rng = random.Random(11)

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(5))) or None

    return [
        (generate_text(), str(i), generate_text(), generate_text()) for i in range(5000)
    ]


def to_ledger_csv(records, quoting):
    buffer = io.StringIO()
    header = [alias for (alias,) in LEDGER_LAYOUT.aliases.values()]
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows([header, *records])
    return buffer.getvalue().encode("latin-1")


def test_stage_file_round_trip(spark, tmp_path):
    records = generate_random_records(INLINE_CHARS + LINE_BREAKS + NON_LATIN_1_CHARS)
    header = dict(zip(COLUMNS, COLUMNS))
    write_stage_file(table(spark, SCHEMA, records), str(tmp_path), header)
    assert_same_rows(read_stage_file(spark, str(tmp_path), header), records)


def test_json_file_round_trip(spark, tmp_path):
    records = [
        *generate_random_records(INLINE_CHARS + LINE_BREAKS + NON_LATIN_1_CHARS),
        ("", "null", None, " "),
    ]
    assert_same_rows(
        publish_json(table(spark, SCHEMA, records), str(tmp_path)), records
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_zipped_ledger_round_trip(spark, quoting):
    records = generate_random_records(INLINE_CHARS + LINE_BREAKS)
    downloads_df = table(
        spark,
        "id INT, file_bytes BINARY",
        [(1, build_zip({"a.csv": to_ledger_csv(records, quoting)}))],
    )
    assert_same_rows(
        select_valid_records(unpack_ledgers(downloads_df)).select(COLUMNS), records
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_ledger_csv_round_trip(spark, tmp_path, quoting):
    records = generate_random_records(INLINE_CHARS)
    partition_dir = tmp_path / "fiscal_year=2025" / "fiscal_quarter=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_bytes(to_ledger_csv(records, quoting))
    assert_same_rows(read_ledger_folder(spark, str(tmp_path)).select(COLUMNS), records)
