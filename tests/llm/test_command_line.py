"""Test the command-line interface for the corpus jobs."""

from pathlib import Path

from quarterbook import cli, llm
from quarterbook.catalog import jobs
from quarterbook.llm.__main__ import build_parser
from tests.llm.support import write_documents
from tests.support.tables import collect_sorted_rows


def test_readme_lists_every_job():
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in jobs(["llm"]) if f"| `{name}` |" not in readme] == []


def test_command_forwards_options_and_writes_result(spark, tmp_path):
    data_dir = write_documents(
        tmp_path, [(1, "a b", "en", "books"), (2, "c d", "en", "web")]
    )
    command = [
        "mix_sources",
        "--input",
        data_dir,
        "--output",
        f"{tmp_path}/out",
        "--weights",
        '{"books": 1}',
    ]
    assert cli.main(command, build_parser()) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/results/mix_sources")["doc_id", "taken"]
    ) == [(1, 4), (2, 0)]


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    assert (
        cli.main(["search_embeddings", "--input", str(tmp_path)], build_parser()) == 1
    )
    assert "embeddings is missing" in capsys.readouterr().err
