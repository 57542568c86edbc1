"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.corpus import REQUIRED_COLUMNS
from tests.support.plans import get_plan
from tests.support.tables import build_arrow_table, assert_same_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Null, empty and blank texts, unusual whitespace and control characters, non-ASCII text, and very long texts and words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\v\f\r\n ",
    "one",
    "\n\nTwo words\r\n\n",
    "non\u00a0breaking\u2003wide\u0085next\x1cfile \x00nul",
    "ÉCOLE İstanbul STRASSE école 東京 🙂🙂 e\u0301",
    "it's  we'LL   <|endoftext|> 12345 \\n $1 \u2581x",
    "1 2 3 !!! ...",
    "word " * 20_000,
    "x" * 5_000,
]
# Names that operators use for their temporary columns, and names that need quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_fact",
    "_record",
    "_lines",
    "_bytes",
    "position",
    "size",
    "row",
    "a.b",
    "c d",
)


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a documents DataFrame from texts, which get their index as id, or tuples of leading column values."""
    return table(spark, DOCUMENTS_SCHEMA, document_rows(texts))


def document_rows(texts: list) -> list[tuple]:
    return [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return the edge-case texts plus a duplicate row, a duplicate id and null ids, with colliding columns set to 7."""
    return with_colliding_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, (3, "one"), (3, "other"), (None, "one"), (None, None)],
        )
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(dict.fromkeys((*COLLIDING_COLUMNS, *extra_columns), F.lit(7)))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert {row[name] for row in df.collect() for name in COLLIDING_COLUMNS} == {7}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ce di fo gu ha je ki lo mu na pe ri so tu",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def write_documents(folder: Path, texts: list) -> str:
    pq.write_table(
        build_arrow_table(DOCUMENTS_SCHEMA, document_rows(texts)),
        folder / "documents.parquet",
    )
    return str(folder)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in (Path(data_dir, f"{name}.parquet") for name in REQUIRED_COLUMNS):
            if path.exists():
                connection.register(path.stem, pq.read_table(path))
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("Python|Pandas|Arrow", get_plan(df)) is not None
