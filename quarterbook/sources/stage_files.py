"""Read and write stage files: ``;``-delimited UTF-8 CSV with a byte order mark (BOM) and a header in each file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField

from quarterbook.errors import MissingInputError
from quarterbook.functions.insurers import registry_id_from_name
from quarterbook.functions.money import plain_amount
from quarterbook.functions.text import trimmed
from quarterbook.operators.joins import Lookup
from quarterbook.operators.ordering import first_per_key
from quarterbook.session import output_folder
from quarterbook.sources import files
from quarterbook.sources.layouts import CONSOLIDATED_HEADER, CSV_OPTIONS
from quarterbook.sources.tables import read_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Values may contain line breaks, so the files are not splittable. Cap each file at a size one task can read.
_RECORDS_PER_FILE = 2_000_000


def write_stage_file(
    df: DataFrame,
    path: str,
    column_titles: Mapping[str, str],
    single_file: bool = False,
) -> None:
    """Write the columns in ``column_titles`` to a directory as CSV, overwriting existing output.

    ``single_file`` writes all rows in one task and is intended for exporting small results to a spreadsheet.
    """
    titles = list(column_titles.values())
    titles[0] = BYTE_ORDER_MARK + titles[0]
    csv_df = df.select(
        *(
            _format_field(df.schema[column]).alias(title)
            for column, title in zip(column_titles, titles)
        )
    )
    writer = (
        csv_df.coalesce(1).write
        if single_file
        else csv_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    )
    writer.mode("overwrite").options(**CSV_OPTIONS, lineSep="\n", emptyValue="").csv(
        path
    )


def read_stage_file(
    spark: SparkSession, path: str, column_titles: Mapping[str, str]
) -> DataFrame:
    """Read a stage file or directory as string columns, failing on a header mismatch to avoid misreading data."""
    _require_stage_file(spark, path)
    schema = ", ".join(f"`{title}` STRING" for title in column_titles.values())
    # Leave lineSep unset so Spark detects LF or CRLF from each file's header.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(path).toDF(*column_titles)


def read_by_header(
    spark: SparkSession,
    path: str,
    column_titles: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Recursively read stage files as string columns, resolving columns by each file's trimmed header.

    Columns not in ``column_titles`` are ignored. Empty strings and missing columns become null, and
    ``has_<column>`` indicates whether the source file has the column. A file missing a ``required`` column raises
    ``MissingInputError``. ``file_order`` is a sort key that orders rows by file path, then by position in the file.
    """
    _require_stage_file(spark, path)
    headers = _file_headers(spark, path)
    missing_required = ~F.forall(
        F.lit([column_titles[name] for name in required]).cast("array<string>"),
        _is_in_header,
    )
    position_lookup = Lookup(
        headers.withColumns(
            {
                f"{name}_at": F.array_position("header", title)
                for name, title in column_titles.items()
            }
        ),
        "file_path",
        width=F.max(F.size("header")),
        unusable=F.min(
            F.when(
                missing_required,
                F.expr("concat(file_path, ' has ', array_join(header, ';'))"),
            )
        ),
    )
    if position_lookup.measured["unusable"]:
        expected = ", ".join(column_titles[name] for name in required)
        raise MissingInputError(
            f"Each file needs the column {expected}, but {position_lookup.measured['unusable']}."
        )

    fields = [
        f"field_{index}" for index in range(position_lookup.measured["width"] or 1)
    ]
    reader = spark.read.schema(", ".join(f"{field} STRING" for field in fields))
    raw_df = reader.options(
        **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    ).csv(path)
    indexed_df = raw_df.select(
        F.array(fields).alias("fields"),
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("row_no"),
    )
    return position_lookup.join_to(indexed_df, "inner", spread_by="row_no").selectExpr(
        *(
            f"nullif(get(fields, int({name}_at) - 1), '') AS {name}"
            for name in column_titles
        ),
        *(f"{name}_at > 0 AS has_{name}" for name in column_titles),
        "struct(file_path, row_no) AS file_order",
    )


def read_consolidated_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a consolidated stage file, restore its column types and extract the registry ID from the insurer name."""
    return read_stage_file(spark, path, CONSOLIDATED_HEADER).withColumns(
        {
            "fiscal_year": F.col("fiscal_year").try_cast("int"),
            "amount": plain_amount("amount"),
            "registry_id": registry_id_from_name(),
        }
    )


def run_stage_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the staged expenses to ``consolidated.csv`` and read them back as the next stage would.

    This provides the export for downstream teams that consume CSV and demonstrates that the round trip is
    lossless.
    """
    path = (
        f"{output_folder(spark, 'stage_csv_round_trip', output_dir)}/consolidated.csv"
    )
    staged_df = read_table(spark, data_dir, "staged_expenses").withColumnRenamed(
        "amount_text", "amount"
    )
    write_stage_file(staged_df, path, CONSOLIDATED_HEADER, single_file)
    return read_consolidated_file(spark, path)


def _format_field(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(field.dataType, DoubleType):
        return value.cast("decimal(38,2)")
    return value


def _require_stage_file(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise MissingInputError(
            f"The stage file {path} is missing; run the stage that writes it first."
        )


def _file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``header`` as an array of trimmed column titles, with the BOM and quotes removed."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    indexed_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("row_no")
    )
    titles = F.split(F.translate("value", BYTE_ORDER_MARK + '"', ""), ";")
    header = F.transform(titles, lambda title: trimmed(title))
    return first_per_key(indexed_df, ["file_path"], ["row_no"]).select(
        "file_path", header.alias("header")
    )


def _is_in_header(title: Column) -> Column:
    return F.array_contains("header", title)
