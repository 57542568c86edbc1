"""Readers for uncompressed ledger and registry files.

Archives are not splittable, so very large ones are extracted on landing. Plain ledgers are split by byte range
like any text file, so their values must not contain line breaks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.errors import MissingInputError
from quarterbook.functions.text import trimmed
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import first_per_key, rank_rows
from quarterbook.schemas import QUARTER
from quarterbook.session import (
    checkpoint,
    checkpoint_observed,
    get_size_setting_bytes,
    task_per_file,
)
from quarterbook.sources import files
from quarterbook.sources.archives import (
    select_errors,
    read_landed_files,
    select_valid_records,
    unpack_registries,
)
from quarterbook.sources.layouts import LATIN_1, LEDGER_LAYOUT, REGISTRY_LAYOUT, Layout

_RAW_LINES_SCHEMA = """
    value STRING, fiscal_year INT, fiscal_quarter INT, source_file STRING, in_first_split BOOLEAN,
    file_size BIGINT, landed_at TIMESTAMP_NTZ"""
# Matches one field and its trailing delimiter. Delimiters inside leading quotes are part of the field.
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^;]*+);'


def read_ledger_folder(
    spark: SparkSession,
    folder: str,
    layout: Layout = LEDGER_LAYOUT,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read the ledger files below ``fiscal_year=<y>/fiscal_quarter=<q>`` folders, each by its own header.

    Spark's CSV reader would bind all files to one header by position. Here each line is joined to the column
    positions of its file instead. All fields are text, and empty or absent ones are null. Files without the
    required columns and records with more fields than their header are skipped. ``source_file`` and
    ``landed_at`` tell which file a line came from.
    """
    lines = _read_raw_lines(spark, folder)
    headers = _column_positions(_header_lines(lines, layout), layout, encoding)
    is_record = F.expr("value <> header")
    return (
        lookup_join(
            lines,
            headers,
            "source_file",
            "inner",
            spread_by="value",
            condition=is_record,
        )
        # Explode a one-element array to split each line only once. Spark would recompute a plain column in the filter.
        .withColumn("fields", F.explode(F.array(_split_fields("value", encoding))))
        .filter("size(fields) <= width")
        .select(
            *(
                _unquote(F.get("fields", f"{name}_at")).alias(name)
                for name in layout.aliases
            ),
            F.expr("description_at IS NOT NULL AS has_description"),
            *QUARTER,
            "source_file",
            "landed_at",
        )
    )


def read_registry_csv(
    spark: SparkSession, path: str, encoding: str = LATIN_1
) -> tuple[DataFrame, DataFrame]:
    """Parse a plain registry file the same way as a download. Returns ``registry_rows`` and the error rows."""
    if not files.size(spark, path):
        raise MissingInputError(f"The registry file {path} is missing or empty.")
    # Treat the file as plain text regardless of its extension.
    downloads = read_landed_files(spark, path).selectExpr(
        "url AS source_file", "'.csv' AS url", "file_bytes"
    )
    unpacked, metrics = checkpoint_observed(
        unpack_registries(downloads, encoding),
        unusable=F.expr("max(IF(record_no = 0, detail, NULL))"),
    )
    if metrics["unusable"]:
        raise MissingInputError(
            f"The registry file {path} has no id column: {metrics['unusable']}."
        )
    rows = rank_rows(
        select_valid_records(unpacked), ["source_file", "record_no"], "line_no"
    )
    return rows.select("line_no", *REGISTRY_LAYOUT.aliases), select_errors(
        unpacked, "source_file"
    ).drop("member_no", "url")


def number_file_lines(scan: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a file scan, ordered by file path and then by position within the file."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return rank_rows(
        scan.withColumn("_position", position), ["_position"], "line_no"
    ).drop("_position")


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of all files, undecoded, with their partition columns and file metadata."""
    if not files.exists(spark, folder):
        raise MissingInputError(f"The ledger folder {folder} is missing.")
    lines = spark.read.text(folder).selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start = 0 AS in_first_split",
        "_metadata.file_size AS file_size",
        "convert_timezone('UTC', _metadata.file_modification_time) AS landed_at",
    )
    if not set(QUARTER) <= set(lines.columns) and not lines.isEmpty():
        raise MissingInputError(
            f"The files in {folder} do not lie in fiscal_year=<y>/fiscal_quarter=<q> folders."
        )
    return lines.to(StructType.fromDDL(_RAW_LINES_SCHEMA)).filter("value <> ''")


def _header_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each file's first line as ``header``, or null if it does not contain the first required column."""
    is_header_candidate = F.col("value").rlike(
        "(?i)" + "|".join(layout.aliases[layout.required[0]])
    )
    # Fully scanning a small file is cheaper than giving it its own task. Filters on file size prune whole files.
    is_large = F.col("file_size") > get_size_setting_bytes(
        lines.sparkSession, "spark.sql.files.openCostInBytes"
    )
    first_lines = _first_lines(lines.filter(is_large))
    scanned_lines = (
        lines.filter(~is_large).select(first_lines.columns).unionByName(first_lines)
    )
    # Non-candidate lines aggregate into one group per file, which avoids a sort and keeps the shuffle minimal.
    candidates = (
        scanned_lines.filter("in_first_split")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy(
            "source_file", F.when(is_header_candidate, F.col("value")).alias("header")
        )
        .agg(F.min("position").alias("position"))
    )
    return first_per_key(candidates, ["source_file"], ["position"])


def _first_lines(lines: DataFrame) -> DataFrame:
    """Read only the first line of each file.

    Spark plans a limit as a per-partition ``LocalLimit`` under a ``GlobalLimit``. The DataFrame API does not expose
    the local limit on its own, so it is extracted from the logical plan.
    """
    spark = lines.sparkSession
    plan = (
        lines.select("source_file", "in_first_split", "value")
        .limit(1)
        ._jdf.queryExecution()
        .analyzed()
    )
    limited = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
        spark._jsparkSession, plan.child()
    )
    with task_per_file(spark):
        return checkpoint(DataFrame(limited, spark))


def _column_positions(headers: DataFrame, layout: Layout, encoding: str) -> DataFrame:
    """Return the header ``width`` and each layout column's index ``<column>_at`` per file with the required columns."""

    def find_position(aliases: tuple[str, ...]) -> Column:
        return F.coalesce(
            *(
                F.min(F.when(F.col("title") == alias, F.col("place")))
                for alias in aliases
            )
        )

    positions = (
        find_position(aliases).alias(f"{name}_at")
        for name, aliases in layout.aliases.items()
    )
    return (
        headers.select(
            "*", F.posexplode(_split_fields("header", encoding)).alias("place", "title")
        )
        .withColumn("title", F.upper(trimmed(_unquote(F.col("title")))))
        .groupBy("source_file", "header")
        .agg(F.expr("count(*) AS width"), *positions)
        .dropna(subset=[f"{name}_at" for name in layout.required])
    )


def _split_fields(line_column: str, encoding: str) -> Column:
    line = F.decode(F.col(line_column).cast("binary"), encoding)
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(F.col(line_column).contains('"'), quote_aware_split).otherwise(
        F.split(line, ";")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
