"""Ingest raw files into the input tables of a data folder.

Each importer takes a ``source`` path and a target ``data_dir``, and returns row counts. Tables are never
overwritten: the mirror importer appends, and the others raise if their table already exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.errors import JobError, MissingInputError
from quarterbook.functions.links import normalize_folder_path
from quarterbook.functions.periods import quarter_from_filename
from quarterbook.functions.text import has_extension
from quarterbook.operators.joins import Lookup
from quarterbook.plans.backfill import with_period_from_url
from quarterbook.plans.discovery import REGISTRY_FOLDER
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.session import with_observation
from quarterbook.sources import files
from quarterbook.sources.archives import (
    read_landed_files,
    select_valid_records,
    unpack_ledgers,
)
from quarterbook.sources.layouts import CONSOLIDATED_HEADER
from quarterbook.sources.plain_files import (
    number_file_lines,
    read_ledger_folder,
    read_registry_csv,
)
from quarterbook.sources.stage_files import read_stage_file
from quarterbook.sources.stored import set_aside
from quarterbook.sources.tables import DOWNLOAD_KEYS, read_table, table_path

# File name that mirroring tools use for a folder's listing page.
LISTING_FILE = "index.html"


def import_mirror(
    spark: SparkSession,
    source: str,
    data_dir: str,
    registry_folder: str = REGISTRY_FOLDER,
) -> dict:
    """Append the pages, archives and registry files of mirrored portals, laid out as <host>/<path>.

    Each file is ingested once per modification time, so a refreshed mirror can be re-imported and the streaming
    jobs see only new or modified files. Files under any folder named ``registry_folder`` are treated as registries.
    """
    if not files.exists(spark, source):
        raise MissingInputError(f"The mirror {source} is missing.")
    host_and_path = F.substr("url", F.lit(len(files.qualify_path(spark, source)) + 2))
    landed_files = read_landed_files(spark, source, "download_id").withColumn(
        "url", F.concat(F.lit("https://"), host_and_path)
    )
    is_page = F.col("url").endswith(f"/{LISTING_FILE}")
    is_registry = F.col("url").contains(normalize_folder_path(registry_folder))
    fetch_columns = {
        "url": F.left("url", F.length("url") - len(LISTING_FILE)),
        "fetched_at": F.col("landed_at"),
        "http_status": F.lit(200),
        "html": F.make_valid_utf8(F.col("file_bytes").cast("string")),
    }
    tables = {
        "listing_pages": landed_files.filter(is_page).withColumns(fetch_columns),
        "ledger_archives": landed_files.filter(
            has_extension("url", "zip") & ~is_registry
        ),
        "registry_files": landed_files.filter(is_registry & ~is_page),
    }
    return {
        name: _append_new_downloads(downloads, data_dir, name)
        for name, downloads in tables.items()
    }


def import_archives(spark: SparkSession, source: str, data_dir: str) -> dict:
    """Create ledger_lines from all valid records in a data folder's ledger_archives table."""
    records = select_valid_records(
        unpack_ledgers(
            with_period_from_url(read_table(spark, source, "ledger_archives"))
        )
    )
    source_file = F.format_string("%s#%d/%d", "url", "archive_id", "member_no")
    return _create_ledger_lines(
        records.withColumn("source_file", source_file), data_dir
    )


def import_ledgers(spark: SparkSession, source: str, data_dir: str) -> dict:
    """Create ledger_lines from plain ledger files in fiscal_year=<y>/fiscal_quarter=<q> folders."""
    label = F.format_string("%dT%d", "fiscal_quarter", "fiscal_year")
    return _create_ledger_lines(
        read_ledger_folder(spark, source).withColumn("period_label", label), data_dir
    )


def import_registry(spark: SparkSession, source: str, data_dir: str) -> dict:
    """Create registry_rows from a single registry CSV, quarantining records that have too many fields."""
    valid_rows, malformed_rows = read_registry_csv(spark, source)
    return {
        "registry_rows": _create(valid_rows, data_dir, "registry_rows"),
        "skipped_records": set_aside(malformed_rows, f"{data_dir}/quarantine/registry"),
    }


def import_consolidated(spark: SparkSession, source: str, data_dir: str) -> dict:
    """Create staged_expenses from a consolidated stage file, quarantining lines without a valid year and quarter."""
    lines = number_file_lines(
        read_stage_file(spark, source, CONSOLIDATED_HEADER)
    ).withColumns(
        {
            "amount_text": F.col("amount"),
            "fiscal_quarter": quarter_from_filename("period_label"),
        }
    )
    has_quarter = F.col("fiscal_quarter").isNotNull() & F.col("fiscal_year").rlike(
        r"\A\d{4}\z"
    ).eqNullSafe(True)
    valid_lines = lines.filter(has_quarter).withColumn(
        "fiscal_year", F.col("fiscal_year").cast("int")
    )
    return {
        "staged_expenses": _create(valid_lines, data_dir, "staged_expenses"),
        "lines_without_quarter": set_aside(
            lines.filter(~has_quarter), f"{data_dir}/quarantine/consolidated"
        ),
    }


IMPORTERS = {
    "mirror": import_mirror,
    "archives": import_archives,
    "ledgers": import_ledgers,
    "registry": import_registry,
    "consolidated": import_consolidated,
}


def _append_new_downloads(downloads: DataFrame, data_dir: str, table_name: str) -> int:
    spark = downloads.sparkSession
    key = DOWNLOAD_KEYS[table_name]
    downloads = downloads.withColumnRenamed("download_id", key)
    if files.exists(spark, table_path(data_dir, table_name)):
        new_keys = Lookup(
            downloads.select(key).join(
                read_table(spark, data_dir, table_name), key, "left_anti"
            ),
            key,
        )
        # Pre-filter to keep the contents of already ingested files out of the join.
        downloads = new_keys.join_to(
            new_keys.sift(downloads), "left_semi", spread_by=None
        )
    return _append(downloads, data_dir, table_name)


def _create_ledger_lines(lines: DataFrame, data_dir: str) -> dict:
    lines_with_id = lines.withColumn("line_id", F.monotonically_increasing_id())
    return {"ledger_lines": _create(lines_with_id, data_dir, "ledger_lines")}


def _create(df: DataFrame, data_dir: str, table_name: str) -> int:
    if files.size(df.sparkSession, table_path(data_dir, table_name)):
        raise JobError(
            f"{table_path(data_dir, table_name)} exists already; import into another data folder."
        )
    return _append(df, data_dir, table_name)


def _append(df: DataFrame, data_dir: str, table_name: str) -> int:
    observed_df, observation = with_observation(
        df.to(StructType.fromDDL(TABLE_SCHEMAS[table_name])), rows=F.count("*")
    )
    observed_df.write.mode("append").parquet(table_path(data_dir, table_name))
    return observation.get["rows"]
