"""Readers for downloaded ledger archives and registry files.

A downloads table has a ``file_bytes`` column. Each download is unpacked in the task that scans it, without a
shuffle, and its other columns are passed through to every output row. Predicates are not pushed down through
that step, so filter the downloads first.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.operators.joins import Lookup
from quarterbook.operators.ordering import last_per_key
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources import unpack
from quarterbook.sources.files import report_metrics
from quarterbook.sources.layouts import (
    LATIN_1,
    LEDGER_LAYOUT,
    LEDGER_SUFFIXES,
    REGISTRY_LAYOUT,
    Layout,
)
from quarterbook.sources.stored import set_aside, write_and_read_back
from quarterbook.sources.tables import read_table

# Serialize the unpack module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unpack)

ERROR_COLUMNS = ("member_no", "record_no", "url", "error_kind", "detail")


def read_landed_files(
    spark: SparkSession, folder: str, id_column: str = "archive_id"
) -> DataFrame:
    """Recursively read a folder of downloaded files, up to 2 GiB each, as a downloads table."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(
            F.xxhash64("path", "modificationTime").alias(id_column),
            F.col("path").alias("url"),
            F.expr("convert_timezone('UTC', modificationTime) AS landed_at"),
            F.col("content").alias("file_bytes"),
        )
    )


def get_latest_downloads(
    downloads: DataFrame, id_column: str = "archive_id"
) -> DataFrame:
    """Return the latest download per URL, breaking ties by highest id. Drops ``file_bytes`` to avoid shuffling it."""
    return last_per_key(downloads.drop("file_bytes"), ["url"], ["landed_at", id_column])


def unpack_selected(
    downloads: DataFrame,
    selected: DataFrame,
    unpack_fn: Callable[[DataFrame], DataFrame],
    id_column: str = "archive_id",
) -> DataFrame:
    """Unpack only the downloads in ``selected`` and join its extra columns onto the unpacked rows.

    ``selected`` must have the id column and ``landed_at``. Their min/max bounds are pushed down to the scan, and
    downloads within those bounds are prefiltered in the scan task. The exact join runs on the unpacked rows, so
    ``file_bytes`` is never shuffled.
    """
    range_columns = {id_column: "bigint", "landed_at": "timestamp_ntz"}
    bounds = {
        f"{agg}_{name}": F.expr(f"string({agg}({name}))")
        for name in range_columns
        for agg in ("min", "max")
    }
    lookup = Lookup(selected, id_column, **bounds)
    for name, data_type in range_columns.items():
        low, high = (
            F.lit(lookup.measured[f"{agg}_{name}"]).cast(data_type)
            for agg in ("min", "max")
        )
        downloads = downloads.filter(F.col(name).between(low, high))
    unpacked = unpack_fn(lookup.sift(downloads.select(id_column, "url", "file_bytes")))
    # A shuffle join first scans for skewed keys, so checkpoint to avoid unpacking everything twice.
    rows = unpacked if lookup.fits_broadcast else checkpoint(unpacked)
    return lookup.join_to(rows, "inner", spread_by=["member_no", "record_no"]).drop(
        "landed_at"
    )


def scan_zip_members(
    downloads: DataFrame,
    suffixes: Sequence[str] = LEDGER_SUFFIXES,
    encoding: str = LATIN_1,
) -> DataFrame:
    """List the name, uncompressed size, SHA-256 and header line of each ZIP member matching ``suffixes``.

    A download that is not a valid archive yields no rows. ``is_readable`` is false for a corrupt member.
    """
    return _flat_map_downloads(
        downloads,
        partial(unpack.list_members, suffixes=tuple(suffixes), encoding=encoding),
        "member_no INT, member_name STRING, is_readable BOOLEAN, byte_count BIGINT, sha256 STRING, header STRING",
    )


def unpack_ledgers(downloads: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Parse each ledger member into string columns using its own header, returning records and errors together.

    A row with a non-null ``error_kind`` represents a skipped download, member or record.
    """
    read_text = _text_reader(LEDGER_LAYOUT, encoding)
    read_fn = partial(
        unpack.read_archive,
        suffixes=LEDGER_SUFFIXES,
        first_only=False,
        read_text=read_text,
    )
    return _unpack_records_and_errors(
        downloads, read_fn, LEDGER_LAYOUT, "has_description"
    )


def unpack_registries(downloads: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Parse plain or zipped registry files like :func:`unpack_ledgers`, detecting the format from ``url``."""
    read_fn = partial(
        unpack.read_plain_or_zipped, read_text=_text_reader(REGISTRY_LAYOUT, encoding)
    )
    return _unpack_records_and_errors(downloads, read_fn, REGISTRY_LAYOUT)


def select_valid_records(unpacked: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the error columns."""
    return unpacked.filter("error_kind IS NULL").drop("error_kind", "detail")


def select_errors(unpacked: DataFrame, *id_columns: str) -> DataFrame:
    """Return the error rows, with the ``id_columns`` that identify their download."""
    return unpacked.filter("error_kind IS NOT NULL").select(*id_columns, *ERROR_COLUMNS)


def run_scan_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger files in all downloaded archives.

    Returns one row per member, with its size and SHA-256 to distinguish a corrected download from a duplicate.
    """
    downloads = read_table(spark, data_dir, "ledger_archives")
    return scan_zip_members(downloads.select("archive_id", "file_bytes")).drop("header")


def run_read_ledger_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all downloaded archives into raw ledger records.

    Parsed records are not cleaned or filtered. The archive id, member number and record number trace each row
    back to its source.
    """
    downloads = read_table(spark, data_dir, "ledger_archives")
    return select_valid_records(
        unpack_ledgers(downloads.select("archive_id", "file_bytes"))
    )


def run_ingest_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report archive ingestion errors and their causes.

    Corrupt input never fails a run and is reported here instead: one row per bad download, bad member or record
    with extra fields. Writes ``quarantine/archives``.
    """
    downloads = read_table(spark, data_dir, "ledger_archives")
    errors = select_errors(unpack_ledgers(downloads.drop("landed_at")), "archive_id")
    return write_and_read_back(
        errors,
        f"{output_folder(spark, 'ingest_errors', output_dir)}/quarantine/archives",
    )


def run_read_registry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all downloaded registry files, plain or zipped, into a common schema.

    The id column name varies between editions, so each file is parsed using its own header. Invalid files are
    recorded in ``quarantine/registry_files``, along with the columns found in them.
    """
    folder = output_folder(spark, "read_registry_files", output_dir)
    unpacked = checkpoint(
        unpack_registries(
            read_table(spark, data_dir, "registry_files").drop("landed_at")
        )
    )
    error_count = set_aside(
        select_errors(unpacked, "file_id"), f"{folder}/quarantine/registry_files"
    )
    report_metrics(spark, folder, registry_faults=error_count)
    return select_valid_records(unpacked).drop("url", "member_no")


def _text_reader(layout: Layout, encoding: str) -> Callable:
    return partial(
        unpack.read_delimited,
        aliases=layout.aliases,
        required=layout.required,
        encoding=encoding,
    )


def _unpack_records_and_errors(
    downloads: DataFrame, read_fn: Callable, layout: Layout, *flags: str
) -> DataFrame:
    """Unpack with ``read_fn``, then convert empty fields to null and mark records with extra fields as errors.

    Both post-processing steps run in the JVM, which is faster than Python.
    """
    columns = [
        "member_no INT, record_no BIGINT, header_width INT, record_width INT, error_kind STRING, detail STRING",
        *(f"{name} STRING" for name in layout.aliases),
        *(f"{name} BOOLEAN" for name in flags),
    ]
    has_extra_fields = "record_width > header_width"
    return _flat_map_downloads(downloads, read_fn, ", ".join(columns)).selectExpr(
        *(f"`{name}`" for name in downloads.columns if name != "file_bytes"),
        "member_no",
        "record_no",
        *(f"nullif({name}, '') AS {name}" for name in layout.aliases),
        *flags,
        f"IF({has_extra_fields}, 'extra_fields', error_kind) AS error_kind",
        f"IF({has_extra_fields}, concat(record_width, ' fields under a header of ', header_width), detail) AS detail",
    )


def _flat_map_downloads(
    downloads: DataFrame, read_fn: Callable, schema_ddl: str
) -> DataFrame:
    added_schema = StructType.fromDDL(schema_ddl)
    passthrough_fields = [
        field for field in downloads.schema if field.name != "file_bytes"
    ]
    map_batches = partial(
        unpack.expand, unpack=read_fn, added=to_arrow_schema(added_schema)
    )
    return downloads.mapInArrow(
        map_batches, StructType(passthrough_fields + added_schema.fields)
    )
