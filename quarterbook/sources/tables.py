"""Batch and streaming readers for the input tables in a data folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import MissingInputError
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.session import get_size_setting_bytes
from quarterbook.sources import files
from quarterbook.sources.warehouse import WAREHOUSE_FOLDER, Warehouse, format_key_part

# Key columns of the tables that store one downloaded file per row. Parsing takes about a second per stored megabyte.
DOWNLOAD_KEYS = {
    "listing_pages": "fetch_id",
    "ledger_archives": "archive_id",
    "registry_files": "file_id",
}
_MIN_DOWNLOAD_BYTES_PER_TASK = 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    ``data_dir`` may also be the output folder of a load, whose warehouse provides ``insurers`` and ``expenses``.
    """
    path = table_path(data_dir, name)
    if files.exists(spark, path):
        return _repartition_downloads(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(path), name, path
        )
    if name in ("insurers", "expenses") and files.exists(
        spark, f"{data_dir}/{WAREHOUSE_FOLDER}"
    ):
        return getattr(Warehouse(spark, data_dir), name).read()
    raise MissingInputError(f"The input table {name} is missing: there is no {path}.")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table, or the fact table in a load's output folder, as a Parquet file stream.

    A quarter overwritten by a load is redelivered as new files; see ``streaming.batches.input_generation``.
    """
    path = table_path(data_dir, name)
    fact_table = Warehouse(spark, data_dir).expenses
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if not files.exists(spark, path):
        if name == "expenses" and files.exists(spark, fact_table.path):
            return reader.schema(fact_table.schema).parquet(fact_table.path)
        raise MissingInputError(
            f"The input table {name} is missing: there is no {path}."
        )
    # The streaming file source rejects a literal path to a single file, but accepts a glob matching a file or folder.
    glob_pattern = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir)) + f"/{{{name}.parquet}}"
    )
    return _repartition_downloads(
        reader.schema(TABLE_SCHEMAS[name]).parquet(glob_pattern), name, path
    )


def seed_dimension(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Copy ``insurers`` from ``data_dir`` into the warehouse in ``folder``, unless the dimension already exists."""
    dimension = Warehouse(spark, folder).insurers
    if not dimension.versions():
        dimension.upsert(read_table(spark, data_dir, "insurers"))


def seed_warehouse(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Copy ``insurers`` and ``expenses`` into the warehouse in ``folder``, skipping tables that are already loaded."""
    seed_dimension(spark, data_dir, folder)
    warehouse = Warehouse(spark, folder)
    status_path = f"{warehouse.path}/_expenses_copy.json"
    in_progress = {"finished": False}
    if (
        not files.exists(spark, warehouse.expenses.path)
        or files.read_json_file(spark, status_path) == in_progress
    ):
        expenses = read_table(spark, data_dir, "expenses")
        files.write_note(spark, status_path, in_progress)
        warehouse.expenses.replace_quarters(
            expenses.withColumn("expense_id", format_key_part(expenses, "expense_id"))
        )
        files.write_note(spark, status_path, {"finished": True})


def _repartition_downloads(df: DataFrame, name: str, path: str) -> DataFrame:
    """Repartition a downloads table if it is too small for its scan to use all cores.

    Parquet splits only at row group boundaries, and one row group can take minutes to parse. A table with a full
    split for every core is returned unchanged, so large tables are never shuffled here.
    """
    if name not in DOWNLOAD_KEYS:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size(spark, path)
    num_partitions = min(num_cores, size_bytes // _MIN_DOWNLOAD_BYTES_PER_TASK)
    uses_all_cores = size_bytes >= num_cores * get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return (
        df
        if uses_all_cores or num_partitions < 2
        else df.repartition(num_partitions, DOWNLOAD_KEYS[name])
    )
