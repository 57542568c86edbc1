"""Helpers for processing a stream in micro-batches.

After a restart, Spark replays the unfinished batch with the same batch number. Every write is keyed by that
number, which makes it idempotent. Filings can arrive arbitrarily late and must still be counted, so no job
here sets a watermark.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.functions.periods import is_in_periods, period_key
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint, checkpoint_observed
from quarterbook.sources import files
from quarterbook.sources.stored import KeyedTable, empty_table, write_and_read_back


def process_available_now(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all input that has arrived since the last run, then stop. Progress is saved in ``checkpoint_dir``."""
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def input_generation(scan: DataFrame, manifest_dir: str) -> int:
    """Return how many runs have found input files removed or changed, saving the file list in ``manifest_dir``.

    A file stream cannot retract rows it has read. A job that keys its checkpoint by this number reprocesses all
    input after a load has replaced quarters, and otherwise reads only new files.
    """
    schema = "file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP"
    spark = scan.sparkSession
    current_files = checkpoint(files.file_versions(scan))
    generation = max(map(int, files.list_names(spark, manifest_dir)), default=0)
    previous_files = KeyedTable(
        spark, f"{manifest_dir}/{generation}", schema, files.FILE_VERSION_COLUMNS
    ).read()
    if not previous_files.join(
        current_files, list(files.FILE_VERSION_COLUMNS), "left_anti"
    ).isEmpty():
        generation += 1
    KeyedTable(
        spark, f"{manifest_dir}/{generation}", schema, files.FILE_VERSION_COLUMNS
    ).replace(current_files)
    return generation


def upsert_updates(table: KeyedTable, updates: DataFrame, batch_no: int) -> None:
    """Upsert the rows of a streaming aggregate that changed in this batch."""
    if not table.upsert(updates, version=batch_no):
        # The rows are already stored, but Spark commits the aggregation state only when the batch is computed.
        updates.write.format("noop").mode("overwrite").save()


class DeduplicatedLedgerTable:
    """A table of deduplicated ledger lines, partitioned by the batch in which each first arrived.

    A line can be redelivered at any time, so streaming state would have to retain every line id indefinitely.
    Batches are deduplicated against the table instead, each reading only its own quarters and id range.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.columns = schema.names
        self._stored_schema = StructType(list(schema)).add("batch_no", "long")

    def read(self) -> DataFrame:
        """Return all stored lines."""
        return self._stored().select(*self.columns)

    def add(self, lines: DataFrame, batch_no: int) -> DataFrame:
        """Write and return the distinct lines that did not appear in an earlier batch."""
        new_lines = lines.distinct()
        if batch_no > 0:
            new_lines, metrics = checkpoint_observed(
                new_lines,
                low=F.min("line_id"),
                high=F.max("line_id"),
                periods=F.collect_set(period_key()),
            )
            in_batch_range = is_in_periods(metrics["periods"]) & F.col(
                "line_id"
            ).between(metrics["low"], metrics["high"])
            existing_lines = self._stored().filter(
                in_batch_range & (F.col("batch_no") < batch_no)
            )
            new_lines = new_lines.join(
                existing_lines.select("line_id"), "line_id", "left_anti"
            )
        return write_and_read_back(
            new_lines, f"{self.path}/batch_no={batch_no}", partition_by=QUARTER
        )

    def _stored(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(self.path)
