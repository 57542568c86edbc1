"""Streaming jobs that track new archive links and registry snapshots published on the portals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.insurers import registry_id_from_text
from quarterbook.functions.links import resolve_link
from quarterbook.plans.discovery import (
    parse_fetched_pages,
    is_archive_link,
    is_year_page,
)
from quarterbook.registry.entries import with_registry_id
from quarterbook.schemas import INSURER_ATTRIBUTES
from quarterbook.session import output_folder
from quarterbook.sources.stored import KeyedTable, set_aside
from quarterbook.sources.tables import stream_table
from quarterbook.streaming.batches import process_available_now, upsert_updates

_QUEUE_SCHEMA = (
    "archive_url STRING, first_seen DATE, last_seen DATE, fetch_count BIGINT"
)
_LATEST_ENTRY_SCHEMA = """
    registry_id BIGINT, cnpj STRING, legal_name STRING, modality STRING, state_code STRING, first_seen DATE,
    last_seen DATE, entry_count BIGINT, entry_id BIGINT"""


def aggregate_archive_links(fetches: DataFrame) -> DataFrame:
    """Return the first and last seen dates and fetch count per archive link. Accepts batch or streaming input."""
    archive_urls = F.transform(
        F.filter("hrefs", is_archive_link), lambda href: resolve_link("page_url", href)
    )
    return (
        parse_fetched_pages(fetches.filter(is_year_page()))
        .select(
            "fetched_at", F.explode(F.array_distinct(archive_urls)).alias("archive_url")
        )
        .groupBy("archive_url")
        .agg(
            F.expr("date(min(fetched_at)) AS first_seen"),
            F.expr("date(max(fetched_at)) AS last_seen"),
            F.expr("count(*) AS fetch_count"),
        )
    )


def stream_new_archive_links(fetches: DataFrame, folder: str) -> DataFrame:
    """Update and return the stored download queue, which has one row per archive ever linked."""
    queue = KeyedTable(
        fetches.sparkSession, f"{folder}/download_queue", _QUEUE_SCHEMA, ["archive_url"]
    )
    process_available_now(
        aggregate_archive_links(fetches),
        partial(upsert_updates, queue),
        f"{folder}/_progress/download_queue",
        "update",
    )
    return queue.read()


def stream_registry_upserts(snapshots: DataFrame, folder: str) -> DataFrame:
    """Upsert each insurer's entry from the latest snapshot that lists it, and return the stored table.

    Entries are ranked by snapshot date, then file order, so a late-arriving old snapshot cannot overwrite newer data.
    """
    table = KeyedTable(
        snapshots.sparkSession,
        f"{folder}/latest_entries",
        _LATEST_ENTRY_SCHEMA,
        ["registry_id"],
    )
    precedence_key = F.expr("struct(last_seen, ~entry_id)")
    agg_exprs = [
        *(
            F.max_by(name, precedence_key).alias(name)
            for name in (*INSURER_ATTRIBUTES, "entry_id")
        ),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(entry_count) AS entry_count"),
    ]

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        invalid_entries = batch.filter(registry_id_from_text().isNull())
        set_aside(
            invalid_entries, f"{folder}/quarantine/registry_entries/batch_no={batch_no}"
        )
        valid_entries = (
            with_registry_id(batch)
            .filter("registry_id IS NOT NULL")
            .selectExpr(
                "*",
                "snapshot_date AS first_seen",
                "snapshot_date AS last_seen",
                "1L AS entry_count",
            )
        )
        table.accumulate(valid_entries, agg_exprs, version=batch_no)

    process_available_now(
        snapshots, process_batch, f"{folder}/_progress/latest_entries"
    )
    return table.read().drop("entry_id")


def run_stream_new_archive_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate a download queue from newly fetched listing pages.

    An archive is queued once, however often it is seen, and stays queued if its link disappears. Writes
    ``download_queue``.
    """
    folder = output_folder(spark, "stream_new_archive_links", output_dir)
    return stream_new_archive_links(
        stream_table(spark, data_dir, "listing_pages"), folder
    )


def run_stream_registry_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the last known registry entry of every insurer as snapshots arrive.

    Unlike the current snapshot, the result retains insurers that have closed. Writes ``latest_entries`` and
    ``quarantine/registry_entries``.
    """
    folder = output_folder(spark, "stream_registry_upserts", output_dir)
    return stream_registry_upserts(
        stream_table(spark, data_dir, "registry_snapshots"), folder
    )
