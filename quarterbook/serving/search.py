"""Case- and accent-insensitive insurer name search with pagination."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.text import fold_case_and_accents
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import rank_rows
from quarterbook.operators.substring_search import substring_join
from quarterbook.schemas import INSURER_ATTRIBUTES, INSURER_COLUMNS
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.json_files import publish_json
from quarterbook.sources.stored import set_aside
from quarterbook.sources.tables import read_table, read_tables

DEFAULT_PAGE_SIZE = 10

_PAGE_KEY = ["search", "page_no", "page_size"]
_IS_VALID_REQUEST = "page_no >= 1 AND page_size >= 0"
# Sentinel that matches every insurer. Normalized search terms are lowercase, so none can collide with it.
_MATCH_ALL = "ALL"
# Matches are counted per block of this many consecutive insurers. Only blocks on a requested page are expanded.
_BLOCK_SIZE = 256


def collect_insurers() -> Column:
    """Return an aggregate expression that collects a page's insurers into an array sorted by id."""
    return F.sort_array(F.collect_list(F.struct(*INSURER_COLUMNS)))


def list_requests(requests: DataFrame) -> DataFrame:
    """Return the requests to the ``list`` endpoint, with nulls replaced by defaults."""
    defaults = {"search_text": "", "page_no": 1, "page_size": DEFAULT_PAGE_SIZE}
    return (
        requests.filter("endpoint = 'list'")
        .select("request_id", *defaults)
        .fillna(defaults)
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the list requests with a page number below 1 or a negative page size."""
    return list_requests(requests).filter(f"NOT ({_IS_VALID_REQUEST})")


def list_insurers(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Build one response per valid list request, with ``data``, ``total``, ``page`` and ``limit``.

    Most requests repeat a few search terms, so each distinct term is counted once and each distinct page is built
    once, then joined back to the requests. The size of a response is bounded by the requested page size.
    """
    search = F.when(F.col("search_text") == "", _MATCH_ALL).otherwise(
        fold_case_and_accents("search_text")
    )
    valid_requests = checkpoint(
        list_requests(requests)
        .filter(_IS_VALID_REQUEST)
        .withColumn("search", search)
        .drop("search_text")
    )
    page_results = _build_page_results(
        valid_requests.select(_PAGE_KEY).distinct(), insurers
    )
    return lookup_join(
        valid_requests, page_results, _PAGE_KEY, "left", spread_by="request_id"
    ).selectExpr(
        "request_id",
        "coalesce(data, array()) AS data",
        "coalesce(total, 0) AS total",
        "page_no AS page",
        "page_size AS limit",
    )


def search_with_wildcards(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Count the matches for each distinct search term, treating ``%`` and ``_`` as SQL wildcards."""
    searches = (
        list_requests(requests)
        .filter("search_text <> ''")
        .select("search_text")
        .distinct()
    )
    searches = searches.withColumn("search", fold_case_and_accents("search_text"))
    names = insurers.select(
        F.col("registry_id").alias("id"),
        fold_case_and_accents("legal_name").alias("text"),
    )
    has_literal_text = F.col("search").rlike("[^%_]")
    counts = (
        substring_join(names, searches.filter(has_literal_text), wildcards=True)
        .groupBy("search")
        .agg(F.expr("count(*) AS match_count"), F.expr("min(id) AS first_registry_id"))
        .unionByName(_count_by_length(searches.filter(~has_literal_text), names))
    )
    return (
        searches.join(counts, "search", "left")
        .drop("search")
        .fillna({"match_count": 0})
    )


def paginate_insurers(
    insurers: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate all insurers in id order, returning one response per page."""
    return (
        rank_rows(insurers, ["registry_id"], "position", count="total")
        .groupBy("total", F.expr(f"(position - 1) DIV {page_size} + 1 AS page"))
        .agg(collect_insurers().alias("data"))
        .select("data", "total", "page", F.lit(page_size).alias("limit"))
    )


def run_list_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all paginated search requests in the request log as one batch.

    Writes one response per request to ``answers.json``, and invalid requests to ``quarantine/requests``. Returns
    one row per listed insurer, or slot 0 for an empty page.
    """
    folder = output_folder(spark, "list_insurers", output_dir)
    requests, insurers = read_tables(spark, data_dir, "api_requests", "insurers")
    rejected_count = set_aside(
        rejected_requests(requests), f"{folder}/quarantine/requests"
    )
    published = publish_json(
        list_insurers(requests, insurers), f"{folder}/answers.json"
    )
    report_metrics(spark, folder, rejected_requests=rejected_count)
    return published.selectExpr(
        "*", "posexplode_outer(data) AS (place, insurer)"
    ).selectExpr(
        "request_id",
        "coalesce(place + 1, 0) AS slot",
        "page AS page_no",
        "limit AS page_size",
        "total AS total_matches",
        "insurer.*",
    )


def run_search_with_wildcards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the insurers matching each logged search term, interpreted as a SQL pattern.

    ``list_insurers`` treats ``%`` and ``_`` as literals, whereas this job follows SQL ``LIKE`` semantics.
    """
    return search_with_wildcards(
        *read_tables(spark, data_dir, "api_requests", "insurers")
    )


def run_paginate_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unfiltered insurer list as precomputed JSON pages.

    This lets the most frequent request be served from files. Writes ``pages.json``, reads it back and returns one
    row per insurer.
    """
    pages = paginate_insurers(read_table(spark, data_dir, "insurers"))
    published = publish_json(
        pages, f"{output_folder(spark, 'paginate_insurers', output_dir)}/pages.json"
    )
    return published.selectExpr("*", "posexplode(data) AS (place, insurer)").selectExpr(
        "insurer.registry_id",
        "page AS page_no",
        "place + 1 AS slot",
        "total AS total_count",
        *(f"insurer.{name}" for name in INSURER_ATTRIBUTES),
    )


def _count_by_length(searches: DataFrame, names: DataFrame) -> DataFrame:
    """Count matches for wildcard-only patterns, which match any name with at least one character per ``_``."""
    min_lengths = searches.selectExpr(
        "search", "length(replace(search, '%', '')) AS size"
    ).distinct()
    lengths = (
        names.dropna()
        .selectExpr("length(text) AS size", "id")
        .union(min_lengths.selectExpr("size", "NULL"))
    )
    # There is only one row per distinct length, so a single-partition window is safe.
    cumulative_counts = (
        lengths.groupBy("size")
        .agg(F.expr("count(id) AS names"), F.expr("min(id) AS id"))
        .selectExpr(
            "size",
            "sum(names) OVER (ORDER BY size DESC) AS match_count",
            "min(id) OVER (ORDER BY size DESC) AS first_registry_id",
        )
    )
    return min_lengths.join(cumulative_counts, "size").drop("size")


def _build_page_results(pages: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute ``total`` and ``data`` for each distinct page whose search has at least one match."""
    blocks = checkpoint(
        insurers.orderBy("registry_id").select(
            *INSURER_COLUMNS,
            fold_case_and_accents("legal_name").alias("text"),
            F.expr(f"monotonically_increasing_id() DIV {_BLOCK_SIZE} AS block"),
        )
    )
    is_match = (F.col("search") == _MATCH_ALL) | F.contains("text", "search")
    position = F.col("before") + F.row_number().over(
        Window.partitionBy(*_PAGE_KEY, "block").orderBy("registry_id")
    )
    page_item = F.when(
        F.expr("position BETWEEN first AND last"), F.struct(*INSURER_COLUMNS)
    )
    return (
        _join_pages_to_blocks(pages, _count_by_block(pages, blocks))
        .join(blocks, "block")
        .filter(is_match)
        .withColumn("position", position)
        .groupBy(*_PAGE_KEY, "total")
        .agg(F.sort_array(F.collect_list(page_item)).alias("data"))
    )


def _count_by_block(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count ``matches`` per search and block, with the count in preceding blocks (``before``) and the ``total``.

    Matches are aggregated map-side, so individual matches are never materialized, shuffled or sorted.
    """
    names = blocks.selectExpr("struct(block, registry_id) AS id", "text")
    name_matches = substring_join(
        names, pages.filter(F.col("search") != _MATCH_ALL), together="id.block"
    )
    matches = name_matches.select("search", "id.block").union(
        blocks.select(F.lit(_MATCH_ALL), "block")
    )
    return (
        matches.groupBy("search", "block")
        .agg(F.expr("count(*) AS matches"))
        .selectExpr(
            "*",
            "sum(matches) OVER (PARTITION BY search ORDER BY block) - matches AS before",
            "sum(matches) OVER (PARTITION BY search) AS total",
        )
    )


def _join_pages_to_blocks(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Range join each page to the blocks containing matches ``first`` to ``last``, using an equi-join on bins.

    An empty page is still joined to the nearest block, which supplies the total.
    """
    counts = checkpoint(counts)
    bins_sql = f"explode(sequence((before + 1) DIV {_BLOCK_SIZE}, (before + matches) DIV {_BLOCK_SIZE})) AS stretch"
    return (
        pages.join(counts.filter("before = 0").select("search", "total"), "search")
        .selectExpr(
            "*",
            "(page_no - 1L) * page_size + 1 AS first",
            "bigint(page_no) * page_size AS last",
        )
        .selectExpr(
            "* EXCEPT (total)",
            "least(first, total) AS low",
            "least(greatest(first, last), total) AS high",
        )
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {_BLOCK_SIZE}, high DIV {_BLOCK_SIZE})) AS stretch",
        )
        .join(counts.selectExpr("*", bins_sql), ["search", "stretch"])
        .filter("before < high AND before + matches >= low")
        # A page and a block may share two bins; keep only the first to avoid duplicates.
        .filter(f"stretch = greatest(low, before + 1) DIV {_BLOCK_SIZE}")
    )
