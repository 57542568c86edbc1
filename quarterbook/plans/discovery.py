"""Discover files to download from the portals' fetched directory listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.links import (
    normalize_folder_path,
    hrefs,
    is_portal_root,
    resolve_link,
)
from quarterbook.functions.periods import quarter_from_filename
from quarterbook.functions.text import has_extension
from quarterbook.operators.graphs import nearest_roots
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import last_per_key
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_table, read_tables

# Keywords that identify the accounting statements folder, and the path of the active insurer registry folder.
DATASET_KEYWORDS = ("demonstracoes", "contabeis")
REGISTRY_FOLDER = "/operadoras_ativas/"


def is_year_page() -> Column:
    """Check whether ``url`` ends in a four-digit folder."""
    return F.col("url").rlike(r"/\d{4}/\z")


def is_archive_link(href: Column | str) -> Column:
    """Check whether a link points to a ZIP file with a quarter in its name."""
    return quarter_from_filename(href).isNotNull() & has_extension(href, "zip")


def parse_fetched_pages(fetches: DataFrame) -> DataFrame:
    """Filter to successful fetches and parse each page's HTML into an ``hrefs`` array."""
    return fetches.filter("http_status = 200").select(
        "fetch_id",
        "fetched_at",
        F.col("url").alias("page_url"),
        hrefs("html").alias("hrefs"),
    )


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the links from each page's latest successful fetch. Only the links are shuffled, not the HTML."""
    return last_per_key(
        parse_fetched_pages(fetches), ["page_url"], ["fetched_at", "fetch_id"]
    ).select("page_url", "hrefs")


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode ``hrefs`` into one row per link, with ``link_no`` (document order), ``href`` and ``target_url``."""
    return (
        pages.selectExpr("*", "posexplode(hrefs) AS (link_no, href)")
        .withColumns(
            {
                "link_no": F.expr("link_no + 1"),
                "target_url": resolve_link("page_url", "href"),
            }
        )
        .drop("hrefs")
    )


def extract_links(fetches: DataFrame) -> DataFrame:
    """Return the links from every successful fetch, including fetches superseded by a later one."""
    return explode_links(parse_fetched_pages(fetches)).select(
        "fetch_id", "link_no", "page_url", "href", "target_url"
    )


def find_dataset_dirs(
    pages: DataFrame, start_path: str = "/", keywords: Sequence[str] = DATASET_KEYWORDS
) -> DataFrame:
    """Return the target URL of each portal's first link that contains all keywords.

    ``pages`` is the output of :func:`get_latest_pages`. A portal is the page at ``start_path`` on any host.
    """
    first_match = F.get(
        F.filter("hrefs", lambda href: _contains_all(href, keywords)), 0
    )
    return (
        pages.filter(is_portal_root("page_url", start_path))
        .select(F.col("page_url").alias("portal_url"), first_match.alias("href"))
        .dropna()
        .select("portal_url", resolve_link("portal_url", "href").alias("dataset_url"))
    )


def find_portals_without_dataset(
    fetches: DataFrame, start_path: str = "/"
) -> DataFrame:
    """Return portals with no reachable dataset page, with a ``reason``. They would otherwise be silently skipped."""
    portal_fetches = fetches.filter(is_portal_root("url", start_path))
    portals = portal_fetches.groupBy(F.expr("url AS portal_url")).agg(
        F.expr("count_if(http_status = 200) AS answers")
    )
    fetched_urls = (
        fetches.filter("http_status = 200").selectExpr("url AS dataset_url").distinct()
    )
    reason = """CASE WHEN answers = 0 THEN 'portal_not_fetched' WHEN dataset_url IS NULL THEN 'no_dataset_link'
                     ELSE 'dataset_not_fetched' END AS reason"""
    return (
        portals.join(
            find_dataset_dirs(get_latest_pages(portal_fetches), start_path),
            "portal_url",
            "left",
        )
        .join(fetched_urls, "dataset_url", "left_anti")
        .selectExpr("portal_url", "dataset_url", reason)
    )


def find_year_dirs(pages: DataFrame) -> DataFrame:
    """Return the year folders linked from each page of :func:`get_latest_pages`, treating the page as a dataset."""
    years = r"array_distinct(transform(filter(hrefs, href -> href RLIKE r'\A\d{4}/?\z'), href -> left(href, 4)))"
    return pages.selectExpr(
        "page_url AS dataset_url", f"explode({years}) AS year"
    ).selectExpr(
        "dataset_url",
        "int(year) AS fiscal_year",
        "concat(dataset_url, year, '/') AS page_url",
    )


def build_period_manifest(
    fetches: DataFrame,
    quarters: int | None = None,
    start_path: str = "/",
    keywords: Sequence[str] = DATASET_KEYWORDS,
) -> DataFrame:
    """Traverse each portal's root, dataset and year pages and return its quarter links, including non-ZIP links.

    If set, ``quarters`` limits the result to each portal's latest N quarters.
    """
    # Dataset and year page URLs contain the keywords. Checkpoint so the HTML of all three levels is parsed once.
    is_relevant_page = is_portal_root("url", start_path) | _contains_all(
        F.col("url"), keywords
    )
    pages = checkpoint(get_latest_pages(fetches.filter(is_relevant_page)))
    year_pages = find_year_dirs(pages).join(pages, "page_url")
    links = (
        explode_links(year_pages)
        .select(
            "dataset_url",
            "fiscal_year",
            quarter_from_filename("href").alias("fiscal_quarter"),
            F.expr("btrim(href, '/') AS period_label"),
            F.col("target_url").alias("url"),
        )
        .filter("fiscal_quarter IS NOT NULL")
    )
    if quarters is not None:
        recency_rank = F.dense_rank().over(
            Window.partitionBy("dataset_url").orderBy(*map(F.desc, QUARTER))
        )
        links = (
            links.withColumn("recency", recency_rank)
            .filter(F.col("recency") <= quarters)
            .drop("recency")
        )
    # Join portals last so that a dataset shared by many portals is traversed only once.
    portals = find_dataset_dirs(pages, start_path, keywords)
    return lookup_join(
        portals, links.distinct(), "dataset_url", "inner", spread_by="portal_url"
    ).drop("dataset_url")


def pick_registry_files(fetches: DataFrame, folder: str = REGISTRY_FOLDER) -> DataFrame:
    """Select the lexicographically last CSV link in each registry folder, falling back to the first ZIP link."""
    latest_csv = F.array_max(F.filter("hrefs", lambda href: has_extension(href, "csv")))
    first_zip = F.get(F.filter("hrefs", lambda href: has_extension(href, "zip")), 0)
    return (
        get_latest_pages(
            fetches.filter(F.col("url").endswith(normalize_folder_path(folder)))
        )
        .select("page_url", F.coalesce(latest_csv, first_zip).alias("href"))
        .dropna()
        .withColumn("file_url", resolve_link("page_url", "href"))
        .withColumn(
            "file_kind", F.when(has_extension("href", "csv"), "csv").otherwise("zip")
        )
    )


def archive_coverage(fetches: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify each archive URL as ``unlisted``, ``missing``, ``empty`` or ``landed``."""
    listed_archives = (
        explode_links(get_latest_pages(fetches.filter(is_year_page())))
        .filter(is_archive_link("href"))
        .selectExpr("target_url AS url", "true AS is_listed")
        .distinct()
    )
    landed_archives = (
        downloads.selectExpr(
            "url",
            "landed_at",
            "archive_id",
            "coalesce(length(file_bytes), 0) = 0 AS is_empty",
        )
        .groupBy("url")
        .agg(
            F.expr("count(*) AS download_count"),
            F.expr("max(struct(landed_at, archive_id, is_empty)) AS newest"),
        )
    )
    return listed_archives.join(landed_archives, "url", "full").selectExpr(
        "url",
        "coalesce(download_count, 0) AS download_count",
        "newest.archive_id AS newest_archive_id",
        """CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN newest IS NULL THEN 'missing'
                WHEN newest.is_empty THEN 'empty' ELSE 'landed' END AS coverage""",
    )


def crawl_depths(fetches: DataFrame) -> DataFrame:
    """Return each page's nearest portal root and its link depth from that root, or nulls if it is unreachable."""
    pages = fetches.filter("http_status = 200").selectExpr("url AS node").distinct()
    links = explode_links(get_latest_pages(fetches)).select(
        F.col("page_url").alias("source"),
        F.col("target_url").alias("target"),
        is_portal_root("page_url").alias("from_root"),
    )
    non_root_pages = pages.filter(~is_portal_root("node")).toDF("target")
    reachable_pages = nearest_roots(
        lookup_join(links, non_root_pages, "target", "left_semi", spread_by="source")
    )
    is_root = is_portal_root("node")
    return pages.join(reachable_pages, "node", "left").select(
        F.col("node").alias("url"),
        F.when(is_root, 0).otherwise(F.col("depth")).alias("link_depth"),
        F.when(is_root, F.col("node")).otherwise(F.col("root")).alias("root_url"),
    )


def run_extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the HTML of every successful fetch into a table of links.

    All discovery jobs depend on these links, so check them first when a portal changes its pages. Returns one row
    per fetch and anchor, with the resolved target URL.
    """
    return extract_links(read_table(spark, data_dir, "listing_pages"))


def run_find_dataset_dir(
    spark: SparkSession, data_dir: str, start_path: str = "/"
) -> DataFrame:
    """Find each portal's accounting statements folder.

    A portal missing from the result has moved or renamed that folder and will contribute no archives.
    """
    return find_dataset_dirs(
        get_latest_pages(read_table(spark, data_dir, "listing_pages")), start_path
    )


def run_build_period_manifest(
    spark: SparkSession, data_dir: str, start_path: str = "/"
) -> DataFrame:
    """List the links for all quarters that each portal publishes.

    This is the download manifest for a backfill. Returns one row per portal and quarter link.
    """
    return build_period_manifest(
        read_table(spark, data_dir, "listing_pages"), start_path=start_path
    )


def run_discover_latest_archives(
    spark: SparkSession, data_dir: str, quarters: int = 3, start_path: str = "/"
) -> DataFrame:
    """List the links for each portal's latest quarters.

    This is the download manifest for the regular extract. Quarters are ranked across year folders, and all links
    for a selected quarter are kept.
    """
    return build_period_manifest(
        read_table(spark, data_dir, "listing_pages"), quarters, start_path
    )


def run_pick_registry_file(
    spark: SparkSession, data_dir: str, registry_folder: str = REGISTRY_FOLDER
) -> DataFrame:
    """Select the file to download from each portal's registry folder.

    File names include the release date, so the CSV that sorts last is the latest. A ZIP file is selected only if no
    CSV is available.
    """
    return pick_registry_files(
        read_table(spark, data_dir, "listing_pages"), registry_folder
    )


def run_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published archives still need to be downloaded.

    The extract silently skips missing archives, so run this first. Returns one row per archive URL that is linked
    from a year page or has been downloaded.
    """
    return archive_coverage(
        *read_tables(spark, data_dir, "listing_pages", "ledger_archives")
    )


def run_crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link depth of each fetched page from the nearest portal root.

    This shows the required crawl depth. Pages with a null depth are no longer reachable and need not be fetched
    again.
    """
    return crawl_depths(read_table(spark, data_dir, "listing_pages"))


def _contains_all(text: Column, keywords: Sequence[str]) -> Column:
    return text.rlike(
        r"(?is)\A" + "".join(rf"(?=.*\Q{keyword}\E)" for keyword in keywords)
    )
