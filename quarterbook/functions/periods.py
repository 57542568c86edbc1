"""Calendar arithmetic on the columns ``fiscal_year`` and ``fiscal_quarter``.

Years have four digits, so a table with one row per quarter never exceeds 40,000 rows. Jobs rely on that
bound when they broadcast such a table or hold one insurer's quarters in a window partition.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_index() -> Column:
    """Return a sequential index in which consecutive quarters differ by 1, including across year boundaries."""
    return F.expr("fiscal_year * 4 + fiscal_quarter - 1")


def quarter_columns(index: str) -> dict[str, Column]:
    """Convert a quarter index back to ``fiscal_year`` and ``fiscal_quarter``."""
    return {
        "fiscal_year": F.expr(f"int(({index}) DIV 4)"),
        "fiscal_quarter": F.expr(f"({index}) % 4 + 1"),
    }


def period_key() -> Column:
    """Return a readable, sortable period key, e.g. 20251 for the first quarter of 2025."""
    return F.expr("fiscal_year * 10 + fiscal_quarter")


def period_key_from_index(index: str) -> Column:
    """Convert a quarter index to a period key."""
    return F.expr(f"int(({index}) DIV 4 * 10 + ({index}) % 4 + 1)")


def is_in_periods(keys: Iterable[int]) -> Column:
    """Build a predicate on the given period keys that allows partition pruning and row group skipping."""
    keys = sorted(keys)
    if not keys:
        return F.lit(False)
    years = sorted({key // 10 for key in keys})
    quarters = sorted({key % 10 for key in keys})
    return (
        F.col("fiscal_year").isin(years)
        & F.col("fiscal_quarter").isin(quarters)
        & period_key().isin(keys)
    )


def quarter_start() -> Column:
    """Return the first day of the quarter."""
    return F.expr("make_date(fiscal_year, fiscal_quarter * 3 - 2, 1)")


def quarter_end() -> Column:
    """Return the last day of the quarter."""
    return F.expr("last_day(make_date(fiscal_year, fiscal_quarter * 3, 1))")


def quarter_from_filename(filename: Column | str) -> Column:
    """Extract the quarter number from the first ``1T`` to ``4T`` in a filename (case-insensitive), or null if none."""
    return F.nullif(F.regexp_extract(filename, "([1-4])[Tt]", 1), F.lit("")).cast("int")
