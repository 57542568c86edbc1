"""Quarter selection and gap filling. Quarters have low cardinality, so they are safe to collect or broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.periods import is_in_periods, period_key, quarter_index
from quarterbook.session import checkpoint


def last_quarter_index(df: DataFrame) -> int:
    """Return the index of the latest quarter in ``df``, or 0 if it is empty."""
    return df.agg(F.max(quarter_index())).first()[0] or 0


def period_keys(df: DataFrame) -> set[int]:
    """Return the distinct period keys in ``df``."""
    return {key for (key,) in df.select(period_key()).distinct().collect()}


def latest_periods(df: DataFrame, n: int = 3) -> DataFrame:
    """Filter to the latest ``n`` quarters present in ``df`` and add ``recency``, where 1 is the latest.

    The keys are collected first and used as literals, so that the scan prunes all other quarters.
    """
    latest_keys = sorted(period_keys(df), reverse=True)[:n]
    recency = F.array_position(
        F.lit(latest_keys).cast("array<int>"), period_key()
    ).cast("int")
    return df.filter(is_in_periods(latest_keys)).withColumn("recency", recency)


def fill_missing_quarters(quarterly_df: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing quarter to a DataFrame with one row per ``quarter_index``.

    Also adds ``is_first`` and ``is_last`` to flag the first and last quarters of the range.
    """
    quarterly_df = checkpoint(quarterly_df)
    bounds = quarterly_df.selectExpr(
        "min(quarter_index) AS first", "max(quarter_index) AS last"
    )
    calendar = bounds.selectExpr(
        "*", "explode(sequence(first, last)) AS quarter_index"
    ).selectExpr(
        "quarter_index",
        "quarter_index = first AS is_first",
        "quarter_index = last AS is_last",
    )
    zero_filled_cols = {name: F.zeroifnull(name) for name in quarterly_df.columns}
    return calendar.join(
        F.broadcast(quarterly_df), "quarter_index", "left"
    ).withColumns(zero_filled_cols)
