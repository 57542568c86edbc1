"""Robust statistics for line amounts per quarter. Amounts are heavy-tailed, so the plain mean is unrepresentative."""

import json
from collections.abc import Mapping
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import AMOUNT_TYPE, safe_mean
from quarterbook.functions.periods import is_in_periods, quarter_index
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table

PERCENTILES = (1, 25, 50, 75, 90, 99)

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
_SKETCH_SIZE = 8192
# Cents are split into two limbs at this base so the sum of squares can be rebuilt exactly from three decimal sums.
_LIMB_BASE = 10**9


class _ClipRange(NamedTuple):
    """A quarter's inclusive clipping bounds in cents, and the number of passes that have narrowed them."""

    low: int = -(10**18)
    high: int = 10**18
    passes: int = 0


class _Moments(NamedTuple):
    """The exact count, sum and sum of squares of a set of amounts, in cents."""

    n: int
    total: int
    squares: int

    def without(self, other: "_Moments") -> "_Moments":
        """Return the moments after subtracting the subset described by ``other``."""
        return _Moments(
            self.n - other.n, self.total - other.total, self.squares - other.squares
        )

    def narrow(self, bounds: _ClipRange, n_sigma: int) -> _ClipRange:
        """Narrow ``bounds`` to |x - mean| <= n_sigma * stddev. Integer arithmetic avoids boundary rounding errors."""
        n, total, squares = self
        margin = isqrt(n_sigma**2 * n * (n * squares - total**2) // max(n - 1, 1))
        return _ClipRange(
            max(bounds.low, -((margin - total) // n)),
            min(bounds.high, (total + margin) // n),
            bounds.passes + 1,
        )


def compute_clipped_line_mean(
    expenses: DataFrame, n_sigma: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each quarter's sigma-clipped mean, iteratively dropping amounts beyond ``n_sigma`` standard deviations.

    A quarter's retained amounts always form a single range, so no lines are shuffled or persisted between passes.
    Each pass scans only the quarters that have not converged and subtracts the moments of the outliers it removes.
    """
    amounts = _with_cents(expenses)
    active_moments = _compute_moments(amounts)
    bounds = dict.fromkeys(active_moments, _ClipRange())
    for _ in range(max_passes):
        if not active_moments:
            break
        new_bounds = {
            quarter: moments.narrow(bounds[quarter], n_sigma)
            for quarter, moments in active_moments.items()
        }
        active_lines = amounts.filter(
            is_in_periods(index // 4 * 10 + index % 4 + 1 for index in active_moments)
        )
        outliers = _compute_moments(
            active_lines.filter(
                _is_within_range(bounds) & ~_is_within_range(bounds | new_bounds)
            )
        )
        bounds |= {quarter: new_bounds[quarter] for quarter in outliers}
        active_moments = {
            quarter: active_moments[quarter].without(moments)
            for quarter, moments in outliers.items()
        }

    return (
        amounts.withColumn(
            "kept_amount", F.when(_is_within_range(bounds), F.col("amount"))
        )
        .groupBy(*QUARTER)
        .agg(
            F.count("amount").alias("amount_count"),
            safe_mean(F.sum("amount"), F.count("amount")).alias("plain_mean"),
            F.count("kept_amount").alias("kept_count"),
            safe_mean(F.sum("kept_amount"), F.count("kept_amount")).alias(
                "clipped_mean"
            ),
            F.max("kept_amount").alias("max_kept"),
        )
        .withColumn("round_count", _lookup_quarter_range(bounds)["passes"])
    )


def compute_approx_amount_quantiles(
    expenses: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each quarter's amounts in one pass. Each result is an observed amount."""
    cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        _with_cents(expenses)
        .groupBy(*QUARTER)
        .agg(
            F.expr("count(*) AS amount_count"),
            F.kll_sketch_agg_bigint("cents", _SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), cents)).alias(
                "percentile_no", "cents"
            ),
        )
        .selectExpr(
            *QUARTER,
            "percentile_no",
            "amount_count",
            f"CAST(cents * 0.01 AS {AMOUNT_TYPE}) AS approx_amount",
        )
    )


def run_clipped_line_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's mean line amount, excluding outliers.

    A few very large lines can inflate the plain mean severalfold. Returns both the plain and clipped means, with the
    line count for each.
    """
    return compute_clipped_line_mean(read_table(spark, data_dir, "expenses"))


def run_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each quarter's line amounts with six percentiles.

    Uses a KLL sketch to avoid sorting the fact table. Results are within 0.1% of the exact rank.
    """
    return compute_approx_amount_quantiles(read_table(spark, data_dir, "expenses"))


def _with_cents(expenses: DataFrame) -> DataFrame:
    return expenses.filter("amount IS NOT NULL").selectExpr(
        *QUARTER, "amount", "bigint(amount * 100) AS cents"
    )


def _compute_moments(amounts: DataFrame) -> dict[int, _Moments]:
    """Compute the moments of the amounts, keyed by quarter index."""
    high = F.expr(f"cents DIV {_LIMB_BASE}")
    low = F.expr(f"cents % {_LIMB_BASE}")
    terms = (F.col("cents"), high * high, high * low, low * low)
    sums = amounts.groupBy(quarter_index()).agg(
        F.count("*"), *(F.sum(term.cast("decimal(28,0)")) for term in terms)
    )
    return {
        quarter: _Moments(
            n,
            int(total),
            int(high_sq) * _LIMB_BASE**2
            + 2 * int(cross_term) * _LIMB_BASE
            + int(low_sq),
        )
        for quarter, n, total, high_sq, cross_term, low_sq in sums.collect()
    }


def _lookup_quarter_range(ranges: Mapping[int, _ClipRange]) -> Column:
    """Look up the clip range for the row's quarter in a literal array, avoiding a join on each pass."""
    indexes = range(min(ranges, default=0), max(ranges, default=0) + 1)
    ranges_json = json.dumps(
        [ranges.get(index, _ClipRange())._asdict() for index in indexes]
    )
    ranges_array = F.from_json(
        F.lit(ranges_json), "array<struct<low: bigint, high: bigint, passes: int>>"
    )
    return F.get(ranges_array, quarter_index() - indexes.start)


def _is_within_range(ranges: Mapping[int, _ClipRange]) -> Column:
    bounds = _lookup_quarter_range(ranges)
    return F.col("cents").between(bounds["low"], bounds["high"])
