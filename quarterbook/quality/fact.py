"""Fact table audits: duplicate load detection, Benford's law testing and monetary-unit sampling."""

from math import log10

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarterbook.functions.money import TOTAL_TYPE, total
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows, running_totals
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_table

# Expected proportion of each leading digit under Benford's law.
FIRST_DIGIT_SHARES = {digit: log10(1 + 1 / digit) for digit in range(1, 10)}
# Chi-square critical value for 8 degrees of freedom at a significance level of 0.001.
SUSPECT_CHI_SQUARE = 26.124


def find_double_loads(expenses: DataFrame) -> DataFrame:
    """Return each reload of an insurer's quarter, flagging exact duplicates of an earlier load.

    Each load's amounts are reduced to an order-independent fingerprint: the row count, the total and the sums of
    two independent 64-bit hashes. Grouping by this fingerprint avoids comparing loads row by row.
    """
    filing_key = ["registry_id", *QUARTER]
    fingerprint_key = [*filing_key, "line_count", "total_amount", "hash_1", "hash_2"]
    loads = checkpoint(
        expenses.filter("registry_id IS NOT NULL")
        .groupBy(*filing_key, "loaded_at")
        .agg(
            F.expr("min(expense_id) AS first_expense_id"),
            F.expr("count(*) AS line_count"),
            total().alias("total_amount"),
            *(
                F.expr(
                    f"sum(CAST(xxhash64({seed}, amount) AS DECIMAL(28,0))) AS hash_{seed}"
                )
                for seed in (1, 2)
            ),
        )
    )
    # Nearly all quarters are loaded once, so only sort and compare those with multiple loads.
    reloaded_keys = loads.groupBy(*filing_key).count().filter("count > 1")
    candidate_loads = checkpoint(
        lookup_join(
            loads, reloaded_keys, filing_key, "left_semi", spread_by="loaded_at"
        )
    )
    original_loads = candidate_loads.groupBy(*fingerprint_key).agg(
        F.expr("min(loaded_at) AS original_at")
    )
    reloads = number_rows(candidate_loads, filing_key, ["loaded_at"], "load_no").filter(
        "load_no > 1"
    )
    return lookup_join(
        reloads, original_loads, fingerprint_key, "inner", spread_by="loaded_at"
    ).selectExpr(
        *filing_key,
        "int(load_no) AS load_no",
        "first_expense_id",
        "line_count",
        "total_amount",
        "loaded_at > original_at AS is_copy",
    )


def audit_sample(expenses: DataFrame, num_points: int = 100) -> DataFrame:
    """Draw a systematic monetary-unit sample at evenly spaced points along each quarter's running total.

    To avoid a full sort, rows are aggregated into blocks of adjacent IDs and the running total is computed over the
    blocks. Only blocks containing a sampling point are expanded to rows. IDs are unique, which bounds the block size.
    """
    has_string_ids = isinstance(expenses.schema["expense_id"].dataType, StringType)
    block_expr = (
        "left(expense_id, length(expense_id) - 2)"
        if has_string_ids
        else "shiftright(expense_id, 7)"
    )
    output_cols = ["expense_id", "registry_id", *QUARTER, "amount"]
    lines = expenses.filter("amount > 0").selectExpr(
        *output_cols, f"{block_expr} AS block"
    )

    def count_points_up_to(bound_expr: str) -> Column:
        return F.expr(f"({2 * num_points} * ({bound_expr}) + whole) DIV (2 * whole)")

    block_key = [*QUARTER, "block"]
    block_totals = lines.groupBy(*block_key).agg(total().alias("block_total"))
    # At most num_points blocks are sampled per quarter, so the result is small enough to broadcast.
    sampled_blocks = (
        running_totals(block_totals, QUARTER, ["block"], spent=F.col("block_total"))
        .withColumn("before", F.expr("spent_so_far - block_total").cast(TOTAL_TYPE))
        .withColumn("whole", F.col("spent_in_group").cast(TOTAL_TYPE))
        .filter(
            count_points_up_to("before + block_total") > count_points_up_to("before")
        )
        .select(*block_key, "before", "whole")
    )
    block_window = Window.partitionBy(*block_key).orderBy("expense_id")
    return (
        lines.join(F.broadcast(sampled_blocks), block_key)
        .withColumn("reached", F.col("before") + F.sum("amount").over(block_window))
        .withColumn(
            "hit_count",
            (
                count_points_up_to("reached") - count_points_up_to("reached - amount")
            ).cast("int"),
        )
        .filter("hit_count > 0")
        .selectExpr(
            *output_cols,
            "hit_count",
            f"double(hit_count * whole) / {num_points} AS represented_amount",
        )
    )


def first_digit_audit(expenses: DataFrame, min_sample_size: int = 110) -> DataFrame:
    """Test the leading digits of each insurer's non-zero amounts against Benford's law.

    Fabricated, capped or repeated amounts deviate from it. ``excess_digit`` is the most over-represented digit.
    Every insurer in the fact table gets a row, but below ``min_sample_size`` it is not testable and ``is_suspect``
    is null. The default gives the rarest digit, 9, an expected count of five, as the chi-square test requires.
    """
    digit_counts = (
        expenses.filter("registry_id IS NOT NULL")
        .withColumn("digit", F.expr("int(left(string(bigint(abs(amount) * 100)), 1))"))
        .groupBy("registry_id")
        .agg(
            F.expr("count_if(amount <> 0) AS amount_count"),
            *(
                F.count_if(F.col("digit") == digit).alias(f"seen_{digit}")
                for digit in FIRST_DIGIT_SHARES
            ),
        )
    )
    is_testable = F.col("amount_count") >= min_sample_size
    expected_counts = {
        digit: F.nullifzero("amount_count") * share
        for digit, share in FIRST_DIGIT_SHARES.items()
    }
    residuals = {
        digit: (F.col(f"seen_{digit}") - count) / F.sqrt(count)
        for digit, count in expected_counts.items()
    }
    max_residual = F.greatest(
        *(
            F.struct(value, F.lit(digit).alias("digit"))
            for digit, value in residuals.items()
        )
    )
    return digit_counts.select(
        "registry_id",
        "amount_count",
        sum(residual**2 for residual in residuals.values()).alias("chi_square"),
        max_residual["digit"].alias("excess_digit"),
        is_testable.alias("is_testable"),
    ).withColumn(
        "is_suspect", F.when(is_testable, F.col("chi_square") > SUSPECT_CHI_SQUARE)
    )


def run_find_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters that were loaded more than once for an insurer.

    Reloads inflate every total. An exact duplicate can be deleted, while a reload with different amounts is a
    correction.
    """
    return find_double_loads(read_table(spark, data_dir, "expenses"))


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows from each quarter for auditors to verify against source documents.

    Selection probability is proportional to amount, which favours large expenses. The sample is deterministic for a
    given fact table.
    """
    return audit_sample(read_table(spark, data_dir, "expenses"))


def run_first_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag insurers whose leading-digit distribution deviates from Benford's law.

    A flag is a lead for auditors, not proof. ``is_suspect`` is null for insurers with too few amounts to test.
    """
    return first_digit_audit(read_table(spark, data_dir, "expenses"))
