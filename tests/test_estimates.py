"""Tests for the error bounds of approximate aggregates and for model quality on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.analytics.line_amounts import (
    compute_approx_amount_quantiles,
    compute_clipped_line_mean,
)
from quarterbook.catalog import jobs
from quarterbook.learning.claim_lines import (
    classify_claim_lines,
    run_classify_claim_lines,
)
from quarterbook.learning.filing_stop import (
    predict_filing_stop,
    run_predict_filing_stop,
)
from quarterbook.learning.forecast import (
    forecast_quarter_totals,
    run_forecast_quarter_totals,
)
from quarterbook.learning.segments import (
    FEATURE_COLUMNS,
    run_segment_insurers,
    segment_insurers,
)
from quarterbook.learning.unusual_filings import score_unusual_filings
from quarterbook.plain_sql import plain_sql
from quarterbook.quality.ledgers import run_approx_distinct_filers
from quarterbook.sources.files import read_metrics
from quarterbook.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    table,
)

NOW = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark):
    amount_expr = "CAST(IF(id % 3 = 0, 0, xxhash64(id) % 999999999999999999) * 0.01 AS DECIMAL(18,2)) AS amount"
    expenses = spark.range(200_000).selectExpr(
        "2025 AS fiscal_year", "1 + int(id = 7) AS fiscal_quarter", amount_expr
    )
    amounts = defaultdict(list)
    for line in expenses.orderBy("amount").toArrow().to_pylist():
        amounts[line["fiscal_quarter"]].append(line["amount"])
    quantiles = collect_sorted_rows(compute_approx_amount_quantiles(expenses))
    assert len(quantiles) == 12
    for _, quarter, percentile, count, value in quantiles:
        low_rank = bisect_left(amounts[quarter], value)
        high_rank = bisect_right(amounts[quarter], value)
        assert count == len(amounts[quarter]) and low_rank < high_rank
        assert (
            low_rank <= (percentile / 100 + 0.001) * count + 1
            and high_rank >= (percentile / 100 - 0.001) * count - 1
        )


def test_clipped_mean_keeps_amounts_at_exactly_three_stddevs(spark):
    # These 19 amounts have a standard deviation of exactly one cent, far below double precision at this magnitude.
    cents = [-3, 3, *[0] * 17]
    lines = [
        (key, 1, "1T", 2025, 1, 10**15 + Decimal(cent) / 100)
        for key, cent in enumerate(cents)
    ]
    at_limit = compute_clipped_line_mean(table(spark, "expenses", lines)).first()
    over_limit = compute_clipped_line_mean(
        table(spark, "expenses", [*lines, lines[-1]])
    ).first()
    assert (
        at_limit.kept_count,
        at_limit.round_count,
        over_limit.kept_count,
        over_limit.round_count,
    ) == (19, 0, 18, 1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact = query_duckdb(data_dir, plain_sql("exact_distinct_filers"))
    for estimate, expected in zip(
        collect_sorted_rows(run_approx_distinct_filers(spark, data_dir)),
        sorted(exact),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_forecast_beats_naive_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    forecasts = run_forecast_quarter_totals(spark, sample_dir, str(tmp_path))
    holdout = forecasts.filter("actual_amount > 0").toPandas().astype(float)
    errors = {
        f"median_{method}_error": median(
            abs(holdout[f"{method}_amount"] / holdout.actual_amount - 1)
        )
        for method in ("forecast", "naive")
    }
    assert errors["median_forecast_error"] < 0.6 * errors["median_naive_error"]
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(errors, abs=1e-4)

    perturbed_amount = F.expr(
        "IF(fiscal_year = 2024 AND fiscal_quarter = 4, -amount, amount)"
    )
    rerun = forecast_quarter_totals(
        read_table(spark, sample_dir, "expenses").withColumn("amount", perturbed_amount)
    )
    assert_same_rows(rerun.drop("actual_amount"), forecasts.drop("actual_amount"))


def test_predicts_filing_stops_without_target_leakage(spark, sample_dir, tmp_path):
    predictions = run_predict_filing_stop(spark, sample_dir, str(tmp_path))
    rows = predictions.collect()
    stopped, continuing = (
        [row.stop_probability for row in rows if row.has_stopped is flag]
        for flag in (True, False)
    )
    auc = (np.sign(np.subtract.outer(stopped, continuing)).mean() + 1) / 2
    assert auc > 0.8
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(
        {"correctly_ordered_pairs": auc}
    )

    subset = read_table(spark, sample_dir, "expenses").filter(
        "fiscal_year < 2024 OR fiscal_quarter < 3 OR amount > 1e6"
    )
    assert_same_rows(
        predict_filing_stop(subset).drop("has_stopped"), predictions.drop("has_stopped")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    data_dir = str(data_root / scale)
    segments = run_segment_insurers(spark, data_dir)
    assert_same_rows(
        segments.drop("segment_no"),
        query_duckdb(data_dir, plain_sql("expense_traits"))[1],
    )

    rows = segments.collect()
    points = np.array([[row[feature] for feature in FEATURE_COLUMNS] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment_no - 1 for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert ((points - centroids[labels]) ** 2).sum() < 0.6 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.95


def test_insurers_with_identical_features_share_a_segment(spark):
    lines = [
        (0, insurer, "", 2024, quarter, Decimal(5))
        for insurer in range(5)
        for quarter in (1, 2, 3, 4)
    ]
    assert [
        row.segment_no
        for row in segment_insurers(table(spark, "expenses", lines)).collect()
    ] == [1] * 5


def test_claim_classifier_is_accurate_on_held_out_quarter(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    predictions = run_classify_claim_lines(spark, data_dir, str(tmp_path))
    assert_same_rows(
        predictions.select(predictions.columns[:3]),
        query_duckdb(data_dir, plain_sql("lines_to_classify"))[1],
    )
    is_correct = [
        row.predicted_claim == row.keyword_label
        for row in predictions.dropna().collect()
    ]
    assert np.mean(is_correct) > 0.97
    assert read_metrics(spark, str(tmp_path))["accuracy"] == pytest.approx(
        np.mean(is_correct)
    )


def ledger(spark, lines):
    """Build a ledger_lines DataFrame from (insurer, code, description, balance, quarter) tuples."""
    rows = [
        (line_id, *line[:4], True, 2025, line[4], "", "a.csv", NOW)
        for line_id, line in enumerate(lines)
    ]
    return table(spark, "ledger_lines", rows)


def test_unseen_account_is_classified_by_ancestor_accounts_not_description(spark):
    train = [
        ("1", "4111", "eventos", "1", 1),
        ("1", "41", "eventos", "1", 1),
        ("1", "4611", "aluguel", "1", 1),
    ] * 5
    holdout = [("1", "4199", "aluguel", "1", 2), ("1", "4699", "eventos", "1", 2)]
    predictions = classify_claim_lines(ledger(spark, train + holdout))
    assert collect_sorted_rows(
        predictions.select("account_code", "predicted_claim")
    ) == [("4199", True), ("4699", False)]
    assert collect_sorted_rows(
        classify_claim_lines(ledger(spark, holdout)).select("claim_probability")
    ) == [(0.5,), (0.5,)]


def test_anomalous_account_mix_ranks_first_regardless_of_filing_size(spark):
    def make_filing(insurer, size, account_shares):
        return [
            (str(insurer), code, None, str(size * share), 1)
            for code, share in account_shares.items()
        ]

    lines = [
        line
        for n in range(1, 30)
        for line in make_filing(n, n**3, {"311": 50, "411": 40 + n % 3, "461": 10})
    ]
    lines += make_filing(
        98,
        1,
        {"311101": 50, "411101": 30, "411102": 11, "461": 10, "461101": 10, "4": 51},
    )
    lines += make_filing(99, 1, {"311": 50, "411": 5, "461": 45})
    scores = {
        row.registry_id: row
        for row in score_unusual_filings(ledger(spark, lines)).collect()
    }
    assert (scores[99].unusual_rank, scores[99].lead_account) == (1, "461")
    assert (
        scores[98].unusual_score
        == scores[1].unusual_score
        < scores[99].unusual_score / 5
    )


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        ("forecast_quarter_totals", "forecast_amount BETWEEN 0 AND 1e30"),
        ("predict_filing_stop", "stop_probability BETWEEN 0 AND 1"),
        ("classify_claim_lines", "claim_probability BETWEEN 0 AND 1"),
        ("segment_insurers", "segment_no BETWEEN 1 AND 4"),
        (
            "score_unusual_filings",
            "coalesce(unusual_score BETWEEN 0 AND 1, unscored_reason IS NOT NULL)",
        ),
    ],
)
def test_models_return_valid_output_on_edge_case_data(
    spark, large_scale, awkward_dir, job, rule
):
    assert collect_sorted_rows(
        jobs()[job](spark, awkward_dir).selectExpr(rule).distinct()
    ) == [(True,)]
