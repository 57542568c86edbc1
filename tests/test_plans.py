"""Query plan performance tests: pruned scans, no unnecessary shuffles, and no Python UDFs except for unpacking."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from quarterbook.analytics.growth import top_growth
from quarterbook.catalog import jobs
from quarterbook.operators.joins import Lookup
from quarterbook.operators.quarters import latest_periods
from quarterbook.plans.consolidate import consolidate_expenses
from quarterbook.serving import search
from quarterbook.serving.questions import lookup_insurer
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_table, read_tables, seed_warehouse
from tests.support.plans import get_plan_lines, get_plan

JOBS = jobs()


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame the test checkpoints, collects or writes as Parquet."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(instance, *args, **kwargs):
            plans.append(get_plan(get_df(instance)))
            return original(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(type(spark.range(0)), "collect", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "consolidate_expenses",
        "extract_links",
        "format_expense_lines",
        "validate_tax_ids",
        "enrich_and_validate",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, awkward_dir, name):
    plan = get_plan(JOBS[name](spark, awkward_dir))
    assert (
        ") Exchange" not in plan
        and "EvalPython" not in plan
        and "MapInArrow" not in plan
    )


def test_consolidation_pushes_down_account_class_filter(spark, awkward_dir):
    lines_df = consolidate_expenses(
        read_table(spark, awkward_dir, "ledger_lines")
    ).select("registry_id", "amount")
    assert (
        "StringStartsWith(account_code,4)"
        in get_plan_lines(lines_df, "PushedFilters")[0]
    )
    assert "source_file" not in get_plan_lines(lines_df, "ReadSchema")[0]


def test_insurer_lookup_pushes_down_tax_id_filter(spark, awkward_dir):
    matches_df = lookup_insurer(read_table(spark, awkward_dir, "insurers"), "N/D")
    assert "EqualTo(cnpj,N/D)" in get_plan_lines(matches_df, "PushedFilters")[0]


def test_quarter_filters_prune_partitions(spark, awkward_dir, tmp_path):
    seed_warehouse(spark, awkward_dir, str(tmp_path))
    expenses_df, insurers_df = read_tables(spark, str(tmp_path), "expenses", "insurers")
    assert (
        "IN (20223,20244)"
        in get_plan_lines(top_growth(expenses_df, insurers_df), "PartitionFilters")[0]
    )
    assert (
        "IN (20243,20244)"
        in get_plan_lines(latest_periods(expenses_df, 2), "PartitionFilters")[0]
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_growth", "TakeOrderedAndProject"),
        ("top_states", "TakeOrderedAndProject"),
        ("top_insurers_per_state", "WindowGroupLimit"),
    ],
)
def test_top_n_jobs_apply_limit_before_shuffle(spark, awkward_dir, name, step):
    assert step in get_plan(JOBS[name](spark, awkward_dir))


def test_download_tables_are_repartitioned_only_to_increase_parallelism(
    spark, data_root, monkeypatch
):
    def is_shuffled(size_bytes):
        monkeypatch.setattr("quarterbook.sources.files.size", lambda *_: size_bytes)
        return "Exchange" in get_plan(
            read_table(spark, str(data_root / "sf0.001"), "ledger_archives")
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert [is_shuffled(size_bytes) for size_bytes in (10**5, 10**8, 10**12)] == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "name", ["all_stages", "backfill_archives", "ingest_new_periods"]
)
def test_downloads_are_filtered_at_scan_and_never_shuffled(
    spark, large_scale, awkward_dir, executed_plans, name
):
    JOBS[name](spark, awkward_dir)
    nodes = [
        node
        for plan in executed_plans
        for node in plan.split("\n\n")
        if "file_bytes#" in node
    ]
    assert any(") MapInArrow" in node for node in nodes) and not any(
        ") Exchange" in node for node in nodes
    )
    assert all(
        re.search(r"GreaterThanOrEqual\((archive|file)_id", node)
        for node in nodes
        if ") Scan parquet" in node
    )


def test_star_schema_load_scans_staged_expenses_once(
    spark, awkward_dir, executed_plans
):
    JOBS["load_star_schema"](spark, awkward_dir)
    assert sum(plan.count("staged_expenses.parquet") for plan in executed_plans) == 1


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, large_scale):
    filtered_df = Lookup(
        spark.range(0, 100_000, 50).selectExpr("int(id) AS id"), "id"
    ).sift(spark.range(100_000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 50 = 0)", "count_if(id % 50 <> 0)"
    ).first()
    assert true_positives == 2000 and false_positives < 1000


def test_list_insurers_does_not_checkpoint_individual_matches(
    spark, awkward_dir, monkeypatch
):
    checkpointed_columns = []
    monkeypatch.setattr(
        search,
        "checkpoint",
        lambda df: checkpointed_columns.append(set(df.columns)) or checkpoint(df),
    )
    search.run_list_insurers(spark, awkward_dir)
    assert checkpointed_columns and not any(
        {"search", "registry_id"} <= columns for columns in checkpointed_columns
    )
