"""Tests for the generic operators: correctness against brute-force references, and skew handling."""

import random
import re
from functools import partial
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarterbook.errors import MissingInputError
from quarterbook.operators.columns import (
    conform_columns,
    normalize_headers,
    require_columns,
)
from quarterbook.operators.edit_distance import find_similar_pairs
from quarterbook.operators.graphs import connected_components, nearest_roots
from quarterbook.operators.joins import Lookup, lookup_join
from quarterbook.operators.ordering import (
    number_rows,
    paginate,
    rank_rows,
    running_totals,
)
from quarterbook.operators.skew import apply_in_bounded_tasks, apply_by_key
from quarterbook.operators.substring_search import substring_join
from tests.support.plans import get_plan
from tests.support.tables import assert_same_rows, table


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_scale, how):
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 50 END AS key", "id"
    )
    lookup = table(
        spark,
        "key INT, name STRING",
        [(1, "hot"), (1, "again"), (2, "b"), (None, "null"), (99, "unused")],
    )
    assert_same_rows(
        lookup_join(df, lookup, "key", how, spread_by="id"), df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, large_scale, hot_key):
    df = spark.range(100_000).selectExpr("id", f"IF(id % 10 < 9, {hot_key}, id) AS key")
    joined = lookup_join(
        df,
        spark.range(1000).selectExpr("id AS key", "1 AS found"),
        "key",
        "left",
        spread_by="id",
    )
    assert max_partition_fraction(joined) < 0.55


def test_join_without_hot_keys_is_not_salted(spark, large_scale):
    joined = lookup_join(
        spark.range(50_000), spark.range(0, 50_000, 2), "id", "inner", spread_by="id"
    )
    assert "_salt" not in get_plan(joined) and joined.count() == 25_000


@pytest.mark.parametrize(
    ("row_id", "shuffles"), [("id DIV 2", 2), ("IF(id % 3 = 0, 0, id)", 3)]
)
def test_join_distinct_adds_shuffle_only_for_heavily_duplicated_rows(
    spark, large_scale, row_id, shuffles
):
    df = (
        spark.range(60_000)
        .selectExpr(f"{row_id} AS id")
        .withColumn("key", F.expr("IF(id % 2 = 0, 1, id % 500)"))
    )
    joined = Lookup(spark.range(400).toDF("key"), "key").join_distinct(
        df, "inner", spread_by="id"
    )
    assert get_plan(joined).count(") Exchange") == shuffles
    assert_same_rows(joined, df.filter("key < 400").distinct())
    assert max_partition_fraction(joined) < 0.55


@pytest.mark.parametrize(
    ("key", "hot_rows"), [("id % 1000", 0), ("IF(id % 3 = 0, NULL, id % 1000)", 20_000)]
)
def test_only_hot_keys_bypass_single_shuffle_path(spark, large_scale, key, hot_rows):
    def count_rows(df, path):
        return df.distinct().groupBy("key").count().withColumn("path", F.lit(path))

    df = spark.range(60_000).selectExpr("-id AS line_id", f"{key} AS key")
    counts = apply_by_key(
        df,
        ["key"],
        partial(count_rows, path="ordinary"),
        partial(count_rows, path="hot"),
    )
    assert get_plan(counts).count(") Exchange") == (3 if hot_rows else 1)
    assert counts.selectExpr(
        "sum(count)", "sum(IF(path = 'hot', count, 0))"
    ).first() == (60_000, hot_rows)


@pytest.mark.parametrize("size", [1_500_000, 3_000_000])
def test_partition_size_stays_bounded_as_input_grows(spark, large_scale, size):
    result = apply_by_key(
        spark.range(size).selectExpr("id DIV 30 AS key"), ["key"], lambda df: df
    )
    partition_sizes = [
        count for _, count in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 250_000


def test_hot_key_is_detected_by_row_count_despite_small_fraction(spark, large_scale):
    def make_flag_transform(is_hot):
        return lambda df: df.withColumn("is_hot", F.lit(is_hot))

    input_df = spark.range(2_500_000).selectExpr(
        "IF(id % 25 = 0, -1, id DIV 30) AS key"
    )
    flagged = apply_by_key(
        input_df, ["key"], make_flag_transform(False), make_flag_transform(True)
    )
    assert_same_rows(flagged.filter("is_hot").groupBy("key").count(), [(-1, 100_000)])


@pytest.mark.parametrize(("key", "groups"), [("id", 1_000_000), ("7", 1)])
def test_task_size_is_bounded_before_and_after_shuffle_even_with_duplicates(
    spark, key, groups
):
    def count_rows(df):
        return df.groupBy("key", F.spark_partition_id().alias("before")).count()

    input_df = spark.range(0, 1_000_000, numPartitions=1).selectExpr(f"{key} AS key")
    counts = apply_in_bounded_tasks(
        input_df, lambda df: count_rows(df).withColumn("after", F.spark_partition_id())
    )
    assert counts.selectExpr("sum(count)", "count(DISTINCT key)").first() == (
        1_000_000,
        groups,
    )
    assert (
        max(size for _, size in counts.groupBy("before").sum("count").collect())
        < 60_000
    )
    assert max(size for _, size in counts.groupBy("after").count().collect()) < 60_000


def test_apply_in_bounded_tasks_restores_spark_conf_after_error(spark):
    conf_keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ]
    original_values = [spark.conf.get(key) for key in conf_keys]
    with pytest.raises(MissingInputError):
        apply_in_bounded_tasks(
            spark.range(1_000_000), lambda df: require_columns(df, ["absent"], "table")
        )
    assert [spark.conf.get(key) for key in conf_keys] == original_values


def test_lookup_broadcast_depends_on_measured_size(spark):
    assert Lookup(
        spark.range(10**6).groupBy(F.expr("id % 5 AS key")).count(), "key"
    ).fits_broadcast
    wide_df = spark.range(20).selectExpr(
        "id AS key", "repeat(string(id), 1000000) AS text"
    )
    assert not Lookup(wide_df, "key").fits_broadcast


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full", spread_by="id")


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_match_window_function(spark, large_scale, group):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 7) AS key", "hash(id) % 5 AS value"
    )
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*group)
    expected = df.select(
        "*", F.sum("value").over(window.orderBy(*order_by)), F.sum("value").over(window)
    )
    assert_same_rows(
        running_totals(df, group, order_by, value=F.col("value")), expected
    )


def test_number_rows_distributes_single_group_across_partitions(spark, large_scale):
    numbered = number_rows(
        spark.range(20_000).withColumn("key", F.expr("id DIV 20000")),
        ["key"],
        ["id"],
        "number",
    )
    assert max_partition_fraction(numbered.filter("number = id + 1")) < 0.4


def test_rank_rows_output_is_sorted_and_distributed_across_partitions(
    spark, large_scale
):
    ranked = rank_rows(spark.range(20_000), [F.desc("id")], "rank", count="total")
    assert [tuple(row) for row in ranked.collect()] == [
        (20_000 - rank, rank, 20_000) for rank in range(1, 20_001)
    ]
    assert max_partition_fraction(ranked) < 0.4


def test_pagination(spark):
    assert [
        row.id for row in paginate(spark.range(25), [F.desc("id")], page=3).collect()
    ] == [4, 3, 2, 1, 0]
    assert paginate(spark.range(25), ["id"], page=2**31).isEmpty()
    with pytest.raises(ValueError):
        paginate(spark.range(25), ["id"], page=0)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(1000, 3000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 400)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        *((node, 1000) for node in chain),
        *((node, 10) for node in range(10, 400)),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert_same_rows(
        connected_components(table(spark, "a BIGINT, b BIGINT", edges)), expected
    )


def test_iterative_graph_algorithms_converge_on_long_chain(spark):
    chain = spark.range(100_000).selectExpr(
        "id AS source", "id + 1 AS target", "id = 0 AS from_root"
    )
    components = connected_components(chain.selectExpr("source AS a", "target AS b"))
    assert components.selectExpr("count(*)", "max(component)").first() == (100_001, 0)
    assert nearest_roots(chain).filter("depth = node AND root = 0").count() == 100_000


@pytest.mark.parametrize("shape", ["chain", "tangle"])
def test_nearest_roots_match_breadth_first_search(spark, shape):
    rng = random.Random(3)
    roots = range(4)
    edges = {
        "chain": [(node, node + 1) for node in range(3, 600)]
        + [(700, 701), (701, 702), (702, 700)],
        "tangle": [(rng.randrange(150), rng.randrange(4, 150)) for _ in range(260)],
    }[shape]
    queue = [(root, 0, root) for root in roots]
    expected = {}
    for node, depth, root in queue:
        if node not in expected:
            expected[node] = (node, depth, root)
            queue.extend(
                (target, depth + 1, root) for source, target in edges if source == node
            )
    edge_rows = [(source, target, source in roots) for source, target in edges]
    actual = nearest_roots(
        table(spark, "source INT, target INT, from_root BOOLEAN", edge_rows)
    )
    assert_same_rows(actual, [row for row in expected.values() if row[1] > 0])


@pytest.mark.parametrize("wildcards", [False, True])
def test_substring_join_matches_brute_force(spark, wildcards):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aaab%_\\.(\n\N{HOSPITAL}", k=rng.randrange(30)))
        for _ in range(150)
    ]
    patterns = {text[rng.randrange(5) :][: rng.randrange(25)] for text in texts} | {
        "%",
        "__",
        "%a%a%b",
        "\\Q",
        "\\E",
    }

    def matches(pattern, text):
        wildcard_to_regex = {"%": ".*", "_": "."} if wildcards else {}
        return re.search(
            "".join(wildcard_to_regex.get(c, re.escape(c)) for c in pattern),
            text,
            re.DOTALL,
        )

    actual = substring_join(
        table(spark, "id INT, text STRING", [*enumerate(texts), (-1, None)]),
        table(spark, "search STRING", [(pattern,) for pattern in [*patterns, None]]),
        wildcards,
    )
    pairs = product(patterns, enumerate(texts))
    assert_same_rows(
        actual,
        [
            (pattern, text_id)
            for pattern, (text_id, text) in pairs
            if matches(pattern, text)
        ],
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    texts = table(spark, "id INT, text STRING", [(1, "b" + "a" * 300)])
    assert substring_join(
        texts, table(spark, "search STRING", [("a%" * 40 + "b",)]), wildcards=True
    ).isEmpty()


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_find_similar_pairs_matches_brute_force(spark):
    rng = random.Random(7)

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", "a", "ç", "\N{HOSPITAL}"])
            + text[pos + rng.randrange(2) :]
        )

    originals = [
        "".join(rng.choices("abcd", k=length))
        for length in (0, 1, 2, 3, 5, 7, 8, 9, 10, 15, 16, 17, 30)
    ]
    shared_prefix_texts = [f"operadora n {number:03}" for number in range(100)]
    texts = sorted(
        {
            *originals,
            *shared_prefix_texts,
            *(mutate(mutate(text)) for text in originals for _ in range(25)),
        }
    )
    expected = [
        (id_a, a, id_b, b, distance)
        for (id_a, a), (id_b, b) in combinations(enumerate(texts), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        find_similar_pairs(
            table(spark, "id BIGINT, text STRING", list(enumerate(texts)))
        ),
        expected,
    )


def test_columns_resolve_to_first_matching_alias(spark):
    raw_df = normalize_headers(
        spark.range(1).selectExpr("1 AS ` registro `", "2 AS reg_ans")
    )
    aliases = {"id": ("CD_OPERADORA", "REG_ANS", "REGISTRO"), "state": ("UF",)}
    assert conform_columns(raw_df, aliases).first().asDict() == {
        "id": "2",
        "state": None,
    }
    with pytest.raises(MissingInputError, match="REGISTRO"):
        conform_columns(raw_df, aliases, required=["state"])
    with pytest.raises(MissingInputError, match="UF"):
        require_columns(raw_df, ["UF"], "registry")
