"""Source mixing to target weights by pivotal dependent rounding, using only built-in Spark functions.

A sampling rate of 1.4 gives each document in a source one copy and a 40% chance of another. Independent sampling
would miss the target by about the square root of the source's size. The pivotal method (Deville and Tillé, 1998)
transfers expected word counts between two documents at a time until one is rounded up or down. This preserves both
the inclusion probabilities and the total, leaving only one document per source to round.
"""

import json
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.corpus import (
    document_key,
    join_document_attributes,
    read_corpus_table,
    word_count,
)
from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import rank_rows
from quarterbook.session import materialize, materialize_observed

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

STANDARD_WEIGHT_CYCLE = (5, 2, 1)


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name; unlisted sources get weight 0."""
    weight = F.lit(0.0)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(*cycle: float) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return lambda sources: rank_rows(
        sources, [F.asc_nulls_last("source")], "place"
    ).withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute the number of copies to sample of each document in ``docs(doc_id, text, source)``.

    A budget of ``share`` times the corpus word count is allocated to sources by weight. Each source is capped at
    ``max_repeats`` repeats, and the excess is redistributed. Returns ``key, doc_id, source, size`` (in words),
    ``source_size, target``, the document's number of input ``rows``, and the ``copies`` per row. Each source's
    sampled word count is within half a document of its target. The plan depends on ``seed`` but not on partitioning.

    Rows with the same id, source and text are sampled together as one document. Null ids and sources are treated
    like any other value. Documents with null text or no words are never sampled, and long ones are never truncated.
    Ties in size or probability are broken by the random draws. Other columns are ignored; empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError(f"A reduction tree needs a fan-in of 2 or more, got {fan_in}.")
    sizes = docs.select(
        _mix_key().alias("key"),
        F.struct("source").alias("origin"),
        word_count("text").alias("size"),
    )
    unique_docs = materialize(
        sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("rows"))
    )
    sources = unique_docs.groupBy("origin").agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("units")
    )
    sources, metrics = materialize_observed(
        weights(sources.withColumn("source", F.col("origin.source"))),
        words=F.sum("source_size"),
        most=F.max("units"),
    )
    targets = _with_targets(sources, share * (metrics["words"] or 0), max_repeats)
    doc_rates = lookup_join(
        unique_docs, targets, "origin", "inner", spread_by="key"
    ).withColumn("rate", F.expr("if(size > 0, target / source_size, 0)"))
    round_up_keys = _select_round_up_keys(
        doc_rates, metrics["most"] or 0, seed, fan_in
    ).withColumn("extra", F.lit(1))
    return doc_rates.join(round_up_keys, "key", "left").selectExpr(
        "key",
        "key.id AS doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rows",
        "int(floor(rate) + zeroifnull(extra)) AS copies",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by its number of copies from :func:`plan_mix`."""
    sampled, copies_col = join_document_attributes(
        docs, _mix_key(), plan.filter("copies > 0").select("key", "copies"), "inner"
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def run_mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: str = "",
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus.

    ``weights`` is a JSON object keyed by source. By default, sources get weights 5, 2, 1, 5, ... in name order.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    weight_fn = (
        named_weights(json.loads(weights))
        if weights
        else cycling_weights(*STANDARD_WEIGHT_CYCLE)
    )
    plan = plan_mix(docs, weight_fn, max_repeats=max_repeats, seed=seed)
    stats = plan.selectExpr(
        "key", "struct(size, source_size, target, size * copies AS taken)"
    )
    joined, stats_col = join_document_attributes(
        docs.select("doc_id", "source", "text"), _mix_key(), stats
    )
    return joined.select("doc_id", f"{stats_col}.*")


def _mix_key() -> Column:
    return document_key("doc_id", F.isnull("source"), "source", "text")


def _with_targets(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by water-filling, redistributing the excess of capped sources to the others."""
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(cap, F.col("weight") * level)
            return sources.select(
                "origin", "source_size", "units", target.alias("target")
            )
        level = next_level


def _select_round_up_keys(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the ``key`` of each document selected for an extra copy.

    Each source's documents are hashed into blocks of about ``fan_in``. Each block leaves one undecided document, and
    ``fan_in`` of those form a block at the next level. This tree reduction keeps group size independent of source size.
    """
    undecided = doc_rates.filter("rate > floor(rate)").selectExpr(
        "origin",
        f"pmod(xxhash64(key, {seed}), ceil(units / {fan_in})) AS block",
        "struct(key, double(size * rows) AS words, size * rows * (rate - floor(rate)) AS expected) AS holder",
    )
    selected = []
    for level in count(1):
        draw = (
            F.shiftrightunsigned(
                F.xxhash64("holder.key", F.lit(seed), F.lit(level)), 11
            )
            / 2.0**53
        )
        candidates = F.sort_array(
            F.collect_list(F.struct(draw.alias("draw"), "holder"))
        )
        blocks = undecided.groupBy("origin", "block").agg(candidates.alias("entrants"))
        sampled_blocks = blocks.select(
            "origin", "block", _pivotal_sample_block(F.col("entrants")).alias("outcome")
        )
        selected.append(sampled_blocks.selectExpr("explode(outcome.winners) AS key"))
        undecided = sampled_blocks.selectExpr(
            "origin", f"block DIV {fan_in} AS block", "outcome.holder"
        )
        if fan_in**level >= max_source_docs:
            return union_all(
                *selected,
                undecided.filter("2 * holder.expected >= holder.words").select(
                    "holder.key"
                ),
            )


def _pivotal_sample_block(candidates: Column) -> Column:
    """Run pivotal sampling on a block, returning the undecided document (``holder``) and selected keys (``winners``)."""
    first = candidates[0]["holder"]
    initial_state = F.struct(
        first.alias("holder"), F.array_repeat(first["key"], 0).alias("winners")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, entrant: Column) -> Column:
    """Transfer expected words between two documents until one has an inclusion probability of 0 or 1.

    The direction is randomised so that both probabilities are preserved in expectation.
    """
    current = state["holder"]
    incoming = entrant["holder"]
    gain = F.least(current["words"] - current["expected"], incoming["expected"])
    loss = F.least(incoming["words"] - incoming["expected"], current["expected"])
    total = current["expected"] + incoming["expected"]

    def build_state(undecided: Column, expected: Column, selected: Column) -> Column:
        return F.struct(
            undecided.withField("expected", expected).alias("holder"),
            selected.alias("winners"),
        )

    def transfer(receiver: Column, donor: Column) -> Column:
        rounded_up = build_state(
            donor,
            total - receiver["words"],
            F.concat(state["winners"], F.array(receiver["key"])),
        )
        return F.when(total >= receiver["words"], rounded_up).otherwise(
            build_state(receiver, total, state["winners"])
        )

    current_receives = entrant["draw"] * (gain + loss) < loss
    return F.when(current_receives, transfer(current, incoming)).otherwise(
        transfer(incoming, current)
    )
