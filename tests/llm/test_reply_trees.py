"""Test reply tree formatting against a recursive reference traversal. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.chat_template import ChatTemplate
from quarterbook.llm.reply_trees import (
    turns_to_reply_trees,
    format_reply_trees,
    run_format_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, uses_python_udf, with_colliding_columns
from tests.support.tables import read_rows, collect_sorted_rows, table

MESSAGES_SCHEMA = "tree_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def parse_formatted_conversations(formatted, template=ChatTemplate()):
    """Return the parsed turns and the text covered by the loss spans, keyed by (tree_id, branch_rank)."""
    turns = template.read_turns("formatted")
    loss_text = template.read_loss_text("formatted", "loss_spans")
    rows = formatted.select("tree_id", "branch_rank", turns, loss_text).collect()
    return {
        (tree_id, rank): ([tuple(turn) for turn in turns], loss_text)
        for tree_id, rank, turns, loss_text in rows
    }


def ranked_paths(messages):
    def extend_to_leaves(path):
        replies = [message for message in messages if message[2] == path[-1][1]]
        return (
            [
                full_path
                for reply in replies
                for full_path in extend_to_leaves([*path, reply])
            ]
            if replies
            else [path]
        )

    def sort_key(path):
        scores = [message[5] for message in path if message[5] is not None]
        return not scores, -sum(scores) / max(len(scores), 1), -len(path), path[-1][1]

    return sorted(
        (
            path
            for root in messages
            if root[2] is None
            for path in extend_to_leaves([root])
        ),
        key=sort_key,
    )


def test_formats_top_ranked_branch_with_loss_spans(spark, without_python):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "No", 1.0),
        (1, 3, 1, "assistant", "Olá🙂", 4.0),
    ]
    formatted = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows))
    (row,) = formatted.collect()
    assert (
        row.formatted
        == "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Olá🙂<|im_end|>"
    )
    assert (row.leaf_id, row.score, row.n_turns) == (3, 4.0, 2)
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Olá🙂"]
    assert not uses_python_udf(formatted)


@pytest.mark.parametrize("branches", [2, None])
def test_random_trees_match_recursive_traversal(spark, large_scale, branches):
    rng = random.Random(3)
    # The parent lookback yields a chain, a deep tree or a wide tree. The last tree is skewed: all replies go to the root.
    parent_fns = [
        lambda n, lookback=lookback: rng.randrange(max(n - lookback, 0), n)
        for lookback in (1, 2, 40)
    ] + [lambda n: 0]
    trees = [
        [
            (
                tree_id,
                n,
                parent_fn(n) if n else None,
                rng.choice(["user", "assistant"]),
                f"m{n}",
                rng.choice([None, 1, 2]),
            )
            for n in range(19)
        ]
        for tree_id, parent_fn in enumerate(parent_fns)
    ]
    expected = {
        (path[0][0], rank): (
            [m[3:5] for m in path],
            "".join(m[4] for m in path if m[3] == "assistant"),
        )
        for messages in trees
        for rank, path in enumerate(ranked_paths(messages)[:branches], start=1)
    }
    assert (
        parse_formatted_conversations(
            format_reply_trees(table(spark, MESSAGES_SCHEMA, sum(trees, [])), branches)
        )
        == expected
    )


def test_handles_null_ids_orphans_cycles_and_duplicates(spark):
    rows = [
        (None, 1, None, None, None),
        (None, None, 1, "assistant", "null id"),
        (1, 5, 99, "user", "orphan"),
        *[(1, 6, 5, "assistant", "a")] * 2,
        (1, 6, 5, "assistant", "b"),
        *(
            (2, child, parent, "user", "loop")
            for child, parent in [(1, 2), (2, 1), (3, 1), (4, 4)]
        ),
    ]
    messages = with_colliding_columns(
        table(spark, MESSAGES_SCHEMA, rows), "message", "branch", "formatted"
    )
    assert parse_formatted_conversations(
        format_reply_trees(messages, branches=None)
    ) == {
        (None, 1): ([("", ""), ("assistant", "null id")], "null id"),
        (1, 1): ([("user", "orphan"), ("assistant", "a")], "a"),
    }


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("<<SYS>>",))],
)
def test_role_and_text_cannot_inject_control_strings(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *(control[:-1] for control in template.control_strings),
        *"\\<[|>]$\n",
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = [rng.choice(["assistant", *texts[-20:]]) for _ in texts]
    rows = [
        (tree_id, 1, None, role, text)
        for tree_id, (role, text) in enumerate(zip(roles, texts))
    ]
    formatted = format_reply_trees(
        table(spark, MESSAGES_SCHEMA, rows), template=template
    )
    expected = {
        (tree_id, 1): ([(role, text)], text * (role == "assistant"))
        for tree_id, _, _, role, text in rows
    }
    assert parse_formatted_conversations(formatted, template) == expected
    for row in formatted.collect():
        assert sum(map(row.formatted.count, template.control_strings)) == 3


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("##", "<a>", "<b>"), ("<a>", "\n", "<b>")]
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_flat_log_preserves_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        *[(1, 7, "assistant", "a")] * 2,
        (None, 0, None, None),
    ]
    turns = with_colliding_columns(
        table(spark, TURNS_SCHEMA, rows), "message_id", "score"
    )
    assert parse_formatted_conversations(
        format_reply_trees(turns_to_reply_trees(turns))
    ) == {
        (1, 1): (
            [("assistant", "a"), ("assistant", "a"), ("user", "b"), ("user", "last")],
            "aa",
        ),
        (None, 1): ([("", "")], ""),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        format_reply_trees(
            turns_to_reply_trees(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_every_sample_turn_is_formatted_once(spark, sample_dir):
    turns = read_rows(sample_dir, "conversations")
    totals = run_format_conversations(spark, sample_dir).agg(
        F.sum("n_turns"), F.sum(F.size("loss_spans"))
    )
    assert collect_sorted_rows(totals) == [
        (len(turns), sum(turn["role"] == "assistant" for turn in turns))
    ]
