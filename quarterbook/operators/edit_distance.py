"""An exact self-join on edit distance 1 or 2.

Each text is split into blocks. Two edits affect at most two blocks, so similar texts share a signature: the text
with those two blocks removed. Signatures serve as join keys, and their number per text does not grow with length.
Oversized signature buckets are subdivided by deletion variant: the two removed blocks with up to two characters
deleted. Similar texts also share such a variant, so there are no false negatives.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.joins import Lookup, lookup_join
from quarterbook.session import checkpoint, shuffle_partitions

_BLOCKS = 8
# Signature buckets larger than this are subdivided by deletion variant.
_MAX_BUCKET_SIZE = 32

# Pairs of (extra length of the other text, shift of the segment between the two blocks).
# For equal-length texts, a right shift is a left shift of the other text, so only one is needed.
_ALIGNMENTS = ((0, -1), (0, 0), (1, -1), (1, 0), (2, -1))

# Hashes of ``rest`` with characters i and j deleted. Positions past the end delete nothing.
_DELETION_VARIANTS_SQL = """
    array_distinct(flatten(transform(sequence(1, length(rest) + 1), i -> transform(
        sequence(i + 1, length(rest) + 2),
        j -> xxhash64(concat(left(rest, i - 1), substr(rest, i + 1, j - i - 1), substr(rest, j + 1)))))))"""


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Find all pairs among the distinct ``texts(id, text)`` with an edit distance of 1 or 2.

    Returns ``(id_a, text_a, id_b, text_b, edit_distance)`` with ``text_a < text_b``. Ids must be unique.
    """
    text_lookup = Lookup(texts.select("id", "text"), "id")
    candidates = _candidate_pairs(
        text_lookup.table.repartition(shuffle_partitions(texts.sparkSession), "id")
    )
    with_first_text = text_lookup.join_to(
        candidates, "inner", spread_by="other"
    ).selectExpr("other AS id", "struct(text, id) AS one")
    scored_pairs = text_lookup.join_to(
        with_first_text, "inner", spread_by="one"
    ).selectExpr(
        "least(one, struct(text, id)) AS a",
        "greatest(one, struct(text, id)) AS b",
        "levenshtein(one.text, text, 2) AS edit_distance",
    )
    # levenshtein returns -1 when the distance exceeds its threshold.
    return scored_pairs.filter("edit_distance > 0").selectExpr(
        "a.id AS id_a",
        "a.text AS text_a",
        "b.id AS id_b",
        "b.text AS text_b",
        "edit_distance",
    )


def _candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return distinct ``(id, other)`` pairs that share a signature and, in oversized buckets, a deletion variant."""
    signatures = _signatures(texts)
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(id) < max(id) AND bool_or(is_own) AS is_shared"),
        )
        .filter("is_shared")
    )
    buckets = checkpoint(
        lookup_join(signatures, shared_signatures, "signature", "inner", spread_by="id")
        .selectExpr(
            "*",
            f"explode(IF(size > {_MAX_BUCKET_SIZE}, {_DELETION_VARIANTS_SQL}, array(0L))) AS variant",
        )
        .groupBy(F.xxhash64("signature", "variant").alias("bucket"), "id")
        .agg(F.bool_or("is_own").alias("is_own"))
    )
    owners = buckets.filter("is_own").selectExpr("bucket", "id AS owner")
    return (
        buckets.join(owners.hint("merge"), "bucket")
        .filter("id <> owner")
        .selectExpr("least(id, owner) AS id", "greatest(id, owner) AS other")
        .distinct()
    )


def _signatures(texts: DataFrame) -> DataFrame:
    """Generate each text's own signatures, plus those a similar text of equal or greater length could have.

    Removing blocks ``first`` and ``second`` leaves a head, a middle and a tail; ``rest`` holds the removed blocks.
    """
    splits_sql = ", ".join(
        f"struct({first}, {second}, {length_diff}, {shift})"
        for first, second in combinations(range(_BLOCKS), 2)
        for length_diff, shift in _ALIGNMENTS
    )
    return (
        texts.selectExpr(
            "id",
            "text",
            f"inline(array({splits_sql})) AS (first, second, longer, shift)",
        )
        .withColumn("size", F.expr("length(text) + longer"))
        .selectExpr(
            "*",
            f"int(size * first DIV {_BLOCKS}) AS head_end",
            f"int(size * (first + 1) DIV {_BLOCKS}) + shift AS middle_start",
            f"int(size * second DIV {_BLOCKS}) + shift AS middle_end",
            f"int(size * (second + 1) DIV {_BLOCKS}) - longer AS tail_start",
        )
        .filter("head_end <= middle_start AND middle_end <= tail_start")
        .selectExpr(
            "id",
            "longer = 0 AND shift = 0 AS is_own",
            """xxhash64(size, first, second, left(text, head_end),
                substr(text, middle_start + 1, middle_end - middle_start),
                substr(text, tail_start + 1)) AS signature""",
            """concat(substr(text, head_end + 1, middle_start - head_end),
                substr(text, middle_end + 1, tail_start - middle_end)) AS rest""",
        )
    )
