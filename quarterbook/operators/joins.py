"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quarterbook.operators.skew import hot_keys, with_salt_count
from quarterbook.session import checkpoint_observed, get_size_setting_bytes

ColumnNames = str | Sequence[str]

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Blocked Bloom filter: each key sets a few bits within a single 64-bit word.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**21


class Lookup:
    """A lookup table that is checkpointed and sized once, then joined to larger DataFrames on its key columns.

    If it fits ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, and the large side is never
    shuffled. Spark cannot know that in advance for a table that is derived from a large one. If it does
    not fit, both sides are shuffled and each hot key is salted in proportion to its share of the rows.
    ``measured`` holds the row count ``rows``, the ``size`` in bytes and any extra ``aggregates``, all from one pass.
    """

    def __init__(self, lookup_df: DataFrame, on: ColumnNames, **aggregates: Column):
        self.keys = _as_list(on)
        size_metrics = {"rows": F.count("*"), "size": F.sum(_row_bytes(lookup_df))}
        self.table, self.measured = checkpoint_observed(
            lookup_df, **size_metrics, **aggregates
        )
        broadcast_threshold = get_size_setting_bytes(
            lookup_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        self.fits_broadcast = (self.measured["size"] or 0) <= broadcast_threshold

    def join_to(
        self,
        df: DataFrame,
        how: str,
        *,
        spread_by: ColumnNames | None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Equi-join ``df``, as the left side, to the lookup table, with an optional extra ``condition``.

        ``spread_by`` names columns of ``df`` that vary within a join key. Their hash is the salt, which keeps
        partitioning deterministic across task retries. Pass None if the join key is unique in ``df`` to skip
        hot key detection.
        """
        return self._join_keeping_salt(df, how, spread_by, condition).drop("_salt")

    def join_distinct(
        self,
        df: DataFrame,
        how: str,
        *,
        spread_by: ColumnNames,
        condition: Column | None = None,
        within: ColumnNames = (),
    ) -> DataFrame:
        """Like :meth:`join_to`, but also deduplicate ``df``. The lookup table must not contain duplicates.

        A shuffle join already co-locates duplicates, so dropping them afterwards needs no second shuffle. Salting
        cannot separate them, though, so they are dropped first if one row has enough duplicates to overload a task.

        ``within`` names a key of ``df`` that is not skewed. The result is then partitioned by it and sorted by
        the remaining columns in schema order, so windows over that key need no additional shuffle or sort.
        """
        if partition_keys := _as_list(within):
            joined = self.join_to(df, how, spread_by=spread_by, condition=condition)
            window = Window.partitionBy(*partition_keys).orderBy(
                *(name for name in joined.columns if name not in partition_keys)
            )
            is_first = F.row_number().over(window) == F.rank().over(window)
            return (
                joined.withColumn("_is_first", is_first)
                .filter("_is_first")
                .drop("_is_first")
            )
        if not self.fits_broadcast and hot_keys(df, _as_list(spread_by)) is not None:
            return self.join_to(
                df.distinct(), how, spread_by=spread_by, condition=condition
            )
        return (
            self._join_keeping_salt(df, how, spread_by, condition)
            .distinct()
            .drop("_salt")
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to the keys in the lookup table without shuffling it. May keep false positives.

        Use this for rows that are too expensive to shuffle. A table too large to broadcast is replaced by a Bloom filter
        of bounded size, with a false positive rate of 1 in 200 for up to eight million keys and a higher rate beyond.
        """
        if self.fits_broadcast:
            return self.join_to(df, "left_semi", spread_by=None)
        num_words = min(self.measured["rows"] // _KEYS_PER_WORD + 1, _MOST_WORDS)
        keys_sql = ", ".join(
            f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})"
            for key in self.keys
        )
        word_sql = f"pmod(xxhash64({keys_sql}), {num_words}) AS _word"
        mask_sql = " | ".join(
            f"shiftleft(1L, pmod(hash({seed}, {keys_sql}), 64))"
            for seed in range(_BITS_PER_KEY)
        )
        bloom_filter = self.table.groupBy(F.expr(word_sql)).agg(
            F.expr(f"bit_or({mask_sql}) AS _bits")
        )
        probed = df.selectExpr("*", word_sql, f"{mask_sql} AS _mask").join(
            F.broadcast(bloom_filter), "_word"
        )
        return probed.filter("_bits & _mask = _mask").select(*df.columns)

    def _join_keeping_salt(
        self,
        df: DataFrame,
        how: str,
        spread_by: ColumnNames | None,
        condition: Column | None,
    ) -> DataFrame:
        if how not in _JOIN_TYPES:
            raise ValueError(
                f"A lookup supports the join types {_JOIN_TYPES}, not {how!r}."
            )
        if self.fits_broadcast:
            return _join(df, F.broadcast(self.table), self.keys, how, condition)

        salt_counts = hot_keys(df, self.keys) if spread_by else None
        if salt_counts is None:
            return _join(df, self.table.hint("merge"), self.keys, how, condition)

        # Hot keys are matched by hash, which depends on the data type, so both sides need the same key types.
        lookup_df = self.table.withColumns(
            {key: F.col(key).try_cast(df.schema[key].dataType) for key in self.keys}
        )
        row_salt = F.pmod(F.xxhash64(*_as_list(spread_by)), "_ways")
        all_salts = F.expr("sequence(0, _ways - 1)")
        left = (
            with_salt_count(df, self.keys, salt_counts)
            .withColumn("_salt", row_salt)
            .drop("_ways")
        )
        right = (
            with_salt_count(lookup_df, self.keys, salt_counts)
            .withColumn("_salt", F.explode(all_salts))
            .drop("_ways")
        )
        return _join(left, right.hint("merge"), [*self.keys, "_salt"], how, condition)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    how: str,
    *,
    spread_by: ColumnNames | None,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that is needed only once. See :class:`Lookup`."""
    return Lookup(lookup_df, on).join_to(
        df, how, spread_by=spread_by, condition=condition
    )


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in memory: one word for the null bitmap, one per column, plus variable-width values."""
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.expr(" + ".join([f"{8 * (len(df.schema) + 1)}L", *length_exprs]))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.expr(f"`{key}` = `{alias}`") for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, predicates), how
    ).drop(*aliases.values())
