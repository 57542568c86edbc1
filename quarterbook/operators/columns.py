"""Schema normalization for inputs whose columns vary between deliveries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.errors import MissingInputError
from quarterbook.functions.text import WHITE_SPACE


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and upper-case all column names."""
    return df.toDF(*(name.strip(WHITE_SPACE).upper() for name in df.columns))


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` if it has all required columns; otherwise raise an error listing the missing and available ones."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"The {input_name} lacks the columns {missing}; it has {df.columns}."
        )
    return df


def conform_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], required: Iterable[str] = ()
) -> DataFrame:
    """Select each target column from its first alias present in ``df``, cast to string.

    A column with no matching alias is null, or raises ``MissingInputError`` if it is ``required``.
    """
    sources = {
        name: next((a for a in candidates if a in df.columns), None)
        for name, candidates in aliases.items()
    }
    for name in required:
        if sources[name] is None:
            raise MissingInputError(
                f"The table has none of the columns {list(aliases[name])}; it has {df.columns}."
            )
    return df.select(
        *(
            (F.col(source) if source else F.lit(None)).cast("string").alias(name)
            for name, source in sources.items()
        )
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
