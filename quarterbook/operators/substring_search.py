"""Substring matching of many search terms against many texts without a cross join.

A text can only match a search term if it contains every literal n-gram of that term. Each term is therefore
assigned its rarest n-gram as an anchor. Texts are exploded into n-grams of the same widths, the two sides are
equi-joined on the n-gram, and only the resulting candidates are checked for a full match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.joins import lookup_join
from quarterbook.session import shuffle_partitions

# Longer search terms get wider, more selective anchors. Width 0 handles terms with no literal characters.
_NGRAM_WIDTHS = "array(0, 1, 2, 3, 4, 8, 16)"
# Number of evenly spaced n-grams considered as a search term's anchor. Any one of them finds every match.
_MAX_ANCHOR_CANDIDATES = 8
# Fraction of texts sampled to estimate n-gram frequencies. It only affects anchor selection:
# every text is searched.
_SAMPLE_FRACTION = 0.02


def substring_join(
    texts: DataFrame,
    search_terms: DataFrame,
    wildcards: bool = False,
    together: str = "id",
) -> DataFrame:
    """Join ``texts(id, text)`` to the distinct ``search_terms(search)`` they contain, returning ``(search, id)``.

    With ``wildcards``, ``%`` in a search term matches any sequence of characters and ``_`` matches exactly one.
    Null texts and null search terms match nothing. Texts are partitioned by the ``together`` column, so that their
    matches can be counted within a partition.
    """
    frequencies = (
        _explode_ngrams(texts.sample(_SAMPLE_FRACTION, seed=0)).groupBy("run").count()
    )
    anchors = (
        _anchor_candidates(search_terms, wildcards)
        .join(frequencies, "run", "left")
        .groupBy("search")
        .agg(F.expr("min_by(run, coalesce(count, 0)) AS run"))
    )
    # Repartition before exploding: each character yields several n-grams, so input size understates the work.
    ngrams = _explode_ngrams(
        texts.repartition(shuffle_partitions(texts.sparkSession), together)
    )
    is_match = (
        matches_wildcards("text", "search")
        if wildcards
        else F.contains("text", "search")
    )
    is_first_occurrence = F.expr("instr(text, run) = start")
    candidates = lookup_join(ngrams, anchors, "run", "inner", spread_by="id")
    return candidates.filter(
        F.when(is_match, is_first_occurrence).eqNullSafe(True)
    ).select("search", "id")


def matches_wildcards(text_col: str, search_col: str) -> Column:
    """Evaluate the equivalent of ``text LIKE '%search%'`` on two columns, with no escape character.

    Each ``%`` opens an atomic group, which prevents catastrophic backtracking on terms with many wildcards.
    """
    escaped = F.regexp_replace(search_col, r"[\p{Punct}&&[^%_]]", r"\\$0")
    pattern_body = F.regexp_replace(F.translate(escaped, "_", "."), "%+", ")(?>.*?")
    pattern = F.concat(F.lit(r"(?s)\A(?>.*?"), pattern_body, F.lit(")"))
    has_wildcard = F.col(search_col).contains("%") | F.col(search_col).contains("_")
    return F.when(has_wildcard, F.regexp_like(text_col, pattern)).otherwise(
        F.contains(text_col, search_col)
    )


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode each text into its n-grams (``run``) at every configured width, with their ``start`` positions."""
    return (
        texts.selectExpr("id", "text", "length(text) AS size")
        .selectExpr("*", f"explode({_NGRAM_WIDTHS}) AS width")
        .filter("width <= size")
        .selectExpr(
            "*", "explode(sequence(1, IF(width = 0, 1, size - width + 1))) AS start"
        )
        .selectExpr("id", "text", "start", "substr(text, start, width) AS run")
    )


def _anchor_candidates(search_terms: DataFrame, wildcards: bool) -> DataFrame:
    """Return candidate n-grams from each distinct term's longest literal segment, at the largest width that fits."""
    longest_literal_sql = "array_max(transform(split(search, '[%_]+'), part -> struct(length(part), part AS text))).text"
    starts_sql = f"""transform(sequence(0, {_MAX_ANCHOR_CANDIDATES - 1}),
                           step -> 1 + int(step * (length(plain) - width) DIV {_MAX_ANCHOR_CANDIDATES - 1}))"""
    return (
        search_terms.select("search")
        .dropna()
        .distinct()
        .withColumn("plain", F.expr(longest_literal_sql if wildcards else "search"))
        .withColumn(
            "width",
            F.expr(
                f"array_max(filter({_NGRAM_WIDTHS}, width -> width <= length(plain)))"
            ),
        )
        .withColumn(
            "runs",
            F.expr(f"transform({starts_sql}, start -> substr(plain, start, width))"),
        )
        .selectExpr("search", "explode(array_distinct(runs)) AS run")
    )
