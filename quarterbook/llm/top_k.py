"""Exact top-k inner product search, using an impact-ordered index per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard,
runs one block of queries against it and emits only the top k hits per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.errors import JobError
from quarterbook.llm.corpus import read_corpus_table
from quarterbook.llm.impact_index import ImpactIndex
from quarterbook.session import materialize

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(
    embeddings: DataFrame,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each embedding's ``vec_id`` and integer ``vector``, quantizing each component x to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null, infinite or NaN component, are dropped. Ids are deduplicated by
    keeping the lexicographically greatest vector. Other columns are ignored.
    """
    vectors = embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so one comparison filters out both.
    valid = vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )
    return valid.groupBy("vec_id").agg(
        F.max(F.transform("vector", lambda x: F.floor(x * scale))).alias("vector")
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the ``k`` vectors with the highest inner product for each query, or all vectors if there are fewer.

    Both inputs must come from :func:`quantize` and are scanned twice. Returns ``query_id, rank`` (1-based), ``vec_id,
    score``. Ties are broken by lowest ``vec_id``. Shorter vectors, including empty ones, are zero-padded. The result
    is empty if either input is empty. Raises ``JobError`` if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}.")
    max_abs_expr = "array_max(transform(vector, x -> abs(double(x))))"
    stats_exprs = (
        "count(*)",
        "zeroifnull(max(size(vector)))",
        f"zeroifnull(max({max_abs_expr}))",
    )
    n_vectors, dim, max_abs = vectors.selectExpr(*stats_exprs).first()
    n_queries, query_dim, query_max_abs = queries.selectExpr(*stats_exprs).first()
    if max_abs * query_max_abs * min(dim, query_dim) >= 2**62:
        raise JobError(
            "These vectors' inner products could exceed 64 bits. Quantize them with a smaller scale."
        )
    dim = max(dim, query_dim)

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        index = ImpactIndex(
            shard["vec_id"].to_numpy(), _as_matrix(shard["vector"], dim)
        )
        hits = [np.zeros((3, 0), np.int64)]
        for query_id, query in zip(
            block["vec_id"].to_pylist(), _as_matrix(block["vector"], dim)
        ):
            ids, scores = index.search(query, k, query_id if skip_own_id else None)
            hits.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(list(np.hstack(hits)), _HITS_SCHEMA)

    n_shards = max(ceil(n_vectors / shard_rows), 1)
    n_blocks = max(ceil(n_queries / block_rows), 1)
    cogrouped = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).cogroup(_partition_and_replicate(queries, "block", n_blocks, "shard", n_shards))
    hits = cogrouped.applyInArrow(
        search_block, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def run_search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the nearest neighbours by inner product of each embedding whose id is a multiple of ``query_step``.

    The search is exact and covers all embeddings except the query itself.
    """
    vectors = materialize(quantize(read_corpus_table(spark, data_dir, "embeddings")))
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % query_step == 0), k)


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> GroupedData:
    """Hash-partition the vectors and replicate each one to every partition on the other side of the cogroup."""
    replicated = vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )
    return replicated.groupBy("shard", "block")


def _as_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
