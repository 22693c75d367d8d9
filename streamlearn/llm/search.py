"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is stored as a table
of page entries. Queries are partitioned into blocks, with one task per (tree, block) pair, so task
size does not grow with the data.

The trees are searched in *waves* of increasing size. Each query's current k-th best score becomes
its lower bound (`floor`) in the next wave. This prunes the search and limits the candidates to rank
to a few times k per wave instead of k per tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, functions as F
from pyspark.sql.types import IntegralType

from streamlearn.llm.arrays import flatten_lists, to_list_array
from streamlearn.llm.mtree import MTree, BestFirstSearch
from streamlearn.storage.locations import checkpoint_to_shared_folder

# Vector components per shard and per query block: 32,768 vectors of dimension 64. Every shard is
# paired with every block, so equal sizes minimize the replication cost.
SHARD_NUMBERS = BLOCK_NUMBERS = 1 << 21

# Number of queries from a block that traverse a tree together.
_QUERY_BATCH_SIZE = 1024
# Factor by which the cumulative number of searched trees grows with each wave.
_WAVE_GROWTH = 8
# Inner products cannot overflow while squared norms stay below these limits.
_MAX_SQUARED_NORM = {"long": 2.0**63, "double": 1e300}
_MIN_SCORE = {"long": -(2**63), "double": -math.inf}


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index. `entries` has one row per page entry of each shard's tree.

    Integer vectors produce exact `long` scores; all others produce `double` scores. Shorter vectors
    are treated as zero-padded. Indexed rows and queries are skipped if the id or vector is null, a
    component is null or non-finite, or the squared norm overflows the score type.
    """

    entries: DataFrame
    shards: int
    number_type: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        page_size: int = 128,
        shard_numbers: int = SHARD_NUMBERS,
    ) -> "VectorIndex":
        numeric_type = _infer_numeric_type(df, vector)
        vectors, num_shards = _assign_partitions(
            _filter_valid_vectors(df, vec_id, vector, numeric_type),
            "shard",
            shard_numbers,
        )

        def build_shard_entries(key: tuple, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            tree = MTree.build(
                shard["id"].to_numpy(), _to_matrix(shard["vector"]), page_size
            )
            num_entries, width = tree.vector.shape
            vector_lists = to_list_array(
                tree.vector.ravel(), np.arange(num_entries + 1) * width
            )
            return pa.table(
                vars(tree)
                | {"vector": vector_lists, "shard": pa.repeat(key[0], num_entries)}
            )

        schema = f"""
            shard int, page long, id long, vector array<{numeric_type}>, lift double,
            parent_distance double, child long, radius double
        """
        entries = vectors.groupBy("shard").applyInArrow(build_shard_entries, schema)
        return cls(checkpoint_to_shared_folder(entries), num_shards, numeric_type)

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        block_numbers: int = BLOCK_NUMBERS,
    ) -> DataFrame:
        """Return up to `k` highest-scoring matches per query as `query_id, rank, vec_id, score`.

        Ties go to the smaller id, and rows with the query's own id are excluded. Duplicate rows are
        separate candidates; queries with the same id share one ranking.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if (self.number_type, _infer_numeric_type(queries, vector)) == (
            "long",
            "double",
        ):
            raise ValueError("an index of integer vectors needs integer queries")
        valid_queries = _filter_valid_vectors(queries, vec_id, vector, self.number_type)
        queries, num_blocks = _assign_partitions(valid_queries, "block", block_numbers)
        min_score = F.lit(_MIN_SCORE[self.number_type])
        first_wave, *later_waves = _iter_shard_waves(self.shards)
        top_matches = _rank_top_k(
            self._matches(
                queries.withColumn("floor", min_score), num_blocks, first_wave, k
            ),
            k,
        )
        for shards in later_waves:
            top_matches = checkpoint_to_shared_folder(top_matches)
            lower_bounds = top_matches.filter(F.col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            wave_queries = queries.join(lower_bounds, "id", "left")
            wave_queries = wave_queries.withColumn(
                "floor", F.coalesce("floor", min_score)
            )
            top_matches = _rank_top_k(
                top_matches.drop("rank").union(
                    self._matches(wave_queries, num_blocks, shards, k)
                ),
                k,
            )
        return top_matches

    def _matches(
        self, queries: DataFrame, num_blocks: int, shards: range, k: int
    ) -> DataFrame:
        """Return each query's top `k` matches per shard that score at least its `floor`."""
        entries = self.entries.filter(F.col("shard").between(shards[0], shards[-1]))
        num_groups = len(shards) * num_blocks
        grouped_entries = _repartition_and_group(
            entries.withColumn("block", _explode_range(range(num_blocks))), num_groups
        )
        grouped_queries = _repartition_and_group(
            queries.withColumn("shard", _explode_range(shards)), num_groups
        )
        schema = f"query_id long, vec_id long, score {self.number_type}"
        return grouped_entries.cogroup(grouped_queries).applyInArrow(
            partial(_search_shard, k), schema
        )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    start, end = 0, _WAVE_GROWTH
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _WAVE_GROWTH


def _search_shard(k: int, entries: pa.Table, block: pa.Table) -> pa.Table:
    ids = block["id"].to_numpy()
    lower_bounds = block["floor"].to_numpy()
    results = [(ids[:0], ids[:0], lower_bounds[:0])]
    if len(entries) and len(block):
        tree = _tree(entries)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            matrix = _to_matrix(block["vector"][batch], tree.vector.shape[1])
            results.append(
                BestFirstSearch(tree, ids[batch], matrix, k, lower_bounds[batch]).run()
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _infer_numeric_type(df: DataFrame, vector: str) -> str:
    component_type = df.schema[vector].dataType.elementType
    return "long" if isinstance(component_type, IntegralType) else "double"


def _filter_valid_vectors(
    df: DataFrame, vec_id: str, vector: str, numeric_type: str
) -> DataFrame:
    df = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast(f"array<{numeric_type}>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[numeric_type])
    )


def _assign_partitions(
    vectors: DataFrame, partition_col: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Add an evenly distributed partition id and return the DataFrame and partition count."""
    total_values = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    num_partitions = math.ceil(total_values / values_per_partition)
    # Salt the hash with the Spark partition id so that exact duplicates are spread out too.
    row_hash = F.xxhash64("id", "vector", F.spark_partition_id())
    return (
        vectors.withColumn(
            partition_col, F.pmod(row_hash, F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _repartition_and_group(df: DataFrame, num_groups: int) -> GroupedData:
    """Group by shard and block with an explicit partition count.

    Spark would otherwise coalesce these small but compute-heavy partitions.
    """
    num_partitions = min(
        4 * num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the longest vector)."""
    values, lengths = flatten_lists(vectors.combine_chunks())
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _tree(entries: pa.Table) -> MTree:
    entries = entries.sort_by("page")
    scalar_columns = {
        f.name: entries[f.name].to_numpy() for f in fields(MTree) if f.name != "vector"
    }
    return MTree(vector=_to_matrix(entries["vector"]), **scalar_columns)
