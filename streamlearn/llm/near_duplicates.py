"""Near-duplicate removal: min-max hash LSH finds candidates, and exact set comparison verifies them.

Document pairs are never materialized as rows. Candidates are compared in bounded-size *tiles*, one
per call of the exact comparison, which returns a spanning forest (fewer edges than documents).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents that share buckets are assigned to *groups*, which are split into *blocks*. Each block
   is a tile. A multi-block group is partitioned with two seeds so that its edges span the blocks.
3. Most buckets now fall within one component and need no more work, regardless of size. In each
   remaining bucket, blocks with members outside the bucket's main component are paired with all of
   its blocks, one pair per tile.

As a result, any two documents that share a bucket are either compared or known to be connected.

Aggregates are materialized before being joined back to their input rows, because Spark only splits
skewed join keys when both sides come directly from a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.llm.arrays import to_list_array, mix64, lengths_to_offsets
from streamlearn.llm.components import find_connected_components
from streamlearn.llm.frames import (
    map_chunks,
    iter_text_chunks,
    temp_column_name,
    left_join_as_struct,
)
from streamlearn.llm.minmax_hash import SimilaritySettings
from streamlearn.llm.scratch import Scratch
from streamlearn.llm.texts import Texts
from streamlearn.operators.lookup import LookupTable
from streamlearn.storage.locations import checkpoint_to_shared_folder

# Approximate number of shingles per block. Does not affect the results.
BLOCK_SHINGLES = 1 << 19
# Minimum document weight in shingles, which also bounds the number of documents per block.
_MIN_WEIGHT = 512
# A block fits about this many documents regardless of length; fewer would yield too few edges.
_MIN_DOCUMENTS = 4

_DIGEST_COLUMNS = ["digest", "check"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. Null texts and texts without words match nothing. Neither do rows with a
    null id, which get a null component and are kept. Rows that share an id share a component.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("node"),
        F.col(text).cast("string").alias("text"),
    )
    schema = "node long, n_shingles long, digest long, check long, buckets array<long>"
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.table(
            map_chunks(texts, partial(_compute_sketches, similarity), schema)
        )
        eligible = sketches.filter("node IS NOT NULL AND n_shingles > 0")
        representatives = scratch.table(
            eligible.groupBy(_DIGEST_COLUMNS).agg(F.min("node").alias("root"))
        )
        buckets = F.expr("IF(node = root, buckets, NULL) AS buckets")
        with_roots = eligible.join(representatives, _DIGEST_COLUMNS).select(
            "node", "root", "n_shingles", buckets
        )
        with_roots = scratch.table(with_roots)
        exact_matches = with_roots.filter("node > root").select("node", "root")

        verifier = _CandidateVerifier(
            with_roots.filter("node = root"), texts, similarity, block_shingles, scratch
        )
        components = find_connected_components(verifier.within_blocks(), scratch)
        components = find_connected_components(
            components.union(verifier.across_blocks(components)).union(exact_matches),
            scratch,
        )
        return checkpoint_to_shared_folder(
            sketches.join(components, "node", "left").selectExpr(
                "node AS doc_id",
                "n_shingles",
                "coalesce(root, node) AS component_id",
                "root IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster, preserving all columns.

    Rows that share an id are evaluated separately by text, and deduplicated if the text is equal.
    All other rows without words are kept, as are all rows with a null id.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    node_col = temp_column_name()
    rows = docs.withColumn(key_col, F.col(doc_id).cast("long"))
    id_counts = rows.groupBy(key_col).agg(F.count(key_col).alias(count_col))
    duplicate_ids = LookupTable(
        checkpoint_to_shared_folder(id_counts.filter(F.col(count_col) > 1)), key_col
    )
    if duplicate_ids.count == 0:
        duplicates = find_near_duplicates(rows, similarity, key_col, text).filter(
            "NOT kept"
        )
        return rows.join(
            duplicates.select(F.col("doc_id").alias(key_col)), key_col, "anti"
        ).drop(key_col)

    # A duplicate id would connect unrelated texts, so use a hash of id and text as a surrogate key.
    has_duplicate_id = F.col(count_col).isNotNull()
    rows = duplicate_ids.attach(rows)
    rows = rows.withColumn(
        node_col,
        F.when(has_duplicate_id, F.xxhash64(key_col, text)).otherwise(F.col(key_col)),
    )
    components = find_near_duplicates(rows, similarity, node_col, text)
    duplicates = _find_duplicate_nodes(
        components, rows.select(node_col, key_col).toDF("node", "id")
    )
    rows = rows.join(duplicates.toDF(node_col), node_col, "anti")
    deduplicated = rows.filter(has_duplicate_id).dropDuplicates([node_col])
    return (
        rows.filter(~has_duplicate_id)
        .union(deduplicated)
        .drop(key_col, count_col, node_col)
    )


def _find_duplicate_nodes(classes: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all but one lowest-id node per component. `ids` maps each `node` to its original `id`."""
    members = classes.selectExpr("doc_id AS node", "component_id").distinct()
    members = members.join(ids.distinct(), "node")
    representatives = members.groupBy("component_id").agg(
        F.expr("min_by(node, (id, node)) AS node")
    )
    return checkpoint_to_shared_folder(
        members.join(representatives, "node", "anti").select("node")
    )


class _CandidateVerifier:
    """Verifies candidate matches between documents with distinct shingle sets that share a bucket."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: SimilaritySettings,
        block_shingles: int,
        scratch: Scratch,
    ):
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._scratch = scratch
        capped_size = F.least("n_shingles", F.lit(block_shingles // _MIN_DOCUMENTS))
        weight = F.greatest(capped_size, F.lit(_MIN_WEIGHT)).alias("weight")
        members = sketches.select("node", weight, F.explode("buckets").alias("bucket"))
        node_bounds = F.min("node").alias("first"), F.max("node").alias("last")
        shared_buckets = (
            members.groupBy("bucket")
            .agg(*node_bounds)
            .filter("first < last")
            .drop("last")
        )
        self._members = scratch.table(
            members.join(scratch.table(shared_buckets), "bucket")
        )
        self._candidates = scratch.table(
            self._members.groupBy("node").agg(
                F.min("first").alias("first"), F.max("weight").alias("weight")
            )
        )
        self._texts = scratch.table(texts.join(self._candidates, "node", "left_semi"))

    def within_blocks(self) -> DataFrame:
        grouped = self._with_block_counts(self._grouped())
        tiles = F.explode(F.array_distinct(F.array(_assign_block(0), _assign_block(1))))
        return self._confirmed(grouped.select("node", tiles.alias("tile")))

    def across_blocks(self, components: DataFrame) -> DataFrame:
        """Return the edges that are still missing, given the `components` found so far."""
        assignments = self._scratch.table(self._placed(components))
        members = self._members.select("bucket", "node").join(assignments, "node")
        member_counts = members.groupBy("bucket", "component").count()
        mixed_buckets = member_counts.groupBy("bucket").agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.count("*").alias("components"),
        )
        mixed_buckets = self._scratch.table(mixed_buckets.filter("components > 1"))
        members = self._scratch.table(
            members.join(mixed_buckets, "bucket").selectExpr(
                "bucket", "node", "block", "component != main AS is_stray"
            )
        )
        by_block = members.groupBy("bucket", F.col("block").alias("other"))
        blocks = self._scratch.table(by_block.agg(F.max("is_stray").alias("has_stray")))
        minority_rows = members.filter("is_stray").join(blocks, "bucket")
        main_rows = members.filter("NOT is_stray").join(
            blocks.filter("has_stray"), "bucket"
        )
        tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
        return self._confirmed(
            minority_rows.union(main_rows).select("node", tile.alias("tile")).distinct()
        )

    def _grouped(self) -> DataFrame:
        """Assign each document a group id: the smallest bucket neighbor of its smallest neighbor."""
        neighbors = self._candidates.selectExpr("node AS first", "first AS group")
        return self._candidates.join(neighbors, "first").drop("first")

    def _placed(self, components: DataFrame) -> DataFrame:
        """Return each candidate's component and block. A group's unmatched nodes get separate blocks."""
        roots = components.selectExpr("root AS node", "root").distinct()
        rows = self._grouped().join(components.union(roots), "node", "left")
        rows = rows.withColumn("group", F.xxhash64("group", F.col("root").isNull()))
        return self._with_block_counts(self._scratch.table(rows)).select(
            "node",
            F.coalesce("root", "node").alias("component"),
            _assign_block(0).alias("block"),
        )

    def _with_block_counts(self, rows: DataFrame) -> DataFrame:
        block_count = F.ceil(F.sum("weight") / self._block_shingles).alias("blocks")
        return rows.join(
            self._scratch.table(rows.groupBy("group").agg(block_count)), "group"
        )

    def _confirmed(self, tiles: DataFrame) -> DataFrame:
        rows = (
            self._texts.join(tiles, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return rows.mapInArrow(
            partial(_find_tile_components, self._similarity), "node long, root long"
        )


def _assign_block(seed: int) -> Column:
    """Return a document's block id. A single-block group gets the same id for every seed."""
    block_index = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks"))
    return F.xxhash64("group", block_index, F.when(F.col("blocks") > 1, seed))


def _compute_sketches(
    similarity: SimilaritySettings, chunk: pa.RecordBatch, texts: Texts
) -> pa.RecordBatch:
    """Compute the size, 128-bit digest and LSH buckets of each text's shingle set."""
    shingle_sets = similarity.shingle_sets(texts)
    shingles = np.concatenate(shingle_sets)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    offsets = lengths_to_offsets(sizes)
    buckets = similarity.buckets(
        similarity.signatures(shingles, offsets[:-1][sizes > 0])
    )
    checksums = (
        np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
        for hashes in (shingles, mix64(shingles))
    )
    bucket_offsets = lengths_to_offsets(np.sign(sizes) * similarity.bands)
    return pa.record_batch(
        {
            "node": chunk["node"],
            "n_shingles": sizes,
            **dict(zip(_DIGEST_COLUMNS, checksums)),
        }
        | {"buckets": to_list_array(buckets.ravel().view(np.int64), bucket_offsets)}
    )


def _find_tile_components(
    similarity: SimilaritySettings, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each document to the smallest node reachable in its tile. Rows must be grouped by tile."""
    members = (
        member
        for chunk, texts in iter_text_chunks(rows)
        for member in zip(
            chunk["tile"].to_pylist(),
            chunk["node"].to_pylist(),
            similarity.shingle_sets(texts),
        )
    )
    edges: list[np.ndarray] = []
    for _, tile in groupby(members, key=itemgetter(0)):
        unique_docs = sorted({(node, shingles.tobytes()) for _, node, shingles in tile})
        nodes = np.array([node for node, _ in unique_docs])
        shingle_sets = [
            np.frombuffer(shingles, np.uint64) for _, shingles in unique_docs
        ]
        pairs = np.stack([nodes, nodes[similarity.first_linked(shingle_sets)]])
        edges.append(pairs[:, pairs[0] > pairs[1]])
    if edges:
        yield pa.record_batch(list(np.hstack(edges)), names=["node", "root"])
