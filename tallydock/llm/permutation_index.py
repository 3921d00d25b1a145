"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots. Vectors with similar directions have similar rankings, as
measured by Spearman's footrule. Every row is added to the inverted files of its top few pivots. A query probes only the
files of its nearest pivots, ranks their postings by footrule distance, and reranks the top candidates exactly. To handle
skew, large files are split into shards and the queries for hot files into blocks. Each shard-block pair is a search
group (the ``meeting`` column), and each task processes a bucket of search groups (the ``rack`` column).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    binary_array,
    change_mask,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from tallydock.llm.lookups import join_lookup
from tallydock.llm.tasks import ship_package
from tallydock.runtime.scratch import BoundedFrame, materialize

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
RACK_BYTES = 32 * 1024 * 1024
TASKS_PER_CORE = 2

_PIVOTS_PER_ROOT = 4
# With this few pivots, the ranking is too coarse to prune candidates, so every posting is scored.
_FEW_PIVOTS = 32
_ROWS_PER_BATCH = 2048
_VALUES_PER_BATCH = 1 << 23
_VALID_EMBEDDING_SQL = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_FILE_KEY = ["length", "pivot"]


@dataclass(frozen=True)
class Pivots:
    """The unit pivot ``directions`` for vectors of one dimension, and the root mean square of those vectors' norms."""

    directions: np.ndarray
    usual_norm: float


@dataclass(frozen=True)
class PermutationIndex:
    """The ``pivots`` by dimension, and every valid row with its ``depth`` ``nearest`` pivots and inverted ``files``."""

    pivots: Broadcast[dict[int, Pivots]]
    depth: int
    rows: BoundedFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        reach: float = 5,
        rerank_fraction: float = 0.2,
        min_rerank_factor: int = 3,
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        The score is the inner product of the original vectors in double precision, and ties go to the smaller id. A
        query only matches vectors of the same dimension, and never its own id. Invalid queries return no matches.
        Queries are deduplicated by id, keeping the greatest vector. The result is empty if there are no queries or rows.

        Args:
            reach: Probe multiplier. Each query probes this many times ``max(sqrt(number of pivots), k)`` inverted
                files.
            rerank_fraction: Fraction of the postings in each shard of an inverted file that is scored exactly.
            min_rerank_factor: At least this many times ``k`` postings per shard are scored exactly.
        """
        pivots = self.pivots

        def search_bucket(postings, probes):
            matches = [_MATCH_SCHEMA.empty_table()]
            query_blocks = dict(_iter_search_groups(probes))
            for group_id, rows in _iter_search_groups(postings):
                if group_id in query_blocks:
                    shard = _Shard(rows, pivots.value, k)
                    matches += shard.nearest(
                        query_blocks[group_id],
                        k,
                        rerank_fraction,
                        min_rerank_factor * k + 1,
                    )
            return _top_k_per_query(pa.concat_tables(matches), k)

        postings_df, probes_df = self._meetings(self.visits(queries, k, reach))
        cogrouped = postings_df.groupBy("rack").cogroup(probes_df.groupBy("rack"))
        matches_df = cogrouped.applyInArrow(
            search_bucket, "query_id bigint, vec_id bigint, score double"
        ).repartition("query_id")
        deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return deduplicated_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)

    def postings(self) -> DataFrame:
        """Return the inverted files, with one row per vector and (``length``, ``pivot``) key it is indexed under."""
        return _explode_files(self.rows)

    def visits(self, queries: DataFrame, k: int, reach: float) -> DataFrame:
        """Return one row per query and inverted file that it probes."""

        def count_probes(pivots: Pivots, vectors: np.ndarray) -> np.ndarray:
            return np.full(
                len(vectors),
                math.ceil(reach * max(math.sqrt(len(pivots.directions)), k)),
            )

        deduplicated_df = (
            _filter_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(F.max("embedding").alias("embedding"))
        )
        return _explode_files(
            _compute_permutations(
                deduplicated_df, self.pivots, self.depth, count_probes
            )
        )

    def _meetings(self, probes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Replicate postings and probes to each of their search groups (``meeting``) and add its bucket (``rack``)."""
        row_bytes = f"length * 8 + {2 * self.depth}"
        counts_df = self.postings().groupBy(*_FILE_KEY).agg(F.count("*").alias("rows"))
        counts_df = counts_df.join(
            probes_df.groupBy(*_FILE_KEY).agg(F.count("*").alias("queries")), _FILE_KEY
        )
        splits_df = counts_df.selectExpr(
            "*",
            f"ceil(rows / {SHARD_ROWS}) shards",
            f"ceil(queries / {BLOCK_QUERIES}) blocks",
        )
        file_stats = materialize(
            splits_df,
            size=f"coalesce(sum((rows * blocks + queries * shards) * ({row_bytes})), 0)",
        )
        cores = probes_df.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(
            file_stats.figures["size"] // RACK_BYTES + 1, TASKS_PER_CORE * cores
        )

        def assign_groups(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
            salt_exprs = (
                f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0L, {explode_col}s - 1)) AS {explode_col}",
            )
            salted_df = join_lookup(df, file_stats, _FILE_KEY).selectExpr(
                "*", *salt_exprs
            )
            salted_df = salted_df.select(
                "vec_id",
                "embedding",
                "nearest",
                F.xxhash64(*_FILE_KEY, "shard", "block").alias("meeting"),
            )
            return salted_df.withColumn("rack", F.pmod("meeting", F.lit(n_buckets)))

        return assign_groups(self.postings(), "shard", "block"), assign_groups(
            probes_df, "block", "shard"
        )


def build_index(
    embeddings: DataFrame, postings: int = 4, depth: int = 128, sample_rows: int = 4096
) -> PermutationIndex:
    """Build an index over the ``vec_id`` and ``embedding`` columns. Vectors of each dimension are indexed separately.

    Rows are skipped if the id is null, or the vector is null, zero, or has a null or non-finite component. Rows with
    duplicate ids are returned as a single match with their best score. Other columns are ignored.

    Args:
        postings: Number of inverted files for a row of typical norm. Vectors with larger norms get more, since they
            can score highest even at a wider angle.
        sample_rows: Sample size, used only for pivot selection. The pivot count is four times the square root of the
            row count, limited by the sample. A dimension missing from the sample gets one file, searched exhaustively.
    """
    if not 0 < depth < 256 or not 0 < sample_rows <= 1 << 16:
        raise ValueError(
            "an index has a sample of 1 to 65,536 rows, and a depth of 1 to 255"
        )
    ship_package(embeddings.sparkSession)
    valid_df = _filter_valid_embeddings(embeddings)
    samples_by_length = defaultdict(list)
    for row in (
        valid_df.orderBy(F.xxhash64("vec_id"), "embedding").limit(sample_rows).collect()
    ):
        samples_by_length[len(row.embedding)].append(row.embedding)
    scale = max(embeddings.count() / sample_rows, 1)
    pivots = {}
    for length, sample in samples_by_length.items():
        directions = _farthest_point_sample(
            _l2_normalize(np.array(sample)),
            _PIVOTS_PER_ROOT * math.sqrt(len(sample) * scale),
        )
        pivots[length] = Pivots(
            directions, math.hypot(*np.ravel(sample)) / math.sqrt(len(sample))
        )

    def count_postings(pivot_set: Pivots, vectors: np.ndarray) -> np.ndarray:
        return np.rint(
            postings
            * np.maximum(np.square(vectors / pivot_set.usual_norm).sum(axis=1), 0.5)
        )

    broadcast_pivots = embeddings.sparkSession.sparkContext.broadcast(pivots)
    return PermutationIndex(
        broadcast_pivots,
        depth,
        _compute_permutations(valid_df, broadcast_pivots, depth, count_postings),
    )


class _Shard:
    """A shard of one inverted file. For each pivot and posting, stores depth minus the pivot's rank, or 0 if unranked."""

    def __init__(self, rows: pa.Table, pivots: dict[int, Pivots], k: int):
        ids, vectors, nearest_pivots = _unpack(rows)
        # Keep the first k + 1 ids of identical vectors. The rest cannot reach the top k and would displace other candidates.
        vector_codes = (
            binary_array(vectors, np.arange(len(ids) + 1) * vectors.shape[1])
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.lexsort((ids, vector_codes))
        order = order[change_mask(vector_codes[order], ids[order])]
        keep_indices = order[
            np.arange(len(order))
            - np.searchsorted(vector_codes[order], vector_codes[order])
            <= k
        ]
        self._ids = ids[keep_indices]
        self._vectors = vectors[keep_indices]
        self._distinct = change_mask(vector_codes[keep_indices])
        self._weights = np.arange(nearest_pivots.shape[1], 0, -1, dtype=np.uint8)
        self._places = np.zeros(
            (len(_get_pivots(pivots, vectors.shape[1]).directions), len(keep_indices)),
            np.uint8,
        )
        self._places[
            nearest_pivots[keep_indices], np.arange(len(keep_indices))[:, None]
        ] = self._weights
        self._norms, self._mean_direction = np.linalg.norm(
            self._vectors, axis=1
        ), _l2_normalize(self._vectors).mean(axis=0)

    def nearest(
        self, block: pa.Table, k: int, rerank_fraction: float, min_candidates: int
    ) -> Iterator[pa.Table]:
        n_candidates = max(
            math.ceil(
                max(rerank_fraction, _FEW_PIVOTS / len(self._places)) * len(self._ids)
            ),
            min_candidates,
        )
        batch_size = _VALUES_PER_BATCH // self._vectors.size + 1
        for start in range(0, len(block), batch_size):
            ids, vectors, nearest_pivots = _unpack(block[start : start + batch_size])
            estimates = self._estimates(vectors, nearest_pivots)
            is_candidate = (
                estimates >= _nth_largest(estimates[:, self._distinct], n_candidates)
            ) & (ids[:, None] != self._ids)
            query_indices, row_indices = np.nonzero(is_candidate)
            scores = np.full(is_candidate.shape, -np.inf)
            scores[is_candidate] = np.einsum(
                "ij,ij->i", vectors[query_indices], self._vectors[row_indices]
            )
            query_indices, row_indices = np.nonzero(
                is_candidate & (scores >= _nth_largest(scores, k))
            )
            yield pa.table(
                [
                    ids[query_indices],
                    self._ids[row_indices],
                    scores[query_indices, row_indices],
                ],
                schema=_MATCH_SCHEMA,
            )

    def _estimates(self, vectors: np.ndarray, nearest_pivots: np.ndarray) -> np.ndarray:
        rank_overlap = np.zeros((len(vectors), len(self._ids)), np.uint16)
        for pivots, weight in zip(nearest_pivots.T, self._weights):
            # np.minimum is several times faster with a full matrix than with a scalar.
            rank_overlap += np.minimum(
                self._places.take(pivots, axis=0), np.full(rank_overlap.shape, weight)
            )
        footrule = 2.0 * (self._weights.sum() - rank_overlap)
        # Map footrule distance linearly to cosine similarity: 0 maps to 1, and the mean distance to the mean cosine.
        slopes = (1 - _l2_normalize(vectors) @ self._mean_direction) / np.maximum(
            footrule.mean(axis=1), 1
        )
        return (1 - slopes[:, None] * footrule) * self._norms


def _nth_largest(matrix: np.ndarray, n: int) -> np.ndarray:
    index = max(matrix.shape[1] - n, 0)
    return np.partition(matrix, index, axis=1)[:, index, None]


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    distinct = matches.group_by(matches.column_names, use_threads=False).aggregate([])
    ordered = distinct.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _iter_search_groups(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    rows = rows.sort_by("meeting")
    for group_id, start, count in zip(
        *np.unique(rows["meeting"].to_numpy(), return_index=True, return_counts=True)
    ):
        yield group_id, rows.slice(start, count)


def _explode_files(permutations: BoundedFrame) -> DataFrame:
    return permutations.frame.selectExpr(
        "* EXCEPT (files)", "size(embedding) AS length", "explode(files) AS pivot"
    )


def _farthest_point_sample(directions: np.ndarray, count: float) -> np.ndarray:
    """Greedily select the direction farthest from those already selected, so that dense clusters get few pivots."""
    selected = []
    max_similarity = np.full(len(directions), -np.inf)
    while len(selected) < count and max_similarity.min(initial=1) < 1 - 1e-12:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, directions @ directions[selected[-1]]
        )
    return directions[selected]


def _get_pivots(pivots: dict[int, Pivots], length: int) -> Pivots:
    return pivots.get(length) or Pivots(np.eye(1, length), 1)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.where(_VALID_EMBEDDING_SQL).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )


def _compute_permutations(
    valid_df: DataFrame,
    pivots: Broadcast[dict],
    depth: int,
    count_files: Callable[[Pivots, np.ndarray], np.ndarray],
) -> BoundedFrame:
    def rank_pivots(rows: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _to_matrix(rows["embedding"])
        pivot_set = _get_pivots(pivots.value, vectors.shape[1])
        file_counts = np.clip(
            count_files(pivot_set, vectors), 1, len(pivot_set.directions)
        ).astype(np.int64)
        distances = -_l2_normalize(vectors) @ pivot_set.directions.T
        prefix_length = min(depth, len(pivot_set.directions))
        n_ranked = max(prefix_length, file_counts.max())
        top_indices = np.argpartition(distances, n_ranked - 1)[:, :n_ranked]
        nearest_pivots = np.take_along_axis(
            top_indices, np.take_along_axis(distances, top_indices, 1).argsort(), 1
        )
        files = list_array(
            nearest_pivots[np.arange(n_ranked) < file_counts[:, None]].astype(np.int32),
            lengths_to_offsets(file_counts),
        )
        packed = binary_array(
            nearest_pivots[:, :prefix_length].astype(np.uint16).ravel(),
            np.arange(len(rows) + 1) * prefix_length,
        )
        return rows.append_column("nearest", packed).append_column("files", files)

    def add_nearest_pivots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch[start : start + _ROWS_PER_BATCH]
                lengths = rows["embedding"].value_lengths()
                yield from (
                    rank_pivots(rows.filter(pc.equal(lengths, length)))
                    for length in pc.unique(lengths)
                )

    return materialize(
        valid_df.mapInArrow(
            add_nearest_pivots,
            f"{valid_df.schema.toDDL()}, nearest binary, files array<int>",
        )
    )


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nearest_pivots = (
        flatten_bytes(rows["nearest"])[0].view(np.uint16).reshape(len(rows), -1)
    )
    return (
        rows["vec_id"].to_numpy(),
        _to_matrix(rows["embedding"].combine_chunks()),
        nearest_pivots,
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
