"""Near-duplicate detection using min-max hash LSH, with every match verified against the full shingle sets.

1. One pass computes signatures. Identical sets collapse into one *node*, and nodes with an equal band share a *bucket*.
2. A bucket's *leader* is the node with the most collisions across all its buckets, so it is central to its cluster.
   Buckets with the same leader form a *candidate group*. Texts are fetched only at this point, and only for candidates.
3. Each task verifies the candidates in a *tile* of bounded weight. Small groups share tiles. A large group is split
   into partitions that each include the leader, so a near-duplicate cluster connects without all-pairs comparison.
4. Nodes of a split group that are not yet connected to its leader then probe all its partitions. No bucket is capped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql import named
from tallydock.llm.arrays import list_array, parent_indices
from tallydock.llm.components import connected_components
from tallydock.llm.identity import DOCUMENT_KEY_TYPE, document_key, pack_with_key
from tallydock.llm.lookups import join_lookup
from tallydock.llm.minmax_hash import Banding
from tallydock.llm.shingles import shingle_sets
from tallydock.llm.tasks import make_text_udf, to_valid_utf8
from tallydock.runtime.scratch import BoundedFrame, materialize

# A node's weight is its shingle count plus a constant, which bounds both the number and size of sets in a tile.
TILE_WEIGHT = 1 << 18
NODE_WEIGHT = 128

# Buckets with more nodes than this are treated as skewed and are not sent to a single task.
HOT_BUCKET = 1024

_EDGE_SCHEMA = f"a {DOCUMENT_KEY_TYPE}, b {DOCUMENT_KEY_TYPE}"


def minhash_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, miss_rate: float = 1e-9
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in its component) and ``kept``.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.
    There are no false positives, and ``kept`` marks the first document of each connected component.

    Texts that are null or have no words match nothing. Long texts are not truncated and need about 15 bytes of memory
    per input byte. Rows with duplicate ids are evaluated independently on their own text, and rows with the same id
    and text get the same result. Null ids sort last. Other columns are ignored, and empty input yields empty output.

    Args:
        miss_rate: Probability that a pair exactly at the threshold shares no band (a false negative). It drops
            quickly above the threshold.
    """
    components = _MinHashSearch.of(words, percent, miss_rate).components(docs)
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc = first.doc AS kept",
    )


def drop_minhash_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, miss_rate: float = 1e-9
) -> DataFrame:
    """Return the documents that ``minhash_groups`` marks as ``kept``, with all columns, deduplicated on id and text."""
    representatives = (
        _MinHashSearch.of(words, percent, miss_rate)
        .components(docs)
        .where("doc = first.doc")
        .select("doc")
    )
    return (
        pack_with_key(docs)
        .dropDuplicates(["doc"])
        .join(representatives, "doc", "left_semi")
        .select("row.*")
    )


@dataclass(frozen=True)
class _MinHashSearch:
    words: int
    percent: int
    banding: Banding

    @classmethod
    def of(cls, words: int, percent: int, miss_rate: float) -> _MinHashSearch:
        if words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
            raise ValueError(
                "a shingle needs a word, the similarity 1 to 100 percent, and the miss rate a share"
            )
        return cls(words, percent, Banding.for_similarity(percent / 100, miss_rate))

    def components(self, docs: DataFrame) -> DataFrame:
        """Return every row with ``first``, the key and id of its component's representative document."""
        signature_udf = make_text_udf(
            docs.sparkSession,
            self._sign,
            "n_shingles bigint, digest binary, bands array<bigint>",
        )
        keyed = docs.select(
            F.col("doc_id").cast("bigint"),
            document_key().alias("doc"),
            signature_udf("text").alias("set"),
        )
        signatures = materialize(keyed.select("doc_id", "doc", "set.*")).frame
        by_digest = signatures.where("n_shingles > 0").groupBy("digest", "n_shingles")
        nodes = materialize(
            by_digest.agg(
                *named(first="min(struct(doc, doc_id))", bands="any_value(bands)")
            )
        ).frame

        roots = self._roots(
            docs,
            _build_candidate_groups(
                nodes.selectExpr("first.doc AS node", "n_shingles", "bands")
            ),
        )
        with_roots = nodes.selectExpr("first.doc AS node", "digest").join(
            roots.frame, "node"
        )
        root_docs = nodes.selectExpr("first.doc AS root", "first")
        root_docs = materialize(
            root_docs.join(roots.frame.select("root").distinct(), "root")
        )
        combined = nodes.select("digest", "first").union(
            join_lookup(with_roots, root_docs, ["root"]).select("digest", "first")
        )
        representatives = materialize(
            combined.groupBy("digest").agg(F.min("first").alias("first"))
        )
        joined = join_lookup(
            signatures.drop("bands"), representatives, ["digest"], "left"
        )
        return joined.withColumn(
            "first", F.coalesce("first", F.struct("doc", "doc_id"))
        )

    def _roots(self, docs: DataFrame, groups: BoundedFrame) -> BoundedFrame:
        candidates = groups.narrow(lambda df: df.select("node").distinct())
        texts = docs.select(
            document_key().alias("node"),
            to_valid_utf8("text").cast("binary").alias("text"),
        )
        texts = materialize(
            texts.join(
                candidates.broadcast_if_small(), "node", "left_semi"
            ).dropDuplicates(["node"])
        ).frame

        def find_edges(assignments: DataFrame) -> DataFrame:
            tiles = (
                assignments.select("tile", "node", "label", "asks")
                .distinct()
                .join(texts, "node")
            )
            return tiles.groupBy("tile").applyInArrow(
                lambda tile: self._confirm(tile), _EDGE_SCHEMA
            )

        roots = connected_components(find_edges(_assign_initial_tiles(groups)))
        if not groups.figures["split"]:
            return roots
        return connected_components(
            roots.frame.union(
                find_edges(_assign_probe_tiles(groups.frame.where("parts > 1"), roots))
            )
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, self.words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        bands = list_array(
            self.banding.keys(shingles, offsets).ravel(),
            np.arange(len(offsets)) * self.banding.bands,
        )
        columns = [pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), bands]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])

    def _confirm(self, tile: pa.Table) -> pa.Table:
        """Return enough edges between labels to connect each probe node (``asks``) to all its verified matches."""
        shingles, offsets = shingle_sets(tile["text"], self.words)
        sizes = np.diff(offsets)
        bitmaps = _shared_bitmaps(shingles, offsets)
        bands = self.banding.keys(shingles, offsets)
        labels = np.column_stack(
            [field.to_numpy() for field in tile["label"].flatten()]
        )
        _, first_indices, inverse = np.unique(
            labels, axis=0, return_index=True, return_inverse=True
        )
        components = first_indices[inverse]
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            candidates = np.flatnonzero(components != components[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            overlaps = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlaps
                >= self.percent * (sizes[candidates] + sizes[row] - overlaps)
            ]
            components[np.isin(components, components[matches])] = components[row]
        relabelled = first_indices[components[first_indices] != first_indices]
        return pa.table(
            {
                "a": tile["label"].take(relabelled),
                "b": tile["label"].take(components[relabelled]),
            }
        )


def _shared_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in at least two sets."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    bits = np.cumsum(counts > 1)[inverse[is_shared]]
    bitmaps = np.zeros((len(offsets) - 1, bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (parent_indices(offsets)[is_shared], bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def _build_candidate_groups(nodes: DataFrame) -> BoundedFrame:
    """Pair each node with the ``leader`` of each of its shared buckets, adding the group's ``load`` and ``parts``."""
    postings = nodes.selectExpr(
        "node", f"n_shingles + {NODE_WEIGHT} AS weight", "explode(bands) AS band"
    )
    bucket_sizes = postings.groupBy("band").agg(F.count("*").alias("size"))
    buckets = materialize(bucket_sizes.where("size > 1"))
    hot_buckets = materialize(buckets.frame.where(F.col("size") > HOT_BUCKET))
    non_skewed = join_lookup(postings, hot_buckets, ["band"], "left_anti").join(
        buckets.broadcast_if_small(), "band"
    )
    by_node = non_skewed.unionByName(
        join_lookup(postings, hot_buckets, ["band"])
    ).groupBy("node", "weight")
    candidates = materialize(
        by_node.agg(
            F.sum("size").alias("meetings"), F.collect_list("band").alias("bands")
        )
    ).frame

    postings = candidates.select("node", "meetings", F.explode("bands").alias("band"))
    leaders = materialize(
        postings.groupBy("band").agg(
            F.expr("max(struct(meetings, node)).node AS leader")
        )
    )
    node_leaders = (
        join_lookup(postings, leaders, ["band"]).select("node", "leader").distinct()
    )
    members = materialize(
        node_leaders.join(candidates.select("node", "weight"), "node")
    ).frame
    groups = join_lookup(
        members, materialize(_compute_group_loads(members)), ["leader"]
    )
    return materialize(
        groups, weight="coalesce(sum(weight), 0)", split="count_if(parts > 1)"
    )


def _compute_group_loads(members: DataFrame) -> DataFrame:
    n_partitions = F.least(F.ceil(F.sum("weight") / TILE_WEIGHT), F.count("*"))
    return members.groupBy("leader").agg(
        F.sum("weight").alias("load"), n_partitions.alias("parts")
    )


def _assign_initial_tiles(groups: BoundedFrame) -> DataFrame:
    partition = F.explode(
        F.when(F.expr("node = leader"), _all_partition_ids("parts")).otherwise(
            F.array(_hash_partition_id("parts"))
        )
    )
    shared_tile = F.pmod(
        F.xxhash64("leader"), F.lit(groups.figures["weight"] // TILE_WEIGHT + 1)
    )
    tile = F.when(F.col("load") * 8 < TILE_WEIGHT, shared_tile).otherwise(
        F.xxhash64("leader", "part")
    )
    return groups.frame.withColumn("part", partition).select(
        tile.alias("tile"), "node", *named(label="node", asks="true")
    )


def _assign_probe_tiles(members: DataFrame, roots: BoundedFrame) -> DataFrame:
    """Assign one tile per combination of group partition and probe block, labelling nodes by component.

    Probe nodes are those not yet connected to their group's leader.
    """
    with_roots = join_lookup(
        members.select("node", "leader", "weight", "parts"), roots, ["node"], "left"
    )
    labelled = materialize(
        with_roots.withColumn("label", F.coalesce("root", "node"))
    ).frame
    leader_labels = materialize(
        labelled.where("node = leader").select("leader", "label")
    )
    probes = materialize(
        join_lookup(labelled, leader_labels, ["leader", "label"], "left_anti")
    ).frame
    block_counts = materialize(
        _compute_group_loads(probes).selectExpr("leader", "parts AS blocks")
    )

    def assign_tiles(
        nodes: DataFrame, partition: Column, block: Column, is_probe: bool
    ) -> DataFrame:
        grid = (
            join_lookup(nodes, block_counts, ["leader"])
            .withColumn("part", partition)
            .withColumn("block", block)
        )
        return grid.withColumns(
            {"tile": F.xxhash64("leader", "part", "block"), "asks": F.lit(is_probe)}
        )

    targets = assign_tiles(
        labelled,
        _hash_partition_id("parts"),
        F.explode(_all_partition_ids("blocks")),
        is_probe=False,
    )
    return targets.unionByName(
        assign_tiles(
            probes,
            F.explode(_all_partition_ids("parts")),
            _hash_partition_id("blocks"),
            is_probe=True,
        )
    )


def _hash_partition_id(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _all_partition_ids(count: str) -> Column:
    return F.expr(f"sequence(0L, {count} - 1)")
