"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Signature trees find the matching pairs. Spark co-locates every candidate pair in a *tile*, a bounded collection of
sets from which one task builds one tree:

1. Prefix filtering: shingles are ordered by corpus frequency, and matching sets must share one of their rarest
   shingles, the *prefix*. Sets with no shared prefix shingle are pruned, and identical sets collapse into one *node*.
2. A node's *anchor* is the lowest node id it shares a prefix shingle with. Nodes with the same anchor share a tile. A
   skewed anchor is split across tiles, with a few nodes replicated to two tiles so that its components connect.
3. Nodes then *probe* the other groups they share a prefix shingle with. By now a large component is a single group
   and does not probe itself, so a large cluster of near duplicates is never compared pairwise.

Nothing is sampled or capped. The result is exact except for collisions of 64-bit shingle hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import sums
from tallydock.llm.components import connected_components
from tallydock.llm.frequencies import FrequencyLookup, map_with_frequencies
from tallydock.llm.identity import DOCUMENT_KEY_TYPE, document_key, pack_with_key
from tallydock.llm.lookups import join_lookup
from tallydock.llm.shingles import shingle_sets
from tallydock.llm.signature_tree import SignatureTree
from tallydock.llm.tasks import to_valid_utf8
from tallydock.runtime.scratch import BoundedFrame, materialize

# A node's weight is its shingle count plus a constant, which bounds both the number and size of sets in a tile.
TILE_WEIGHT = 1 << 18
NODE_WEIGHT = 128

_BRIDGES_PER_TILE = 8
_MIN_NODES_PER_TILE = 4
_SHINGLE_SET_SCHEMA = f"""doc_id bigint, doc {DOCUMENT_KEY_TYPE}, node bigint, n_shingles bigint, tight boolean, digest binary,
    prefix array<bigint>, text binary"""


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Two documents match if their sets of ``words``-word shingles have a similarity of at least ``percent``. Texts that
    are null or have no words match nothing. Rows with duplicate ids are evaluated independently on their own text.
    Null ids sort last. Very long texts need about 15 bytes of memory per input byte. Other columns are ignored, and
    empty input yields empty output.
    """
    return (
        _JaccardJoin(words, percent)
        .components(docs)
        .selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each ``near_duplicate_groups`` component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    representatives = (
        _JaccardJoin(words, percent)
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


def similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, representing documents with identical shingle sets by their lowest id.

    Returns the pairs of representatives (``left_id``, ``right_id``) and every row's ``doc_id`` with its ``class_id``.
    A cluster of n near duplicates has about n * n / 2 pairs; ``near_duplicate_groups`` avoids enumerating them.
    """
    join = _JaccardJoin(words, percent)
    sets, nodes, members = join.candidates(docs)
    groups = members.selectExpr(
        "node",
        "weight",
        "prefix",
        "node AS label",
        "anchor AS group",
        "true AS unsettled",
    )
    pairs = join.in_tiles(sets, _assign_probe_tiles(groups), every_link=True).distinct()
    for side in "ab":
        pairs = join_lookup(
            pairs,
            nodes.select(
                F.col("node").alias(side), F.col("first").alias(f"{side}_doc")
            ),
            [side],
        )
    id_pairs = pairs.selectExpr(
        "least(a_doc, b_doc).doc_id AS left_id",
        "greatest(a_doc, b_doc).doc_id AS right_id",
    )
    return id_pairs, _with_representative(sets, nodes).selectExpr(
        "doc_id", "first.doc_id AS class_id"
    )


@dataclass(frozen=True)
class _JaccardJoin:
    words: int
    percent: int

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return every row with ``first``, the key and id of its component's representative document."""
        sets, nodes, members = self.candidates(docs)
        labelled = materialize(
            self._relabel(
                sets,
                members.withColumn("label", F.col("node")),
                _assign_anchor_tiles(members),
            )
        ).frame
        probe_assignments = _assign_probe_tiles(_assign_groups(labelled))
        if probe_assignments.rows:
            labelled = self._relabel(sets, labelled, probe_assignments)
        labels = nodes.frame.select("node", "digest", "first").join(
            labelled.select("node", "label"), "node", "left"
        )
        labels = materialize(
            labels.selectExpr("digest", "first", "coalesce(label, node) AS label")
        )
        representatives = materialize(
            labels.frame.groupBy("label").agg(F.min("first").alias("first"))
        )
        return _with_representative(
            sets,
            labels.narrow(
                lambda df: join_lookup(df.drop("first"), representatives, ["label"])
            ),
        )

    def candidates(self, docs: DataFrame) -> tuple[DataFrame, BoundedFrame, DataFrame]:
        """Return per-row set metadata, all nodes, and the nodes sharing a prefix shingle with anchor and tile count."""
        text = to_valid_utf8("text").cast("binary").alias("text")
        rows = docs.select(
            F.col("doc_id").cast("bigint"), document_key().alias("doc"), text
        )
        sets = materialize(
            map_with_frequencies(
                rows,
                self._shingles,
                self._describe,
                _SHINGLE_SET_SCHEMA,
                bytes_per_key=6,
            )
        ).frame
        by_digest = sets.where("digest IS NOT NULL").groupBy(
            "digest", "tight", "n_shingles"
        )
        first_doc = F.min(F.struct("doc", "doc_id")).alias("first")
        nodes = materialize(
            by_digest.agg(
                F.min("node").alias("node"),
                first_doc,
                F.any_value("prefix", True).alias("prefix"),
            )
        )

        postings = nodes.frame.select("node", F.explode("prefix").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("anchor"), F.count("*").alias("holders")
        )
        shared_shingles = materialize(
            shingle_stats.where("holders > 1").drop("holders")
        )
        anchors = (
            join_lookup(postings, shared_shingles, ["shingle"])
            .groupBy("node")
            .agg(F.min("anchor").alias("anchor"))
        )
        weighted_nodes = nodes.frame.selectExpr(
            "node", "tight", "prefix", f"n_shingles + {NODE_WEIGHT} AS weight"
        )
        members = materialize(weighted_nodes.join(anchors, "node")).frame
        return (
            sets,
            nodes,
            join_lookup(
                members,
                materialize(_compute_group_loads(members, "anchor")),
                ["anchor"],
            ),
        )

    def in_tiles(
        self, sets: DataFrame, assignments: BoundedFrame, every_link: bool = False
    ) -> DataFrame:
        """Return edges between labels of matching nodes in each tile: all edges, or enough to preserve connectivity."""

        def join_tile(tile):
            tile = tile.sort_by([("seat", "ascending"), ("weight", "ascending")])
            tree = SignatureTree(*shingle_sets(tile["text"], self.words))
            labels = tile["label"].to_numpy()
            if not every_link:
                return pa.table(
                    {"a": tree.merge_groups(self.percent, labels), "b": labels}
                )
            left, right = (labels[indices] for indices in tree.links(self.percent))
            return pa.table(
                {"a": np.minimum(left, right), "b": np.maximum(left, right)}
            )

        # Pack small groups into shared tiles; the signature tree keeps them separate.
        shared_tile = F.pmod(
            "seat", F.lit((assignments.figures["weight"] or 0) // TILE_WEIGHT + 1)
        )
        tile = F.when(F.col("load") * 8 < TILE_WEIGHT, shared_tile).otherwise(
            F.col("seat")
        )
        tiled_nodes = assignments.frame.withColumn("tile", tile).join(
            sets.select("node", "text").dropna(), "node"
        )
        return (
            tiled_nodes.groupBy("tile")
            .applyInArrow(join_tile, "a bigint, b bigint")
            .where("a != b")
        )

    def _relabel(
        self, sets: DataFrame, labelled: DataFrame, assignments: BoundedFrame
    ) -> DataFrame:
        roots = connected_components(self.in_tiles(sets, assignments)).select(
            F.col("node").alias("label"), "root"
        )
        with_roots = join_lookup(labelled, roots, ["label"], "left")
        return with_roots.withColumn("label", F.coalesce("root", "label")).drop("root")

    def _shingles(self, chunk: pa.Table) -> np.ndarray:
        return shingle_sets(chunk["text"], self.words)[0]

    def _describe(self, chunk: pa.Table, frequency: FrequencyLookup) -> pa.Table:
        """Compute shingle set metadata for each row in a chunk.

        Only sets that could match get a digest, and only the chunk's first row per digest keeps its prefix and text.
        A set is ``tight`` if enough of its shingles occur elsewhere for it to be the smaller set of a matching pair.
        """
        shingles, offsets = shingle_sets(chunk["text"], self.words)
        log_counts = frequency(shingles)
        sizes = np.diff(offsets)
        n_unique = sums((log_counts == 0).astype(np.int64), offsets)
        prefix_sizes = np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)
        digests = [None] * len(chunk)
        prefixes = [None] * len(chunk)
        text_indices = [None] * len(chunk)
        seen = set()
        for row in np.flatnonzero(prefix_sizes > n_unique):
            row_slice = slice(offsets[row], offsets[row + 1])
            digests[row] = xxhash.xxh3_128_digest(shingles[row_slice])
            if digests[row] not in seen:
                seen.add(digests[row])
                rarest = np.argsort(log_counts[row_slice], kind="stable")[
                    n_unique[row] : prefix_sizes[row]
                ]
                prefixes[row], text_indices[row] = (
                    shingles[row_slice][rarest].view(np.int64),
                    row,
                )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "doc": chunk["doc"],
                "node": (chunk["chunk"][0].as_py() << 32) + np.arange(len(chunk)),
                "n_shingles": sizes,
                "tight": (100 + self.percent) * (sizes - n_unique)
                >= 2 * self.percent * sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "text": chunk["text"].take(pa.array(text_indices, pa.int64())),
            }
        )


def _compute_group_loads(nodes: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's total weight and the number of tiles to split it across."""
    n_tiles = F.least(
        F.ceil(F.sum("weight") / TILE_WEIGHT),
        F.ceil(F.count("*") / _MIN_NODES_PER_TILE),
    )
    return nodes.groupBy(group_col).agg(
        F.sum("weight").alias("load"), n_tiles.alias("parts")
    )


def _assign_anchor_tiles(members: DataFrame) -> BoundedFrame:
    """Assign nodes to tiles by anchor. If an anchor is split, replicate some nodes to bridge its tiles."""
    is_bridge = f"parts > 1 AND pmod(xxhash64(node, 2), {TILE_WEIGHT}) < {_BRIDGES_PER_TILE} * weight"
    replicated = members.selectExpr(
        "*", f"explode(if({is_bridge}, array(0, 1), array(0))) AS draw"
    )
    tile_key = "xxhash64(anchor, pmod(xxhash64(node, draw), parts)) AS seat"
    return materialize(
        replicated.selectExpr("node", "node AS label", "weight", "load", tile_key),
        weight="sum(weight)",
    )


def _assign_groups(labelled: DataFrame) -> DataFrame:
    """Group each node by its component if that component is large, otherwise by its anchor.

    The ``tight`` nodes of a split anchor form a separate group, the only kind that may have undiscovered internal edges.
    """
    large_components = materialize(
        _compute_group_loads(labelled, "label")
        .where("parts > 1")
        .selectExpr("label", "true AS large")
    )
    needs_self_join = "large IS NULL AND parts > 1 AND tight"
    group_expr = (
        f"if(large, label * 3 + 2, anchor * 3 + int({needs_self_join})) AS group"
    )
    flagged = join_lookup(labelled, large_components, ["label"], "left")
    return flagged.selectExpr(
        "node",
        "weight",
        "prefix",
        "label",
        group_expr,
        f"{needs_self_join} AS unsettled",
    )


def _assign_probe_tiles(groups: DataFrame) -> BoundedFrame:
    """Co-locate each node with every higher-weight group sharing a prefix shingle, and its own if ``unsettled``."""
    nodes = materialize(
        join_lookup(
            groups, materialize(_compute_group_loads(groups, "group")), ["group"]
        )
    ).frame
    postings = nodes.withColumn("shingle", F.explode("prefix")).drop("prefix")
    target_groups = materialize(
        postings.selectExpr("shingle", "struct(load, group, parts) AS host").distinct()
    )
    own_group = "struct(load, group, parts)"
    candidates = join_lookup(postings, target_groups, ["shingle"]).where(
        f"host > {own_group} OR host = {own_group} AND unsettled"
    )
    probe_nodes = materialize(
        candidates.select("node", "label", "weight", "host").distinct()
    ).frame
    loads = materialize(
        _compute_group_loads(probe_nodes, "host").selectExpr(
            "host", "load + host.load AS both", "parts AS guest_parts"
        )
    )

    def assign_tiles(
        df: DataFrame, target_partition: str, probe_partition: str
    ) -> DataFrame:
        grid = join_lookup(df, loads, ["host"]).selectExpr(
            "*", f"{target_partition} AS row", f"{probe_partition} AS column"
        )
        return grid.selectExpr(
            "node",
            "label",
            "weight",
            "both AS load",
            "xxhash64(host, row, column) AS seat",
        )

    target_nodes = nodes.selectExpr("node", "label", "weight", f"{own_group} AS host")
    assignments = assign_tiles(
        target_nodes,
        "pmod(xxhash64(node), host.parts)",
        "explode(sequence(0L, guest_parts - 1))",
    ).union(
        assign_tiles(
            probe_nodes,
            "explode(sequence(0L, host.parts - 1))",
            "pmod(xxhash64(node), guest_parts)",
        )
    )
    return materialize(assignments, weight="sum(weight)")


def _with_representative(sets: DataFrame, representatives: BoundedFrame) -> DataFrame:
    rows = sets.select("doc_id", "doc", "n_shingles", "digest")
    joined = join_lookup(
        rows, representatives.select("digest", "first"), ["digest"], "left"
    )
    return joined.withColumn("first", F.coalesce("first", F.struct("doc", "doc_id")))
