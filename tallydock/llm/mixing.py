"""Mix data sources to target weights using fixed-length token blocks.

Each source's documents are concatenated in a seeded order and split into equal-length blocks. A ``Schedule`` assigns
a block to each output slot, and an equi-join on the block index fills the slots. These steps use only per-document
metadata; text is shuffled only when requested. Tokens are whitespace-delimited words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.sql import named
from tallydock.llm.identity import document_key, pack_with_key, unpack_with_text
from tallydock.llm.mixing_plan import SLOT_SCHEMA, Schedule, capped_targets
from tallydock.llm.tasks import ship_package
from tallydock.runtime.scratch import BoundedFrame, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PADDED_WORD_PATTERN = rf"[\x20\x09-\x0D]*+{_WORD_PATTERN}[\x20\x09-\x0D]*"
_BUCKET_ROWS = 1024
_MAX_BUCKET_BITS = 20


@dataclass(frozen=True)
class Mixture:
    """A data mixture, with usage, block-level and document-level views.

    Attributes:
        placed: Every input row with its source's statistics and its word ``offset`` within that source.
        pieces: The word range [``first``, ``past``) that a document contributes to one ``slot`` of a ``shard``.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and number of words ``taken``, with its source's ``source_size`` and ``target``."""
        taken_df = self.pieces.groupBy("number", "offset", "size").agg(
            F.expr("sum(past - first) AS taken")
        )
        usage_df = self.placed.join(taken_df, ["number", "offset", "size"], "left")
        return usage_df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per output block, with its ``shard``, ``slot``, ``source`` and ``words``."""
        by_document_df = self.pieces.groupBy("doc").agg(
            F.collect_list(F.struct("shard", "slot", "offset", "first", "past")).alias(
                "pieces"
            )
        )
        tokenized_df = self._with_rows(by_document_df).select(
            "row.source", "pieces", _tokenize(_WORD_PATTERN).alias("words")
        )
        sliced_df = tokenized_df.selectExpr(
            "source",
            """inline(transform(pieces, p -> struct(
                p.shard, p.slot, struct(p.offset, slice(words, p.first + 1, p.past - p.first) AS words) AS part)))""",
        )
        words = F.flatten(F.array_sort(F.collect_list("part"))["words"])
        return sliced_df.groupBy("shard", "slot", "source").agg(words.alias("words"))

    def documents(self, placed: bool = False) -> DataFrame:
        """Return the mixture in the input schema, with a row each time a document or contiguous span is sampled.

        A span keeps its document's id and has its own text and ``n_chars``. If ``placed`` is set, it also gets
        ``copy``, its zero-based index within the document, and the first ``shard`` and ``slot`` it was assigned to.
        """
        doc_window = Window.partitionBy("doc").orderBy("offset", "epoch", "first")
        is_contiguous = F.lag(F.array("offset", "epoch", "past")).over(
            doc_window
        ) == F.array("offset", "epoch", "first")
        runs_df = self.pieces.withColumn("opens", ~is_contiguous).withColumn(
            "run", F.count_if("opens").over(doc_window)
        )
        spans_df = runs_df.groupBy("doc", "run", "size").agg(
            *named(
                first="min(first)",
                past="max(past)",
                place="min(struct(shard, slot, run AS copy))",
            )
        )
        joined_df = self._with_rows(spans_df)
        for name in ("copy", "shard", "slot") if placed else ():
            joined_df = joined_df.withColumn(
                "row", F.col("row").withField(name, F.col("place")[name])
            )
        word_count = F.col("past") - F.col("first")
        span_text = F.array_join(
            F.slice(_tokenize(_PADDED_WORD_PATTERN), F.col("first") + 1, word_count), ""
        )
        return unpack_with_text(
            joined_df,
            F.when(word_count == F.col("size"), F.col("row.text")).otherwise(span_text),
        )

    def _with_rows(self, by_document_df: DataFrame) -> DataFrame:
        return by_document_df.join(
            pack_with_key(self.docs, "source").dropDuplicates(["doc"]), "doc"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    total: int | None = None,
    max_epochs: int = 3,
    block_length: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
    max_sources: int = 1_000_000,
) -> Mixture:
    """Mix the ``text`` of ``docs`` so that each ``source`` contributes exactly its target word count.

    A null source is treated as a separate source. Text that is null or has no words has size 0 and is never sampled.
    Duplicate rows and ids count as separate documents. The result is independent of row order, partitioning and
    other columns. A very long text spans multiple blocks, and empty input produces an empty mixture.

    Args:
        weights: A mapping from source to weight, where missing sources have weight 0, or a sequence that is cycled
            over the sources sorted by name, nulls last.
        total: Number of words to sample. Defaults to the total word count of the input.
        max_epochs: Maximum number of times a word is sampled. A source's shortfall is redistributed by weight.
        max_sources: Maximum number of sources allowed, since every task holds the sizes and quotas of all sources.
    """
    spark = docs.sparkSession
    ship_package(spark)
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            document_key("source").alias("doc"),
            word_count.alias("size"),
        )
    )

    names, sizes = _source_sizes(doc_sizes.frame, max_sources)
    source_weights = (
        [weights.get(name, 0) for name in names]
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    total = sum(sizes) if total is None else total
    targets = capped_targets(
        sizes, list(islice(source_weights, len(names))), total, max_epochs
    )
    columns = [names, range(len(names)), sizes, [float(target) for target in targets]]
    types = {
        "name": pa.string(),
        "number": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
    sources_df = spark.createDataFrame(pa.table(columns, schema=pa.schema(types)))
    enriched_docs = doc_sizes.narrow(
        lambda df: df.join(F.broadcast(sources_df), F.expr("source <=> name")).drop(
            "name"
        )
    )
    offsets_df = materialize(_with_source_offsets(enriched_docs, seed)).frame

    target_tokens = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), target_tokens, block_length, shard_blocks, seed
    )

    def generate_slots(
        shard_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            schedule.slots,
            chain.from_iterable(batch["id"].to_pylist() for batch in shard_batches),
        )

    block_expr = f"explode(sequence(offset div {block_length}, (offset + size - 1) div {block_length})) AS block"
    doc_blocks_df = offsets_df.where("size > 0").selectExpr(
        "doc", "number", "offset", "size", block_expr
    )
    # Force a sort-merge join: Spark estimates the slots' size from the shard count and would broadcast them.
    slots_df = (
        spark.range(schedule.n_shards)
        .mapInArrow(generate_slots, SLOT_SCHEMA)
        .hint("shuffle_merge")
    )
    joined_df = slots_df.join(doc_blocks_df, ["number", "block"])
    block_start = F.col("block") * block_length - F.col("offset")
    bounds = {
        "first": F.greatest(block_start, F.lit(0)),
        "past": F.least(block_start + F.col("length"), "size"),
    }
    return Mixture(
        docs,
        offsets_df,
        joined_df.withColumns(bounds).where("past > first").drop("block", "length"),
    )


def _source_sizes(
    doc_sizes_df: DataFrame, max_sources: int
) -> tuple[list[str | None], list[int]]:
    totals = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    )
    if totals.rows > max_sources:
        raise ValueError(
            f"{totals.rows} sources are too many to weigh; group them, or raise max_sources"
        )
    rows = sorted(
        totals.frame.collect(), key=lambda row: (row.source is None, row.source)
    )
    return [row.source for row in rows], [row.size for row in rows]


def _with_source_offsets(docs: BoundedFrame, seed: int) -> DataFrame:
    """Add ``offset``, a running total per source. It is computed within and then across hash buckets, so that a large
    source is distributed over many tasks.
    """
    bucket_bits = min(
        max(1, (docs.rows // _BUCKET_ROWS).bit_length()), _MAX_BUCKET_BITS
    )
    doc_hash = F.xxhash64("doc", F.lit(seed))
    bucketed_df = docs.frame.withColumn(
        "bucket", F.shiftright(doc_hash, 64 - bucket_bits)
    )
    totals_df = bucketed_df.groupBy("number", "bucket").agg(F.sum("size").alias("size"))
    bucket_offset = _preceding_size_sum(Window.partitionBy("number").orderBy("bucket"))
    offset_in_bucket = _preceding_size_sum(
        Window.partitionBy("number", "bucket").orderBy(doc_hash, "doc")
    )
    joined_df = bucketed_df.join(
        totals_df.select("number", "bucket", bucket_offset.alias("base")),
        ["number", "bucket"],
    )
    return joined_df.withColumn("offset", F.col("base") + offset_in_bucket).drop(
        "bucket", "base"
    )


def _preceding_size_sum(window) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")


def _tokenize(pattern: str) -> Column:
    return F.regexp_extract_all("row.text", F.lit(pattern), 0)
