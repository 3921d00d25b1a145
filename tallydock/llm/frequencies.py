"""Look up the corpus-wide frequency of each text's keys (shingles, minimizers).

One row per key would shuffle many times the input size. Instead, texts are hash-partitioned into chunks of a few
megabytes. Each chunk sends each distinct key once, as five bytes, to the bucket that sums its counts, and receives one
byte in response. With many buckets, requests and responses pass through intermediate aggregators (``station``) that
merge keys from many chunks. Message volume therefore grows linearly with the input, and even a hot key found in a
third of all texts costs an aggregator at most one entry per sender.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.llm.arrays import binary_array, change_mask, flatten_bytes
from tallydock.llm.routing import Hop, plan_hops
from tallydock.llm.tasks import ship_package

CHUNK_BYTES = 4 * 1024 * 1024
BUCKET_KEYS = 1 << 21
_ROW_BYTES = 64
_REQUEST_SCHEMA = "sender bigint, station bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, station bigint, levels binary"

# Returns ceil(log2(count)) for each key. Keys with the same bucket and low 32 bits are counted together, so counts
# are approximate. They are still consistent across chunks, and 0 guarantees that a key is unique.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def map_with_frequencies(
    rows: DataFrame,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
    bytes_per_key: float,
) -> DataFrame:
    """Apply ``transform`` to each chunk and its frequency lookup, returning rows with the given ``schema``.

    Args:
        rows: Input with a binary ``text`` column. Chunks have the same columns plus the chunk id, ``chunk``.
        extract_keys: Returns a chunk's uniformly distributed 64-bit keys, one per occurrence to be counted.
        transform: Must call its second argument with exactly those keys, in any order.
        bytes_per_key: Estimated bytes of text per key. Used only to size the buckets.
    """
    ship_package(rows.sparkSession)
    total_bytes = rows.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_chunks = total_bytes // CHUNK_BYTES + 1
    hops = plan_hops(int(total_bytes / bytes_per_key) // BUCKET_KEYS + 1)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_bucketed_keys(keys: np.ndarray) -> np.ndarray:
        return hops[0].bucket(keys).view(np.uint64) << 32 | keys & np.uint64(0xFFFFFFFF)

    def request_frequencies(chunk):
        keys, counts = np.unique(
            to_bucketed_keys(extract_keys(chunk)), return_counts=True
        )
        return _build_requests(keys, counts, hops[0], chunk["chunk"][0].as_py())

    def transform_chunk(chunk, responses):
        log_counts = _levels(responses)
        result = transform(
            chunk,
            lambda keys: log_counts[
                np.unique(to_bucketed_keys(keys), return_inverse=True)[1]
            ],
        )
        return result.cast(arrow_schema)

    # Hash on row content so chunks are recomputed identically after executor loss. Both uses share one shuffle.
    chunks = rows.withColumn(
        "chunk", F.pmod(F.xxhash64(*rows.columns), F.lit(n_chunks))
    ).groupBy("chunk")
    responses = _answers(
        chunks.applyInArrow(request_frequencies, _REQUEST_SCHEMA), hops
    )
    return chunks.cogroup(responses.groupBy("sender")).applyInArrow(
        transform_chunk, schema
    )


def _answers(questions: DataFrame, hops: list[Hop]) -> DataFrame:
    """Return the responses to frequency requests already routed through the first of ``hops``."""
    hop, *remaining_hops = hops

    def sum_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, inverse = np.unique(
            flatten_bytes(requests["keys"])[0].view(_key_type(hop)), return_inverse=True
        )
        return keys, np.bincount(inverse, flatten_bytes(requests["counts"])[0]), inverse

    def build_responses(requests: pa.Table, log_counts: np.ndarray) -> pa.Table:
        by_sender = binary_array(log_counts, flatten_bytes(requests["counts"])[1])
        return requests.select(["sender", "station"]).append_column("levels", by_sender)

    def resolve_requests(requests):
        _, counts, inverse = sum_counts(requests)
        return build_responses(
            requests, np.ceil(np.log2(counts)).astype(np.uint8)[inverse]
        )

    def forward_requests(requests):
        keys, counts, _ = sum_counts(requests)
        return _build_requests(
            keys, counts, remaining_hops[0], requests["station"][0].as_py()
        )

    def relay_responses(requests, responses):
        return build_responses(requests, _levels(responses)[sum_counts(requests)[2]])

    grouped_requests = questions.groupBy("station")
    if not remaining_hops:
        return grouped_requests.applyInArrow(resolve_requests, _RESPONSE_SCHEMA)
    next_hop_responses = _answers(
        grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA), remaining_hops
    )
    return grouped_requests.cogroup(next_hop_responses.groupBy("sender")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    keys: np.ndarray, counts: np.ndarray, hop: Hop, sender: int
) -> pa.Table:
    """Build one request per aggregator from sorted keys whose high 32 bits hold the bucket id."""
    destinations = hop.station((keys >> 32).astype(np.int64), sender)
    offsets = np.append(np.flatnonzero(change_mask(destinations)), len(keys))
    return pa.table(
        {
            "sender": np.full(len(offsets) - 1, sender),
            "station": destinations[offsets[:-1]],
            "keys": binary_array(keys.astype(_key_type(hop)), offsets),
            "counts": binary_array(np.minimum(counts, 255).astype(np.uint8), offsets),
        }
    )


def _key_type(hop: Hop) -> type:
    """Return the key dtype for a hop. The last hop has one aggregator per bucket, so keys omit the bucket id."""
    return np.uint32 if hop.span == 1 else np.uint64


def _levels(responses: pa.Table) -> np.ndarray:
    return flatten_bytes(responses.sort_by("station")["levels"])[0]
