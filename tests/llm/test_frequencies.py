from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import frequencies, routing
from tallydock.llm.arrays import list_array
from tallydock.llm.frequencies import map_with_frequencies
from tallydock.llm.shingles import shingle_sets
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize("buckets", [1, 4, 5, 16, 17, 64, 100])
def test_routes_reach_target_bucket_with_bounded_fan_out(monkeypatch, buckets):
    monkeypatch.setattr(routing, "FAN_OUT", 4)
    hops = routing.plan_hops(buckets)
    targets = np.arange(hops[0].stations)
    for origin in range(0, 300, 7):
        locations = np.full(len(targets), origin)
        for hop in hops:
            senders, locations = locations, hop.station(targets, locations)
            assert (
                max(
                    Counter(
                        sender for sender, _ in set(zip(senders, locations))
                    ).values()
                )
                <= 4
            )
        assert len(targets) >= buckets and list(locations) == list(targets)


def test_request_batches_scale_linearly_with_input_and_counts_are_correct(
    spark, monkeypatch
):
    monkeypatch.setattr(routing, "FAN_OUT", 6)
    monkeypatch.setattr(frequencies, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(frequencies, "BUCKET_KEYS", 4000)
    batch_counts = []
    original_answers = frequencies._answers

    def spy_on_answers(requests_df, hops):
        batch_counts.append(requests_df.count())
        return original_answers(requests_df, hops)

    def get_key_levels(chunk, lookup_frequency):
        keys, offsets = shingle_sets(chunk["text"], 1)
        columns = {"keys": keys.view(np.int64), "levels": lookup_frequency(keys)}
        return pa.table(
            {name: list_array(values, offsets) for name, values in columns.items()}
        )

    monkeypatch.setattr(frequencies, "_answers", spy_on_answers)
    for n_texts, n_hops in ((150, 2), (900, 3)):
        batch_counts.clear()
        docs = documents(
            spark, [(n, generate_text(100, n % (n_texts - 20))) for n in range(n_texts)]
        )
        result_rows = map_with_frequencies(
            docs.selectExpr("doc_id", "binary(text) AS text"),
            lambda chunk: shingle_sets(chunk["text"], 1)[0],
            get_key_levels,
            "keys array<bigint>, levels array<int>",
            bytes_per_key=1,
        ).collect()
        counts = Counter(key for row in result_rows for key in row["keys"])
        assert all(
            row.levels == [(counts[key] - 1).bit_length() for key in row["keys"]]
            for row in result_rows
        )
        assert len(batch_counts) == n_hops and max(batch_counts) < 1.5 * n_texts
