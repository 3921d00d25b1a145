from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import queries
from tallydock.llm.mixing import mix_sources
from tallydock.llm.mixing_plan import Schedule, capped_targets, permute
from tests.llm.corpora import (
    documents,
    count_document_shuffles,
    sort_rows,
    with_clashing_columns,
)


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{i}" for i in range(n_words))


ROWS = [
    *(
        (doc_id, make_numbered_words(doc_id, doc_id % 23), "large")
        for doc_id in range(100)
    ),
    (100, make_numbered_words(100, 3000), "large"),
    *(
        (doc_id, f"\t{make_numbered_words(doc_id, 30)}\n", None)
        for doc_id in range(200, 230)
    ),
    (300, "twice the same", "Small"),
    (300, "twice the same", "Small"),
    (None, "no id", "Small"),
    (301, None, "empty"),
    (302, " \n", "empty"),
]
# Sorted by name, the sources split 4,948 words with weights 5, 2, 1, 5. Two are capped at three times their size.
TARGETS = {"Small": 24, "empty": 0, "large": 2224, None: 2700}


def test_capped_source_shortfall_is_redistributed():
    assert capped_targets([10, 30, 260], [5, 2, 1], 300, 3) == [30, 90, 180]
    assert capped_targets([100, 100], [3, 1], 200, 3) == [150, 50]
    assert capped_targets([0, 5, 5], [1, 0, 1], 100, 3) == [0, 0, 15]


@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
@settings(deadline=None)
def test_permute_returns_each_index_once(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


def test_schedule_fills_shards_mixes_sources_and_meets_quotas():
    schedule = Schedule(
        np.array([100_003, 0, 9_999, 5]),
        np.array([60_001, 0, 29_997, 12]),
        10,
        500,
        seed=1,
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.n_shards))
    ).to_pandas()
    assert slots.groupby("number")["length"].sum().to_dict() == {
        0: 60_001,
        2: 29_997,
        3: 12,
    }
    assert (
        not slots.duplicated(["number", "epoch", "block"]).any()
        and not slots.duplicated(["shard", "slot"]).any()
    )
    full_shard_slots = slots[slots.shard < schedule.n_shards - 1]
    assert set(full_shard_slots.groupby("shard").size()) == {500}
    first_source_ratios = (
        (full_shard_slots.number == 0).groupby(full_shard_slots.shard).mean()
    )
    assert (
        first_source_ratios.between(0.55, 0.78).all()
        and first_source_ratios.nunique() > 1
    )
    assert slots[slots.number == 0].block.mean() == pytest.approx(5000, rel=0.05)


def test_usage_blocks_and_documents_are_consistent(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    mixture = mix_sources(docs, (5, 2, 1), block_length=16, shard_blocks=20)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    mixed_df = mixture.documents()

    sizes = [(doc_id, len((text or "").split())) for doc_id, text, _ in ROWS]
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(sizes)
    assert {row.source: row.target for row in usage} == TARGETS
    assert {
        name: sum(row.taken for row in usage if row.source == name) for name in TARGETS
    } == TARGETS
    assert all(row.taken <= 3 * row.size for row in usage)

    assert mixed_df.dtypes == docs.dtypes and count_document_shuffles(mixed_df) == 1
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    fragments = mixed_df.collect()
    assert all(
        fragment.text in texts[fragment.doc_id]
        and fragment.n_chars == len(fragment.text)
        for fragment in fragments
    )
    words_per_doc = Counter(
        fragment.doc_id for fragment in fragments for _ in fragment.text.split()
    )
    assert words_per_doc == Counter(
        row.doc_id for row in usage for _ in range(row.taken)
    )
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for fragment in fragments for word in fragment.text.split()
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 7


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(rows, n_partitions, seed):
        mixture = mix_sources(
            documents(spark, rows, n_partitions),
            {"large": 1},
            total=900,
            block_length=8,
            seed=seed,
        )
        return sort_rows(mixture.usage().collect())

    assert (
        collect_usage(ROWS, 1, seed=0)
        == collect_usage(ROWS[::-1], 5, seed=0)
        != collect_usage(ROWS, 1, seed=1)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_returns_empty_mixture(spark, rows):
    mixture = mix_sources(documents(spark, rows), (1,))
    assert [row.taken for row in mixture.usage().collect()] == [0] * len(rows)
    assert mixture.documents().collect() == []


def test_sample_corpus_sources_meet_targets(spark, sample):
    usage = queries.source_mixture(spark, sample).toPandas()
    by_source = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    assert by_source.target.sum() == pytest.approx(usage["size"].sum())


def test_blocks_match_brute_force(spark):
    rows = [row for row in ROWS if row[2] in ("large", None)]
    mixture = mix_sources(
        documents(spark, rows), [2, 1], block_length=50, shard_blocks=16
    )
    texts = {doc_id: text for doc_id, text, _ in rows}
    streams = {"large": [], None: []}
    for row in mixture.placed.orderBy("offset").collect():
        streams[row.source] += texts[row.doc_id].split()
    sizes = np.array([len(words) for words in streams.values()])
    schedule = Schedule(
        sizes, np.rint(sizes.sum() * np.array([2, 1]) / 3).astype(int), 50, 16, 0
    )
    expected = []
    for slot in (
        slot
        for shard in range(schedule.n_shards)
        for slot in schedule.slots(shard).to_pylist()
    ):
        source = list(streams)[slot["number"]]
        expected.append(
            (
                slot["shard"],
                slot["slot"],
                source,
                streams[source][50 * slot["block"] :][: slot["length"]],
            )
        )
    assert sort_rows(mixture.blocks().collect()) == sort_rows(expected)

    expected_usage = Counter(
        int(word.split(":")[0]) for *_, words in expected for word in words
    )
    assert (
        Counter(dict(mixture.usage().select("doc_id", "taken").collect()))
        == expected_usage
    )
    fragments = mixture.documents(placed=True).collect()
    blocks = {row[:2]: set(row[3]) for row in expected}
    assert len({(fragment.doc_id, fragment["copy"]) for fragment in fragments}) == len(
        fragments
    )
    assert all(
        blocks[fragment.shard, fragment.slot] & set(fragment.text.split())
        for fragment in fragments
    )


def test_exceeding_max_sources_raises_instead_of_truncating(spark):
    assert mix_sources(
        documents(spark, ROWS), [1], max_sources=4
    ).usage().count() == len(ROWS)
    with pytest.raises(ValueError, match="4 sources"):
        mix_sources(documents(spark, ROWS), [1], max_sources=3)
