"""Compare jobs that cannot be expressed in SQL against a row-by-row reference model on the sample tables."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
import regex
from tallydock.plans import attachments, maintenance
from tests.helpers import assert_same_rows, losing_shuffles, collect_rows, run_job
from tests.model import flat_jobs, other_jobs
from tests.model.landing import read_rows

MODELS = {**vars(flat_jobs), **vars(other_jobs)}


def test_load_recovers_from_lost_shuffle_output(spark, sample, area):
    with losing_shuffles(spark):
        rows = collect_rows(run_job("load_replace_partitions", spark, sample))
    assert_same_rows(rows, flat_jobs.load_replace_partitions(area))


def test_history_run_ids_follow_file_order(spark, sample, area):
    rows = collect_rows(run_job("load_history_runs", spark, sample))
    assert_same_rows([row[:-2] for row in rows], flat_jobs.load_history_runs(area))
    runs = sorted(
        {(run_id, load_time, file_id) for file_id, *_, run_id, load_time in rows}
    )
    loaded_file_ids = [
        load.file.file_id
        for load in area.flat_of("gl_archive")
        if load.status == "ok" and load.valid
    ]
    assert [file_id for _, _, file_id in runs] == loaded_file_ids
    assert all(run_id and load_time for run_id, load_time, _ in runs)


def test_attachments_are_copied_to_their_locations(spark, sample, area, lake):
    attachments.ingest_attachments(spark, sample, lake=lake)
    rows = collect_rows(run_job("ingest_attachments", spark, sample, lake=lake))
    assert_same_rows([row[:-1] for row in rows], flat_jobs.ingest_attachments(area))

    documents = lake.table("claim_document_documents")
    source_docs = flat_jobs.documents(area)
    copies = collect_rows(documents.read(), "site_id", "biz_dt", "reference", "content")
    assert all(
        content == source_docs[("claim_document", site, day), name][1]
        for site, day, name, content in copies
    )
    stored_locations = [
        f"{documents.latest().folder.path}/site_id={site}/biz_dt={day}#{name}"
        for site, day, name, _ in copies[:1]
    ]
    location_counts = Counter(row[-1] for row in rows if row[4] != "missing")
    assert len(location_counts) == len(copies) and set(stored_locations) <= set(
        location_counts
    )
    linked_df = lake.table("claim_document_linked").read()
    location_rows = collect_rows(
        linked_df, *[name for name in linked_df.columns if name.endswith("_location")]
    )
    assert (
        Counter(location for row in location_rows for location in row if location)
        == location_counts
    )


def test_every_routed_document_is_indexed_or_flagged(spark, sample, area):
    expected, versions = [], flat_jobs.get_latest_stored_versions(area)
    for key, (_, file_type, route) in flat_jobs.resolve_document_routes(area).items():
        state, passages = flat_jobs.extract_stored_text(versions.get(key), file_type)
        terms = Counter()
        for passage in passages:
            terms.update(
                ("word", word.lower())
                for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", passage)
            )
            terms.update(
                ("match", match[0])
                for match in regex.finditer(route["regex"] or "", passage, regex.A)
                if match[0]
            )
        metadata = (
            route["collection"],
            versions[key].document_id if key in versions else None,
            state,
        )
        expected += [
            (*key, *term, *metadata, count)
            for term, count in (terms or {("none", ""): 0}).items()
        ]
    assert_same_rows(run_job("index_attachment_text", spark, sample), expected)
    assert {row[3] for row in expected} == {"word", "match", "none"}


def test_duration_quantiles_are_within_rank_error_tolerance(spark, sample):
    feed_by_run = {
        run.proc_instance_id: run.feed_id for run in read_rows(sample, "run_log")
    }
    durations = defaultdict(list)
    for stage in read_rows(sample, "stage_log"):
        has_valid_duration = (
            stage.started_at and stage.ended_at and stage.ended_at >= stage.started_at
        )
        if (
            has_valid_duration
            and stage.status == "S"
            and stage.proc_instance_id in feed_by_run
        ):
            seconds = int((stage.ended_at - stage.started_at).total_seconds())
            durations[feed_by_run[stage.proc_instance_id], stage.stage_id].append(
                seconds
            )
    rows = collect_rows(run_job("stage_duration_quantiles", spark, sample))
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values), max(values)) for key, values in durations.items()],
    )
    for feed_id, stage_id, count, _, *estimates in rows:
        ranked = list(enumerate(sorted(durations[feed_id, stage_id]), 1))
        for quantile, estimate in zip((0.5, 0.95), estimates):
            assert any(
                value == estimate and abs(rank - quantile * count) <= 0.01 * count + 1
                for rank, value in ranked
            )


def test_snapshot_uses_latest_successful_run_as_of_business_date(spark, sample):
    postings, latest_postings = defaultdict(list), {}
    for row in read_rows(sample, "ledger_postings"):
        postings[row.site_id, row.biz_dt, row.proc_instance_id].append(row)
    for run in sorted(
        read_rows(sample, "run_log"),
        key=lambda run: (run.started_at or datetime.min, run.proc_instance_id),
    ):
        if (run.feed_id, run.status) == ("ledger_postings", "S"):
            latest_postings[run.site_id, run.biz_dt] = postings[
                run.site_id, run.biz_dt, run.proc_instance_id
            ]
    expected = []
    for entry in read_rows(sample, "business_calendar"):
        if (entry.src_sys_cd, entry.freq_cd) == ("GLX", "D") and entry.curr_biz_dt:
            days = [
                day
                for (site, day), rows in latest_postings.items()
                if site == entry.site_id and rows
            ]
            source_date = max(
                (day for day in days if day <= entry.curr_biz_dt), default=None
            )
            for row in latest_postings.get((entry.site_id, source_date), ()):
                text = row.narrative and re.sub(
                    "[\U00010000-\U0010ffff]", "  ", row.narrative
                )
                text = text and re.sub(r"[\x1a\u0378\ufffd-\uffff]", " ", text)
                fields = (
                    row.posting_id,
                    row.account_no,
                    row.amount,
                    row.currency,
                    row.value_ts,
                    text,
                )
                expected.append(
                    (
                        row.site_id,
                        entry.curr_biz_dt,
                        source_date,
                        *fields,
                        row.proc_instance_id,
                    )
                )
    rows = collect_rows(run_job("publish_warehouse_snapshot", spark, sample))
    assert_same_rows([row[:-2] for row in rows], expected)
    assert all(row[-2] and row[-1] for row in rows)


def test_compaction_preserves_rows_and_is_idempotent(spark, sample, lake):
    ledger = read_rows(sample, "ledger_postings")
    runs = defaultdict(set)
    for row in ledger:
        runs[row.site_id, row.biz_dt].add(row.proc_instance_id)
    rows = collect_rows(run_job("compact_run_partitions", spark, sample, lake))
    source_rows = [
        (
            r.site_id,
            r.biz_dt,
            r.posting_id,
            r.account_no,
            r.amount,
            r.narrative,
            r.proc_ts,
        )
        for r in ledger
    ]
    assert_same_rows(
        [row[:-1] for row in rows], [(*row, len(runs[row[:2]])) for row in source_rows]
    )
    new_runs = {(row[:2], row[-1]) for row in rows}
    assert len(new_runs) == len(runs)
    assert all(
        {run} == runs[key] if len(runs[key]) == 1 else run > max(runs[key])
        for key, run in new_runs
    )

    table = lake.table("ledger_postings.by_proc_instance_id")
    compacted_batch_id = table.latest().batch_id
    assert maintenance.compact_runs(lake, table).frame.isEmpty()
    assert table.latest().batch_id == compacted_batch_id


def test_upserts_default_retention_policies(spark, sample, lake):
    defaults = {
        (feed.feed_id, feed.src_sys_cd, site, tier): (
            "G",
            retention_value,
            feed.tbl_nm + suffix,
            "Y",
        )
        for feed in read_rows(sample, "feeds")
        if feed.proc_type == 21 and feed.feed_state != "draft"
        for site in filter(None, feed.sites or ())
        for tier, retention_value, suffix in (
            ("staging", 7, "_stg"),
            ("curated", 1830, ""),
        )
    }
    expected, matched_keys = [], set()
    for row in read_rows(sample, "retention_policies"):
        key, values, action = (
            (row.feed_id, row.src_sys_cd, row.site_id, row.tier),
            None,
            "kept",
        )
        if key in defaults and None not in key:
            values, action = defaults[key], "updated"
            matched_keys.add(key)
        retention_type, retention_value, table, purge_flag = values or (
            row.retn_typ,
            row.retn_val,
            row.tbl_nm,
            row.purge_flg,
        )
        expected.append(
            (
                row.purge_id,
                *key,
                retention_type,
                retention_value,
                row.tbl_type,
                row.roll_val,
                table,
                purge_flag,
                action,
            )
        )
    expected += [
        (None, *key, *v[:2], None, None, *v[2:], "inserted")
        for key, v in defaults.items()
        if key not in matched_keys
    ]

    rows = collect_rows(run_job("upsert_retention_policies", spark, sample, lake))
    assert_same_rows([row[1:] for row in rows], expected)
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert all(previous_id in (None, purge_id) for purge_id, previous_id, *_ in rows)
