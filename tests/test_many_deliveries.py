"""Tests that folder and task counts stay low for many small deliveries. All files are synthetic; some are malformed."""

import hashlib
import uuid
from contextlib import ExitStack
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext

from tallydock.catalog import Feed, Field
from tallydock.columns import RUN_ID
from tallydock.lake import store
from tallydock.lake.compaction import read_with_original_run_ids
from tallydock.lake.feed_tables import DUMP, REJECTS, STAGING, count_typed_rows
from tallydock.lake.views import load_view_definitions
from tallydock.loading import loader
from tallydock.loading.options import LoadOptions
from tallydock.plans.daily_cycle import load_due_files
from tallydock.plans.deliveries import export_deliveries
from tallydock.plans.feed_views import define_feed_views, profile_feed_views
from tallydock.plans.flat_loads import ingest_delimited_feeds, ingest_skip_malformed
from tallydock.plans.landing_area import ingest_landing_area
from tallydock.plans.maintenance import apply_purge
from tallydock.plans.sql_access import define_sql_names, profile_sql_names
from tallydock.runtime import task_files
from tallydock.runtime.folders import Folder
from tallydock.runtime.session import listing_in_few_tasks
from tallydock.sources import header_csv
from tallydock.sources.bundles import BundleReader
from tallydock.sources.drop_folder import DropFolder, scan_drop_folder
from tallydock.sources.flat_files import FlatFileReader
from tallydock.sources.landing import Landing
from tallydock.streaming.watcher import watch_folder
from tests.helpers import (
    DAY,
    LandedFile,
    assert_same_rows,
    frame,
    make_landing,
    make_payment_tables,
    collect_rows,
)
from tests.test_readers import make_bundle
from tests.test_sql_names import create_reader
from tests.test_text_files import write_files

SIX_DELIVERIES = {n: ("SG", DAY, [n]) for n in range(1, 7)}


def count_data_folders(lake, table_name):
    return len(
        {
            path.parent
            for path in Path(lake.root.path, "tables", table_name).rglob("part-*")
        }
    )


def amounts(df):
    return sorted(int(amount) for (amount,) in collect_rows(df, "amount"))


def test_runs_sharing_files_can_be_dropped_and_reloaded_individually(spark, lake):
    ingest_landing_area(spark, make_payment_tables(spark, SIX_DELIVERIES), lake=lake)
    table = lake.table("pay")
    assert (
        count_data_folders(lake, STAGING),
        count_data_folders(lake, "pay"),
        table.partitions().frame.count(),
    ) == (1, 1, 6)

    lake.publish(table.dropping(table.read().where("file_id = 2")))
    reload_tables = make_payment_tables(spark, {3: ("SG", DAY, [30])})
    ingest_landing_area(
        spark, reload_tables, lake=lake, options=LoadOptions(force=True)
    )
    assert amounts(table.read()) == [1, 4, 5, 6, 30]


def test_compaction_merges_runs_sharing_files(spark, lake):
    ingest_delimited_feeds(
        spark,
        tables := make_payment_tables(spark, SIX_DELIVERIES, compact_runs=True),
        lake=lake,
    )
    table = lake.table("pay")
    assert (count_data_folders(lake, "pay"), table.partitions().frame.count()) == (2, 1)
    assert read_with_original_run_ids(table).select(
        RUN_ID
    ).distinct().count() == 6 and amounts(table.read()) == [1, 2, 3, 4, 5, 6]
    assert collect_rows(
        export_deliveries(spark, tables, lake=lake), "control_rows"
    ) == [(1,)]


def test_purged_table_is_listed_by_date_not_by_run(spark, lake):
    files = {n: ("SG", DAY + timedelta(n % 2), [n]) for n in range(1, 7)}
    ingest_delimited_feeds(spark, make_payment_tables(spark, files), lake=lake)
    apply_purge(
        lake,
        lake.table("pay"),
        frame(spark, "site_id string, biz_dt date", [("SG", DAY)]),
    )
    retained_df = lake.table("pay").read()
    listed_folders = {
        path.rpartition("/")[0]
        for path in retained_df.inputFiles()
        if "/tables/" in path
    }
    assert len(listed_folders) == 2 and amounts(retained_df) == [1, 3, 5]


def test_view_selects_latest_published_run_from_shared_files(spark, lake):
    ingest_delimited_feeds(
        spark, tables := make_payment_tables(spark, SIX_DELIVERIES), lake=lake
    )
    define_feed_views(spark, tables, lake)
    table = lake.table("pay")
    view = load_view_definitions(lake)["pay_masked"]
    assert count_data_folders(lake, "pay") == 1 and amounts(view.read(lake)) == [6]
    lake.publish(table.dropping(table.read().where("file_id = 6")))
    assert amounts(view.read(lake)) == [5]


def count_launched_tasks(spark):
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId())
        .first()
    )


def make_bundle_landing(spark, root, bundle_count):
    parent = Feed("pack", "pack", "BUNDLE", (), counted_child="hits")
    hits = Feed(
        "hits", "hits", "DEL", (Field("page"),), file_name="hits.tsv", parent_id="pack"
    )
    content = make_bundle([("hits.tsv", b"a\nb\n")])
    manifest_fields = f"MD5-Digest: {hashlib.md5(content).hexdigest()}\nFile-Size: {len(content)}\nRecord-Count: 2"
    for name in range(bundle_count):
        manifest = f"Data-File: {name}\n{manifest_fields}".encode()
        write_files(
            root / f"pack/SG/{DAY}",
            {f"data/{name}": content, f"control/{name}": manifest},
        )
    files_df, lines_df = scan_drop_folder(spark, str(root), [parent]).values()
    return Landing.of([parent], files_df.drop("content"), lines_df, [hits])


def test_small_bundles_are_batched_into_fewer_tasks(spark, tmp_path):
    bundle_count = 100 + 20 * spark.sparkContext.defaultParallelism
    landing = make_bundle_landing(spark, tmp_path, bundle_count)
    tasks_before = count_launched_tasks(spark)
    prepared = BundleReader().prepare(landing)
    assert (
        count_launched_tasks(spark) - tasks_before < bundle_count
        and prepared.records.count() == 2 * bundle_count
    )


@pytest.mark.parametrize(("run_folders", "listed"), [(False, 2), (True, 6)])
def test_sql_lists_folders_as_partitions_and_returns_only_published_runs(
    spark, lake, monkeypatch, run_folders, listed
):
    monkeypatch.setattr(store, "SNAPSHOT_INTERVAL", 3)
    tables = make_payment_tables(spark, SIX_DELIVERIES)
    table = lake.table("pay")
    ingest_delimited_feeds(
        spark, tables, lake=lake, options=LoadOptions(run_folders=run_folders)
    )
    define_sql_names(spark, tables, lake, database=f"lake_{uuid.uuid4().hex}")
    reader = create_reader(lake)
    lake.publish(table.dropping(table.read().where("file_id = 6")))
    assert amounts(reader.table("pay")) == [1, 2, 3, 4, 5] and amounts(
        reader.table("pay_masked")
    ) == [5]

    reload_tables = make_payment_tables(
        spark, {3: ("SG", DAY, [30]), 7: ("SG", DAY, [7])}
    )
    ingest_delimited_feeds(
        spark, reload_tables, lake=lake, options=LoadOptions(force=True)
    )
    assert amounts(reader.table("pay")) == [1, 2, 4, 5, 7, 30]
    assert amounts(reader.table("pay_staging")) == [1, 2, 4, 5, 6, 7, 30]
    assert reader.sql("SHOW PARTITIONS pay__files").count() == listed


def test_run_folders_option_applies_only_to_typed_table(spark, lake, tmp_path):
    loader.load(
        make_bundle_landing(spark, tmp_path / "in", 3),
        BundleReader(),
        lake,
        LoadOptions(run_folders=True),
    )
    assert (
        count_data_folders(lake, STAGING),
        count_data_folders(lake, "hits"),
        lake.table("hits").read().count(),
    ) == (1, 3, 6)


def test_watch_folder_uses_fewer_tasks_than_files(spark, lake, tmp_path):
    file_count = 400 + 100 * spark.sparkContext.defaultParallelism
    conf = spark.conf
    paths = [
        f"pay/SG/{DAY + timedelta(n % 33)}/data/20240310T020000_{n}/misnamed.dat"
        for n in range(file_count)
    ]
    write_files(
        tmp_path / "in", dict.fromkeys([*paths, f"pay/_SG/{DAY}/data/hidden.dat"], b"x")
    )
    original_parallelism = conf.get(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    )
    tasks_before = count_launched_tasks(spark)
    watch_folder(spark, make_payment_tables(spark, {}), lake, f"{tmp_path}/in")
    assert (
        count_launched_tasks(spark) - tasks_before
        < file_count
        == lake.table("drop.files").read().count()
    )
    assert (
        conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
        == original_parallelism
    )


def test_stream_tolerates_colon_in_folder_name(spark, tmp_path):
    (tmp_path / "pay" / "S:G").mkdir(parents=True)
    assert DropFolder(spark, str(tmp_path)).stream().isStreaming


def test_daily_load_writes_one_folder_per_site_and_date(spark, lake):
    calendar_df = frame(
        spark, "business_calendar", [("S", "SG", "D", None, DAY, None, "Y", None)]
    )
    report_df = load_due_files(
        spark,
        make_payment_tables(spark, SIX_DELIVERIES) | {"business_calendar": calendar_df},
        lake=lake,
    )
    assert (
        collect_rows(report_df, "succeeded", "table_rows") == [(6, 6)]
        and count_data_folders(lake, "pay") == 1
    )


def test_typed_table_joins_only_runs_of_its_own_feed(spark, lake, monkeypatch):
    feeds = [Feed(name, name, "DEL", (Field("note"),)) for name in "ab"]
    lookup_sizes = []
    original_join = loader.join_lookup

    def spy_join_lookup(df, runs, *args):
        lookup_sizes.append(runs.frame.count())
        return original_join(df, runs, *args)

    monkeypatch.setattr(loader, "join_lookup", spy_join_lookup)
    files = [LandedFile(n, feed_id, ["x"]) for n, feed_id in enumerate("abb")]
    loader.load(make_landing(spark, feeds, files), FlatFileReader(), lake)
    assert sorted(lookup_sizes) == [1, 2, 3] and [
        lake.table(name).read().count() for name in "ab"
    ] == [1, 2]


def test_header_search_is_limited_to_feed_lines(spark, lake, monkeypatch):
    feed = Feed("stats", "stats", "CSV", (Field("kind", aliases=("Kind",)),))
    plans = []
    original_find = header_csv.find_headers

    def spy_find_headers(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_find(df, *args, **kwargs)

    monkeypatch.setattr(header_csv, "find_headers", spy_find_headers)
    files = [LandedFile(n, "stats", ["Report", "Kind", "a"]) for n in range(3)]
    loader.load(make_landing(spark, [feed], files), header_csv.HeaderCsvReader(), lake)
    assert "RLIKE" in plans[0].partition("Join")[0]
    assert (count_data_folders(lake, "stats"), lake.table("stats").read().count()) == (
        1,
        3,
    )


def test_dumped_and_rejected_lines_share_files_across_runs(spark, lake):
    malformed_files = {
        n: ("SG", DAY, [n, "no number", "one cell|too many"]) for n in range(1, 7)
    }
    ingest_skip_malformed(spark, make_payment_tables(spark, malformed_files), lake=lake)
    for table_name in ("pay", REJECTS, DUMP):
        assert count_data_folders(lake, table_name) == 1
        assert_same_rows(
            lake.table(table_name).read().select("file_id"),
            [(n,) for n in malformed_files],
        )


def test_small_files_are_batched_and_large_file_is_read_separately(tmp_path):
    contents = {"a": b"12", "b": b"", "c": b"345", "d": b"x" * 20_000, "e": b"6"}
    write_files(tmp_path, contents)
    batches = task_files.read_in_batches(
        [None, *(str(tmp_path / name) for name in contents)], batch_bytes=5
    )
    assert list(batches) == [[None, b"12", b"", b"345"], [b"x" * 20_000], [b"6"]]


def test_count_typed_rows_uses_fewer_tasks_than_files(spark, lake):
    days = [DAY + timedelta(n) for n in range(20)]
    partitions = [
        (f"S{n}", day)
        for n in range(2 + spark.sparkContext.defaultParallelism // 8)
        for day in days
    ]
    for copies, name in enumerate("ab", 1):
        lake.store(
            name,
            frame(spark, "site_id string, biz_dt date, n int", partitions * copies),
            ["site_id", "biz_dt"],
        )
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    feeds = [Feed(name, name, "DEL", ()) for name in "abc"]
    tasks_before = count_launched_tasks(spark)
    row_counts = collect_rows(
        count_typed_rows(store.Lake(reader, lake.root.path), feeds)
    )
    assert count_launched_tasks(spark) - tasks_before < len(partitions)
    assert_same_rows(
        row_counts,
        [
            (name, *partition, copies)
            for copies, name in enumerate("ab", 1)
            for partition in partitions
        ],
    )


def test_views_of_same_table_reuse_file_listing_and_latest_runs(
    spark, lake, monkeypatch
):
    ingest_delimited_feeds(
        spark, tables := make_payment_tables(spark, SIX_DELIVERIES), lake=lake
    )
    define_feed_views(spark, tables, lake)
    read_calls, original_read = [], store.Table.read
    monkeypatch.setattr(
        store.Table,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    profile_df = profile_feed_views(spark, tables, lake).where("fld_nm = 'Payer Name'")
    expected = [
        ("masked", 1, 1, 0),
        ("sensitive", 1, 1, 1),
        ("masked_h", 6, 6, 0),
        ("sensitive_h", 6, 6, 6),
    ]
    assert_same_rows(
        profile_df.select("view_kind", "row_count", "run_count", "filled"), expected
    )
    assert len(read_calls) == 3


def test_sql_names_avoid_per_date_existence_checks_and_tasks(spark, lake, monkeypatch):
    date_count = 80 + 15 * spark.sparkContext.defaultParallelism
    tables = make_payment_tables(
        spark,
        {n: ("SG", DAY + timedelta(n), [1]) for n in range(date_count)},
        load_type="FLL",
    )
    ingest_delimited_feeds(spark, tables, lake=lake)
    define_sql_names(spark, tables, lake, database=f"lake_{uuid.uuid4().hex}")
    checked_paths, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: checked_paths.append(folder.path) or original_exists(folder),
    )
    reader = create_reader(lake)
    assert not [path for path in checked_paths if "biz_dt=" in path]

    tasks_before = count_launched_tasks(spark)
    profile_df = profile_sql_names(spark, tables, lake).where("relation = 'typed'")
    assert lake.table("pay").read().count() == date_count
    assert (
        count_launched_tasks(spark) - tasks_before
        < date_count
        == profile_df.count()
        == reader.table("pay_staging").count()
    )


def test_overlapping_listing_contexts_restore_session_config(spark):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_parallelism = spark.conf.get(config_key)
    first_context = ExitStack()
    first_context.enter_context(listing_in_few_tasks(spark))
    with listing_in_few_tasks(spark):
        first_context.close()
        assert spark.conf.get(config_key) != original_parallelism
    assert spark.conf.get(config_key) == original_parallelism
