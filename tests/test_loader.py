"""Tests for loader output, publishing, run logging and failure recovery."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tallydock.catalog import DefinitionError, Feed, Field, Route
from tallydock.hooks import document_hooks
from tallydock.lake import feed_tables
from tallydock.lake.runs import FILE_LOAD_STAGES, RECONCILE, RunLog
from tallydock.lake.store import WriteMismatch
from tallydock.loading.loader import load
from tallydock.loading.options import LoadOptions
from tallydock.loading.restart import RunInProgress
from tallydock.plans import reports
from tallydock.plans.flat_loads import (
    StoppedOnRequest,
    restart_stopped_ingest,
    stop_after_staging,
)
from tallydock.plans.landing_area import load_landing
from tallydock.plans.maintenance import apply_purge
from tallydock.sources.flat_files import FlatFileReader, SkipMalformedReader
from tallydock.sources.landing import Selection
from tests.helpers import (
    DAY,
    LandedFile,
    assert_same_rows,
    frame,
    make_landing,
    collect_rows,
    make_zip,
)

BALANCES_FEED = Feed(
    "balances",
    "balances",
    "DEL",
    fields=(
        Field("account", "N", 4, description="Account number"),
        Field("amount", "S", 9, 3, is_total=True),
    ),
    header=(
        Field("Record Type", default="0"),
        Field("Business date", "D", format="yyyyMMdd"),
        Field("Country Code"),
    ),
    trailer=(
        Field("Record Type"),
        Field("Record count", "N", 9),
        Field("Hashsum", "S", 18, 3),
    ),
    control="HT",
    load_type="FLL",
    error_threshold=Decimal(1),
)
HISTORY_FEED = replace(BALANCES_FEED, load_type="HST", frequency="H")


def make_balances_file(file_id, body, trailer, site_id="SG", header="00|20240310|"):
    return LandedFile(file_id, "balances", [header, *body, trailer], site_id)


def read_accounts(lake):
    return sorted(
        (site, int(account))
        for site, account in collect_rows(
            lake.table("balances").read(), "site_id", "account"
        )
    )


class FailOnPrepareReader(FlatFileReader):
    def prepare(self, landing):
        raise AssertionError("a finished stage ran again")


def test_load_validates_files_and_writes_tables_and_run_log(spark, lake, any_size):
    feed = replace(HISTORY_FEED, error_threshold=Decimal("0.05"))
    valid_lines = ["1|1"] * 18
    cases = [
        ("ok", ["1|10.239"], "t|1|10.24", {}),
        ("total", ["1|10.239"], "T|1|10.23", {}),
        ("ok", ["1|1"], "T|3|1", {}),
        ("count", ["1|1"], "T|2|1", {}),
        ("ok", [], "T||", {}),
        ("ok", [*valid_lines, "1|1", "x|1"], "T|20|0", {}),
        ("threshold", [*valid_lines, "x|1", "1|y"], "T|20|0", {}),
        ("control", ["1|1"], "T|1.0|1", {}),
        ("control", ["1|1"], "T|1|1", {"header": "H|20240310|"}),
        ("control", ["1|1"], "T|1|1", {"header": "0|20240230|"}),
        ("site", ["1|1|1"], "T|1|1", {"header": "0|20240311|MY"}),
        ("shape", ["1|1|1", ""], "T|1|1", {"header": "0|20240311|sg"}),
        ("date", ["1|1"], "T|1|1", {"header": "0|20240311|SG"}),
    ]
    files = [
        make_balances_file(file_id, body, trailer, **kwargs)
        for file_id, (_, body, trailer, kwargs) in enumerate(cases)
    ]
    result = load(
        make_landing(spark, [feed], files),
        FlatFileReader(),
        lake,
        LoadOptions(verify=True),
    )
    assert_same_rows(
        result.runs.select("file_id", "outcome"),
        [(n, case[0]) for n, case in enumerate(cases)],
    )

    typed_table = lake.table("balances")
    assert (
        typed_table.read().schema.simpleString()
        == feed_tables.feed_schemas(feed).typed.simpleString()
    )
    assert_same_rows(
        typed_table.stored().groupBy("file_id").count(), [(0, 1), (2, 1), (5, 19)]
    )
    staged_df = feed_tables.read_text_table(lake, feed, feed_tables.STAGING)
    assert_same_rows(
        staged_df.groupBy("file_id").count(),
        [(0, 1), (1, 1), (2, 1), (3, 1), (5, 20), (6, 20)],
    )
    rejects_df = feed_tables.read_text_table(lake, feed, feed_tables.REJECTS).select(
        "file_id", "account", "amount", "errors"
    )
    assert_same_rows(
        rejects_df,
        [
            (5, "x", "1", ["account"]),
            (6, "x", "1", ["account"]),
            (6, "1", "y", ["amount"]),
        ],
    )
    assert_same_rows(
        feed_tables.read_text_table(lake, feed, feed_tables.DUMP).select("dump_record"),
        [("1|1|1",), ("",)],
    )

    run_log = RunLog(lake)
    stages_df = run_log.stages().join(
        run_log.runs()
        .where("file_id IN (6, 11)")
        .select("proc_instance_id", "file_id"),
        "proc_instance_id",
    )
    assert_same_rows(
        stages_df.select("file_id", "stage_id", "status", "rows_inserted"),
        [
            (6, 211, "S", None),
            (6, 212, "S", 20),
            (6, 213, "S", 18),
            (6, 214, "F", 18),
            (11, 211, "F", None),
        ],
    )
    tables = {
        "run_log": run_log.runs(),
        "feeds": frame(spark, "feeds", [{"feed_id": "balances", "layout": "DEL"}]),
    }
    assert collect_rows(reports.report_daily_status(spark, tables)) == [
        (DAY, 13, 4, 0, 9)
    ]


def test_full_load_overwrites_only_its_own_partition(spark, lake):
    sites = ["SG", "MY", "TH", "CN", "ID", "HK"]
    initial_files = [
        make_balances_file(10 + n, ["1|1", "x|1"], "T|2|0", site)
        for n, site in enumerate(sites)
    ]
    load(make_landing(spark, [BALANCES_FEED], initial_files), FlatFileReader(), lake)
    replacement_files = [
        make_balances_file(20, ["2|1"], "T|1|1", "SG"),
        make_balances_file(21, [], "T|0|0", "MY"),
        make_balances_file(22, ["2|1"], "T|9|1", "TH"),
        make_balances_file(23, ["2|1|1"], "T|1|1", "CN"),
        make_balances_file(1, ["2|1"], "T|1|1", "ID"),
    ]
    load(
        make_landing(spark, [BALANCES_FEED], replacement_files), FlatFileReader(), lake
    )
    assert read_accounts(lake) == [("CN", 1), ("HK", 1), ("ID", 1), ("SG", 2)]
    assert_same_rows(
        lake.table(feed_tables.REJECTS).read().select("site_id"),
        [("CN",), ("HK",), ("ID",)],
    )

    staging_table = lake.table(feed_tables.STAGING)
    expired_df = frame(
        spark,
        "feed_id string, site_id string, biz_dt date",
        [("balances", site, DAY) for site in sites[1:]],
    )
    apply_purge(lake, staging_table, expired_df)
    assert set(collect_rows(staging_table.read(), "site_id")) == {("SG",)}


def test_stopped_load_resumes_and_supports_forced_rerun(spark, lake):
    landing = make_landing(
        spark,
        [HISTORY_FEED],
        [
            make_balances_file(1, ["1|1", "1|1"], "T|2|2"),
            make_balances_file(2, ["2|1"], "T|5|1"),
        ],
    )
    with pytest.raises(StoppedOnRequest):
        load(landing, FlatFileReader(), lake, LoadOptions(on_stage=stop_after_staging))
    assert not lake.table("balances").exists()
    assert_same_rows(
        RunLog(lake).stages().select("stage_id", "status"),
        [(211, "S"), (212, "S"), (213, "F")] * 2,
    )

    runs_df = load(
        landing, FailOnPrepareReader(), lake, LoadOptions(waive=["count"])
    ).runs
    assert_same_rows(
        runs_df.select("file_id", "status", "waived"),
        [(1, "S", []), (2, "S", ["count"])],
    )
    assert read_accounts(lake) == [("SG", 1), ("SG", 1), ("SG", 2)]

    load(landing, FlatFileReader(), lake, LoadOptions(force=True))
    assert read_accounts(lake) == [("SG", 1), ("SG", 1)]


def test_failure_before_publish_exposes_no_rows_and_retry_adds_no_duplicates(
    spark, lake
):
    def fail_on_reconcile(stage):
        if stage == RECONCILE:
            raise OSError("made up for the test")

    files = [
        make_balances_file(1, ["1|1"], "T|1|1"),
        make_balances_file(2, ["2|1"], "T|1|1"),
    ]
    with pytest.raises(OSError):
        load(
            make_landing(spark, [HISTORY_FEED], files[:1]),
            FlatFileReader(),
            lake,
            LoadOptions(on_stage=fail_on_reconcile),
        )
    assert read_accounts(lake) == []
    result = load(make_landing(spark, [HISTORY_FEED], files), FlatFileReader(), lake)
    assert read_accounts(lake) == [("SG", 1), ("SG", 2)]
    assert result.staged().count() == 2


def test_load_outcome_is_final_unless_control_file_was_missing(spark, lake):
    feed = replace(
        HISTORY_FEED,
        control="C",
        control_line=(Field("Base File"), *HISTORY_FEED.trailer[1:]),
    )
    files = [
        LandedFile(1, "balances", ["1|10.239"], name="A.dat"),
        LandedFile(2, "balances", ["2|1"], name="b.dat"),
    ]
    early_control = LandedFile(4, "balances", ["b.dat|9|1"], folder="control")
    load(make_landing(spark, [feed], [*files, early_control]), FlatFileReader(), lake)

    late_control = LandedFile(
        3, "balances", [" a.DAT |1|10.23", "a.dat|7|7", "b.dat|1|1"], folder="control"
    )
    runs_df = load(
        make_landing(spark, [feed], [*files, early_control, late_control]),
        FlatFileReader(),
        lake,
    ).runs
    assert_same_rows(runs_df.select("file_id", "outcome"), [(1, "ok"), (2, "count")])


def test_feed_without_files_returns_empty_table(spark, sample):
    assert restart_stopped_ingest(spark, sample, Selection(site_id="nowhere")).isEmpty()


def test_run_in_progress_blocks_forced_load(spark, lake):
    landing = make_landing(
        spark, [HISTORY_FEED], [make_balances_file(1, ["1|1"], "T|1|1")]
    )
    run_log = RunLog(lake)
    with run_log.attempt(FILE_LOAD_STAGES) as unfinished_attempt:
        unfinished_attempt.record(landing.loads)
    with pytest.raises(RunInProgress):
        load(landing, FailOnPrepareReader(), lake, LoadOptions(force=True))
    run_log.release("feed_id = 'balances'")
    with pytest.raises(AssertionError, match="ran again"):
        load(landing, FailOnPrepareReader(), lake)


def test_write_verification_fails_load_on_missing_rows(spark, lake, monkeypatch):
    original_typed_rows = feed_tables.typed_rows
    monkeypatch.setattr(
        feed_tables,
        "typed_rows",
        lambda *args: original_typed_rows(*args).where("account != 2"),
    )
    landing = make_landing(
        spark, [HISTORY_FEED], [make_balances_file(1, ["1|1", "2|1"], "T|2|2")]
    )
    with pytest.raises(WriteMismatch, match="-1 rows"):
        load(landing, FlatFileReader(), lake, LoadOptions(verify=True))
    assert read_accounts(lake) == []


def test_skip_malformed_reader_dumps_malformed_lines_unchanged(spark, lake):
    files = [
        make_balances_file(
            1, ["1|1", "2", "|1\x00|", "x|1"], "T|9|9", header="0|20240331|"
        ),
        make_balances_file(2, [""], "T|1|0"),
    ]
    runs_df = load(
        make_landing(spark, [HISTORY_FEED], files),
        SkipMalformedReader(),
        lake,
        LoadOptions(date_period="month"),
    ).runs
    waivers = ["threshold", "count", "total"]
    assert_same_rows(
        runs_df.select(
            "outcome", "dumped_lines", "loaded_rows", "rejected_rows", "waivers"
        ),
        [("ok", 2, 1, 1, waivers), ("all_rejected", 1, 0, 0, waivers)],
    )
    assert_same_rows(
        lake.table(feed_tables.DUMP).read().select("dump_record"),
        [("2",), ("|1\x00|",), ("",)],
    )


def test_misconfigured_feed_does_not_block_other_feeds(spark, lake):
    padded_feed = Feed(
        "padded",
        "padded",
        "FXD",
        (Field("code", length=2), Field("name", length=4)),
        prepare_hook="pad_short_lines",
    )
    broken_feed = replace(
        padded_feed, feed_id="broken", table="broken", prepare_hook="os.system"
    )
    files = [
        LandedFile(1, "padded", ["01ab", "", "02abcd"]),
        LandedFile(2, "padded", ["01abcde"]),
        LandedFile(3, "broken", ["01abcd"]),
    ]
    outcomes = [(1, "ok"), (2, "shape"), (3, "stopped")]
    assert_same_rows(
        load_landing(
            make_landing(spark, [padded_feed, broken_feed], files), lake
        ).select("file_id", "outcome"),
        outcomes,
    )
    assert_same_rows(RunLog(lake).runs().select("file_id", "outcome"), outcomes)
    assert_same_rows(
        lake.table("padded").read().select("line_no", "name"), [(1, "ab"), (3, "abcd")]
    )


def test_totals_are_exact_at_any_precision_and_failures_are_isolated_per_load(
    spark, lake
):
    def make_feed(name, length, scale, **field_kwargs):
        total_field = Field("amount", "S", length, scale, is_total=True, **field_kwargs)
        trailer = (*HISTORY_FEED.trailer[:2], Field("Hashsum", "S", 38, scale))
        return replace(
            HISTORY_FEED,
            feed_id=name,
            table=name,
            fields=(total_field,),
            trailer=trailer,
        )

    feeds = [
        make_feed("wide", 38, 0),
        make_feed("fine", 20, 18),
        make_feed("faulty", 8, 0, format="Q/CCYY"),
    ]
    cases = [
        ("wide", [10**29, 5], 10**29 + 5, "ok", str(10**29 + 5)),
        ("wide", [10**29, 5], 5, "total", str(10**29 + 5)),
        ("wide", [10**38 - 1, 1], 0, "overflow", None),
        ("wide", [1, 1], "2.01", "total", "2"),
        (
            "fine",
            ["0.000000000000000001"] * 2,
            "+.0000000000000000020",
            "ok",
            "0.000000000000000002",
        ),
        (
            "fine",
            ["0.000000000000000001"] * 2,
            "0.000000000000000003",
            "total",
            "0.000000000000000002",
        ),
        ("faulty", [1, 1], 2, "stopped", None),
    ]
    files = [
        LandedFile(
            file_id, name, ["0|20240310|", *map(str, body), f"T|2|{declared_total}"]
        )
        for file_id, (name, body, declared_total, *_) in enumerate(cases)
    ]
    runs_df = load(make_landing(spark, feeds, files), FlatFileReader(), lake).runs
    expected = [(file_id, *case[3:]) for file_id, case in enumerate(cases)]
    assert_same_rows(runs_df.select("file_id", "outcome", "loaded_total"), expected)


def test_text_total_field_is_summed_exactly_or_fails_load(spark, lake):
    feed = replace(HISTORY_FEED, fields=(Field("fee", is_total=True),))
    cases = [("0.000000000400", "0.0000000008"), ("0.00000000004", "0")]
    files = [
        make_balances_file(file_id, [fee, fee, "n/a"], f"T|3|{declared_total}")
        for file_id, (fee, declared_total) in enumerate(cases)
    ]
    runs_df = load(make_landing(spark, [feed], files), FlatFileReader(), lake).runs
    assert_same_rows(
        runs_df.select("outcome", "loaded_total"),
        [("ok", "0.0000000008"), ("overflow", None)],
    )


def test_infrastructure_error_is_propagated(spark, lake):
    def raise_os_error(stage):
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        load_landing(
            make_landing(spark, [HISTORY_FEED], [make_balances_file(1, [], "T||")]),
            lake,
            LoadOptions(on_stage=raise_os_error),
        )


def test_document_hook_failure_is_logged_without_failing_load(spark, lake):
    @document_hooks.register
    def refuse_documents(documents, feed, lake):
        raise OSError(
            f"made up, after {collect_rows(documents, 'collection', 'content')}"
        )

    fields = (Field("doc_type"), Field("scan", "F"))
    routes = (Route("sg", "pdf", "A FORM", "forms"),)
    feed = Feed(
        "claims",
        "claims",
        "DEL",
        fields,
        routes=routes,
        document_hook="refuse_documents",
    )
    files = [
        LandedFile(1, "claims", ["aform|in/a.pdf"]),
        LandedFile(2, "claims", make_zip({"in/a.pdf": "x"}), folder="archive"),
    ]
    assert collect_rows(
        load_landing(make_landing(spark, [feed], files), lake),
        "outcome",
        "hooked_documents",
    ) == [("ok", None)]
    runs_df = RunLog(lake).runs().select("outcome", "error_txt")
    assert_same_rows(
        runs_df,
        [
            ("ok", None),
            ("document_hook", "refuse_documents: made up, after [('forms', b'x')]"),
        ],
    )


@pytest.mark.parametrize("names", [("Net Amt", "net_amt"), ("site id",), ("%",)])
def test_rejects_colliding_column_names(names):
    with pytest.raises(DefinitionError):
        feed_tables.feed_schemas(Feed("f", "t", "DEL", tuple(map(Field, names))))
