"""Tests for hooks configured per feed and site."""

from types import SimpleNamespace

from tallydock.lake.runs import RunLog
from tests.helpers import assert_same_rows, collect_rows, run_job
from tests.model import flat_jobs
from tests.model.landing import Load, expected_size, read_rows, get_record_size


def cut_excess(file, line):
    if get_record_size(file.feed, line) <= expected_size(file.feed):
        return line
    end = next(
        end
        for end in range(len(line) + 1)
        if get_record_size(file.feed, line[:end]) > expected_size(file.feed)
    )
    return line[: end - (1 if file.feed.layout == "FXD" else len(file.feed.col_delim))]


def test_applies_latest_prepare_and_document_hooks_per_site(spark, sample, area, lake):
    hook_rows = sorted(read_rows(sample, "feed_hooks"), key=lambda row: row.hook_id)
    settings = {(row.feed_id, row.site_id): row for row in hook_rows}
    replace_line = flat_jobs.make_line_replacer(area)
    hooks = {
        "cut_excess": cut_excess,
        "replace_text": lambda file, line: replace_line(file, line)[0],
    }
    versions, expected, failed_hooks = (
        flat_jobs.get_latest_stored_versions(area),
        [],
        set(),
    )
    for load in area.flat:
        if load.feed.ctrl_info != "HT" or not (
            setting := settings.get(load.file.place[:2])
        ):
            continue
        is_enabled = setting.prepare_flg in ("Y", "y")
        load = (
            Load(area, [load.file], hooks[setting.prepare_hook])
            if is_enabled and setting.prepare_hook in hooks
            else load
        )
        status, _, loaded_count, rejected_count, _, total = load.verdict()
        if (
            is_enabled
            and setting.prepare_hook not in hooks
            and status not in ("control", "site")
        ):
            status = "stopped"
            loaded_count = None
            rejected_count = None
            total = None
            failed_hooks.add(setting.prepare_hook or "")
        char_count = sum(
            len(value)
            for record in load.valid
            for value in record.values
            if isinstance(value, str)
        )

        document_result = ("skipped", 0)
        single_load_area = SimpleNamespace(
            flat_of=lambda feed_id: [load] * (feed_id in load.file.place)
        )
        if (
            status == "ok"
            and setting.document_hook
            and (routes := flat_jobs.resolve_document_routes(single_load_area))
        ):
            states = [
                flat_jobs.extract_stored_text(versions.get(key), file_type)[0]
                for key, (_, file_type, _) in routes.items()
            ]
            document_result = (
                ("done", states.count("indexed"))
                if setting.document_hook == "index_text"
                else ("failed", 0)
            )
            failed_hooks |= {setting.document_hook} - {"index_text"}
        metrics = (
            loaded_count,
            rejected_count,
            total,
            None if loaded_count is None else char_count,
        )
        expected.append(
            (load.file.file_id, *load.file.place, status, *metrics, *document_result)
        )
    assert_same_rows(run_job("apply_feed_hooks", spark, sample, lake=lake), expected)
    errors = str(collect_rows(RunLog(lake).runs(), "error_txt"))
    assert failed_hooks and all(name in errors for name in failed_hooks)
