"""The hand-derived golden fixture: every rule of the report has a user."""
from dwellkit.operators.store import current_store, prefilter_flyer_events
from dwellkit.plans.reports import flyer_report
from tests.fixtures import GOLDEN_REPORT, GOLDEN_ROWS, log_frame, report_dict


def test_golden_report(spark):
    got = report_dict(flyer_report(log_frame(spark, GOLDEN_ROWS)))
    assert got == GOLDEN_REPORT


def test_golden_report_any_row_order_and_replay(spark):
    rows = list(reversed(GOLDEN_ROWS)) + GOLDEN_ROWS[20:30]
    assert report_dict(flyer_report(log_frame(spark, rows))) == GOLDEN_REPORT


def test_golden_first_delivery(spark):
    got = report_dict(flyer_report(log_frame(spark, GOLDEN_ROWS[:36])))
    assert got["late"] == 2.0 and got["masked"] == 0.5


def test_prefilter_changes_masked_user(spark):
    got = report_dict(flyer_report(prefilter_flyer_events(log_frame(spark, GOLDEN_ROWS))))
    assert got["masked"] == 0.5


def test_store_keeps_latest_write(spark):
    rows = current_store(log_frame(spark, GOLDEN_ROWS)).collect()
    store = {r.key: r for r in rows}
    assert len(store) == len(rows)
    assert store["clash_2018-10-01T10:30:00Z"].flyer_id == "f2"
    assert store["masked_2018-10-01T10:30:00Z"].event == "shopping_list_open"
    assert store["badts_null"].timestamp == "null"
    assert store["nullflyer_2018-10-01T10:00:00Z"].flyer_id == "null"


def test_report_versions_and_selector(spark):
    import tempfile

    import pytest

    from dwellkit.schemas import REPORT
    from dwellkit.sources.versioned import UnknownSelector, VersionedTable, select_versioned

    table = VersionedTable(spark, tempfile.mkdtemp(prefix="report-versions-"), REPORT)
    assert table.read().count() == 0
    v0 = table.publish(flyer_report(log_frame(spark, GOLDEN_ROWS[:36])))
    v1 = table.publish(flyer_report(log_frame(spark, GOLDEN_ROWS)))
    assert (v0, v1) == (0, 1)
    assert report_dict(select_versioned(table, ["all", "ignored"])) == GOLDEN_REPORT
    assert report_dict(table.read(v0))["late"] == 2.0
    for bad in (["ALL"], [" all"], [], [None]):
        with pytest.raises(UnknownSelector):
            select_versioned(table, bad)
