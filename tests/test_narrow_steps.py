"""Steps over the whole log move and sort no more than they need."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from dwellkit.functions import event_time
from dwellkit.operators.store import current_store
from dwellkit.plans.audits import batch_preview, compact_event_log, late_arrival_profile
from dwellkit.plans.reports import flyer_dwell_report, flyer_event_ranks
from dwellkit.schemas import EVENT_LOG

STORED = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
IDS = [("a_b", "2026-03-01T00:00:00Z"), ("é", "x_y"), ("", ""), (None, None), (None, "t"), ("u", None), ("u", "2026-03-01T00:00:07Z"), ("u", "2026-03-01T00:00:09Z")]
ROWS = [(n, n, STORED, time, user, "flyer_open", f"f{n % 2}", "m") for n, (user, time) in enumerate(IDS)]


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="narrow-steps-")
    spark.createDataFrame(ROWS, EVENT_LOG).write.parquet(f"{folder}/flyer_events.parquet")
    return folder


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_give_back_the_texts_they_were_made_of(spark, base):
    store = current_store(spark.createDataFrame(ROWS, EVENT_LOG))
    assert {(r.user_id, r.timestamp) for r in store.collect()} == {tuple("null" if x is None else x for x in one) for one in IDS}
    assert {(r.user_id, r.timestamp) for r in compact_event_log(spark, base).collect()} == set(IDS)
    winners = [line for line in store._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max_by" in line]
    assert winners and not any("user_id" in line for line in winners)


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    """The plan lists the last step first."""
    plan = _plan(current_store(spark.createDataFrame(ROWS, EVENT_LOG))).split("Initial Plan")[0]
    assert plan.rindex("Exchange") > plan.rindex("SortAggregate")


def test_times_are_parsed_by_code_short_enough_to_be_compiled(spark, capsys):
    """Java does not compile generated methods of more than 8000 bytes."""
    spark.range(3).select(event_time(F.col("id").cast("string"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_ranks_and_their_offsets_share_one_shuffle(spark, base):
    ranks = flyer_event_ranks(spark, base)
    assert "ReusedExchange" in _plan(ranks)
    found = sorted((r.user_id, r.flyer_id, r.row_number) for r in ranks.where("user_id = 'u'").collect())
    assert found == [("u", "f0", 1), ("u", "f1", 1), ("u", "f1", 2)]


def test_batch_preview_shuffles_texts_once(spark, base):
    plan = batch_preview(spark, base)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [line for line in plan if "Relation" in line]
    assert len(scans) > 1 and sum("RepartitionByExpression" in line for line in plan) == 1
    windows = [line for line in plan if "Window [row_number" in line]
    assert windows and not any("merchant_id" in line for line in windows)
    assert {(r.payload_id, r.batch_size, r["rank"]) for r in batch_preview(spark, base).collect()} == {(n, 1, 1) for n in range(len(IDS))}


def test_both_passes_of_pairing_share_one_shuffle(spark, base):
    assert "ReusedExchange" in _plan(flyer_dwell_report(spark, base))


def test_late_arrivals_need_no_sort(spark, base):
    assert "SortAggregate" not in _plan(late_arrival_profile(spark, base))
