"""Report reads against hand-built logs; all ids, times and filters are made up for the test."""

import datetime as dt
import os
import tempfile

from dwellkit.plans.signals import serve_report_requests
from dwellkit.schemas import EVENT_LOG, REPORT_REQUESTS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_serve_report_requests(spark):
    base = tempfile.mkdtemp(prefix="requests-test-")
    log = [
        # user a: two flyer events stored at hour 1 -> in the report from hour 1
        (1, 1, _at(1), "2026-03-01T00:00:00Z", "a", "flyer_open", "f", "m"),
        (2, 1, _at(1), "2026-03-01T00:10:00Z", "a", "flyer_close", "f", "m"),
        # user b: one event at hour 2, its second at hour 3 -> in from hour 3
        (3, 2, _at(2), "2026-03-01T01:00:00Z", "b", "flyer_open", "f", "m"),
        (4, 3, _at(3), "2026-03-01T01:30:00Z", "b", "flyer_close", "f", "m"),
        # at hour 4 a's close is overwritten by another kind -> a leaves the report
        (5, 4, _at(4), "2026-03-01T00:10:00Z", "a", "shopping_list_open", "", ""),
        # a retried write of batch 4, stored again later, changes nothing
        (5, 4, _at(4), "2026-03-01T00:10:00Z", "a", "shopping_list_open", "", ""),
    ]
    spark.createDataFrame(log, EVENT_LOG).write.parquet(os.path.join(base, "flyer_events.parquet"))
    requests = [
        (1, _at(0.5), ["all"]),
        (2, _at(1), ["all", "ignored"]),
        (3, _at(3.5), ["all"]),
        (4, _at(5), ["all"]),
        (5, _at(5), None),
        (6, _at(5), []),
        (7, _at(5), [None]),
        (8, _at(5), [" all"]),
        (9, _at(5), ["ALL"]),
        (10, _at(5), ["ａｌｌ"]),
        (11, _at(2.5), ["all"]),
    ]
    spark.createDataFrame(requests, REPORT_REQUESTS).write.parquet(os.path.join(base, "report_requests.parquet"))
    got = {r.request_id: (r.selector, r.known, r.rows_returned) for r in serve_report_requests(spark, base).collect()}
    assert got == {
        1: ("all", True, 0),
        2: ("all", True, 1),
        3: ("all", True, 2),
        4: ("all", True, 1),
        5: (None, False, None),
        6: (None, False, None),
        7: (None, False, None),
        8: (" all", False, None),
        9: ("ALL", False, None),
        10: ("ａｌｌ", False, None),
        11: ("all", True, 1),
    }
