"""The paged case index and the timeliness of expedited cases."""

from __future__ import annotations

import datetime

from vigilframe import jobs
from vigilframe.operators import metrics as M


def test_pages_hold_every_case_once(spark, small):
    listed = jobs.case_listing(spark, small)
    paged = M.case_listing_paged(listed, page_size=7).collect()
    assert len(paged) == listed.count()
    for r in paged:
        assert (r.page - 1) * 7 + r.pos == r.ord and 1 <= r.pos <= 7 and r.page <= r.n_pages
    last = {r.report_id: r for r in sorted(paged, key=lambda r: r.ord)}
    assert all(r.page == r.n_pages for r in last.values())


def test_late_after_fifteen_days(spark):
    day = lambda n: datetime.datetime(2025, 3, n, 23, 30, tzinfo=datetime.timezone.utc)
    rows = [("R", "yes", "20250301", day(16)), ("R", "yes", "20250301", day(17)), ("R", "yes", "20250305", day(1)),
            ("R", "no", "20250301", day(30)), ("R", "yes", None, day(30)), ("S", "yes", "20250301", day(16))]
    first = spark.createDataFrame(rows, "report_id string, fulfillexpeditecriteria string, receivedate string, loaded_at timestamp")
    assert sorted(map(tuple, M.expedited_timeliness(first).collect())) == [("R", "2025-03", 3, 1), ("S", "2025-03", 1, 0)]
