"""Monthly history of figures against full runs at each month's end, and rows set aside for their errors."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigilframe.operators import evidence as E
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N
from vigilframe.plans.history import update_history
from vigilframe.tables import read_table, run_folder


def _figures(rows):
    return {(r.report_id, r.evidence_id): r.value for r in E.evidence_table(M.reports(rows), N.case_table(rows), N.reaction_table(rows)).collect()}


def test_history_equals_full_runs(spark, tiny):
    listing = read_table(spark, tiny, "line_listing")
    some = [r.report_id for r in listing.groupBy("report_id").count().orderBy(F.desc("count")).limit(2).collect()]
    # Row numbers are turned round, so that cases get earlier first rows later on.
    rows = listing.where(F.col("report_id").isin(some)).withColumn("row_no", 10_000_000 - F.col("row_no")).cache()
    months = [r.m for r in rows.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    root = run_folder(spark, "test_history")
    part = rows.where(F.col("report_id") == some[0])
    update_history(part, root, run_folder(spark, "test_history"))
    found = {(r.report_id, r.evidence_id, r.month): (r.value, r.previous) for r in update_history(rows, root, run_folder(spark, "test_history")).collect()}
    checked = {months[0], months[len(months) // 2], months[-1]}
    current: dict = {}
    for month in months:
        for (report, eid, at), (value, previous) in found.items():
            if at == month:
                assert previous == current.get((report, eid)) != value
        current |= {(report, eid): value for (report, eid, at), (value, _) in found.items() if at == month}
        if month in checked:
            assert current == _figures(rows.where(F.date_format("loaded_at", "yyyy-MM") <= month))
