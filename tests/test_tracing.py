"""Figures traced to their cases, and case ids in prompts."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigilframe import jobs


def test_sources_add_up_to_the_figures(spark, tiny):
    sources = jobs.figure_sources(spark, tiny).cache()
    assert sources.groupBy("report_id", "evidence_id", "item", "safetyreportid").count().where("count > 1").count() == 0
    sums = {tuple(r[:3]): r.n for r in sources.groupBy("report_id", "evidence_id", "item").agg(F.sum("n").alias("n")).collect()}
    of = lambda eid: {(k[0], k[2]): n for k, n in sums.items() if k[1] == eid}
    totals = jobs.case_totals(spark, tiny).collect()
    for column in ("total_cases", "serious_cases", "not_serious_cases", "expedited_cases"):
        assert of(f"case.{column}") == {(r.report_id, ""): r[column] for r in totals if r[column]}
    for eid, rows, label in (("react.top_reactions", jobs.top_reactions(spark, tiny), "term"), ("react.top_serious_reactions", jobs.top_serious_reactions(spark, tiny), "term"),
                             ("react.outcome_counts", jobs.outcome_counts(spark, tiny), "outcome"), ("trend.monthly_cases", jobs.monthly_trend(spark, tiny), "month")):
        count = next(c for c in rows.columns if c.startswith("n"))
        assert of(eid) == {(r.report_id, r[label]): r[count] for r in rows.collect()}
    dates = {r.report_id for r in jobs.reporting_period(spark, tiny).where("period_start IS NOT NULL").collect()}
    assert {k[0] for k in of("case.period_start")} == dates == {k[0] for k in of("case.period_end")}


def test_reactions_are_filtered_before_they_move(spark, tiny):
    plan = jobs.figure_sources(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit(" in plan or "bit_get(" in plan
