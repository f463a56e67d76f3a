"""Invariants between statistics: breakdowns sum to the case total, monthly deltas sum to
the last month's count, outcome counts sum to the reaction tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigilframe import jobs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_breakdowns_sum_to_total(spark, request, folder):
    tables = request.getfixturevalue(folder)
    totals = {r.report_id: r.total_cases for r in jobs.case_totals(spark, tables).collect()}
    for name in ("cases_by_age", "cases_by_sex", "cases_by_country", "cases_by_reporter"):
        sums = {r.report_id: r.n for r in getattr(jobs, name)(spark, tables).groupBy(
            "report_id").agg(F.sum("n_cases").alias("n")).collect()}
        assert {k: v for k, v in totals.items() if v} == sums, name


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_deltas_sum_to_last_month(spark, request, folder):
    trend = jobs.monthly_trend(spark, request.getfixturevalue(folder))
    last = trend.withColumn("_r", F.row_number().over(
        Window.partitionBy("report_id").orderBy(F.desc("month")))).where("_r = 1")
    sums = trend.groupBy("report_id").agg(F.sum("delta").alias("s"))
    bad = last.join(sums, "report_id").where(F.col("s") != F.col("n_cases")).count()
    assert bad == 0


def test_outcomes_sum_to_tokens(spark, small):
    audit = {r.report_id: r.reaction_tokens for r in
             jobs.normalization_audit(spark, small).collect()}
    sums = {r.report_id: r.n for r in jobs.outcome_counts(spark, small).groupBy(
        "report_id").agg(F.sum("n_reactions").alias("n")).collect()}
    assert {k: v for k, v in audit.items() if v} == sums
