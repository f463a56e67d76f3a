"""End-to-end runs: analyze, narration, generation and report files; estimates."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from vigilframe import jobs
from vigilframe.operators import approx as AP
from vigilframe.operators import evidence as E
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N
from vigilframe.plans import analyze as PA
from vigilframe.plans import generate as PG
from vigilframe.sources import sinks
from vigilframe.tables import read_table, run_folder


def test_analyze_keeps_only_valid_reports_and_their_own_figures(spark, small):
    listing = read_table(spark, small, "line_listing")
    out = run_folder(spark, "test_analyze")
    evidence = PA.analyze_listing(listing, out)
    findings = spark.read.parquet(f"{out}/findings")
    valid = {r.report_id for r in findings.where("check = 'verdict' AND value = 'valid'").collect()}
    per_report = {r.report_id: r["count"] for r in evidence.groupBy("report_id").count().collect()}
    assert set(per_report) == valid and set(per_report.values()) == {15}
    one = sorted(valid)[0]
    alone = E.evidence_table(*(lambda lst: (M.reports(lst), N.case_table(lst),
                                            N.reaction_table(lst)))(
        listing.where(F.col("report_id") == one)))
    cols = ["report_id", "evidence_id", "value", "kind"]
    assert sorted(map(tuple, alone.select(*cols).collect())) == sorted(
        map(tuple, evidence.where(F.col("report_id") == one).select(*cols).collect()))


def test_prompts_fill_every_slot(spark, small):
    prompts = jobs.section_prompts(spark, small).collect()
    assert prompts
    slot = re.compile(r"\{[A-Za-z_]+\}")
    for p in prompts:
        assert not slot.search(p.system) and not slot.search(p.user)
        assert p.evidence_table_text.startswith("| evidence_id | value | kind |")
    trends = [p for p in prompts if p.section == "summary_analysis"]
    assert all(p.period_start == "not supplied" for p in trends)


def test_generate_outcomes_and_files(spark, small):
    out = run_folder(spark, "test_generate")
    outcomes = PG.generate_reports(
        read_table(spark, small, "line_listing"), read_table(spark, small, "report_specs"),
        read_table(spark, small, "prompt_templates"), read_table(spark, small, "narratives"),
        read_table(spark, small, "review_events"), out, "2026-01-01T00:00:00Z")
    rows = {r.report_id: r for r in outcomes.collect()}
    findings = spark.read.parquet(f"{out}/findings").where("check = 'verdict'")
    for f in findings.collect():
        if f.report_id in rows and f.value == "invalid":
            assert rows[f.report_id].outcome == "invalid"
            assert rows[f.report_id].blocking_sections == []
    specs = {r.report_id: r.allow_pending for r in read_table(spark, small, "report_specs").collect()}
    for r in rows.values():
        if r.outcome == "blocked":
            assert not specs[r.report_id] and r.blocking_sections
        if r.outcome == "draft":
            assert specs[r.report_id] and r.blocking_sections
    written = {r.outcome for r in rows.values()} & {"final", "draft"}
    lines = sinks.read_reports(spark, f"{out}/reports")
    reported = {r.report_id for r in lines.select("report_id").distinct().collect()}
    assert reported == {k for k, r in rows.items() if r.outcome in ("final", "draft")}
    if written:
        first = lines.where("line_no = 1").collect()
        assert all(r.line.startswith("# Periodic Safety Report") for r in first)
    manifest = spark.read.parquet(f"{out}/manifest")
    assert {r.report_id for r in manifest.collect()} == reported


def test_case_totals_estimate_within_bound(spark, small):
    listing = read_table(spark, small, "line_listing")
    est = {r.report_id: r for r in AP.approx_case_totals(listing).collect()}
    exact = {r.report_id: r.total_cases for r in jobs.case_totals(spark, small).collect()}
    for rid, n in exact.items():
        assert abs(est[rid].cases_est - n) <= 0.05 * n
    assert abs(est[None].cases_est - sum(exact.values())) <= 0.05 * sum(exact.values())
    assert est[None].rows == listing.count()


@pytest.mark.parametrize("tracked,error", [(10_000, 0.001), (1_000, 0.0035)])
def test_top_reaction_estimates_within_bound(spark, small, tracked, error):
    reactions = N.reaction_table(read_table(spark, small, "line_listing")).repartition(5)
    exact = reactions.groupBy("report_id", "term").count().toPandas()
    totals = exact.groupby("report_id")["count"].sum()
    got = AP.approx_top_reactions(reactions, tracked=tracked).toPandas()
    for rid, group in got.groupby("report_id"):
        counts = exact[exact.report_id == rid].set_index("term")["count"]
        slack = totals[rid] * error
        n10 = counts.sort_values(ascending=False).iloc[min(9, len(counts) - 1)]
        for r in group.itertuples():
            assert counts[r.term] <= r.n_est <= counts[r.term] + slack
            assert counts[r.term] >= n10 - slack
        must = set(counts[counts > n10 + slack].index)
        assert must <= set(group.term)
