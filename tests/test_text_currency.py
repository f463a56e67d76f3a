"""Follow-ups that change a case, texts behind their figures, and what texts must mention."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from vigilframe import jobs
from vigilframe.operators import coverage as CV
from vigilframe.operators import currency as CU
from vigilframe.tables import read_table


def test_echo_texts_cover_their_sections(spark, small):
    texts = jobs.narrate_sections(spark, small).withColumn("narrative_id", F.xxhash64("report_id", "section"))
    facts = CV.report_facts(jobs.evidence_table(spark, small), jobs.top_reactions(spark, small))
    assert CV.narrative_coverage(texts, facts).where("NOT covered").count() == 0


def test_shown_texts_are_judged_like_narratives(spark, small):
    found = jobs.audit_shown_texts(spark, small).collect()
    assert all(r.reason for r in found) and {r.source for r in found} >= {"reviewer", "draft"}
    latest = {(r.report_id, r.section): r.narrative_id for r in jobs.latest_narratives(spark, small).collect()}
    claims = {(r.narrative_id, r.rule, r.pattern_no, r.phrase) for r in jobs.unsupported_claims(spark, small).collect()}
    numbers = {(r.narrative_id, "number", 0, n) for r in jobs.numeric_grounding(spark, small).collect() for n in r.offenders}
    generated = {(r.report_id, r.section) for r in jobs.resolve_section_text(spark, small).collect()
                 if r.source in ("generated", "draft") and r.section != "history_of_actions"}
    got = {(latest[r.report_id, r.section], r.rule, r.pattern_no, r.finding) for r in found if r.source != "reviewer"}
    ids = {latest[k] for k in generated if k in latest}
    assert got == {x for x in claims | numbers if x[0] in ids}


def test_rows_are_evaluated_once_for_all_moments(spark, small):
    listing = read_table(spark, small, "line_listing")
    texts = spark.createDataFrame([], "report_id string, section string, status string, source string, written_at timestamp, reviewed_at timestamp")
    versions = spark.createDataFrame([], "report_id string, written_at timestamp, had_rows boolean")
    plan = CU.outdated_sections(texts, versions, listing)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2
