"""Review state: the fold of reviewer actions, batch upserts, the gate and shown text."""

from __future__ import annotations

import datetime
import os

import pytest
from compare import assert_same

from vigilframe import jobs
from vigilframe.operators import review as RV
from vigilframe.operators import review_sql as RS
from vigilframe.plans import review as PR
from vigilframe.tables import run_folder

SPECS = "report_id string, product_name string, limitations array<string>, allow_pending boolean"
EVENTS = ("event_id bigint, report_id string, section string, seq bigint, action string, "
          "note string, text string")


@pytest.mark.parametrize("name", ["review_state", "latest_narratives", "finalization_gate",
                                  "resolve_section_text"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), tables, getattr(RS, name.upper()))


def _state(spark, events, specs=None):
    specs = specs or spark.createDataFrame([("R1", "Acme", [], False)], SPECS)
    rows = RV.review_state(spark.createDataFrame(events, EVENTS), specs).collect()
    return {r.section: r for r in rows}


def test_edit_then_approve_keeps_reviewer_text(spark):
    state = _state(spark, [(1, "R1", "trends", 1, "edit", "", "new text"),
                           (2, "R1", "trends", 2, "approve", "", None)])
    assert state["trends"].status == "approved"
    assert state["trends"].edited_text == "new text"
    assert state["trends"].last_seq == 2


def test_invalid_events_change_nothing(spark):
    state = _state(spark, [(1, "R1", "trends", 1, "Approve", "x", None),
                           (2, "R1", " trends", 2, "approve", "x", None),
                           (3, "R1", "trends", 3, "edit", "x", ""),
                           (4, "R1", "trends", 4, "reject", "x", None),
                           (5, "R1", "trends", 5, None, "x", None)])
    assert state["trends"].status == "pending"
    assert state["trends"].note == ""
    assert state["trends"].last_seq is None


def test_flag_without_note_gets_default_and_notes_skip_blanks(spark):
    state = _state(spark, [(1, "R1", "trends", 1, "approve", "check the period", None),
                           (2, "R1", "trends", 2, "approve", "", None),
                           (3, "R1", "serious_alerts", 3, "flag", None, None)])
    assert state["trends"].note == "check the period"
    assert state["serious_alerts"].note == "flagged during review"
    assert state["serious_alerts"].status == "flagged"
    assert state["narrative_summary"].status == "pending"


def test_seq_order_not_arrival_order(spark):
    state = _state(spark, [(2, "R1", "trends", 20, "flag", "late flag", None),
                           (1, "R1", "trends", 10, "approve", "", None)])
    assert state["trends"].status == "flagged"


def test_batches_in_any_split_and_replays_equal_one_run(spark, small):
    events = spark.read.parquet(os.path.join(small, "review_events.parquet"))
    specs = spark.read.parquet(os.path.join(small, "report_specs.parquet"))
    root = run_folder(spark, "test_review_batches")
    cut = events.selectExpr("percentile_approx(unix_micros(received_at), 0.5) AS m").first().m
    late = events.where(f"unix_micros(received_at) > {cut}")
    early = events.where(f"unix_micros(received_at) <= {cut}")
    for batch in (late, early, late):
        PR.apply_review_batch(batch, root)
    merged = PR.stored_state(spark, root, specs)
    want = RV.review_state(events, specs)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))
    rejects = PR.stored_rejects(spark, root)
    assert rejects is not None and rejects.count() > 0


def test_gate_and_shown_text(spark):
    specs = spark.createDataFrame([("R1", "Acme", [], False), ("R2", "Acme", [], True)], SPECS)
    sections = ["narrative_summary", "summary_analysis", "reaction_analysis", "serious_alerts",
                "trends", "history_of_actions"]
    events = [(i, "R1", s, i, "approve", "", None) for i, s in enumerate(sections)]
    state = RV.review_state(spark.createDataFrame(events, EVENTS), specs)
    at = datetime.datetime(2025, 1, 1)
    latest = spark.createDataFrame(
        [(r, s, i * 10 + k, "text", "echo", at, True, 1)
         for i, r in enumerate(["R1", "R2"]) for k, s in enumerate(sections)],
        "report_id string, section string, narrative_id bigint, text string, model string, "
        "generated_at timestamp, has_text boolean, n_versions bigint")
    gate = {r.report_id: r for r in RV.finalization_gate(state, latest).collect()}
    assert gate["R1"].ready and gate["R1"].blocking_sections == []
    assert not gate["R2"].ready and gate["R2"].blocking_sections == sections
    assert gate["R2"].n_pending == 6
    shown = {(r.report_id, r.section): r
             for r in RV.resolve_section_text(state, latest, specs).collect()}
    assert shown[("R1", "trends")].source == "generated"
    assert shown[("R2", "trends")].source == "draft"
    assert shown[("R2", "trends")].body == "text"


def test_queue_from_current_narratives_equals_full_audit(spark, odd):
    full = RV.review_queue(jobs.review_state(spark, odd), jobs.latest_narratives(spark, odd),
                           jobs.grounding_verdict(spark, odd))
    got = jobs.review_queue(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    assert {r.status for r in got.collect()} <= {"pending", "flagged"}
