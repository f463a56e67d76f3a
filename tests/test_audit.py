"""Text audit: numbers, sentences and claim findings of planted texts, worked out by hand."""

from __future__ import annotations

import pytest

from vigilframe import jobs
from vigilframe.operators import audit as AU

NARR = "narrative_id bigint, report_id string, section string, text string"
SPECS = "report_id string, product_name string, limitations array<string>"
GATES = ["no system organ class field", "expectedness is not assessed",
         "no history-of-actions record"]


def _one(spark, text, product="Acme", limitations=GATES, section="trends"):
    nar = spark.createDataFrame([(1, "R1", section, text)], NARR)
    specs = spark.createDataFrame([("R1", product, limitations)], SPECS)
    return nar, specs


def _claims(spark, text, **kw):
    nar, specs = _one(spark, text, **kw)
    return sorted((r.rule, r.pattern_no, r.phrase)
                  for r in AU.unsupported_claims(nar, specs).collect())


def _numbers(spark, text):
    nar, _ = _one(spark, text)
    return AU.extract_numbers(nar).first().numbers


@pytest.mark.parametrize("text,want", [
    ("There were 1,024 cases, 99.9% serious, ratio 3.5.", ["1024", "3.5", "99.9"]),
    ("Reported within the 15-day window.", []),
    ("Reported within the 15 DAY window.", []),
    ("Reported within the 15‑day window.", []),
    ("15 cases", ["15"]),
    ("15 days", ["15"]),
    ("In 2024 there were 7.", ["202", "4", "7"]),
    (None, []),
])
def test_numbers(spark, text, want):
    assert _numbers(spark, text) == want


def test_invented_number_is_an_offender(spark):
    nar, _ = _one(spark, "Total 1,024 cases and 424,242 reactions.")
    packets = spark.createDataFrame(
        [("R1", "trends", 1, "case.total_cases", "1,024", "count", [])],
        "report_id string, section string, ord int, evidence_id string, value string, "
        "kind string, limitations array<string>")
    row = AU.numeric_grounding(nar, packets).first()
    assert row.offenders == ["424242"] and not row.passed


def test_signal_patterns_fire_separately(spark):
    # Made-up narrative sentences for the claim rules.
    assert _claims(spark, "A safety signal emerged.") == [
        ("safety_signal", 1, "safety signal"), ("safety_signal", 2, "signal")]


def test_denial_sentence_is_exempt(spark):
    assert _claims(spark, "No signal was assessed. A signal appeared.") == [
        ("safety_signal", 2, "signal")]


def test_claim_across_sentence_end(spark):
    assert _claims(spark, "Acme was stopped; it caused rash.") == [
        ("causality", 3, "Acme was stopped; it caused")]


def test_gates_follow_limitations(spark):
    text = "The event was unexpected. By SOC it is skin."
    assert _claims(spark, text, limitations=[]) == []
    assert [c[0] for c in _claims(spark, text)] == ["expectedness", "system_organ_class"]


@pytest.mark.parametrize("text,product,found", [
    ("Rash was linked to A+B today.", " A+B ", [("causality", 2, "linked to A+B")]),
    ("Rash was linked to A+B (XR).", "A+B (XR)", []),
    ("Rash was linked to AxB today.", "A.B", []),
])
def test_product_name_is_literal(spark, text, product, found):
    assert _claims(spark, text, product=product) == found


def test_planning_leaks(spark):
    found = _claims(spark, "We need to restate <peak-month count>. Let's copy it verbatim.")
    assert {c[0] for c in found} == {"chain_of_thought"}
    assert len(found) == 4


def test_correct_numbers_with_a_claim_fail(spark):
    nar, specs = _one(spark, "There were 5 cases. The drug is safe.")
    packets = spark.createDataFrame(
        [("R1", "trends", 1, "case.total_cases", "5", "count", [])],
        "report_id string, section string, ord int, evidence_id string, value string, "
        "kind string, limitations array<string>")
    verdict = AU.grounding_verdict(AU.numeric_grounding(nar, packets),
                                   AU.unsupported_claims(nar, specs)).first()
    assert verdict.numeric_offenders == [] and verdict.claim_offenders == 1 and not verdict.passed


# Made-up narratives with the sentences that the audit must see in them.
PLANTED = [
    ("One. Two!\nThree", [(0, "One.", False), (1, "Two!", False), (3, "Three", False)]),
    ("No cause was assessed; 3 cases.", [(0, "No cause was assessed;", True), (1, "3 cases.", False)]),
    ("", []),
]


@pytest.mark.parametrize("text,want", PLANTED)
def test_sentences(spark, text, want):
    nar, _ = _one(spark, text)
    assert sorted((r.sent_no, r.sentence, r.is_denial) for r in AU.denial_sentences(nar).collect()) == want


def test_long_phrase_is_cut(spark):
    text = "Acme " + "really " * 20 + "caused rash."
    assert all(len(phrase) <= 103 for _, _, phrase in _claims(spark, text))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stored_narratives_hold_what_is_reported(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r.narrative_id: r.text or "" for r in spark.read.parquet(f"{tables}/narratives.parquet").collect()}
    found = jobs.unsupported_claims(spark, tables).collect()
    assert found and all(r.phrase.removesuffix("...") in texts[r.narrative_id] for r in found)
    numbers = jobs.extract_numbers(spark, tables).collect()
    assert len(numbers) == len(texts)
    assert all(n in texts[r.narrative_id].replace(",", "") for r in numbers for n in r.numbers)


def test_offenders_by_rule_counts_current_findings(spark, small):
    current = {r.narrative_id for r in jobs.latest_narratives(spark, small).collect()}
    found = [r for r in jobs.unsupported_claims(spark, small).collect() if r.narrative_id in current]
    assert sum(r.n_findings for r in jobs.offenders_by_rule(spark, small).collect()) == len(found)


def test_echo_text_is_grounded(spark, small):
    rows = jobs.narrate_and_audit_sections(spark, small).collect()
    assert rows and all(r.numeric_offenders == [] for r in rows)
    assert {r.model for r in rows} == {"echo"}
