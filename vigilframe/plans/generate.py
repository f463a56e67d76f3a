"""The generate run: evidence, packets, stored narratives, audit, review, report files.

Narratives are audited as stored, never regenerated, so a reviewer's approval always
refers to the text that is printed. A report that is invalid or blocked stops alone;
every other report is written as ordered Markdown lines under its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import audit as AU
from vigilframe.operators import evidence as E
from vigilframe.operators import metrics as M
from vigilframe.operators import narrate as NR
from vigilframe.operators import normalize as N
from vigilframe.operators import report as RP
from vigilframe.operators import review as RV
from vigilframe.plans import review as PR
from vigilframe.plans.analyze import store, validated
from vigilframe.sources import sinks


@dataclass
class Prepared:
    """Stored intermediate tables of one generate run."""

    findings: DataFrame
    reports: DataFrame
    cases: DataFrame
    reactions: DataFrame
    evidence: DataFrame
    packets: DataFrame


def prepare(listing: DataFrame, report_specs: DataFrame, out_dir: str,
            spec: ReportSpec = DEFAULT_SPEC, dataset_hashes: DataFrame | None = None) -> Prepared:
    """``dataset_hashes`` (report_id, dataset_sha256) name the landed files behind the listing in
    all provenance; without them a fingerprint of the rows does."""
    findings, kept = validated(listing, out_dir, spec)
    reports = M.reports(kept, spec)
    if dataset_hashes is not None:
        reports = reports.drop("fingerprint").join(
            dataset_hashes.select(spec.report_col, F.col("dataset_sha256").alias("fingerprint")), spec.report_col, "left")
    reports = store(reports, f"{out_dir}/listed_reports")
    cases = store(N.case_table(kept, spec), f"{out_dir}/cases")
    reactions = store(N.reaction_table(kept, spec), f"{out_dir}/reactions")
    evidence = store(E.evidence_table(reports, cases, reactions, spec), f"{out_dir}/evidence")
    packets = store(E.evidence_packets(evidence, report_specs, spec), f"{out_dir}/packets")
    return Prepared(findings, reports, cases, reactions, evidence, packets)


def audit_narratives(narratives: DataFrame, packets: DataFrame, report_specs: DataFrame,
                     out_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Stores claim findings and verdicts of ``narratives``; returns the verdicts."""
    claims = store(AU.unsupported_claims(narratives, report_specs, spec),
                   f"{out_dir}/claim_findings")
    numeric = AU.numeric_grounding(narratives, packets, spec)
    return store(AU.grounding_verdict(numeric, claims, spec), f"{out_dir}/verdicts")


def narrate_and_audit_sections(listing: DataFrame, report_specs: DataFrame,
                               templates: DataFrame, out_dir: str, generated_at: str,
                               spec: ReportSpec = DEFAULT_SPEC,
                               narrations: DataFrame | None = None) -> DataFrame:
    """Echo (or given) narration of every section of every valid report, stored with a
    generation time, then audited from storage.

    ``narrations`` (report_id, section, text, model, error) replaces the echo generator,
    e.g. the output of :func:`vigilframe.operators.narrate.narrate_with_model`. A failed
    generation is kept as a row with its error and fails the audit.
    """
    prep = prepare(listing, report_specs, out_dir, spec)
    prompts = NR.section_prompts(prep.packets, templates, spec)
    texts = NR.narrate_sections(prompts, spec) if narrations is None else narrations
    stamped = texts.select(
        F.xxhash64(spec.report_col, "section", F.lit(generated_at)).alias("narrative_id"),
        spec.report_col, "section", "text", "model", "error",
        F.lit(generated_at).cast("timestamp").alias("generated_at"))
    stored = store(stamped, f"{out_dir}/narratives")
    verdicts = audit_narratives(stored, prep.packets, report_specs, out_dir, spec)
    return stored.join(verdicts.select("narrative_id", "passed", "numeric_offenders",
                                       "claim_offenders"), "narrative_id", "left").select(
        spec.report_col, "section", "text", "model",
        (F.coalesce("passed", F.lit(False)) & F.col("error").isNull()).alias("passed"),
        F.coalesce("numeric_offenders", F.array().cast("array<string>")).alias(
            "numeric_offenders"),
        F.coalesce("claim_offenders", F.lit(0)).cast("bigint").alias("claim_offenders"),
    )


@dataclass
class Generated:
    outcomes: DataFrame
    lines: DataFrame
    manifest: DataFrame


def assemble(listing: DataFrame, report_specs: DataFrame, templates: DataFrame,
             narratives: DataFrame, events: DataFrame, out_dir: str, generated_at: str,
             spec: ReportSpec = DEFAULT_SPEC, dataset_hashes: DataFrame | None = None,
             review_root: str | None = None, prepared: Prepared | None = None) -> Generated:
    """Outcome per report, the ordered lines of every final or draft report and the
    manifest of those reports (nothing is written to the report folders yet).

    With ``review_root``, the review state saved there takes in ``events`` and is saved again.
    ``prepared`` is what :func:`prepare` made of the same rows, if the caller has it.
    Count tables are stored before they become lines, since a table's heading, body and end
    each read it.
    """
    rid = spec.report_col
    prep = prepared or prepare(listing, report_specs, out_dir, spec, dataset_hashes)
    latest = store(AU.latest_narratives(narratives, spec), f"{out_dir}/latest_narratives")
    verdicts = audit_narratives(latest.select("narrative_id", rid, "section", "text"),
                                prep.packets, report_specs, out_dir, spec)
    state = store(RV.review_state(events, report_specs, spec) if review_root is None
                  else PR.record_review_actions(events, report_specs, review_root, spec), f"{out_dir}/review_state")
    gate = RV.finalization_gate(state, latest, spec)

    listed = listing.select(rid).distinct()
    verdict_of = prep.findings.where(F.col("check") == "verdict").select(
        rid, F.col("value").alias("_validity"))
    failures = verdicts.groupBy(rid).agg(F.count_if(~F.col("passed")).alias("_failures"))
    base = (report_specs.select(rid, "allow_pending").join(listed, rid, "left_semi")
            .join(verdict_of, rid, "left").join(gate, rid, "left").join(failures, rid, "left"))
    invalid = F.col("_validity") != "valid"
    ready = F.coalesce("ready", F.lit(False))
    outcome = (F.when(invalid, F.lit("invalid"))
               .when(~ready & ~F.col("allow_pending"), F.lit("blocked"))
               .when(~ready, F.lit("draft"))
               .otherwise(F.lit("final")))
    outcomes = store(base.select(
        rid, outcome.alias("outcome"),
        F.when(invalid | ready, F.array().cast("array<string>")).otherwise(
            F.col("blocking_sections")).alias("blocking_sections"),
        F.when(invalid, F.lit(0)).otherwise(F.coalesce("_failures", F.lit(0))).cast(
            "bigint").alias("grounding_failures"),
    ), f"{out_dir}/outcomes")

    written = outcomes.where(F.col("outcome").isin("final", "draft")).select(rid, "outcome")
    manifest = store(RP.report_manifest(prep.reports.join(written, rid, "left_semi"), latest,
                                        RP.prompt_version(templates), generated_at, spec, dataset_hashes),
                     f"{out_dir}/manifest")
    period = M.reporting_period(prep.cases, written, spec)
    texts = RV.resolve_section_text(state, latest, report_specs, spec)
    listing_rows = M.case_listing(prep.cases, M.case_reaction_lists(prep.reactions, spec), spec)
    lines = (
        RP.header_lines(written, report_specs, period, manifest, spec)
        .unionByName(RP.section_lines(written, texts, spec))
        .unionByName(RP.table_lines(
            written, store(M.ranked_breakdowns(prep.cases, prep.reactions, spec), f"{out_dir}/breakdowns"),
            store(M.top_reactions(prep.reactions, spec), f"{out_dir}/top_reactions"),
            store(M.top_serious_reactions(prep.reactions, spec), f"{out_dir}/top_serious_reactions"),
            store(M.monthly_trend(prep.cases, spec), f"{out_dir}/months"), spec))
        .unionByName(RP.case_index_lines(written, listing_rows, report_specs, spec))
        .unionByName(RP.appendix_lines(written, prep.packets, prep.evidence, verdicts, latest,
                                       spec))
        .unionByName(RP.manifest_lines(written, manifest, spec))
    )
    return Generated(outcomes, lines, manifest)


def generate_reports(listing: DataFrame, report_specs: DataFrame, templates: DataFrame,
                     narratives: DataFrame, events: DataFrame, out_dir: str,
                     generated_at: str, spec: ReportSpec = DEFAULT_SPEC,
                     dataset_hashes: DataFrame | None = None,
                     review_root: str | None = None) -> DataFrame:
    """Writes every final or draft report in a folder of its own under ``out_dir/reports`` and
    its manifest row, and returns the outcome of every report."""
    run = assemble(listing, report_specs, templates, narratives, events, out_dir,
                   generated_at, spec, dataset_hashes, review_root)
    sinks.write_reports(run.lines, f"{out_dir}/reports", spec=spec)
    return run.outcomes
