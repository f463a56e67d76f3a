"""Runnable jobs: each reads the input tables from a folder and returns one result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the Parquet tables
``line_listing``, ``listing_files``, ``narratives``, ``review_events``, ``report_specs`` and
``prompt_templates``. The jobs are thin: the work is in :mod:`vigilframe.operators`,
:mod:`vigilframe.sources`, :mod:`vigilframe.plans` and :mod:`vigilframe.streaming`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC
from vigilframe.operators import approx as AP
from vigilframe.operators import audit as AU
from vigilframe.operators import coverage as CV
from vigilframe.operators import currency as CU
from vigilframe.operators import evidence as E
from vigilframe.operators import metrics as M
from vigilframe.operators import narrate as NR
from vigilframe.operators import normalize as N
from vigilframe.operators import quality as Q
from vigilframe.operators import report as RP
from vigilframe.operators import review as RV
from vigilframe.operators import surveillance as SU
from vigilframe.operators import tracing as TR
from vigilframe.plans import analyze as PA
from vigilframe.plans import generate as PG
from vigilframe.plans import history as PH
from vigilframe.plans import ingest as PI
from vigilframe.plans import refresh as PF
from vigilframe.plans import review as PR
from vigilframe.sources import files as FS
from vigilframe.sources import sinks
from vigilframe.streaming import figures as SF
from vigilframe.streaming import incremental as ST
from vigilframe.tables import has_shared_dir, read_table, run_folder, state_folder, watched


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_listing")


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.case_table(_listing(spark, tables_dir))


def _reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.reaction_table(_listing(spark, tables_dir))


def _report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _listing(spark, tables_dir).select(DEFAULT_SPEC.report_col).distinct()


# ------------------------------------------------------------------ row-level projections


def normalize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: normalized seriousness and expedited flag."""
    return N.normalize_flags(_listing(spark, tables_dir))


def resolve_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: occurrence country, else the reporter's country, and whether it fell back."""
    return N.resolve_country(_listing(spark, tables_dir))


def parse_received_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: the YYYYMMDD received date as a date; bad or impossible dates are null."""
    return N.parse_received_date(_listing(spark, tables_dir))


def age_in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: onset age converted to years by its unit; unusable ages or units are null."""
    return N.age_in_years(_listing(spark, tables_dir))


def age_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: age group 0-17, 18-64, 65-74, 75-84, 85+ or unknown."""
    return N.age_bucket(_listing(spark, tables_dir))


def display_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: display strings of its raw-row count, serious share and serious-value groups."""
    return M.display_values(_listing(spark, tables_dir))


# ------------------------------------------------------------------------ normalization


def dedup_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole first raw row of every case (smallest row number), columns unchanged."""
    return N.dedup_cases(_listing(spark, tables_dir))


def case_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per case from its first raw row, with normalized fields and its raw-row count."""
    return _cases(spark, tables_dir)


def align_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row: clean term and outcome lists, outcomes padded or cut to the terms."""
    return N.align_outcomes(_listing(spark, tables_dir))


def reaction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reaction term of every raw row, with that row's flags, country and date."""
    return _reactions(spark, tables_dir)


def rows_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: its raw-row count and first and last row numbers."""
    return N.rows_per_case(_listing(spark, tables_dir))


def normalization_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: row, case and reaction counters, padding, fallbacks and unknowns."""
    return N.normalization_audit(_listing(spark, tables_dir))


# ---------------------------------------------------------------------------- statistics


def case_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: exact counts of all, serious, not serious and expedited cases."""
    return M.case_totals(_cases(spark, tables_dir), _report_ids(spark, tables_dir))


def serious_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: the serious share as a double and as its one-decimal display text."""
    return M.serious_share(case_totals(spark, tables_dir))


def reporting_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: first and last case received date, as dates and ISO text."""
    return M.reporting_period(_cases(spark, tables_dir), _report_ids(spark, tables_dir))


def cases_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per age group and report."""
    return M.cases_by_age(_cases(spark, tables_dir))


def cases_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per lower-cased sex and report."""
    return M.cases_by_sex(_cases(spark, tables_dir))


def cases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per resolved country and report, values kept as written."""
    return M.cases_by_country(_cases(spark, tables_dir))


def cases_by_reporter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per reporter qualification and report."""
    return M.cases_by_reporter(_cases(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction rows per outcome and report, padded outcomes included."""
    return M.outcome_counts(_reactions(spark, tables_dir))


def case_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: its distinct reaction terms in first-seen order as one display string."""
    return M.case_reactions(_cases(spark, tables_dir), _reactions(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated cases per month and report, with the change from the previous observed month."""
    return M.monthly_trend(_cases(spark, tables_dir))


def top_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent reaction terms per report, by reaction rows."""
    return M.top_reactions(_reactions(spark, tables_dir))


def top_serious_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent terms per report among reaction rows flagged serious."""
    return M.top_serious_reactions(_reactions(spark, tables_dir))


def reaction_outcome_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: reaction rows per outcome for each of its ten most frequent terms."""
    return M.reaction_outcome_matrix(_reactions(spark, tables_dir))


def ranked_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's count tables in display order (count descending, then label)."""
    return M.ranked_breakdowns(_cases(spark, tables_dir), _reactions(spark, tables_dir))


def case_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display row per case, numbered in first-seen order within its report.

    The ordinal reads the case table twice (block counts, then numbering), so the table
    is stored first (when the session names a shared folder) and both reads are scans
    instead of two case aggregations.
    """
    cases = _cases(spark, tables_dir)
    if has_shared_dir(spark):
        cases = PA.store(cases, f"{run_folder(spark, 'case_listing')}/cases")
    return M.case_listing(cases, M.case_reaction_lists(_reactions(spark, tables_dir)))


def case_listing_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case index of every report in pages of 25 cases."""
    return M.case_listing_paged(case_listing(spark, tables_dir))


def expedited_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expedited cases per report and month, and how many were loaded more than 15 days late."""
    return M.expedited_timeliness(N.dedup_cases(_listing(spark, tables_dir)))


def interval_tabulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction rows per term in each quarter and up to its end, all and serious."""
    return SU.interval_tabulation(_reactions(spark, tables_dir))


def understated_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases not marked serious although a row names a seriousness criterion or a fatal outcome."""
    return SU.understated_cases(_listing(spark, tables_dir))


# ------------------------------------------------------------------------------ evidence


def evidence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen evidence rows per report: display value, kind and provenance."""
    listing = _listing(spark, tables_dir)
    return E.evidence_table(M.reports(listing), N.case_table(listing), N.reaction_table(listing))


def evidence_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report section: its declared evidence in order, with the report's limitations."""
    return E.evidence_packets(evidence_table(spark, tables_dir),
                              read_table(spark, tables_dir, "report_specs"))


def missing_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared (section, evidence id) pairs without computed evidence, per report."""
    return E.missing_evidence(read_table(spark, tables_dir, "report_specs"),
                              evidence_table(spark, tables_dir))


def figure_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cases behind every figure, its items and how often each case counts there."""
    return TR.figure_sources(_cases(spark, tables_dir), _reactions(spark, tables_dir))


def evidence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure that changed from one month's data lock to the next, with the value before."""
    return PH.update_history(_listing(spark, tables_dir), state_folder(spark, "evidence_history", tables_dir), run_folder(spark, "evidence_history"))


# ------------------------------------------------------------------------------- quality


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error per report that has raw rows without a case id."""
    return Q.check_null_keys(_listing(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors for every out-of-domain value per report and column, with its row count."""
    return Q.check_domains(_listing(spark, tables_dir))


def check_date_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error per report counting received dates that are not eight digits."""
    return Q.check_date_shape(_listing(spark, tables_dir))


def check_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning per report counting rows whose term and outcome lists differ in length."""
    return Q.check_token_alignment(_listing(spark, tables_dir))


def check_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings per report counting rows without occurrence country or onset age."""
    return Q.check_missing_values(_listing(spark, tables_dir))


def validate_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All findings per report plus a valid/invalid verdict row, stored as a table."""
    return PA.store(Q.validate_listing(_listing(spark, tables_dir)), f"{run_folder(spark, 'validate_listing')}/findings")


def quarantine_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows that make reports invalid, with the reason for each; clean rows are stored beside them."""
    out, listing = run_folder(spark, "quarantine_listing"), _listing(spark, tables_dir)
    PA.store(Q.clean_rows(listing), f"{out}/clean")
    return PA.store(Q.quarantined_rows(listing), f"{out}/quarantined")


# -------------------------------------------------------------------------- text audit


def _narratives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "narratives")


def extract_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored narrative: its distinct numeric tokens, the 15-day phrase masked."""
    return AU.extract_numbers(_narratives(spark, tables_dir))


def numeric_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored narrative: numbers not found in its section packet's evidence values."""
    return AU.numeric_grounding(_narratives(spark, tables_dir),
                                evidence_packets(spark, tables_dir))


def denial_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of each stored narrative, marked when it denies that data exists."""
    return AU.denial_sentences(_narratives(spark, tables_dir))


def unsupported_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim findings in stored narratives: at most one per active rule pattern."""
    return AU.unsupported_claims(_narratives(spark, tables_dir),
                                 read_table(spark, tables_dir, "report_specs"))


def grounding_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored narrative: pass only with no invented number and no unsupported claim."""
    return AU.grounding_verdict(numeric_grounding(spark, tables_dir),
                                unsupported_claims(spark, tables_dir))


def latest_narratives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current narrative of each report section among regenerations."""
    return AU.latest_narratives(_narratives(spark, tables_dir))


def offenders_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim findings of the current narratives, per report and rule."""
    return AU.offenders_by_rule(latest_narratives(spark, tables_dir),
                                read_table(spark, tables_dir, "report_specs"))


# ------------------------------------------------------------------------------ reviews


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_specs")


def review_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review state of every specified report section, folded from the action log."""
    return RV.review_state(read_table(spark, tables_dir, "review_events"),
                           _specs(spark, tables_dir))


def finalization_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: whether every section has text and is approved or edited, and what blocks it."""
    return RV.finalization_gate(review_state(spark, tables_dir),
                                latest_narratives(spark, tables_dir))


def resolve_section_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text each report section shows: reviewer edit, generated, draft or none."""
    return RV.resolve_section_text(review_state(spark, tables_dir),
                                   latest_narratives(spark, tables_dir),
                                   _specs(spark, tables_dir))


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sections waiting for approval, with note, text presence and grounding result.

    Only the current narrative of each section is audited."""
    latest = latest_narratives(spark, tables_dir)
    current = latest.select("narrative_id", "report_id", "section", "text")
    specs = _specs(spark, tables_dir)
    verdicts = AU.grounding_verdict(
        AU.numeric_grounding(current, evidence_packets(spark, tables_dir)),
        AU.unsupported_claims(current, specs))
    return RV.review_queue(review_state(spark, tables_dir), latest, verdicts)


def audit_shown_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings, each with a reason, in the texts that reports show, reviewer edits included."""
    shown = PA.store(resolve_section_text(spark, tables_dir), f"{run_folder(spark, 'audit_shown_texts')}/texts")
    return AU.audit_shown_texts(shown, evidence_packets(spark, tables_dir), _specs(spark, tables_dir))


def _report_facts(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    return PA.store(CV.report_facts(evidence_table(spark, tables_dir), top_reactions(spark, tables_dir)), f"{out}/facts")


def narrative_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored narrative: the key facts of its section that it does not mention."""
    facts = _report_facts(spark, tables_dir, run_folder(spark, "narrative_coverage"))
    return CV.narrative_coverage(_narratives(spark, tables_dir), facts)


def evaluate_generators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report and text generator: how many texts are grounded and cover their key facts."""
    out = run_folder(spark, "evaluate_generators")
    texts = _narratives(spark, tables_dir)
    coverage = CV.narrative_coverage(texts, _report_facts(spark, tables_dir, out))
    judged = CV.judged_narratives(texts, grounding_verdict(spark, tables_dir), coverage)
    return CV.evaluate_generators(PA.store(judged, f"{out}/judged")).select(
        "report_id", "model", "n_texts", "n_grounded", "grounding_violations", "n_covered", "coverage_rate")


def followup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases that reports show on facts which a later row of the case changed."""
    return CU.followup_changes(_listing(spark, tables_dir))


def outdated_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections whose figures changed since their text was written, and approvals of older texts."""
    out, listing = run_folder(spark, "outdated_sections"), _listing(spark, tables_dir)
    texts = PA.store(CU.current_texts(review_state(spark, tables_dir), latest_narratives(spark, tables_dir),
                                      read_table(spark, tables_dir, "review_events")), f"{out}/texts")
    versions = PA.store(CU.versions_to_compare(texts, listing), f"{out}/versions")
    return CU.outdated_sections(texts, versions, listing)


# ----------------------------------------------------------------------------- narration


def section_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System and user prompt texts per report section, filled from the section packet."""
    return NR.section_prompts(evidence_packets(spark, tables_dir),
                              read_table(spark, tables_dir, "prompt_templates"))


def narrate_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline echo narration: each section's evidence table as its text, stored for later audits."""
    return PA.store(NR.narrate_sections(section_prompts(spark, tables_dir)),
                    f"{run_folder(spark, 'narrate_sections')}/narratives")


# ------------------------------------------------------------------------- landed files


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_files")


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cells of every readable landed CSV file; the others are recorded with the reason."""
    return FS.scan_files(_files(spark, tables_dir), "csv", run_folder(spark, "scan_csv"))


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cells of the first sheet of every readable landed workbook; the others are recorded with the reason."""
    return FS.scan_files(_files(spark, tables_dir), "xlsx", run_folder(spark, "scan_workbooks"))


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: the SHA-256 dataset hash of its landed files."""
    return FS.dataset_fingerprint(_files(spark, tables_dir))


def check_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed landed file: missing required columns, else an empty-file error."""
    return FS.check_structure(FS.file_status(FS.parse_files(_files(spark, tables_dir))))


def file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: accepted or why not, its row count, hash and earlier duplicate."""
    return FS.file_rejects(_files(spark, tables_dir))


def ingest_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the landed files not loaded before; returns the rows of all accepted ones so far."""
    root = state_folder(spark, "landed_files", tables_dir)
    PI.load_files(_files(spark, tables_dir), root, run_folder(spark, "ingest_listing_files"))
    return PI.loaded_rows(spark, root).drop(DEFAULT_SPEC.order_col, *DEFAULT_SPEC.flag_columns)


def reports_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed files to finished reports: new files are loaded, then every ready report is written."""
    return PI.reports_from_files(
        _files(spark, tables_dir), _specs(spark, tables_dir), read_table(spark, tables_dir, "prompt_templates"),
        _narratives(spark, tables_dir), read_table(spark, tables_dir, "review_events"),
        state_folder(spark, "landed_files", tables_dir), state_folder(spark, "review_state", tables_dir),
        run_folder(spark, "reports_from_files"), _now())


# ---------------------------------------------------------------------------- full runs


def _now() -> str:
    return datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0).isoformat()


def analyze_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence rows of every valid report; findings, case, reaction and audit tables are stored."""
    return PA.analyze_listing(_listing(spark, tables_dir),
                              run_folder(spark, "analyze_listing"))


def normalize_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the case and reaction tables and returns the normalization audit counters."""
    return PA.normalize_listing(_listing(spark, tables_dir),
                                run_folder(spark, "normalize_listing"))


def narrate_and_audit_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Echo narration of every section of every valid report, stored, then audited."""
    return PG.narrate_and_audit_sections(
        _listing(spark, tables_dir), _specs(spark, tables_dir),
        read_table(spark, tables_dir, "prompt_templates"),
        run_folder(spark, "narrate_and_audit_sections"), _now())


def figure_restating_generator(system: str, user: str) -> str:
    """A deterministic stand-in for a language model: restates each evidence row of the
    prompt's table as a sentence, so its figures are exactly the packet's."""
    rows = [line.split(" | ") for line in user.splitlines()
            if line.startswith("| ") and not line.startswith(("| evidence_id", "| ---"))]
    sentences = [f"{cells[0].lstrip('| ').strip()} is {cells[1].strip()}."
                 for cells in rows if len(cells) >= 3]
    return " ".join(sentences) or "No figures were supplied for this section."


def narrate_sections_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section narratives from a text generator over the prompts, with retries and errors."""
    return NR.narrate_with_model(section_prompts(spark, tables_dir), figure_restating_generator,
                                 "figure-restater")


def _assembled(spark: SparkSession, tables_dir: str, job: str) -> tuple[PG.Generated, str]:
    out = run_folder(spark, job)
    run = PG.assemble(_listing(spark, tables_dir), _specs(spark, tables_dir),
                      read_table(spark, tables_dir, "prompt_templates"),
                      _narratives(spark, tables_dir),
                      read_table(spark, tables_dir, "review_events"), out, _now())
    return run, out


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered Markdown lines of every final or draft report."""
    return _assembled(spark, tables_dir, "report_lines")[0].lines


def assemble_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ordered report lines as one folder per report and reads them back."""
    run, out = _assembled(spark, tables_dir, "assemble_reports")
    sinks.write_reports(run.lines, f"{out}/reports")
    return sinks.read_reports(spark, f"{out}/reports")


def generate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generate run: outcome per report; report files and manifests are written."""
    return PG.generate_reports(_listing(spark, tables_dir), _specs(spark, tables_dir),
                               read_table(spark, tables_dir, "prompt_templates"),
                               _narratives(spark, tables_dir),
                               read_table(spark, tables_dir, "review_events"),
                               run_folder(spark, "generate_reports"), _now(),
                               review_root=state_folder(spark, "review_state", tables_dir))


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routine run: outdated texts are renewed, their review reopened, and changed reports written.

    It continues from its last run over the same folder, so a second one right after keeps every section.
    """
    return PF.refresh_reports(
        _listing(spark, tables_dir), _specs(spark, tables_dir), read_table(spark, tables_dir, "prompt_templates"),
        _narratives(spark, tables_dir), read_table(spark, tables_dir, "review_events"),
        run_folder(spark, "refresh_reports"), state_folder(spark, "refreshed_reports", tables_dir), _now())


def report_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lineage row per report: dataset hash, versions, model, time, evidence ids."""
    listing = _listing(spark, tables_dir)
    return RP.report_manifest(M.reports(listing), latest_narratives(spark, tables_dir),
                              RP.prompt_version(read_table(spark, tables_dir,
                                                           "prompt_templates")), _now())


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes narrative texts as stand-in report lines and reads them back."""
    texts = _narratives(spark, tables_dir).where(F.col("text").isNotNull())
    copies = texts.groupBy("report_id", "generated_at", "narrative_id", "text").agg(
        F.count(F.lit(1)).alias("_copies"))
    pieces = copies.select(
        "report_id", "generated_at", "narrative_id", "text",
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).select("report_id", "generated_at", "narrative_id", "_copy",
             F.posexplode(F.split("text", "\n", -1)).alias("_pos", "line"))
    lines = pieces.select(
        "report_id", F.lit(0).alias("block"), F.lit(0).alias("part"),
        F.struct("generated_at", "narrative_id", "_copy", "_pos").alias("ord"), "line")
    out = f"{run_folder(spark, 'write_reports')}/reports"
    sinks.write_reports(lines, out)
    return sinks.read_reports(spark, out)


def record_review_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the action log into the stored review state (an upsert) and returns it."""
    return PR.record_review_actions(read_table(spark, tables_dir, "review_events"),
                                    _specs(spark, tables_dir),
                                    state_folder(spark, "review_state", tables_dir))


# ------------------------------------------------------------------------ estimates


def approx_case_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cases per report and overall, with exact row counts."""
    return AP.approx_case_totals(_listing(spark, tables_dir))


def approx_top_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top reaction terms per report with a bounded overcount."""
    return AP.approx_top_reactions(_reactions(spark, tables_dir))


# ------------------------------------------------------------------------ streaming


def streaming_case_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case table kept current from a stream of listing files."""
    return ST.streaming_case_table(spark, *watched(spark, tables_dir, "line_listing"),
                                   state_folder(spark, "streaming_case_table", tables_dir))


def live_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of every report, kept current from a stream of landed files."""
    return SF.live_figures(spark, *watched(spark, tables_dir, "listing_files"), state_folder(spark, "live_figures", tables_dir))


def streaming_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly case counts and deltas kept current from a stream of listing files."""
    return ST.streaming_monthly_trend(spark, *watched(spark, tables_dir, "line_listing"),
                                      state_folder(spark, "streaming_monthly_trend", tables_dir))


def streaming_review_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review state kept current from a stream of reviewer actions."""
    return ST.streaming_review_state(spark, *watched(spark, tables_dir, "review_events"),
                                     _specs(spark, tables_dir),
                                     state_folder(spark, "streaming_review_state", tables_dir))


def streaming_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files ingested from a stream, each exactly once."""
    return ST.streaming_ingest_files(spark, *watched(spark, tables_dir, "listing_files"),
                                     state_folder(spark, "streaming_ingest_files", tables_dir))


def streaming_grounding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narratives audited as they are stored, from a stream."""
    return ST.streaming_grounding_audit(spark, *watched(spark, tables_dir, "narratives"),
                                        PA.store(evidence_packets(spark, tables_dir),
                                                 f"{run_folder(spark, 'streaming_grounding_audit')}/packets"),
                                        _specs(spark, tables_dir),
                                        state_folder(spark, "streaming_grounding_audit", tables_dir))
