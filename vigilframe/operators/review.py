"""Reviewer decisions: folding the action log into per-section state, and the gate.

The action log is append-only. The state of a report section is a fold of its valid
events in ``seq`` order: the last status, the last non-empty note and the last edited
text. Each of the three is kept as the maximum of a ``(seq, event_id, value)`` struct,
so the fold is associative, commutative and idempotent: any batch split, any arrival
order and any replay of an event give the same state, and stored state merges with a
new batch by a per-key ``greatest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilframe.config import (
    DEFAULT_SPEC,
    FLAG_DEFAULT_NOTE,
    READY_STATUSES,
    REVIEW_ACTIONS,
    ReportSpec,
)

STATE_COLUMNS = ("report_id", "section", "status", "note", "edited_text", "last_seq")
PARTIAL_COLUMNS = ("report_id", "section", "status_key", "note_key", "edit_key")


def valid_event(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Known action, exact section name, and an edit must carry non-empty text."""
    action = F.col("action")
    return (
        action.isin(*REVIEW_ACTIONS)
        & F.col("section").isin(*spec.section_names)
        & ((action != "edit") | (F.col("text").isNotNull() & (F.col("text") != "")))
    ).eqNullSafe(F.lit(True))


def rejected_events(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Events that change nothing, with the reason."""
    action = F.col("action")
    reason = (
        F.when(~F.coalesce(action.isin(*REVIEW_ACTIONS), F.lit(False)), F.lit("unknown_action"))
        .when(~F.coalesce(F.col("section").isin(*spec.section_names), F.lit(False)),
              F.lit("unknown_section"))
        .otherwise(F.lit("edit_without_text"))
    )
    return events.where(~valid_event(spec)).withColumn("reason", reason)


def review_partials(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (report, section): the max (seq, event_id, value) of status, note and edit."""
    action = F.col("action")
    status = F.create_map(*[x for a, s in REVIEW_ACTIONS.items() for x in (F.lit(a), F.lit(s))])
    note = F.when((action == "flag") & (F.coalesce(F.col("note"), F.lit("")) == ""),
                  F.lit(FLAG_DEFAULT_NOTE)).otherwise(F.coalesce(F.col("note"), F.lit("")))
    order = [F.col("seq"), F.col("event_id")]
    return (
        events.where(valid_event(spec))
        .select(spec.report_col, "section", *order, action,
                status[action].alias("_status"), note.alias("_note"), "text")
        .groupBy(spec.report_col, "section")
        .agg(
            F.max(F.struct(*order, F.col("_status").alias("value"))).alias("status_key"),
            F.max(F.when(F.col("_note") != "", F.struct(*order, F.col("_note").alias("value")))
                  ).alias("note_key"),
            F.max(F.when(action == "edit", F.struct(*order, F.col("text").alias("value")))
                  ).alias("edit_key"),
        )
    )


def merge_partials(stored: DataFrame, batch: DataFrame, spec: ReportSpec = DEFAULT_SPEC
                   ) -> DataFrame:
    """Upsert of folded state: per key, the greater of stored and new struct."""
    a, b = stored.alias("a"), batch.alias("b")
    keys = [spec.report_col, "section"]
    joined = a.join(b, keys, "full_outer")
    return joined.select(
        *keys,
        *[F.greatest(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k)
          for k in ("status_key", "note_key", "edit_key")])


def report_sections(report_specs: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every report of ``report_specs`` with each section and its print position."""
    return report_specs.select(
        spec.report_col,
        F.posexplode(F.array(*[F.lit(s) for s in spec.section_names])).alias("section_no",
                                                                             "section"))


def state_from_partials(partials: DataFrame, report_specs: DataFrame,
                        spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Review state of every report section; 'pending' and '' where nothing applies."""
    keys = [spec.report_col, "section"]
    return report_sections(report_specs, spec).join(partials, keys, "left").select(
        *keys,
        F.coalesce(F.col("status_key.value"), F.lit("pending")).alias("status"),
        F.coalesce(F.col("note_key.value"), F.lit("")).alias("note"),
        F.col("edit_key.value").alias("edited_text"),
        F.col("status_key.seq").alias("last_seq"),
    )


def review_state(events: DataFrame, report_specs: DataFrame,
                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Current review state of every report section of ``report_specs``."""
    return state_from_partials(review_partials(events, spec), report_specs, spec)


def _with_text(state: DataFrame, latest: DataFrame, spec: ReportSpec) -> DataFrame:
    keys = [spec.report_col, "section"]
    return state.join(latest.select(*keys, "narrative_id", F.col("text").alias("generated"),
                                    "has_text"), keys, "left")


def finalization_gate(state: DataFrame, latest: DataFrame,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per report: ready when every section has text and is approved or edited."""
    order = F.array_position(F.array(*[F.lit(s) for s in spec.section_names]),
                             F.col("section"))
    ready = F.coalesce(F.col("has_text"), F.lit(False)) & F.col("status").isin(*READY_STATUSES)
    rows = _with_text(state, latest, spec).select(spec.report_col, "section", "status",
                                                  order.alias("_o"), ready.alias("_ready"))
    blocking = F.transform(
        F.array_sort(F.collect_list(F.when(~F.col("_ready"), F.struct("_o", "section")))),
        lambda x: x["section"])
    return rows.groupBy(spec.report_col).agg(
        F.bool_and("_ready").alias("ready"),
        blocking.alias("blocking_sections"),
        F.count_if(F.col("status") == "pending").alias("n_pending"),
        F.count_if(F.col("status") == "flagged").alias("n_flagged"),
    )


def resolve_section_text(state: DataFrame, latest: DataFrame, report_specs: DataFrame,
                         spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The text each section shows: reviewer edit, generated text, a draft, or nothing."""
    approved = F.col("status").isin(*READY_STATUSES)
    allow = F.coalesce(F.col("allow_pending"), F.lit(False))
    source = (F.when(approved & F.col("edited_text").isNotNull(), F.lit("reviewer"))
              .when(approved, F.lit("generated"))
              .when(allow, F.lit("draft"))
              .otherwise(F.lit("none")))
    body = (F.when(source == "reviewer", F.col("edited_text"))
            .when(source.isin("generated", "draft"), F.col("generated")))
    joined = _with_text(state, latest, spec).join(
        report_specs.select(spec.report_col, "allow_pending"), spec.report_col, "left")
    return joined.select(spec.report_col, "section", "status", source.alias("source"),
                         body.alias("body"))


def review_queue(state: DataFrame, latest: DataFrame, verdicts: DataFrame,
                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sections still waiting for approval, with note, text presence and grounding."""
    waiting = _with_text(state.where(F.col("status").isin("pending", "flagged")), latest, spec)
    return waiting.join(verdicts.select("narrative_id", F.col("passed").alias("_passed")),
                        "narrative_id", "left").select(
        spec.report_col, "section", "status", "note", "last_seq",
        F.coalesce(F.col("has_text"), F.lit(False)).alias("has_text"),
        F.col("_passed").alias("grounding_passed"),
    )
