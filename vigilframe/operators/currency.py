"""What later data changed: cases shown on superseded facts, and texts older than their figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.functions import display as D
from vigilframe.operators import history as H
from vigilframe.operators import normalize as N
from vigilframe.operators.review import valid_event

# Columns that differ between a row and its re-submission.
DELIVERY_COLUMNS = ("source_file", "loaded_at")


def followup_changes(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Case fields whose latest known value differs from the first row's, which reports show.

    A re-submission (equal to an earlier row of its case but for number, file and load time) says
    nothing new, and neither does a missing value. Rows of a case that differ are spread by their
    content first, then reduced to one candidate a field in each task, so a case with very many
    rows never meets in one place.
    """
    rid, key, order = spec.report_col, spec.id_col, spec.order_col
    content = [c for c in listing.columns if c not in (order, *DELIVERY_COLUMNS)]
    new = listing.where(F.col(key).isNotNull()).groupBy(*content).agg(F.min(order).alias(order))
    derived = new.select(rid, key, order, F.struct(*[F.col(c) for c in (order, *N.CASE_SOURCE_COLUMNS)]).alias("_row")).select(
        rid, key, order, *N.case_fields(F.col("_row"), spec))
    fields = {"received": D.iso_date_or_unknown(F.col("received_date")), "seriousness": F.col("serious_norm"),
              "expedited": F.col("expedited_norm"), "sex": F.col("sex"), "age_bucket": F.col("age_bucket"),
              "country": F.coalesce("country", F.lit("unknown"))}
    rows = derived.select(rid, key, order, *[value.alias(f"_{name}") for name, value in fields.items()])
    said = rows.groupBy(rid, key).agg(
        F.min_by(F.struct(*[f"_{name}" for name in fields]), order).alias("_shown"),
        *[F.max(F.when(F.col(f"_{name}") != "unknown", F.struct(order, F.col(f"_{name}").alias("value")))).alias(name) for name in fields])
    return said.select(rid, key, F.inline(F.array(*[F.struct(
        F.lit(name).alias("field"), F.col("_shown")[f"_{name}"].alias("shown"), F.col(name)["value"].alias("latest"),
        F.col(name)[order].alias("latest_row_no")) for name in fields]))).where("latest <> shown")


def current_texts(state: DataFrame, latest: DataFrame, events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Report sections that have a text: whose it is, when it was written and last reviewed."""
    keys = [spec.report_col, "section"]
    order = F.struct("seq", "event_id")
    acts = events.where(valid_event(spec)).groupBy(*keys).agg(
        F.max_by("acted_at", order).alias("reviewed_at"),
        F.max_by("acted_at", F.when(F.col("action") == "edit", order)).alias("edited_at"))
    edited = F.col("edited_text").isNotNull() & F.col("status").isin("approved", "edited")
    return state.join(latest.select(*keys, "has_text", "generated_at"), keys, "left").join(acts, keys, "left").where(
        edited | F.col("has_text")).select(
        *keys, "status", F.when(edited, "reviewer").otherwise("generated").alias("source"),
        F.when(edited, F.col("edited_at")).otherwise(F.col("generated_at")).alias("written_at"), "reviewed_at")


def versions_to_compare(texts: DataFrame, listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The moments at which texts were written, of reports that got rows afterwards, and whether they had rows by then."""
    rid = spec.report_col
    loaded = listing.groupBy(rid).agg(F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    return texts.select(rid, "written_at").distinct().join(loaded, rid).where("_last > written_at").select(
        rid, "written_at", (F.col("_first") <= F.col("written_at")).alias("had_rows"))


def outdated_sections(texts: DataFrame, versions: DataFrame, listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC,
                      evidence: DataFrame | None = None) -> DataFrame:
    """Per current text: its evidence that changed since it was written, and what to redo.

    ``versions`` (:func:`versions_to_compare`, read from storage) holds at most one moment per
    section. These moments cut the time of a report into periods, and the figures at each moment come
    from what the periods before it changed, so a row is evaluated once, however many moments there
    are. Reports without new rows take no part. ``evidence`` is the evidence table of ``listing``, if
    the caller has it; rows after a report's last moment are then left out.
    """
    rid = spec.report_col
    moments = versions.groupBy(rid).agg(F.array_sort(F.collect_set("written_at")).alias("_moments"))
    now = F.size("_moments")
    rows = listing.join(moments, rid).withColumn("period", F.size(F.filter("_moments", lambda at: at < F.col("loaded_at"))))
    ends = versions.join(moments, rid).select(rid, "written_at", "had_rows", (F.array_position("_moments", F.col("written_at")) - 1).cast("int").alias("period"))
    compared = ends.where("had_rows").select(rid, "period")
    if evidence is None:
        compared = compared.unionByName(moments.select(rid, now.alias("period")))
    else:
        rows = rows.where(F.col("period") < now)
    values = H.evidence_at_ends(rows.drop("_moments"), compared, spec).groupBy(rid, "evidence_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "value"))).alias("then"), F.max_by("value", "period").alias("now"))
    if evidence is not None:
        values = evidence.select(rid, "evidence_id", F.col("value").alias("now")).join(values.drop("now"), [rid, "evidence_id"], "left")
    changed = ends.join(values, rid).where(~F.col("now").eqNullSafe(F.col("then")[F.col("period")])).groupBy(
        rid, "written_at").agg(F.collect_set("evidence_id").alias("_changed"))
    declared = F.create_map(*[x for s in spec.sections for x in (
        F.lit(s.name), F.array(*[F.lit(e) for e in s.evidence]).cast("array<string>"))])
    changed_evidence = F.array_intersect(declared[F.col("section")], F.coalesce("_changed", F.array().cast("array<string>")))
    late = (F.col("source") == "generated") & (F.col("status") == "approved") & (F.col("reviewed_at") < F.col("written_at"))
    return texts.join(changed, [rid, "written_at"], "left").select(
        rid, "section", "source", "written_at", changed_evidence.alias("changed_evidence"), F.coalesce(late, F.lit(False)).alias("approval_outdated")
    ).withColumn("redo", F.when(F.size("changed_evidence") > 0, "text").when(F.col("approval_outdated"), "approval").otherwise("none"))
