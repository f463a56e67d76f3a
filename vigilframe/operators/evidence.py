"""Evidence rows and per-section evidence packets.

Every statistic is published as an addressable display string with a kind and a
provenance; a section's packet holds exactly the evidence it declares, in declared order.
A narrative generator only ever sees a packet, and the audit compares its text with the
packet's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, EVIDENCE_KINDS, ReportSpec
from vigilframe.functions import display as D
from vigilframe.operators import metrics as M


def _provenance(statistic: str, spec: ReportSpec) -> Column:
    return F.concat(F.lit(f"{statistic}() v{spec.analysis_version} dataset:"),
                    F.substring(F.coalesce(F.col("fingerprint"), F.lit("unknown")), 1, 8))


def case_labels() -> Column:
    """What a case counts under, as dimension ``d`` and label ``l``: one for each breakdown (age
    group, sex, country, reporter), its seriousness and expedited labels, and its month and date
    when dated."""
    dated = F.col("received_date").isNotNull()
    labels = [F.struct(F.lit(dim).alias("d"), F.coalesce(F.col(col), F.lit("unknown")).alias("l"))
              for dim, col in M.CASE_DIMENSIONS]
    labels += [
        F.struct(F.lit("serious").alias("d"), F.col("serious_norm").alias("l")),
        F.struct(F.lit("expedited").alias("d"), F.col("expedited_norm").alias("l")),
        F.when(dated, F.struct(F.lit("month").alias("d"),
                               F.date_format("received_date", "yyyy-MM").alias("l"))),
        F.when(dated, F.struct(F.lit("date").alias("d"),
                               F.date_format("received_date", "yyyy-MM-dd").alias("l"))),
    ]
    return F.array_compact(F.array(*labels))


def reaction_labels() -> Column:
    """What a reaction row counts under: its outcome, its term, and that again if it is serious."""
    return F.array_compact(F.array(
        F.struct(F.lit("outcome").alias("d"), F.col("outcome").alias("l")),
        F.struct(F.lit("term").alias("d"), F.col("term").alias("l")),
        F.when(F.col("serious_norm") == "serious",
               F.struct(F.lit("serious_term").alias("d"), F.col("term").alias("l")))))


def label_counts(rows: DataFrame, labels: Column, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per report, dimension and label. The number of labels per report is bounded by the value
    domains, the terms and the calendar, never by the number of rows; counts of parts add up."""
    return (rows.select(spec.report_col, F.explode(labels).alias("_x"))
            .groupBy(spec.report_col, F.col("_x.d").alias("d"), F.col("_x.l").alias("l"))
            .agg(F.count(F.lit(1)).alias("n")))


def _case_figures(counts: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every case statistic, one row per report, from the counts of case labels."""
    rid = spec.report_col
    d, lab, n = F.col("d"), F.col("l"), F.col("n")
    zero = F.lit(0).cast("bigint")

    def count_of(dim: str, label: str | None = None) -> Column:
        cond = d == dim if label is None else (d == dim) & (lab == label)
        return F.coalesce(F.sum(F.when(cond, n)), zero)

    return counts.groupBy(rid).agg(
        *[F.collect_list(F.when(d == dim, F.struct(lab.alias("label"), n.alias("n")))).alias(dim)
          for dim, _ in M.CASE_DIMENSIONS],
        F.array_sort(F.collect_list(F.when(d == "month", F.struct(lab.alias("month"),
                                                                   n.alias("n"))))).alias(
            "_months"),
        count_of("serious").alias("total_cases"),
        count_of("serious", "serious").alias("serious_cases"),
        count_of("serious", "not_serious").alias("not_serious_cases"),
        count_of("expedited", "yes").alias("expedited_cases"),
        F.min(F.when(d == "date", lab)).alias("_first_date"),
        F.max(F.when(d == "date", lab)).alias("_last_date"),
    )


def _reaction_figures(counts: DataFrame, spec: ReportSpec) -> DataFrame:
    """Outcome counts and the top terms (all rows, serious rows) per report, from the counts of
    reaction labels; the top-k window runs on (report, term) counts."""
    rid = spec.report_col
    w = Window.partitionBy(rid, "d").orderBy(F.desc("n"), F.asc("l"))
    # One filter for both, as reactions would be counted again for each branch of a union.
    kept = counts.withColumn("_r", F.row_number().over(w)).where(
        (F.col("_r") <= spec.top_k) | (F.col("d") == "outcome"))
    d = F.col("d")
    return kept.groupBy(rid).agg(
        F.collect_list(F.when(d == "outcome", F.struct(F.col("l").alias("label"), "n"))).alias(
            "outcomes"),
        F.collect_list(F.when(d == "term", F.struct(F.col("_r").alias("rank"),
                                                    F.col("l").alias("term"), "n"))).alias("top"),
        F.collect_list(F.when(d == "serious_term", F.struct(
            F.col("_r").alias("rank"), F.col("l").alias("term"), "n"))).alias("top_serious"),
    )


def _with_deltas(months: Column) -> Column:
    """array<struct<month, n>> sorted by month -> adds delta from the previous element."""
    previous = F.concat(F.array(F.lit(None).cast("struct<month:string,n:bigint>")),
                        F.slice(months, 1, F.greatest(F.size(months) - 1, F.lit(0))))
    return F.zip_with(months, previous, lambda cur, prev: F.struct(
        cur["month"].alias("month"), cur["n"].alias("n"),
        (cur["n"] - F.coalesce(prev["n"], F.lit(0))).alias("delta")))


def evidence_table(report_rows: DataFrame, cases: DataFrame, reactions: DataFrame,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Fifteen evidence rows per report of ``report_rows`` (report_id, fingerprint).

    One aggregation counts the labels of all cases, one those of all reactions.
    """
    return evidence_of_counts(report_rows, label_counts(cases, case_labels(), spec),
                              label_counts(reactions, reaction_labels(), spec), spec)


def evidence_of_counts(report_rows: DataFrame, case_counts: DataFrame, reaction_counts: DataFrame,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Fifteen evidence rows per report from the counts of its labels.

    Counts are first folded to one wide row per report, joined to the report list, then
    unpivoted, so a report with no serious case, no date or no reaction still gets every row.
    """
    rid = spec.report_col
    wide = (report_rows.select(rid, "fingerprint")
            .join(_case_figures(case_counts, spec), rid, "left")
            .join(_reaction_figures(reaction_counts, spec), rid, "left"))

    def lst(c: str) -> Column:
        return F.coalesce(F.col(c), F.array())

    def count(c: str) -> Column:
        return D.fmt_count(F.coalesce(F.col(c), F.lit(0)))

    pct = D.fmt_pct(D.pct_value(F.coalesce(F.col("serious_cases"), F.lit(0)),
                                F.coalesce(F.col("total_cases"), F.lit(0))))
    values: dict[str, tuple[Column, str]] = {
        "case.total_cases": (count("total_cases"), "metrics.case_totals"),
        "case.serious_cases": (count("serious_cases"), "metrics.case_totals"),
        "case.not_serious_cases": (count("not_serious_cases"), "metrics.case_totals"),
        "case.expedited_cases": (count("expedited_cases"), "metrics.case_totals"),
        "case.serious_pct": (pct, "metrics.serious_share"),
        "case.period_start": (F.coalesce("_first_date", F.lit("unknown")),
                              "metrics.reporting_period"),
        "case.period_end": (F.coalesce("_last_date", F.lit("unknown")),
                            "metrics.reporting_period"),
        "case.age_groups": (D.fmt_groups(lst("age_group")), "metrics.cases_by_age"),
        "case.sex": (D.fmt_groups(lst("sex")), "metrics.cases_by_sex"),
        "case.country": (D.fmt_groups(lst("country")), "metrics.cases_by_country"),
        "case.reporter_qualification": (D.fmt_groups(lst("reporter_qualification")),
                                        "metrics.cases_by_reporter"),
        "react.outcome_counts": (D.fmt_groups(lst("outcomes")), "metrics.outcome_counts"),
        "react.top_reactions": (D.fmt_ranked_pairs(lst("top")), "metrics.top_reactions"),
        "react.top_serious_reactions": (D.fmt_ranked_pairs(lst("top_serious")),
                                        "metrics.top_serious_reactions"),
        "trend.monthly_cases": (D.fmt_months(_with_deltas(lst("_months"))),
                                "metrics.monthly_trend"),
    }
    rows = [
        F.struct(F.lit(eid).alias("evidence_id"), value.alias("value"),
                 F.lit(EVIDENCE_KINDS[eid]).alias("kind"),
                 _provenance(stat, spec).alias("provenance"))
        for eid, (value, stat) in values.items()
    ]
    return wide.select(rid, F.inline(F.array(*rows)))


def _declared(spec: ReportSpec, sections: list[str] | None) -> list[tuple[str, int, str | None]]:
    names = list(spec.section_names) if sections is None else list(sections)
    entries: list[tuple[str, int, str | None]] = []
    for name in names:
        section = spec.section(name)
        if section.evidence:
            entries.extend((name, i + 1, eid) for i, eid in enumerate(section.evidence))
        else:
            entries.append((name, 0, None))
    return entries


def _declared_rows(entries: list[tuple[str, int, str | None]]) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(o).alias("ord"),
                 F.lit(e).cast("string").alias("evidence_id"))
        for s, o, e in entries
    ])).alias("_p")


def limitations_of(report_specs: DataFrame | None, spec: ReportSpec = DEFAULT_SPEC
                   ) -> DataFrame | None:
    if report_specs is None:
        return None
    return report_specs.select(spec.report_col, "limitations")


def evidence_packets(evidence: DataFrame, report_specs: DataFrame | None,
                     spec: ReportSpec = DEFAULT_SPEC,
                     sections: list[str] | None = None,
                     case_ids: DataFrame | None = None) -> DataFrame:
    """Per report and section: its declared evidence rows in order, plus the limitations.

    ``case_ids`` (report_id, section, case_ids) may name source cases of a section. They then
    stand in a column of that name, and prompts list them; without it there is no such column.

    ``evidence`` is the output of :func:`evidence_table` (every report has every id). Each
    evidence row is expanded into the packet places that declare it -- a narrow explode,
    no join -- and the report's first id also carries the rows of the sections that
    declare no evidence (ord 0, null evidence). Limitations are the report's list, or []
    when the report has no specification.
    """
    rid = spec.report_col
    entries = _declared(spec, sections)
    places: dict[str, list[tuple[str, int]]] = {}
    for section, ord_, eid in entries:
        if eid is not None:
            places.setdefault(eid, []).append((section, ord_))
    empty_sections = [s for s, _, eid in entries if eid is None]
    anchor = next(iter(EVIDENCE_KINDS))
    place = "struct<section:string,ord:int,has_value:boolean>"

    def structs(items: list[tuple[str, int, bool]]) -> Column:
        return F.array(*[F.struct(F.lit(s).alias("section"), F.lit(o).alias("ord"),
                                  F.lit(v).alias("has_value")) for s, o, v in items]
                       ).cast(f"array<{place}>")

    lookup = F.create_map(*[x for eid, ps in places.items()
                            for x in (F.lit(eid), structs([(s, o, True) for s, o in ps]))])
    extra = structs([(s, 0, False) for s in empty_sections])
    targets = F.concat(F.coalesce(lookup[F.col("evidence_id")], F.array().cast(f"array<{place}>")),
                       F.when(F.col("evidence_id") == anchor, extra).otherwise(
                           F.array().cast(f"array<{place}>")))
    packets = evidence.select(rid, "evidence_id", "value", "kind",
                              F.explode(targets).alias("_p")).select(
        rid, "_p.section", F.col("_p.ord").alias("ord"),
        *[F.when(F.col("_p.has_value"), F.col(c)).alias(c)
          for c in ("evidence_id", "value", "kind")])
    lims = limitations_of(report_specs, spec)
    if lims is not None:
        packets = packets.join(lims, rid, "left")
    else:
        packets = packets.withColumn("limitations", F.lit(None).cast("array<string>"))
    named = []
    if case_ids is not None:
        packets = packets.join(case_ids.select(rid, "section", "case_ids"), [rid, "section"], "left")
        named = ["case_ids"]
    return packets.select(
        rid, "section", F.col("ord").cast("int").alias("ord"), "evidence_id", "value", "kind",
        F.coalesce(F.col("limitations"), F.array().cast("array<string>")).alias("limitations"), *named,
    )


def missing_evidence(report_specs: DataFrame, evidence: DataFrame,
                     spec: ReportSpec = DEFAULT_SPEC,
                     sections: list[str] | None = None) -> DataFrame:
    """Declared (section, evidence id) pairs with no computed evidence row, per report."""
    rid = spec.report_col
    entries = [e for e in _declared(spec, sections) if e[2] is not None]
    declared = (
        report_specs.select(rid)
        .select(rid, _declared_rows(entries))
        .select(rid, "_p.section", "_p.evidence_id")
    )
    return declared.join(evidence.select(rid, "evidence_id"), [rid, "evidence_id"],
                         "left_anti").select(rid, "section", "evidence_id")
