"""The cases behind every published figure, for reviewers who check it and prompts that name their sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.llm.texts import likely_among, stored
from vigilframe.operators import evidence as E

#: Figures and the dimension of their items, as :func:`evidence.case_labels` and ``reaction_labels`` name them.
CASE_LISTS = {"age_group": "case.age_groups", "sex": "case.sex", "country": "case.country",
              "reporter_qualification": "case.reporter_qualification", "month": "trend.monthly_cases"}
REACTION_LISTS = {"outcome": "react.outcome_counts", "term": "react.top_reactions", "serious_term": "react.top_serious_reactions"}


def _counted_in() -> Column:
    """The single figures that a case counts in."""
    figure = lambda name, when: F.when(when, F.struct(F.lit(name).alias("evidence_id"), F.lit("").alias("item")))
    serious = F.col("serious_norm") == "serious"
    return F.array_compact(F.array(
        figure("case.total_cases", F.lit(True)), figure("case.serious_cases", serious), figure("case.serious_pct", serious),
        figure("case.not_serious_cases", F.col("serious_norm") == "not_serious"), figure("case.expedited_cases", F.col("expedited_norm") == "yes"),
        figure("case.period_start", F.col("received_date") == F.col("first_date")), figure("case.period_end", F.col("received_date") == F.col("last_date"))))


def _named(lists: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in lists.items() for x in pair])[F.col("d")]


def figure_sources(cases: DataFrame, reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per report, figure, item and case counted in it, with ``n``, how often it counts there.

    ``item`` is the label, term or month of a list, '' for a single figure. In reaction figures ``n``
    counts the case's reaction rows; rows without a case id stand together. Only items that the
    figure shows appear. For counts and lists, ``n`` adds up to the number shown.

    The few top terms of each report are found first. A fixed-size filter then leaves out most other
    reactions before those of a case are added up.
    """
    rid, case = spec.report_col, spec.id_col
    period = cases.groupBy(rid).agg(F.min("received_date").alias("first_date"), F.max("received_date").alias("last_date"))
    single = cases.join(period, rid).select(rid, case, F.inline(_counted_in())).select(rid, "evidence_id", "item", case, F.lit(1).cast("long").alias("n"))
    labelled = cases.select(rid, case, F.inline(E.case_labels())).select(rid, _named(CASE_LISTS).alias("evidence_id"), F.col("l").alias("item"), case, F.lit(1).cast("long").alias("n"))

    labels = reactions.select(rid, case, F.inline(E.reaction_labels()))
    per_case = lambda rows: rows.groupBy(rid, case, "d", "l").agg(F.count("*").alias("n"))
    item = [rid, "d", "l"]
    top = stored(top_items(labels.where("d <> 'outcome'"), spec), "figure_items")
    terms = per_case(labels.where("d <> 'outcome'").where(likely_among(top, words=1 << 17)(*map(F.col, item))))
    shown = per_case(labels.where("d = 'outcome'")).unionByName(terms.join(top, item, "left_semi"))
    return single.unionByName(labelled.where("evidence_id IS NOT NULL")).unionByName(
        shown.select(rid, _named(REACTION_LISTS).alias("evidence_id"), F.col("l").alias("item"), case, "n"))


def top_items(labels: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The most frequent labels of each report and dimension."""
    order = Window.partitionBy(spec.report_col, "d").orderBy(F.desc("all"), F.asc("l"))
    return labels.groupBy(spec.report_col, "d", "l").agg(F.count("*").alias("all")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= spec.top_k).select(spec.report_col, "d", "l")


def section_case_ids(sources: DataFrame, evidence_ids: list[str], most: int = 20, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Case ids to name in prompts: for each report section that shows one of ``evidence_ids``, the
    first ``most`` cases behind these figures in the order of their ids."""
    sections = {eid: [s.name for s in spec.sections if eid in s.evidence] for eid in evidence_ids}
    places = F.create_map(*[x for eid, names in sections.items() for x in (F.lit(eid), F.array(*map(F.lit, names)).cast("array<string>"))])
    named = sources.where(F.col("evidence_id").isin(evidence_ids) & F.col(spec.id_col).isNotNull()).select(
        spec.report_col, spec.id_col, F.explode(places[F.col("evidence_id")]).alias("section")).distinct()
    first = Window.partitionBy(spec.report_col, "section").orderBy(spec.id_col)
    return named.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most).groupBy(spec.report_col, "section").agg(
        F.array_sort(F.collect_list(spec.id_col)).alias("case_ids"))
