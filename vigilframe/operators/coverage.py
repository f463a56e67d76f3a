"""Whether stored narratives state what their section must, and how text generators compare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.functions import audit as A

# Facts that each section's text must mention, in the order in which gaps are listed.
REQUIRED_FACTS: dict[str, tuple[str, ...]] = {
    "narrative_summary": ("total_cases", "serious_cases", "top_reaction"),
    "summary_analysis": ("sex", "age_groups"),
    "reaction_analysis": ("top_reaction", "outcome_counts"),
    "serious_alerts": ("serious_cases", "expedited_cases"),
    "trends": ("monthly_cases",),
}


def report_facts(evidence: DataFrame, top_reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One small row per report: the numbers of each evidence value, and the most frequent term."""
    rid = spec.report_col
    numbers = evidence.groupBy(rid).agg(F.map_from_entries(F.collect_list(F.struct(
        F.substring_index("evidence_id", ".", -1), A.extract_numbers(F.col("value"), spec)))).alias("fact_numbers"))
    top = top_reactions.where("rank = 1").select(rid, F.lower("term").alias("top_term"))
    return numbers.join(top, rid, "left")


def narrative_coverage(narratives: DataFrame, facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per narrative of a known section: the required facts that its text does not mention.

    A number counts as mentioned wherever it stands in the text, a term in any letter case. Facts
    that the report has no data for are not required. ``facts`` is :func:`report_facts`, best read
    from storage so that Spark knows its size and leaves the texts where they are.
    """
    rid = spec.report_col
    texts = narratives.where(F.col("section").isin(*spec.section_names)).select(
        "narrative_id", rid, "section", F.lower(F.coalesce("text", F.lit(""))).alias("_text"),
        A.extract_numbers(F.col("text"), spec).alias("_numbers")).join(facts, rid, "left")

    def gap(fact: str):
        if fact == "top_reaction":
            return ~F.contains("_text", "top_term")
        return F.size(F.array_except(F.col("fact_numbers")[fact], "_numbers")) > 0

    gaps = F.lit(None).cast("array<string>")
    for section, names in REQUIRED_FACTS.items():
        listed = F.array_compact(F.array(*[F.when(F.coalesce(gap(f), F.lit(False)), F.lit(f)) for f in names]))
        gaps = F.when(F.col("section") == section, listed).otherwise(gaps)
    return texts.select("narrative_id", rid, "section", F.coalesce(gaps, F.array().cast("array<string>")).alias("missing")).dropDuplicates(
        ["narrative_id"]).withColumn("covered", F.size("missing") == 0)


def judged_narratives(narratives: DataFrame, verdicts: DataFrame, coverage: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per narrative: its generator, its grounding verdict and its missing facts."""
    models = narratives.select("narrative_id", "model").dropDuplicates(["narrative_id"])
    return verdicts.join(coverage.select("narrative_id", "missing", "covered"), "narrative_id").join(models, "narrative_id")


def evaluate_generators(judged: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Counts per report and generator, and per generator over all reports (null report)."""
    rid = spec.report_col
    per_report = judged.groupBy(rid, "model").agg(
        F.count("*").alias("n_texts"), F.count_if("passed").alias("n_grounded"),
        F.sum(F.size("numeric_offenders") + F.col("claim_offenders")).alias("grounding_violations"),
        F.count_if("covered").alias("n_covered"))
    counts = [c for c in per_report.columns if c not in (rid, "model")]
    overall = per_report.groupBy("model").agg(*[F.sum(c).alias(c) for c in counts]).withColumn(rid, F.lit(None).cast("string"))
    return per_report.unionByName(overall).withColumn("coverage_rate", F.col("n_covered") / F.col("n_texts"))
