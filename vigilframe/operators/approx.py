"""Fast estimates for monitoring large listings before the exact run.

``approx_case_totals`` uses HyperLogLog++ (``approx_count_distinct``) per report; a case belongs
to one report, so the overall estimate is their sum. ``approx_top_reactions`` uses Spark's
frequent-items sketch (``approx_top_k``), whose memory does not depend on the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec


def approx_case_totals(listing: DataFrame, rsd: float = 0.01,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Estimated distinct cases per report and overall, with exact raw row counts."""
    rid = spec.report_col
    per_report = listing.groupBy(rid).agg(
        F.approx_count_distinct(spec.id_col, rsd).cast("double").alias("cases_est"),
        F.count(F.lit(1)).alias("rows"))
    both = F.array(F.col(rid), F.lit(None).cast("string"))
    return per_report.select(F.explode(both).alias(rid), "cases_est", "rows").groupBy(rid).agg(
        F.sum("cases_est").alias("cases_est"), F.sum("rows").alias("rows"))


def approx_top_reactions(reactions: DataFrame, k: int = 10, tracked: int = 10_000,
                         spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Up to k terms per report by estimated reaction rows, from a sketch of ``tracked`` items."""
    rid = spec.report_col
    found = reactions.where(F.col("term").isNotNull()).groupBy(rid).agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    est = found.select(rid, F.explode("top").alias("t")).select(
        rid, F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("n_est"))
    w = Window.partitionBy(rid).orderBy(F.desc("n_est"), F.asc("term"))
    return est.select(rid, F.row_number().over(w).alias("rank"), "term", "n_est")
