"""Report statistics over the case table and the reaction table.

Case statistics count each case once, from its first row; reaction statistics count
reaction rows of every raw row. Every statistic is keyed by ``report_id``, so one job
computes them for any number of reports.

Scale notes: every aggregation here is a hash aggregation with a partial (map-side) step,
so skewed reports or terms are combined before the shuffle. Windows only run over tables
already aggregated to (report, label) grain, and top-k windows are planned with a
per-partition group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.functions import display as D
from vigilframe.functions import listing as L
from vigilframe.operators.ranking import blocked_ordinal


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def reports(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per report present in the listing, with its raw row count and a fingerprint of what
    was loaded: an order-independent XOR of hashes of the rows' numbers, files and load times.
    Stored rows don't change, so their cells need not be read for it; row numbers are unique, so no
    two rows cancel."""
    row_hash = F.xxhash64(*[F.col(c) for c in spec.load_columns if c in listing.columns])
    return listing.groupBy(spec.report_col).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lower(F.lpad(F.hex(F.bit_xor(row_hash)), 16, "0")).alias("fingerprint"),
    )


def case_totals(cases: DataFrame, report_ids: DataFrame,
                spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact case counts per report: all, serious, not serious and expedited."""
    totals = cases.groupBy(spec.report_col).agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("serious_norm") == "serious").alias("serious_cases"),
        F.count_if(F.col("serious_norm") == "not_serious").alias("not_serious_cases"),
        F.count_if(F.col("expedited_norm") == "yes").alias("expedited_cases"),
    )
    return report_ids.select(spec.report_col).join(totals, spec.report_col, "left").select(
        spec.report_col,
        *[F.coalesce(c, _zero()).alias(c)
          for c in ("total_cases", "serious_cases", "not_serious_cases", "expedited_cases")],
    )


def serious_share(totals: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of serious cases as a double and as its one-decimal display text."""
    pct = D.pct_value(F.col("serious_cases"), F.col("total_cases"))
    return totals.select(spec.report_col, pct.alias("serious_pct")).withColumn(
        "serious_pct_text", D.fmt_pct(F.col("serious_pct")))


def reporting_period(cases: DataFrame, report_ids: DataFrame,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """First and last case received date per report; texts read 'unknown' when none."""
    period = cases.groupBy(spec.report_col).agg(
        F.min("received_date").alias("period_start"), F.max("received_date").alias("period_end"))
    return report_ids.select(spec.report_col).join(period, spec.report_col, "left").select(
        spec.report_col, "period_start", "period_end",
        D.iso_date_or_unknown(F.col("period_start")).alias("period_start_text"),
        D.iso_date_or_unknown(F.col("period_end")).alias("period_end_text"),
    )


# Case-table column behind each case breakdown, and the breakdown's dimension name.
CASE_DIMENSIONS: tuple[tuple[str, str], ...] = (
    ("age_group", "age_bucket"),
    ("sex", "sex"),
    ("country", "country"),
    ("reporter_qualification", "qualification"),
)


def case_breakdowns(cases: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """All four case breakdowns in one pass: (report_id, dimension, label, n).

    One ``Expand`` of each case into its four labels feeds one aggregation and one shuffle.
    """
    stacked = cases.select(
        spec.report_col,
        F.explode(F.array(*[
            F.struct(F.lit(dim).alias("dimension"),
                     F.coalesce(F.col(col), F.lit("unknown")).alias("label"))
            for dim, col in CASE_DIMENSIONS
        ])).alias("_d"),
    )
    return stacked.groupBy(spec.report_col, F.col("_d.dimension").alias("dimension"),
                           F.col("_d.label").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))


def _case_counts(cases: DataFrame, col: str, out: str, spec: ReportSpec) -> DataFrame:
    return cases.groupBy(spec.report_col, F.coalesce(F.col(col), F.lit("unknown")).alias(out)
                         ).agg(F.count(F.lit(1)).alias("n_cases"))


def cases_by_age(cases: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return _case_counts(cases, "age_bucket", "age_bucket", spec)


def cases_by_sex(cases: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return _case_counts(cases, "sex", "sex", spec)


def cases_by_country(cases: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return _case_counts(cases, "country", "country", spec)


def cases_by_reporter(cases: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return _case_counts(cases, "qualification", "qualification", spec)


def outcome_counts(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Reaction rows per outcome, padded 'unknown' outcomes included."""
    return reactions.groupBy(spec.report_col, "outcome").agg(
        F.count(F.lit(1)).alias("n_reactions"))


def top_terms(reactions: DataFrame, k: int, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The k most frequent terms per report by reaction rows; ties by term ascending."""
    counts = reactions.groupBy(spec.report_col, "term").agg(
        F.count(F.lit(1)).alias("n_reactions"))
    w = Window.partitionBy(spec.report_col).orderBy(F.desc("n_reactions"), F.asc("term"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(spec.report_col, "rank", "term", "n_reactions")
    )


def top_reactions(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return top_terms(reactions, spec.top_k, spec)


def top_serious_reactions(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Top terms among reaction rows whose own raw row is flagged serious."""
    return top_terms(reactions.where(F.col("serious_norm") == "serious"), spec.top_k, spec)


def reaction_outcome_matrix(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC
                            ) -> DataFrame:
    """For each report's top terms (as :func:`top_reactions`), reaction rows per outcome.

    The top-term table has at most k rows per report, so its join with the reaction table
    is a size-checked broadcast; the counts are one partial aggregation.
    """
    top = top_reactions(reactions, spec).select(spec.report_col, "term", "rank")
    return reactions.join(top, [spec.report_col, "term"], "inner").groupBy(
        spec.report_col, "rank", "term", "outcome").agg(F.count(F.lit(1)).alias("n_reactions"))


def monthly_trend(cases: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Dated cases per calendar month, with the change from the previous observed month."""
    months = cases.where(F.col("received_date").isNotNull()).groupBy(
        spec.report_col, F.date_format("received_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_cases"))
    return monthly_deltas(months, spec)


def monthly_deltas(months: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds delta = n_cases minus the previous observed month's n_cases (0 before the first).

    The window runs over the (report, month) table, at most one row per calendar month.
    """
    w = Window.partitionBy(spec.report_col).orderBy("month")
    return months.select(
        spec.report_col, "month", "n_cases",
        (F.col("n_cases") - F.lag("n_cases", 1, 0).over(w)).cast("bigint").alias("delta"),
    )


def case_terms(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per case with at least one term: its distinct ``terms`` in first-seen order.

    Terms are first reduced to one row per (case, term) holding the position of first
    sight, so the per-case list is bounded by the case's distinct terms, never by its raw
    rows. The position is a decimal key (row number, then term position) so the reduction
    stays a hash aggregation.
    """
    key = (F.col(spec.order_col).cast("decimal(38,0)") * F.lit(10 ** 10).cast("decimal(38,0)")
           + F.col("pos").cast("decimal(38,0)"))
    firsts = (
        reactions.where(F.col(spec.id_col).isNotNull())
        .groupBy(spec.report_col, spec.id_col, "term")
        .agg(F.min(key).alias("_seen"))
    )
    lists = firsts.groupBy(spec.report_col, spec.id_col).agg(
        F.array_sort(F.collect_list(F.struct("_seen", "term"))).alias("_terms"))
    return lists.select(spec.report_col, spec.id_col, F.transform("_terms", lambda x: x["term"]).alias("terms"))


def case_reaction_lists(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per case with at least one term: its distinct terms in first-seen order joined by
    '; ', and their number."""
    return case_terms(reactions, spec).select(
        spec.report_col, spec.id_col,
        F.array_join("terms", "; ").alias("reactions"),
        F.size("terms").cast("bigint").alias("n_terms"),
    )


def case_reactions(cases: DataFrame, reactions: DataFrame,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per case of ``cases``: its distinct terms in first-seen order ('' and 0 when none)."""
    joined = cases.select(spec.report_col, spec.id_col).join(
        case_reaction_lists(reactions, spec), [spec.report_col, spec.id_col], "left")
    return joined.select(
        spec.report_col, spec.id_col,
        F.coalesce("reactions", F.lit("")).alias("reactions"),
        F.coalesce("n_terms", _zero()).alias("n_terms"),
    )


def ranked_breakdowns(cases: DataFrame, reactions: DataFrame,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The four case breakdowns and the outcome counts, ranked for display."""
    outcomes = outcome_counts(reactions, spec).select(
        spec.report_col, F.lit("outcome").alias("dimension"), F.col("outcome").alias("label"),
        F.col("n_reactions").alias("n"))
    table = case_breakdowns(cases, spec).unionByName(outcomes)
    w = Window.partitionBy(spec.report_col, "dimension").orderBy(F.desc("n"), F.asc("label"))
    return table.select(spec.report_col, "dimension",
                        F.row_number().over(w).alias("rank"), "label", "n")


def case_listing(cases: DataFrame, reactions_per_case: DataFrame,
                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One display row per case, numbered in first-seen order within its report.

    ``reactions_per_case`` is :func:`case_reaction_lists` (cases without terms may be
    absent); ``cases`` is read once."""
    joined = cases.join(reactions_per_case, [spec.report_col, spec.id_col], "left")
    numbered = blocked_ordinal(joined, [spec.report_col], "first_row_no", "ord")
    return numbered.select(
        spec.report_col, "ord", spec.id_col,
        D.iso_date_or_unknown(F.col("received_date")).alias("received"),
        F.col("serious_norm").alias("seriousness"),
        F.col("expedited_norm").alias("expedited"),
        "sex", "age_bucket",
        F.coalesce("country", F.lit("unknown")).alias("country"),
        F.coalesce("reactions", F.lit("")).alias("reactions"),
    )


def display_values(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Display strings of per-report raw-row figures: count, serious share, value groups."""
    groups = listing.groupBy(spec.report_col,
                             F.coalesce(F.col("serious"), F.lit("unknown")).alias("label")
                             ).agg(F.count(F.lit(1)).alias("n"))
    per_report = groups.groupBy(spec.report_col).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("label") == "serious", F.col("n")).otherwise(0)).alias("serious"),
        F.collect_list(F.struct("label", "n")).alias("_groups"),
    )
    return per_report.select(
        spec.report_col,
        D.fmt_count(F.col("rows")).alias("rows_text"),
        D.fmt_pct(D.pct_value(F.col("serious"), F.col("rows"))).alias("pct_text"),
        D.fmt_groups(F.col("_groups")).alias("groups_text"),
    )


def case_listing_paged(listed: DataFrame, page_size: int = 25, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The rows of ``case_listing`` with the page of the report's case index that each stands on."""
    rid, at = spec.report_col, F.col("ord") - 1
    pages = listed.groupBy(rid).agg(F.ceil(F.count("*") / page_size).alias("n_pages"))
    return listed.join(pages, rid).select(
        rid, (F.floor(at / page_size) + 1).alias("page"), (at % page_size + 1).cast("int").alias("pos"),
        "n_pages", *[c for c in listed.columns if c != rid])


def expedited_timeliness(first_rows: DataFrame, days: int = 15, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Expedited cases per report and month of receipt, and those loaded more than ``days`` days later.

    ``first_rows`` has the first raw row of each case. Load dates are calendar dates in UTC.
    """
    received = L.received_date(F.col("receivedate"))
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("loaded_at").cast("timestamp")) / 86_400).cast("int"))
    cases = first_rows.where(L.expedited_norm(F.col("fulfillexpeditecriteria")) == "yes").select(
        spec.report_col, received.alias("received"), loaded.alias("loaded")).where("received IS NOT NULL")
    return cases.groupBy(spec.report_col, F.date_format("received", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_expedited"), F.count_if(F.date_diff("loaded", "received") > days).alias("n_late"))
