"""From raw listing rows to the case table and the reaction table.

A listing has three grains: raw rows, cases (the first row of each
``(report_id, safetyreportid)``) and reactions (one row per packed term of every raw row).

Scale notes: the only shuffle here is the case grouping. It is one hash-partitioned
aggregation whose partial step keeps one candidate first row per case and map task, so a
case id that spans a third of the table still reaches the reducer as a handful of rows.
The reaction table is a narrow ``posexplode``; it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.functions import listing as L

# Raw columns the case table derives its fields from.
CASE_SOURCE_COLUMNS = (
    "serious",
    "fulfillexpeditecriteria",
    "patient_patientsex",
    "patient_patientonsetage",
    "patient_patientonsetageunit",
    "occurcountry",
    "primarysource_reportercountry",
    "receivedate",
    "primarysource_qualification",
)


def _keyed(listing: DataFrame, spec: ReportSpec) -> DataFrame:
    return listing.where(F.col(spec.id_col).isNotNull())


# ---------------------------------------------------------------- row-level derivations


def normalize_flags(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw row: seriousness and expedited flag mapped to their normalized values."""
    return listing.select(
        spec.order_col,
        spec.report_col,
        L.serious_norm(F.col("serious")).alias("serious_norm"),
        L.expedited_norm(F.col("fulfillexpeditecriteria")).alias("expedited_norm"),
    )


def resolve_country(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw row: occurrence country, else reporter country, and whether it fell back."""
    occur = F.col("occurcountry")
    return listing.select(
        spec.order_col,
        spec.report_col,
        L.resolved_country(occur, F.col("primarysource_reportercountry")).alias("country"),
        L.country_source(occur).alias("country_source"),
        occur.isNull().alias("fallback"),
    )


def parse_received_date(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw row: the YYYYMMDD received date as a date, null when not a real date."""
    return listing.select(spec.order_col, spec.report_col,
                          L.received_date(F.col("receivedate")).alias("received_date"))


def age_in_years(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw row: onset age converted to years by its unit, null when unusable."""
    return listing.select(
        spec.order_col,
        spec.report_col,
        L.age_years(F.col("patient_patientonsetage"), F.col("patient_patientonsetageunit"),
                    spec).alias("age_years"),
    )


def age_bucket(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw row: its age group."""
    years = L.age_years(F.col("patient_patientonsetage"), F.col("patient_patientonsetageunit"),
                        spec)
    return listing.select(spec.order_col, spec.report_col,
                          L.age_bucket(years, spec).alias("age_bucket"))


# ---------------------------------------------------------------------------- case grain


def dedup_cases(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The whole first raw row (smallest order key) of every case, columns unchanged.

    Rows with a null case id belong to no case. Later rows are dropped even when their
    values differ. The choice is by the order key, so it does not depend on partitioning.
    """
    cols = listing.columns
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(spec.order_col))
    return (
        _keyed(listing, spec)
        .groupBy(spec.report_col, spec.id_col)
        .agg(first.alias("_first"))
        .select(*[F.col("_first")[c].alias(c) for c in cols])
    )


def rows_per_case(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw rows behind each case, with its first and last order key."""
    order = F.col(spec.order_col)
    return (
        _keyed(listing, spec)
        .groupBy(spec.report_col, spec.id_col)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(order).alias("first_row_no"),
             F.max(order).alias("last_row_no"))
    )


def case_fields(first: Column, spec: ReportSpec = DEFAULT_SPEC) -> list[Column]:
    """Case-table fields derived from a struct holding a case's first raw row."""
    years = L.age_years(first["patient_patientonsetage"], first["patient_patientonsetageunit"],
                        spec)
    occur = first["occurcountry"]
    return [
        first[spec.order_col].alias("first_row_no"),
        L.serious_norm(first["serious"]).alias("serious_norm"),
        L.expedited_norm(first["fulfillexpeditecriteria"]).alias("expedited_norm"),
        L.sex_label(first["patient_patientsex"]).alias("sex"),
        years.alias("age_years"),
        L.age_bucket(years, spec).alias("age_bucket"),
        L.resolved_country(occur, first["primarysource_reportercountry"]).alias("country"),
        L.country_source(occur).alias("country_source"),
        L.received_date(first["receivedate"]).alias("received_date"),
        F.coalesce(first["primarysource_qualification"], F.lit("unknown")).alias(
            "qualification"),
    ]


CASE_TABLE_COLUMNS = (
    "report_id", "safetyreportid", "first_row_no", "serious_norm", "expedited_norm", "sex",
    "age_years", "age_bucket", "country", "country_source", "received_date", "qualification",
    "n_rows",
)


def case_table(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per case, built from its first raw row, with the case's raw-row count.

    One aggregation does both the first-row choice and the count, so the listing is
    shuffled once, and only the nine raw columns the case fields need travel.
    """
    order = F.col(spec.order_col)
    first = F.min_by(F.struct(order, *[F.col(c) for c in CASE_SOURCE_COLUMNS]), order)
    return (
        _keyed(listing, spec)
        .groupBy(spec.report_col, spec.id_col)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_rows"))
        .select(spec.report_col, spec.id_col, *case_fields(F.col("_first"), spec), "n_rows")
    )


# ------------------------------------------------------------------------ reaction grain


def with_aligned_outcomes(listing: DataFrame) -> DataFrame:
    """Adds terms, outcomes (padded with 'unknown' or cut to the term count), padded,
    dropped and aligned to every raw row."""
    terms = L.split_tokens(F.col("patient_reaction_reactionmeddrapt"))
    outs = L.split_tokens(F.col("patient_reaction_reactionoutcome"))
    return (
        listing.withColumns({"terms": terms, "_outs": outs})
        .withColumns({
            "outcomes": F.transform(
                "terms", lambda _t, i: F.coalesce(F.get(F.col("_outs"), i), F.lit("unknown"))),
            "padded": F.greatest(F.size("terms") - F.size("_outs"), F.lit(0)),
            "dropped": F.greatest(F.size("_outs") - F.size("terms"), F.lit(0)),
            "aligned": F.size("terms") == F.size("_outs"),
        })
        .drop("_outs")
    )


def align_outcomes(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw row: the clean term and outcome lists and the padding counters."""
    return with_aligned_outcomes(listing).select(
        spec.order_col, spec.report_col, "terms", "outcomes", "padded", "dropped", "aligned")


REACTION_TABLE_COLUMNS = (
    "report_id", "row_no", "pos", "safetyreportid", "term", "outcome", "serious_norm",
    "expedited_norm", "country", "received_date",
)


def reaction_table(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per term of every raw row, with that row's own flags, country and date.

    Repeated submissions, follow-ups and rows without a case id all contribute. The
    explode is narrow; filters on the flags are pushed below it by the optimizer.
    """
    exploded = with_aligned_outcomes(listing).select(
        spec.report_col,
        spec.order_col,
        spec.id_col,
        F.posexplode(F.arrays_zip("terms", "outcomes")).alias("pos", "_r"),
        L.serious_norm(F.col("serious")).alias("serious_norm"),
        L.expedited_norm(F.col("fulfillexpeditecriteria")).alias("expedited_norm"),
        F.coalesce(L.resolved_country(F.col("occurcountry"),
                                      F.col("primarysource_reportercountry")),
                   F.lit("unknown")).alias("country"),
        L.received_date(F.col("receivedate")).alias("received_date"),
    )
    return exploded.select(
        spec.report_col, spec.order_col, "pos", spec.id_col,
        F.col("_r.terms").alias("term"), F.col("_r.outcomes").alias("outcome"),
        "serious_norm", "expedited_norm", "country", "received_date",
    )


# ------------------------------------------------------------------------------ audit


def normalization_audit(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC,
                        cases: DataFrame | None = None) -> DataFrame:
    """Per report: row, case and reaction counters and the padding and fallback counts.

    Row-grain counters come from one aggregate over raw rows; case-grain counters from
    one aggregate over the case table. Both are tiny per-report tables joined at the end.
    """
    aligned = with_aligned_outcomes(listing)
    rows = aligned.groupBy(spec.report_col).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(F.size("terms")).cast("bigint").alias("reaction_tokens"),
        F.count_if(~F.col("aligned")).alias("misaligned_rows"),
        F.sum("padded").cast("bigint").alias("padded_outcomes"),
        F.sum("dropped").cast("bigint").alias("dropped_outcomes"),
        F.count_if(F.col("occurcountry").isNull()).alias("null_occurcountry_rows"),
    )
    cases = case_table(listing, spec) if cases is None else cases
    per_case = cases.groupBy(spec.report_col).agg(
        F.count(F.lit(1)).alias("unique_cases"),
        F.count_if(F.col("country_source") == "fallback").alias("country_fallback_cases"),
        F.count_if(F.col("age_bucket") == "unknown").alias("unknown_age_cases"),
        F.count_if(F.col("country").isNull()).alias("unknown_country_cases"),
    )
    zero = F.lit(0).cast("bigint")
    return rows.join(per_case, spec.report_col, "left").select(
        spec.report_col,
        "raw_rows",
        F.coalesce("unique_cases", zero).alias("unique_cases"),
        F.coalesce("reaction_tokens", zero).alias("reaction_tokens"),
        "misaligned_rows",
        F.coalesce("padded_outcomes", zero).alias("padded_outcomes"),
        F.coalesce("dropped_outcomes", zero).alias("dropped_outcomes"),
        F.coalesce("country_fallback_cases", zero).alias("country_fallback_cases"),
        F.coalesce("unknown_age_cases", zero).alias("unknown_age_cases"),
        F.coalesce("unknown_country_cases", zero).alias("unknown_country_cases"),
        "null_occurcountry_rows",
    )
