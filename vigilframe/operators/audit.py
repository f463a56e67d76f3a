"""Grounding audit of stored narrative texts.

A narrative passes only when every number it states appears in its section packet's
evidence values and it makes no unsupported claim (expectedness, organ class, actions,
signals, safety conclusions, causality, leaked planning) outside a sentence that denies
the data exists. The audit is deterministic and runs over any number of narratives.

Scale notes: texts are audited where they are read (narrow projections); the only
shuffles are the narrative de-duplication after the projection (ids and small arrays,
never the texts) and joins with per-section packet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.functions import audit as A
from vigilframe.functions.text import non_blank, sql_str, strip


def _in_sections(narratives: DataFrame, spec: ReportSpec) -> DataFrame:
    return narratives.where(F.col("section").isin(*spec.section_names))


def _once(df: DataFrame) -> DataFrame:
    """One row per narrative id (rows equal in narrative_id are copies)."""
    return df.dropDuplicates(["narrative_id"])


def extract_numbers(narratives: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return _once(narratives.select("narrative_id", spec.report_col,
                                   A.extract_numbers(F.col("text"), spec).alias("numbers")))


def packet_numbers(packets: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Allowed numbers per (report, section): the numbers of its evidence values."""
    return packets.groupBy(spec.report_col, "section").agg(
        A.extract_numbers(F.array_join(F.collect_list("value"), " "), spec).alias("allowed"))


def numeric_grounding(narratives: DataFrame, packets: DataFrame,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Numbers of each narrative that no evidence value of its section packet contains."""
    found = _once(_in_sections(narratives, spec).select(
        "narrative_id", spec.report_col, "section",
        A.extract_numbers(F.col("text"), spec).alias("numbers")))
    joined = found.join(packet_numbers(packets, spec), [spec.report_col, "section"], "left")
    offenders = F.array_sort(F.array_except(
        "numbers", F.coalesce(F.col("allowed"), F.array().cast("array<string>"))))
    return joined.select("narrative_id", spec.report_col, "section",
                         offenders.alias("offenders")).withColumn(
        "passed", F.size("offenders") == 0)


def denial_sentences(narratives: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every non-empty sentence of each narrative, marked when it denies data exists."""
    pieces = _once(narratives.select("narrative_id", "text")).select(
        "narrative_id", F.posexplode(A.sentence_pieces(F.col("text"))).alias("sent_no", "_s"))
    return pieces.select("narrative_id", F.col("sent_no").cast("int").alias("sent_no"),
                         strip(F.col("_s")).alias("sentence")).where(
        F.col("sentence") != "").withColumn("is_denial",
                                            A.is_denial(F.col("sentence"), spec))


def unsupported_claims(narratives: DataFrame, report_specs: DataFrame,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Claim findings per narrative: at most one per active rule pattern, its first match
    starting outside a denial sentence.

    Staged projections: sentence denial flags, the escaped product name and the joined
    limitations; a gate and ``regexp_like`` guard per pattern; the matches and the text
    between them for the patterns that hit; one fold per pattern; then stripping and
    clipping. Every stage reads plain columns of the previous one, each used more than
    once, so the optimizer keeps the stages apart and no regular expression runs twice
    over a text. The stages are written as SQL expressions to keep plan building cheap.
    """
    specs = report_specs.select(spec.report_col, "product_name", "limitations")
    keys = ["narrative_id", spec.report_col, "section"]
    texts = _in_sections(narratives, spec).join(specs, spec.report_col, "left").select(
        *keys,
        F.coalesce(F.col("text"), F.lit("")).alias("_t"),
        A.denial_flags(F.col("text"), spec).alias("_den"),
        A.escaped_product(F.col("product_name")).alias("_prod"),
        A.joined_limitations(F.col("limitations")).alias("_lims"))
    patterns = A.claim_patterns(spec)
    idx = range(len(patterns))
    guarded = texts.selectExpr(
        *keys, "_t", "_den", "_prod",
        *[f"{A.gate_sql(gate)} AND coalesce(regexp_like(_t, {pat}), false) AS _g{i}"
          for i, (_, _, gate, pat) in enumerate(patterns)])
    matched = guarded.selectExpr(
        *keys, "_den",
        *[f"CASE WHEN _g{i} THEN regexp_extract_all(_t, {pat}, 0) END AS _m{i}"
          for i, (_, _, _, pat) in enumerate(patterns)],
        *[f"CASE WHEN _g{i} THEN split(_t, {pat}, -1) END AS _p{i}"
          for i, (_, _, _, pat) in enumerate(patterns)])
    hits = matched.select(
        *keys,
        *[F.when(F.col(f"_m{i}").isNotNull(), A.first_undenied(f"_p{i}", f"_m{i}", "_den")
                 ).alias(f"_h{i}") for i in idx])
    stripped = hits.select(*keys, *[strip(F.col(f"_h{i}")).alias(f"_s{i}") for i in idx])
    items = ", ".join(
        f"named_struct('rule', {sql_str(rule)}, 'pattern_no', {no}, "
        f"'phrase', {A.clip_sql(f'_s{i}')})"
        for i, (rule, no, _, _) in enumerate(patterns))
    found = stripped.selectExpr(
        *keys, f"inline(filter(array({items}), x -> x.phrase IS NOT NULL))")
    return found.dropDuplicates(["narrative_id", "rule", "pattern_no"]).select(
        *keys, "rule", F.col("pattern_no").cast("int").alias("pattern_no"), "phrase")


def grounding_verdict(numeric: DataFrame, claims: DataFrame,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Pass only with no numeric offender and no claim finding."""
    counts = claims.groupBy("narrative_id").agg(F.count(F.lit(1)).alias("claim_offenders"))
    return numeric.join(counts, "narrative_id", "left").select(
        "narrative_id", spec.report_col, "section",
        (F.col("passed") & (F.coalesce("claim_offenders", F.lit(0)) == 0)).alias("passed"),
        F.col("offenders").alias("numeric_offenders"),
        F.coalesce("claim_offenders", F.lit(0)).cast("bigint").alias("claim_offenders"),
    )


def latest_narratives(narratives: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The current text of each report section: latest generated_at, then largest id.

    One aggregation per (report, section); the partial step keeps one candidate per map
    task, so many regenerations of a section never gather in one place.
    """
    latest = F.max_by(F.struct("narrative_id", "text", "model", "generated_at"),
                      F.struct("generated_at", "narrative_id"))
    grouped = _in_sections(narratives, spec).groupBy(spec.report_col, "section").agg(
        latest.alias("_l"), F.count_distinct("narrative_id").alias("n_versions"))
    return grouped.select(
        spec.report_col, "section", F.col("_l.narrative_id").alias("narrative_id"),
        F.col("_l.text").alias("text"), F.col("_l.model").alias("model"),
        F.col("_l.generated_at").alias("generated_at"),
        non_blank(F.col("_l.text")).alias("has_text"), "n_versions",
    )


def offenders_by_rule(latest: DataFrame, report_specs: DataFrame,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Claim findings of the current narratives, per report and rule."""
    claims = unsupported_claims(latest.select("narrative_id", spec.report_col, "section", "text"),
                                report_specs, spec)
    return claims.groupBy(spec.report_col, "rule").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count_distinct("section").alias("n_sections"),
        F.array_sort(F.collect_set("section")).alias("sections"),
    )


# What a reviewer is told about a finding of each rule.
REASONS: dict[str, str] = {
    "number": "No evidence value of this section contains this number.",
    "expectedness": "The listing does not say which reactions the product information covers.",
    "system_organ_class": "The listing has reaction terms but no organ classes.",
    "history_of_actions": "No record of regulatory or safety actions was delivered with the data.",
    "safety_signal": "Counts of reports cannot show a signal without an assessment, and none was delivered.",
    "safety_conclusion": "Reported cases cannot show how safe a product is: patients without a reaction are not counted.",
    "causality": "The listing links reactions to a product by report only, not by an assessed cause.",
    "chain_of_thought": "This is an instruction or a note of the text generator, not a statement about the data.",
}


def audit_shown_texts(shown: DataFrame, packets: DataFrame, report_specs: DataFrame,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Findings, with a reason, in the texts that reports show, whoever wrote them.

    ``shown`` has report_id, section, source and body. Sections that print a fixed text are left out.
    """
    keys = [spec.report_col, "section"]
    printed = [s.name for s in spec.sections if s.fixed_text is None]
    texts = shown.where(F.col("body").isNotNull() & F.col("section").isin(*printed)).select(
        F.struct(*keys).alias("narrative_id"), *keys, F.col("body").alias("text"))
    numbers = numeric_grounding(texts, packets, spec).select(
        *keys, F.lit("number").alias("rule"), F.lit(0).alias("pattern_no"), F.explode("offenders").alias("finding"))
    claims = unsupported_claims(texts, report_specs, spec).select(*keys, "rule", "pattern_no", F.col("phrase").alias("finding"))
    reasons = F.create_map(*[F.lit(x) for pair in REASONS.items() for x in pair])
    return numbers.unionByName(claims).join(shown.select(*keys, "source"), keys).select(
        *keys, "source", "rule", "pattern_no", "finding", reasons[F.col("rule")].alias("reason"))
