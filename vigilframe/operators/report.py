"""Report lineage and the Markdown report as ordered lines.

A report is never built as one string: every piece (header, section texts, count tables,
case index, traceability appendix, manifest) is a DataFrame of lines keyed by
``(report_id, block, part, ord)``, so the case index -- which grows with the data -- stays
distributed until the partitioned text writer lays it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, NOT_SUPPLIED, ReportSpec

LINE_COLUMNS = ("report_id", "block", "part", "ord", "line")
_LAST = 1 << 40


def prompt_version(templates: DataFrame) -> str:
    """First 12 hex digits of SHA-256 over every template's name then body, in name order.

    The template table is a small fixed configuration table; its one-row digest is read
    on the driver.
    """
    joined = F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("template_name", "body"))),
        lambda t: F.concat(t["template_name"], t["body"])), "")
    return templates.agg(F.substring(F.sha2(joined, 256), 1, 12).alias("v")).first()["v"]


#: How the line begins that tells when a report was generated.
GENERATED_AT = "- Generated at: "


def is_dated(line: Column) -> Column:
    """Whether a report's line differs from run to run with equal content."""
    return line.startswith(GENERATED_AT)


def evidence_id_map(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    return F.create_map(*[x for s in spec.sections for x in (
        F.lit(s.name), F.array(*[F.lit(e) for e in s.evidence]).cast("array<string>"))])


def report_manifest(report_rows: DataFrame, latest: DataFrame, templates_version: str,
                    generated_at: str, spec: ReportSpec = DEFAULT_SPEC,
                    dataset_hashes: DataFrame | None = None) -> DataFrame:
    """One lineage row per report of ``report_rows`` (report_id, raw_rows, fingerprint).

    ``dataset_sha256`` is the landed files' dataset hash when ``dataset_hashes`` is given,
    else a SHA-256 over the report's row count and content fingerprint.
    """
    rid = spec.report_col
    summary_model = latest.where(F.col("section") == spec.section_names[0]).select(
        rid, "model")
    rows = report_rows.join(summary_model, rid, "left")
    if dataset_hashes is not None:
        rows = rows.join(dataset_hashes.select(rid, F.col("dataset_sha256").alias("_files")),
                         rid, "left")
    else:
        rows = rows.withColumn("_files", F.lit(None).cast("string"))
    listing_hash = F.sha2(F.concat_ws(":", F.col(rid), F.col("raw_rows").cast("string"),
                                      F.col("fingerprint")), 256)
    return rows.select(
        rid,
        F.coalesce("_files", listing_hash).alias("dataset_sha256"),
        F.lit(spec.analysis_version).alias("analysis_version"),
        "model",
        F.lit(templates_version).alias("prompt_version"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        evidence_id_map(spec).alias("evidence_ids"),
    )


def _cell(text: Column) -> Column:
    """``text`` as the cell of a table: bars are escaped, line breaks are blanks."""
    return F.regexp_replace(F.replace(text, F.lit("|"), F.lit("\\|")), r"[\r\n]+", " ")


def _explode_lines(df: DataFrame, block: Column | int, part: Column | int, lines: Column,
                   spec: ReportSpec) -> DataFrame:
    """One output line per element of ``lines``, ``ord`` its position."""
    return df.select(
        spec.report_col,
        (block if isinstance(block, Column) else F.lit(block)).cast("int").alias("block"),
        (part if isinstance(part, Column) else F.lit(part)).cast("int").alias("part"),
        F.posexplode(lines).alias("ord", "line"),
    ).withColumn("ord", F.col("ord").cast("bigint"))


def _table_lines(rows: DataFrame, block: int, part: int, title: str, header: str,
                 order: str, cells: Column, spec: ReportSpec) -> DataFrame:
    """A titled Markdown table: title, header and rule lines, one line per row ordered by
    ``order`` (a 1-based rank), then a blank line."""
    body = rows.select(spec.report_col, F.lit(block).alias("block"), F.lit(part).alias("part"),
                       (F.col(order) + 3).cast("bigint").alias("ord"),
                       F.concat(F.lit("| "), cells, F.lit(" |")).alias("line"))
    heads = rows.select(spec.report_col).distinct()
    top = _explode_lines(heads, block, part, F.array(
        F.lit(f"**{title}**"), F.lit(""), F.lit(header),
        F.lit("| " + " | ".join(["---"] * (header.count("|") - 1)) + " |")),
        spec)
    tail = heads.select(spec.report_col, F.lit(block).alias("block"), F.lit(part).alias("part"),
                        F.lit(_LAST).cast("bigint").alias("ord"), F.lit("").alias("line"))
    return top.unionByName(body.select(*LINE_COLUMNS)).unionByName(tail)


def header_lines(ready: DataFrame, report_specs: DataFrame, period: DataFrame,
                 manifest: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    rid = spec.report_col
    info = (ready.join(report_specs.select(rid, "product_name", "report_type",
                                           "application_number"), rid, "left")
            .join(period.select(rid, "period_start_text", "period_end_text"), rid, "left")
            .join(manifest.select(rid, "dataset_sha256"), rid, "left"))
    product = F.coalesce(F.trim(F.col("product_name")), F.lit(NOT_SUPPLIED))

    def row(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"| {label} | "), F.coalesce(_cell(value), F.lit(NOT_SUPPLIED)),
                        F.lit(" |"))

    lines = F.array(
        F.concat(F.lit("# Periodic Safety Report: "), product),
        F.lit(""),
        F.lit("| Field | Value |"), F.lit("| --- | --- |"),
        row("Reporting period", F.concat_ws(" to ", "period_start_text", "period_end_text")),
        row("Product", product),
        row("Report type", F.col("report_type")),
        row("Application number", F.col("application_number")),
        row("Dataset SHA-256", F.col("dataset_sha256")),
        row("Status", F.col("outcome")),
        F.lit(""),
    )
    return _explode_lines(info, 0, 0, lines, spec)


def section_lines(ready: DataFrame, texts: DataFrame, spec: ReportSpec = DEFAULT_SPEC
                  ) -> DataFrame:
    """Heading, review marker and text of each section (block 1-6, part 0)."""
    rid = spec.report_col
    names = F.array(*[F.lit(s.name) for s in spec.sections])
    titles = F.array(*[F.lit(s.title) for s in spec.sections])
    fixed = F.array(*[F.lit(s.fixed_text).cast("string") for s in spec.sections])
    pos = F.array_position(names, F.col("section")).cast("int")
    body = F.coalesce(F.get(fixed, pos - 1), F.col("body"), F.lit(""))
    banner = F.when(F.col("source") == "draft", F.array(
        F.concat(F.lit("> source: draft | status: "), F.col("status")), F.lit(""))).otherwise(
        F.array().cast("array<string>"))
    marker = F.when(F.col("source") == "reviewer", F.array(
        F.lit(""), F.concat(F.lit("> source: reviewer | status: "), F.col("status")))).otherwise(
        F.array().cast("array<string>"))
    lines = F.concat(
        F.array(F.concat(F.lit("## "), pos.cast("string"), F.lit(". "),
                         F.get(titles, pos - 1)), F.lit("")),
        banner, F.split(body, "\n", -1), marker, F.array(F.lit("")))
    rows = texts.join(ready.select(rid), rid, "left_semi")
    return _explode_lines(rows, pos, 0, lines, spec)


def table_lines(ready: DataFrame, breakdowns: DataFrame, top: DataFrame,
                top_serious: DataFrame, months: DataFrame,
                spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Count tables printed after the section texts, each ranked for display."""
    rid = spec.report_col
    keep = ready.select(rid)
    pieces = []
    dims = (("age_group", "Age group"), ("sex", "Sex"), ("country", "Country"),
            ("reporter_qualification", "Reporter qualification"))
    for part, (dim, title) in enumerate(dims, start=1):
        rows = breakdowns.where(F.col("dimension") == dim).join(keep, rid, "left_semi")
        pieces.append(_table_lines(rows, 2, part, title, f"| {title} | Cases |", "rank",
                                   F.concat(_cell(F.col("label")), F.lit(" | "),
                                            F.format_number("n", 0)), spec))
    term_cells = F.concat(F.col("rank").cast("string"), F.lit(" | "), _cell(F.col("term")),
                          F.lit(" | "), F.format_number("n_reactions", 0))
    pieces.append(_table_lines(top.join(keep, rid, "left_semi"), 3, 1,
                               "Most frequent reactions", "| Rank | Term | Reactions |",
                               "rank", term_cells, spec))
    outcomes = breakdowns.where(F.col("dimension") == "outcome").join(keep, rid, "left_semi")
    pieces.append(_table_lines(outcomes, 3, 2, "Outcomes", "| Outcome | Reactions |", "rank",
                               F.concat(_cell(F.col("label")), F.lit(" | "),
                                        F.format_number("n", 0)), spec))
    pieces.append(_table_lines(top_serious.join(keep, rid, "left_semi"), 4, 1,
                               "Most frequent reactions in serious reports",
                               "| Rank | Term | Reactions |", "rank", term_cells, spec))
    month_rows = months.join(keep, rid, "left_semi").withColumn(
        "_m", F.row_number().over(Window.partitionBy(rid).orderBy("month")))
    delta = F.concat(F.when(F.col("delta") >= 0, F.lit("+")).otherwise(F.lit("-")),
                     F.abs("delta").cast("string"))
    pieces.append(_table_lines(month_rows, 5, 1, "Cases per month",
                               "| Month | Cases | Change |", "_m",
                               F.concat(F.col("month"), F.lit(" | "),
                                        F.format_number("n_cases", 0), F.lit(" | "), delta),
                               spec))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def case_index_lines(ready: DataFrame, listing: DataFrame, report_specs: DataFrame,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Block 7: one table row per case in first-seen order, then the limitations."""
    rid = spec.report_col
    block = len(spec.sections) + 1
    keep = ready.select(rid)
    head = _explode_lines(keep, block, 0, F.array(
        F.lit("## Case Index"), F.lit(""),
        F.lit("| Case | Received | Seriousness | Expedited | Sex | Age group | Country | "
              "Reactions |"),
        F.lit("| --- | --- | --- | --- | --- | --- | --- | --- |")), spec)
    cells = F.concat_ws(" | ", *[_cell(F.col(c)) for c in (
        "safetyreportid", "received", "seriousness", "expedited", "sex", "age_bucket", "country", "reactions")])
    body = listing.join(keep, rid, "left_semi").select(
        rid, F.lit(block).alias("block"), F.lit(1).alias("part"), F.col("ord").cast("bigint"),
        F.concat(F.lit("| "), cells, F.lit(" |")).alias("line"))
    lims = keep.join(report_specs.select(rid, "limitations"), rid, "left")
    notes = F.concat(F.array(F.lit(""), F.lit("Limitations of the data:")),
                     F.transform(F.coalesce("limitations", F.array().cast("array<string>")),
                                 lambda x: F.concat(F.lit("- "), x)), F.array(F.lit("")))
    return head.unionByName(body).unionByName(_explode_lines(lims, block, 2, notes, spec))


def appendix_lines(ready: DataFrame, packets: DataFrame, evidence: DataFrame,
                   verdicts: DataFrame, latest: DataFrame,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Block 8: per section its evidence with provenance, then its grounding result."""
    rid = spec.report_col
    block = len(spec.sections) + 2
    keep = ready.select(rid)
    names = F.array(*[F.lit(s) for s in spec.section_names])
    titles = F.array(*[F.lit(s.title) for s in spec.sections])
    pos = F.array_position(names, F.col("section")).cast("int")
    head = _explode_lines(keep, block, 0, F.array(F.lit("## Traceability Appendix"), F.lit("")),
                          spec)
    rows = (packets.where(F.col("evidence_id").isNotNull()).join(keep, rid, "left_semi")
            .join(evidence.select(rid, "evidence_id", "provenance"), [rid, "evidence_id"], "left"))
    items = rows.select(
        rid, F.lit(block).alias("block"), pos.alias("part"),
        (F.col("ord") + 2).cast("bigint").alias("ord"),
        F.concat(F.lit("- `"), F.col("evidence_id"), F.lit("` = "), F.col("value"),
                 F.lit(" ("), F.coalesce("provenance", F.lit("")), F.lit(")")).alias("line"))
    sections = keep.select(rid, F.explode(names).alias("section"))
    judged = (sections.join(latest.select(rid, "section", "narrative_id"), [rid, "section"], "left")
              .join(verdicts.select("narrative_id", "passed", "numeric_offenders",
                                    "claim_offenders"), "narrative_id", "left"))
    result = (F.when(F.col("narrative_id").isNull(), F.lit("no stored narrative"))
              .when(F.col("passed"), F.lit("passed"))
              .otherwise(F.concat(F.lit("failed; numbers not in evidence: "),
                                  F.coalesce(F.array_join("numeric_offenders", ", "), F.lit("")),
                                  F.lit("; claim findings: "),
                                  F.coalesce(F.col("claim_offenders"), F.lit(0)).cast("string"))))
    titled = _explode_lines(judged, block, pos, F.array(
        F.concat(F.lit("### "), F.get(titles, pos - 1)), F.lit("")), spec)
    grounding = judged.select(rid, F.lit(block).alias("block"), pos.alias("part"),
                              F.explode(F.array(
                                  F.struct(F.lit(_LAST).cast("bigint").alias("ord"),
                                           F.concat(F.lit("- Grounding: "), result).alias("line")),
                                  F.struct(F.lit(_LAST + 1).cast("bigint").alias("ord"),
                                           F.lit("").alias("line")))).alias("_g")
                              ).select(rid, "block", "part", "_g.ord", "_g.line")
    return head.unionByName(titled).unionByName(items.select(*LINE_COLUMNS)).unionByName(
        grounding)


def manifest_lines(ready: DataFrame, manifest: DataFrame, spec: ReportSpec = DEFAULT_SPEC
                   ) -> DataFrame:
    rid = spec.report_col
    block = len(spec.sections) + 3
    rows = manifest.join(ready.select(rid), rid, "left_semi")
    lines = F.concat(
        F.array(F.lit("## Manifest"), F.lit(""),
                F.concat(F.lit("- Dataset SHA-256: "), F.col("dataset_sha256")),
                F.concat(F.lit("- Analysis version: "), F.col("analysis_version")),
                F.concat(F.lit("- Model: "), F.coalesce("model", F.lit("none"))),
                F.concat(F.lit("- Prompt version: "), F.col("prompt_version")),
                F.concat(F.lit(GENERATED_AT),
                         F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"))),
        F.array(*[F.concat(F.lit(f"- Evidence of {s}: "),
                           F.array_join(F.col("evidence_ids")[s], ", "))
                  for s in spec.section_names]))
    return _explode_lines(rows, block, 0, lines, spec)
