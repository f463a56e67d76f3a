"""Writing each report's ordered lines as text under a folder per report, and reading back.

Lines are range-partitioned on (report, block, part, ord) and sorted within partitions,
so a large report spreads over several part files whose names follow line order; the
partitioned text writer keeps that order (the sort already satisfies its clustering).
Each run writes a version of its own, and only the newest finished one is read, so a report
that a later run no longer writes does not stand as current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.sources import store

LINE_ORDER = ("block", "part", "ord")

# Lines per written file, so that a long report can be read by several tasks.
MAX_LINES_PER_FILE = 200_000


def write_reports(lines: DataFrame, out_dir: str, partitions: int | None = None,
                  spec: ReportSpec = DEFAULT_SPEC) -> int:
    """Writes ``lines`` (report_id, block, part, ord, line) as UTF-8 text, one folder
    ``report_id=<id>`` per report, as the next version under ``out_dir``, and returns its number.
    ``ord`` may be any orderable type (a number, or a struct such as (time, id, position))."""
    done = store.committed_versions(lines.sparkSession, out_dir)
    version = done[-1] + 1 if done else 1
    n = partitions or max(lines.sparkSession.sparkContext.defaultParallelism, 1)
    keys = [spec.report_col, *LINE_ORDER]
    (
        lines.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select(spec.report_col, F.coalesce(F.col("line"), F.lit("")).alias("value"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_LINES_PER_FILE)
        .partitionBy(spec.report_col)
        .text(store.version_path(out_dir, version))
    )
    return version


def write_changed_reports(lines: DataFrame, out_dir: str, counts: Column, spec: ReportSpec = DEFAULT_SPEC) -> None:
    """Writes the reports of ``lines`` whose content is not that of their current version.

    Only lines for which ``counts`` is true are compared. A table under ``out_dir`` points from each
    report to the version that holds it; a report that ``lines`` lacks is no longer current.
    ``lines`` is read twice and should come from storage.
    """
    spark, rid = lines.sparkSession, spec.report_col
    row = [F.when(counts, F.xxhash64(F.lit(seed), *LINE_ORDER, "line")) for seed in (1, 2)]
    digests = lines.groupBy(rid).agg(F.concat_ws(":", F.count(row[0]), F.bit_xor(row[0]), F.bit_xor(row[1])).alias("digest"))
    found = store.latest(spark, f"{out_dir}/current")
    number, current = found or (0, spark.createDataFrame([], f"{rid} string, digest string, version long"))
    now = digests.join(current, [rid, "digest"], "left")
    new = now.where("version IS NULL").select(rid)
    if new.isEmpty():
        version = None
    else:
        version = write_reports(lines.join(new, rid, "left_semi"), f"{out_dir}/texts", spec=spec)
    store.commit(now.withColumn("version", F.coalesce("version", F.lit(version).cast("long"))), f"{out_dir}/current", number + 1)


def _located(texts: DataFrame) -> DataFrame:
    """Lines with their place: files by task number then by the writer's file counter (``part-N-...cM``),
    lines by the block of the file that they were read in and by position within it."""
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.coalesce(F.regexp_extract(name, pattern, 1).try_cast("bigint"), F.lit(0))
    block = F.struct(number(r"part-(\d+)").alias("part"), number(r"\.c(\d+)").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"))
    return texts.select(*[c for c in texts.columns if c != "value"], F.col("value").alias("line"), block.alias("_block"),
                        F.monotonically_increasing_id().alias("_at"))


def _numbered(lines: DataFrame, spec: ReportSpec) -> DataFrame:
    rid = spec.report_col
    earlier = Window.partitionBy(rid).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(rid, "_block").agg(F.count("*").alias("_n")).select(
        rid, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(rid, "_block").orderBy("_at")
    return lines.withColumn("_no", F.row_number().over(within)).join(offsets, [rid, "_block"]).select(
        rid, (F.col("_before") + F.col("_no")).alias("line_no"), "line")


def read_reports(spark: SparkSession, out_dir: str, spec: ReportSpec = DEFAULT_SPEC
                 ) -> DataFrame:
    """(report_id, line_no, line) of the newest version that :func:`write_reports` wrote, numbered in file order."""
    written = spark.read.text(store.version_path(out_dir, store.committed_versions(spark, out_dir)[-1]), lineSep="\n")
    if spec.report_col not in written.columns:  # a run without any report leaves no report folder
        return spark.createDataFrame([], f"{spec.report_col} string, line_no bigint, line string")
    return _numbered(_located(written), spec)


def read_current_reports(spark: SparkSession, out_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """(report_id, line_no, line) of the version of each report that :func:`write_changed_reports` points to."""
    rid = spec.report_col
    _, current = store.latest(spark, f"{out_dir}/current")
    if current.isEmpty():
        return spark.createDataFrame([], f"{rid} string, line_no bigint, line string")
    texts = spark.read.schema(f"value string, v long, {rid} string").text(f"{out_dir}/texts", lineSep="\n")
    mine = current.select(rid, F.col("version").alias("v"))
    return _numbered(_located(texts).join(mine, [rid, "v"], "left_semi").drop("v"), spec)
