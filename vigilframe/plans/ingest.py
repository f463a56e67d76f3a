"""Loading landed files into a lasting listing, and reports made from what was loaded.

Each load writes three tables under its own number: ``landed`` (the parsed files), ``rejects``
and, last, ``files``, which makes the load count. A load that died before that is written anew,
and files that an earlier load holds are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N
from vigilframe.plans.analyze import store
from vigilframe.plans.generate import generate_reports
from vigilframe.sources import files as FS
from vigilframe.sources import store as versions


def _loads(spark: SparkSession, root: str, table: str) -> DataFrame:
    done = versions.committed_versions(spark, f"{root}/files")
    return spark.read.parquet(*[versions.version_path(f"{root}/{table}", v) for v in done])


def load_files(files: DataFrame, root: str, scratch: str, spec: ReportSpec = DEFAULT_SPEC) -> None:
    """Parses the files that no earlier load under ``root`` holds and appends their rows.

    ``files`` has ``modification_time`` beside the columns that parsing needs. ``scratch`` is a
    folder of this run.
    """
    spark = files.sparkSession
    done = versions.committed_versions(spark, f"{root}/files")
    if done:
        # Stored first, so that its known size lets Spark send it to the files' bytes.
        new = store(files.select("file_id").join(_loads(spark, root, "files"), "file_id", "left_anti"), f"{scratch}/new_files")
        if new.isEmpty():
            return
        files = files.join(new, "file_id", "left_semi")
    version = done[-1] + 1 if done else 1
    parsed = store(FS.parse_files(files, spec), versions.version_path(f"{root}/landed", version))
    judged = FS.judged_files(FS.file_status(parsed), spec).join(files.select("file_id", "modification_time"), "file_id")
    store(judged.where(~F.col("accepted")), versions.version_path(f"{root}/rejects", version))
    versions.commit(judged, f"{root}/files", version)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file loaded so far: accepted or why not, row count, hash and modification time."""
    return _loads(spark, root, "files")


def loaded_rows(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Listing rows of every accepted file loaded so far, numbered within each report.

    Rows follow the modification time of their file, its id, then their place in it. A file that
    lands late takes its place by time. Numbers come from the files' row counts, so data rows
    are not sorted for them.
    """
    rid = spec.report_col
    before = Window.partitionBy(rid).orderBy("modification_time", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = loaded_files(spark, root).where("accepted").select(
        "file_id", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("_start"))
    return FS.accepted_rows(_loads(spark, root, "landed"), spec).join(starts, "file_id").withColumn(
        spec.order_col, F.col("_start") + F.col("row_in_file")).drop("_start")


def reports_from_files(files: DataFrame, report_specs: DataFrame, templates: DataFrame, narratives: DataFrame,
                       events: DataFrame, root: str, review_root: str, out_dir: str, generated_at: str,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Loads new files, then writes every report that is ready from all rows loaded so far.

    Returns a row per report that has a landed file: file and row counts, case totals, the dataset
    hash and the outcome, which is 'no_data' where no file was accepted.
    """
    spark, rid = files.sparkSession, spec.report_col
    load_files(files, root, out_dir, spec)
    landed = loaded_files(spark, root)
    hashes = store(FS.dataset_hashes(landed, spec), f"{out_dir}/dataset_hashes")
    listing = store(loaded_rows(spark, root, spec).drop("file_id", "path", "row_in_file", "file_sha256"), f"{out_dir}/listing")
    outcomes = generate_reports(listing, report_specs, templates, narratives, events, out_dir, generated_at, spec,
                                dataset_hashes=hashes, review_root=review_root)
    counts = landed.groupBy(rid).agg(
        F.count_if("accepted").alias("files_loaded"), F.count_if(~F.col("accepted")).alias("files_rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n_rows"))), F.lit(0)).alias("raw_rows"))
    totals = M.case_totals(N.case_table(listing, spec), counts.select(rid), spec)
    none = F.array().cast("array<string>")
    return (report_specs.select(rid).join(counts, rid).join(totals, rid, "left").join(hashes, rid).join(outcomes, rid, "left")
            .select(rid, "files_loaded", "files_rejected", "raw_rows",
                    F.coalesce("total_cases", F.lit(0)).alias("total_cases"), F.coalesce("serious_cases", F.lit(0)).alias("serious_cases"),
                    "dataset_sha256", F.coalesce("outcome", F.lit("no_data")).alias("outcome"),
                    F.coalesce("blocking_sections", none).alias("blocking_sections"),
                    F.coalesce("grounding_failures", F.lit(0)).alias("grounding_failures")))
