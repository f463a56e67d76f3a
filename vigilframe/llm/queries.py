"""The corpus operators applied to the tables of a folder, one function for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilframe.llm.bpe_codec import encode_and_decode
from vigilframe.llm.compression_quality import score_quality
from vigilframe.llm.jaccard_join import jaccard_components
from vigilframe.llm.lattice_links import link_embeddings
from vigilframe.llm.licenses import scan_licenses
from vigilframe.llm.main_text import extract_main_text
from vigilframe.llm.periodic_runs import periodic_runs
from vigilframe.llm.secret_ledger import scan_versions
from vigilframe.llm.source_mix import mix_sources
from vigilframe.llm.token_counts import count_tokens
from vigilframe.llm.vocabulary import Vocabulary, tokenizer_file
from vigilframe.llm.whitening import whiten_embeddings
from vigilframe.tables import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document: counts, first and last place, labels and score."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", "spans.label")).alias("labels"), "score",
    )


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by compression; a third of the ids is never learnt from."""
    held_out = lambda id_col: F.crc32(F.col(id_col).cast("string")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), Vocabulary.read(tokenizer_file("byte_bpe_50k.json")))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as counts and digests."""
    coded = encode_and_decode(_table(spark, tables_dir, "documents"), Vocabulary.read(tokenizer_file("word_bpe_49k.json")))
    digest = lambda text: F.sha2(F.encode(text, "utf-8"), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times all documents takes from each document."""
    return mix_sources(_table(spark, tables_dir, "documents")).drop("row_key")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger: counts, a digest of the basic kinds, and all spans."""
    found = scan_versions(_table(spark, tables_dir, "documents"), run_folder(spark, "secret_ledger"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(written(basic), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies that each document belongs to."""
    return jaccard_components(_table(spark, tables_dir, "documents"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, component and whether each vector is kept."""
    return link_embeddings(_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 directions of greatest variance, in deviations from the mean."""
    return whiten_embeddings(_table(spark, tables_dir, "embeddings"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the longest one, and digests of all runs and of the text without their repeats."""
    found = periodic_runs(docs)
    # Of equally long runs the first, and then that with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    length, start, period = longest["length"], -longest["start"], -longest["period"]
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    digest = lambda text: F.sha2(F.encode(text, "utf-8"), 256)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
