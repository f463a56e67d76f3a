"""Secrets in every version of every file, scanning each distinct content once.

A ledger names the contents that were scanned, by the hash of their bytes, with the rule version
and what was found. A run scans only pairs of content and rule version that the ledger lacks,
appends them, and joins the findings back to all versions that have that content.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vigilframe.llm.texts import bind, likely_among, running, stored

SPANS = "array<struct<start:long,rank:int,end:long,kind:string>>"


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1),
    Rule("service_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})", 0, 1),
    Rule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{1,64}@", 0, 1),
)

#: Change it with the rules, so that contents are scanned again.
RULE_VERSION = "1"


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans of all rules in ``text``, by start and then rule: start, the rule's rank, end, kind.

    Positions count characters from 0; the end is the position after the last one.
    """
    none = F.array().cast(SPANS)

    def of(rank: int, rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        # What stands before each match, the matches and the lengths of the values in them.
        parts = F.struct(
            F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x).cast("long")).alias("before"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x).cast("long")).alias("whole"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))

        def spans(p: Column) -> Column:
            ends = running(F.transform(p["whole"], lambda n, i: n + F.get(p["before"], i)), lambda a, b: a + b)
            span = lambda end, i: F.struct((end - F.get(p["whole"], i)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            return bind(ends, lambda e: F.filter(F.transform(e, span), lambda _, i: F.get(p["value"], i) >= rule.least))

        return F.when(F.regexp_like(text, pattern), bind(parts, spans)).otherwise(none)

    found = [of(rank, rule) for rank, rule in enumerate(rules)]
    return F.array_sort(F.flatten(F.array(*found)))


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, or stretch of overlapping spans, replaced by ``mask``."""
    # A place in the text is looked up within pieces of this many characters, not counted from the start.
    size = 1000

    def masked(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / size).cast("int")
            own = F.array_join(F.slice(pieces, first + 1, F.floor(end / size).cast("int") - first + 1), "")
            return F.substring(own, (start % size + 1).cast("int"), (end - start).cast("int"))

        def joined(reach: Column) -> Column:
            # How far the spans before each one reach; a span within that reach adds nothing.
            before = lambda i: F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(reach, i - 1))
            parts = F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.concat(between(before(i), s["start"]), F.lit(mask))).otherwise(""))
            return F.concat(F.array_join(parts, ""), between(F.get(reach, F.size(reach) - 1), F.length(text).cast("long")))

        return bind(running(F.transform(spans, lambda s: s["end"]), F.greatest), joined)

    return F.when(F.size(spans) > 0, bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)), masked)).otherwise(text)


def content_hash(text: Column) -> Column:
    """The hash by which the ledger names a text, a null one as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _ledger(versions: DataFrame, path: str) -> DataFrame:
    """The ledger's rows, none if it has not been written yet."""
    spark, schema = versions.sparkSession, f"content string, rule_version string, spans {SPANS}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES, rule_version: str = RULE_VERSION,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``content`` (the text's hash) and secret ``spans`` of every version, one row for each row of ``versions``.

    The ledger at ``ledger_path`` is made or appended to; a run that is stopped before it has
    appended scans the same contents again. A null text counts as the empty one, which has no
    secrets. Repeated rows and null ids are kept as they come; other columns are left out.
    """
    texts = versions.select(versions[id_col].alias("doc_id"), F.coalesce(versions[text_col], F.lit("")).alias("text")).withColumn("content", content_hash(F.col("text")))
    addresses = stored(texts.select("doc_id", "content"), "secret_addresses")

    seen = _ledger(versions, ledger_path).where(F.col("rule_version") == rule_version)
    # One version stands for each unseen content. Of those to scan and those to skip the shorter
    # list is joined to the texts, and only to texts that are likely in it, so that few texts move.
    unseen = addresses.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(seen, "content", "left_anti")
    scan = stored(unseen.select("content", "doc_id"), "secret_scans")
    same = lambda a, b: (F.col(f"{a}.content") == F.col(f"{b}.content")) & F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
    skip = stored(addresses.select("content", "doc_id").distinct().alias("a").join(scan.alias("s"), same("a", "s"), "left_anti"), "secret_skips")
    few = scan.count() < skip.count()
    listed = scan if few else skip
    likely = likely_among(listed)(F.col("content"), F.col("doc_id"))
    chosen = texts.where(likely).alias("t").join(listed.alias("l"), same("t", "l"), "left_semi" if few else "left_anti")
    if not few:
        chosen = chosen.unionByName(texts.where(~likely))
    chosen.select("content", F.lit(rule_version).alias("rule_version"), secret_spans(F.col("text"), rules).alias("spans")).write.mode("append").parquet(ledger_path)

    # Equal rows are scanned each, so a content can be in the ledger more than once.
    found = _ledger(versions, ledger_path).where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).groupBy("content").agg(F.any_value("spans").alias("spans"))
    return addresses.join(found, "content", "left").select("doc_id", "content", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def mask_secrets(docs: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in their texts masked.

    Texts without secrets stay as they are, null ones too, and so do all other columns. Rows are
    matched by content, so those that repeat or lack an id are masked as well.
    """
    found = scan_versions(docs, ledger_path, id_col=id_col, text_col=text_col).where(F.size("spans") > 0)
    secrets = stored(found.groupBy("content").agg(F.any_value("spans").alias("spans")), "secrets_to_mask")
    content = content_hash(docs[text_col])
    likely = likely_among(secrets.select("content"))(content)
    joined = docs.where(likely).join(secrets, content == secrets["content"], "left")
    text = F.when(secrets["spans"].isNull(), docs[text_col]).otherwise(mask_spans(docs[text_col], secrets["spans"]))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns)).unionByName(docs.where(~likely))
