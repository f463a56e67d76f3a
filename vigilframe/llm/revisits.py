"""Web captures that say "not modified", resolved to the response whose body they stand for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields of a "not modified" answer that never replace those of the stored response:
#: they describe the connection or the body that was not sent.
KEPT_FIELDS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection",
    "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A URL without fragment, scheme, ``www.`` and default port, its host in lower case and its parameters sorted."""
    parts = [F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", i) for i in (1, 2, 3)]
    host = F.regexp_replace(F.lower(parts[0]), r"^www\.|:(?:80|443)?$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(parts[2], "&"), lambda p: p != "")), "&")
    return F.concat(host, F.when(parts[1] == "", "/").otherwise(parts[1]), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _field(headers: Column, name: str) -> Column:
    """Value of the first header field of that name in any case, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame, block: str = "1 day", kept_fields: Sequence[str] = KEPT_FIELDS) -> DataFrame:
    """One row for each revisit: the latest earlier full response of the same URL, and the merged header.

    ``records`` has ``record_id``, ``record_type`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``status`` and ``headers`` (array of name and value). Full responses have
    status 200. The result has ``record_id``, ``url``, ``captured_at``, ``response_id``,
    ``response_at``, ``outcome`` and ``headers``:

    - ``resolved``: the entity tags agree, or where one is missing the modification dates do.
      The stored header is merged with the revisit's, but for ``kept_fields``.
    - ``changed``: they disagree, so the body that the revisit means was never captured.
    - ``unchecked``: no validator is in both. In these two cases the revisit's own header stays.
    - ``missing``: there is no earlier full response, or the revisit lacks its URL or time.

    Of responses captured at one instant the one with the largest id counts, one without an id last; an instant is not
    earlier than itself. Repeated rows are resolved each. Nulls in ``headers`` are an empty header.

    A URL's captures are searched in blocks of time, with the last response of earlier blocks
    carried over, so the captures of one URL never meet in one task.
    """
    empty = F.array().cast(records.schema["headers"].dataType)
    rows = records.select("record_id", "record_type", "url", "captured_at", "status", F.coalesce("headers", empty).alias("headers"), canonical_url(F.col("url")).alias("place"))
    revisits = rows.where("record_type = 'revisit'").drop("record_type", "status")
    findable = F.col("place").isNotNull() & F.col("captured_at").isNotNull()
    full = F.struct(F.col("captured_at"), F.col("record_id"), F.col("headers"))
    responses = rows.where("record_type = 'response' AND status = 200").where(findable).groupBy("place", "captured_at").agg(
        F.max_by(full, F.struct("record_id")).alias("response"))  # a struct, as rows ordered by null are left out

    merged = responses.select("place", "captured_at", "response", F.lit(None).cast(revisits.select(F.struct("record_id", "url", "headers")).schema[0].dataType).alias("revisit")).unionByName(
        revisits.where(findable).select("place", "captured_at", F.lit(None).cast(responses.schema["response"].dataType).alias("response"), F.struct("record_id", "url", "headers").alias("revisit")))
    merged = merged.withColumn("block", F.window("captured_at", block)["start"])
    earlier = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("place", "block").agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.col("captured_at"))).alias("last")).select(
        "place", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # A revisit comes before a response of the same instant.
    within = Window.partitionBy("place", "block").orderBy("captured_at", F.col("response").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = merged.withColumn("near", F.last("response", ignorenulls=True).over(within)).where("revisit IS NOT NULL").join(carried, ["place", "block"]).select(
        "revisit.*", "captured_at", F.coalesce("near", "carried").alias("response"))
    found = found.unionByName(revisits.where(~F.coalesce(findable, F.lit(False))).select("record_id", "url", "headers", "captured_at", F.lit(None).cast(responses.schema["response"].dataType).alias("response")))

    stored, new = F.col("response.headers"), F.col("headers")
    tag = lambda headers: F.regexp_replace(F.trim(_field(headers, "etag")), "^W/", "")
    same = F.coalesce(tag(stored) == tag(new), F.trim(_field(stored, "last-modified")) == F.trim(_field(new, "last-modified")))
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    updates = F.filter(new, lambda h: ~F.lower(h["name"]).isin(*kept_fields))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    header = F.when(outcome == "resolved", F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), updates)).otherwise(new)
    return found.select("record_id", "url", "captured_at", F.col("response.record_id").alias("response_id"), F.col("response.captured_at").alias("response_at"), outcome.alias("outcome"), header.alias("headers"))
