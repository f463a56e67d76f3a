"""Column expressions that audit generated text against evidence.

All matching uses Java regular expressions with Unicode classes and case folding, so
``\\w``, ``\\d``, ``\\s`` and ``\\b`` cover non-ASCII text the way Python's ``re`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, MAX_PHRASE, SENTENCE_END, ReportSpec
from vigilframe.functions.text import regex_escape, sql_str, strip

_U = "(?U)"
_IU = "(?iU)"

# Split after every sentence end, keeping the delimiter with the sentence it ends.
_AFTER_SENTENCE_END = f"(?<={SENTENCE_END})"


def extract_numbers(text: Column, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Distinct numeric tokens without commas, sorted, after masking the 15-day phrase."""
    masked = F.regexp_replace(F.coalesce(text, F.lit("")), _IU + spec.fixed_window_pattern, " ")
    tokens = F.regexp_extract_all(masked, F.lit(_U + spec.number_pattern), 0)
    return F.array_sort(F.array_distinct(F.transform(tokens, lambda t: F.replace(t, F.lit(","),
                                                                                 F.lit("")))))


def sentence_pieces(text: Column) -> Column:
    """All sentence pieces of a text, each with its closing delimiter; [] for null."""
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(text, _AFTER_SENTENCE_END, -1))


def is_denial(sentence: Column, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    return F.regexp_like(sentence, F.lit(_IU + spec.denial_pattern))


def denial_flags(text: Column, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Per sentence piece (indexed like :func:`sentence_pieces`), whether it is a denial."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_END, -1),
                       lambda s: is_denial(s, spec))


def escaped_product(product: Column) -> Column:
    """The product name without surrounding white space, escaped to match literally."""
    return regex_escape(strip(product))


def first_undenied(pieces: str, matches: str, denials: str) -> Column:
    """The first match starting in a non-denial sentence, or null, in one pass.

    ``matches`` (column name) come from ``regexp_extract_all`` and ``pieces`` from
    ``split`` on the same pattern (both scan left to right without overlap), so match i
    follows pieces 0..i and matches 0..i-1. The fold carries the sentence number (sentence
    ends seen so far) and the first accepted match. ``denials`` names the per-sentence
    denial flags of an earlier projection, so the fold only reads them.
    """
    ends = sql_str(SENTENCE_END)
    return F.expr(
        f"aggregate(zip_with(slice(`{pieces}`, 1, size(`{matches}`)), `{matches}`, "
        f"(p, m) -> named_struct('p', p, 'm', m)), "
        f"named_struct('sent', 0, 'hit', CAST(NULL AS STRING)), "
        f"(acc, x) -> named_struct("
        f"'sent', acc.sent + regexp_count(x.p, {ends}) + regexp_count(x.m, {ends}), "
        f"'hit', CASE WHEN acc.hit IS NULL AND NOT coalesce("
        f"get(`{denials}`, acc.sent + regexp_count(x.p, {ends})), false) "
        f"THEN x.m ELSE acc.hit END), "
        f"acc -> acc.hit)")


def clip_phrase(phrase: Column) -> Column:
    p = strip(phrase)
    return F.when(F.length(p) > MAX_PHRASE,
                  F.concat(F.substring(p, 1, MAX_PHRASE), F.lit("..."))).otherwise(p)


def claim_patterns(spec: ReportSpec = DEFAULT_SPEC) -> list[tuple[str, int, str | None, str]]:
    """(rule, pattern number, gate, SQL pattern expression) for every claim pattern, in
    output order. PRODUCT becomes the column ``_prod`` (see :func:`escaped_product`)."""
    out = []
    for rule in spec.claim_rules:
        for no, raw in enumerate(rule.patterns, start=1):
            if "PRODUCT" in raw:
                before, after = raw.split("PRODUCT", 1)
                expr = f"concat({sql_str(_IU + before)}, _prod, {sql_str(after)})"
            else:
                expr = sql_str(_IU + raw)
            out.append((rule.name, no, rule.gate, expr))
    return out


def gate_sql(gate: str | None) -> str:
    """SQL test of a rule's gate against ``_lims`` (lower-cased, space-joined limitations)."""
    if gate is None:
        return "true"
    return f"coalesce(contains(_lims, {sql_str(gate)}), false)"


def joined_limitations(limitations: Column) -> Column:
    return F.lower(F.array_join(F.coalesce(limitations, F.array().cast("array<string>")), " "))


def clip_sql(stripped: str) -> str:
    """SQL: the stripped phrase cut to the maximum length plus '...' when longer."""
    return (f"CASE WHEN length({stripped}) > {MAX_PHRASE} "
            f"THEN concat(substring({stripped}, 1, {MAX_PHRASE}), '...') ELSE {stripped} END")
