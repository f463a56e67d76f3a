"""Corpus operators against brute force on small texts, with null, empty, repeated and clashing rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigilframe.llm import queries
from vigilframe.llm.bpe_codec import encode_and_decode
from vigilframe.llm.components import components
from vigilframe.llm.compression_quality import score_quality
from vigilframe.llm import jaccard_join
from vigilframe.llm.jaccard_join import jaccard_components
from vigilframe.llm.lattice_links import link_embeddings
from vigilframe.llm.licenses import licence_words, scan_licenses
from vigilframe.llm.revisits import resolve_revisits
from vigilframe.llm.secret_ledger import mask_spans, scan_versions
from vigilframe.llm.source_mix import apply_mix, mix_sources, source_targets
from vigilframe.llm.token_counts import count_tokens
from vigilframe.llm.vocabulary import Vocabulary, tokenizer_file
from vigilframe.tables import run_folder

WORDS = [f"w{i}" for i in range(400)]


def _some_texts() -> list[str | None]:
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(30, 80))) for _ in range(12)]
    near = [t.replace(t.split()[i % 20], "x", 1) for i, t in enumerate(base * 3)]
    return [*base, *near, *base[:3], None, "", " \n", "one two", "One  two", "a b c d e",
            "é ü ß ſK " * 3, "long" * 3000, "don't <|endoftext|> 12 \t\n  end "]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, ("b", "a", None)[i % 3], i, "x", 1) for i, t in enumerate(_some_texts())]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, size int, content string, node int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_jaccard_components(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sets = {}
    for i, text in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = jaccard_components(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), least[i]) for i in sets}


def test_rare_columns_are_not_multiplied(monkeypatch):
    # Made-up sets: near copies of one, each with numbers of its own that only a few others have.
    made = np.random.default_rng(3)
    sets = [np.union1d(np.flatnonzero(made.random(100) < 0.9), made.integers(100, 3000, 60)) for _ in range(96)]
    zeros, widths = np.zeros, []
    monkeypatch.setattr(np, "zeros", lambda shape, kind: widths.append(shape[1]) or zeros(shape, kind))
    found = jaccard_join._overlaps(sets)
    assert sum(widths[1:]) < 200
    assert all(found[i, k] == len(np.intersect1d(sets[i], sets[k])) for i in range(96) for k in range(96) if i != k)


def test_first_columns_travel_in_few_rows(spark):
    # Made-up texts of 200 words that have nothing in common.
    rows = spark.range(50).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 200), x -> concat(id, '_', x)), ' ') AS text", "id AS content")
    assert jaccard_join._sketches(rows.coalesce(1), 5, 75, 8).count() <= 50 + 8


def test_few_edges_are_stored_in_few_files(spark):
    edges = spark.createDataFrame([(100 * chain + i, 100 * chain + i + 1) for chain in range(5) for i in range(60)], "a long, b long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = components(edges)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found.collect())) == [(100 * chain + i, 100 * chain) for chain in range(5) for i in range(1, 61)]
    assert len(found.inputFiles()) == 1


def test_tokens_equal_the_library(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    name = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(name)
    for r in count_tokens(docs, Vocabulary.read(name)).collect():
        want = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), want, want > 512)
    name = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(name)
    for r in encode_and_decode(docs, Vocabulary.read(name)).collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)


def test_licences(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this thing and associated documentation files"
    texts = ["x MIT License, gnu general public license", "CC BY-NC 4.0 cc by", "general public", notice, None]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least_cover=0.2).collect()}
    assert [(p.label, p.start) for p in found[0].places] == [("mit", 1), ("gpl", 3)]
    assert [p.start for p in found[1].places] == [0, 5]
    assert not found[2].places and found[2].score == 0 and found[4].n_words == 0
    # One changed word does not end the chain.
    assert [(s.label, s.start, s.end) for s in found[3].spans] == [("mit", 0, len(licence_words(notice)))]


def test_secrets_are_scanned_once_and_masked(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    texts = ["password = 'abcdef' x", "Token: abc", f"é {key}", "0123456789abcdef" * 2, None]
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[0])], "doc_id long, text string")
    ledger = run_folder(spark, "test_ledger")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_versions(docs, ledger).collect()}
    assert found == {0: [("assign", 0, 18)], 9: [("assign", 0, 18)], 1: [], 2: [("access", 2, 22)], 3: [("hex", 0, 32)], 4: []}
    assert spark.read.parquet(ledger).count() == 5
    scan_versions(docs, ledger).collect()
    assert spark.read.parquet(ledger).count() == 5
    masked = scan_versions(docs, ledger).join(docs, "doc_id").select("doc_id", mask_spans(F.col("text"), F.col("spans")).alias("m"))
    assert {r.doc_id: r.m for r in masked.collect()}[0] == "[secret]' x"


def test_quality_score_on_held_out_documents(spark, small):
    scored = queries.text_quality(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    right = scored.where("held_out AND quality IS NOT NULL").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_quality_score_without_examples(docs, no_docs):
    labels = no_docs.select("doc_id", F.lit(1).alias("label"))
    assert {r.score for r in score_quality(docs, labels).collect()} == {0.5}


def test_source_mix(docs, no_docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken: dict[float, int] = {}
    for r in rows:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(target - n) <= 1 for target, n in taken.items())
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, rows))
    assert mix_sources(no_docs).count() == 0
    single = docs.dropDuplicates(["doc_id"])
    mix = mix_sources(single)
    nearest = {r.doc_id: int(r.taken / r["size"] + 0.5) for r in mix.collect() if r["size"]}
    texts = {r.doc_id: r.text for r in single.collect()}
    assert Counter((r.doc_id, r.text) for r in apply_mix(single, mix).collect()) == +Counter({(i, texts[i]): n for i, n in nearest.items()})


def test_mix_takes_every_text_before_further_copies(spark):
    rng = random.Random(5)
    text = lambda name: " ".join(f"{name}{i}" for i in range(rng.randint(1, 40)))
    copied, single, both = "copy " * 10, [text(f"s{i}x") for i in range(40)], [text(f"b{i}x") for i in range(60)]
    rows = [(t, "a") for t in [copied] * 60 + single] + [(t, s) for t in both for s in ("b", "c", "d")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    for share in (0.33, 0.8):
        mix = {r.doc_id: r for r in mix_sources(docs, weights=(5, 2, 1, 3), share=share).collect()}
        uses = {t: [mix[i].taken for i, r in enumerate(rows) if r[0] == t and mix[i].taken] for t, _ in rows}
        for group in ([copied, *single], both):
            assert all(uses[t] for t in group) or all(len(uses[t]) <= 1 for t in group)
        for source in "abcd":
            own = [mix[i] for i, r in enumerate(rows) if r[1] == source]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_mix_counts_a_text_in_many_sources_as_fresh_once(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(text(t, n), s) for s in "abcdefghi" for t, n in (("all", 120), (f"{s}x", 100))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    mix = mix_sources(docs, weights=(1,), share=7 / 11).collect()
    assert sum(r.taken for r in mix) == 1260 and sum(r.taken for r in mix if r["size"] == 120) <= 240


def test_mix_is_applied_to_each_row(spark):
    texts = [" ".join(f"t{i}x{k}" for k in range(10)) for i in range(9)]
    docs = spark.createDataFrame([(None if i % 2 else 1, t, "a") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, source string")
    for share, least in ((0.5, 0), (1.5, 1)):
        times = Counter(r.text for r in apply_mix(docs, mix_sources(docs, share=share)).collect())
        assert sum(times.values()) == 10 * share and all(times[t] >= least for t in texts)


def test_targets_reshare_what_a_source_cannot_take():
    assert source_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 1.5, 2.0) == {"a": 20, "b": 590 / 3, None: 295 / 3}


def test_lattice_links(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 64))
    vectors = np.vstack([base, base[:10] + 0.1 * rng.standard_normal((10, 64)), base[:1]])
    rows = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(vectors[:40])] + [(40, vectors[40].tolist(), 0)]
    rows += [(50, None, 0), (51, [0.0] * 64, 0), (52, [float("nan")] * 64, 0), (53, base[1].tolist(), None), (54, [1.0, None], 1)]
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:41]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    assert [found[i].n_links for i in range(41)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(41)] == near.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(50, 55))


def test_revisits(spark):
    kind = "record_id string, record_type string, url string, at string, status int, headers array<struct<name:string,value:string>>"
    rows = [("r1", "response", "http://www.A.org/x", "2025-01-01 00:00:00", 200, [("ETag", "1"), ("Content-Length", "9"), ("Age", "0")]),
            ("r2", "response", "https://a.org/x#f", "2025-01-05 00:00:00", 200, [("ETag", "2")]),
            ("v1", "revisit", "a.org/x", "2025-01-04 00:00:00", 304, [("etag", 'W/1'), ("content-length", "0"), ("age", "5")]),
            ("v2", "revisit", "http://a.org/x", "2025-01-06 00:00:00", 304, [("etag", "1")]),
            ("v3", "revisit", "http://a.org/x", "2025-01-01 00:00:00", 304, None),
            ("v4", "revisit", None, "2025-01-06 00:00:00", 304, None),
            ("v5", "revisit", "http://a.org/x", "2025-01-05 00:00:01", 304, [])]
    records = spark.createDataFrame(rows, kind).withColumn("captured_at", F.to_timestamp("at")).drop("at")
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in found.items()} == {
        "v1": ("r1", "resolved"), "v2": ("r2", "changed"), "v3": (None, "missing"), "v4": (None, "missing"), "v5": ("r2", "unchecked")}
    assert [(h.name, h.value) for h in found["v1"].headers] == [("Content-Length", "9"), ("etag", "W/1"), ("age", "5")]


def test_revisit_of_a_response_without_id(spark):
    kind = "record_id string, record_type string, url string, at string, status int, headers array<struct<name:string,value:string>>"
    rows = [("r1", "response", "a.org", "2025-01-01 00:00:00", 200, [("ETag", "1")]),
            (None, "response", "a.org", "2025-01-02 00:00:00", 200, [("ETag", "2")]),
            (None, "response", "a.org", "2025-01-04 00:00:00", 200, [("ETag", "3")]),
            ("r4", "response", "a.org", "2025-01-04 00:00:00", 200, [("ETag", "4")]),
            ("v1", "revisit", "a.org", "2025-01-03 00:00:00", 304, [("ETag", "2")]),
            ("v2", "revisit", "a.org", "2025-01-05 00:00:00", 304, [("ETag", "4")])]
    records = spark.createDataFrame(rows, kind).withColumn("captured_at", F.to_timestamp("at")).drop("at")
    assert {(r.record_id, r.response_id, r.response_at.day, r.outcome) for r in resolve_revisits(records).collect()} == {("v1", None, 2, "resolved"), ("v2", "r4", 4, "resolved")}


@pytest.mark.parametrize("operator", [jaccard_components, scan_licenses])
def test_empty_tables(no_docs, operator):
    assert operator(no_docs).count() == 0


def test_round_trip_digests(spark, tiny):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    for r in queries.bpe_round_trip(spark, tiny).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
