"""Periodic runs, main texts and whitening against plain statements of what they return."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilframe.llm.main_text import extract_main_text
from vigilframe.llm.periodic_runs import periodic_runs
from vigilframe.llm.queries import longest_runs
from vigilframe.llm.whitening import sums_and_products, whiten_embeddings


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs as start, length and period, by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts() -> list[str | None]:
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \n ", "a " * 12, "a " * 11, "a b c d e f " * 2, "a b c d e " * 2, "x " + "a b " * 3000 + "y", "long" * 5000]
    # A sequence that never has a stretch three times in a row, and overlapping runs in random ones.
    texts.append(" ".join(str(i.bit_count() % 2) for i in range(300)))
    for _ in range(60):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 8])], k=rng.randint(1, 120))
        for _ in range(2):
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(at + period, min(len(words), at + rng.randint(1, 60))):
                words[i] = words[i - period]
        texts.append(" \t".join(words))
    return texts


def test_periodic_runs(spark):
    texts = dict(enumerate(repetitive_texts()))
    rows = [(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "x"), (None, "a " * 20, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = ("a " * 20 if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs.where("false")).count() == 0


def test_longest_run(spark):
    docs = spark.createDataFrame([(1, "q " + "a b " * 8 + "x " * 16), (2, "no runs")], "doc_id long, text string")
    one, two = longest_runs(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 1, 16, 2, 8000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)


ARTICLE = "The river rose again after two days of rain, and the lower bridge was closed to carts until the morning."

# Pages of three made-up sites, each with its own way to mark an article.
TEMPLATES = {
    "plain.example": "<html><body><nav><a href=/>Home</a></nav><div class=ad>Buy now</div><article><h1>{t}</h1><p>{a}<p>{a}</article><footer>&copy; 2020</footer>",
    "blog.example": "<body class='has-sidebar'><header><h1>My site</h1></header><div id=wrap><div class='post post-{n}'><h2>{t}</h2><div class='share-buttons'><a href=/x>Send</a></div>"
                    "<p>{a}</p><ul><li>{a}</li></ul><script>if (a < b) '</p>'</script></div><div class='sidebar'><p>{a} {a}</p></div></div>"
                    "<div id='comments'><p>{a}</p><p>{a}</p><p>{a}</p><p>{a}</p></div></body>",
    "old.example": "<table><tr><td><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a><td class=c{n}><b>{t}</b><br>{a}<p>{a}</p></td></tr></table><form><p>Search this whole site</p></form>",
}


def test_main_text(spark):
    rows, wanted = [], {}
    for n in range(12):
        for k, (host, template) in enumerate(TEMPLATES.items()):
            title = f"Day&nbsp;{n} &amp;  night"
            rows.append((10 * n + k, f"https://{host.upper()}:80/{n}", template.format(t=title, a=ARTICLE, n=n), "x"))
            wanted[10 * n + k] = f"Day {n} & night {ARTICLE} {ARTICLE}"
    odd = [(1000, None, "only text &lt;"), (1001, "no url", None), (1002, "http://plain.example/e", ""), (1003, "http://plain.example/n", "<nav>menu</nav>"),
           (1004, "http://plain.example/d", "<div>" * 5000 + ARTICLE), (1004, "http://plain.example/d", "<div>" * 5000 + ARTICLE)]
    wanted |= {1000: "only text <", 1001: "", 1002: "", 1003: "", 1004: ARTICLE}
    pages = spark.createDataFrame([*rows, *((*r, "x") for r in odd)], "page_id long, url string, html string, host string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows) + len(odd)
    assert {r.page_id: r.text for r in found} == wanted
    assert extract_main_text(pages.where("false")).count() == 0


def test_pages_follow_their_host(spark):
    """A page whose own text would mislead is read where the other pages of its host have theirs."""
    usual = "<div class=a><p>{0}</p></div><div class=b><p>short but long enough</p></div>".format(ARTICLE)
    unusual = "<div class=a><p>{0}</p></div><div class=b><p>{0} More.</p></div>".format(ARTICLE)
    pages = spark.createDataFrame([(i, "http://h.example/", usual) for i in range(9)] + [(9, "http://h.example/", unusual)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {ARTICLE}


def test_sums_and_products_are_exact():
    levels = np.random.default_rng(1).integers(-(2**50), 2**50, (130, 4))
    sums, products = sums_and_products(levels)
    exact = levels.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


@pytest.mark.parametrize("dims", [3, 20])
def test_whitening(spark, dims):
    rng = np.random.default_rng(dims)
    vectors = (rng.normal(size=(80, dims)) @ rng.normal(size=(dims, dims))).tolist()
    odd = [None, [1.0, None] + [0.0] * (dims - 2), [float("nan")] * dims, [float("inf")] * dims, []]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *vectors[:5], *odd])] + [(None, vectors[0], "x")]
    found = whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, levels string")).toPandas()

    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors]
    fit = [list(v) for v in {tuple(v) for v in x}]
    sums, components = [sum(c) for c in zip(*fit, strict=True)], min(dims, 16)
    assert len(found) == 86 * components and set(found.n) == {len(fit)} and set(found.component) == set(range(1, components + 1))
    deviation = [sum((len(fit) * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert all(r.deviation == deviation[int(r.vec_id) % 80] for r in found.dropna().itertuples())

    centred = np.array([[float(c - Fraction(s, len(fit))) for c, s in zip(v, sums, strict=True)] for v in fit])
    values = np.linalg.eigvalsh(centred.T @ centred / len(fit))[::-1]
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[:components] / values.sum())
    whitened = found[found.vec_id < 80].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(whitened.T @ whitened / 80 - np.eye(components)).max() < 1e-9 and found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_embeddings(same).count() == 0
    assert whiten_embeddings(same.where("false")).count() == 0
    huge = same.unionByName(same.select((F.col("vec_id") + 2).alias("vec_id"), F.lit([1e30, -1e30]).cast("array<double>").alias("embedding")))
    assert {r.deviation for r in whiten_embeddings(huge).collect()} == {None}
