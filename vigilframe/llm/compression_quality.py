"""Text quality from compression: does a text pack better beside good or beside bad examples?

One zstandard dictionary is built from good and one from bad labelled texts. The difference of a
text's two compressed sizes, over their sum, says which of them it resembles; its own packing
ratio shows mere repetition, which packs well with either. A logistic curve fitted on further
labelled texts turns both into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.llm.texts import id_and_text, text_slices

#: Bytes that are compressed at a time, so that the dictionary matters throughout a long text.
BLOCK = 1000


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False)


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def size_difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """(bad - good) / (bad + good) of the compressed sizes, and the log of the packing ratio; zeros for no text."""
    blocks = _blocks(text)
    if not blocks:
        return 0.0, 0.0
    near, far = sum(len(good.compress(b)) for b in blocks), sum(len(bad.compress(b)) for b in blocks)
    return (far - near) / (far + near), float(np.log((near + far) / 2 / sum(map(len, blocks))))


def _terms(x: np.ndarray) -> np.ndarray:
    """Constant, linear and quadratic terms of the two measures, the ratio bounded as short texts make it large."""
    difference, ratio = 10 * x[:, 0], np.clip(x[:, 1], -4, 0)
    return np.column_stack([np.ones(len(x)), difference, ratio, difference**2, ratio**2, difference * ratio])


def _fit(x: np.ndarray, label: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    terms, weights = _terms(x), np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (p - label) + penalty * weights
        weights -= np.linalg.solve((terms * (p * (1 - p))[:, None]).T @ terms + penalty * np.eye(6), slope)
    return weights


def score_quality(docs: DataFrame, labelled: DataFrame, per_label: int = 2000, dictionary_bytes: int = 112_640, sample_chars: int = 8000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the probability of label 1) of every document's whole text.

    ``labelled`` has ``doc_id`` and ``label`` (1 good, 0 bad). The model is fitted on at most
    ``per_label`` of its documents for each label, chosen by a hash of their ids, and at most
    ``sample_chars`` characters of each, in eight pieces from its beginning to its end; half of them fill the dictionaries and
    half fit the curve. Ids with a null or with both labels are not learnt from;
    of several texts with one id the first in code point order is.

    A null or empty text scores as its measures of zero do. With too few examples of a label
    every score is the share of good ones (0.5 if there is none). Repeated rows and null ids are
    kept as they come; other columns are left out.
    """
    texts = id_and_text(docs, id_col, text_col)
    labels = labelled.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most").drop("most")
    order = F.xxhash64("doc_id")
    chosen = labels.where("label = 1").orderBy(order, "doc_id").limit(per_label).unionAll(labels.where("label = 0").orderBy(order, "doc_id").limit(per_label))
    piece = sample_chars // 8
    spread = lambda i: F.substring("text", (1 + i * (F.length("text") - piece) / 7).cast("int"), F.lit(piece))
    sample = F.when(F.length("text") <= sample_chars, F.col("text")).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), spread), ""))
    # At most 2 * per_label rows are chosen, so they fit in a broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", sample.alias("text")).groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy(order, "doc_id").collect()
    by_label = [[r.text for r in rows if r.label == label] for label in (0, 1)]
    share = len(by_label[1]) / len(rows) if rows else 0.5
    try:
        dictionaries = [zstandard.train_dictionary(dictionary_bytes, [b for t in found[::2] for b in _blocks(t)]).as_bytes() for found in by_label]
    except zstandard.ZstdError:
        # Too few examples to build a dictionary from.
        return texts.select("doc_id", F.lit(share).alias("score"))
    bad, good = map(_compressor, dictionaries)
    measured = [[size_difference(t, good, bad) for t in found[1::2]] for found in by_label]
    weights = _fit(np.array(measured[0] + measured[1]).reshape(-1, 2), np.repeat([0, 1], [len(measured[0]), len(measured[1])]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = map(_compressor, dictionaries)
        for rows, texts, _ in text_slices(batches):
            x = np.array([size_difference(text, good, bad) for text in texts])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(1 / (1 + np.exp(-np.clip(_terms(x) @ weights, -30, 30))))], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")
