"""Texts as they pass through Python tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilframe.tables import run_folder

#: Bytes of text that a Python task turns into lists and arrays at a time.
SLICE_BYTES = 4_000_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` of ``docs``, a null text as the empty one."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    """Consecutive rows of (id, text, ...), with their texts and the byte lengths of these, about ``SLICE_BYTES`` at a time."""
    for batch in batches:
        texts = batch.column(1)
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, append=-1)) + 1
        start = 0
        for end in ends.tolist():
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist(), sizes[start:end]
            start = end


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For each of ``values``, an array of longs, what ``combine`` (a sum or maximum) makes of it and all before it.

    An array that grows in a fold is copied at every step, so the fold runs within blocks.
    """

    def fold(array: Column) -> Column:
        add = lambda done, x: F.concat(done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x)))
        return F.aggregate(array, F.array().cast("array<long>"), add)

    def joined(parts: Column) -> Column:
        before = fold(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)))
        return bind(before, lambda b: F.flatten(F.transform(parts, lambda p, i: F.transform(p, lambda x: F.when(i == 0, x).otherwise(combine(x, F.get(b, i - 1)))))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda b: fold(F.slice(values, b * block + 1, F.lit(block))))
    return F.when(F.size(values) == 0, values).otherwise(bind(blocks, joined))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def likely_among(keys: DataFrame, words: int = 1 << 14) -> Callable[..., Column]:
    """A test by which most rows are left out of a join with ``keys`` before they move.

    The test takes columns like those of ``keys`` and is true for all its rows, and for others in
    proportion to their number. It holds ``words`` times 64 bits, however many keys there are; once
    these are full it leaves out nothing.
    """
    word = lambda *key: F.pmod(F.xxhash64(*key), F.lit(words)).cast("int")
    bit = lambda *key: F.shiftrightunsigned(F.xxhash64(*key), 58).cast("int")
    one = F.expr("shiftleft(1L, place)")
    found = keys.select(word(*keys.columns).alias("word"), bit(*keys.columns).alias("place")).groupBy("word").agg(F.bit_or(one).alias("bits")).collect()
    bits = ["0"] * words
    for row in found:
        bits[row.word] = str(row.bits)
    table = F.split(F.lit(",".join(bits)), ",").cast("array<long>")
    return lambda *key: F.getbit(F.get(table, word(*key)), bit(*key)) == 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back, which ends its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
