"""Whitening of embeddings, from exact integer sums over bit planes.

Components are rounded down to 1/64. For the sums of products, a task shifts each dimension to
start at 0 and packs every bit of it, across rows, into 64-bit words. Two such planes have as many
rows in common as bits are left after AND; weighted by the values of their bits, these counts add
up to the exact sum of products. It is centred as an integer before anything is divided.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.llm.texts import stored

#: Steps that a component of 1 is divided into, and the level of a component of 0.
STEPS, ZERO = 64, 1_000_000

#: Levels beyond this distance from 0 are cut to it, so that sums stay exact.
MOST = 1 << 52


class Whitening(NamedTuple):
    """How vectors of one length are whitened: size and sums of the fit list, directions with their
    variances, shares of the whole variance, and how far the covariance is from the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def bit_planes(levels: np.ndarray) -> np.ndarray:
    """The bits of non-negative ``levels`` (rows by dimensions) as words across rows: dimension, bit, word."""
    width = max(1, int(levels.max(initial=0)).bit_length())
    bits = (levels.T[:, None, :] >> np.arange(width)[None, :, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def sums_and_products(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each dimension and of the products of each two, as Python integers."""
    rows, dims = levels.shape
    low = levels.min(axis=0)
    planes = bit_planes(levels - low)
    width, flat = planes.shape[1], planes.reshape(dims * planes.shape[1], -1)
    ones = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object)
    shifted = sum(ones[:, bit] << bit for bit in range(width))
    products = np.zeros((dims, dims), object)
    for bit in range(width):
        # Planes of this bit against all planes.
        common = np.stack([np.bitwise_count(flat & plane).sum(axis=1, dtype=np.int64) for plane in planes[:, bit]]).reshape(dims, dims, width).astype(object)
        products += sum(common[:, :, other] << (bit + other) for other in range(width))
    low = low.astype(object)
    products += np.outer(low, shifted) + np.outer(shifted, low) + rows * np.outer(low, low)
    return shifted + rows * low, products


def fit(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    """The whitening that follows from the exact sums of ``n`` vectors."""
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max(initial=0.0) * 1e-12]
    values, vectors = values[order], vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]) if len(order) else vectors
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums.tolist(), vectors, values, values / max(np.trace(covariance), 1e-300), float(error))


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that have it, and their values."""
    lengths = vectors.value_lengths().to_numpy()
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        yield own, flat[starts[own][:, None] + np.arange(length)]


def _total(fit_list: DataFrame) -> DataFrame:
    """Sums over the fit list for each length: of products of dimensions ``i`` and ``j``, of dimension ``j`` (``i`` -1), and the rows (both -1)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = defaultdict(int), defaultdict(int), defaultdict(int)
        for batch in batches:
            for own, levels in _by_length(batch.column(0)):
                s, p = sums_and_products(levels)
                rows[len(s)] += len(own)
                sums[len(s)] = sums[len(s)] + s
                products[len(s)] = products[len(s)] + p
        for dims, n in rows.items():
            i, j = np.triu_indices(dims)
            values = [n, *sums[dims], *products[dims][i, j]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(values), dims), pa.int32()), pa.array(np.concatenate([np.full(dims + 1, -1), i]), pa.int32()),
                pa.array(np.concatenate([[-1], np.arange(dims), j]), pa.int32()), pa.array(map(Decimal, values), pa.decimal128(38, 0))], ["dims", "i", "j", "total"])

    return fit_list.mapInArrow(add_up, "dims int, i int, j int, total decimal(38,0)").groupBy("dims", "i", "j").agg(F.sum("total").alias("total"))


def whiten_embeddings(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    A vector's levels are its components times 64, rounded down. The fit list has each distinct
    vector of levels once: ``n`` vectors. ``whitened`` is the vector's distance from their mean
    along the ``component``-th direction of greatest variance, divided by the deviation there;
    ``explained`` is that variance's share of the whole. ``deviation`` is the squared distance from
    the mean times the square of ``n``, exact, or null where it exceeds a long. ``identity_error``
    says how far the covariance of the whitened fit list is from the identity.

    Vectors that are null, empty, or have a null or non-finite component are left out, as are
    directions without variance: where all vectors are equal, no row is left. Vectors of another
    length are whitened among themselves. Repeated rows and null ids are kept as they come; other
    columns are left out. The driver holds the sums of products, one number for two dimensions.
    """
    vector = vectors[vector_col].cast("array<double>")
    level = lambda c: F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), c * STEPS))) + ZERO
    usable = F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))
    rows = stored(vectors.where(usable).select(vectors[id_col].cast("long").alias("vec_id"), F.transform(vector, level).alias("levels")), "embedding_levels")

    found: dict[int, list] = defaultdict(list)
    for row in _total(rows.select("levels").distinct()).collect():
        found[row.dims].append(row)
    fitted = {}
    for dims, totals in found.items():
        sums, products = np.zeros(dims, object), np.zeros((dims, dims), object)
        for _, i, j, total in totals:
            if i >= 0:
                products[i, j] = products[j, i] = int(total)
            elif j >= 0:
                sums[j] = int(total)
            else:
                n = int(total)
        fitted[dims] = fit(n, sums, products, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, levels in _by_length(batch.column(1)):
                model = fitted[levels.shape[1]]
                count = len(model.variances)
                # In long integers where these hold all squares, else in Python's own.
                largest = model.n * (np.abs(levels).max() + 1.0) + max(map(abs, model.sums))
                farthest = np.abs(model.n * levels.astype(float) - np.array(model.sums, float)).max() + 1
                kind = np.int64 if largest < 2**62 and levels.shape[1] * farthest**2 < 2**62 else object
                apart = model.n * levels.astype(kind) - np.array(model.sums, kind)
                deviation = [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1).tolist()]
                whitened = (apart / model.n).astype(float) @ model.directions / np.sqrt(model.variances)
                each = np.repeat(np.arange(len(own)), count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(own[each])), pa.array(np.tile(np.arange(1, count + 1), len(own)), pa.int32()),
                    pa.array(np.full(len(each), model.n, np.int64)), pa.array(deviation, pa.int64()).take(pa.array(each)), pa.array(whitened.reshape(-1)),
                    pa.array(np.tile(model.explained, len(own))), pa.array(np.full(len(each), model.identity_error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whiten, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
