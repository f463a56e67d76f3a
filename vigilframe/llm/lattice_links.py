"""Near-duplicate embeddings, found in cells of the E8 lattice and verified by cosine.

Each table projects the vectors at random onto two blocks of eight dimensions and rounds each
block to the nearest point of the E8 lattice, the densest way to pack cells there. Close vectors
mostly share a cell or lie in neighbouring ones, so each vector is kept in its own cell and also
looks into the nearest neighbours.

Vectors that meet in a cell are compared there, in blocks. What leaves a task is one row for each
vector, never its pairs: first which vectors hang together, then, within these groups, how many
links each has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.llm.components import components
from vigilframe.llm.texts import stored

#: Vectors in a block. A task compares two blocks at a time.
BLOCK_ROWS = 1000

#: Groups of more vectors than this are multiplied as a matrix, smaller ones compared pair by pair.
FEW = 32

#: Cells that a vector looks into, as the ranks of its nearest points in the two blocks.
PROBES = ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2))


def shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin: two entries of 1 or -1, or eight of 1/2 with an even number of minus signs."""
    pairs = [a * np.eye(8)[i] + b * np.eye(8)[j] for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 for each row: integers with an even sum, or the same moved by 1/2."""

    def even(y: np.ndarray) -> np.ndarray:
        rounded = np.rint(y)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(y - rounded)[odd].argmax(axis=1)
        rounded[odd, worst] += np.where(y[odd, worst] > rounded[odd, worst], 1, -1)
        return rounded

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def _cells(unit: np.ndarray, tables: int, cell: float, seed: int) -> np.ndarray:
    """Keys of the cells that each unit vector looks into, by table and probe; the first is its own."""
    rng, near = np.random.default_rng([seed, unit.shape[1]]), shortest_vectors()
    keys = np.empty((len(unit), tables, len(PROBES)), np.uint64)
    for table in range(tables):
        blocks = []
        for _ in range(2):
            x = unit @ rng.standard_normal((unit.shape[1], 8)) / cell
            home = nearest_point(x)
            closest = np.argsort(-((x - home) @ near.T), axis=1, kind="stable")[:, :2]
            factors = rng.integers(1, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
            key = lambda point, factors=factors: ((2 * point).astype(np.int64).view(np.uint64) * factors).sum(axis=-1, dtype=np.uint64)
            blocks.append([key(home), *(key(home + near[closest[:, k]]) for k in range(2))])
        for probe, (a, b) in enumerate(PROBES):
            mixed = blocks[0][a] ^ (blocks[1][b] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(table))
            keys[:, table, probe] = mixed ^ (mixed >> np.uint64(31))
    return keys


def _unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that have it, and their vectors scaled to length 1."""
    lengths = vectors.value_lengths().to_numpy()
    flat, starts = vectors.flatten().to_numpy().astype(np.float64), np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        x = flat[starts[own][:, None] + np.arange(length)]
        yield own, x / np.sqrt((x * x).sum(axis=1))[:, None]


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut only where the first column changes."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        run = rows.column(0).to_numpy()
        cut = int(np.flatnonzero(run != run[-1]).max(initial=-1)) + 1
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    if rest is not None:
        yield rest


def _links(run: np.ndarray, unit: np.ndarray, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one run whose cosine reaches ``least_cosine``, each pair once."""
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    length = np.diff(np.append(starts, len(run)))
    few = np.repeat(length <= FEW, length)
    for apart in range(1, min(int(length.max()), FEW)):
        a = np.flatnonzero((run[:-apart] == run[apart:]) & few[:-apart])
        a = a[np.einsum("ij,ij->i", unit[a], unit[a + apart]) >= least_cosine]
        yield a, a + apart
    for start, size in zip(starts[length > FEW].tolist(), length[length > FEW].tolist(), strict=True):
        x = unit[start : start + size]
        a, b = np.nonzero(np.triu(x @ x.T >= least_cosine, 1))
        yield a + start, b + start


def _compare(placed: DataFrame, nodes: DataFrame, keys: list[str], least_cosine: float) -> DataFrame:
    """Compares the vectors that ``placed`` puts into one group; groups that are nobody's ``home`` are skipped.

    Returns rows of ``a``, ``b`` and ``links`` for vectors with links: ``a`` hangs together with
    ``b`` and has this many links, which add up to all its links in the group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_runs(batches):
            run, node, side, copies = (rows.column(i).to_numpy() for i in range(4))
            for own, unit in _unit_vectors(rows.column(4)):
                first, links = np.arange(len(own)), np.zeros(len(own))
                for a, b in _links(run[own], unit, least_cosine):
                    # Two blocks meet to compare one with the other; each meets itself elsewhere.
                    across = (side[own[a]] < 0) | (side[own[a]] != side[own[b]])
                    a, b = a[across], b[across]
                    links += np.bincount(a, copies[own[b]], len(own)) + np.bincount(b, copies[own[a]], len(own))
                    while (first[a] != first[b]).any():
                        least = np.minimum(first[a], first[b])
                        for end in (a, b):
                            np.minimum.at(first, first[end], least)
                            np.minimum.at(first, end, least)
                        first = first[first]
                linked = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(node[own[linked]]), pa.array(node[own[first[linked]]]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    groups = placed.groupBy(keys).agg(F.count("*").alias("n"), F.max("home").alias("home")).where("n > 1 AND home").select(*keys, F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = placed.select("node", *keys).join(groups, keys).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = [*keys, F.least("own", "other"), F.greatest("own", "other")]
    dealt = dealt.select("node", F.xxhash64(*blocks).alias("run"), F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"))
    return dealt.join(nodes, "node").select("run", "node", "side", "copies", "vector").repartition("run").sortWithinPartitions("run").mapInArrow(compare, "a long, b long, links long")


def link_embeddings(vectors: DataFrame, least_cosine: float = 0.98, tables: int = 12, cell: float = 1.4, seed: int = 0,
                    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row for each vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal labels and lengths are linked if their cosine is at least ``least_cosine``.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest id reachable by
    links and ``kept`` says that it is the vector's own. No link is false; one is missed if no
    table brings its vectors into cells that touch and no others connect them.

    Vectors link with nothing if they or their label are null, if they are zero, or if they have a
    null or non-finite component. Equal vectors are compared as one. Rows with a null id count as
    others; their ``component_id`` is null if no id is reachable. Repeated rows count each.
    """
    values = F.col("vector").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector"), vectors[label_col].alias("label"))
    usable = F.coalesce(F.col("label").isNotNull() & (norm > 0) & (norm < float("inf")), F.lit(False))
    kind = F.xxhash64("label", F.size("vector"))
    members = stored(rows.select("vec_id", F.when(usable, F.xxhash64("label", values)).alias("node"), kind.alias("kind"), "vector"), "lattice_vectors")
    nodes = stored(members.where("node IS NOT NULL").groupBy("node").agg(F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "lattice_nodes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, kind = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for own, unit in _unit_vectors(batch.column(2)):
                cells, each = _cells(unit, tables, cell, seed), tables * len(PROBES)
                home = np.tile(np.arange(len(PROBES)) == 0, tables * len(own))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(node[own], each)), pa.array(np.repeat(kind[own], each)), pa.array(cells.reshape(-1).view(np.int64)), pa.array(home)],
                                                 ["node", "kind", "cell", "home"])

    placed = stored(nodes.select("node", "kind", "vector").mapInArrow(place, "node long, kind long, cell long, home boolean"), "lattice_cells")
    near = components(_compare(placed, nodes, ["kind", "cell"], least_cosine).select("a", "b"))
    groups = near.unionAll(near.select("component", "component").distinct()).withColumn("home", F.lit(True))
    others = _compare(groups, nodes, ["component"], least_cosine).groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))

    reach = nodes.select("node", "copies").join(others, "node", "left").join(near, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    named = members.select("vec_id", "node").join(reach, "node", "left")
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("least"))
    found = named.join(least, "component", "left").withColumn("component_id", F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("least")))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("component_id").cast("long"), (F.col("vec_id") == F.col("component_id")).alias("kept"))
