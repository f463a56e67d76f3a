"""Near-duplicate documents by the Jaccard similarity of their word n-grams, as a sparse matrix product.

Rows of the matrix are distinct n-gram sets, columns are n-grams. The product of the matrix with
its transpose counts the n-grams that two sets share. Bounds that follow from the sets' sizes keep
most of it from being computed:

1. A set that reaches the threshold with another shares enough of its first columns, in hash
   order, with some other set. Most sets don't, and are left out.
2. Of the others, two similar sets meet in one of the rarest columns of each. What doesn't meet
   there, directly or through others, is never multiplied.
3. What is left is multiplied in blocks of rows. A block pair returns which of its sets hang
   together, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilframe.llm.components import components
from vigilframe.llm.texts import likely_among, stored, text_slices

#: Sets and n-grams in a block of rows, and columns that are multiplied at a time.
BLOCK_ROWS, BLOCK_GRAMS, BLOCK_COLUMNS = 1000, 500_000, 4096

#: A column is multiplied if more than one in so many sets of a block have it, and counted in pairs, so many at a time, if not.
BLOCK_SPARSE, BLOCK_PAIRS = 16, 2_000_000

#: Columns that a task compares at a time, and buckets that each shuffle partition has of them.
RUN_ROWS, TASK_BUCKETS = 500_000, 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BASE, _WRAP = 0x9E3779B97F4A7C15, 1 << 64
_BYTE = np.random.default_rng(5).integers(0, _WRAP, 256, np.uint64, endpoint=False)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class GramHasher:
    """64-bit hashes of the runs of ``width`` words in a text, from sums over its bytes.

    A run's hash is the difference of two running sums, divided by the power of its start.
    """

    def __init__(self, width: int) -> None:
        self.width, self.up, self.down = width, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        """The distinct hashes in ascending order; one for all words if they are fewer than ``width``."""
        words = text.encode().translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer(b" ".join(words), np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, _WRAP), 2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.up[: len(data)], out=sums[1:])
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.append(0, ends[:-1] + 1)
        runs = max(1, len(words) - self.width + 1)
        starts, ends = starts[:runs], ends[len(words) - runs :]
        return np.unique(_mix((sums[ends] - sums[starts]) * self.down[starts]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _share(size, percent: int):
    """The least number of n-grams that a set of ``size`` shares with a similar one, for integers and columns."""
    return (size * percent + 99) // 100 if isinstance(size, int) else F.ceil(size * percent / 100)


def _sketch(grams: np.ndarray, percent: int) -> np.ndarray:
    """The first columns of a set: half as many more as two similar sets need in order to meet."""
    spare = len(grams) - _share(len(grams), percent) + 1
    return grams[: spare + spare // 2]


def _least_shared(size: Column, percent: int) -> Column:
    """How many of its first columns a set shares with a similar one, which may be smaller."""
    smaller = _share(size, percent)
    return 1 + F.floor((smaller - _share(smaller, percent) + 1) / 2)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


_COUNTED = {"node": pa.int64(), "shared": pa.int32(), "doc_id": pa.int64(), "content": pa.int64(), "size": pa.int32()}
_SKETCH = {"bucket": pa.int32(), "columns": pa.binary(), "nodes": pa.binary(), **_COUNTED}
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}


def _schema(fields: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {_SQL[kind]}" for name, kind in fields.items())


def _batch(fields: dict[str, pa.DataType], rows: int, **given) -> pa.RecordBatch:
    """Rows with the given columns, and nulls in all others."""
    return pa.RecordBatch.from_arrays([pa.array(given[n]).cast(t) if n in given else pa.nulls(rows, t) for n, t in fields.items()], list(fields))


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``."""
    ends = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpacked(packed: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of an array that :func:`_packed` made, and how many each of its rows has."""
    _, ends, values = packed.buffers()
    ends = np.frombuffer(ends, np.int32)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(values, np.uint8)[ends[0] : ends[-1]].view(kind), np.diff(ends) // np.dtype(kind).itemsize


def _sketches(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """Rows of three kinds, to be dealt by ``bucket``: documents with their ``node`` (the set's
    hash) and ``size``; the first columns of a slice's nodes that fall into a bucket, packed; and
    how many of a node's first columns other nodes of its slice have too (``shared``).

    A column that several nodes of a slice have is packed once for all of them, with 0 as its node.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_of = GramHasher(width)
        bucket_of = lambda x: (x % np.uint64(buckets)).astype(np.int32)
        for part, texts, _ in text_slices(batches):
            sets = [grams_of(text) for text in texts]
            sizes = np.fromiter(map(len, sets), np.int32, len(sets))
            # Sets are equal when their sizes and the sums of their hashes are.
            node = _mix(np.fromiter((s.sum(dtype=np.uint64) for s in sets), np.uint64, len(sets)) + sizes.astype(np.uint64))
            yield _batch(_SKETCH, len(node), bucket=bucket_of(node), node=node.view(np.int64), doc_id=part.column(0), content=part.column(2), size=sizes)

            first = np.unique(node, return_index=True)[1]
            columns = [_sketch(sets[i], percent) for i in first.tolist() if len(sets[i])]
            if not columns:
                continue
            owner = np.repeat(node[first][sizes[first] > 0], list(map(len, columns)))
            column = np.concatenate(columns)
            order = np.argsort(column)
            column, owner = column[order], owner[order]
            starts = _runs(column)
            length = np.diff(np.append(starts, len(column)))
            nodes, counts = np.unique(owner[np.repeat(length > 1, length)], return_counts=True)
            yield _batch(_SKETCH, len(nodes), bucket=bucket_of(nodes), node=nodes.view(np.int64), shared=counts)

            column, owner = column[starts], np.where(length > 1, np.uint64(0), owner[starts])
            bucket = bucket_of(column)
            order = np.argsort(bucket, kind="stable")
            bucket, column, owner = bucket[order], (column[order] >> np.uint64(32)).astype(np.uint32), owner[order]
            starts = _runs(bucket)
            yield _batch(_SKETCH, len(starts), bucket=bucket[starts], columns=_packed(column, starts), nodes=_packed(owner, starts))

    return docs.mapInArrow(sketch, _schema(_SKETCH))


def _count_shared(sketches: DataFrame) -> DataFrame:
    """The sketches' documents, and for each node, in parts, how many of its first columns other nodes have too.

    Columns are told apart by their bucket and half of their hash. Two that are taken for one only make a node look more alike.
    """

    def found(key: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(key)
        key, node = key[order], node[order]
        starts = _runs(key)
        least = np.minimum.reduceat(node, starts)
        several = (least != np.maximum.reduceat(node, starts)) | (least == 0)
        nodes, counts = np.unique(node[np.repeat(several, np.diff(np.append(starts, len(key)))) & (node != 0)], return_counts=True)
        return _batch(_COUNTED, len(nodes), node=nodes.view(np.int64), shared=counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, most = [], 0, RUN_ROWS
        for batch in batches:
            plain = batch.column(1).is_null()
            yield batch.filter(plain).select(list(_COUNTED))
            packed = batch.filter(pc.invert(plain))
            if not len(packed):
                continue
            column, counts = _unpacked(packed.column(1).cast(pa.binary()), np.uint32)
            node, _ = _unpacked(packed.column(2).cast(pa.binary()), np.uint64)
            held.append((np.repeat(packed.column(0).to_numpy().astype(np.uint64) << np.uint64(32), counts) | column, node.copy()))
            rows += len(node)
            if rows > most:  # the last bucket may go on
                key, node = (np.concatenate(x) for x in zip(*held, strict=True))
                cut = int(np.searchsorted(key >> np.uint64(32), key[-1] >> np.uint64(32)))
                if cut:
                    yield found(key[:cut], node[:cut])
                held, rows = [(key[cut:].copy(), node[cut:].copy())], len(key) - cut
                most = rows + RUN_ROWS
        if held:
            yield found(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return sketches.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, _schema(_COUNTED))


def _overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share.

    Only columns that more than one in ``BLOCK_SPARSE`` sets have are multiplied, so their number is bounded
    by the sets' mean size, however many others the sets have between them. These are counted pair by pair.
    """
    n = len(grams)
    row = np.repeat(np.arange(n), list(map(len, grams)))
    column = np.concatenate(grams)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    starts = _runs(column)
    length = np.diff(np.append(starts, len(column)))
    overlap = np.zeros((n, n), np.float32)

    many = length > max(1, n // BLOCK_SPARSE)
    cell = np.repeat(many, length)
    many_row, many_column = row[cell], np.repeat(np.arange(int(many.sum())), length[many])
    for start in range(0, int(many.sum()), BLOCK_COLUMNS):
        a, b = np.searchsorted(many_column, [start, start + BLOCK_COLUMNS])
        block = np.zeros((n, min(BLOCK_COLUMNS, int(many.sum()) - start)), np.float32)
        block[many_row[a:b], many_column[a:b] - start] = 1
        overlap += block @ block.T

    few = ~many & (length > 1)
    cell = np.flatnonzero(np.repeat(few, length))
    first, partners = np.repeat(starts[few], length[few]), np.repeat(length[few], length[few])
    ends = np.cumsum(partners)
    cuts = np.flatnonzero(np.diff(ends // BLOCK_PAIRS, append=-1)) + 1
    for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=False):
        count = partners[a:b]
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        np.add.at(overlap.reshape(-1), np.repeat(row[cell[a:b]], count) * n + row[np.repeat(first[a:b], count) + step], np.float32(1))
    return overlap


def _hang_together(sizes: np.ndarray, grams: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others."""
    linked = (100 + percent) * _overlaps(grams).astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(len(grams))
    while True:
        least = np.where(linked, label[None, :], len(grams)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _multiply(rows: DataFrame, percent: int) -> DataFrame:
    """Nodes that are linked within a block pair, each with the smallest node that it hangs together with there.

    ``rows`` has ``cluster``, ``i``, ``j``, ``node``, ``size`` and ``grams``, the n-grams that other nodes have too.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def single() -> Iterable[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)), strict=True)

        for _, group in groupby(single(), key=lambda r: r[:3]):
            _, _, _, node, size, grams = zip(*group, strict=True)
            if len(node) > 1:
                order = np.argsort(node)
                node = np.array(node)[order]
                label = _hang_together(np.array(size, np.int64)[order], [grams[k] for k in order.tolist()], percent)
                moved = label != np.arange(len(node))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["a", "b"])

    keys = ["cluster", "i", "j"]
    return rows.select(*keys, "node", "size", "grams").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(multiply, "a long, b long")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``content``, a hash of its text.

    ``n_shingles`` counts the distinct runs of ``width`` words, with A-Z in lower case and white
    space between words; fewer words are one run. Two documents are linked if they share at
    least ``percent`` % of all n-grams that either has. ``component_id`` is the smallest id that
    is reachable by links. No link is lost: the bounds leave out only what cannot reach the threshold.

    A null text, and one without words, has no n-grams and is its own component. Rows with a null
    id take part, and have a null ``component_id`` only if no id is reachable. Repeated rows are
    kept; other columns are left out.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("content"))
    buckets = TASK_BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = stored(_count_shared(_sketches(rows, width, percent, buckets)), "jaccard_sketches")
    members = counted.where("size IS NOT NULL").select("doc_id", "content", "node", "size")
    nodes = members.where("size > 0").groupBy("node").agg(F.min(F.struct("doc_id", "content")).alias("first"), F.first("size").alias("size"))
    shared = counted.where("size IS NULL").groupBy("node").agg(F.sum("shared").alias("shared"))
    likely = nodes.join(shared, "node").where(F.col("shared") >= _least_shared(F.col("size"), percent)).select("first.*")
    likely = stored(likely, "jaccard_likely")

    # The whole sets of what is left, each from one document that has it. Few other texts move.
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_of = GramHasher(width)
        for _, texts, _ in text_slices(batches):
            found = [grams_of(text) for text in texts]
            node = [int(_mix(s.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in found]
            grams = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), grams], ["node", "grams"])

    among = likely_among(likely.select("content"), words=1 << 17)
    chosen = rows.where(among(F.col("content"))).alias("r").join(likely.alias("l"), (F.col("r.content") == F.col("l.content")) & F.col("r.doc_id").eqNullSafe(F.col("l.doc_id")), "left_semi")
    matrix = stored(chosen.select("doc_id", "text").mapInArrow(sets, "node long, grams array<long>").dropDuplicates(["node"]), "jaccard_sets")

    # Columns that several sets have, and of these the rarest of each set.
    cells = matrix.select("node", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    columns = cells.groupBy("gram").agg(F.count("*").alias("sets"), F.min("node").alias("least")).where("sets > 1")
    kept = cells.join(columns, "gram").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "gram", "least"))).alias("cells"))
    kept = stored(kept.where(F.size("cells") >= _share(F.col("size"), percent)), "jaccard_rows")
    rarest = F.slice("cells", 1, (F.size("cells") - _share(F.col("size"), percent) + 1).cast("int"))
    clusters = components(kept.select("node", F.explode(F.array_distinct(F.transform(rarest, lambda c: c["least"]))).alias("least")))
    named = kept.select("node", "size", F.transform("cells", lambda c: c["gram"]).alias("grams")).join(clusters, "node", "left").select(
        F.coalesce("component", "node").alias("cluster"), "node", "size", "grams")
    blocks = named.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.size("grams")) / BLOCK_GRAMS)).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = named.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = _multiply(dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")), percent)

    joined = members.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = joined.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    empty = joined.where("size = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"), "content")
    return joined.where("size > 0").join(least, "group").select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id", "content").unionAll(empty)


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest id, or any if none has an id.

    Ids may repeat or lack. A text without words has no copies but rows equal to it in id and text.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(docs[id_col], docs[text_col]).alias("row"))
    ids = stored(rows.select("row", F.col("doc")[id_col].alias("id")), "corpus_ids")
    components_ = jaccard_components(rows.select("row", F.col("doc")[text_col].alias("text")), id_col="row", **settings)
    groups = stored(components_.select(F.col("doc_id").alias("row"), "component_id").distinct(), "corpus_groups")
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))["row"].alias("row"))
    copies = stored(groups.select("row").join(first, "row", "left_anti"), "corpus_copies")
    # Rows that are equal in id and text have one number; they too are left to the join, which most rows can do without.
    repeated = ids.groupBy("row").count().where("count > 1").select("row")
    likely = likely_among(copies.unionAll(repeated))(F.col("row"))
    return rows.where(~likely).unionByName(rows.where(likely).join(copies, "row", "left_anti").dropDuplicates(["row"])).select("doc.*")
