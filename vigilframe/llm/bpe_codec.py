"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

A word's leaves hold the ranks of its adjacent pairs; the root is the leftmost pair of the
lowest rank. Merging it changes three leaves, whose paths to the root are recomputed, until no
pair merges. The trees of many words of a like length are rows of one array and move together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilframe.llm.texts import id_and_text, text_slices
from vigilframe.llm.vocabulary import NO_RANK, SPACE, Vocabulary

#: Leaves of the trees that are merged together.
LEAVES = 1 << 18

#: Pieces whose ids a task remembers.
REMEMBERED = 200_000

_NONE = np.int64(NO_RANK) << 32


def _merge_rows(vocabulary: Vocabulary, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges words given as rows of ``ids``, ``-1`` beyond their ends; the ids left, and how many in each row."""
    rows, width = ids.shape
    # Flat arrays: a row has width + 2 cells, the first and last of them empty.
    cells = np.full((rows, width + 2), -1, np.int64)
    cells[:, 1:-1] = ids
    cells = cells.ravel()
    after, before = np.arange(1, len(cells) + 1), np.arange(-1, len(cells) - 1)
    rank, product = vocabulary.look_up(cells[:-1], cells[1:])
    joined = (cells[:-1] >= 0) & (cells[1:] >= 0) & (rank < NO_RANK)
    leaf = np.append(np.where(joined, rank.astype(np.int64) << 32 | np.arange(len(rank)), _NONE), _NONE)
    becomes = np.append(product, 0)
    tree = np.full((rows, 2 * width), _NONE)
    tree[:, width:] = leaf.reshape(rows, width + 2)[:, 1:-1]
    level = width
    while level > 1:
        np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
        level //= 2
    tree = tree.ravel()

    row = np.flatnonzero(tree[1 :: 2 * width] < _NONE)
    while len(row):
        root, first = row * 2 * width, row * (width + 2) + 1
        at = tree[root + 1] & 0xFFFFFFFF
        gone = after[at]
        beyond = after[gone]
        cells[at], cells[gone] = becomes[at], -1
        after[at], before[beyond] = beyond, at
        # The pairs that end and begin with the new symbol; an empty cell beside it gives none.
        left = np.concatenate([before[at], at])
        a, b = cells[left], cells[np.concatenate([at, beyond])]
        rank, becomes[left] = vocabulary.look_up(a, b)
        value = np.where((a >= 0) & (b >= 0) & (rank < NO_RANK), rank.astype(np.int64) << 32 | left, _NONE)
        # A word's first symbol has no pair before it: its own leaf stands in.
        start = left[: len(row)] < first
        value[: len(row)][start] = value[len(row) :][start]
        node = np.concatenate([np.where(start, at, left[: len(row)]), at, gone]) - np.tile(first, 3) + width
        base = np.tile(root, 3)
        tree[base + node] = np.append(value, np.full(len(row), _NONE))
        for _ in range(width.bit_length() - 1):
            below = base + (node & ~1)
            node >>= 1
            tree[base + node] = np.minimum(tree[below], tree[below + 1])
        row = row[tree[root + 1] < _NONE]
    kept = cells >= 0
    return cells[kept], kept.reshape(rows, -1).sum(axis=1)


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """The token ids of each non-empty word, as 32-bit integers in bytes."""
    symbols, lengths = vocabulary.symbols(words)
    starts = np.cumsum(lengths) - lengths
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    result: list[bytes] = [b""] * len(words)
    for width in np.unique(widths).tolist():
        members = np.flatnonzero(widths == width)
        for part in np.array_split(members, -(-len(members) * width // LEAVES)):
            grid = starts[part][:, None] + np.arange(width)
            inside = np.arange(width) < lengths[part][:, None]
            rows = np.where(inside, symbols[np.minimum(grid, len(symbols) - 1)], -1)
            ids, counts = _merge_rows(vocabulary, rows)
            data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
            for i, start, end in zip(part.tolist(), [0, *ends], ends, strict=False):
                result[i] = data[start:end]
    return result


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """One row for each document: ``doc_id``, its token ``ids`` and, unless ``decode`` is false, the text ``decoded`` from them.

    Ids equal those of the ``tokenizers`` library without added special tokens; special strings
    inside a text become their own ids. Decoding joins the tokens with blanks, as the library
    does for a vocabulary that names no decoder. A null or empty text has no ids and decodes to
    the empty text. Repeated rows and null ids are kept as they come; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, split = vocabulary.cutter(f"[^{SPACE}]+"), vocabulary.splitter()
        special = {token: np.int32(i).tobytes() for token, i in vocabulary.special.items()}
        token_of = np.array([t for t, _ in sorted((vocabulary.tokens | vocabulary.special).items(), key=lambda x: x[1])], object)
        known = dict(special)
        for rows, texts, _ in text_slices(batches):
            pieces = [cut(text) for text in texts]
            if len(known) > REMEMBERED:
                known = dict(special)
            new = list(set().union(*pieces).difference(known))
            if new:
                words = [split(piece) for piece in new]
                distinct = list({w for ws in words for w in ws})
                code = dict(zip(distinct, encode_words(vocabulary, distinct), strict=True)) if distinct else {}
                known.update((piece, code[ws[0]] if len(ws) == 1 else b"".join(map(code.__getitem__, ws))) for piece, ws in zip(new, words, strict=True))
            coded = [np.frombuffer(b"".join(map(known.__getitem__, p)), np.int32) for p in pieces]
            offsets = np.cumsum([0, *map(len, coded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(coded)))
            decoded = [pa.array([" ".join(token_of[c].tolist()) for c in coded], pa.string())] if decode else []
            yield pa.RecordBatch.from_arrays([rows.column(0), ids, *decoded], names)

    names = ["doc_id", "ids", "decoded"] if decode else ["doc_id", "ids"]
    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema)
