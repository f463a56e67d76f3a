"""Token counts of texts under a byte-pair vocabulary, by merging many words at once.

The distinct words of a slice of texts lie end to end in one array of ids. Each round looks up
the ranks of all neighbours and merges the lowest-ranked pair of every word at the same time;
what is left of a word when no pair merges is its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilframe.llm.texts import id_and_text, text_slices
from vigilframe.llm.vocabulary import NO_RANK, SPACE, Vocabulary

#: A word with the blank before it, or white space: a split never joins two of these.
PIECE = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: Pieces whose counts a task remembers.
REMEMBERED = 500_000


def merged_lengths(vocabulary: Vocabulary, words: list[bytes]) -> np.ndarray:
    """Number of tokens of each non-empty word.

    A round merges a word's lowest-ranked pair. It also merges further pairs that rank below
    their neighbours and below any pair that this round's products could form: their turn would
    come before anything around them changes. So a word of a million characters takes hundreds
    of rounds, not one for each merge.
    """
    ids, lengths = vocabulary.symbols(words)
    result, word = np.ones(len(words), np.int64), np.arange(len(words))
    while len(word):
        starts = np.cumsum(lengths) - lengths
        rank, product = vocabulary.look_up(ids[:-1], ids[1:])
        rank, product = np.append(rank, NO_RANK), np.append(product, 0)
        rank[starts[1:] - 1] = NO_RANK
        lowest = np.minimum.reduceat(rank, starts)
        reach = np.minimum.reduceat(np.where(rank < NO_RANK, vocabulary.first_use[product], NO_RANK), starts)
        limit = np.repeat(np.maximum(reach, np.minimum(lowest, NO_RANK - 1) + 1), lengths)
        before, after = np.append(NO_RANK, rank[:-1]), np.append(rank[1:], NO_RANK)
        # In a run of one symbol the same pair overlaps itself: every second one merges.
        run = np.maximum.accumulate(np.where(rank != before, np.arange(len(rank)), 0))
        merge = (rank < limit) & (np.append(NO_RANK, rank)[run] > rank) & (rank <= after) & ((np.arange(len(rank)) - run) % 2 == 0)
        ids = np.where(merge, product, ids)
        kept = ~np.append(False, merge[:-1])
        lengths = np.add.reduceat(kept, starts, dtype=np.int64)
        more = lowest < NO_RANK
        result[word] = lengths
        ids = ids[kept & np.repeat(more, np.diff(np.append(starts, len(kept))))]
        word, lengths = word[more], lengths[more]
    return result


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Counts equal those of the ``tokenizers`` library without added special tokens; special
    strings inside a text count as one token. A null or empty text has no bytes and no tokens.
    Repeated rows and null ids are kept as they come; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, split = vocabulary.cutter(PIECE), vocabulary.splitter()
        known = dict.fromkeys(vocabulary.special, 1)
        for rows, texts, sizes in text_slices(batches):
            pieces = [cut(text) for text in texts]
            if len(known) > REMEMBERED:
                known = dict.fromkeys(vocabulary.special, 1)
            new = list(set().union(*pieces).difference(known))
            if new:
                words = [split(piece) for piece in new]
                counts = merged_lengths(vocabulary, [w for ws in words for w in ws])
                per_piece = np.fromiter(map(len, words), np.int64, len(words))
                known.update(zip(new, np.add.reduceat(counts, np.cumsum(per_piece) - per_piece).tolist(), strict=True))
            tokens = np.fromiter((sum(map(known.__getitem__, p)) for p in pieces), np.int64, len(pieces))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
