"""Periodic runs of words, found in a grammar that compresses the text.

Pairs of neighbouring symbols that occur again are replaced by a new symbol, round by round, until
none does (Re-Pair); what is left is joined two by two. Each symbol thus stands for a stretch of
text, however often that occurs, and has a boundary between its two parts. Every run crosses the
boundary of the smallest symbol that holds it. So the runs across each boundary are computed
once, moved to all places where the symbol was put, and reduced to those that no other one holds.

A run has at least twelve words and two periods. Hence each of its words lies in six words that
the text repeats, and only such stretches are compressed. Texts of one slice share a grammar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilframe.llm.texts import id_and_text, text_slices

#: Fewest words of a run. Half as many words occur again, one period later.
LEAST = 12
_HALF = LEAST // 2

#: Places that are compared at a time.
CHUNK = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, end to end."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changed


def repeated_stretches(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches whose words all lie in six words that their text has again."""
    if len(words) < LEAST:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = _mix(words.astype(np.uint64) + np.uint64(1))
    last = len(words) - _HALF + 1
    grams = owner[:last].astype(np.uint64)
    for k in range(_HALF):
        grams = grams * _ODD + mixed[k : k + last]
    grams = _mix(grams)
    grams[owner[:last] != owner[_HALF - 1 :]] = np.uint64(0)
    order = np.argsort(grams)
    ordered = grams[order]
    again = np.zeros(last, bool)
    same = ordered[1:] == ordered[:-1]
    again[order[1:][same]] = again[order[:-1][same]] = True
    again[grams == 0] = False
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:last] += again
    covered[_HALF : _HALF + last] -= again
    # A stretch ends where its text does; grams don't cross that.
    inside = np.concatenate([[False], np.cumsum(covered[:-1]) > 0, [False]])
    edge = np.concatenate([[False], owner[1:] != owner[:-1], [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    long = ends - starts >= LEAST
    return starts[long], ends[long]


class Grammar:
    """The symbols that compress a sequence of stretches.

    ``start``, ``middle`` and ``end`` say where each new symbol stands first and where its parts
    meet; ``symbol`` and ``place`` list every place where one was put.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        self._text = np.unique(words, return_inverse=True)[1].astype(np.int64)
        self._owner = np.repeat(np.arange(len(lengths)), lengths)
        self._at, self._size = np.arange(len(words)), np.ones(len(words), np.int64)
        self._symbols = int(self._text.max(initial=-1)) + 1
        self._rules: list[tuple[np.ndarray, ...]] = []
        self._puts: list[tuple[np.ndarray, np.ndarray]] = []
        first = self._symbols
        while self._replace_repeated():
            pass
        while self._join_rest():
            pass
        none = np.empty(0, np.int64)
        self.start, self.middle, self.end = (np.concatenate(x) for x in zip((none, none, none), *self._rules, strict=True))
        self.symbol, self.place = (np.concatenate(x) for x in zip((none, none), *self._puts, strict=True))
        self.symbol = self.symbol - first

    def _put(self, chosen: np.ndarray) -> None:
        """Replaces the symbols at ``chosen`` and those after them, equal pairs by equal symbols."""
        pairs = self._text[chosen] * self._symbols + self._text[chosen + 1]
        _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
        at, middle = self._at[chosen], self._at[chosen + 1]
        end = middle + self._size[chosen + 1]
        self._rules.append((at[first], middle[first], end[first]))
        self._puts.append((which + self._symbols, at))
        self._text[chosen] = which + self._symbols
        self._size[chosen] = end - at
        self._symbols += len(first)
        keep = np.ones(len(self._text), bool)
        keep[chosen + 1] = False
        self._text, self._owner, self._at, self._size = self._text[keep], self._owner[keep], self._at[keep], self._size[keep]

    def _replace_repeated(self) -> bool:
        """Replaces the pairs that occur again and are more frequent than those they overlap with."""
        if len(self._text) < 2:
            return False
        together = self._owner[1:] == self._owner[:-1]
        pairs = np.where(together, self._text[:-1] * self._symbols + self._text[1:], -1)
        distinct, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        # By the size of the count and then at random, so that a text takes few rounds.
        rank = (np.frexp(counts)[1].astype(np.int64) << 48) + (_mix(distinct.astype(np.uint64)) >> np.uint64(16)).astype(np.int64)
        rank = np.where((counts > 1) & (distinct >= 0), rank, -1)[which]
        runs = np.flatnonzero(_changes(rank))
        lengths = np.diff(np.append(runs, len(rank)))
        beside = np.concatenate([[-1], rank[runs], [-1]])
        highest = (beside[1:-1] >= 0) & (beside[1:-1] > beside[:-2]) & (beside[1:-1] > beside[2:])
        # In a run of one pair, as in a word that repeats, every other one.
        chosen = _ranges(runs[highest], (lengths[highest] + 1) // 2)
        chosen += chosen - np.repeat(runs[highest], (lengths[highest] + 1) // 2)
        if len(chosen):
            self._put(chosen)
        return len(chosen) > 0

    def _join_rest(self) -> bool:
        """Joins the first and second symbol of each stretch, the third and fourth, and so on."""
        starts = np.flatnonzero(_changes(self._owner))
        lengths = np.diff(np.append(starts, len(self._owner)))
        chosen = _ranges(starts, lengths // 2)
        chosen += chosen - np.repeat(starts, lengths // 2)
        if len(chosen):
            self._put(chosen)
        return len(chosen) > 0


class Common:
    """Lengths of equal stretches before and after pairs of places, by the names of all blocks of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
        while 2 << len(self.names) - 1 <= longest:
            step, last = 1 << len(self.names) - 1, self.names[-1]
            pairs = last[:-step] * len(words) + last[step:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def __call__(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on (or before ``a``) equal those from ``b`` on, at most ``most``."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            step, names = 1 << level, self.names[level]
            fits = np.flatnonzero(length + step <= most)
            move = -length[fits] - step if back else length[fits]
            length[fits[names[a[fits] + move] == names[b[fits] + move]]] += step
        return length


def _crossing(text: np.ndarray, common: Common, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs across the middle of each symbol: the symbol, the run's start and end as seen from it, and the period."""
    for after in (True, False):
        # The period lies whole on one side of the middle: the word before it recurs after it, or the word after it has been before.
        room = end - middle if after else middle - start
        cuts = np.flatnonzero(np.diff(np.cumsum(room) // CHUNK, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(room)), strict=True):
            period = _ranges(np.ones(b - a, np.int64), room[a:b])
            which = np.repeat(np.arange(a, b), room[a:b])
            left = middle[which] - 1 if after else middle[which] - period
            equal = text[left] == text[left + period]
            which, period, left = which[equal], period[equal], left[equal]
            begin = left - common(left, left + period, left - start[which], back=True)
            stop = left + period + common(left, left + period, end[which] - left - period)
            run = stop - begin >= np.maximum(2 * period, LEAST)
            yield which[run], (begin - start[which])[run], (stop - start[which])[run], period[run]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in a sequence of stretches, ordered by start and then period."""
    grammar = Grammar(words, lengths)
    wide = np.flatnonzero(grammar.end - grammar.start >= LEAST)
    if not len(wide):
        return (np.empty(0, np.int64),) * 3
    common = Common(words, int((grammar.end - grammar.start).max()))
    which, begin, stop, period = (np.concatenate(x) for x in zip(*_crossing(words, common, grammar.start[wide], grammar.middle[wide], grammar.end[wide]), strict=True))
    # A run of a period is one of its multiples too.
    order = np.lexsort((period, stop, begin, which))
    which, begin, stop, period = (x[order] for x in (wide[which], begin, stop, period))
    smallest = _changes(which, begin, stop)
    which, begin, stop, period = (x[smallest] for x in (which, begin, stop, period))

    # To every place of the symbol.
    order = np.argsort(grammar.symbol, kind="stable")
    symbol, place = grammar.symbol[order], grammar.place[order]
    first, times = np.searchsorted(symbol, which), np.searchsorted(symbol, which, side="right") - np.searchsorted(symbol, which)
    at = place[_ranges(first, times)]
    begin, stop, period = at + np.repeat(begin, times), at + np.repeat(stop, times), np.repeat(period, times)

    # Runs that end at a symbol's edge are parts of longer ones of the same period, unless they end there in the text too.
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = stop + period * (len(words) + 1)
    widest = np.append(-1, np.maximum.accumulate(reach))[:-1] < reach
    begin, stop, period = begin[widest], stop[widest], period[widest]
    order = np.lexsort((period, stop, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    smallest = _changes(begin, stop)
    begin, stop, period = begin[smallest], stop[smallest], period[smallest]
    order = np.lexsort((period, begin))
    return begin[order], stop[order], period[order]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``runs`` (start, length, period) and ``collapsed``.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch in which words
    ``period`` apart are equal, for the smallest such period, with twelve words and two periods at
    least, that no neighbouring word extends. Runs are ordered by start and then period.
    ``collapsed`` is the text without what runs repeat: a word goes if it lies in a run after its
    first period; the others are joined by blanks.

    A null or empty text has no runs and an empty ``collapsed``. Repeated rows and null ids are kept
    as they come; other columns are left out. A task holds one slice of texts, or one very long text,
    and the words of that.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, _ in text_slices(batches):
            split = [text.encode().split() for text in texts]
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
            owner, first = np.repeat(np.arange(len(split)), sizes), np.cumsum(sizes) - sizes
            starts, ends = repeated_stretches(words, owner)
            places = _ranges(starts, ends - starts)
            begin, stop, period = find_runs(words[places], ends - starts)
            # From places among the stretches to those among all words.
            length, begin = stop - begin, places[begin]

            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, begin + period, 1)
            np.add.at(gone, begin + length, -1)
            kept = np.cumsum(gone[:-1]) == 0
            of = owner[begin]
            for i in np.unique(of).tolist():
                own = kept[first[i] : first[i] + sizes[i]]
                split[i] = [word for word, keep in zip(split[i], own.tolist(), strict=True) if keep]
            runs = pa.StructArray.from_arrays([pa.array(begin - first[of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(split)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(map(b" ".join, split), pa.binary()).cast(pa.string()),
            ], ["doc_id", "runs", "collapsed"])

    return id_and_text(docs, id_col, text_col).mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
