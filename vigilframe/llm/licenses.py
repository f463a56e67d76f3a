"""Licence statements in texts, found with a suffix automaton of licence words.

The automaton holds every run of words of all notices and phrases. Streaming a text through it
gives, at each word, the longest run ending there that some notice contains. Long runs that
follow each other in one notice are chained, so a notice is found despite changed words.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from vigilframe.llm.license_texts import NOTICES, PHRASES
from vigilframe.llm.texts import id_and_text, text_slices

#: ASCII letters in lower case and digits stay, all other ASCII characters part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))

FOUND = "array<struct<label:string,start:long,end:long,cover:double>>"


def licence_words(text: str) -> list[bytes]:
    """The words of a text in lower case: runs of ASCII letters and digits and all other characters."""
    return text.encode().translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words in a set of word lists.

    ``next``, ``link`` and ``length`` are the states' transitions, suffix links and longest runs;
    ``ends`` has, for each state, the (list, position) pairs at which its runs end.
    """

    def __init__(self, lists: Sequence[Sequence[bytes]]) -> None:
        self.next, self.link, self.length = [{}], [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(lists):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, position + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, transitions: dict, link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the longest run of ``state`` followed by ``word``, made if it shares one with longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: (position after the word, state, run length) wherever the run is not empty."""
        known, following, link, longest = self.next[0], self.next, self.link, self.length
        state = length = 0
        previous = -1
        for position in [i for i, word in enumerate(words) if word in known]:
            if position != previous + 1:
                state = length = 0
            word = words[position]
            while word not in following[state]:
                state = link[state]
                length = longest[state]
            state, length, previous = following[state][word], length + 1, position
            yield position + 1, state, length


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  least_run: int = 3, least_cover: float = 0.7, most_gap: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with the licence phrases and notices in its whole text.

    ``n_words``: its words. ``places``: every place where all words of a phrase stand together.
    ``spans``: where chained runs of at least ``least_run`` words, with up to ``most_gap`` words
    between them, cover at least ``least_cover`` of a notice. Both have label, first word, word
    after the last, and the covered share. ``score``: the largest share of any phrase or notice.

    A null or empty text has no words, places or spans and scores 0. Repeated rows and null ids are
    kept as they come; other columns are left out.
    """
    texts = [*phrases.items(), *((text, label) for label, text in notices)]
    lists, labels = [licence_words(text) for text, _ in texts], [label for _, label in texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(lists)
        # A state's runs end with a phrase if the phrase ends wherever they do.
        whole = [[(i, len(lists[i])) for i, position in ends if i < len(phrases) and position == len(lists[i])] for ends in automaton.ends]
        suffixes: list[list[tuple[int, int]]] = [[] for _ in whole]
        for state in sorted(range(1, len(whole)), key=automaton.length.__getitem__):
            link = automaton.link[state]
            own = [x for x in whole[state] if automaton.length[link] < x[1] <= automaton.length[state]]
            suffixes[state] = suffixes[link] + own

        def found(words: list[bytes]) -> tuple[list, list, float]:
            places, runs, last = [], [], (0, 0, 0)
            for match in automaton.matches(words):
                end, state, length = match
                places += [{"label": labels[i], "start": end - n, "end": end, "cover": 1.0} for i, n in suffixes[state] if n <= length]
                if last[2] >= least_run and (end != last[0] + 1 or length != last[2] + 1):
                    runs.append(last)
                last = match
            if last[2] >= least_run:
                runs.append(last)
            chains: dict[int, list[list[int]]] = defaultdict(list)
            for end, state, length in runs:
                for notice, position in automaton.ends[state]:
                    if notice < len(phrases):
                        continue
                    chain = chains[notice][-1] if chains[notice] else None
                    # start and end in the text, end in the notice, words covered
                    if chain and position > chain[2] and end > chain[1] and end - length - chain[1] <= most_gap:
                        covered = min(length, position - chain[2], end - chain[1])
                        chain[1:] = end, position, chain[3] + covered
                    elif not chain or end > chain[1] or length > chain[3]:
                        chains[notice].append([end - length, end, position, length])
            spans = [{"label": labels[i], "start": s, "end": e, "cover": n / len(lists[i])} for i, found in chains.items() for s, e, _, n in found]
            score = max([x["cover"] for x in places + spans], default=0.0)
            return places, sorted((x for x in spans if x["cover"] >= least_cover), key=lambda x: (x["start"], x["end"], x["label"])), score

        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]))
        for rows, texts, _ in text_slices(batches):
            words = [licence_words(text) for text in texts]
            places, spans, scores = zip(*map(found, words), strict=True)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([len(w) for w in words], pa.int64()), pa.array(places, kind), pa.array(spans, kind), pa.array(scores)],
                                             ["doc_id", "n_words", "places", "spans", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(scan, f"doc_id long, n_words long, places {FOUND}, spans {FOUND}, score double")
