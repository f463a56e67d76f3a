"""Merge tables of byte-pair vocabularies, as arrays that tasks can look pairs up in."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: A rank that no merge has.
NO_RANK = np.iinfo(np.int32).max

#: What the split patterns of the vocabularies take for white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Letters and numbers among the characters up to U+024F, whose classes no version changes.
LETTERS, NUMBERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"

#: The split that a byte-level vocabulary uses when its file states none.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_names() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is
    printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


@dataclass
class Vocabulary:
    """A byte-pair vocabulary in the JSON format of the ``tokenizers`` library.

    ``pairs`` holds the mergeable pairs as ``left id * size + right id`` in ascending order;
    ``ranks`` and ``products`` are their ranks and the ids that they merge into.
    """

    tokens: dict[str, int]
    special: dict[str, int]
    suffix: str
    rules: str
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, tokens = spec.pop("model"), {}
        tokens.update(model["vocab"])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, product = (np.array([tokens[x] for x in side], np.int64) for side in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        pairs = left * len(tokens) + right
        order = np.argsort(pairs)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        spec["model"] = model | {"vocab": {}, "merges": []}
        return cls(tokens, special, model["end_of_word_suffix"] or "", json.dumps(spec | {"added_tokens": []}),
                   pairs[order], order.astype(np.int32), product[order].astype(np.int32))

    @property
    def size(self) -> int:
        return len(self.tokens)

    @cached_property
    def first_use(self) -> np.ndarray:
        """For each id, the lowest rank of a merge that it takes part in."""
        lowest = np.full(self.size, NO_RANK, np.int32)
        np.minimum.at(lowest, self.pairs // self.size, self.ranks)
        np.minimum.at(lowest, self.pairs % self.size, self.ranks)
        return lowest

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_RANK`` if they don't merge) and product of each pair of ids."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK), self.products[at]

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single bytes: inside a word, and at its end."""
        names = byte_names()
        return tuple(np.array([self.tokens[name + end] for name in names], np.int32) for end in ("", self.suffix))

    def symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that the words' bytes start from, end to end, and each word's length."""
        inner, last = self._bytes
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer(b"".join(words), np.uint8)
        ids = inner[codes]
        ends = np.cumsum(lengths) - 1
        ids[ends] = last[codes[ends]]
        return ids, lengths

    def splitter(self) -> Callable[[str], list[bytes]]:
        """A function that cuts a piece without special tokens into the words to be merged.

        Pieces of common characters are cut here, all others by the library's own rules.
        """
        from tokenizers import Tokenizer

        rules, names = Tokenizer.from_str(self.rules), {name: i for i, name in enumerate(byte_names())}
        cut, change = rules.pre_tokenizer.pre_tokenize_str, rules.normalizer
        pattern = re.search(r'"Regex": ("\'s.*?[^\\]")', self.rules)
        pattern = json.loads(pattern[1]) if pattern else BYTE_LEVEL_SPLIT
        for name, members in ((r"[\p{L}]", f"[{LETTERS}]"), (r"[\p{N}]", f"[{NUMBERS}]"), (r" ?\p{L}", f" ?[{LETTERS}]"), (r" ?\p{N}", f" ?[{NUMBERS}]"),
                              (r"\s\p{L}\p{N}", SPACE + LETTERS + NUMBERS), (r"\s", f"[{SPACE}]"), (r"\S", f"[^{SPACE}]")):
            pattern = pattern.replace(name, members)
        words, rare, lower = re.compile(pattern).findall, re.compile("[\u0250-\U0010ffff]").search, change is not None

        def split(piece: str) -> list[bytes]:
            small = piece.lower() if lower else piece
            # A common capital can have a rare small letter.
            if piece.isascii() or not rare(piece + small):
                return [word.encode() for word in words(small)]
            piece = change.normalize_str(piece) if lower else piece
            return [bytes(map(names.__getitem__, word)) for word, _ in cut(piece)]

        return split

    def cutter(self, piece: str):
        """A function that cuts a text into pieces that match ``piece`` and special tokens."""
        find = re.compile(piece).findall
        special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

        def cut(text: str) -> list[str]:
            if "<" not in text or not special.search(text):
                return find(text)
            parts = special.split(text)
            return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else find(part))]

        return cut
