"""The main text of web pages, from the place where a host's pages agree to have it.

A container is an element that can hold an article. Its path names its tag and classes and those
of all around it, without digits, so that pages made from one template share it. Each page scores
its containers: paragraphs count for one, links, menus, notices and the like against it. The paths
of good containers are votes for their host. Then every page is read again, at the path with most
votes that it has; a page that none suits is read at its own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.llm.texts import stored, text_slices

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is text up to their end tag, without markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

#: Elements that can hold an article.
CONTAINERS = frozenset("article body center div main section table td".split())

#: Elements that begin and end a block of text, besides containers.
BLOCKS = frozenset(
    "address aside blockquote caption dd details dialog dir dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li menu nav ol optgroup option p pre search summary tbody tfoot th thead title tr ul".split()) | CONTAINERS

#: Blocks that articles are written in.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td".split())

#: Elements that are never part of an article. A header may be, inside one.
OUTSIDE = frozenset("aside button dialog footer form head menu nav noscript search select svg template".split()) | RAW
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())

#: Words in classes and ids of what is not part of an article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

#: Words before these that say that something lacks or merely adjoins them, as in "no-sidebar".
NEGATIONS = frozenset("has hide no non with without".split())

#: Elements that end an open element of the same row, up to the nearest element of the third.
CLOSES = {"li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: How much paragraphs count in containers that say that they hold an article, and in the whole page.
WEIGHTS = {"article": 1.5, "main": 1.3, "body": 0.8}

#: Elements nested deeper than this are taken for a part of the one around them, as browsers do.
DEPTH = 512

#: Share of a page's best score, and of a host's votes, from which a container counts.
GOOD, SUPPORT = 0.5, 0.05

_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")
_NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]+|[A-Z]+(?![a-z])")
_END = {name: re.compile(rf"</{name}(?=[\s/>]|$)", re.IGNORECASE) for name in RAW}


def _names_outside(name: str) -> bool:
    """Whether a class or id says that its element is no part of an article."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return any(word in OUTSIDE_WORDS and (i == 0 or words[i - 1] not in NEGATIONS) for i, word in enumerate(words))


class Page:
    """The containers and blocks of text of one page.

    ``paths`` has a number for each container's path, ``parents`` the container around it and
    ``scores`` how much it looks like the article. ``blocks`` are texts with their container.
    """

    def __init__(self, html: str) -> None:
        self.paths, self.parents, self.blocks = [0], [-1], []
        self._weights, self._prose, self._rest = [WEIGHTS["body"]], [0], [0]
        self._pieces: list[str] = []
        self._linked = 0
        self._block = ""
        self._read(html)
        prose, rest = self._prose, self._rest
        for i in range(len(prose) - 1, 0, -1):
            prose[self.parents[i]] += prose[i]
            rest[self.parents[i]] += rest[i]
        self.scores = [w * p - r for w, p, r in zip(self._weights, prose, rest, strict=True)]

    def _flush(self, container: int) -> None:
        """Ends a block of text."""
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append((container, text))
                prose = 2 * self._linked < len(text) and (self._block in PROSE or len(text) >= 100)
                (self._prose if prose else self._rest)[container] += len(text)
            self._pieces, self._linked = [], 0

    def _read(self, html: str) -> None:
        # Open elements: name, container, whether outside of the article, whether in a link, the block around.
        stack = [("", 0, False, False, "")]
        at = 0
        while at < len(html):
            tag = _TAG.search(html, at)
            until = tag.start() if tag else len(html)
            _, container, outside, link, self._block = stack[-1]
            if until > at:
                text = unescape(html[at:until])
                if outside:
                    self._rest[container] += len(text)
                else:
                    self._pieces.append(text)
                    self._linked += len(text) if link else 0
            if tag is None:
                break
            at = tag.end()
            if tag[2] is None:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._close(stack, name)
            else:
                self._open(stack, name, tag[3])
                if name in RAW:
                    end = _END[name].search(html, at)
                    at = end.start() if end else len(html)
        self._block = stack[-1][4]
        self._flush(stack[-1][1])

    def _close(self, stack: list[tuple], name: str) -> None:
        if name in BLOCKS:
            self._flush(stack[-1][1])
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == name:
                del stack[depth:]
                return
            if name not in BLOCKS and stack[depth][0] in BLOCKS or name == "p" and stack[depth][0] in CONTAINERS:
                return

    def _open(self, stack: list[tuple], name: str, attributes: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        if name in BLOCKS:
            self._flush(stack[-1][1])
            # A block ends an open paragraph, and an item the one before it.
            ends, within = CLOSES.get(name, ((), ()))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p" or stack[depth][0] in ends:
                    del stack[depth:]
                elif stack[depth][0] in within or stack[depth][0] in CONTAINERS:
                    break
        if name in VOID or len(stack) > DEPTH:
            return
        _, container, outside, link, block = stack[-1]
        names, role, hidden = [], "", False
        if attributes and not attributes.isspace():
            for key, *values in _ATTRIBUTE.findall(attributes):
                key, value = key.lower(), "".join(values)
                if key == "class":
                    names = value.split()
                elif key == "id":
                    outside = outside or name not in ("html", "body", "main") and _names_outside(value)
                elif key == "role":
                    role = value.strip().lower()
                elif key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value):
                    hidden = True
        outside = (outside or hidden or name in OUTSIDE or role in OUTSIDE_ROLES or name not in ("html", "body", "main") and any(map(_names_outside, names))
                   or name == "header" and not any(x[0] in ("article", "main") for x in stack[1:]))
        if name in CONTAINERS and not outside:
            step = " ".join([name, *sorted({re.sub(r"\d+", "", x).lower() for x in names})])
            self.paths.append(xxhash.xxh64_intdigest(step, self.paths[container]) >> 1)
            self.parents.append(container)
            self._weights.append(WEIGHTS["main"] if role == "main" else WEIGHTS.get(name, 1.0))
            self._prose.append(0)
            self._rest.append(0)
            container = len(self.paths) - 1
        stack.append((name, container, outside, link or name == "a", name if name in BLOCKS else block))

    def good_paths(self) -> dict[int, float]:
        """The paths of containers that score near the best one, with their share of its score."""
        best = max(self.scores)
        found: dict[int, float] = {}
        if best > 0:
            for path, score in zip(self.paths, self.scores, strict=True):
                if score >= GOOD * best:
                    found[path] = max(found.get(path, 0.0), score / best)
        return found

    def text(self, agreed: list[int]) -> str:
        """The text at the first of the ``agreed`` paths that is good here, or else in the best container, without containers in these."""
        good = self.good_paths()
        path = next((p for p in agreed if p in good), None)
        # Of equal containers the inner one, which comes later.
        chosen = {i for i, p in enumerate(self.paths) if p == path} if path is not None else {max(range(len(self.scores)), key=lambda i: (self.scores[i], i))}
        inside = []
        for i, parent in enumerate(self.parents):
            inside.append(i in chosen or parent >= 0 and inside[parent])
        return " ".join(text for container, text in self.blocks if inside[container])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row for each page: ``page_id``, ``url`` and ``text``, its main text.

    The text leaves out menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments. White space within a block is one blank, and so is what parts two blocks.

    Pages vote on the place of the article by the host of their URL; those without one vote together.
    A null or empty page, or one without text outside of menus and the like, has an empty text.
    Repeated rows and null ids are kept as they come; other columns are left out. Very long pages
    are read whole, one at a time. Hosts with their paths, at most 1 / ``SUPPORT`` each, are joined
    to the pages: by broadcast while Spark deems them small, else by host, where Spark splits hosts
    with many pages.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages[url_col], F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(host.alias("host"), F.coalesce(pages[html_col], F.lit("")).alias("html"), pages[id_col].alias("page_id"), pages[url_col].alias("url"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, _ in text_slices(batches):
            # A page's best container has a whole vote, others that would do have less than half of one.
            votes = [(host, path, share if share == 1 else share / 2) for host, html in zip(part.column(0).to_pylist(), texts, strict=True) for path, share in Page(html).good_paths().items()]
            sums = [(*key, sum(share for *_, share in same)) for key, same in groupby(sorted(votes), key=lambda v: v[:2])]
            hosts, paths, shares = zip(*sums, strict=True) if sums else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.int64()), pa.array(shares, pa.float64())], ["host", "path", "share"])

    votes = stored(rows.select("host", "html").mapInArrow(vote, "host string, path long, share double").groupBy("host", "path").agg(F.sum("share").alias("votes")), "path_votes")
    total = votes.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    order = F.struct((-F.col("votes")).alias("votes"), "path")
    agreed = stored(votes.join(total, "host").where(F.col("votes") >= SUPPORT * F.col("all_votes")).groupBy("host").agg(F.sort_array(F.collect_list(order))["path"].alias("agreed")), "agreed_paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, _ in text_slices(batches):
            found = [Page(html).text(paths or []) for html, paths in zip(texts, part.column(4).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(2), part.column(3), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.join(agreed, "host", "left").select("host", "html", "page_id", "url", "agreed").mapInArrow(read, f"page_id {kind}, url string, text string")
