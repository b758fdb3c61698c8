"""Main text of web pages by consensus of their host.

Pages of one host share a layout. Each page proposes the path of its article,
or else of the nearest container that holds its heading and all running text;
the path with most votes is the host's, and every page is then read at that path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hosts whose paths are sent to every task (about 200 bytes each); for more, pages and paths are joined by host.
SMALL_HOSTS = 50_000

# Elements whose text isn't part of a page's writing.
SKIPPED = frozenset(
    "head title nav footer aside dialog menu button select textarea script style noscript template iframe object svg canvas audio video".split()
)
# Words in a class, id or role that mark menus, notices, adverts and the like, or the layout around them.
MARKS = frozenset(
    """ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion recommended related replies reply
    search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
# Elements that are skipped unless they hold the article, or its title within the article.
WRAPPERS = frozenset(["form", "header"])
# Marks of parts that consist of links or a few words. A part of the article with such a name and its own sentences is writing.
LINKING = frozenset(
    "breadcrumb breadcrumbs footer header login masthead menu nav navbar navigation pagination recommended related search share sharing skip social toolbar".split()
)
SENTENCES = 100  # characters outside of links
REPLIES = frozenset("comment comments disqus replies reply".split())  # of these, what readers write; often longer than the article
ARTICLES = frozenset(["article", "main"])
CONTAINERS = frozenset("body main article section div table tbody tr td th ul ol dl figure details center".split()) | SKIPPED | WRAPPERS
BLOCKS = CONTAINERS | frozenset("html p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address hr caption figcaption summary thead tfoot legend fieldset".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Outside of quotes, a tag ends before the next "<" at the latest, so that tags without an end don't make it read on and on.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>|<[a-zA-Z][^<>]*+(?=<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+|[0-9]+")
_SPACE = re.compile(r"\s+")


class Page:
    """Blocks of text of a page, each with the container that it stands in."""

    def __init__(self, html: str):
        self.paths = [""]  # of each container
        self.parents = [-1]
        self.tags = [""]
        self.links = [0]  # that stand in the container itself
        self.skipped = [False]
        self.marks: list[frozenset[str]] = [frozenset()]
        self.blocks: list[tuple[int, str, int, bool]] = []  # container, text, characters in links, whether it is a main heading
        stack, tags, text, linked, in_link, heading, at = [0], [""], [], 0, False, False, 0

        def close_block() -> None:
            nonlocal linked
            if text:
                joined = _SPACE.sub(" ", unescape("".join(text))).strip()
                if joined and not self.skipped[stack[-1]]:
                    self.blocks.append((stack[-1], joined, min(linked, len(joined)), heading))
                text.clear()
                linked = 0

        for found in _TAG.finditer(html):
            if found.start() > at:
                text.append(html[at : found.start()])
                if in_link:
                    linked += found.start() - at
            at = found.end()
            closing, tag, rest = found[2], found[3], found[4]
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
                self.links[stack[-1]] += in_link
            elif tag == "br":
                text.append(" ")
            elif tag in BLOCKS:
                close_block()
                heading = tag == "h1" and not closing
                if tag not in CONTAINERS or rest.endswith("/") and tag not in ("div", "p"):
                    continue
                if not closing:
                    step, marks = self._step(tag, rest)
                    if tag in WRAPPERS:
                        marks |= {tag}
                    self.paths.append(f"{self.paths[stack[-1]]}/{step}")
                    self.parents.append(stack[-1])
                    self.tags.append(tag)
                    self.links.append(0)
                    self.skipped.append(tag in SKIPPED or self.skipped[stack[-1]])
                    self.marks.append(marks)
                    stack.append(len(self.paths) - 1)
                    tags.append(tag)
                elif tag in tags:
                    # An element left open ends with the one around it.
                    while tags.pop() != tag:
                        stack.pop()
                    stack.pop()
        text.append(html[at:])
        close_block()
        if any(self.marks):
            self._skip_marked()

    @staticmethod
    def _step(tag: str, rest: str) -> tuple[str, frozenset[str]]:
        """An element's part of a path, generalised: its classes without numbers; and the marks in its names."""
        if "=" not in rest:
            return tag, frozenset()
        classes, words = [], set()
        for name, *value in _NAMES.findall(rest):
            value = "".join(value).lower()
            words.update(_WORDS.findall(value))
            if name.lower() == "class":
                classes = sorted({re.sub(r"[0-9]+", "", c) for c in value.split()} - {""})
        return ".".join([tag, *classes]), MARKS & words

    def _within(self, own: list) -> list:
        """The sum of ``own`` over each container and all that it holds."""
        total = list(own)
        for i in range(len(total) - 1, 0, -1):
            total[self.parents[i]] += total[i]
        return total

    def _skip_marked(self) -> None:
        """Skip marked containers, but not those that the writing itself stands in.

        Names like "has-sidebar" also mark the layout around an article. Such a
        container holds the page's article, or most of the running text. Nor does a
        name like "related-work" alone make a part of the article a list of links.
        """
        n = len(self.paths)
        marked = [bool(m) and tag != "body" and tag not in ARTICLES for m, tag in zip(self.marks, self.tags)]
        titles, own = [int(tag == "main") for tag in self.tags], [0] * n
        for container, text, linked, heading in self.blocks:
            titles[container] += heading
            own[container] += 0 if heading else len(text) - linked
        titles = self._within(titles)
        # Replies never count as the page's own text. What holds the main heading isn't a list of replies.
        replies, free = [False] * n, [True] * n
        for i in range(1, n):
            replies[i] = replies[self.parents[i]] or (self.tags[i] != "body" and not titles[i] and not REPLIES.isdisjoint(self.marks[i]))
            free[i] = free[self.parents[i]] and not marked[i]
        own = [0 if r else size for r, size in zip(replies, own)]
        inner, plain = self._within(own), list(own)  # plain: without marked parts
        for i in range(n - 1, 0, -1):
            if not marked[i]:
                plain[self.parents[i]] += plain[i]

        articles = [i for i in range(n) if self.tags[i] in ARTICLES and not replies[i] and not self.skipped[i]]
        article = max(articles, key=lambda i: (plain[i], inner[i]), default=0)
        if len(articles) > 1 and not free[article] and plain[0] > plain[article]:
            article = 0  # a teaser beside the text
        links, titled = self._within(self.links), article > 0
        around, i = set(), article
        while i > 0:
            around.add(i)
            i = self.parents[i]
        inside = [False] * n
        for i in range(n):
            parent = self.parents[i]
            inside[i] = i == article or (parent >= 0 and inside[parent])
            if self.tags[i] in WRAPPERS:
                layout = i in around or (inside[i] and titles[i] > 0 and (titled or 2 * inner[i] > inner[article]))
            else:
                writes = self.marks[i] <= LINKING and inner[i] >= SENTENCES and links[i] * 2 * SENTENCES <= inner[i]
                layout = i in around or (inside[i] and (writes or 2 * inner[i] > inner[article]))
            self.skipped[i] = self.skipped[i] or (parent >= 0 and self.skipped[parent]) or (marked[i] and not layout) or (replies[i] and marked[i])
        self.blocks = [block for block in self.blocks if not self.skipped[block[0]]]

    def _core(self) -> int | None:
        """The container with most running text; half of a text counts for the container around its own."""
        scores: Counter[int] = Counter()
        for container, text, linked, _ in self.blocks:
            weight = len(text) - linked
            scores[container] += weight
            if self.parents[container] >= 0:
                scores[self.parents[container]] += weight / 2
        if not scores:
            return None
        most = max(scores.values())
        return min(c for c, s in scores.items() if s == most)

    def _running(self, headings: bool) -> list[int]:
        """Blocks in each container itself that aren't mostly links; the main heading is one if ``headings``."""
        found = [0] * len(self.paths)
        for container, text, linked, heading in self.blocks:
            found[container] += headings if heading else 2 * linked < len(text)
        return found

    def best_path(self) -> str | None:
        """The path of the article around most running text, or of the nearest container with the heading and all running text."""
        best = self._core()
        if best is None:
            return None
        # Text in an article's parts belongs to the article.
        up = best
        while up > 0:
            if self.tags[up] in ARTICLES:
                return self.paths[up]
            up = self.parents[up]
        held = self._within(self._running(True))
        while held[best] < held[0]:
            best = self.parents[best]
        return self.paths[best]

    def _menus(self) -> set[int]:
        """Containers with nothing but three links or more that stand apart from articles and running text."""
        core, beside = self._core(), self._running(False)
        held, links = self._within(self._running(True)), self._within(self.links)
        writing, menus = [False] * len(self.paths), set()
        for i, parent in enumerate(self.parents):
            writing[i] = i == core or self.tags[i] in ARTICLES or (parent >= 0 and writing[parent])
            if parent >= 0 and not writing[i] and links[i] >= 3 and not held[i] and held[parent] and not beside[parent]:
                menus.add(i)
        return menus

    def text_at(self, path: str) -> str:
        """All blocks within containers at ``path``, in page order, but for menus."""
        menus = set() if path.rpartition("/")[2].split(".")[0] in ARTICLES else self._menus()
        inside = [False] * len(self.paths)
        for i, (own, parent) in enumerate(zip(self.paths, self.parents)):
            inside[i] = own == path or (parent >= 0 and inside[parent] and i not in menus)
        return "\n\n".join(text for container, text, *_ in self.blocks if inside[container])


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = Counter((host, Page(html or "").best_path()) for host, html in zip(batch.column("__host").to_pylist(), batch.column("html").to_pylist()))
        hosts, paths = [h for h, _ in votes], [p for _, p in votes]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(list(votes.values()), pa.int64())], ["host", "path", "n"])


def _read(columns: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column("html").to_pylist(), batch.column("__path").to_pylist()):
                page = Page(html or "")
                text = page.text_at(path) if path else ""
                if not text and (own := page.best_path()) is not None:
                    text = page.text_at(own)  # a page with a layout of its own
                texts.append(text)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (url, html and any other columns).

    Returns the columns of ``pages`` but ``html``, with ``text``: the article's
    blocks in page order, joined by an empty line, with character references
    decoded and white space within a block as one space. It is empty where a
    page has no such text or no html. Pages without a usable url vote as one
    host. A column ``text`` of ``pages`` is replaced.
    """
    columns = [c for c in pages.columns if c not in ("html", "text")]
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.withColumn("__host", host)
    votes = pages.select("__host", "html").mapInArrow(_vote, "host string, path string, n long").where("path is not null")
    counted = votes.groupBy("host", "path").agg(F.sum("n").alias("n"))
    winners = counted.groupBy(F.col("host").alias("__of")).agg(F.max_by("path", F.struct("n", "path")).alias("__path"))
    known = winners.limit(SMALL_HOSTS + 1).collect()
    if len(known) <= SMALL_HOSTS:
        winners = F.broadcast(pages.sparkSession.createDataFrame(known, "__of string, __path string"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*columns).schema), "text string"])
    return pages.join(winners, F.col("__host") == F.col("__of"), "left").select(*columns, "html", "__path").mapInArrow(_read(columns), schema)
