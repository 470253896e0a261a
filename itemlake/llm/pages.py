"""Main text of web pages.

The standard library's parser streams a page's tags and texts. Texts between tags that
break lines form lines; each has a ratio of its characters to the tags in it. Ratios are
smoothed with a Gaussian along the page and those above a threshold mark content lines.
The content region is the article that holds most of the marked text or, without one, the
smallest section that holds all of it. Its whole text is kept, short lines included.

Tags and names tell what in the region belongs to something else. An id can also be made
from a heading's words, as ``social-effects`` is, so there the marked lines decide."""

from __future__ import annotations

import itertools
import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that break lines.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre
    search section summary table tbody td tfoot th thead title tr ul""".split())
# Elements whose text is never shown as part of a page's.
NO_TEXT = frozenset("""button canvas datalist head iframe noscript object script select style svg template
    textarea""".split())
# Elements that are not part of an article's text, with all in them, unless they hold the article.
LEFT_OUT = frozenset("aside dialog footer form header menu nav search".split())
# Words in an element's class, id or role that mark it as such.
MARKS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments consent contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice notices notification pagination popup promo promoted promotion related replies
    search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget""".split())
# Words that say where a part of a page is or what holds it. An id of these and MARKS alone isn't made from a heading.
PLACES = frozenset("""area article bar block bottom box container content form inner left links list main outer page post
    posts right section site top wrap wrapper""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open element of their own kind.
RENEWED = frozenset("dd dt li option p td th tr".split())
# Elements that can be a content region; an article is taken whole.
REGIONS = frozenset("article body div main section td".split())
ARTICLES = frozenset(["article", "main"])
# A tag that the end of the page cuts off.
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
SIGMA = 1.0
# The share of the threshold that a line's own ratio must reach.
OWN = 0.25
# An article is the region if it holds at least this share of the marked text.
MOST = 0.8


def _words(attrs: list[tuple[str, str | None]], *names: str) -> set[str]:
    return {w for k, v in attrs if k in names and v for w in re.findall("[a-z]+", v.lower())}


class Lines(HTMLParser):
    """The lines of a page: ``lines`` has (text, tags, path), path the numbers of the
    sections around it from the outermost on; ``articles`` has those that are articles.
    Elements are left out by their tag or marks, except those numbered in ``kept``. With
    ``all_text``, their text is read too, and ``around`` has those around each line;
    ``doubtful`` are those that only a word of a longer id marks."""

    def __init__(self, kept: frozenset[int] = frozenset(), all_text: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.kept, self.all_text = kept, all_text
        self.around: list[tuple[int, ...]] = []
        self.marked: set[int] = set()
        self.doubtful: set[int] = set()
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.articles: set[int] = set()
        self.elements = self.tags = self.left_out = 0
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, tuple(n for tag, n, _ in self.open if tag in REGIONS)))
            self.around.append(tuple(n for _, n, _ in self.open if n in self.marked))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in RENEWED and self.open and self.open[-1][0] == tag:
            self._close(len(self.open) - 1)
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        self.elements += 1
        # The header of an article has its title; others have the site's.
        own = {"header"} if any(name in ARTICLES for name, _, _ in self.open) else set()
        sure, doubtful = hidden or tag in LEFT_OUT - own, False
        if tag not in ("html", "body", "article", "main"):
            marks, named = MARKS - own, _words(attrs, "id")
            sure = sure or not marks.isdisjoint(_words(attrs, "class", "role"))
            doubtful = not sure and not marks.isdisjoint(named)
            if doubtful and named <= marks | PLACES:
                sure, doubtful = True, False
        marked = sure or doubtful
        if marked and tag not in NO_TEXT:
            self.marked.add(self.elements)
            if doubtful:
                self.doubtful.add(self.elements)
        out = tag in NO_TEXT or (marked and not self.all_text and self.elements not in self.kept)
        if tag in ARTICLES:
            self.articles.add(self.elements)
        self.left_out += out
        if tag in BLOCKS or out or marked:
            self.open.append((tag, self.elements, out))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._close(k)
                break

    def _close(self, k: int) -> None:
        self.left_out -= sum(out for _, _, out in self.open[k:])
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.parts.append(data)


def smoothed(values: list[float], sigma: float = SIGMA) -> list[float]:
    """Values weighted with a Gaussian over their neighbours; the ends repeat."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-0.5 * (k / sigma) ** 2) for k in range(-reach, reach + 1)]
    total, last = sum(weights), len(values) - 1
    return [sum(w * values[min(max(i + k - reach, 0), last)] for k, w in enumerate(weights)) / total
            for i in range(len(values))]


def _read(html: str, **how) -> Lines:
    parser = Lines(**how)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def _content(lines: list[tuple[str, int, tuple[int, ...]]]) -> list[bool]:
    """Whether each line is marked as content. Smoothing also lifts the first link beside a
    text, so a line's own ratio must reach a share of the threshold too, if any does."""
    own = [len(text) / (tags + 1) for text, tags, _ in lines]
    ratios = smoothed(own)
    mean = sum(ratios) / len(ratios)
    threshold = min(math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios)), max(ratios))
    both = [r >= threshold and o >= OWN * threshold for r, o in zip(ratios, own)]
    return both if any(both) else [r >= threshold for r in ratios]


def not_left_out(html: str) -> frozenset[int]:
    """The elements that look left out but are not. Some, as a ``has-sidebar``, hold the article:
    the article with the most text or, without any, most of the page's marked text. Of the
    doubtful ones, these are those whose own text is mostly marked."""
    page = _read(html, all_text=True)
    if not page.marked or not page.lines:
        return frozenset()
    articles: dict[int, int] = {}
    owned: dict[int, int] = {}
    holders: dict[int, tuple[int, ...]] = {}
    doubtful: dict[int, int] = {}
    total = 0
    for (text, _, path), around, content in zip(page.lines, page.around, _content(page.lines)):
        for e in itertools.takewhile(page.doubtful.__contains__, reversed(around)):
            doubtful[e] = doubtful.get(e, 0) + (len(text) if content else -len(text))
        inner = around[-1] if around else 0
        # Elements are numbered in page order: what is left out within an article isn't its text.
        for a in path:
            if a in page.articles and a > inner:
                articles[a] = articles.get(a, 0) + len(text)
                holders[a] = tuple(e for e in around if e < a)
        if content:
            total += len(text)
            owned[inner] = owned.get(inner, 0) + len(text)
            holders.setdefault(inner, around)
    kept = frozenset(e for e, chars in doubtful.items() if chars > 0)
    if articles:
        return kept.union(holders[max(articles, key=articles.get)])
    return kept.union(e for inner, chars in owned.items() if 2 * chars > total for e in holders[inner])


def main_text(html: str | None) -> str:
    """The text of a page's content region, one line per block; empty if it has none."""
    if not html:
        return ""
    html = UNFINISHED.sub("", html)
    parser = _read(html, kept=not_left_out(html))
    lines = parser.lines
    if not lines:
        return ""
    inside: dict[int, int] = {}
    marked = 0
    for (text, _, path), content in zip(lines, _content(lines)):
        if content:
            marked += len(text)
            for element in path:
                inside[element] = inside.get(element, 0) + len(text)

    def smallest(least: float) -> int | None:
        # Elements are numbered in page order, so the last of those that hold enough is the smallest.
        return max((e for e, chars in inside.items() if chars >= least), default=None)

    region = smallest(MOST * marked)
    around = next((path for _, _, path in lines if region in path), ())
    article = next((e for e in around if e in parser.articles and e <= region), None)
    # Only an article tells that marked text beside it belongs to something else.
    region = smallest(marked) if article is None else article
    return "\n".join(text for text, _, path in lines if region is None or region in path)


def _texts(batches):
    for batch in batches:
        texts = [main_text(h.as_py()) for h in batch.column("__html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                         names=[*batch.schema.names[:-1], "text"])


def extract(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of ``html``, and ``n_chars`` to ``pages`` in place of
    ``html`` and any columns with these names. Null and empty pages have an empty text."""
    names = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    rows = pages.select(*names, F.col("html").alias("__html"))
    return (rows.mapInArrow(_texts, rows.withColumnRenamed("__html", "text").schema)
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return extract(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
