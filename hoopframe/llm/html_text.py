"""Main text of web pages by consensus over each host.

Pages of one host share a template, so they are asked together where the
article lies.  Every page scores its containers by the text they hold; scores
are summed in Spark by host and path (tags with their classes, numbers left
out).  An article may be split over neighbouring containers, so the winning path
is widened while there is article text beside it: text that differs from page to
page, unlike the template's.  Each page is read again below its host's path.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.llm.tables import own_underscore_columns

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
UNITS = {"article", "main"}
ROOT = {"html", "body"}  # often left out, so they are not part of a path
CONTAINERS = UNITS | {"", "div", "section", "td"}
# Elements that a start tag ends when their own end tag was left out, inner ones first.
ENDED_BY = {"li": [{"li"}], "dt": [{"dt", "dd"}], "dd": [{"dt", "dd"}],
            "td": [{"td", "th"}], "th": [{"td", "th"}], "tr": [{"td", "th"}, {"tr"}]}
MAX_STEPS = 512  # elements nested deeper share the path of the one around them
# Elements that never hold article text, whatever their class.
BOILERPLATE_TAGS = set("aside button dialog footer form head iframe menu nav noscript object "
                       "script select style svg template textarea title".split())
BOILERPLATE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu "
                        "navigation search".split())
# Words that mark an element as boilerplate when they stand in its class or id.
BOILERPLATE_WORDS = re.compile(
    r"^(ads?|adsense|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notifications?|"
    r"pager|pagination|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widgets?)$")
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
ARTICLE_WORDS = {"article", "entry", "post", "story"}
TEXT_TAGS = {"p", "blockquote", "pre", *(f"h{n}" for n in range(1, 7))}
PARENT_SHARE = 0.5
HOST_PARTS = 64
PRINTS = 1 << 62


class Element(NamedTuple):
    """An open element, and whether it or one around it is skipped, an article or a link."""
    tag: str
    path: str
    skipped: bool = False
    in_unit: bool = False
    in_link: bool = False


def _is_boilerplate(tag: str, attrs: dict[str, str | None], in_unit: bool, sure: bool) -> bool:
    """Whether an element holds no article text, by its tag, role, or the words of its class
    and id.  With ``sure``, forms count as text, and so does a name with any other word."""
    if tag in BOILERPLATE_TAGS or (attrs.get("role") or "").lower() in BOILERPLATE_ROLES:
        return not (sure and tag == "form")
    if tag == "header":
        return not in_unit
    if tag in ROOT | UNITS and "comment" not in (attrs.get("class") or "").lower():
        return False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = [word.lower() for word in _WORD.findall(name)]
        if name.lower().startswith(("has-", "no-", "with-")):
            continue
        if "header" in words and (in_unit or words[0] in ARTICLE_WORDS):
            continue
        found = [bool(BOILERPLATE_WORDS.match(word)) for word in words]
        if any(found) and (all(found) or not (sure or tag in TEXT_TAGS)):
            return True
    return False


def _tag(path: str) -> str:
    return path.rsplit(">", 1)[-1].split(".")[0]


def is_unit(path: str) -> bool:
    return _tag(path) in UNITS


def container_around(path: str) -> str:
    """Path of the nearest container around the element at ``path``."""
    path = path.rpartition(">")[0]
    while _tag(path) not in CONTAINERS:
        path = path.rpartition(">")[0]
    return path


class PageReader(HTMLParser):
    """Text blocks of a page in order, each with the path of its element.
    Boilerplate elements are skipped with all they hold."""

    def __init__(self, html: str, sure: bool = False):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, int]] = []
        self.paths: set[str] = {""}
        self._open = [Element("", "")]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._sure = sure
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1].path, text, self._linked))
        self._text, self._linked = [], 0

    def _leave(self, depth: int) -> None:
        if any(element.tag not in INLINE for element in self._open[depth:]):
            self._end_block()
        self._n_open.subtract(element.tag for element in self._open[depth:])
        del self._open[depth:]

    def _end_unclosed(self, tag: str) -> None:
        """End the paragraph, list item or table cell that ``tag`` cannot be part of."""
        for ended in [{"p"}, *ENDED_BY.get(tag, [])]:
            if not any(self._n_open[name] for name in ended):
                continue
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in ended:
                    self._leave(depth)
                    break
                if self._open[depth].tag not in INLINE:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif not self._open[-1].skipped:
                self._text.append(" " if tag == "br" else "")
            return
        if tag not in INLINE:
            self._end_block()
            self._end_unclosed(tag)
        around, named = self._open[-1], dict(attrs)
        path = around.path
        if tag not in INLINE | ROOT and len(self._open) <= MAX_STEPS:
            classes = sorted(re.sub(r"\d+", "#", c) for c in (named.get("class") or "").split())
            path = ">".join([path, ".".join([tag, *classes])])
        skipped = around.skipped or _is_boilerplate(tag, named, around.in_unit, self._sure)
        if not skipped:
            self.paths.add(path)
        self._open.append(Element(tag, path, skipped, around.in_unit or tag in UNITS,
                                  around.in_link or tag == "a"))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._leave(depth)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...]>`` is a comment up to the next ``>``, whatever it says."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].skipped:
            self._text.append(data)
            if self._open[-1].in_link:
                self._linked += len(data)

    def container_scores(self) -> dict[str, float]:
        """Unlinked characters of each container: in full for the nearest one (an
        article or main element counts as a whole), half as much for each further
        one around it."""
        scores: dict[str, float] = defaultdict(float)
        for path, text, linked in self.blocks:
            steps = path.split(">")
            tags = [step.split(".")[0] for step in steps]
            around = [i for i, tag in enumerate(tags) if tag in CONTAINERS]
            units = [i for i in around if tags[i] == "article"] or [
                i for i in around if tags[i] == "main"]
            if units:
                around = [i for i in around if i <= units[0]]
            share = float(max(0, len(text) - linked))
            for i in reversed(around):
                scores[">".join(steps[:i + 1])] += share
                share *= PARENT_SHARE
        return scores

    def container_prints(self) -> dict[str, int]:
        """For each container the sum of the hashes of its blocks, those that are
        mostly links left out."""
        blocks: dict[str, int] = defaultdict(int)
        for path, text, linked in self.blocks:
            if 2 * linked < len(text):
                blocks[path] += xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
        prints: dict[str, int] = defaultdict(int)
        for path, value in blocks.items():
            prints[path] = (prints[path] + value) % PRINTS
            while path:
                path = container_around(path)
                prints[path] = (prints[path] + value) % PRINTS
        return prints

    def text_below(self, path: str | None) -> str:
        """Blocks below ``path``, separated by empty lines.  Without a path, or such an
        element, a page is read below its own article, or else its own best container
        and those around it that hold more text."""
        if not path or path not in self.paths:
            scores = self.container_scores()
            units = [p for p in self.paths if is_unit(p)]
            path = max(sorted(units or scores), key=lambda p: scores.get(p, 0.0), default="")
            prints = self.container_prints()
            while path and not is_unit(path) and prints[path] != prints[container_around(path)]:
                path = container_around(path)
        return "\n\n".join(text for at, text, _ in self.blocks
                           if at == path or at.startswith(path + ">"))


def read_page(html: str | None) -> PageReader:
    """Read a page.  Where boilerplate leaves nothing but links, an element around the whole
    page was mistaken for it, and only what is surely boilerplate is skipped."""
    reader = PageReader(html or "")
    if all(linked >= len(text) for _, text, linked in reader.blocks):
        reader = PageReader(html or "", sure=True)
    return reader


@F.arrow_udf(T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("own", T.LongType()), T.StructField("beside", T.LongType())])))
def _votes(pages: pa.Array) -> pa.Array:
    """Containers of each page with their score, a print of their text and one of
    the text beside them in the next container around; null if there is none."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64()),
                               ("own", pa.int64()), ("beside", pa.int64())]))
    rows = []
    for html in pages.to_pylist():
        reader = read_page(html)
        prints = reader.container_prints()
        rows.append([{"path": p, "score": s, "own": prints[p], "beside": None if is_unit(p) else (
            prints[container_around(p)] - prints[p]) % PRINTS or None}
            for p, s in reader.container_scores().items() if p])
    return pa.array(rows, kind)


@F.arrow_udf(T.StringType())
def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([read_page(html).text_below(path)
                     for html, path in zip(pages.to_pylist(), paths.to_pylist())], pa.string())


def host_paths(pages: DataFrame) -> DataFrame:
    """``_host, _path``: for each host the container path with the highest sum of
    scores; ties go to the path that sorts last.  The page as a whole is no
    candidate, since it says nothing about where the article lies.

    The path is widened to the container around it while that holds text beside
    it which differs between pages.  Where the pages' own texts do not differ
    either, as on a single page, all text beside it counts.  The path is empty if
    the article lies in no single container.
    """
    votes = (pages.where(F.col("_host") != "")
             .select("_host", F.explode(_votes(F.col("html"))).alias("vote"))
             .groupBy("_host", "vote.path").agg(
                 F.sum("vote.score").alias("score"),
                 (F.min("vote.beside").isNotNull() & (
                     (F.min("vote.beside") != F.max("vote.beside"))
                     | (F.min("vote.own") == F.max("vote.own")))).alias("wider"))
             .checkpoint())
    best = votes.groupBy("_host").agg(F.max(F.struct("score", "path")).alias("best"))
    steps = F.split("best.path", ">")
    around = best.select("_host", F.explode(F.transform(
        F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), ">")))
        .alias("path"))
    # Of the paths on the way to the best one, the longest that is not widened.
    return (around.join(votes, ["_host", "path"]).groupBy("_host")
            .agg(F.coalesce(F.max(F.when(~F.col("wider"), F.col("path"))), F.lit("")).alias("_path")))


@own_underscore_columns
def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole ``html``.

    White space inside a block becomes one space, blocks are separated by an
    empty line, character references are decoded.  A null or empty page, and one
    whose article is empty, has the empty text.  Pages whose ``url`` names no
    host are judged alone.  A column ``text`` is replaced, others stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")),
                                    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.withColumn("_host", host)
    # A host may own a large part of all pages, so its pages are dealt to several
    # tasks and its path goes to each of them.
    paths = host_paths(hosted).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    part = F.pmod(F.xxhash64("html", "url"), F.lit(HOST_PARTS)).cast("int")
    return (hosted.withColumn("_part", part).join(paths, ["_host", "_part"], "left")
            .withColumn("text", _extract(F.col("html"), F.col("_path")))
            .drop("_host", "_part", "_path"))
