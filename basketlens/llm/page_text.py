"""The main text of web pages, by scoring the element tree.

Every paragraph earns points for its length and commas and passes them on to its
ancestors, less with each level. An element's points are discounted by the share of its
text that is links. The best element is the container of the article; siblings that
score well or read like paragraphs belong to it too.

Elements named as menus, comments and the like are set aside first, and so are forms. Names
mislead, though: themes call the frame of a whole page a sidebar wrap, and some sites put all of a
page into a form. If the article is not among what is left, the one that holds it is taken back.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe template xmp".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var img wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("head nav footer aside button select label legend svg dialog menu object audio video canvas".split())
#: Words in class, id or role names that mark menus, notices, adverts, comments and the like.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie"
    " cookies consent gdpr notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar"
    " complementary contentinfo footer masthead comment comments disqus respond reply replies share sharing social"
    " related recommended newsletter subscribe subscription signup login search pagination pager toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond reply replies".split())
#: Names that tell a state or topic of an element, not what it is.
STATE_NAME = re.compile(r"(no|has|with|without|is|category|tag)[-_].*|.*[-_](open|closed|on|off|enabled|disabled|wrap|wrapper)", re.IGNORECASE)
ARTICLE = frozenset(("article", "main"))
#: Open elements that a new one of the same set closes: list items, table parts, options.
CLOSED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("ul ol dl table html body article main section div td th".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Levels that a paragraph's points travel upwards.
LEVELS = 5


def _names(attributes: str) -> set[str]:
    """The words in an element's names, without names that only tell its state."""
    names = (name for value in NAMES.findall(attributes) for name in value.strip("\"'").split())
    return {word.lower() for name in names if not STATE_NAME.fullmatch(name) for word in NAME_WORD.findall(name)}


class _Tree:
    """Elements of a page in document order, and the text blocks they hold.

    ``doubt`` is the innermost element around each that is set aside for its name, 0 if none.
    """

    def __init__(self) -> None:
        self.parent, self.tag, self.outside, self.in_article = [-1], ["#page"], [False], [False]
        self.doubt, self.comments = [0], set[int]()
        self.blocks: list[tuple[int, str, int]] = []
        self.open = [0]
        self.pieces: list[str] = []
        self.links = self.linked = 0

    def text(self, piece: str) -> None:
        if not self.outside[self.open[-1]]:
            piece = html.unescape(piece)
            self.pieces.append(piece)
            if self.links:
                self.linked += len(piece)

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                holder = next(n for n in reversed(self.open) if self.tag[n] not in INLINE)
                self.blocks.append((holder, text, min(self.linked, len(text))))
            self.pieces, self.linked = [], 0

    def close(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless an element of ``scopes`` is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[at]]
            if tag in tags:
                self.links -= sum(self.tag[n] == "a" for n in self.open[at:])
                del self.open[at:]
                return
            if tag in scopes:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close(("p",), SCOPES)
        if tag in CLOSED_BY_NEXT:
            self.close(CLOSED_BY_NEXT[tag], SCOPES - {"td", "th"})
        if tag == "a":
            self.close(("a",), SCOPES)
        above = self.open[-1]
        self.parent.append(above)
        self.tag.append(tag)
        in_article = self.in_article[above]
        outside = tag in OUTSIDE or (tag == "header" and not in_article)
        doubt = self.doubt[above]
        if not outside and tag not in ("html", "body") and (attributes or tag == "form"):
            words = _names(attributes)
            if tag == "form" or (tag != "main" and (words & OUTSIDE_NAMES or ("header" in words and not in_article))):
                # Within a line of text there is no article to lose.
                outside, doubt = tag in INLINE, len(self.tag) - 1
            if words & COMMENT_NAMES:
                self.comments.add(len(self.tag) - 1)
            outside = outside or HIDDEN.search(attributes) is not None
        self.outside.append(self.outside[above] or outside)
        self.doubt.append(doubt)
        self.in_article.append(in_article or tag in ARTICLE)
        self.open.append(len(self.tag) - 1)
        self.links += tag == "a"

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close((tag,), frozenset())


    def drop_doubtful(self) -> None:
        """Remove what was set aside for its name, but for the element that holds the article."""
        if not any(not self.doubt[holder] and self.in_article[holder] for holder, _, _ in self.blocks):
            text = [0] * len(self.tag)
            for holder, block, links in self.blocks:
                if links < len(block) / 2 and self.tag[holder] not in HEADINGS:
                    text[self.doubt[holder]] += len(block)
            headed = {self.doubt[node] for node, tag in enumerate(self.tag) if tag in ("h1", "main")}
            anchored = headed | {self.doubt[node] for node, tag in enumerate(self.tag) if tag == "article"}
            for node in sorted((n for n, size in enumerate(text) if n and size > text[0]), key=lambda n: -text[n]):
                # Comments may be articles of their own, so only a headline tells that they are more.
                comments = node in self.comments
                if node in (headed if comments else anchored) or (not comments and text[node] > 4 * text[0]):
                    self._take_back(node)
                    break
        self.blocks = [block for block in self.blocks if not self.doubt[block[0]]]
        self.outside = [outside or doubt > 0 for outside, doubt in zip(self.outside, self.doubt, strict=True)]

    def _take_back(self, node: int) -> None:
        """Free ``node`` and everything around it from doubt."""
        freed = {node}
        while self.parent[node] >= 0:
            node = self.parent[node]
            freed.add(self.doubt[node])
        self.doubt = [0 if doubt in freed else doubt for doubt in self.doubt]


def _parsed(page: str) -> _Tree:
    tree, at = _Tree(), 0
    while found := TAG.search(page, at):
        if found.start() > at:
            tree.text(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            tree.end(tag)
        elif tag in ("br", "hr"):
            tree.text(" ") if tag == "br" else tree.end_block()
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            tree.start(tag, attributes)
    if at < len(page):
        tree.text(page[at:])
    tree.end_block()
    tree.drop_doubtful()
    return tree


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in page order, joined by an empty line.

    White space within a block is one space and character references are decoded. An
    empty page, or one with menus and the like only, gives an empty text. Broken markup is
    read as browsers do in the common cases: missing end tags, stray end tags, open quotes.
    """
    if not page:
        return ""
    tree = _parsed(page)
    size = len(tree.tag)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for holder, text, links in tree.blocks:
        chars[holder] += len(text)
        linked[holder] += links
        if len(text) < 25 or tree.tag[holder] in HEADINGS:
            continue
        earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        above = tree.parent[holder] if tree.tag[holder] in ("p", "pre", "li", "blockquote") else holder
        for level in range(1, LEVELS + 1):
            if above <= 0:
                break
            points[above] += earned / level
            above = tree.parent[above]
    for node in range(size - 1, 0, -1):
        chars[tree.parent[node]] += chars[node]
        linked[tree.parent[node]] += linked[node]
    density = [a / b if b else 0.0 for a, b in zip(linked, chars, strict=True)]
    score = [p * (1 - d) for p, d in zip(points, density, strict=True)]
    within = [n for n in range(size) if tree.tag[n] in ARTICLE and chars[n] and not tree.outside[n]]
    best = max(range(size), key=lambda n: (score[n], n in within[:1], -n))
    if not score[best]:
        best = within[0] if within else 0
    above = best
    while above > 0 and tree.tag[above] not in ARTICLE:
        above = tree.parent[above]
    best = above if above > 0 else best

    kept = {best}
    if tree.tag[best] not in (*ARTICLE, "body", "html", "#page"):
        reads_on = lambda n: tree.tag[n] in ("p", "pre", "blockquote", "ul", "ol", "table") and density[n] < 0.25
        good = max(3.0, 0.2 * score[best])
        siblings = (n for n in range(1, size) if tree.parent[n] == tree.parent[best])
        kept |= {n for n in siblings if score[n] >= good or reads_on(n) or tree.tag[n] in HEADINGS}
    inside = [False] * size
    for node in range(size):
        menu = tree.tag[node] in ("ul", "ol", "div", "section") and density[node] > 0.6 and node not in kept
        inside[node] = node in kept or (node > 0 and inside[tree.parent[node]] and not menu)
    return "\n\n".join(text for holder, text, _ in tree.blocks if inside[holder])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every row of ``pages``.

    ``text`` is empty for null and empty pages; ``n_chars`` counts its code points. Repeated
    rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 2)):
            texts = [main_text(page.as_py()) for page in part.column(2)]
            columns = [*part.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    picked = pages.select("page_id", "url", F.col("html").cast("string"))
    kinds = {f.name: f.dataType.simpleString() for f in picked.schema}
    return picked.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages"))
