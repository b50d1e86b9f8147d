"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template.  Every page scores its containers by the text
that stands directly in them; scores are added up for each host and generalised
path (tags and classes, digits as #).  Pages are then extracted from the path that
won on their host, which also holds where a single page would mislead.  The
path only says where the article is: what is kept is the whole article around it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>", re.S
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
LEFT_OUT = set(
    "script style noscript template title head button select option textarea input "
    "iframe svg canvas object menu dialog video audio".split()
)
# Elements that surround an article, unless they hold it.
AROUND = set("nav header footer aside form".split())
# Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|side|[a-z]+bar|widget|header|masthead|"
    r"footer|cookies?|consent|notices?|alert|popup|modal|overlay|subscribe|newsletter|signup|login|search|share|sharing|social|"
    r"related|recommended|comment(?:s|list|area|form|box)?|replies|disqus|pagination|pager|contentinfo|complementary|navigation)(?:$|[\s_-]|\d)",
    re.I,
)
# Names such as has-sidebar or fixed-header tell how an element is laid out, not what it is.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without|fixed)[_-][\w-]*", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Words in a class, id or role that mark what holds a whole article.
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story)(?:$|[\s_-]|\d)", re.I)
CONTAINERS = set("html body main article section div td blockquote center".split())
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre hr figure figcaption address details summary fieldset".split()
)
# A start tag that ends an open element of these kinds, up to the nearest element of the second kinds.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Elements nested deeper than this count as siblings, as in browsers; so broken markup costs no more than its length.
MAX_DEPTH = 512
# The host's path misses a page's article if it leads to less than one part in so many of the text.
SMALL_PART = 4
# An element with more than this share of a page's text holds nearly all of it.
NEARLY_ALL = 0.9


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    path: str
    left_out: bool
    content: bool = False
    linked: bool = False
    heading: bool = False
    # The containers around its text, itself included, innermost last.
    containers: tuple[Element, ...] = ()
    # Those of the elements around it, and itself, that look like surroundings.
    doubtful: tuple[Element, ...] = ()


@dataclass(slots=True)
class Block:
    """A piece of text between block borders, with the containers around it, innermost last."""

    containers: tuple[Element, ...]
    pieces: list[tuple[str, Element]] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    heading: bool = False


def _general(tag: str, classes: str) -> str:
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in classes.split())])


@lru_cache(1000)
def _traits(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """A start tag's name in paths (empty if no container), and whether it is left out, named like surroundings or like content."""
    named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    signs = " ".join(named.get(k, "") for k in ("class", "id", "role"))
    hidden = named.get("aria-hidden") == "true" or re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes) or HIDDEN.search(named.get("style", ""))
    content = tag in ("article", "main") or (tag in ("div", "section", "td") and bool(CONTENT.search(signs)))
    name = _general(tag, named.get("class", "")) if tag in CONTAINERS else ""
    # leftSidebar reads as left-Sidebar.
    apart = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", signs)
    return name, tag in LEFT_OUT or bool(hidden), bool(SURROUNDINGS.search(LAYOUT.sub("", apart))), content


def _close(stack: list[Element], tags: set[str], within: set[str]) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in within:
            return


def _surroundings(found: list[Block], landmarks: list[Element]) -> set[Element]:
    """The doubtful elements that do not hold the page's article.

    One that does holds a main element or the first heading, or more text than
    stands outside all doubtful ones: then together with an article or heading, or
    on a page that has neither, if nearly all the text is in it.
    """
    sizes: dict[Element, int] = defaultdict(int)
    clear = total = 0
    for block in found:
        for text, element in block.pieces:
            size = 0 if element.linked else len(text)
            total += size
            clear += 0 if element.doubtful else size
            for e in element.doubtful:
                sizes[e] += size
    headings = [e for e in landmarks if e.tag == "h1"]
    holding = {d for e in [*headings[:1], *(e for e in landmarks if e.tag == "main")] for d in e.doubtful}
    near = {d for e in landmarks for d in e.doubtful}
    for e, size in sizes.items():
        if (e in near and size > clear) or (not landmarks and size > NEARLY_ALL * total):
            holding.add(e)
    return sizes.keys() - holding


def blocks(page: str) -> list[Block]:
    """The page's text blocks outside menus, adverts and the like, in page order, white space joined."""
    stack = [Element("", "", False)]
    found = [Block(())]
    landmarks: list[Element] = []
    at = 0

    def add(text: str) -> None:
        if text and not stack[-1].left_out:
            found[-1].pieces.append((text, stack[-1]))

    def begin_block() -> None:
        if found[-1].pieces:
            found.append(Block(stack[-1].containers))
        else:
            found[-1].containers = stack[-1].containers

    last_end = page.rfind(">")
    while at <= last_end and (match := MARKUP.search(page, at)):
        add(html.unescape(page[at : match.start()]))
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag == "br":
            add(" ")
        if not tag:
            continue
        if closing:
            if any(e.tag == tag for e in stack):
                _close(stack, {tag}, set())
            if tag in BLOCKS:
                begin_block()
            continue
        if tag in BLOCKS:
            _close(stack, *CLOSES.get(tag, ({"p"}, CONTAINERS)))
        if tag not in VOID:
            name, hidden, around, content = _traits(tag, attributes)
            if not attributes.endswith("/") or tag in BLOCKS:
                del stack[MAX_DEPTH:]
                above = stack[-1]
                element = Element(
                    tag, f"{above.path}>{name}" if name else above.path, above.left_out or hidden, content,
                    above.linked or tag == "a", above.heading or tag == "h1", above.containers, above.doubtful,
                )
                if name:
                    element.containers += (element,)
                if tag in AROUND or (around and tag not in ("html", "body", "main", "article")):
                    element.doubtful += (element,)
                # A reader's remark can be an article element too, but is not the page's article.
                if tag in ("main", "h1", "article") and not element.left_out and not (around and tag == "article"):
                    landmarks.append(element)
                stack.append(element)
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.start() if end else len(page)
        if tag in BLOCKS:
            begin_block()
    # An unfinished tag or comment at the end of a cut page is no text.
    rest = page[at:].split("<!--", 1)[0]
    add(html.unescape(re.sub(r"<[!/a-zA-Z][^<]*\Z", "", rest)))
    dropped = _surroundings(found, landmarks)
    for block in found:
        kept = [(text, e) for text, e in block.pieces if not e.doubtful or dropped.isdisjoint(e.doubtful)]
        block.text = " ".join("".join([text for text, _ in kept]).split())
        block.linked = sum([len(text) for text, e in kept if e.linked])
        block.heading = any([e.heading for _, e in kept])
    return [b for b in found if b.text]


def container_scores(page: list[Block]) -> dict[str, float]:
    """Each container's share of the page's text: whole for text right inside it, half for one level further in, and so on."""
    scores: dict[str, float] = defaultdict(float)
    for block in page:
        weight = max(len(block.text) - block.linked, 0)
        for container in reversed(block.containers):
            scores[container.path] += weight
            weight /= 2
    total = sum(scores.values())
    return {path: score / total for path, score in scores.items()} if total else {}


def _article_around(page: list[Block], path: str) -> set[int]:
    """Places in ``page`` of the blocks of the articles around the containers at ``path``.

    An article element is kept whole.  Of the outermost content container around
    it, all is kept but other articles and parts that are mostly links.
    """
    cores, frames, around = set(), set(), set()
    for block in page:
        at = next((i for i, e in enumerate(block.containers) if e.path == path), None)
        if at is not None:
            outer = block.containers[: at + 1]
            core = next((i for i, e in enumerate(outer) if e.tag == "article"), at)
            cores.add(outer[core])
            around.update(outer[:core])
            frames.add(next((e for e in outer if e.content), outer[core]))
    kept, parts = set(), defaultdict(list)
    for i, block in enumerate(page):
        if not cores.isdisjoint(block.containers):
            kept.add(i)
        elif not frames.isdisjoint(block.containers):
            parts[next((e for e in block.containers if e not in around), i)].append(i)
    for part, places in parts.items():
        linked, size = sum(page[i].linked for i in places), sum(len(page[i].text) for i in places)
        other = isinstance(part, Element) and part.tag == "article"
        if not other and (2 * linked <= size or any(page[i].heading for i in places)):
            kept.update(places)
    return kept


def main_text(page: list[Block], path: str | None) -> str:
    """The text of the article around the containers at ``path``.

    If that is only a small part of the page's text, the article around the page's
    own best container is kept as well.
    """
    kept = _article_around(page, path) if path else set()
    sizes = [max(len(b.text) - b.linked, 0) for b in page]
    if SMALL_PART * sum(sizes[i] for i in kept) <= sum(sizes) and (scores := container_scores(page)):
        kept |= _article_around(page, max(sorted(scores), key=scores.__getitem__))
    return "\n".join(b.text for i, b in enumerate(page) if i in kept)


def _host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def winning_paths(pages: DataFrame) -> DataFrame:
    """The container path with the most votes on each host: (host, path)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, page in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                for path, share in container_scores(blocks(page or "")).items():
                    votes[host, path] += share
            hosts, paths = zip(*votes) if votes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())],
                ["host", "path", "share"],
            )

    votes = pages.select(_host().alias("host"), "html").mapInArrow(run, "host string, path string, share double")
    # Rounded, so that the order in which shares were added up decides nothing.
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("share"), 6).alias("votes"))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), F.col("path"))).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of each page: (page_id, url, text), one row for each input row.

    Takes columns page_id, url and html; others are ignored.  Blocks are joined by
    line breaks, white space inside them by single spaces.  A null or empty html
    gives an empty text; pages without a host in their url vote together.
    """
    winners = stored(winning_paths(pages), "paths")
    keyed = pages.select("page_id", "url", "html", _host().alias("host")).join(winners, "host", "left")
    kept = keyed.select("page_id", "url", "html", "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(blocks(page or ""), path) for page, path in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return kept.mapInArrow(run, kept.select("page_id", "url", F.col("html").alias("text")).schema)
