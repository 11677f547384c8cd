"""Main text of web pages by tree scoring.

A page is read into a tree of block elements. Every paragraph passes points for
its length and its commas to its ancestors, discounted by the share of its text
that lies in links. The container with the most points is kept together with
siblings whose text is mostly outside links; menus, notices, adverts, comments and other
page furniture are set aside before the scoring. An element that looks like
furniture but wraps the body of the page is none.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedpulse.llm.tables import corpus_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z][^<>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden|itemprop)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

#: Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements that end when a sibling of one of the listed kinds, or any block for p, starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Page furniture by element, ARIA role, and word in a class or id.
FURNITURE_TAGS = frozenset("nav aside footer form head menu dialog button object search".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo dialog alert alertdialog search menu form".split())
FURNITURE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising adsense adbox banner breadcrumb breadcrumbs
comment comments commentlist consent cookie cookies disclaimer discussion disqus footer gdpr hidden legal login masthead menu
modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup popular promo promoted
promotion recommended related replies reply respond responses share sharing sidebar signup skip social sponsor sponsored
subscribe subscription teaser toolbar widget widgets""".split())
#: Words in the class of an inline element that make it an advert; other words there often mark up the text itself.
ADVERT_WORDS = frozenset("ad ads adv advert adverts advertisement advertising adsense adbox promo promoted promotion sponsor sponsored".split())
#: Headings and paragraphs get their ids from their texts, so these tell nothing about them.
_NAMED_BY_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd".split())
_WORD = re.compile(r"[A-Za-z][a-z]*")
#: Before a word for furniture, these tell what an element has around it, not what it is.
_ABOUT = frozenset("has no with without hide".split())


class Node:
    """A block element with the texts and child elements it holds, in page order."""

    __slots__ = ("tag", "parent", "furniture", "marked", "points", "article", "parts", "plain", "titled", "own_plain")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False, article: bool = False):
        self.tag, self.parent, self.furniture, self.article = tag, parent, furniture, article
        self.marked = False
        self.points = 0.0
        # Length of the text outside links, and whether a main heading or element is inside.
        self.plain, self.titled = 0.0, tag in ("h1", "main")
        # The same length without the texts of blocks inside.
        self.own_plain = 0.0
        self.parts: list[Node | str] = []


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or attributes.isspace():
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "role" and value.lower() in FURNITURE_ROLES:
            return True
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
            return True
        if name in ("class", "id") and tag not in ("body", "html", "main") and not (name == "id" and tag in _NAMED_BY_TEXT):
            words = [word.lower() for word in _WORD.findall(value)]
            if any(word in (FURNITURE_WORDS if tag in BLOCKS else ADVERT_WORDS) and before not in _ABOUT for before, word in zip(["", *words], words)):
                return True
    return False


def parse(page: str, wrappers: frozenset[int] = frozenset()) -> list[Node]:
    """All blocks of a page, its root first; unclosed and stray tags are tolerated. Paragraphs add their points on the way.

    The blocks numbered in ``wrappers`` are no furniture, whatever they look like.
    """
    root = node = Node("root", None)
    nodes = [root]
    text: list[str] = []
    linked = 0
    in_link = False
    # An inline element set aside: its tag, how many of them are open, and the block it began in.
    aside, depth, aside_in = "", 0, root

    def flush() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if block:
            node.parts.append(block)
            node.own_plain += len(block) * (1 - min(1.0, linked / len(block)))
            node.plain = node.own_plain
            if not node.furniture:
                _pass_points(node, block, min(1.0, linked / len(block)))
        linked = 0

    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at and not depth:
            text.append(page[at:match.start()])
            if in_link:
                linked += match.start() - at
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["close"]
        elif tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            if depth and tag == aside:
                depth += -1 if match["close"] else 1
            elif not depth and not match["close"] and tag not in EMPTY and (
                    tag == "button" or match["attributes"]) and _is_furniture(tag, match["attributes"], True):
                aside, depth, aside_in = tag, 1, node
            continue
        flush()
        in_link = False
        if match["close"]:
            above = node
            while above is not root and above.tag != tag:
                above = above.parent
            if above is not root:
                # What was left open inside a block ends with it.
                inner = node
                while depth and inner is not above.parent:
                    depth = 0 if inner is aside_in else depth
                    inner = inner.parent
                node = above.parent
            continue
        while node is not root and (node.tag == "p" or tag in ENDS.get(node.tag, ())):
            node = node.parent
        if tag in EMPTY:
            continue
        own = len(nodes) not in wrappers and _is_furniture(tag, match["attributes"], node.article)
        child = Node(tag, node, node.furniture or own, node.article or tag in ("article", "main"))
        child.marked = own
        node.parts.append(child)
        nodes.append(child)
        node = child
    if not depth:
        text.append(page[at:])
    flush()
    return nodes


def _wrappers(nodes: list[Node], all_marked: bool) -> frozenset[int]:
    """Numbers of the marked blocks that hold most of the page's text and are a form or hold its title, or of all that hold most."""
    for node in reversed(nodes[1:]):
        node.parent.plain += node.plain
        node.parent.titled |= node.titled
    return frozenset(i for i, node in enumerate(nodes) if node.marked and 2 * node.plain > nodes[0].plain and (
        all_marked or node.titled or node.tag == "form"))


def _scored(page: str) -> list[Node]:
    """The blocks of a page, without furniture marks on those that wrap its body."""
    nodes = parse(page)
    wrappers = _wrappers(nodes, all_marked=False)
    if wrappers:
        nodes = parse(page, wrappers)
    if not any(node.points for node in nodes):
        every = _wrappers(parse(page), all_marked=True)
        nodes = parse(page, every) if every else nodes
    return nodes


def _pass_points(node: Node, block: str, link_density: float) -> None:
    """Points of one paragraph: all to its container, half to the next, less further up."""
    points = (1 + block.count(",") + min(len(block) / 100, 10)) * (1 - link_density)
    holder = node.parent if node.tag in ("p", "pre", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6") and node.parent else node
    for share in (1, 2, 4, 8):
        holder.points += points / share
        if holder.parent is None:
            break
        holder = holder.parent


def _all_nodes(root: Node) -> list[Node]:
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.furniture]
    return found


def _texts(node: Node) -> list[str]:
    out, waiting = [], [node]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.furniture:
            waiting += reversed(part.parts)
    return out


def main_text(page: str) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    nodes = _all_nodes(_scored(page)[0])
    best = max(nodes, key=lambda n: n.points)
    if not best.points:
        return ""
    # A declared article holds all of its sections, whichever of them scores best.
    outer = best
    while outer is not None and outer.tag != "article":
        outer = outer.parent
    if outer is not None:
        return "\n".join(_texts(outer))
    if best.parent is None:
        return "\n".join(_texts(best))
    kept: list[str] = []
    for part in best.parent.parts:
        if part is best or (isinstance(part, Node) and not part.furniture and _belongs(part)):
            kept += _texts(part)
    return "\n".join(kept)


def _belongs(sibling: Node) -> bool:
    """Headings and paragraphs stay with the best container, and so do containers with most of their text outside links."""
    if sibling.tag in ("p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"):
        return True
    return 2 * sum(node.own_plain for node in _all_nodes(sibling)) > sum(map(len, _texts(sibling)))


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract_main_text(page: Column) -> Column:
    """Main text of an HTML page; null and empty pages give an empty text."""
    return _extract(page)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = corpus_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
