"""Main text of web pages, by wrappers induced from all pages of the same host.

One page of each host is the reference.  All others are parsed to trees and
aligned with it by simple tree matching.  Text that stays the same in aligned
nodes belongs to the host's template; what varies is content or links.  The
smallest part of the page that holds nearly all varying text without links is
the article, and each page's text is what stands in the node aligned with it.
Where a host has too few pages, what a page's own markup declares to be
navigation, advertising, a comment and the like tells the article from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.common import settle, text_slices

# A longer page is a host's reference only where there is no other.
REFERENCE_CHARS = 20_000
# Reference pages up to this many characters in all are sent to every task; above, they are joined by host.
SENT_CHARS = 50_000_000
# Hosts with fewer different pages have no wrapper.
LEAST_PAGES = 3
# The article holds this share of the text that varies and is no link.
ARTICLE_SHARE = 0.8
# Elements are aligned down to this depth, and lists of children up to this many pairs by the best alignment.
DEPTH = 100
PAIRS = 10_000

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg math".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote figcaption".split())
# Elements that end where one of the same kind begins.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("ul ol dl table div section article main body blockquote".split())
NOT_CONTENT = set("head nav footer aside form button select dialog menu object".split()) | RAW
ROLES = set("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|nav\w*|menu\w*|breadcrumbs?"
    r"|sidebar|side|footer|comments?|replies|respond|disqus|related|recommended|share|sharing|social|newsletter|subscri\w+"
    r"|popup|modal|pagination|pager|login|search|widget|copyright)(?=$|[\s_-])",
    re.I,
)


class Node:
    """An element with its child elements and the blocks of text that it holds directly."""

    __slots__ = ("tag", "declared", "children", "text", "linked", "slot")

    def __init__(self, tag: str, declared: bool):
        # ``declared``: the markup says that this is not the main text.
        self.tag, self.declared = tag, declared
        self.children: list[Node | str] = []
        self.text: list[str] = []
        self.linked = 0
        self.slot = -1

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def _declared_other(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element says that it is not the page's main text."""
    if tag in NOT_CONTENT or tag == "header" and not inside_article:
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = html.unescape("".join(values)).strip().lower()
        kind = name.lower()
        if kind == "hidden" or kind == "aria-hidden" and value == "true" or kind == "role" and value in ROLES:
            return True
        if kind in ("class", "id") and tag not in ("html", "body", "article", "main") and NAMES.search(value):
            return True
    return False


def parse(page: str) -> Node:
    """The element tree, with blocks of text among the children in page order."""
    root = Node("", False)
    stack, words, opened = [root], [], Counter()
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            stack[-1].children.append(text)
            stack[-1].text.append(text)
            stack[-1].linked += min(linked, len(text))
        linked = 0

    def close(size: int) -> None:
        for node in stack[size:]:
            opened[node.tag] -= 1
        del stack[size:]

    at = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        words.append(html.unescape(page[at : token.start() if token else len(page)]))
        if in_link:
            linked += len(words[-1])
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE and not (attributes and _declared_other(tag, attributes, True)):
            if tag == "br":
                words.append(" ")
            continue
        if closing:
            if tag in INLINE and stack[-1].tag != tag:
                continue
            end_block()
            if opened[tag]:
                close(max(i for i in range(1, len(stack)) if stack[i].tag == tag) if stack[-1].tag != tag else len(stack) - 1)
            continue
        end_block()
        ended = SIBLINGS.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        if any(opened[t] for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    close(i)
                    break
                if stack[i].tag in CONTAINERS:
                    break
        node = Node(tag, _declared_other(tag, attributes, bool(opened["article"] or opened["main"])))
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            opened[tag] += 1
    end_block()
    return root


def _aligned(a: list[Node], b: list[Node], depth: int) -> list[tuple[Node, Node]]:
    """The pairs of the best alignment of two lists of nodes that keeps their order."""
    # What agrees from the start and from the end on is aligned first.
    start = 0
    while start < min(len(a), len(b)) and a[start].tag == b[start].tag:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end].tag == b[-1 - end].tag:
        end += 1
    pairs = list(zip(a[:start], b[:start]))
    pairs += zip(a[len(a) - end :], b[len(b) - end :])
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return pairs
    if len(a) * len(b) > PAIRS:
        return pairs + [(x, y) for x, y in zip(a, b) if x.tag == y.tag]
    sizes = [[match(x, y, depth + 1) for y in b] for x in a]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, row in enumerate(sizes, 1):
        for j, size in enumerate(row, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size)
    i, j = len(a), len(b)
    while i and j:
        if sizes[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + sizes[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((a[i], b[j]))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return pairs


def match(a: Node, b: Node, depth: int = 0) -> int:
    """Number of node pairs when two trees are aligned keeping order and levels."""
    if a.tag != b.tag:
        return 0
    if depth >= DEPTH:
        return 1
    return 1 + sum(match(x, y, depth + 1) for x, y in _aligned(a.elements(), b.elements(), depth))


def slots(root: Node) -> list[Node]:
    """All nodes of a reference page; each knows its number."""
    found, left = [], [root]
    while left:
        node = left.pop()
        node.slot = len(found)
        found.append(node)
        left += reversed(node.elements())
    return found


def align(reference: Node, page: Node) -> list[tuple[Node, Node]]:
    """The page's nodes with the reference's nodes they are aligned with."""
    found, left = [], [(reference, page, 0)]
    while left:
        a, b, depth = left.pop()
        found.append((a, b))
        if depth < DEPTH:
            left += [(x, y, depth + 1) for x, y in _aligned(a.elements(), b.elements(), depth)]
    return found


def varying(reference: Node, page: Node) -> Counter[int]:
    """For each slot, the characters of the page there that are no link and differ from the reference."""
    known = {id(b): a for a, b in align(reference, page)}
    found: Counter[int] = Counter()
    left = [(page, reference)]
    while left:
        node, above = left.pop()
        slot = known.get(id(node), above)
        same = slot.text if id(node) in known else ()
        differs = sum(len(t) for t in node.text if t not in same)
        if differs and node.tag not in RAW and node.tag != "head":
            found[slot.slot] += max(0, differs - node.linked)
        left += [(c, slot) for c in node.elements()]
    return found


def article_slot(reference: Node, amounts: dict[int, int], share: float = ARTICLE_SHARE) -> int:
    """The slot of the smallest part of the page that holds this share of the varying text; -1 if only the whole page does."""
    nodes = slots(reference)
    held = [amounts.get(i, 0) for i in range(len(nodes))]
    for node in reversed(nodes):
        held[node.slot] += sum(held[c.slot] for c in node.elements())
    least, place = share * held[0], nodes[0]
    while held[0]:
        inner = [c for c in place.elements() if held[c.slot] >= least and c.tag not in TEXT_TAGS]
        if not inner:
            break
        place = inner[0]
    return place.slot if place.tag not in ("", "html", "body") else -1


def text_of(place: Node) -> str:
    """The blocks of text in a node, in page order, without what is declared to be something else."""
    found, left = [], list(reversed(place.children))
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        elif not part.declared:
            left += reversed(part.children)
    return "\n".join(found)


def main_text(page: str | None, reference: Node | None = None, slot: int = -1) -> str:
    """The text of the page's article: what is aligned with the reference's slot, or else what its markup leaves."""
    root = parse(page or "")
    if reference is not None and slot >= 0:
        place = next((b for a, b in align(reference, root) if a.slot == slot), None)
        if place is not None:
            return text_of(place)
    return text_of(root)


@lru_cache(2000)
def _reference(page: str) -> Node:
    root = parse(page)
    slots(root)
    return root


def host_of(url: str = "url") -> Column:
    """The host in an address, in lower case; pages without one form a group of their own."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _with_references(rows: DataFrame, references: DataFrame, sent: bool) -> DataFrame:
    return rows.join(F.broadcast(references) if sent else references, "host", "left")


def wrappers(rows: DataFrame) -> tuple[DataFrame, bool]:
    """host, its reference page and the slot of the article there, learnt from all pages; and whether they may be sent to every task.

    ``rows`` have host and html.  Hosts with fewer than three different pages, or
    whose pages show no article, have none.
    """
    usable = rows.select("host", "html").filter("host <> '' and html is not null")
    order = F.struct(F.length("html") > REFERENCE_CHARS, F.xxhash64("html"), "html")
    chosen = usable.groupBy("host").agg(F.min_by("html", order).alias("reference"), F.approx_count_distinct(F.xxhash64("html")).alias("pages"))
    references = settle(chosen.filter(F.col("pages") >= LEAST_PAGES).select("host", "reference"), "reference-pages")
    sent = (references.agg(F.sum(F.length("reference"))).first()[0] or 0) <= SENT_CHARS

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "html"):
            found: Counter[tuple[str, int]] = Counter()
            for host, reference, text in zip(part.column("host").to_pylist(), part.column("reference").to_pylist(), texts):
                for slot, n in varying(_reference(reference), parse(text)).items():
                    found[host, slot] += n
            hosts, numbers = zip(*found) if found else ((), ())
            columns = [pa.array(hosts, pa.string()), pa.array(numbers, pa.int32()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "slot", "n"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            amounts = [{x["slot"]: x["n"] for x in listed} for listed in batch.column("amounts").to_pylist()]
            found = [article_slot(parse(r), a) for r, a in zip(batch.column("reference").to_pylist(), amounts)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("reference"), pa.array(found, pa.int32())], names=["host", "reference", "slot"])

    compared = _with_references(usable, references, sent).filter("reference is not null").mapInArrow(compare, "host string, slot int, n long")
    amounts = compared.groupBy("host", "slot").agg(F.sum("n").alias("n")).groupBy("host").agg(F.collect_list(F.struct("slot", "n")).alias("amounts"))
    learnt = references.join(amounts, "host").mapInArrow(learn, "host string, reference string, slot int").filter("slot >= 0")
    return settle(learnt, "page-wrappers"), sent


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks.  A page that is null or empty
    gives an empty text; repeated rows are extracted each.
    """
    rows = pages.select("page_id", "url", "html", host_of().alias("host"))
    learnt, sent = wrappers(rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "html"):
            known = zip(texts, part.column("reference").to_pylist(), part.column("slot").to_pylist())
            found = [main_text(t) if r is None else main_text(t, _reference(r), slot) for t, r, slot in known]
            columns = [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = _with_references(rows, learnt, sent).select("page_id", "url", "html", "reference", "slot")
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
