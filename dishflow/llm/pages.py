"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text. Each block gets a score for being part of the
article, from its length, links, element and surroundings; the score is what it
costs to label it otherwise. Blocks that follow each other or share a parent are
tied, so labelling them differently costs too. The cheapest labelling of all blocks is a
minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template iframe svg object canvas audio video annotation annotation-xml title textarea select button datalist".split())
CODE_ENDS = {name: re.compile(rf"</{name}\b[^>]*+>|\Z", re.IGNORECASE) for name in ("script", "style")}
# A slash at the end of a value without quotes belongs to the value.
SELF_CLOSED = re.compile(r"(?:^|[\s\"']|(?:^|\s)[^\s=\"']+)/\Z")
TAG_START = re.compile(r"<(?:(?P<note>!--|!\[CDATA\[|[!?]|/(?![a-z]))|(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+))", re.IGNORECASE)
NOTE_ENDS = {"!--": "-->", "![CDATA[": "]]>"}
# A quote opens a value only behind an equals sign.
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?=>)""")
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr img td th "
                   "math semantics mrow mi mo mn ms mtext mspace mfrac msqrt mroot msup msub msubsup mover munder munderover mstyle mtable mtr mtd".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "menu nav ol p pre section table ul".split())
# Elements, and words in class, id or role, that mark what is not the article.
BESIDE = frozenset("nav aside footer menu dialog".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal "
    "overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer masthead topbar toolbar comment comments respond reply "
    "replies disqus discussion share sharing social related recommended recommendations newsletter subscribe subscription signup login "
    "search widget pagination pager copyright contentinfo complementary".split())
# Of these, the ones that parts of an article hardly ever have as their class.
FOREIGN_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr popup modal "
                          "overlay nav navbar breadcrumb breadcrumbs sidebar newsletter subscribe signup login pagination pager".split())
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
ARTICLE_NAMES = frozenset("article content entry story post main body".split())

# What such names take from the score of a block inside an article.
DOUBT, STRONG_DOUBT = 4.0, 8.0
SCALE = 100
NEXT_TIE, SIBLING_TIE = 0.6, 0.6


@dataclass
class Element:
    name: str
    number: int
    beside: bool = False
    marks: tuple[int, ...] = ()
    article: bool = False
    hidden: bool = False
    doubt: float = 0.0
    block: int = 0  # depth of the nearest element that is not inline


@dataclass
class Block:
    parent: int
    element: str
    beside: bool
    marks: tuple[int, ...]
    article: bool
    doubt: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass
class Tag:
    start: int
    end: int
    name: str = ""
    close: bool = False
    rest: str = ""


def next_tag(page: str, at: int) -> Tag | None:
    """The next tag, or comment without a name, from ``at`` on.

    None when there is no other or the next one never ends: what follows then is text, so that
    no part of a broken page is searched twice.
    """
    found = TAG_START.search(page, at)
    if not found:
        return None
    if note := found["note"]:
        mark = NOTE_ENDS.get(note.upper(), ">")
        end = page.find(mark, found.end())
        if end < 0 and mark == ">":
            return None
        return Tag(found.start(), len(page) if end < 0 else end + len(mark))
    rest = ATTRIBUTES.match(page, found.end())
    return rest and Tag(found.start(), rest.end() + 1, found["name"].lower(), bool(found["close"]), rest[0])


def hidden_spans(page: str) -> dict[int, int]:
    """Where each element that is never text starts, and where reading goes on after it.

    A self-closed element hides nothing, nor does one without an end tag, unless it
    holds code.
    """
    spans, opened, at = {}, {}, 0
    while tag := next_tag(page, at):
        at = tag.end
        if tag.name not in HIDDEN:
            continue
        if tag.close:
            if opened.get(tag.name):
                spans[opened[tag.name].pop()] = at
            continue
        spans[tag.start] = at
        if SELF_CLOSED.search(tag.rest):
            continue
        if tag.name in CODE_ENDS:
            at = spans[tag.start] = CODE_ENDS[tag.name].search(page, at).end()
        else:
            opened.setdefault(tag.name, []).append(tag.start)
    return spans


def name_doubt(element: str, names: set[str], ids: set[str]) -> float:
    """How much an element's names speak against its being part of the article around it.

    Ids of sections are often made from the words of their heading, so they say little.
    """
    made = element == "section" or "section" in names
    strong = not FOREIGN_NAMES.isdisjoint(names if made else names | ids) or not COMMENT_NAMES.isdisjoint(names) or bool(ids) and ids <= COMMENT_NAMES
    return STRONG_DOUBT if strong else 0.0 if BESIDE_NAMES.isdisjoint(names | ids) else DOUBT


def read_blocks(page: str) -> list[tuple[str, Block]]:
    """Blocks of visible text with references decoded and white space made single spaces."""
    stack, number, blocks, open_block, links = [Element("", 0)], 0, [], None, 0
    # Marked elements around an article, and those that hold comments.
    wrappers, comments = set(), set()

    def say(text: str) -> None:
        nonlocal open_block
        top = stack[-1]
        if top.hidden or not text:
            return
        if open_block is None:
            if text.isspace():
                return
            holder = stack[top.block]
            outer = stack[top.block - 1] if holder.name in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd") else holder
            open_block = Block(outer.number, holder.name, top.beside, top.marks, top.article, top.doubt)
            blocks.append(open_block)
        open_block.parts.append(text)
        if links:
            open_block.linked += len(text)

    at, hidden = 0, hidden_spans(page)
    while tag := next_tag(page, at):
        say(page[at:tag.start])
        at, name = hidden.get(tag.start, tag.end), tag.name
        if tag.start in hidden or not name:
            continue
        if name not in INLINE and name != "br":
            open_block = None
        elif name in ("br", "td", "th"):
            say(" ")
        if tag.close:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    links -= sum(e.name == "a" for e in stack[depth:])
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth].name not in INLINE:
                    break
            continue
        ends = CLOSED_BY_NEXT.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].name in ends:
                links -= sum(e.name == "a" for e in stack[depth:])
                del stack[depth:]
                break
            if stack[depth].name not in INLINE and not (name == "tr" and stack[depth].name in ("td", "th")):
                break
        if name in EMPTY or tag.rest.endswith("/"):
            continue
        number += 1
        above = stack[-1]
        rest = tag.rest
        names, ids = set(), set()
        if rest and name not in ("body", "html"):
            for kind, *values in NAMED.findall(rest):
                if kind.lower() != "id" or not re.fullmatch("h[1-6]", name):
                    (ids if kind.lower() == "id" else names).update(re.findall("[a-z0-9]+", "".join(values).lower()))
        inside = above.article or name in ("article", "main") or (name in ("div", "section") and not ARTICLE_NAMES.isdisjoint(names | ids))
        beside, doubt, marks = above.beside or name in BESIDE or (name == "header" and not above.article), above.doubt, above.marks
        if above.article:
            doubt = max(doubt, name_doubt(name, names, ids))
        elif name in ("main", "article") and "comment" not in names | ids:
            wrappers.update(marks)
        elif not BESIDE_NAMES.isdisjoint(names | ids):
            marks = (*marks, number)
            if not COMMENT_NAMES.isdisjoint(names | ids) or "comment" in names | ids:
                comments.add(number)
        if name == "form":
            marks = (*marks, number)
        stack.append(Element(name, number, beside, marks, inside, above.hidden or name == "head" or bool(rest and HIDDEN_STYLE.search(rest)), doubt,
                             above.block if name in INLINE else len(stack)))
        links += name == "a"
        if name == "body":
            stack[-1].hidden = False
    say(page[at:])
    read = [(" ".join(html.unescape("".join(b.parts)).split()), b) for b in blocks]
    # An element that holds an article or most of the page is a wrapper, whatever it is called.
    held: dict[int, int] = {}
    for text, block in read:
        for mark in block.marks:
            held[mark] = held.get(mark, 0) + len(text) * (not block.beside)
    most = sum(len(text) for text, block in read if not block.beside) / 2
    wrappers.update(mark for mark, size in held.items() if size > most and mark not in comments)
    for _, block in read:
        block.beside = block.beside or not wrappers.issuperset(block.marks)
    return [(text, b) for text, b in read if text]


def block_score(text: str, block: Block) -> float:
    """Log-odds that a block belongs to the article."""
    if block.beside:
        return -8.0
    score = (3.0 if block.article else -1.0) - block.doubt
    score += min(len(text) / 80, 3.0) + (1.0 if block.element in ("p", "h1", "h2", "h3", "blockquote", "pre", "li") else 0.0)
    score -= 4.0 * min(block.linked / max(len(text), 1), 1.0)
    if text.startswith(("©", "Copyright", "(c)")):
        score -= 4.0
    return score


def minimum_cut(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """The cheapest labelling: True costs a node its negative score, False its positive
    one, and unlike labels of tied nodes cost the tie's weight.

    Flow goes from nodes of positive score over the ties to nodes of negative score
    until no path is left; what can still be reached then is True.
    """
    n = len(scores)
    left, room, around = list(scores), {}, [[] for _ in range(n)]
    for a, b, weight in ties:
        if (a, b) not in room:
            around[a].append(b)
            around[b].append(a)
        room[a, b] = room.get((a, b), 0) + weight
        room[b, a] = room.get((b, a), 0) + weight
    while True:
        origin = {i: i for i in range(n) if left[i] > 0}
        queue, end = deque(origin), None
        while queue and end is None:
            i = queue.popleft()
            for j in around[i]:
                if j not in origin and room[i, j] > 0:
                    origin[j] = i
                    if left[j] < 0:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [i in origin for i in range(n)]
        path, i = [], end
        while origin[i] != i:
            path.append((origin[i], i))
            i = origin[i]
        amount = min(left[i], -left[end], *(room[step] for step in path))
        left[i] -= amount
        left[end] += amount
        for a, b in path:
            room[a, b] -= amount
            room[b, a] += amount


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines."""
    blocks = read_blocks(page or "")
    scores = [round(SCALE * block_score(text, block)) for text, block in blocks]
    ties, latest = [], {}
    for i, (_, block) in enumerate(blocks):
        if i:
            ties.append((i - 1, i, round(SCALE * NEXT_TIE)))
        if block.parent in latest:
            ties.append((latest[block.parent], i, round(SCALE * SIBLING_TIE)))
        latest[block.parent] = i
    return "\n\n".join(text for (text, _), kept in zip(blocks, minimum_cut(scores, ties)) if kept)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html_col: str = "html", *carried: Column | str) -> DataFrame:
    """Add ``text``, the article of every page, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out; nothing else is dropped or cut. Returns the ``carried`` columns
    (all but the page's source by default). A null, empty or text-free page has an
    empty text; markup that breaks off is read as far as it goes.
    """
    kept = carried or tuple(F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars"))
    return pages.select(*kept, F.pandas_udf(_main_texts, "string")(html_col).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
