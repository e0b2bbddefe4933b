"""Main text of web pages by consensus of their host.

The containers of every page are scored by their running text, less lists of links, and the
page votes for the generalised path, tags with classes but without numbers, of the best one.
Spark sums the votes of each host, and every page is then read again at its host's winning
path, which drops what lies outside. Pages of other templates, with clearly less of their
text there, are read at their own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import map_text
from moodline.session import run_folder
from moodline.sources.storage import materialize

NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol li dl table tbody tr td th blockquote figure details center".split()
)
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 br hr pre dt dd figcaption caption summary address".split())
VOID = frozenset(("br", "hr"))
#: Comments, declarations and tags. Attributes follow the rules of HTML: a quote counts only at the start of a
#: value. Nothing is read twice, whatever is left open, so that a broken page takes no longer than another.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)"
    r"""((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+)*+)(?:>|\Z)""",
    re.S | re.I,
)
#: Elements whose content is never text, up to their end tag.
RAW = frozenset("script style title noscript template textarea iframe".split())
#: Controls and icons. One without an end of its own ends at the next block or container.
CONTROLS = frozenset("select button svg object".split())
NEXT = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I) for name in RAW} | {
    name: re.compile(rf"<(/?){name}(?=[\s/>])[^>]*+>", re.I) for name in CONTROLS
}
#: Containers that never hold the article, by tag and by a word of their class, id or role.
SIDE_TAGS = frozenset("nav footer aside form".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "recommended replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, the ones that never hold the article either if they hold most of the page's text.
FIRM_WORDS = frozenset("breadcrumb breadcrumbs comment comments consent cookie cookies disqus pagination replies".split())
#: What short boxes without a name say that are notices.
NOTICE = re.compile(r"\b(?:cookies?|newsletter|subscribe|sign up|log in|privacy policy|all rights reserved)\b", re.I)
NOTICE_LETTERS = 300
FORM_LETTERS = 200
LINKS_WEIGH = 4
#: Share of a page's running text that its host's path must hold to be used.
ENOUGH = 0.8
#: Containers that are never beside the article, whatever their names say.
WHOLE = frozenset("html body main article".split())
#: Parts of names that tell what a container has or lacks, or name the head of an article.
NO_SIGN = re.compile(
    r"(?<![a-z])(?:no|not|has|with|without)[-_]\S+|[a-z]+[-_]+(?:open|closed|enabled|disabled)(?![a-z])"
    r"|(?<![a-z])(?:article|entry|post|story)[-_]+header(?![a-z])"
)
BROADCAST_BYTES = 16 << 20
HEADINGS_AND_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
LETTER = re.compile(r"[^\W_]")


@dataclass
class Block:
    """A run of text with the containers around it: their numbers on the page and generalised names.

    ``prose`` is false for text that is all links, as in menus, outside headings and paragraphs.
    ``marks`` are the numbers of elements around it whose names say that they stand beside the article.
    """

    numbers: tuple[int, ...]
    names: tuple[str, ...]
    aside: bool
    marks: tuple[int, ...]
    prose: bool
    text: str


def element_words(name: str, attributes: str) -> tuple[str, set[str]]:
    """An element's class, id and role, and the words in them that tell what it holds."""
    label = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower()
    return label, set() if name in WHOLE else set(re.split(r"[^a-z]+", NO_SIGN.sub(" ", label)))


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, white space folded and character references decoded."""
    blocks: list[Block] = []
    # Tag, number, generalised name, whether it is beside the article for certain, and marks.
    stack: list[tuple[str, int, str, bool, tuple[int, ...]]] = [("", 0, "", False, ())]
    run: list[str] = []
    forms: set[int] = set()
    plain_sides: set[int] = set()
    at = opened = 0
    linked = prose = flowing = skipping = False
    own: tuple[int, ...] = ()

    def read_on(piece: str) -> None:
        nonlocal prose
        if not skipping:
            run.append(piece)
            prose = prose or not linked and bool(LETTER.search(piece))

    def close_block() -> None:
        nonlocal linked, prose, own, skipping
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            numbers, names = tuple(s[1] for s in stack), tuple(s[2] for s in stack)
            blocks.append(Block(numbers, names, stack[-1][3], stack[-1][4] + own, prose or flowing, text))
        linked = prose = skipping = False
        own = ()

    while tag := MARKUP.search(page, at):
        read_on(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            linked = not tag[1] and "href" in tag[3].lower()
        elif name in RAW and not tag[1]:
            end = NEXT[name].search(page, at)
            at = end.end() if end else len(page)
        elif name in CONTROLS and not tag[1] and not tag[3].endswith("/"):
            end = NEXT[name].search(page, at)
            if end and end[1]:
                at = end.end()
            else:
                skipping = True
        elif name in BLOCKS:
            close_block()
            if name not in VOID:
                flowing = name in HEADINGS_AND_PARAGRAPHS and not tag[1]
                if not tag[1] and tag[3] and element_words(name, tag[3])[1] & SIDE_WORDS:
                    opened += 1
                    own = (opened,)
        elif name in CONTAINERS:
            close_block()
            flowing = False
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
                continue
            opened += 1
            label, words = element_words(name, tag[3])
            inside = any(s[0] in ("article", "main") for s in stack)
            if inside:
                words.discard("header")
            firm = name in SIDE_TAGS and name != "form" or bool(words & FIRM_WORDS) or (name == "header" and not inside)
            if name == "form":
                forms.add(opened)
            elif words and words <= SIDE_WORDS:
                plain_sides.add(opened)
            marks = stack[-1][4] + ((opened,) if name == "form" or words & SIDE_WORDS else ())
            general = name + "".join("." + w for w in sorted(set(re.sub(r"\d+", "", label).split())))
            stack.append((name, opened, general, name != "main" and (stack[-1][3] or firm), () if name == "main" else marks))
    read_on(page[at:])
    close_block()
    return settle_marks(blocks, forms, plain_sides)


def settle_marks(blocks: list[Block], forms: set[int], plain_sides: set[int]) -> list[Block]:
    """Decide which marked elements stand beside the article: not one that holds most of the page's running text.

    A form must also hold as much as a paragraph for that, and an element whose name has only side words
    all of that text. Next to an article element no mark is lifted. Short boxes that read like a notice stand beside it.
    """
    within: dict[int, int] = defaultdict(int)
    boxes: dict[int, int] = defaultdict(int)
    total = unmarked = 0
    marked_up = False
    for b in blocks:
        boxes[b.numbers[-1]] += len(b.text)
        if b.prose and not b.aside:
            total += len(b.text)
            if not b.marks:
                unmarked += len(b.text)
                marked_up = marked_up or any(n.split(".")[0] in ("article", "main") for n in b.names)
            for mark in b.marks:
                within[mark] += len(b.text)
    cleared = {
        m
        for m, n in within.items()
        if 2 * n > total and not marked_up and (m not in forms or n >= FORM_LETTERS) and (m not in plain_sides or not unmarked)
    }
    for b in blocks:
        notice = len(b.numbers) > 2 and 3 * boxes[b.numbers[-1]] < total and boxes[b.numbers[-1]] < NOTICE_LETTERS and bool(NOTICE.search(b.text))
        b.aside = b.aside or notice and "article" not in {n.split(".")[0] for n in b.names} or not cleared.issuperset(b.marks)
    return blocks


def container_scores(blocks: list[Block]) -> dict[int, tuple[int, int, str]]:
    """Per container: letters of running text, each worth ``LINKS_WEIGH`` letters of bare links, which count against it; its depth and path."""
    scores: dict[int, tuple[int, int, str]] = {}
    for b in blocks:
        if not b.aside:
            for depth, number in enumerate(b.numbers, 1):
                score = scores[number][0] if number in scores else 0
                path = scores[number][2] if number in scores else "/".join(b.names[:depth])
                scores[number] = score + (LINKS_WEIGH * len(b.text) if b.prose else -len(b.text)), depth, path
    return scores


def best_container(blocks: list[Block]) -> tuple[str, int]:
    """Path and score of a page's best container, the innermost of equals; an empty path without any text."""
    score, _, path = max(container_scores(blocks).values(), default=(0, 0, ""))
    return path, max(score, 1) if path or blocks else 0


def main_text(blocks: list[Block], path: str) -> str:
    """Text of the best container at the host's ``path``, or of the page's best if that holds clearly more."""
    scores = container_scores(blocks)
    if not scores:
        return ""
    best = max(scores, key=lambda n: scores[n][:2])
    there = max((n for n in scores if scores[n][2] == path), key=lambda n: scores[n][:2], default=best)
    if scores[there][0] >= ENOUGH * scores[best][0]:
        best = there
    held = [b for b in blocks if not b.aside and best in b.numbers]
    prose = [i for i, b in enumerate(held) if b.prose] or [0, len(held) - 1]
    return " ".join(b.text for b in held[prose[0] : prose[-1] + 1])  # lists of links at either end are menus


def host_of(url: Column) -> Column:
    """Host of an address in lower case; an empty text where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page, one row per input row.

    NULL or empty pages, and pages of nothing but side containers, have an empty text. Pages
    without a host share one vote. Equal votes go to the path that sorts first.
    """
    rows = pages.select(pages[key].alias(key), pages[url].alias(url), host_of(pages[url]).alias("_host"), pages[page].alias("_page"))

    def vote(texts: list[str]) -> list[pa.Array]:
        found = [best_container(page_blocks(t)) for t in texts]
        return [pa.array([p for p, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())]

    votes = map_text(rows, "_page", vote, "path string, letters bigint", ("_host",)).filter("letters > 0")
    votes = votes.groupBy("_host", "path").agg(F.count("*").alias("pages"), F.sum("letters").alias("letters"))
    winners = votes.groupBy("_host").agg(F.min_by("path", F.struct(-F.col("pages"), -F.col("letters"), "path")).alias("_path"))

    winners = materialize(winners, run_folder(pages.sparkSession, "page_paths"))
    size = winners.agg(F.sum(F.octet_length("_path") + F.octet_length("_host"))).first()[0] or 0
    if size <= BROADCAST_BYTES:  # else Spark shuffles the pages and splits large hosts
        winners = F.broadcast(winners)

    @F.pandas_udf("string")
    def read(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(page_blocks(t), path) for t, path in zip(texts, paths)], dtype=object)

    text = read(F.coalesce("_page", F.lit("")), F.coalesce("_path", F.lit("")))
    return rows.join(winners, "_host", "left").select(key, url, text.alias("text"))
