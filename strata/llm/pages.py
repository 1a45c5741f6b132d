"""Main text of web pages, from the template that pages of one host share."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.blocklist import url_host
from strata.llm.ranks import unit_hash
from strata.session import materialize

# Pages of a host that share one deduction; larger hosts are cut into parts of about this size,
# which hold pages of like layout.
PAGES_PER_TEMPLATE = 128
# A template needs so many different pages, and each class of tokens this share of them.
LEAST_PAGES, LEAST_SUPPORT = 4, 0.8
# Articles that share this part of their text are copies of one.
COPY = 0.75

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# Elements whose content is no text of the page, and those that hold no article text.
UNSEEN = "script|style|template|noscript|textarea|select|iframe|object|svg|math|title"
ASIDE = frozenset("nav header footer aside menu dialog button head".split())
MAIN = frozenset(("article", "main"))
# Words in class, id and role attributes that mark what surrounds an article.
ASIDE_WORDS = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|sidebar|breadcrumbs?|comments?|"
    r"disqus|respond|repl(?:y|ies)|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|sharing|"
    r"social|related|recommended|widget|toolbar|pagination|pager|search|copyright|legal|contentinfo|complementary)"
    r"(?![a-z])", re.I)

# Attributes end at the next tag, so that tags without an end don't make parsing quadratic.
ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>|"
    rf"<(/?)([a-z][\w:-]*)({ATTRIBUTES})>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([a-z]+)""", re.I)

# Start tags that tell layouts apart: sections, and other blocks with a name.
SECTIONS = "html|body|main|article|section|div|nav|header|footer|aside|form"
LAYOUT_TAG = (rf"(?i)<(?:{SECTIONS})\b[^<>]*|"
              rf"<(?!(?:{'|'.join(sorted(INLINE | EMPTY))}|{UNSEEN})\b)[a-z][^<>]*\b(?:class|id|role)\s*=[^<>]*")
LAYOUT_NAMES = r"""(?i)^<\w+|\b(?:class|id|role|lang)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""

# Tag, path and marks where no element is open.
OUTSIDE = ("", "", False, 0, 0, 0)


@dataclass
class Block:
    """A run of text between block-level tags."""

    path: str
    text: str
    link_chars: int
    main: bool
    # Marks of surroundings and forms around it, and such marks outside the article that holds it.
    aside: int
    forms: int
    outer: int

    @property
    def token(self) -> str:
        return f"{self.path} {self.text}"


@dataclass
class Page:
    """Blocks in page order, and the tags and texts around them as template tokens."""

    blocks: list[Block] = field(default_factory=list)
    tokens: list[str] = field(default_factory=list)


def read_page(source: str | None) -> Page:
    """Cut a page at its block-level tags.  Missing end tags are closed by the next
    paragraph or list item, or by the end of an outer element."""
    page, open_ = Page(), []
    text, linked, in_link, at = [], 0, 0, 0
    source = source or ""

    def close_block() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            top = open_[-1] if open_ else OUTSIDE
            page.blocks.append(Block(top[1], words, linked, *top[2:]))
            page.tokens.append(f"{top[1]} {words}")
        text.clear()
        linked = 0

    for token in TOKEN.finditer(source):
        piece = source[at:token.start()]
        text.append(piece)
        linked += len(piece.strip()) if in_link else 0
        at = token.end()
        end, tag = token[2], (token[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "a":
                in_link = 0 if end else 1
            text.append(" " if tag == "br" else "")
            continue
        close_block()
        names = " ".join(NAMES.findall(token[4])) if token[4] and not end else ""
        if end:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            page.tokens.append(f"{open_[depth][1] if depth is not None else ''}/")
            del open_[len(open_) if depth is None else depth:]
            in_link = 0
            continue
        if open_ and open_[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
            open_.pop()
        _, path, main, aside, forms, outer = open_[-1] if open_ else OUTSIDE
        if tag in MAIN:
            # What lies around an article says nothing against it, nor do its own names.
            aside, forms, outer = 0, 0, outer + aside + forms
        elif tag == "form":
            forms += 1
        else:
            aside += (tag in ASIDE and not (tag == "header" and main)) or \
                tag not in ("html", "body") and bool(ASIDE_WORDS.search(names))
        path = f"{path}>{tag}{'.' if names else ''}{re.sub(r'[0-9]+', '0', names)}"
        page.tokens.append(path)
        if tag == "html":
            page.tokens += [f"lang={name.lower()}" for name in LANGUAGE.findall(token[4])]
        if tag not in EMPTY:
            open_.append((tag, path, main or tag in MAIN, aside, forms, outer))
    text.append(source[at:])
    close_block()
    return page


def layout_templates(pages: list[Page]) -> list[set[str]]:
    """For each page, the template of all pages with that of its own layout."""
    story, found = _stories(pages), [set()] * len(pages)

    def deduce(part: list[int]) -> set[str]:
        return deduce_template([pages[i] for i in {story[i]: i for i in part}.values()])

    shared = deduce(list(range(len(pages))))
    for layout in _layouts(pages, story):
        own = shared | deduce(layout)
        for i in layout:
            found[i] = own
    return found


def _stories(pages: list[Page]) -> list[int]:
    """For each page, a number that it shares with copies of its article, equal but for
    the part ``COPY`` leaves.  Copies would make an article pass for a template."""
    kept, story = [], [0] * len(pages)
    for i in sorted(range(len(pages)), key=lambda i: pages[i].tokens):
        article = {b.text for b in pages[i].blocks if b.main and not b.aside} or {"\n".join(pages[i].tokens)}
        size = sum(map(len, article))
        story[i] = next((number for number, (other, other_size) in enumerate(kept)
                         if sum(map(len, article & other)) >= COPY * max(size, other_size)), len(kept))
        if story[i] == len(kept):
            kept.append((article, size))
    return story


def _layouts(pages: list[Page], story: list[int]) -> list[list[int]]:
    """Numbers of the pages of each layout.  Pages are parted by the largest set of tags that
    some have and others lack, as long as either side has enough different pages."""
    markup = [set(page.tokens) - {b.token for b in page.blocks} for page in pages]
    parts, done = [list(range(len(pages)))], []
    while parts:
        part = parts.pop()
        having = defaultdict(list)
        for i in part:
            for token in markup[i]:
                having[token].append(i)
        sizes = Counter(tuple(own) for own in having.values() if LEAST_PAGES <= len(own) <= len(part) - LEAST_PAGES)
        for own in sorted(sizes, key=lambda own: (-sizes[own], -len(own), own)):
            sides = [list(own), sorted(set(part) - set(own))]
            if all(len({story[i] for i in side}) >= LEAST_PAGES for side in sides):
                parts += sides
                break
        else:
            done.append(part)
    return done


def deduce_template(pages: list[Page]) -> set[str]:
    """Tokens of the template that ``pages``, all different, share.

    Tokens with the same count on every page form an equivalence class.  A class is valid
    if enough pages have it and its tokens come in the same order on each.  The class of
    tokens that occur once a page frames the template; a class that repeats belongs to it
    if all it repeats lies between the same two tokens of that frame, as a list does.
    """
    if len(pages) < LEAST_PAGES:
        return set()
    counts = defaultdict(lambda: [0] * len(pages))
    for number, page in enumerate(pages):
        for token, n in Counter(page.tokens).items():
            counts[token][number] = n
    classes = defaultdict(list)
    for token, vector in counts.items():
        if sum(map(bool, vector)) >= LEAST_SUPPORT * len(pages):
            classes[tuple(vector)].append(token)
    frame = {t for vector, tokens in classes.items() if max(vector) == 1 for t in _in_order(tokens, pages)}
    template = set(frame)
    for vector, tokens in classes.items():
        if max(vector) > 1 and len(_in_order(tokens, pages)) == len(tokens) and _one_slot(set(tokens), frame, pages):
            template.update(tokens)
    return template


def _in_order(tokens: list[str], pages: list[Page]) -> list[str]:
    """Those of ``tokens`` that first occur in the same order on all pages."""
    wanted, order = set(tokens), None
    for page in pages:
        own = [t for t in dict.fromkeys(page.tokens) if t in wanted]
        if order is None or len(own) > len(order):
            order = own
    rank = {t: i for i, t in enumerate(order or [])}
    wrong = set()
    for page in pages:
        last = -1
        for t in dict.fromkeys(page.tokens):
            if t in rank:
                wrong.update([t] if rank[t] < last else [])
                last = max(last, rank[t])
    return [t for t in order or [] if t not in wrong]


def _one_slot(tokens: set[str], frame: set[str], pages: list[Page]) -> bool:
    slots = set()
    for page in pages:
        slot = ""
        for token in page.tokens:
            if token in frame:
                slot = token
            elif token in tokens:
                slots.add(slot)
    return len(slots) == 1


def main_text(page: Page, template: set[str]) -> str:
    """The blocks that fill the template's slots and aren't marked as surroundings.

    Where a page marks its article, only slots in it count.  Elsewhere, blocks that are
    mostly links are left out.  Comments and teasers can be articles too: those under more
    marks than the articles with most of the text are left out.  A form is left out
    unless it holds most of the text.
    """
    own = [b for b in page.blocks if not b.aside and b.token not in template]
    marked = _up_to_most([b for b in own if b.main], "outer")
    free = [b for b in own if 2 * b.link_chars <= len(b.text)]
    return "\n".join(b.text for b in _up_to_most(marked or free, "forms"))


def _up_to_most(blocks: list[Block], mark: str) -> list[Block]:
    """``blocks`` without those that have more of ``mark`` than where most text lies."""
    sizes = Counter()
    for b in blocks:
        sizes[getattr(b, mark)] += len(b.text)
    most = max(sizes, key=lambda n: (sizes[n], -n), default=0)
    return [b for b in blocks if getattr(b, mark) <= most]


def layout_of(source: str) -> Column:
    """The different section and named start tags of a page in order, without their numbers."""
    tags = F.regexp_extract_all(source, F.lit(LAYOUT_TAG), 0)
    names = F.transform(tags, lambda tag: F.array_join(F.regexp_extract_all(tag, F.lit(LAYOUT_NAMES), 0), " "))
    return F.regexp_replace(F.array_join(F.array_distinct(names), ""), "[0-9]+", "0")


def _layout_places(rows: DataFrame) -> DataFrame:
    """(of, code, n, before, total) for each layout of hosts too large for one deduction:
    its pages, those of the host's layouts that sort before it, and all of the host."""
    host = Window.partitionBy("host")
    layouts = rows.groupBy("host", layout_of("source").alias("layout")).agg(F.count("*").alias("n"))
    return layouts.select(
        F.col("host").alias("of"), F.xxhash64("layout").alias("code"), "n",
        (F.sum("n").over(host.orderBy("layout").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
        F.sum("n").over(host).alias("total")).where(F.col("total") >= 2 * PAGES_PER_TEMPLATE)


def _part() -> Column:
    """The part of its host that a page belongs to.

    Each layout is cut by a hash into equal slices of at most half a part, and a slice
    goes where its middle lies.  So no slice is torn, every part has about half of
    ``PAGES_PER_TEMPLATE`` pages at least, and a small layout stays in one piece.
    """
    slices = F.ceil(F.col("n") * 2 / PAGES_PER_TEMPLATE)
    middle = F.col("before") + (F.floor(unit_hash(0, "key", "url") * slices) + 0.5) * F.col("n") / slices
    parts = F.floor(F.col("total") / PAGES_PER_TEMPLATE)
    return F.coalesce(F.floor(middle * parts / F.col("total")), F.lit(0))


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """(``key``, url, text, n_chars) for every row.

    Pages are grouped by host, and large hosts are cut into parts of about
    ``PAGES_PER_TEMPLATE`` pages whose layouts are alike.  Templates are deduced from all
    pages of a group and from those of each layout in it.  Groups of fewer than
    ``LEAST_PAGES`` different pages have no template and rely on markup alone.  Null
    and empty pages have an empty text; URLs without a host form one host.  Very long pages
    are read whole, in time that grows with their length.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), url_host(url).alias("host"),
                        F.coalesce(source, F.lit("")).alias("source"))
    # Written first, so that Spark knows its size and need not move pages to join it.
    places = materialize(_layout_places(rows))
    same = (F.col("host") == F.col("of")) & (F.xxhash64(layout_of("source")) == F.col("code"))
    # One key of both, since pages spread by host alone would leave a large host in one task.
    parted = rows.join(places, same, "left").select("key", "url", "source", F.concat_ws("/", _part(), "host").alias("group"))

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        read = [read_page(source) for source in group["source"]]
        texts = [main_text(page, template) for page, template in zip(read, layout_templates(read))]
        return pd.DataFrame({"key": group["key"], "url": group["url"], "text": texts, "n_chars": list(map(len, texts))})

    return parted.groupBy("group").applyInPandas(
        extract, "key bigint, url string, text string, n_chars bigint").withColumnRenamed("key", key)
