"""Main text of web pages, from flat text blocks.

A page is cut into blocks of text at its block-level tags. A decision tree says for
each block whether it belongs to the main text, from the number of words and the link
density of the block and its two neighbours, and from what its enclosing elements
are called. The tree is trained here on a small table of labelled blocks.

Pages are read whole, one by one, where they lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that stand inside a line of text; all others end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output
    picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page.
HIDDEN = set("""head title script style noscript template textarea select option button iframe object canvas svg audio
    video datalist""".split())
# Elements around a page's furniture.
FURNITURE = set("nav header footer aside form menu dialog fieldset".split())
# Elements that a new one of the same kind ends.
SIBLINGS = set("p li dt dd tr td th option".split())
# Words that name furniture, and those that only say which or where. A class, id or role names furniture if it is made of
# these words alone: "site-footer" does, "with-sidebar" and "tag-politics" tell something about the element they stand on.
FURNITURE_WORD = r"""(?:ads?|ads?by[a-z]*|advert[a-z]*|adbox|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|gdpr|notices?|alert|popup|
    modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|follow|related|recommended|trending|popular|
    more-?(?:stories|news)|sidebar|side-?bar|aside|widgets?|menu|nav[a-z]*|breadcrumbs?|pagination|pager|toolbar|footer|header|
    masthead|copyright|legal|disclaimer|comments?|commentlist|disqus|replies|reply|respond|discussion|reviews?|tags?|
    complementary|contentinfo|skip-?link|hidden|sr-only)"""
PLACE_WORD = r"""(?:site|page|global|main|top|bottom|left|right|upper|lower|primary|secondary|first|second|sticky|fixed|mobile|desktop|
    area|wrap|wrapper|container|box|bar|block|section|region|panel|column|col|row|inner|outer|group|module|unit|slot|list|items?|
    leaderboard|billboard|skyscraper|rectangle|tower|google|users?|readers?|visitors?|customers?|
    links?|buttons?|icons?|form|title|heading|text|body|content|post|posts|entry|article|articles|story|stories|media|the|by|\d+)"""
FURNITURE_NAMES = re.compile(rf"""(?:^|(?<=\s))(?:{PLACE_WORD}[_-]+)*{FURNITURE_WORD}(?:[_-]+(?:{FURNITURE_WORD}|{PLACE_WORD}))*
    (?=$|\s)""", re.I | re.X)
# Furniture beside an article, but as likely a topic of sections inside one.
TOPIC_NAMES = re.compile(r"(?:reviews?|legal|discussion|disclaimer|copyright|popular|trending|alert|notices?|search|social)", re.I)
# Whole names of the elements around the main text and its title; what else they are called does not make them furniture.
WRAPPER_NAMES = re.compile(r"""(?:^|(?<=\s))(?:h-?entry|article|post|entry|story|main|content|(?:main|page|site|post|entry|article|story)
    [_-]?(?:content|body|text)|(?:post|entry|article|story)[_-]?(?:header|heading|title)|body-?text)(?=$|\s)""", re.I | re.X)
MAIN_NAMES = re.compile(r"""(?:^|[\s_-])(?:article|article-?body|post|post-?(?:body|content)|entry|entry-?content|story|
    story-?body|main|content|body-?text)(?=$|[\s_-])""", re.I | re.X)


class Blocks(HTMLParser):
    """Flat blocks of a page: (text, words, linked words, in furniture, in main element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, int, int, int]] = []  # tag, hidden, furniture, main
        self.parts: list[str] = []
        self.links = self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in SIBLINGS:
            self.leave(tag, stop={"ul", "ol", "dl", "table", "select"} if tag != "p" else {"div", "article", "section", "td"})
        _, hidden, furniture, main = self.open[-1] if self.open else ("", 0, 0, 0)
        given = {k: v or "" for k, v in attrs}
        name = " ".join(given.get(k, "") for k in ("class", "id", "role"))
        hidden |= tag in HIDDEN or "hidden" in given or given.get("aria-hidden") == "true" \
            or "display:none" in given.get("style", "").replace(" ", "").lower()
        # The header of an article holds its title; that of a page does not.
        # Names on the page as a whole and on the main text's wrapper describe their layout or topic.
        furniture |= (tag in FURNITURE and not (tag == "header" and main)) \
            or (tag not in ("html", "body", "article") and not WRAPPER_NAMES.search(name)
                and any(not (main and TOPIC_NAMES.fullmatch(m[0])) for m in FURNITURE_NAMES.finditer(name)))
        furniture &= tag != "main"
        self.open.append((tag, hidden, furniture, main | (tag in ("article", "main") or bool(MAIN_NAMES.search(name)))))

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.end_block()
        self.leave(tag)

    def leave(self, tag, stop=frozenset()):
        """Ends the last open ``tag`` and what stands inside it, unless one of ``stop`` is nearer."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_data(self, data):
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        self.linked += self.links * len(data.split())

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            words = len(text.split(" "))
            _, _, furniture, main = self.open[-1] if self.open else ("", 0, 0, 0)
            self.blocks.append((text, words, min(self.linked, words), int(furniture), int(main)))
        self.parts, self.linked = [], 0


def page_blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


# ------------------------------------------------------------------ decision tree

# Kinds of blocks on made-up pages: least and most words, share of linked words, in furniture, in a main element, main text.
KINDS = """
menu       1   5  1.0 1 0 0
entry      1   5  1.0 0 0 0
notice     4 120  0.1 1 0 0
aside      4 120  0.0 0 0 0
advert     4 120  0.2 1 1 0
comment    1 200  0.0 1 1 0
title      1  14  0.0 0 1 1
text       1 300  0.0 0 1 1
sources    1 300  0.3 0 1 1
link       1  14  1.0 0 1 1
heading    1  14  0.0 0 0 1
plain     12 300  0.0 0 0 1
short      1  12  0.0 0 0 1
cited     12 300  0.2 0 0 1
teaser     4  16  1.0 0 0 0
foot       3  14  0.6 0 0 0
"""
# The blocks of each page in order; "text*9" stands for nine of them.
PAGES = """
menu*6 notice title text*12 notice*2
menu*4 title text*4 advert text*6 link text*3 comment*4 notice
notice menu*8 title*2 text*9 sources*2 link*3 notice*3
aside title text*15 aside*3 foot
entry*6 aside*2 title text*7 title text*7 teaser*4 foot*2
menu*3 text notice
entry*5 title link text*2 aside*4 teaser*3
title text*20 comment*9 notice
menu*5 aside title sources*8 text*4 advert*2 text*4 aside
entry*7 heading plain*12 teaser*5 foot*2
entry*4 heading plain*3 short plain*4 short*2 plain*5 foot*3
heading plain*9 cited*3 plain*2 teaser*6
menu*5 heading plain*2 cited plain*6 short plain*3 notice
entry*9 heading short*2 plain*7 cited*2 foot
notice*2 plain*6 short*3 plain*4 notice
heading plain*15
entry*3 heading plain cited*2 heading plain*4 heading plain*4 teaser*3 foot*4
menu*4 plain*2 notice*2
"""
# How often each page is made, with other numbers of words.
TIMES = 4


def labelled_blocks(kinds: str = KINDS, pages: str = PAGES, times: int = TIMES) -> list[np.ndarray]:
    """Per page, rows of words, linked words, in furniture, in a main element and main text.

    Short and long blocks are equally likely anywhere, so that no length next to a block speaks against it.
    """
    rng = np.random.default_rng(10)
    kind = {name: np.array(values, float) for name, *values in (line.split() for line in kinds.strip().split("\n"))}
    out = []
    for page in pages.strip().split("\n") * times:
        rows = []
        for name, _, count in (part.partition("*") for part in page.split()):
            least, most, linked, *marks = kind[name]
            for _ in range(int(count or 1)):
                words = round(np.exp(rng.uniform(np.log(least), np.log(most))))
                rows.append([words, round(words * linked), *marks])
        out.append(np.array(rows, float))
    return out


# Examples that each side of a split must have.
LEAF = 12
FEATURES = 9


def features(blocks: np.ndarray) -> np.ndarray:
    """Rows of words and link density of each block, the one before and the one after, and its two element marks.

    ``blocks`` has words, linked words, in furniture, in main element. The last
    feature is whether the page has a main element at all.
    """
    words, density = blocks[:, 0], blocks[:, 1] / np.maximum(blocks[:, 0], 1)
    around = [np.concatenate([[0.0], x, [0.0]]) for x in (words, density)]
    return np.column_stack([words, density, around[0][:-2], around[1][:-2], around[0][2:], around[1][2:],
                            blocks[:, 2], blocks[:, 3], np.full(len(blocks), blocks[:, 3].max(initial=0))])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | float:
    """A tree (feature, limit, at or below, above) by least Gini impurity; a leaf is the share of main text."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(labels) - 1e-9, None)
    for f in range(rows.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            if not LEAF <= low.sum() <= len(low) - LEAF:
                continue
            cost = sum(p.mean() * (1 - p.mean()) * len(p) for p in (labels[low], labels[~low]))
            if cost < best[0]:
                best = (cost, (f, float(limit), low))
    if best[1] is None:
        return share
    f, limit, low = best[1]
    return f, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def train(pages: list[np.ndarray] | None = None) -> tuple | float:
    """The tree for pages of labelled blocks, those above by default."""
    pages = labelled_blocks() if pages is None else pages
    return grow(np.concatenate([features(p[:, :4]) for p in pages]), np.concatenate([p[:, 4] for p in pages]))


def decide(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


def main_text(html: str, tree: tuple | float) -> str:
    """The page's main blocks in order, joined by empty lines; empty if there are none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    rows = features(np.array([b[1:] for b in blocks], float))
    return "\n\n".join(b[0] for b, row in zip(blocks, rows, strict=True) if decide(tree, row))


def extract(pages: DataFrame, html_col: str = "html", tree: tuple | float | None = None) -> DataFrame:
    """(row, text): each input row as a struct, so that no column name can clash, and its main text.

    A null or empty page has the empty text. Markup may be broken or cut off.
    """
    tree = train() if tree is None else tree

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = [main_text(h.as_py() or "", tree) for h in batch["html"]]
            yield pa.record_batch([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])

    whole = pages.select(F.struct(*[c for c in pages.columns if c != html_col]).alias("row"), F.col(html_col).alias("html"))
    return whole.mapInArrow(run, f"row {whole.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's main text."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
