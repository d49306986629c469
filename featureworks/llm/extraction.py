"""Main text of web pages by two passes over their blocks.

The first pass settles blocks by their container, length, link density and density of stop words.
The second gives short or unclear blocks the label of the nearest settled neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that it for on was as with be by this are from at or an not have has but which
der die das und ist nicht mit von zu den ein eine im auf für sich des dem als auch wie bei sind
le la les de et un une des est que qui dans pour pas sur au avec ce il elle en du par plus sont
el los las y es se no una su con para del al lo como más pero sus
""".split())
#: Elements that start a new block, that never hold article text, and that have no end tag.
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead title tr ul head button select option label caption
""".split())
CHROME = frozenset("nav footer aside form dialog menu button select head title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies disqus footer login menu modal navbar navigation nav newsletter notice popup
promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget
""".split())
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
                 re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Ways to hide an element by a value, and the attribute that hides it by itself, looked for outside values.
HIDDEN = re.compile(r"""aria-hidden\s*=\s*["']?true|style\s*=\s*(?:"[^"]*|'[^']*|)display\s*:\s*none""", re.IGNORECASE)
HIDES = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.IGNORECASE)
VALUES = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
LETTERS = re.compile(r"[^\W\d_]+")
#: Words of a block long enough to judge, and share of stop words or link text that settles it.
LONG, DENSE, LINKED = 12, 0.2, 0.5


@dataclass
class Block:
    """Text of one block and where it stands.

    ``freed`` counts the wrappers named like furniture that an article or main element around the
    block stands in.
    """

    name: str
    article: bool
    chrome: int
    freed: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def named(attributes: str) -> set[str]:
    """Words in class, id and role."""
    return {w for m in NAMES.finditer(attributes) for w in re.split("[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())}


def is_hidden(attributes: str) -> bool:
    """Whether an element's attributes hide it; the word in a class or another value doesn't."""
    return bool(HIDDEN.search(attributes) or HIDES.search(attributes) and HIDES.search(VALUES.sub("=", attributes)))


def is_chrome(name: str, attributes: str, article: bool) -> int:
    """Whether an element holds page furniture: 2 by its tag or as hidden, 1 by its names alone, else 0."""
    if name in ("html", "body", "main", "article"):
        return 0
    if name in CHROME or (name == "header" and not article) or is_hidden(attributes):
        return 2
    words = named(attributes)
    return int(not words.isdisjoint(FURNITURE) or (not article and "header" in words))


def blocks(html: str) -> list[Block]:
    """Blocks in page order with their texts decoded and white space folded."""
    found: list[Block] = []
    stack = [("", False, 0, 0)]
    current, links, done = Block(*stack[0]), 0, 0

    def take(raw: str) -> None:
        if raw:
            text = unescape(raw)
            current.parts.append(text)
            current.linked += len(text) * bool(links)

    for tag in TAG.finditer(html):
        take(html[done:tag.start()])
        done = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            continue
        closing, attributes = bool(tag[2] or tag[5]), tag[4] or tag[7] or ""
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            current.parts.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and (name in BLOCKS or not any(s[0] in BLOCKS for s in stack[depth:])):
                del stack[depth:]
        elif name not in VOID:
            if name in BLOCKS and stack[-1][0] == "p" or stack[-1][0] == name in ("li", "td", "th", "tr", "dt", "dd", "option"):
                stack.pop()
            _, article, chrome, freed = stack[-1]
            if chrome == 1 and name in ("article", "main") and named(attributes).isdisjoint(FURNITURE):
                chrome, freed = 0, freed + 1
            article = article or name in ("article", "main")
            stack.append((name, article, max(chrome, is_chrome(name, attributes, article)), freed))
        if name in BLOCKS or stack[-1][1:] != (current.article, current.chrome, current.freed):
            found.append(current)
            current = Block(*stack[-1])
            links = links if name not in BLOCKS else 0
    take(html[done:])
    for block in [*found, current]:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in [*found, current] if block.text]


def settle(block: Block, known_language: bool) -> bool | None:
    """Whether a block is main text, or None if it is too short or unclear to tell.

    Stop words tell only where the page as a whole has as many as texts in their languages do.
    """
    if block.linked > LINKED * len(block.text):
        return None if block.article and block.name in HEADINGS else False
    words = LETTERS.findall(block.text.lower())
    if len(words) < LONG:
        return False if not block.article and block.text[0] == "©" else None
    if not known_language or sum(w in STOP_WORDS for w in words) >= DENSE * len(words):
        return True
    return None if block.article else False


def main_text(html: str | None) -> str:
    """Main text of a page, blocks joined by line feeds; empty if there is none.

    Page furniture never counts as a neighbour.  In a page with an ``article`` or ``main`` element,
    only blocks within it are main text, and its unclear blocks are left out only between two settled
    neighbours that are no main text.  Such elements in a wrapper named like page furniture may be the
    article of a page or teasers beside it: the depth of such wrappers with the most text counts.
    """
    own = [block for block in blocks(html or "") if not block.chrome]
    if any(block.article for block in own):
        sizes = Counter()
        for block in own:
            sizes[block.freed] += len(block.text) * block.article
        depth = min(sizes, key=lambda d: (-sizes[d], d))
        own = [block for block in own if block.article and block.freed == depth]
    words = [w for block in own for w in LETTERS.findall(block.text.lower())]
    common = sum(w in STOP_WORDS for w in words) >= max(1, DENSE * len(words))
    labels = [settle(block, common) for block in own]
    before, last = [], None
    for i, label in enumerate(labels):
        last = i if label is not None else last
        before.append(last)
    after, last = [None] * len(own), None
    for i in range(len(own) - 1, -1, -1):
        last = i if labels[i] is not None else last
        after[i] = last
    kept = []
    for i, block in enumerate(own):
        near = [j for j in (after[i], before[i]) if j is not None]
        if labels[i] is None and block.article:
            keep = len(near) < 2 or any(labels[j] for j in near)
        else:
            keep = bool(near) and labels[min(near, key=lambda j: abs(j - i))]
        if keep:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, *, html_col: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``result`` (replaced if it exists).

    Null and empty pages have an empty text; repeated rows stay; an empty table stays empty.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)
    return pages.withColumn(result, extract(F.col(html_col)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return (extract_text(pages)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
