"""Main text of web pages, with a suffix array per host to find boilerplate.

A page is cut into blocks in page order. Markup that says what it is goes first: menus, headers,
footers, sidebars, forms, notices, adverts and comments are dropped, and a page with an article or
main element keeps only what lies in it. Then the pages of a host decide together on all blocks
that are left. Their word streams are concatenated, a suffix array sorts all positions, and
neighbouring suffixes from distinct pages that share a run of words mark that run as repeated.
Blocks mostly covered by runs that recur over enough of the pages are boilerplate; all others stay.

Articles quote and share passages, so within an article or main element only what recurs on nearly
every page of the host goes, and only if it is the smaller part of the page: near copies of an
article keep their text. Elsewhere a good part of the pages is enough. Pages with and without such
an element are compared apart. Pages with the same blocks count as one, so copies keep their text.

Hosts of any size are handled: their pages are dealt over groups of about
``GROUP_PAGES``, each with a suffix array of its own, as boilerplate recurs in
every group. A null or empty page has an empty text. Character references are decoded, white
space inside a block becomes one space, and blocks are joined by line feeds.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import sized
from .urls import host_of

GROUP_PAGES = 400
# A repeated run has at least so many words, on at least so many pages and this share of the group's.
RUN_WORDS, RUN_PAGES, RUN_SHARE = 4, 3, 0.1
# The same for runs within article and main elements.
ARTICLE_RUN_PAGES, ARTICLE_RUN_SHARE = 10, 0.8

# A comment, an element whose content is no text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title|math|object|canvas)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S | re.I)
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTENT = {"article", "main"}
DROPPED = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
# Closed by the next element of their kind or by the end of their parent.
OPTIONAL_END = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody"}
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|newsletter|subscribe|popup|modal|"
    r"nav|navigation|navbar|menu|breadcrumbs?|sidebar|footer|site-header|page-header|masthead|contentinfo|complementary|"
    r"comments?|comment-list|disqus|replies|share|sharing|social|related|recommended|search|login|signup|pagination)"
    r"(?:$|[\s_-])", re.I)

KEPT, UNSURE = 1, 0


def blocks_of(page: str) -> list[tuple[int, str]]:
    """(KEPT or UNSURE, text) of each block that the markup doesn't drop.

    If the page has an article or main element, only blocks within such elements
    are returned. Elements left open end with the page.
    """
    out: list[tuple[int, str]] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # name, whether dropped, whether content
    dropped = content = False
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((KEPT if content else UNSURE, text))
        parts.clear()

    for m in MARKUP.finditer(page):
        if not dropped:
            parts.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE and name != "a" and not NAMES.search(m[4]):
            continue
        if name not in INLINE:
            end_block()
        if m[2]:
            if any(name == o[0] for o in open_):
                if name in INLINE:
                    if open_[-1][0] != name:
                        continue
                    if open_[-1][1] and not (len(open_) > 1 and open_[-2][1]):
                        parts.append(" ")
                while open_.pop()[0] != name:
                    pass
        elif name not in VOID and not m[0].endswith("/>"):
            if name in OPTIONAL_END and open_ and open_[-1][0] == name:
                open_.pop()
            above = open_[-1] if open_ else ("", False, False)
            names = " ".join(filter(None, (x for found in NAMES.findall(m[4]) for x in found))) if m[4] else ""
            header = name == "header" and not above[2]
            drops = above[1] or name in DROPPED or header or bool(
                names and name not in CONTENT and name not in ("html", "body") and DROPPED_NAMES.search(names))
            open_.append((name, drops, above[2] or name in CONTENT))
        dropped, content = open_[-1][1:] if open_ else (False, False)
    if not dropped:
        parts.append(page[at:])
    end_block()
    return [b for b in out if b[0] == KEPT] if any(kind == KEPT for kind, _ in out) else out


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Positions in the order of the token streams that start there, by doubling the compared length."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        following = np.full(len(rank), -1, np.int64)
        following[:-step] = rank[step:]
        order = np.lexsort((following, rank))
        a, b = rank[order], following[order]
        new = np.concatenate([[0], np.cumsum((a[1:] != a[:-1]) | (b[1:] != b[:-1]))])
        rank[order] = new
        step *= 2
        if new[-1] == len(rank) - 1 or step >= len(rank):
            return order


def repeated(tokens: np.ndarray, page: np.ndarray, pages: int, least: float) -> np.ndarray:
    """For each token, whether a run of words around it recurs on at least ``least`` distinct pages."""
    covered = np.zeros(len(tokens) + 1, np.int64)
    if len(tokens) > RUN_WORDS:
        order = suffix_array(tokens)
        order = order[order <= len(tokens) - RUN_WORDS]
        same = np.ones(len(order) - 1, bool)
        for k in range(RUN_WORDS):
            same &= tokens[order[1:] + k] == tokens[order[:-1] + k]
        run = np.concatenate([[0], np.cumsum(~same)])
        distinct = np.unique(run * (pages + 1) + page[order]) // (pages + 1)
        often = np.bincount(distinct, minlength=run[-1] + 1) >= least
        starts = order[often[run]]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + RUN_WORDS, -1)
    return np.cumsum(covered)[:-1] > 0


def keep_unique_blocks(pages: pd.Series, article: bool) -> list[str]:
    """Texts of pages (their blocks) of one host without the blocks that recur on pages with other contents."""
    copies = pages.map(tuple)
    contents = copies.unique()
    ids: dict[str, int] = {}
    tokens, page, block = [], [], []
    for p, blocks in enumerate(contents):
        for b, text in enumerate(blocks):
            words = [ids.setdefault(w, len(ids)) for w in text.split()]
            # A separator of its own ends every block, so that no run crosses it.
            tokens += [*words, -1 - len(tokens)]
            page += [p] * (len(words) + 1)
            block += [b] * (len(words) + 1)
    tokens, page, block = (np.array(x, np.int64) for x in (tokens, page, block))
    least, share = (ARTICLE_RUN_PAGES, ARTICLE_RUN_SHARE) if article else (RUN_PAGES, RUN_SHARE)
    again = repeated(tokens, page, len(contents), max(least, share * len(contents))) | (tokens < 0)
    texts = {}
    cuts = np.searchsorted(page, np.arange(len(contents) + 1))
    for p, blocks in enumerate(contents):
        at = slice(cuts[p], cuts[p + 1])
        unique = np.bincount(block[at][~again[at]], minlength=len(blocks))
        size = np.bincount(block[at], minlength=len(blocks)) - 1
        kept = 2 * unique > size
        if article and 2 * size[kept].sum() <= size.sum():
            kept[:] = True
        texts[blocks] = "\n".join(t for t, k in zip(blocks, kept) if k)
    return [texts[blocks] for blocks in copies]


def host_texts(group: pd.DataFrame) -> pd.DataFrame:
    """(id, url, text) of pages (id, url, article, blocks) of one host."""
    return pd.concat([part[["id", "url"]].assign(text=keep_unique_blocks(part["blocks"], bool(article)))
                      for article, part in group.groupby("article")])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, text) of every page."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks_of(page or "") for page in batch["html"]]
            yield batch[["id", "url", "host", "part"]].assign(
                article=[bool(b) and b[0][0] == KEPT for b in found], blocks=[[t for _, t in b] for b in found])

    each = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.coalesce(host_of(F.col(url_col)), F.lit("")).alias("host"))
    large = each.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups")).where("groups > 1")
    dealt = each.join(sized(large), "host", "left").withColumn("part", F.pmod(F.xxhash64("id", "url"), F.coalesce("groups", F.lit(1))))
    texts = (dealt.select("id", "url", "html", "host", "part")
             .mapInPandas(cut, "id long, url string, host string, part long, article boolean, blocks array<string>")
             .groupBy("host", "part").applyInPandas(host_texts, "id long, url string, text string"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
