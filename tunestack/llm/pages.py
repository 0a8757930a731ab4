"""Main text of web pages, by paths that the pages of a host agree on.

Each page's containers are scored by the running text directly below them.  The
best one is widened to the article around it, so that titles, introductions and
text beside a large table cell belong to it too.  Its path (tags with their
classes, without numbers) is the page's vote, and for each host Spark counts the
votes.  Then every page is read again, below
the container of its host's winning path; a page without one uses its own best.

Navigation, headers and footers of pages, side bars, notices, adverts, forms,
scripts, styles and comments are left out, by tag or by a word of the class or
id.  Blocks such as paragraphs, headings and list items are lines of the text.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
_ATTR = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("article main section div td body".split())
BLOCKS = CONTAINERS | set("html head title p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr th caption blockquote "
                          "pre figure figcaption address details summary hr nav header footer aside form fieldset".split())
LEFT_OUT = set("head title nav footer aside form button select option iframe object dialog menu".split())
LEFT_OUT_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# An open element of the first kind ends where one of the second kind starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def _classes(attrs: str) -> tuple[str, bool]:
    """The general form of the classes, and whether the element is to be left out."""
    classes, words, hidden = "", set(), False
    for name, *values in _ATTR.findall(attrs):
        value = "".join(values).lower()
        hidden |= name.lower() == "hidden"
        words.update(re.split(r"[^a-z]+", value))
        if name.lower() == "class":
            classes = "".join("." + c for c in sorted({re.sub(r"\d+", "", c) for c in value.split()}))
    return classes, hidden or not words.isdisjoint(LEFT_OUT_WORDS)


def read_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """(open containers, text, characters in links) of every block of a page that is not left out.

    A container is given by its path and, after a space, its number on the page.
    """
    out, text, linked = [], [], 0
    stack: list[tuple[str, bool, bool]] = []  # tag, left out, container
    inside: list[str] = []
    path: list[str] = []
    at = opened = 0

    def close_block():
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            out.append((tuple(inside), line, linked))
        text.clear()
        linked = 0

    def pop():
        _, _, container = stack.pop()
        path.pop()
        if container:
            inside.pop()

    page = page or ""
    for token in [*_TOKEN.finditer(page), None]:
        start = token.start() if token else len(page)
        if start > at and not (stack and stack[-1][1]):
            text.append(page[at:start])
            if any(tag == "a" for tag, _, _ in stack[-3:]):
                linked += start - at
        if token is None:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        if tag == "br":
            text.append(" ")
        if token["end"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            while depth is not None and len(stack) > depth:
                pop()
        elif tag not in VOID:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in CONTAINERS or tag in ENDED_BY.get(stack[k][0], ())), None)
            if depth is not None and tag in ENDED_BY.get(stack[depth][0], ()) and (stack[depth][0] not in CONTAINERS or stack[depth][0] == "td"):
                while len(stack) > depth:
                    pop()
            classes, unwanted = _classes(token["attrs"]) if token["attrs"] else ("", False)
            whole_page = tag in ("html", "body")
            # The header of an article holds its title; that of a page does not.
            unwanted = tag in LEFT_OUT or (unwanted and not whole_page) or (tag == "header" and not any(t in ("article", "main") for t, _, _ in stack))
            path.append(tag + classes)
            container = tag in CONTAINERS
            if container:
                opened += 1
                inside.append(">".join(p for p in path if p.split(".")[0] in CONTAINERS) + f" {opened}")
            stack.append((tag, unwanted or bool(stack and stack[-1][1]), container))
    close_block()
    return out


def best_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> str | None:
    """The container with the most running text: all of it directly below, half a level up, and so on."""
    score: dict[str, float] = {}
    for inside, line, linked in blocks:
        for level, container in enumerate(reversed(inside)):
            score[container] = score.get(container, 0) + (len(line) - min(linked, len(line))) / 2 ** level
    return max(score, key=lambda c: (score[c], c)) if score else None


def main_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> str | None:
    """The best container, widened to the highest one around it that adds no lines of links.

    An article around it, or else a main element, is taken whole; the page's body never is.
    """
    best = best_container(blocks)
    if best is None:
        return None
    around = next(inside[:inside.index(best) + 1] for inside, _, _ in blocks if best in inside)
    tags = [c.rpartition(" ")[0].rpartition(">")[2].partition(".")[0] for c in around]
    at = next((tags.index(tag) for tag in ("article", "main") if tag in tags), len(tags) - 1)
    while at and tags[at - 1] != "body":
        added = [(line, linked) for inside, line, linked in blocks if around[at - 1] in inside and around[at] not in inside]
        if any(2 * linked > len(line) for line, linked in added):
            break
        at -= 1
    return around[at]


def main_text(page: str | None, path: str | None) -> str:
    """The page's lines below the containers with this path, or else below its own main one."""
    blocks = read_blocks(page)
    lines = [line for inside, line, _ in blocks if any(c.rpartition(" ")[0] == path for c in inside)]
    if not lines:
        best = main_container(blocks)
        lines = [line for inside, line, _ in blocks if best in inside or not best]
    return "\n".join(lines)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) and the column ``text``; a null page has an empty text.

    Pages without a host in their url count as one host.  Among paths with
    equal votes the first in the alphabet wins.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    @F.pandas_udf("string")
    def vote(htmls: pd.Series) -> pd.Series:
        best = (main_container(read_blocks(page)) for page in htmls)
        return pd.Series([b and b.rpartition(" ")[0] for b in best], dtype=object)

    votes = pages.select(host.alias("site"), vote("html").alias("path")).where("path is not null").groupBy("site", "path").count()
    winners = stored(votes.groupBy("site").agg(F.min_by("path", F.struct(-F.col("count"), "path")).alias("site_path")), "host-paths")

    @F.pandas_udf("string")
    def text(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, path) for page, path in zip(htmls, paths)], dtype=object)

    return (pages.join(winners, host == winners["site"], "left").withColumn("text", text("html", "site_path"))
            .select(*[c for c in pages.columns if c != "text"], "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
