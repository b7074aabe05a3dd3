"""Main text of web pages by removal of site templates.

Menus, notices, adverts and footers repeat over the pages of a site, so their
element subtrees do too.  Each page is parsed once into text blocks, and the
subtrees around each block are hashed, inside a marked article as well.  Spark
counts the hashes per host over different pages, and subtrees that recur are
deleted.  Hosts with few pages give no such evidence; there, elements are known by
their tag and class names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import stored

# Elements that never hold text to read.
SILENT = {"head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# Elements that stand beside the article.
BESIDE = {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
ARTICLE = {"article", "main"}
# Elements whose class names say nothing about their text.
WHOLE = {"html", "body", "article", "main"}
# Elements that group others.  Only these are boxes: a short paragraph can recur by chance.
BOXES = {"details", "div", "dl", "fieldset", "figure", "ol", "section", "table", "ul"}
# Words in class, id or role that name what stands beside an article.
WORDS_BESIDE = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sidebar signup social sponsored "
    "subscribe toolbar widget".split())
# Words that only say that something is a box.
WORDS_OF_BOXES = set("area bar block box buttons container content form inner item items label links list outer panel posts "
                     "section slot text unit wrap wrapper".split())
# Inside an article these name its own parts.
WORDS_OF_ARTICLES = {"banner", "header", "masthead"}
# Elements that do not end a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>script|style|textarea|title)\b[^>]*+(?:>.*?(?:</(?P=silent)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^\"'>]|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def names_beside(names: str, inside: bool) -> bool:
    """Whether class names, ids or roles say that an element stands beside the article.
    Inside an article the whole name must say so: "ad-box" does, "related-work" does not."""
    for name in names.lower().split():
        parts = set(re.split(r"[_-]+", name)) - {""}
        if not inside and parts & WORDS_BESIDE:
            return True
        if inside and parts & (WORDS_BESIDE - WORDS_OF_ARTICLES) and parts <= WORDS_BESIDE | WORDS_OF_BOXES:
            return True
    return False


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def page_blocks(page: str) -> tuple[int, list[tuple[str, list[int]]]]:
    """The page's own hash, and its text blocks in order, without those that stand
    beside the article: (text, hashes of the subtrees around it).

    Hashes of boxes are odd, others even.  A page with a marked article is known by
    the first line of it, so that versions of one article are one page."""
    texts: list[str] = []
    usable: list[bool] = []
    inner: list[bool] = []
    around: list[list[int]] = []
    words: list[str] = []
    articles = 0
    # Open elements: tag, name, first block, stands beside, in an article.
    stack: list[tuple[str, str, int, bool, bool]] = [("", "", 0, False, False)]
    # An inline element that stands beside the text, and how many of its kind are open in it.
    muted, depth = "", 0

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            texts.append(text)
            usable.append(not stack[-1][3])
            inner.append(stack[-1][4])
            around.append([])

    def close() -> None:
        tag, name, first, beside, inside = stack.pop()
        box = tag in BOXES
        if first < len(texts) and not beside and tag not in WHOLE and (box or not inside):
            tree = text_hash("\n".join([name, *texts[first:]])) & ~1 | box
            for i in range(first, len(texts)):
                around[i].append(tree)

    def names(rest: str) -> str:
        return " ".join(a or b or c for a, b, c in NAMES.findall(rest)) if rest else ""

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at and not muted:
            words.append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in INLINE or not tag:
            if tag == "br":
                words.append(" ")
            elif muted:
                depth += (-1 if found["end"] else 1) if tag == muted else 0
                muted = muted if depth else ""
            elif tag and not found["end"] and tag not in VOID and names_beside(names(found["rest"]), True):
                muted, depth = tag, 1
            continue
        muted = ""
        flush()
        if tag in VOID:
            continue
        if found["end"]:
            if any(e[0] == tag for e in reversed(stack)):
                while stack[-1][0] != tag:
                    close()
                flush()
                close()
            continue
        if tag == stack[-1][0] == "p":
            close()
        *_, beside, inside = stack[-1]
        named = names(found["rest"])
        if tag not in WHOLE:
            beside = beside or tag in SILENT or tag in BESIDE or tag == "header" and not inside or names_beside(named, inside)
        articles += tag == "article" and not inside
        stack.append((tag, f"{tag} {named}", len(texts), beside, inside or tag in ARTICLE))
    if not muted:
        words.append(html.unescape(page[at:]))
    flush()
    while len(stack) > 1:
        close()
    sizes = [0, 0]
    for text, good, inside in zip(texts, usable, inner):
        sizes[inside] += good * len(text)
    # Several articles with less text than the rest of the page are previews of other pages.
    marked = sizes[1] > 0 and (articles < 2 or sizes[1] >= sizes[0])
    previews = sizes[1] > 0 and not marked
    blocks = [(t, a) for t, u, i, a in zip(texts, usable, inner, around) if u and (i if marked else not (i and previews))]
    return text_hash(blocks[0][0] if marked else "\n".join(texts)), blocks


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html", least_pages: int = 5, least_share: float = 0.3) -> DataFrame:
    """The main text of every page: its blocks in page order, joined by line breaks.

    A box is a site template if it recurs on at least ``least_pages`` different pages
    of its host; a single paragraph outside an article must also be on ``least_share``
    of them.  Copies of a page and versions of an article count once.  Character
    references are decoded and white space inside a block becomes one space.

    Returns the id, the URL, ``text`` (empty if there is none) and ``n_chars``.
    A null or empty page gives an empty text.  A null URL has no host and so no
    templates.  Repeated rows give repeated results; other columns are ignored."""
    types = {c: pages.schema[c].dataType.simpleString() for c in (id_column, url_column)}

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [page_blocks(page or "") for page in batch.pop("html")]
            batch["page"] = [page for page, _ in parsed]
            batch["blocks"] = [[{"text": t, "around": a} for t, a in blocks] for _, blocks in parsed]
            yield batch

    host = F.lower(F.regexp_extract(F.col(url_column), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1))
    parsed = stored(
        pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.when(host != "", host).alias("host"),
                     F.monotonically_increasing_id().alias("row"), F.col(html_column).alias("html"))
        .mapInPandas(parse, f"id {types[id_column]}, url {types[url_column]}, host string, row long, page long, "
                            "blocks array<struct<text:string,around:array<long>>>"), "page-blocks")
    trees = parsed.where("host is not null").select(
        "host", "page", "row", F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("tree"))
    sizes = parsed.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    templates = (trees.select("host", "page", "tree").distinct().groupBy("host", "tree").agg(F.count("*").alias("seen"))
                 .where(F.col("seen") >= least_pages).join(sizes, "host")
                 .where((F.col("tree") % 2 != 0) | (F.col("seen") >= least_share * F.col("pages"))))
    # Stored, so that the planner knows their size: few are broadcast, many joined.
    templates = stored(templates.select("host", "tree"), "site-templates")
    found = stored(trees.join(templates, ["host", "tree"]).groupBy("row").agg(F.collect_set("tree").alias("templates")),
                   "templates-of-pages")
    deleted = F.coalesce("templates", F.array().cast("array<bigint>"))
    kept = F.filter("blocks", lambda b: ~F.arrays_overlap(b["around"], deleted))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return (parsed.join(found, "row", "left")
            .select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
