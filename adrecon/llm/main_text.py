"""The main text of web pages, without what a site repeats around it.

Markup settles most of a page: what lies in an article is its text, and menus,
headers, footers, adverts and the like are not.  For the rest the pages of a
host are compared.  Their word streams are put in suffix order by the first
words of every suffix; suffixes that begin alike on different pages are a long
repeated substring, and words covered by substrings that a good part of the
host's pages repeat are boilerplate.  The runs between them stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.tables import BROADCAST_ROWS, written
from adrecon.session import materialize, ship_package

#: Words that a repeated substring has at least; a shorter block counts as a whole.
LEAST_WORDS = 8

#: Boilerplate is on at least so many different pages of a host and on this share of them; quotations are on fewer.
LEAST_PAGES = 3
LEAST_SHARE = 0.25

#: An attribute's value.  A quote opens a string only right after the equals sign; elsewhere it is a character like others.
_VALUE = r"""\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|={_VALUE}|=)*+)>""", re.S)
_ATTRIBUTE = re.compile(rf"""([^\s=/>]++)(?:\s*+=({_VALUE}))?+""")

_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe"}
_AROUND = {"nav", "aside", "form", "footer", "menu", "dialog", "button", "select", "svg"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "track", "embed", "area", "base", "col"}
_BLOCK = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "td", "th", "caption",
          "thead", "tbody", "tfoot", "section", "article", "main", "header", "blockquote", "pre", "figure", "figcaption", "address",
          "hr", "body", "html", "details", "summary", "fieldset", "center", "head", *_AROUND}

_CELLS = {"td", "th", "caption"}
_ROWS = {"tr", *_CELLS}
#: Elements without an end tag of their own: which of them a start tag ends, and what they can't reach beyond.
_ENDS = {
    "li": ({"li"}, _BLOCK - {"li", "address", "div", "p"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _BLOCK - {"dt", "dd", "address", "div", "p"})),
    **dict.fromkeys(("td", "th"), (_CELLS, {"table"})), "tr": (_ROWS, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", *_ROWS}, {"table"})),
}
_TABLE_PARTS = {"table", "thead", "tbody", "tfoot", *_ROWS}
_NOT_P = _BLOCK - {"p"}
_BLOCK_OR_PAGE = {"", *_BLOCK}

#: Words in a class, id or role that mark an element as something other than the article.
_AROUND_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsbygoogle", "banner", "sponsor", "sponsored", "promo",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "sidebar", "menu", "nav", "navbar",
    "navigation", "breadcrumb", "breadcrumbs", "comment", "comments", "respond", "disqus", "newsletter", "subscribe", "signup",
    "share", "sharing", "social", "related", "recommended", "popup", "modal", "footer", "masthead", "toolbar", "pagination",
    "complementary", "contentinfo", "search",
}

#: With one of these a class tells of the page's state, as in "no-sidebar" and "comments-open", not what the element is.
_STATES = {"no", "not", "has", "have", "with", "without", "open", "opened", "closed", "enabled", "disabled"}

#: Words that say which part of such an element a name means, as in "share-buttons" and "comment-list".
_PART_NAMES = {
    "area", "bar", "block", "box", "button", "buttons", "container", "content", "form", "group", "icons", "inner", "item", "items",
    "label", "link", "links", "list", "media", "post", "posts", "article", "articles", "section", "slot", "stories", "title", "unit",
    "widget", "wrap", "wrapper",
}

ARTICLE, MAIN, OPEN, AROUND = "article", "main", "open", "around"


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """The page's blocks in order, each as article text, open text (markup doesn't tell) or what lies around it."""
    blocks: list[tuple[str, tuple[int, ...], str]] = []
    pieces: list[str] = []
    html, at = html or "", 0
    # Open elements: name, kind of their text, and the numbers of the elements around the article that they lie in.
    elements: list[tuple[str, str, tuple[int, ...]]] = [("", OPEN, ())]
    marks: list[str] = []
    titled: set[int] = set()

    def close_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append((*elements[-1][1:], text))

    def end(names: set[str], beyond: set[str]) -> None:
        """End the outermost open element of these names, and all in it, without leaving one of ``beyond``."""
        found = 0
        for i in range(len(elements) - 1, 0, -1):
            if elements[i][0] in names:
                found = i
            elif elements[i][0] in beyond:
                break
        if found:
            del elements[found:]

    while tag := _TAG.search(html, at):
        if tag.start() > at:
            pieces.append(unescape(html[at:tag.start()]))
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in _RAW and not closing:
            ending = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = ending.end() if ending else len(html)
            continue
        marked = not closing and (name in _AROUND or name == "header" and elements[-1][1] != ARTICLE or _marked_around(name, tag[3], elements[-1][1] == ARTICLE))
        if name in _BLOCK or marked:
            close_block()
        elif name == "br":
            pieces.append(" ")
        if closing:
            beyond = {"table"} if name in _TABLE_PARTS else {"ul", "ol", "table", *_CELLS} if name == "li" else \
                {"table", *_CELLS} if name in _BLOCK else _BLOCK
            for i in range(len(elements) - 1, 0, -1):
                if elements[i][0] == name:
                    if elements[-1][1:] != elements[i - 1][1:]:
                        close_block()
                    del elements[i:]
                    break
                if elements[i][0] in beyond:
                    break
            continue
        if name in _ENDS:
            end(*_ENDS[name])
        if name in _BLOCK:
            end({"p"}, _NOT_P)
        elif not marked and elements[-1][0] in _BLOCK_OR_PAGE:
            continue  # inline elements count only if they are marked or inside such a one
        if name in _VOID or tag[3].endswith("/"):
            continue
        _, kind, around = elements[-1]
        if marked:
            around = (*around, len(marks))
            marks.append(name if name in _AROUND or name == "header" else "named")
        elif name == "article":
            kind = ARTICLE
        elif name == "main":
            # The standard allows it in none of the elements around an article, so those lack their end tags or wrap the page.
            kind, around = (kind, around) if kind == ARTICLE else (MAIN, ())
        elif name == "h1":
            titled.update(around)
        elements.append((name, kind, around))
    pieces.append(unescape(html[at:]))
    close_block()
    return _settle(blocks, marks, titled)


def _settle(blocks: list[tuple[str, tuple[int, ...], str]], marks: list[str], titled: set[int]) -> list[tuple[str, str]]:
    """Tell the article from the rest, now that the whole page is known.

    ``marks`` has the elements around the article, a tag or "named" for each,
    and ``titled`` those of them with a heading of the first rank inside.
    """
    size = lambda chosen: sum(text.count(" ") + 1 for *_, text in chosen)
    if any(around for _, around, _ in blocks):
        inside = [0] * len(marks)
        for _, around, text in blocks:
            for i in around:
                inside[i] += text.count(" ") + 1
        half = size(blocks) / 2
        for i, mark in enumerate(marks):
            # A form or named element with most of the page inside is wrapped about the page, not placed around the article.
            if inside[i] > half and (mark == "form" or mark == "named" and (i in titled or all(around for _, around, _ in blocks))):
                blocks = [(kind, tuple(a for a in around if a != i), text) for kind, around, text in blocks]
    plain = {kind for kind, around, _ in blocks if not around}
    # Without an article the main element is it.  Where there is either, the rest lies around it.
    text_kind, depth = next((kind for kind in (ARTICLE, MAIN) if kind in plain), OPEN), 0
    if text_kind == OPEN:
        # An article inside another kind of element is the page's, unless it is a teaser beside a longer text.
        inner = [b for b in blocks if b[0] == ARTICLE and (not plain or all(marks[a] in ("form", "named") for a in b[1]))]
        if inner:
            least = min(len(around) for _, around, _ in inner)
            if size(b for b in inner if len(b[1]) == least) > size(b for b in blocks if not b[1]):
                text_kind, depth = ARTICLE, least
    shown = OPEN if text_kind == OPEN else ARTICLE
    return [(shown if kind == text_kind and len(around) == depth else AROUND, text) for kind, around, text in blocks]


def _marked_around(name: str, attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that the element isn't the article's.

    One word of a name is enough outside an article.  Inside one the whole name must say so: "search-results" may be its subject.
    """
    if name in ("html", "body", "main", "article") or "=" not in attributes:
        return False
    for attribute, value in _ATTRIBUTE.findall(attributes):
        if attribute.lower() not in ("class", "id", "role"):
            continue
        for given in value.strip().strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z0-9]+", given) if w and not w.isdigit()}
            if words & _AROUND_NAMES and not words & _STATES and (not in_article or words <= _AROUND_NAMES | _PART_NAMES):
                return True
    return False


def _suffixes(words: list[str]) -> list[int]:
    """A hash of the first words of each suffix that is long enough; of the whole block if none is."""
    from xxhash import xxh64_intdigest

    return [xxh64_intdigest(" ".join(words[i:i + LEAST_WORDS])) - 2**63 for i in range(max(1, len(words) - LEAST_WORDS + 1))]


def _content(blocks: list[tuple[str, str]]) -> int:
    """A hash of the page's own text: pages that differ only in what lies around it are copies of one."""
    from xxhash import xxh64_intdigest

    own = [text for kind, text in blocks if kind != AROUND] or [text for _, text in blocks]
    return xxh64_intdigest("\n".join(own)) - 2**63


def main_text_of(html: str | None, repeated: set[int]) -> str:
    """Article blocks, and open blocks without the words that repeated substrings cover."""
    kept = []
    for kind, text in page_blocks(html):
        if kind == OPEN and repeated:
            words = text.split(" ")
            covered = [False] * len(words)
            for i, suffix in enumerate(_suffixes(words)):
                if suffix in repeated:
                    covered[i:i + LEAST_WORDS] = [True] * len(covered[i:i + LEAST_WORDS])
            text = " ".join(w for w, gone in zip(words, covered, strict=True) if not gone)
        if kind != AROUND and text:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url and ``text``, its blocks with an empty line between them.

    A null page counts as empty and has an empty text.  Rows that repeat id,
    url and page are one page, and pages with the same text of their own count
    as one, so they don't make each other boilerplate.  Pages without a url are
    compared with each other.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"),
                        F.xxhash64(id_col, url_col, html_col).alias("page"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [(host.as_py(), _content(blocks), int(any(kind == OPEN for kind, _ in blocks)))
                     for host, html in zip(*rows.columns, strict=True) if (blocks := page_blocks(html.as_py()))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["host", "content", "open"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [(host.as_py(), page.as_py(), content, suffix, int(kind == OPEN))
                     for host, page, html in zip(*rows.columns, strict=True)
                     for blocks in [page_blocks(html.as_py())] for content in [_content(blocks)]
                     for kind, text in blocks if kind != ARTICLE
                     for suffix in _suffixes(text.split(" "))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)],
                                                 names=["host", "page", "content", "suffix", "open"])

    # Only hosts with open text need comparing.  Their different pages are counted, all of them and those with open text.
    least = lambda count: F.greatest(F.lit(LEAST_PAGES), F.ceil(count * F.lit(LEAST_SHARE)))
    compared, n = written(spark, rows.select("host", "html").mapInArrow(outline, "host string, content long, open long")
                          .groupBy("host", "content").agg(F.max("open").alias("open"))
                          .groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("open").alias("open_pages"))
                          .where(f"open_pages > 0 and pages >= {LEAST_PAGES}")
                          .select(F.col("host").alias("of_host"), least(F.col("pages")).alias("least"),
                                  least(F.col("open_pages")).alias("least_open")), "compared-hosts")
    on_host = F.col("host") == F.col("of_host")
    by_page = None
    if n:
        streams = materialize(spark, rows.select("host", "page", "html").join(compared, on_host, "left_semi").mapInArrow(
            suffixes, "host string, page long, content long, suffix long, open long"), "suffixes")
        repeated = streams.groupBy("host", "suffix", "content").agg(F.max("open").alias("open")) \
            .groupBy("host", "suffix").agg(F.count(F.lit(1)).alias("on"), F.sum("open").alias("on_open")) \
            .join(compared, on_host).where("on_open > 0 and (`on` >= least or on_open >= least_open)").select("host", "suffix")
        covered = materialize(spark, streams.where("open = 1").select("host", "page", "suffix").distinct()
                              .join(repeated, ["host", "suffix"]).select("page", "suffix"), "repeated-suffixes")
        by_page = covered.groupBy(F.col("page").alias("of_page")).agg(F.collect_list("suffix").alias("repeated"))
        if covered.count() <= BROADCAST_ROWS:
            by_page = F.broadcast(by_page)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [main_text_of(html.as_py(), set(repeated.as_py() or ()))
                     for html, repeated in zip(rows.column(2), rows.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    joined = rows.withColumn("repeated", F.lit(None).cast("array<long>")) if by_page is None else \
        rows.join(by_page, rows["page"] == by_page["of_page"], "left")
    joined = joined.select("id", "url", "html", "repeated")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
