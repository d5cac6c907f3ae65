"""Main text of web pages by removing what a site repeats.

Each page is read once into its pieces of text and the hashes of its element
subtrees. Spark counts the hashes per host; subtrees that recur on most pages of
a host are template and go. What a template check cannot see, such as reader
comments or the boilerplate of a host with few pages, goes by tag and by words
in class, id and role.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scanpanel.llm.links import sized
from scanpanel.llm.url_trust import address_parts
from scanpanel.plans.common import cut_lineage, materialize, run_folder

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^>]*\Z""",
    re.S,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
ENDED_BY = {"li": "li", "p": "p", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd", "option": "option"}
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split()
)
# Words in class, id or role that name something other than the article.
BOILERPLATE = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus footer
    gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related respond share sharing sidebar
    skip social sponsor sponsored subscribe toolbar widget complementary contentinfo""".split()
)
WHOLE = frozenset(["html", "body", "article", "main"])
KEPT, OUTSIDE, GONE = 2, 1, 0  # in an article or main element; elsewhere; boilerplate by its element


def is_boilerplate(tag: str, rest: str, in_article: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    for name, value in ATTRIBUTE.findall(rest) if rest else ():
        value = value.strip("\"'").lower()
        if name.lower() in ("class", "id", "role") and tag not in WHOLE - {"article"}:
            if BOILERPLATE.intersection(re.split(r"[^a-z0-9]+", value)):
                return True
        elif (name.lower() == "hidden" and value != "false") or (name.lower() == "aria-hidden" and value == "true"):
            return True
        elif name.lower() == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def read_page(source: str) -> tuple[list[str], list[int], list[tuple[int, int, int]]]:
    """Pieces of text, the state of each, and (subtree hash, first piece, end piece) of each element with text.

    A piece that begins a new block starts with a line break.
    """
    pieces, states, subtrees = [], [], []
    stack = [["", OUTSIDE, 0, []]]  # tag, state, first piece, hashes of what it holds
    fresh = True

    def text(value: str) -> None:
        nonlocal fresh
        if value:
            value = html.unescape(value)
            pieces.append("\n" + value if fresh else value)
            states.append(stack[-1][1])
            if value.strip():
                stack[-1][3].append(xxh64_intdigest(" ".join(value.split())))
            fresh = False

    def close() -> None:
        tag, _, first, held = stack.pop()
        if held:
            digest = xxh64_intdigest(f"{tag} {held}") - (1 << 63)
            if tag not in INLINE:  # a word in bold may well recur
                subtrees.append((digest, first, len(pieces)))
            stack[-1][3].append(digest)

    at = 0
    while found := MARKUP.search(source, at):
        text(source[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        fresh = fresh or tag not in INLINE
        if found["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            while depth and len(stack) > depth:
                close()
            continue
        ended = ENDED_BY.get(tag, "p" if tag in BLOCKS_END_P else "").split()
        while len(stack) > 1 and (stack[-1][0] in ended or (stack[-1][0] in INLINE and ended and any(e[0] in ended for e in stack[-8:]))):
            close()
        if tag in VOID or found["rest"].endswith("/") and tag not in RAW:
            continue
        state = stack[-1][1]
        if state and is_boilerplate(tag, found["rest"], state == KEPT):
            state = GONE
        elif state and (tag in ("article", "main") or re.search(r"""role\s*=\s*["']?main\b""", found["rest"])):
            state = KEPT
        stack.append([tag, state, len(pieces), []])
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(source, at)
            stop = end.start() if end else len(source)
            text(source[at:stop])
            at = stop
    text(source[at:])
    while len(stack) > 1:
        close()
    return pieces, states, subtrees


SUBTREES = "array<struct<hash:long,first:int,last:int>>"
SUBTREE = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, states, subtrees = [], [], []
        for source in batch.column("html"):
            page = read_page(source.as_py() or "")
            pieces.append(page[0])
            states.append(page[1])
            subtrees.append([dict(zip(("hash", "first", "last"), s, strict=True)) for s in page[2]])
        arrays = [pa.array(pieces, pa.list_(pa.string())), pa.array(states, pa.list_(pa.int32())), pa.array(subtrees, pa.list_(SUBTREE))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "url", "site")), *arrays], ["id", "url", "site", "pieces", "states", "subtrees"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for pieces, states, template in zip(*(batch.column(c).to_pylist() for c in ("pieces", "states", "template")), strict=True):
            wanted = max(states, default=OUTSIDE)
            kept = [s == wanted and s != GONE for s in states]
            for subtree in template or ():
                kept[subtree["first"] : subtree["last"]] = [False] * (subtree["last"] - subtree["first"])
            texts.append(" ".join("".join(p if k else "\n" for p, k in zip(pieces, kept, strict=True)).split()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_pages: int = 10,
    min_share: float = 0.5,
) -> DataFrame:
    """Article text of each page row: id, url and text.

    A subtree is template if it recurs on at least ``min_pages`` pages of its
    host and on more than ``min_share`` of them. If a page has an article or main
    element, only text inside it counts. Blocks are joined by one space, white
    space within a block becomes one space, and character references are decoded.

    Null and empty pages have empty text. Pages without a host share the empty
    one. Repeated rows each get their row; other columns are ignored.
    """
    spark = pages.sparkSession
    host, _ = address_parts(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.xxhash64(host).alias("site"), F.col(html_column).alias("html"))
    none = F.array()
    shape = rows.select("id", "url", "site", none.cast("array<string>").alias("pieces"), none.cast("array<int>").alias("states"), none.cast(SUBTREES).alias("subtrees"))
    read = materialize(spark, rows.mapInArrow(_read, shape.schema), run_folder(spark, "main_text"))
    sizes = read.groupBy("site").agg(F.count("*").alias("n_pages"))
    seen = read.select("site", F.explode(F.array_distinct("subtrees.hash")).alias("hash")).groupBy("site", "hash").agg(F.count("*").alias("n"))
    recurring = seen.where(F.col("n") >= min_pages).join(sizes, "site").where(F.col("n") > F.col("n_pages") * min_share)
    by_site = cut_lineage(recurring.groupBy("site").agg(F.collect_list("hash").alias("hashes")))
    template = F.filter("subtrees", lambda s: F.array_contains("hashes", s["hash"]))
    found = read.join(sized(by_site), "site", "left").select("id", "url", "pieces", "states", template.alias("template"))
    texts = found.mapInArrow(_join, found.select("id", "url", F.lit("").alias("text")).schema)
    return texts.withColumnsRenamed({"id": id_column, "url": url_column})
