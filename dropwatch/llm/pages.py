"""Main text of web pages, by what the pages of a host have in common.

A page is a row of tokens: its tags, each with its place in the page's tree,
and its pieces of text.  Tokens of one host that occur equally often on every
single page form an equivalence class.  Classes that cover most pages of the
host and hold tags are its template; texts among them, such as a greeting or a
notice, belong to the template too.  What stands between is a slot.  The slots
of the article element are the main text; on pages without one, the slots
outside menus, forms and the like are.  An article that has no slots, as all
pages of the host show the same one, is taken whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_pages, steps

#: Pages of a host, and share of them, that a class must cover to belong to the template.
PAGES, SHARE = 3, 0.5
#: Parts that the pages of each host are dealt into when they meet its template.
PARTS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page; it ends at their end tag, whatever it holds.
RAW = frozenset("script style template noscript iframe textarea title svg annotation annotation-xml object canvas audio video".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements, and whole names in a class, id or role, that mark what is not the article.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu nav navbar navigation "
    "newsletter notice notices pagination pager popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-body comment-list comment-respond comments-area cookie-banner cookie-notice newsletter-signup reader-comments related-posts "
    "share-buttons site-footer social-share".split()
)
MAIN = frozenset(("article", "main"))
#: Elements that end an open element of the same kind beside them.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|[^<]++|<""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


@dataclass
class Block:
    """A piece of text between two block elements, with its place in the tree."""

    text: str
    path: str
    in_article: bool


def _out(tag: str, attributes: str, path: str, in_article: bool, out: int) -> int:
    """Whether an element is left out: 2 for its tag or that of one around it, 1 for a name or a form, else 0.

    Names of what stands around an article do not count for it, nor does its
    own unless it stands within another article or beside one in the main element.
    """
    if tag in MAIN and out < 2 and "/article/" not in f"{path}/":
        out = 0
        if not in_article:
            return 0
    if tag in ASIDE - {"form"} or (tag == "header" and not in_article):
        return 2
    names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower().split() if attributes else ()
    return max(out, int(tag == "form" or (tag not in ("html", "body") and not MARKS.isdisjoint(names))))


def read_page(page: str) -> tuple[Counter, list[Block]]:
    """How often each tag occurs, by its place in the tree, and the blocks outside menus, forms and the like."""
    tags: Counter = Counter()
    blocks: list[Block] = []
    text: list[str] = []
    # Open elements: name, path, whether in an article, whether left out.
    stack = [("", "", False, 0)]

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            _, path, in_article, _ = next(x for x in reversed(stack) if x[0] not in INLINE)
            blocks.append(Block(joined, path, in_article))
        text.clear()

    def close(names: tuple[str, ...], within: frozenset[str]) -> None:
        """Close the innermost open element of ``names``, unless one of ``within`` lies between."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    scope = frozenset("article aside body div footer form header li main nav ol section table td th tr ul".split())
    at, found = 0, TOKEN.match(page)
    while found:
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            if not found[0].startswith(("<!", "<?")) and not stack[-1][3]:
                text.append(found[0])
        else:
            tag = tag.lower()
            if tag not in INLINE:
                end_block()
            elif tag == "br":
                text.append(" ")
            if closing:
                close((tag,), MAIN - {tag})
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
            elif tag not in VOID:
                if tag in SIBLINGS:
                    close(SIBLINGS[tag], scope - {tag} - set(SIBLINGS[tag]))
                _, path, in_article, out = stack[-1]
                out = _out(tag, attributes, path, in_article, out)
                path = f"{path}/{tag}"
                tags[path] += 1
                stack.append((tag, path, in_article or tag in MAIN, out))
        found = TOKEN.match(page, at)
    end_block()
    return tags, blocks


def _key(*parts: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page with their number of occurrences."""
    for batch in steps(batches, "html"):
        rows: list[tuple] = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            tags, blocks = read_page(page or "")
            if blocks:
                name = _key(page)
                rows += [(host, name, _key(path), n, True) for path, n in tags.items()]
                rows += [(host, name, _key(*x), n, False) for x, n in Counter((b.path, b.text) for b in blocks).items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "token", "n", "is_tag"])


def templates(pages: DataFrame) -> DataFrame:
    """The texts (``texts``, hashes) that belong to the template of each host.

    The occurrences of a token over all pages are folded into one number, so no
    host's pages meet in one task.  Copies of a page count once.
    """
    tokens = pages.select("host", "html").mapInArrow(_tokens, "host string, page long, token long, n long, is_tag boolean").where("host IS NOT NULL").distinct()
    vectors = tokens.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.expr("bit_xor(xxhash64(page, n))").alias("vector"), F.first("is_tag").alias("is_tag")
    )
    sizes = tokens.groupBy("host", "page").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("all_pages"))
    classes = (
        vectors.where(F.col("pages") >= PAGES)
        .groupBy("host", "vector")
        .agg(F.max("is_tag").alias("has_tag"), F.first("pages").alias("pages"), F.collect_list(F.when(~F.col("is_tag"), F.col("token"))).alias("texts"))
        .where(F.col("has_tag") & (F.size("texts") > 0))
    )
    return classes.join(sizes, "host").where(F.col("pages") >= SHARE * F.col("all_pages")).groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, "html"):
        out = []
        for page, common in zip(batch.column("html").to_pylist(), batch.column("texts").to_pylist(), strict=True):
            blocks = read_page(page or "")[1]
            article = [b for b in blocks if b.in_article]
            common = set(common or ())
            slots = [b for b in article or blocks if _key(b.path, b.text) not in common]
            out.append("\n".join(b.text for b in slots or article))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(out, pa.string())], ["id", "url", "text"])


def host_of(url: Column) -> Column:
    """The host name of an address, in lower case; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of each page.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined in page order by line breaks.  Null and empty pages
    have an empty text.  Pages without a host have no template.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")).withColumn("host", host_of(F.col("url")))
    id_type = pages.schema["id"].dataType.simpleString()
    parted = pages.withColumn("part", F.pmod(F.hash("id", "url"), F.lit(PARTS)))
    everywhere = templates(pages).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return parted.join(everywhere, ["host", "part"], "left").select("id", "url", "html", "texts").mapInArrow(_extract, f"id {id_type}, url string, text string")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(read_pages(spark, folder)).select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
