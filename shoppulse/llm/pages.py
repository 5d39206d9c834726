"""Main text of web pages, with the templates of their sites removed.

Menus, notices and adverts repeat on many pages of a site. Every element is
hashed with all that it holds, the pages of each host that hold the same
element are counted in Spark, and elements that recur on many of them are
deleted. Adverts rotate, so each may stand on a small share of the pages;
passages of text, which articles may have in common, must recur on far more.
Elements that say what they are (navigation, forms, scripts) go in any case,
also on hosts with few pages. Within an article only tags and the plain names
of adverts and reader comments say so: a section on related work stays. Nor do
bylines and datelines go, however many articles an author has written.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import shared_dir

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^>"'])*+["']?)>""", re.DOTALL)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title noscript iframe xmp".split())
#: Elements that never hold main text.
ASIDE = RAW | set("head nav footer aside form template svg math button select dialog menu object audio video canvas".split())
#: Elements that hold the article itself; they are no templates.
FRAME = set("html body main article".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold a passage of an article: paragraphs, headings, list items and cells.
PASSAGE = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre blockquote".split())
#: Words in class, id or role that mark what surrounds an article.
SURROUNDING = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav(?:igation|bar)?|menu|breadcrumbs?|sidebar|footer|masthead|social|share|sharing|related|comments?|replies|disqus)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Classes, ids and roles that mark foreign parts within an article.
FOREIGN = set("ad ads advert adverts advertisement sponsored promo comment comments comment-list disqus_thread".split())
#: Those of short parts that belong to articles, though many have the same.
BELONGING = set("byline author dateline date published timestamp standfirst".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are never templates as such.
UNCOUNTED = FRAME | INLINE | RAW | {"head"}


class _Element:
    __slots__ = ("tag", "drop", "settled", "parts", "shape", "main")

    def __init__(self, tag: str, drop: bool, settled: bool = False):
        self.tag, self.drop, self.settled, self.parts, self.shape, self.main = tag, drop, settled, [], [tag], []


def read_page(html: str, templates: frozenset = frozenset()) -> tuple[str, set[int]]:
    """The main text of a page, and the hashes of the elements with text that could be templates.

    What lies inside an element that goes in any case is not among them, nor
    are bylines. The lowest bit of a hash tells passages.

    Elements whose hash is among templates are left out. The text is that of
    the page's articles, or of the whole page if it has none; blocks and runs
    of white space are set apart by one space.
    """
    root = _Element("", False)
    stack, hashes, at = [root], set(), 0

    def close(count: int) -> None:
        for _ in range(count):
            e = stack.pop()
            parent = stack[-1]
            number = xxhash.xxh3_64_intdigest("\x00".join(e.shape).encode("utf-8", "replace")) >> 2 << 1 | (e.tag in PASSAGE)
            parent.shape.append(str(number))
            if len(e.shape) > 1 and not e.settled and e.tag not in UNCOUNTED:
                hashes.add(number)
            if e.drop or number in templates:
                continue
            gap = [] if e.tag in INLINE else [" "]
            parent.parts += gap + e.parts + gap
            # Nested articles belong to the outermost.
            parent.main += [" ", *e.parts, " "] if e.tag in ("article", "main") else e.main

    def add(text: str) -> None:
        if text:
            text = entities.unescape(text)
            stack[-1].parts.append(text)
            if text.strip():
                stack[-1].shape.append(" ".join(text.split()))

    while found := TOKEN.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((k for k, e in enumerate(reversed(stack[1:]), 1) if e.tag == tag), 0)
            close(depth)
        elif tag in VOID:
            stack[-1].parts.append("" if tag == "wbr" else " ")
        else:
            ended = ENDS.get(tag, set() if tag in INLINE else {"p"})
            for k, e in enumerate(reversed(stack[1:]), 1):
                if e.tag in ended:
                    close(k)
                    break
                if e.tag not in INLINE:
                    break
            named = " ".join(filter(None, (x for m in NAMES.findall(found[3]) for x in m)))
            in_article = any(e.tag in ("article", "main") for e in stack)
            whole = set(named.lower().split())
            around = tag not in FRAME and bool(FOREIGN & whole if in_article else SURROUNDING.search(named))
            settled = stack[-1].drop or stack[-1].settled or not around and bool(BELONGING & whole)
            stack.append(_Element(tag, tag in ASIDE or around or tag == "header" and not in_article, settled))
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                stack[-1].shape.append(html[at : end.start() if end else len(html)])
                at = end.end() if end else len(html)
                close(1)
    add(html[at:])
    close(len(stack) - 1)
    return " ".join("".join(root.main or root.parts).split()), hashes


def host_of(url: str | None) -> str:
    """Host name of an address, in lower case without port; empty if it has none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def extract_pages(pages: DataFrame, least_pages: int = 5, host_share: float = 0.01, passage_share: float = 0.3) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    pages has page_id, url and html (null: empty); other columns are not
    read. An element is a template if at least least_pages different pages of
    the host hold it, and more than host_share of them (passages:
    passage_share). Of pages with the same main text only the first counts, so
    that copies of an article don't delete it.
    """
    shared_dir(pages.sparkSession)
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                text, hashes = read_page(html)
                rows.append((page_id, host_of(url), xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1, list(hashes)))
            yield pd.DataFrame(rows, columns=["page_id", "host", "main", "elements"])

    surveyed = page.mapInPandas(survey, "page_id long, host string, main long, elements array<long>").checkpoint()
    held = surveyed.select("page_id", "host", F.explode("elements").alias("element"))
    firsts = surveyed.groupBy("host", "main").agg(F.min(F.struct("page_id", "elements")).alias("page"))
    counts = firsts.select("host", F.explode("page.elements").alias("element")).groupBy("host", "element").agg(F.count("*").alias("n"))
    hosts = surveyed.select("host", "main").distinct().groupBy("host").agg(F.count("*").alias("all"))
    share = F.when(F.col("element") % 2 == 1, passage_share).otherwise(host_share)
    recurring = counts.where(F.col("n") >= least_pages).join(hosts, "host").where(F.col("n") > F.col("all") * share)
    templates = held.join(recurring.select("host", "element"), ["host", "element"]).groupBy("page_id").agg(F.collect_set("element").alias("templates"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [read_page(h, frozenset(() if t is None else t))[0] for h, t in zip(batch["html"], batch["templates"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    return page.join(templates, "page_id", "left").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
