"""Extract the main text of web pages with the help of a site style tree.

The elements of all pages of a host are merged by their place and style (tag, id and class from the root down).  A
node whose content and layout hardly vary between the host's pages has a low entropy: it belongs to the site, not to
the page, and its branch is dropped.  Elements whose role is plain from tag or class are dropped on any host.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.llm.storage import stored
from regatta.session import bound_arrow_batches, ship_library

MIN_PAGES = 5
LOW_IMPORTANCE = 0.2
NODES = "array<struct<node:bigint,article:bigint,content:bigint,layout:bigint>>"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without markup inside, which end at their closing tag or else with the page.
_RAW = frozenset("script style noscript template textarea iframe title".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr img".split()
)
#: An opening tag ends an open element of these kinds.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
#: Also ended by any block that follows, as their closing tags are often missing.
_CONTROLS = frozenset(["button", "select"])
_KEEP_OPEN = frozenset("ul ol dl table div section article main body html".split())
_DROPPED_TAGS = _CONTROLS | frozenset("nav footer aside form dialog menu head svg object canvas audio video".split())
_DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_DROPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promotions banner banners nav navbar"
    " navigation menu menus breadcrumb breadcrumbs header masthead topbar footer sidebar aside widget widgets rail comment comments"
    " commentlist respond replies disqus discussion notice notices cookie cookies consent gdpr newsletter subscribe"
    " subscription signup popup modal overlay paywall share sharing social related recommended login search pagination"
    " pager skip copyright legal disclaimer".split()
)
_COMMENT_WORDS = frozenset("comment comments commentlist respond replies disqus discussion".split())
#: Parts that leave a furniture word in a class or id name its meaning: "site-footer", "share-buttons", but not "no-sidebar".
_NEUTRAL_WORDS = frozenset(
    "site page global main primary secondary top bottom left right sticky mobile desktop js google wp block area bar body box button"
    " buttons container email form group holder icons inner item items label links list media message outer panel articles posts"
    " stories privacy section slot sub dropdown mega user unit wrap wrapper".split()
)
#: Next to one of these, "header" means the head of the text: "entry-header".
_TEXT_WORDS = frozenset("article content entry post story".split())
_MAIN_TAGS = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_NEVER_SITE = _MAIN_TAGS | _HEADINGS | frozenset(["html", "body", "p", "blockquote", "pre"])


class _Node:
    """An open element.  All but ``tag``, ``path`` and ``spared`` include what its ancestors say."""

    __slots__ = ("branches", "comments", "drop", "main", "named", "path", "spared", "tag")

    def __init__(self, tag: str, path: int, drop: bool = False, named: bool = False, parent: _Node | None = None):
        self.tag, self.path, self.spared = tag, path, False
        self.drop, self.main, self.named, self.branches = (parent.drop, parent.main, parent.named, parent.branches) if parent else (False, False, (), ())
        self.comments = bool(parent and parent.comments)
        # What an article or main element holds is never site furniture.
        if parent and not self.main and tag not in _NEVER_SITE:
            self.branches += (path,)
        if named:
            self.named += (self,)
        self.main |= tag in _MAIN_TAGS and not drop
        self.drop |= drop


@lru_cache(1 << 16)
def _names_furniture(name: str) -> bool:
    """Whether a class or id name as a whole says that its element is no part of the text."""
    parts = {part for part in re.split(r"[^a-z]+", name) if len(part) > 1}
    roles = parts & _DROPPED_WORDS
    if not parts.isdisjoint(_TEXT_WORDS):
        roles -= {"header"}
    return bool(roles) and parts <= _DROPPED_WORDS | _NEUTRAL_WORDS | _TEXT_WORDS


def _style(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The element's style label, whether its role alone excludes it, and whether its class or id names speak against it."""
    if not attributes:
        return tag, tag in _DROPPED_TAGS, False
    found = {name.lower(): value.strip("\"'").lower() for name, value in _NAMES.findall(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    drop = (
        tag in _DROPPED_TAGS
        or found.get("role") in _DROPPED_ROLES
        or "hidden" in found
        or found.get("aria-hidden") == "true"
        or "display:none" in found.get("style", "").replace(" ", "")
    )
    named = tag not in _NEVER_SITE and any(map(_names_furniture, names.split()))
    return f"{tag}.{re.sub('[0-9]+', '0', names).strip()}", drop, named


def blocks(html: str) -> tuple[list[tuple[int, str, bool, bool, tuple]], dict[int, list[str]]]:
    """Text blocks in page order as (path, text, dropped, in a main element, paths of branches outside articles), and each node's child styles.

    Names never drop an element that holds a main or h1 element, nor one that holds an article, unless the page has an
    article elsewhere: teasers are often marked as articles too.  Comments marked as articles spare nothing.
    """
    stack, pending, out, layout, articles = [_Node("", 0)], [], [], {}, []
    at, size = 0, len(html)

    def flush() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            top = stack[-1]
            out.append((text, top))

    while at < size:
        m = _TOKEN.search(html, at)
        pending.append(html[at : m.start()] if m else html[at:])
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        if m[1] or m[4]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    if not (tag in _INLINE and any(n.tag not in _INLINE for n in stack[i:])):
                        if (stack[-1].drop, stack[-1].named) != (stack[i - 1].drop, stack[i - 1].named):
                            flush()
                        del stack[i:]
                    break
                if tag in ("p", "li", "td", "th", "tr") and stack[i].tag in _KEEP_OPEN:
                    break
            continue
        if tag in _VOID:
            continue
        attributes = m[3] or m[6] or ""
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
            continue
        if tag in ("svg", "math") and attributes.endswith("/"):
            continue
        if tag in _INLINE:
            if attributes and any(_style(tag, attributes)[1:]):
                flush()
            elif tag != "a":
                continue
        else:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in _CONTROLS or stack[i].tag in _ENDS.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag in _KEEP_OPEN:
                    break
        label, drop, named = _style(tag, attributes)
        parent = stack[-1]
        path = xxhash.xxh64_intdigest(label, parent.path & (2**64 - 1)) - 2**63
        layout.setdefault(parent.path, []).append(label)
        node = _Node(tag, path, drop or tag == "header" and not parent.main, named, parent)
        stack.append(node)
        node.comments |= named and any(not _COMMENT_WORDS.isdisjoint(re.split("[^a-z]+", name)) for name in label.split(".", 1)[-1].split())
        if tag == "article" and not node.drop and not node.comments:
            articles.append(node.named)
        elif tag in ("main", "h1") and not node.drop:
            for holder in node.named:
                holder.spared = True
    flush()
    if not any(all(holder.spared for holder in named) for named in articles):
        for holder in chain.from_iterable(articles):
            holder.spared = True
    return [(n.path, text, n.drop or not all(holder.spared for holder in n.named), n.main, n.branches) for text, n in out], layout


def main_text(html: str | None, site_branches: frozenset[int] = frozenset()) -> str:
    """The text of the page's article, or of the whole body where nothing is marked as one."""
    found = [b for b in blocks(html or "")[0] if not b[2]]
    own = [b for b in found if site_branches.isdisjoint(b[4])] or found
    return " ".join(b[1] for b in ([b for b in own if b[3]] or own))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def _style_nodes(html: str | None) -> list[dict]:
    """One entry per style node of a page: hashes of the page's article, of the text of the node's branch and of its child styles."""
    found, layout = blocks(html or "")
    content: dict[int, list[str]] = {}
    kept = [b for b in found if not b[2]]
    article = _hash("\n".join(b[1] for b in ([b for b in kept if b[3]] or kept)))
    for _, text, _, _, branches in kept:
        for path in set(branches):
            content.setdefault(path, []).append(text)
    return [
        {
            "node": path,
            "article": article,
            "content": _hash("\n".join(texts)),
            "layout": _hash(" ".join(layout.get(path, ()))),
        }
        for path, texts in content.items()
    ]


def _nodes(pages: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("node", "article", "content", "layout")]))
    return pa.array([_style_nodes(html) for html in pages.to_pylist()], kind)


def _main_text(pages: pa.Array, branches: pa.Array) -> pa.Array:
    both = zip(pages.to_pylist(), branches.to_pylist(), strict=True)
    return pa.array([main_text(html, frozenset(site or ())) for html, site in both], pa.string())


def _entropy(nodes: DataFrame, what: str) -> DataFrame:
    """Entropy of ``what`` over the articles that a node stands with, to the base of their number: 1 if all differ, 0 if none do.

    Captures of one URL and copies of one article count once, so an article does not look like furniture for being repeated.
    """
    seen = nodes.groupBy("host", "node", what).agg(F.least(F.count_distinct("page"), F.count_distinct("article")).alias("n"))
    sums = seen.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    return sums.where(F.col("pages") >= MIN_PAGES).select(
        "host", "node", (1 - F.col("nlogn") / (F.col("pages") * F.log("pages"))).alias(f"{what}_entropy")
    )


def site_branches(pages: DataFrame) -> DataFrame:
    """Per host, the style nodes of low importance: content and layout that hardly vary between its articles."""
    nodes = pages.select("host", "url", F.explode(F.arrow_udf(_nodes, NODES)("html")).alias("n")).select("host", "url", "n.*")
    page = F.when(F.col("url").isNull(), F.col("article")).otherwise(F.xxhash64("url"))
    nodes = stored(nodes.withColumn("page", page).drop("url").distinct(), "style-nodes")
    low = _entropy(nodes, "content").where(F.col("content_entropy") < LOW_IMPORTANCE)
    both = low.join(_entropy(nodes, "layout").where(F.col("layout_entropy") < LOW_IMPORTANCE), ["host", "node"])
    return both.groupBy("host").agg(F.collect_set("node").alias("site_branches"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page.

    A null or empty page gives an empty text.  Pages without a host form one site.  Branches are only judged on
    nodes that stand with at least ``MIN_PAGES`` different articles of the host.  Headings, paragraphs and what lies inside
    an article or main element are never judged site furniture.
    """
    spark = pages.sparkSession
    ship_library(spark)
    bound_arrow_batches(spark)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    low = stored(site_branches(pages.select(host.alias("host"), "url", "html")), "site-branches")
    low = low.withColumnRenamed("host", "_host").withColumnRenamed("site_branches", "_site_branches")
    joined = pages.withColumn("_host", host).join(low, "_host", "left")
    return joined.withColumn("text", F.arrow_udf(_main_text, "string")("html", "_site_branches")).drop("_host", "_site_branches")
