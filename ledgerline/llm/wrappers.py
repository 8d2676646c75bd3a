"""Main text of web pages through wrappers inferred for each host.

Pages of one host come from few templates. Aligning their token streams gives
a wrapper: a union-free regular expression of tags in which text that differs
is a slot, elements that some pages lack are optional, and elements that follow
each other with the same tag are one repeated group. The article is the element
that says so by its tag, or else the one that holds the slots; reading a page
from there, without frames and text that most pages share, gives its blocks.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Set
from functools import cache, lru_cache, partial
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.sources.tables import materialize

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = ("script", "style", "textarea", "title", "noscript", "template")
#: Elements that never hold article text.
FRAME = frozenset(
    "head nav header footer aside form script style textarea title noscript template button select iframe svg menu dialog".split()
)
#: Parts of a class or id that mark frames: menus, notices, adverts, sidebars and comments.
FRAME_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|header|masthead|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|respond|disqus)([\s_-]|$)",
    re.IGNORECASE,
)
#: Such words also begin names of an article's own sections ("related-work", "social-history"),
#: which hold prose rather than links.
SECTION_NAMES = re.compile(r"(related|share|social)[_-]\w[\w-]*", re.IGNORECASE)
#: Elements that say themselves that they hold the article.
ARTICLE = ("article", "main")
#: Other elements that may hold a whole article.
AROUND = ("html", "body", "div", "section", "table", "tbody", "tr", "td")
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An open element of the value's tags ends where the key begins.
ENDS_BEFORE = {
    **{tag: ("p",) for tag in BLOCKS - {"body", "html", "caption", "td", "th", "tr", "tbody", "thead", "tfoot"}},
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
#: Wrappers tell elements apart down to this depth; what lies deeper counts as text of the element there.
WRAPPER_DEPTH = 60

#: What recurs on over half of a host's pages, and on so many at least, belongs to its template.
TEMPLATE_PAGES = 3
#: Different features of pages that a task counts before it passes them on.
COUNTED_TOGETHER = 200_000

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.DOTALL)
#: Attributes up to the end of the tag. A quote that is never closed, or closed inside a word of text, is a plain character.
_ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|["'])*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_TEXT = "#text"


class Node:
    """An element of a page: its tag with class and id, and its children in order (elements and texts)."""

    __slots__ = ("key", "children")

    def __init__(self, key: str):
        self.key = key
        self.children: list[Node | str] = []


def _key(tag: str, attributes: str) -> str:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    return f"{tag} {' '.join(names.split())}".strip().lower()


def _attributes(page: str, at: int, quoted: bool) -> tuple[str, int, bool]:
    """The attributes of the tag whose name ends at ``at``, where the tag ends, and whether quotes can still be trusted.

    One tag that no ``>`` outside of quotes ends shows that the page's quotes
    are broken; from there on the next ``>`` ends a tag, so no part of a page
    is searched again and again. A page that stops inside a tag ends before it.
    """
    if quoted and (rest := _ATTRIBUTES.match(page, at)):
        return rest[1], rest.end(), True
    end = page.find(">", at)
    return (page[at:], len(page), False) if end < 0 else (page[at:end], end + 1, False)


def parse(page: str) -> Node:
    """The tree of a page's token stream, with missing end tags filled in.

    Takes time in proportion to the page's length, also where markup is broken.
    """
    root = Node("#page")
    open_ = [root]
    # how many elements of each tag are open
    n_open: Counter = Counter()

    def close(depth: int) -> None:
        n_open.subtract(node.key.split(" ", 1)[0] for node in open_[depth:])
        del open_[depth:]

    at, n, quoted = 0, len(page), True
    while at < n:
        token = _MARKUP.search(page, at)
        if token is None:
            open_[-1].children.append(page[at:])
            break
        if token.start() > at:
            open_[-1].children.append(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        attributes, at, quoted = _attributes(page, at, quoted)
        if token[1]:
            for depth in range(len(open_) - 1, 0, -1) if n_open[tag] else ():
                name = open_[depth].key.split(" ", 1)[0]
                if name == tag:
                    close(depth)
                    break
                # an inline end tag doesn't close the blocks around it
                if name in BLOCKS and tag not in BLOCKS:
                    break
            continue
        ends = ENDS_BEFORE.get(tag, ())
        for depth in range(len(open_) - 1, 0, -1) if any(n_open[e] for e in ends) else ():
            name = open_[depth].key.split(" ", 1)[0]
            if name in ends:
                close(depth)
            elif name in BLOCKS or name in FRAME:
                break
        node = Node(_key(tag, attributes))
        open_[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            node.children.append(page[at : end.start() if end else n])
            at = end.end() if end else n
        elif tag not in VOID and not attributes.endswith("/"):
            open_.append(node)
            n_open[tag] += 1
    return root


@lru_cache(maxsize=10_000)
def _digest(feature: str) -> int:
    return int.from_bytes(blake2b(feature.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _text_digest(tag: str, text: str) -> int:
    """A digest of a text with the tag of the element around it; the same for any white space."""
    return _digest(f"text {tag} {' '.join(text.split())}")


def page_features(page: str | None) -> set[int]:
    """Digests of the names (classes, ids and roles) and of the texts on a page, and one that all pages have."""
    found, todo = {_digest("page")}, [parse(page or "")]
    while todo:
        node = todo.pop()
        tag, *names = node.key.split(" ")
        found.update(_digest(f"name {name}") for name in names)
        if tag in FRAME:
            continue
        for child in node.children:
            if isinstance(child, Node):
                todo.append(child)
            elif not child.isspace():
                found.add(_text_digest(tag, child))
    return found


def _varying(node: Node, template: Set[int] | None) -> int:
    """Characters in an element, without frames, that aren't the same on most of the host's pages."""
    size, todo = 0, [node]
    while todo:
        item = todo.pop()
        tag = item.key.split(" ", 1)[0]
        if tag not in FRAME:
            todo += [c for c in item.children if isinstance(c, Node)]
            texts = [c for c in item.children if isinstance(c, str) and not c.isspace()]
            size += sum(len(t) for t in texts if template is None or _text_digest(tag, t) not in template)
    return size


def _template_key(key: str, template: Set[int] | None) -> str:
    """An element's tag with those of its names that belong to the host's template (all, if that isn't known)."""
    if template is None or " " not in key:
        return key
    tag, *names = key.split(" ")
    return " ".join([tag, *(n for n in names if _digest(f"name {n}") in template)])


# A wrapper is a nested list: [key, least, most, children]. ``least`` is 0 for an
# optional element and ``most`` is 2 for a repeated group. A text is [_TEXT, least,
# most, characters], where a slot has the characters that it held on all pages, and
# text that most pages share has 0.


def _generalise(node: Node, template: Set[int] | None, depth: int = 1) -> list:
    """The wrapper of a single page's element: repeated children become one group."""
    key = _template_key(node.key, template)
    if depth == WRAPPER_DEPTH:
        return [key, 1, 1, [[_TEXT, 1, 1, _varying(node, template)]]]
    tag = key.split(" ", 1)[0]
    items: list[list] = []
    for child in node.children:
        if isinstance(child, str):
            same = template is not None and tag not in FRAME and _text_digest(tag, child) in template
            item = None if child.isspace() else [_TEXT, 1, 1, 0 if same else len(child)]
        else:
            item = _generalise(child, template, depth + 1)
        if item:
            items.append(item)
    return [key, 1, 1, _fold(items)]


def _fold(items: list[list]) -> list[list]:
    """Join neighbours with the same key into repeated groups, and pairs that alternate."""
    out: list[list] = []
    for item in items:
        # the group may be the last item, or the one before an element between two of its members
        back = next((k for k in (1, 2, 3) if len(out) >= k and out[-k][0] == item[0]), 0)
        if not back:
            out.append(item)
            continue
        group = _align(out[-back], item)
        group[2] = 2
        for between in out[len(out) - back + 1 :]:
            between[1] = 0
        out[-back] = group
    return out


def _align(a: list, b: list) -> list:
    """The wrapper that covers two wrappers with the same key."""
    least, most = min(a[1], b[1]), max(a[2], b[2])
    if a[0] == _TEXT:
        return [_TEXT, least, most, a[3] + b[3]]
    left, right, out = a[3], b[3], []
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i][0] == right[j][0]:
            out.append(_align(left[i], right[j]))
            i, j = i + 1, j + 1
            continue
        # a mismatch: the side that meets the other again first has the optional elements
        skip_left = next((k for k in range(i, len(left)) if j < len(right) and left[k][0] == right[j][0]), None)
        skip_right = next((k for k in range(j, len(right)) if i < len(left) and right[k][0] == left[i][0]), None)
        if j >= len(right) or (skip_left is not None and (skip_right is None or skip_left - i <= skip_right - j)):
            out.append([left[i][0], 0, *left[i][2:]])
            i += 1
        else:
            out.append([right[j][0], 0, *right[j][2:]])
            j += 1
    return [a[0], least, most, _fold(out)]


def page_wrapper(page: str | None, template: Set[int] | None = None) -> list:
    """The wrapper of one page alone; texts outside the host's ``template`` are slots.

    Elements are told apart by their tags and by names of the template, so names that only one page has don't add to the wrapper.
    """
    return _generalise(parse(page or ""), template)


def merge_wrappers(wrappers: Iterable[list]) -> list | None:
    """The wrapper that covers all of several, aligned one after another."""
    merged = None
    for wrapper in wrappers:
        merged = wrapper if merged is None else _align(merged, wrapper)
    return merged


def _named_frame(key: str) -> bool:
    return bool(FRAME_NAMES.search(key.partition(" ")[2]))


def _holds_article(node: Node) -> bool:
    """Whether an ``article`` or ``main`` that isn't itself called a comment, advert or the like lies in an element."""
    todo = [c for c in node.children if isinstance(c, Node)]
    while todo:
        item = todo.pop()
        tag, *names = item.key.split(" ")
        if tag in ARTICLE and not any(FRAME_NAMES.fullmatch(n) for n in names):
            return True
        if tag not in FRAME:
            todo += [c for c in item.children if isinstance(c, Node)]
    return False


def _is_section(node: Node) -> bool:
    """Whether an element's name may be that of an article's section, and most of its text isn't links."""
    if not all(SECTION_NAMES.fullmatch(n) for n in node.key.split(" ")[1:] if FRAME_NAMES.search(n)):
        return False
    size = {True: 0, False: 0}
    todo = [(node, False)]
    while todo:
        item, linked = todo.pop()
        for child in item.children:
            if isinstance(child, str):
                size[linked] += len(child.strip())
            else:
                todo.append((child, linked or child.key.split(" ", 1)[0] in ("a", "button")))
    return size[False] > size[True]


def _is_frame(node: Node, page_size: Callable[[], int], kept: Set[str], template: Set[int] | None, inside: bool) -> bool:
    """Whether an element of a page frames the article.

    Names don't make a frame of an article, of what lies around it, or of the
    elements that are ``kept`` because they hold most of the host's slots.
    Where the wrapper doesn't know the name, the page's own text decides
    (``page_size``: its varying characters), and an element ``inside`` the
    article may be one of its sections.
    """
    tag = node.key.split(" ", 1)[0]
    if tag in FRAME:
        return True
    if tag in ("html", "body", *ARTICLE) or not _named_frame(node.key):
        return False
    if _holds_article(node):
        return False
    known = _template_key(node.key, template)
    named = _named_frame(known)
    if inside and not (named and template) and _is_section(node):
        return False
    return known not in kept if named else 2 * _varying(node, template) <= page_size()


def _slots(item: list) -> int:
    """Characters that the slots of a wrapper's element held, without frames."""
    if item[0] == _TEXT:
        return item[3]
    return 0 if item[0].split(" ", 1)[0] in FRAME else sum(map(_slots, item[3]))


def _mark_slots(wrapper: list) -> tuple[list[str], list[str]]:
    """Keys on the way to the smallest element that holds all slots outside of
    frames, and keys of all elements with a frame's name that hold over half of them."""
    way, kept, item, total, narrow = [wrapper[0]], [], wrapper, _slots(wrapper), True
    while True:
        most = max(item[3], key=_slots, default=None)
        if most is None or most[0] == _TEXT or 2 * _slots(most) <= total:
            return way, kept
        if _named_frame(most[0]):
            kept.append(most[0])
        others = [c for c in item[3] if c is not most and _slots(c) and (c[0] == _TEXT or not _named_frame(c[0]))]
        # a repeated group or a block of text isn't an element around the article
        narrow = narrow and not others and most[2] == 1 and most[0].split(" ", 1)[0] in AROUND
        if narrow:
            way.append(most[0])
        item = most


def _mark_article(wrapper: list) -> list[str] | None:
    """Keys on the way from the page to the ``article`` or ``main`` element.

    One in an element with a frame's name, such as a teaser in a sidebar, is
    taken only where there is no other.
    """

    def search(item: list, way: list[str], named: bool) -> list[str] | None:
        tag = item[0].split(" ", 1)[0]
        if item[0] == _TEXT or tag in FRAME:
            return None
        way = [*way, item[0]]
        if tag in ARTICLE or "main" in item[0].split():
            return way
        if not named and tag not in ("html", "body") and _named_frame(item[0]):
            return None
        return next((found for child in item[3] if (found := search(child, way, named))), None)

    return search(wrapper, [], False) or search(wrapper, [], True)


@lru_cache(maxsize=256)
def _article_way(wrapper: str) -> tuple[tuple[str, ...], frozenset[str], bool]:
    """The way to the article, named elements to keep, and whether the article has a tag of its own."""
    read = json.loads(wrapper)
    marked = _mark_article(read)
    way, kept = _mark_slots(read)
    return tuple(marked or way), frozenset(kept), marked is not None


def extract(page: str | None, wrapper: str | None, template: Set[int] | None = None) -> str:
    """The article's blocks, one to a line.

    Where no tag tells the article, blocks that are the same on most of the
    host's pages (``template``) are left out, unless the page has no others.
    """
    root = parse(page or "")
    way, kept, tagged = _article_way(wrapper) if wrapper else ((), frozenset(), False)
    starts = [root]
    for key in way[1:]:
        starts = [c for node in starts for c in node.children if isinstance(c, Node) and _template_key(c.key, template) == key]
    shared = frozenset() if tagged and starts else template or frozenset()
    page_size = cache(lambda: _varying(root, template))
    # numbers of the blocks with text of the page's own
    own: set[int] = set()
    blocks: list[list[str]] = [[]]

    def read(start: Node) -> None:
        # what is still to be read, the next last; None ends a block
        todo: list[Node | tuple[str, str] | None] = [start]
        while todo:
            item = todo.pop()
            if item is None:
                blocks.append([])
            elif isinstance(item, tuple):
                blocks[-1].append(item[1])
                if not item[1].isspace() and not (shared and _text_digest(*item) in shared):
                    own.add(len(blocks) - 1)
            elif item is start or not _is_frame(item, page_size, kept, template, tagged and bool(starts)):
                tag = item.key.split(" ", 1)[0]
                if tag == "br":
                    blocks[-1].append(" ")
                elif tag in BLOCKS:
                    blocks.append([])
                    todo.append(None)
                todo += [(tag, c) if isinstance(c, str) else c for c in reversed(item.children)]

    # a page that doesn't follow its host's wrapper is read whole
    for start in starts or [root]:
        read(start)
    lines = (" ".join(html.unescape("".join(b)).split()) for i, b in enumerate(blocks) if i in own or not own)
    return "\n".join(line for line in lines if line)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the features that recur on most of a host's pages, for ``pages`` (``host``, ``html``)."""

    def rows(counts: Counter) -> pa.RecordBatch:
        hosts, features = zip(*counts) if counts else ((), ())
        columns = [pa.array(hosts, pa.string()), pa.array(features, pa.int64()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["host", "feature", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches):
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                counts.update((host, feature) for feature in page_features(page))
            if len(counts) > COUNTED_TOGETHER:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    counted = pages.select("host", "html").mapInArrow(run, "host string, feature long, n long").groupBy("host", "feature").agg(F.sum("n").alias("n"))
    sizes = pages.groupBy(F.col("host").alias("sized_host")).agg(F.count(F.lit(1)).alias("n_pages"))
    recurring = counted.filter(F.col("n") >= TEMPLATE_PAGES).join(sizes, F.col("host") == F.col("sized_host")).filter("2 * n > n_pages")
    return recurring.groupBy("host").agg(F.sort_array(F.collect_list("feature")).alias("template"))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) for all ``pages`` (``host``, ``html``, ``template``).

    Each task aligns its pages host by host and passes on one wrapper for each
    host, so a large host's pages never meet in one task.
    """
    dump = partial(json.dumps, ensure_ascii=False, separators=(",", ":"))

    def within_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in small_batches(batches):
            for host, page, template in zip(*(batch[c].to_pylist() for c in ("host", "html", "template"))):
                wrapper = page_wrapper(page, None if template is None else frozenset(template))
                found[host] = _align(found[host], wrapper) if host in found else wrapper
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(map(dump, found.values()), pa.string())], ["host", "wrapper"]
        )

    def across_tasks(group: pd.DataFrame) -> pd.DataFrame:
        merged = merge_wrappers(map(json.loads, sorted(group["wrapper"])))
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [dump(merged)]})

    known = pages.filter("host IS NOT NULL AND html IS NOT NULL")
    return known.select("host", "html", "template").mapInArrow(within_task, "host string, wrapper string").groupBy("host").applyInPandas(
        across_tasks, "host string, wrapper string"
    )


def extract_articles(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url`` and ``text``, one row per input row: the
    article's blocks in order, one to a line, without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, markup and comments. Null and
    empty pages give empty texts; pages without a host are read without a
    wrapper.
    """
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    named = own_columns(pages, page_id=id_column, url=url_column, html=html_column)
    named = named.withColumn("host", F.when(host != "", host))
    templates = materialize(host_templates(named.filter("host IS NOT NULL AND html IS NOT NULL")), "templates")
    templates = templates.withColumnRenamed("host", "template_host")
    named = named.join(templates, named["host"] == templates["template_host"], "left")
    wrappers = materialize(host_wrappers(named), "wrappers").withColumnRenamed("host", "wrapped_host")
    joined = named.join(wrappers, named["host"] == wrappers["wrapped_host"], "left")

    def read(column: pa.Array, wrapper: pa.Array, template: pa.Array) -> pa.Array:
        rows = zip(column, wrapper, template)
        return pa.array([extract(p.as_py(), w.as_py(), frozenset(t.as_py()) if t.is_valid else None) for p, w, t in rows], pa.string())

    read.__annotations__ = {"column": pa.Array, "wrapper": pa.Array, "template": pa.Array, "return": pa.Array}
    return joined.select("page_id", "url", F.arrow_udf(read, "string")("html", "wrapper", "template").alias("text"))
