"""Extracts the main text of web pages by inducing a wrapper for each site.

Pages of one host share a template. Every page is aligned with one reference page
of its host by simple tree matching, which finds the largest common subtree of
two ordered DOM trees. Aligned texts that vary are content slots. Texts that are
the same on every page with a slot belong to the template, unless they lie in an
article element or in the container of a slot. Only they are dropped from the
host's pages. Pages without a slot, such as copies of the reference page, say
nothing about the template.

Elements that name themselves as something other than text (menus, headers,
footers, sidebars, notices, adverts, forms, comments, scripts, styles) are left
out before alignment, so their varying parts are no slots. Within an article a
header is the article's own and stays, as do headings; a line or a part of one goes
only if a class names it as a whole ("ad", but not "share-price").

Text is decoded, white space within a block becomes one space, and blocks are
joined by an empty line. Null or empty html gives ''. A host whose pages have no
slots, or with one page, has no template to drop. Pages without a host share one
wrapper. Repeated rows repeat; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import stored

HIDDEN = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select", "textarea",
          "iframe", "object", "svg", "menu", "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "blockquote", "pre"}  # text, not containers
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
#: Words in class, id or role that mark an element as other than the article.
OTHER = re.compile(r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|"
                   r"header|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|search|share|sharing|"
                   r"sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[^a-z])")
HEADINGS = {"header", "h1", "h2", "h3", "h4", "h5", "h6"}
FEW_PAIRS = 10_000  # children compared one by one for a pair of elements; beyond, row by row, with the same result
REMEMBERED = 100_000  # pairs of elements whose alignment is kept, to bound memory


class Tree(HTMLParser):
    """A DOM of nested lists: [tag, child, ...], where a text child is a string."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = ["#"]
        self.open, self.hidden, self.articles = [self.root], None, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br" and not self.hidden:
                self.handle_data("\n")
            return
        if tag not in INLINE:
            closes = CLOSED_BY.get(tag, set()) | {"p"}
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in closes:
                    self.shut(k)
                    break
                if self.open[k][0] not in INLINE:
                    break
        node = [tag]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        if not self.hidden and tag not in ("html", "body", "article", "main") and self.is_other(tag, names):
            self.hidden = node
        self.articles += tag == "article"
        if not self.hidden:
            self.open[-1].append(node)
        self.open.append(node)

    def is_other(self, tag: str, names: str) -> bool:
        """Whether an element is something other than text, by its tag and names."""
        if not self.articles:
            return tag in HIDDEN or bool(OTHER.search(names))
        if tag in HEADINGS:
            return False
        words = [w for w in names.split() if "header" not in w]
        by_name = OTHER.fullmatch if tag in INLINE or tag in LINES else OTHER.search
        return tag in HIDDEN or any(map(by_name, words))

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.shut(k)
                return

    def shut(self, k):
        if any(node is self.hidden for node in self.open[k:]):
            self.hidden = None
        self.articles -= sum(node[0] == "article" for node in self.open[k:])
        del self.open[k:]

    def handle_data(self, data):
        if not self.hidden:
            last = self.open[-1]
            if len(last) > 1 and isinstance(last[-1], str):
                last[-1] += data
            else:
                last.append(data)


def align(a: list, b: list, known: dict) -> tuple[int, list]:
    """Simple tree matching: the size of the largest common subtree of two
    elements, and their pairs of matched children. ``known`` remembers the
    results for two trees, up to REMEMBERED of them. Pairs that wait for the
    result of a pair below them are kept in a list, so depth has no limit."""
    found = known.get((id(a), id(b)))
    waiting = [] if found else [(id(a), id(b), align_children(a[1:], b[1:], known))]
    while waiting:
        x, y, work = waiting[-1]
        try:
            below = work.send(found)
            waiting.append((id(below[0]), id(below[1]), align_children(below[0][1:], below[1][1:], known)))
            found = None
        except StopIteration as done:
            found = done.value
            waiting.pop()
            if len(known) < REMEMBERED:
                known[x, y] = found
    return found


def align_children(xs: list, ys: list, known: dict) -> Generator[tuple[list, list], tuple[int, list], tuple[int, list]]:
    """Aligns two lists of children. Yields each pair of elements whose own
    alignment it needs, and is sent the result."""
    if len(xs) * len(ys) > FEW_PAIRS:
        return (yield from align_many(xs, ys, known))
    table = [[0] * (len(ys) + 1)]
    for x in xs:
        above, row = table[-1], [0]
        for j, y in enumerate(ys):
            best = above[j + 1] if above[j + 1] >= row[j] else row[j]
            if tag_of(x) == tag_of(y):
                if isinstance(x, str):
                    size = above[j] + 1
                elif len(x) == len(y) == 2 and isinstance(x[1], str) and isinstance(y[1], str):
                    size = above[j] + 2  # an element and its only text
                else:
                    size = above[j] + (known.get((id(x), id(y))) or (yield x, y))[0]
                best = size if size > best else best
            row.append(best)
        table.append(row)
    pairs, i, j = [], len(xs), len(ys)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((xs[i], ys[j]))
    return 1 + table[-1][-1], pairs[::-1]


def align_many(xs: list, ys: list, known: dict) -> Generator[tuple[list, list], tuple[int, list], tuple[int, list]]:
    """:func:`align_children` for long lists. What two children have in common depends on
    their shapes alone, and long lists have few, so only one pair of each two shapes is
    aligned. The table is computed by rows, of which two bits a cell are kept."""
    places: dict[str, dict[str, list[int]]] = {}
    for j, y in enumerate(ys):
        places.setdefault(tag_of(y), {}).setdefault(shape(y), []).append(j)
    common: dict[str, np.ndarray] = {}  # by shape of x: what it has in common with every y
    row, up, left = np.zeros(len(ys) + 1, np.int64), [], []
    for x in xs:
        form = shape(x)
        if form not in common:
            sizes = np.zeros(len(ys), np.int32)
            for at in places.get(tag_of(x), {}).values():
                y = ys[at[0]]
                sizes[at] = 1 if isinstance(x, str) else (known.get((id(x), id(y))) or (yield x, y))[0]
            common[form] = sizes
        above, sizes = row, common[form]
        row = np.append(0, np.maximum.accumulate(np.maximum(above[1:], np.where(sizes, above[:-1] + sizes, 0))))
        up.append(np.packbits(row[1:] == above[1:]))
        left.append(np.packbits(row[1:] == row[:-1]))
    pairs, i, j = [], len(xs) - 1, len(ys) - 1
    while i >= 0 and j >= 0:
        bit = 128 >> j % 8
        if up[i][j // 8] & bit:
            i -= 1
        elif left[i][j // 8] & bit:
            j -= 1
        else:
            pairs.append((xs[i], ys[j]))
            i, j = i - 1, j - 1
    return 1 + int(row[-1]), pairs[::-1]


def shape(node) -> str:
    """The tags of an element and all below it, and where its texts are."""
    out, todo = [], [node]
    while todo:
        node = todo.pop()
        if isinstance(node, list):
            out.append(node[0])
            todo += [None, *reversed(node[1:])]
        else:
            out.append(")" if node is None else ".")
    return " ".join(out)


def tag_of(node) -> str:
    return "" if isinstance(node, str) else node[0]


def tidy(text: str) -> str:
    return " ".join(text.split())


def texts(node: list) -> Iterator[tuple[str, str]]:
    """Path and tidied text of every text below an element, in no set order."""
    todo = [(node, "")]
    while todo:
        node, path = todo.pop()
        path = f"{path}/{node[0]}"
        for child in node[1:]:
            if not isinstance(child, str):
                todo.append((child, path))
            elif tidy(child):
                yield path, tidy(child)


def matched_texts(a: list, b: list) -> Iterator[tuple[str, str, str]]:
    """Path and both texts of the aligned texts of two elements, in no set order."""
    todo, known = [(a, b, "")], {}
    while todo:
        a, b, path = todo.pop()
        path = f"{path}/{a[0]}"
        for x, y in align(a, b, known)[1]:
            if isinstance(x, str):
                yield path, tidy(x), tidy(y)
            else:
                todo.append((x, y, path))


def compare(reference: list, page: list) -> tuple[set[str], set[tuple[str, str]]]:
    """The paths of the slots between two pages, and the texts of the reference,
    with their paths, that the other page shares."""
    slots, same = set(), set()
    for path, x, y in matched_texts(reference, page):
        if x == y:
            same.add((path, x))
        else:
            slots.add(path)
    return slots, same


def container(path: str) -> str:
    """The path of the element that holds the block of a text."""
    parts = path.split("/")
    inner = next((i for i, tag in enumerate(parts) if tag in LINES or tag in INLINE), len(parts))
    return "/".join(parts[:inner])


def template(reference: list, slots: list[str], missed: list[int]) -> list[str]:
    """The template's texts with their paths: those of the reference page but for
    the ``missed`` ones (by number) and those beside a slot."""
    regions, missing = {container(p) for p in slots}, set(missed)
    return [f"{p} {t}" for i, (p, t) in enumerate(sorted(set(texts(reference))))
            if i not in missing and "article" not in p.split("/") and not any(inside(p, r) for r in regions)]


def inside(path: str, region: str) -> bool:
    return (path + "/").startswith(region + "/")


def extract(html: str, constant: frozenset[str]) -> str:
    """All text of the page that is not the template's."""
    blocks: list[list[str]] = [[]]
    todo = [(Tree(html).root, "")]
    while todo:
        node, path = todo.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if f"{path} {tidy(node)}" not in constant:
                blocks[-1].append(node)
        else:
            path = f"{path}/{node[0]}"
            edge = [] if node[0] in INLINE else [(None, "")]
            todo += edge + [(child, path) for child in reversed(node[1:])] + edge
    return "\n\n".join(filter(None, (tidy("".join(b)) for b in blocks)))


def find_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page tells of its host: rows with the path of a slot, or with the
    number of a text of the reference page that the page lacks."""
    known, tree, every = None, None, []
    for b in batches:
        out = set()
        for host, html, reference in zip(*(b[c].to_pylist() for c in ("host", "html", "reference"))):
            if html == reference:
                continue
            if reference != known:
                known, tree = reference, Tree(reference).root
                every = sorted(set(texts(tree)))
            slots, same = compare(tree, Tree(html).root)
            if slots:
                out.update((host, path, None) for path in slots)
                out.update((host, None, i) for i, text in enumerate(every) if text not in same)
        host, slot, missed = zip(*out) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(slot, pa.string()), pa.array(missed, pa.int32())],
                                         ["host", "slot", "missed"])


def induce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = zip(*(b[c].to_pylist() for c in ("reference", "slots", "missed")))
        out = [template(Tree(reference).root, slots, missed) for reference, slots, missed in rows]
        yield pa.RecordBatch.from_arrays([b["host"], pa.array(out, pa.list_(pa.string()))], ["host", "template"])


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = [extract(html, frozenset(constant or ())) for html, constant in zip(b["html"].to_pylist(), b["template"].to_pylist())]
        yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], pa.array(out, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``,
    ``url``, ``html``)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    filled = rows.where("html <> ''").select("host", "html")
    references = stored(filled.groupBy("host").agg(F.min_by("html", F.xxhash64("html")).alias("reference")), "reference-pages")
    found = (filled.join(references, "host").mapInArrow(find_slots, "host string, slot string, missed int").distinct()
             .groupBy("host").agg(F.collect_set("slot").alias("slots"), F.collect_set("missed").alias("missed")))
    wrappers = stored(references.join(found, "host").mapInArrow(induce_batches, "host string, template array<string>"), "wrappers")
    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        extract_batches, "page_id long, url string, text string")
