"""The main text of web pages, found by comparing pages of the same host.

1. Each page is read into a tree of its blocks, in which like siblings, such as
   paragraphs, are one node.
2. The trees of a host are aligned by simple tree matching and merged into one
   template. It knows of each node on how many pages it is, how much text it
   holds, how much of that is links, and whether the text ever changes.
3. Nodes that stay the same or consist of links are part of the site, as are
   menus, adverts and the like. The node with most of the changing text holds
   the article.
4. Each page is aligned with the template of its host, and the text of the
   article's nodes is its main text.

Pages are counted by shape before templates are merged, and these in groups,
so a host may have any number of pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_MERGED_TOGETHER = 256
_SENT_CHARACTERS = 16 << 20  # templates of more characters in all are joined by a shuffle
_DEEPEST = 40  # elements further down count as part of the one above
_MOST_CHILDREN = 64  # beyond, all children of one kind are one node
_ENOUGH_PAGES = 5  # for text that never changes to be a part of the site

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|textarea|title|xmp|iframe)\b[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)
    | <[!?][^>]*+(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _TEXT_BLOCKS | frozenset(
    "html head body article main section div header footer nav aside form ul ol dl table thead tbody tfoot figure details summary dialog address fieldset center hr noscript menu template select button".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SITE_TAGS = frozenset("head nav aside form footer noscript menu template select button dialog".split())
_SITE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice gdpr popup modal
    nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus reply replies respond
    related recommended share sharing social newsletter subscribe signup login search pagination pager complementary contentinfo""".split()
)
# An element that ends open ones: their names, and where the search for them stops.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}
_ENDS |= dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})) | dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"}))


class _Node:
    """A block: its kind, counts of its own characters and of those in links, and a checksum of its text."""

    __slots__ = ("kind", "children", "characters", "linked", "checksum", "into")

    def __init__(self, kind: str):
        self.kind, self.children, self.characters, self.linked, self.checksum, self.into = kind, [], 0, 0, 0, None

    def shape(self) -> str:
        return self.kind + (f"({' '.join(c.shape() for c in self.children)})" if self.children else "")

    def walk(self) -> Iterator[_Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def absorb(self, other: _Node, alike: bool) -> None:
        """Make ``other`` a part of this node; children of ``alike`` nodes pair up in order."""
        other.into = self
        self.characters += other.characters
        self.linked += other.linked
        self.checksum = crc32(other.checksum.to_bytes(4, "little"), self.checksum)
        if alike:
            for mine, theirs in zip(self.children, other.children):
                mine.absorb(theirs, True)
            return
        kinds = {c.kind: c for c in self.children}
        for theirs in other.children:
            if theirs.kind in kinds:
                kinds[theirs.kind].absorb(theirs, False)
            else:
                kinds[theirs.kind] = theirs
                self.children.append(theirs)

    def fold(self) -> str:
        """Join like siblings, and return the shape of what is left."""
        kept, shapes = [], []
        for child in self.children:
            shape = child.fold()
            last = kept[-1] if kept else None
            if last and (shape == shapes[-1] or child.kind == last.kind in _TEXT_BLOCKS):
                last.absorb(child, shape == shapes[-1])
                shapes[-1] = last.shape() if shape != shapes[-1] else shape
            else:
                kept.append(child)
                shapes.append(shape)
        if len(kept) > _MOST_CHILDREN:
            whole = _Node(self.kind)
            gathered = _Node(self.kind)
            gathered.children = kept
            whole.absorb(gathered, False)
            kept = whole.children
            shapes = [c.shape() for c in kept]
        self.children = kept
        return self.kind + (f"({' '.join(shapes)})" if kept else "")


def _kind(tag: str, attributes: str, inside: set) -> str | None:
    """The kind of node that an element makes; ``!`` marks a part of the site. None: it is part of a line."""
    site = tag in _SITE_TAGS or (tag == "header" and not inside & {"article", "main"})
    if not site and "=" in attributes:
        for names in _NAMES.findall(attributes):
            for name in "".join(names).split():
                # An article may well be named after its page, such as "has-sidebar".
                site = site or any(p.lower() in _SITE_NAMES for p in _PARTS.findall(name)) and tag not in ("html", "body", "article", "main")
        if not site and re.search(r"""\brole\s*=\s*["']?main\b""", attributes, re.IGNORECASE):
            return "main"
    if site:
        return (tag if tag in _BLOCKS else "span") + "!"
    return tag if tag in _BLOCKS else None


def read_page(html: str) -> tuple[_Node, list[tuple[_Node, str]]]:
    """The tree of a page, and its text in order, each piece with its node."""
    root = _Node("page")
    stack, pieces, at, links = [("", root)], [], 0, 0

    def close(upto: int) -> None:
        nonlocal links
        for tag, _ in stack[upto:]:
            links -= tag == "a"
            if tag in _BLOCKS:
                pieces.append((root, " "))
        del stack[upto:]

    def read(text: str) -> None:
        if text:
            node, text = stack[-1][1], unescape(text)
            pieces.append((node, text))
            if size := len(text.strip()):
                node.characters += size
                node.linked += size if links > 0 else 0
                node.checksum = crc32(text.strip().encode("utf-8", "replace"), node.checksum)

    for token in _TOKEN.finditer(html):
        read(html[at : token.start()])
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if token["end"]:
            # Only a bounded number of open elements is looked through.
            for i in range(len(stack) - 1, max(len(stack) - 4 * _DEEPEST, 0), -1):
                if stack[i][0] == tag:
                    close(i)
                    break
                if stack[i][0] in ("article", "main", "body", "table") and tag not in _BLOCKS:
                    break
            continue
        if tag in _EMPTY:
            pieces.append((root, " " if tag in ("br", "hr") else ""))
            continue
        ended, borders = _ENDS.get(tag, ({"p"}, {"td", "th", "button", "table"}) if tag in _BLOCKS else ((), ()))
        for i in range(len(stack) - 1, max(len(stack) - 4 * _DEEPEST, 0), -1) if ended else ():
            if stack[i][0] in borders:
                break
            if stack[i][0] in ended:
                close(i)
                break
        kind = _kind(tag, token["more"], {t for t, _ in stack[:_DEEPEST]}) if len(stack) < _DEEPEST else None
        node = stack[-1][1]
        if kind and not node.kind.endswith("!"):
            node.children.append(node := _Node(kind))
        if tag in _BLOCKS:
            pieces.append((root, " "))
        links += tag == "a"
        stack.append((tag, node))
    read(html[at:])
    return root, pieces


# A template is a list: kind, pages, characters, characters in links, lowest and
# highest checksum of the text, and children.
_KIND, _PAGES, _CHARACTERS, _LINKED, _LOWEST, _HIGHEST, _CHILDREN = range(7)


def _alignment(a: list, b: list, child_a: int, child_b: int, known: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the pairs of children in it."""
    key = id(a), id(b)
    if key in known:
        return known[key]
    ones, others = a[child_a], b[child_b]
    best = [[0] * (len(others) + 1) for _ in range(len(ones) + 1)]
    score = {}
    for i, x in enumerate(ones):
        for j, y in enumerate(others):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j])
            if x[0] == y[0]:
                score[i, j] = 1 + _alignment(x, y, child_a, child_b, known)[0]
                best[i + 1][j + 1] = max(best[i + 1][j + 1], best[i][j] + score[i, j])
    pairs, i, j = [], len(ones), len(others)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    known[key] = best[-1][-1], pairs[::-1]
    return known[key]


def merge_templates(a: list, b: list, known: dict | None = None) -> list:
    """One template for the pages of both; what only one has is put between the nodes they share."""
    known = {} if known is None else known
    _, pairs = _alignment(a, b, _CHILDREN, _CHILDREN, known)
    children, i, j = [], 0, 0
    for x, y in [*pairs, (len(a[_CHILDREN]), len(b[_CHILDREN]))]:
        children += a[_CHILDREN][i:x] + b[_CHILDREN][j:y]
        if x < len(a[_CHILDREN]):
            children.append(merge_templates(a[_CHILDREN][x], b[_CHILDREN][y], known))
        i, j = x + 1, y + 1
    sums = [a[k] + b[k] for k in (_PAGES, _CHARACTERS, _LINKED)]
    return [a[_KIND], *sums, min(a[_LOWEST], b[_LOWEST]), max(a[_HIGHEST], b[_HIGHEST]), children]


def wrapper(template: list) -> list:
    """What to take from pages with this template: a list of kind, whether text is taken, and children."""
    changing = {}

    def weigh(node: list) -> int:
        """The characters in and below a node that are neither links nor parts of the site."""
        own = 0 if node[_KIND].endswith("!") else node[_CHARACTERS] - node[_LINKED]
        below = sum(map(weigh, node[_CHILDREN]))
        changing[id(node)] = 0 if node[_KIND].endswith("!") else own + below
        return changing[id(node)]

    def named(node: list) -> Iterator[list]:
        if node[_KIND] in ("article", "main"):
            yield node
        elif not node[_KIND].endswith("!"):
            for child in node[_CHILDREN]:
                yield from named(child)

    weigh(template)
    article = max(named(template), key=lambda n: changing[id(n)], default=None)
    if article is None or not changing[id(article)]:
        article = template
        while True:
            inner = max((c for c in article[_CHILDREN] if c[_KIND] not in _TEXT_BLOCKS), key=lambda c: changing[id(c)], default=None)
            titled = any(c[_KIND] in _HEADINGS for c in article[_CHILDREN])
            if inner is None or titled or changing[id(inner)] < 0.8 * changing[id(article)] or not changing[id(inner)]:
                break
            article = inner

    def varies(node: list) -> bool:
        return node[_LOWEST] != node[_HIGHEST] or any(map(varies, node[_CHILDREN]))

    # On a host with copies of one page, text that stays the same says nothing.
    compared = article[_PAGES] >= _ENOUGH_PAGES and varies(article)

    def site(node: list) -> bool:
        if node[_KIND] in _TEXT_BLOCKS:
            return False
        fixed = compared and 2 * node[_PAGES] >= article[_PAGES] and not varies(node)
        words = sum(n[_CHARACTERS] for n in _below(node))
        return node[_KIND].endswith("!") or words > 0 and (fixed or 5 * sum(n[_LINKED] for n in _below(node)) > 4 * words)

    def rules(node: list, taken: bool) -> list:
        taken = node is article or taken and not site(node)
        return [node[_KIND], taken, [rules(c, taken) for c in node[_CHILDREN]]]

    return rules(template, False)


def _below(node: list) -> Iterator[list]:
    yield node
    for child in node[_CHILDREN]:
        yield from _below(child)


def _plain(node: _Node) -> list:
    return [node.kind, node, [_plain(c) for c in node.children]]


def taken_nodes(rules: list, page: list, taken: bool, known: dict) -> Iterator[int]:
    """Places, in reading order, of the nodes of ``page`` whose text the rules take."""
    yield taken
    pairs = {j: i for i, j in _alignment(rules, page, 2, 2, known)[1]} if rules else {}
    for j, child in enumerate(page[2]):
        match = rules[2][pairs[j]] if j in pairs else None
        inside = match[1] if match else taken and not child[0].endswith("!")
        yield from taken_nodes(match or [], child, inside, known)


def main_text(rules: list, html: str, shapes: dict) -> str:
    """The text that the rules of a host take from one of its pages; ``shapes`` remembers alignments."""
    root, pieces = read_page(html)
    shape = root.fold()
    if shape not in shapes:
        shapes[shape] = list(taken_nodes(rules, _plain(root), rules[1], {}))
    taken = {id(node) for node, use in zip(root.walk(), shapes[shape]) if use}
    kept = []
    for node, text in pieces:
        while node.into is not None:
            node = node.into
        if text == " " or id(node) in taken:
            kept.append(text)
    return " ".join("".join(kept).split())


def _page_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each node of each shape of page on a host, added up over a batch."""
    for batch in batches:
        found = {}
        for host, html in zip(batch.column("host"), batch.column("html")):
            root, _ = read_page(html.as_py())
            key = host.as_py(), root.fold()
            nodes = found.setdefault(key, [])
            for place, node in enumerate(root.walk()):
                if place == len(nodes):
                    nodes.append([0, 0, 0, node.checksum, node.checksum])
                row = nodes[place]
                row[:] = row[0] + 1, row[1] + node.characters, row[2] + node.linked, min(row[3], node.checksum), max(row[4], node.checksum)
        rows = [[*key, place, *row] for key, nodes in found.items() for place, row in enumerate(nodes)]
        columns = list(zip(*rows)) or [()] * 8
        types = [pa.string(), pa.string(), *[pa.int64()] * 6]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "shape", "place", "pages", "characters", "linked", "lowest", "highest"])


def _tree(shape: str, nodes: list[dict]) -> list:
    """The template of pages of one shape, from the counts of its nodes."""
    counts = iter(sorted(nodes, key=lambda n: n["place"]))
    root = ["", 0, 0, 0, 0, 0, []]
    stack, last = [root], root
    for token in re.findall(r"[^() ]+|[()]", shape):
        if token == "(":
            stack.append(last)
        elif token == ")":
            stack.pop()
        else:
            n = next(counts)
            last = [token, n["pages"], n["characters"], n["linked"], n["lowest"], n["highest"], []]
            stack[-1][_CHILDREN].append(last)
    return root[_CHILDREN][0]


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template`` (as JSON) of pages with a ``host`` and ``html``."""
    counts = pages.select("host", "html").mapInArrow(_page_shapes, "host string, shape string, place long, pages long, characters long, linked long, lowest long, highest long")
    sums = [F.sum(c).alias(c) for c in ("pages", "characters", "linked")]
    counts = counts.groupBy("host", "shape", "place").agg(*sums, F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    nodes = F.collect_list(F.struct("place", "pages", "characters", "linked", "lowest", "highest")).alias("nodes")

    @F.arrow_udf("string")
    def template(shapes: pa.Array, trees: pa.Array) -> pa.Array:
        return pa.array([json.dumps(_tree(s.as_py(), t.as_py())) for s, t in zip(shapes, trees)], pa.string())

    trees = stored(counts.groupBy("host", "shape").agg(nodes).select("host", template("shape", "nodes").alias("template")), "page-shapes")

    def merge(table: pa.Table) -> pa.Table:
        # The most common shapes come first, whatever the order of the rows.
        ordered = sorted(map(json.loads, table.column("template").to_pylist()), key=lambda t: (-t[_PAGES], json.dumps(t)))
        return pa.table({"host": table.column("host")[:1], "template": [json.dumps(reduce(merge_templates, ordered))]})

    while True:
        most = trees.groupBy("host").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
        if most <= 1:
            return trees
        groups = -(-most // _MERGED_TOGETHER)
        part = F.pmod(F.xxhash64("template"), F.lit(groups)).alias("part")
        trees = stored(trees.select("host", "template", part).groupBy("host", "part").applyInArrow(merge, "host string, template string"), "templates")


def extract_main_text(pages: DataFrame, url: str, html: str, text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text``, in place of any such column.

    Character references are decoded, white space is one blank, and blocks
    are joined by one blank. Null or empty pages have an empty text; pages
    without a valid address are taken as one host. Repeated rows all get their
    text.
    """
    columns = [c for c in pages.columns if c != text]
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))
    read = pages.select(F.struct(*columns).alias("row"), host.alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    templates = host_templates(read)
    characters = templates.agg(F.sum(F.length("template"))).first()[0] or 0
    joined = read.join(F.broadcast(templates) if characters <= _SENT_CHARACTERS else templates, "host")

    @F.arrow_udf("string")
    def extract(hosts: pa.Array, templates: pa.Array, htmls: pa.Array) -> pa.Array:
        wrappers, texts = {}, []
        for host, template, page in zip(hosts, templates, htmls):
            host = host.as_py()
            if host not in wrappers:
                wrappers[host] = wrapper(json.loads(template.as_py())), {}
            texts.append(main_text(wrappers[host][0], page.as_py(), wrappers[host][1]))
        return pa.array(texts, pa.string())

    return joined.select("row.*", extract("host", "template", "html").alias(text))
