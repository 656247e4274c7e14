"""The main text of web pages by wrapper induction.

Pages of one host come from few templates.  Each page becomes a tree of block
elements in which siblings of the same kind are one node, and every tree is
aligned with the most common tree of its host by simple tree matching.  A node
whose text is the same on most pages of the host belongs to the template; nodes
with varying text are content, unless their markup names another role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import saved

#: What a tag holds after its name. Quotes enclose a value only after an equals sign.
MORE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b{MORE}(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<more>{MORE})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track".split())
#: Elements that a page's head may hold; any other one ends it.
OF_HEAD = set("title meta link base".split())
#: Elements that end an open one of the same name.
ALONE = set("p li dt dd tr td th option".split())
#: Elements, and whole names in a class or role, that are not the main text.
OTHER_TAGS = set("head nav footer aside form menu button select dialog".split())
OTHER_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo related replies search share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
MAIN = {"article", "main"}
#: Nodes lie no deeper, and have no more kinds of children; what exceeds this is part of the parent,
#: or of a common node for its role.
DEPTH, KINDS = 50, 100

Shape = tuple[tuple[int, str], ...]  # for each node its parent and its label: tag, words, and "!aside" or "!header" by its role


def parse(html: str | None) -> tuple[Shape, list[tuple[int, str]]]:
    """The tree of a page and its blocks of text, each with its node."""
    nodes: dict[tuple[int, str], int] = {(-1, ""): 0}
    kinds = [0]
    stack, blocks, run, at = [("", 0)], [], [], 0
    opened: Counter[str] = Counter()  # names on the stack
    html = html or ""

    def close() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                blocks.append((stack[-1][1], text))
            run.clear()

    def leave(tag: str) -> None:
        """End the innermost open element of this name, and those within it."""
        while opened[tag]:
            name = stack.pop()[0]
            opened[name] -= 1
            if name == tag:
                break

    for m in MARKUP.finditer(html):
        if m.start() > at:
            run.append(html[at : m.start()])
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        if not m[0].endswith(">"):  # the page ends within it
            run.append(m[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        close()
        if m["end"]:
            leave(tag)
            continue
        if opened["head"] and tag not in OF_HEAD:
            leave("head")
        if tag in VOID:
            continue
        if tag in ALONE and stack[-1][0] == tag:
            leave(tag)
        named = [(name.lower(), "".join(value).lower()) for name, *value in NAMED.findall(m["more"])] if m["more"] else ()
        words = {w for _, value in named for w in re.findall("[a-z]+", value)}
        # an id, or a part of a name such as category-social, tells the subject rather than the role
        names = {x for name, value in named if name != "id" for x in value.split()}
        words |= {role for role, own in (("!aside", OTHER_WORDS), ("!header", {"header"})) if not own.isdisjoint(names)}
        parent, label = stack[-1][1], " ".join((tag, *sorted(words)))
        node = nodes.get((parent, label))
        if node is None:
            node = parent
            if len(stack) < DEPTH and kinds[parent] < KINDS:
                kinds[parent] += 1
                node = nodes[parent, label] = len(nodes)
                kinds.append(0)
            elif role := next((r for r in ("aside", "header", "article") if f"!{r}" in words or tag == r), "aside" if tag in OTHER_TAGS else ""):
                node = nodes.setdefault((parent, role), len(nodes))
                kinds += [0] * (len(nodes) - len(kinds))
        stack.append((tag, node))
        opened[tag] += 1
    run.append(html[at:])
    close()
    return tuple(nodes), blocks


def match(a: Shape, b: Shape) -> dict[int, int]:
    """Simple tree matching: the largest alignment of two trees that keeps order
    and descent, between nodes of the same tag. Maps nodes of ``a`` to ``b``."""

    def below(shape: Shape) -> list[list[int]]:
        out = [[] for _ in shape]
        for i, (parent, _) in enumerate(shape):
            if parent >= 0:
                out[parent].append(i)
        return out

    down_a, down_b = below(a), below(b)

    def best(x: int, y: int) -> list[tuple[int, int]]:
        if a[x][1].split(" ")[0] != b[y][1].split(" ")[0]:
            return []
        row: list[list[tuple[int, int]]] = [[]] * (len(down_b[y]) + 1)
        for i in down_a[x]:
            new = [row[0]]
            for k, j in enumerate(down_b[y], 1):
                new.append(max(new[-1], row[k], row[k - 1] + best(i, j), key=len))
            row = new
        return [(x, y), *row[-1]]

    return dict(best(0, 0)) if a != b else {i: i for i in range(len(a))}


def main_nodes(shape: Shape, template: set[int]) -> set[int]:
    """Nodes whose text is the page's main text. Inside an article, headings and
    paragraphs are the author's, however often a host repeats them."""
    other, inside = [], []
    for i, (parent, label) in enumerate(shape):
        tag, *words = label.split(" ")
        inner = parent >= 0 and inside[parent]
        aside = tag in OTHER_TAGS or "!aside" in words or not inner and (tag == "header" or "!header" in words)
        other.append(parent >= 0 and other[parent] or aside and tag not in ("html", "body"))
        inside.append(inner or tag in MAIN and not other[i])
    own = re.compile("(p|h[1-6])( |$)")
    return {
        i for i, (_, label) in enumerate(shape)
        if not other[i] and (inside[i] or not any(inside)) and not (i in template and not (inside[i] and own.match(label)))
    }


def host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit("")))


def templates(pages: DataFrame, most: float = 0.6, least_pages: int = 5) -> DataFrame:
    """One row per host: its most common tree (``reference``) and the nodes of
    it that hold the same text on at least the share ``most`` of its pages.
    Pages with the same main text count once, so that copies of an article don't
    make it part of the template.  A host with fewer than ``least_pages``
    different pages has no such nodes."""

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        def digest(texts: list[str]) -> int:
            return xxh64_intdigest("\n".join(texts)) - (1 << 63)

        main: dict[Shape, set[int]] = {}
        for b in batches:
            rows = []
            for name, html in zip(b.host, b.html):
                shape, blocks = parse(html)
                if shape not in main:
                    main.clear() if len(main) > 1000 else None
                    main[shape] = main_nodes(shape, set())
                texts: dict[int, list[str]] = {0: []}
                for node, text in blocks:
                    texts.setdefault(node, []).append(text)
                tree = "\n".join(f"{p} {label}" for p, label in shape)
                own = digest([text for node, text in blocks if node in main[shape]])
                rows.append((name, own, tree, [{"node": node, "text": digest(t)} for node, t in texts.items()]))
            yield pd.DataFrame(rows, columns=["host", "main", "tree", "slots"])

    # node 0 is the page itself, so its rows count the pages
    found = saved(
        pages.select("host", "html").mapInPandas(slots, "host string, main long, tree string, slots array<struct<node:int,text:long>>")
        .groupBy("host", "main").agg(F.min(F.struct("tree", "slots")).alias("page"))
        .select("host", "page.tree", F.inline("page.slots")).groupBy("host", "tree", "node", "text").count()
    )
    trees = found.where("node = 0").groupBy("host", "tree").agg(F.sum("count").alias("pages"))
    hosts = trees.groupBy("host").agg(F.max_by("tree", F.struct("pages", "tree")).alias("reference"), F.sum("pages").alias("pages"))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[str, str], dict[int, int]] = {}
        for b in batches:
            rows = []
            for name, tree, reference in zip(b.host, b.tree, b.reference):
                if (tree, reference) not in known:
                    known.clear() if len(known) > 1000 else None
                    known[tree, reference] = match(shape_of(tree), shape_of(reference))
                rows += [(name, tree, i, j) for i, j in known[tree, reference].items() if i]
            yield pd.DataFrame(rows, columns=["host", "tree", "node", "place"])

    places = trees.join(hosts.drop("pages"), "host").mapInPandas(aligned, "host string, tree string, node int, place int")
    same = found.join(places, ["host", "tree", "node"]).groupBy("host", "place", "text").agg(F.sum("count").alias("n"))
    fixed = same.groupBy("host", "place").agg(F.max("n").alias("n")).join(hosts.select("host", "pages"), "host")
    fixed = fixed.where((F.col("pages") >= least_pages) & (F.col("n") >= most * F.col("pages")))
    fixed = fixed.groupBy("host").agg(F.sort_array(F.collect_list("place")).alias("fixed"))
    return hosts.join(fixed, "host", "left").select("host", "reference", "fixed")


def shape_of(tree: str) -> Shape:
    return tuple((int(p), label) for p, _, label in (line.partition(" ") for line in tree.split("\n")))


def with_template(pages: DataFrame, known: DataFrame, most_chars: int = 1 << 25, parts: int = 64) -> DataFrame:
    """``pages`` with the template of their host.  Templates of up to ``most_chars``
    characters in all go to every task, and no page moves; where there are more, the pages
    of each host are dealt over ``parts`` keys, since one host may hold much of the web."""
    if (known.agg(F.sum(F.length("reference"))).first()[0] or 0) <= most_chars:
        return pages.join(F.broadcast(known), "host")
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(parts))
    return pages.withColumn("part", part).join(known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), ["host", "part"])


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, ``text`` and ``n_chars``.

    White space inside a block becomes one space, and blocks are joined in page
    order by one space.  A null or empty page has an empty text; pages without
    a url, or with a broken one, count as one host.
    """
    # ids as text, since a null would turn the others into floats
    pages = pages.select(F.col("page_id").cast("string"), "url", "html", host("url").alias("host"))
    known = saved(templates(pages))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[tuple, set[int]] = {}
        for b in batches:
            texts = []
            for html, reference, fixed in zip(b.html, b.reference, b.fixed):
                shape, blocks = parse(html)
                key = shape, reference, () if fixed is None else tuple(fixed)
                if key not in kept:
                    kept.clear() if len(kept) > 1000 else None
                    to = match(shape, shape_of(reference)) if key[2] else {}
                    kept[key] = main_nodes(shape, {i for i, j in to.items() if j in key[2]})
                texts.append(" ".join(text for node, text in blocks if node in kept[key]))
            yield pd.DataFrame({"page_id": b.page_id, "url": b.url, "text": texts, "n_chars": list(map(len, texts))})

    return with_template(pages, known).select("page_id", "url", "html", "reference", "fixed").mapInPandas(
        extract, "page_id string, url string, text string, n_chars long"
    ).withColumn("page_id", F.col("page_id").cast("long"))
