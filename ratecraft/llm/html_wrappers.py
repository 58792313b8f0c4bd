"""Main text of web pages by wrappers inferred for each host.

The block structure of a page is a stream of elements and text slots.  Streams of
the same host are aligned one after the other into a wrapper, a regular
expression without alternatives: what both sides have is matched, neighbours of
the same kind become a repeated group, and what only one side has becomes
optional.  Slots count the text they took and keep what all pages have in common.
The wrapper then tells where the host keeps its article, and which lines there
belong to the site.  Every page is read at that place, without those lines.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ratecraft.llm.components import saved, short_batches

# Elements whose content is never text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button")
# Elements that start a block; all others are markup inside one.
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form fieldset figure figcaption blockquote pre "
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th address details summary dialog menu".split())
# A new one ends the open one before it.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
                "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
BREAKS = frozenset(("br", "hr"))
# Elements, and words of a class, id or role, that mark what is not the article.
ASIDE_ELEMENTS = frozenset("nav footer aside form dialog menu".split())
# They hold the article; their classes tell what else the page has.
NEVER_ASIDE = frozenset("html body main article".split())
# Their ids are made from their own text.
TEXT_IDS = frozenset("p h1 h2 h3 h4 h5 h6".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|comments?|replies|cookies?|consent|notice|alert|"
    r"popup|modal|menu|nav\w*|breadcrumbs?|footer|share|social|related|newsletter|subscribe|widget)(?:$|[\s_-])", re.I)
#: Elements further inside count as part of the one at this depth in a wrapper.
DEEPEST = 100
#: Of more neighbours, a wrapper keeps one group for each kind.
WIDEST = 200
#: Pages that must share a line before it counts as the site's.
SITE_PAGES = 10
#: Places of hosts are handed to all executors up to this size, and else joined in parts.
BROADCAST_BYTES = 32 * 1024 * 1024
#: Parts that the pages of a host are split into for the join.
PARTS = 16

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<head(?=[\s>]).*?(?:</head\s*>|(?=<body[\s>])|\Z)"
    r"|<(?P<silent>" + "|".join(SILENT) + r")(?=[\s/>]).*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is set aside with all that it holds."""
    if name in NEVER_ASIDE:
        return False
    if name in ASIDE_ELEMENTS or name == "header" and not in_article:
        return True
    names = [value for kind, *values in _NAMES.findall(attributes)
             if kind.lower() != "id" or name not in TEXT_IDS for value in values]
    return bool(ASIDE_NAMES.search(" ".join(names)))


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """(open block elements, raw text) in page order.

    An element is its name, ``~`` added where it is set aside.  Of more than
    ``DEEPEST`` open elements the first are given, and a ``~`` if one of the others is
    set aside.
    """
    page = page or ""
    path: list[str] = []
    open_: Counter[str] = Counter()
    asides: list[int] = []  # depths of the open elements that are set aside
    text: list[str] = []
    at = 0

    def place() -> tuple[str, ...]:
        return (*path[:DEEPEST], *["~"] * bool(asides and asides[-1] >= DEEPEST))

    def close() -> str:
        name = path.pop().rstrip("~")
        open_[name] -= 1
        if asides and asides[-1] == len(path):
            asides.pop()
        return name

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in BREAKS:
            text.append(" ")
        if name not in BLOCKS:
            continue
        if text:
            yield place(), "".join(text)
            text = []
        if token["end"]:
            while open_[name] and close() != name:
                pass
        else:
            while path and path[-1].rstrip("~") in SELF_CLOSING.get(name, ()):
                close()
            aside = is_aside(name, token["rest"], bool(open_["article"] or open_["main"]))
            if aside:
                asides.append(len(path))
            path.append(name + "~" * aside)
            open_[name] += 1
    yield place(), "".join([*text, page[at:]])


def clean(text: str) -> str:
    """Character references decoded, white space made single and trimmed."""
    return " ".join(html.unescape(text).split())


def line_digest(text: str) -> int:
    return zlib.crc32(clean(text).encode("utf-8", "replace"))


# A wrapper node is [element, may repeat, may be missing, text in its own slot, children,
# pages that had it, digests of the lines that all of them have in its slot].
Node = list


def structure(page: str | None) -> list[Node]:
    """The wrapper of a single page."""
    root: Node = ["", False, False, 0, [], 1, []]
    before: tuple[str, ...] = ()
    nodes = [root]
    for path, text in blocks(page):
        same = 0
        while same < min(len(path), len(before)) and path[same] == before[same]:
            same += 1
        del nodes[same + 1:]
        for element in path[same:]:
            nodes.append([element, False, False, 0, [], 1, []])
            nodes[-2][4].append(nodes[-1])
        if text and not text.isspace():
            nodes[-1][3] += len(text.strip())
            nodes[-1][6].append(line_digest(text))
        before = path
    return folded(root[4])


def folded(nodes: list[Node]) -> list[Node]:
    """Neighbours of the same kind made into one repeated group."""
    if len(nodes) > WIDEST:
        first: dict[str, int] = {}
        for node in nodes:
            first.setdefault(node[0], len(first))
        nodes = sorted(nodes, key=lambda n: first[n[0]])
    out: list[Node] = []
    for name, repeats, missing, size, children, pages, lines in nodes:
        if out and out[-1][0] == name:
            last = out[-1]
            if pages == last[5]:
                last[6] = list({*last[6], *lines})
            elif pages > last[5]:
                last[5:] = pages, lines
            last[1], last[2], last[3] = True, last[2] and missing, last[3] + size
            last[4] = aligned(last[4], folded(children), same_page=True)
        else:
            out.append([name, repeats, missing, size, folded(children), pages, lines])
    return out


def aligned(a: list[Node], b: list[Node], same_page: bool = False) -> list[Node]:
    """One wrapper for what either of two wrappers matches, of different pages or of parts of the same."""
    names = [[n[0] for n in side] for side in (a, b)]
    out: list[Node] = []
    for kind, i, j, k, m in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[i:j], b[k:m], strict=True):
                pages, lines = (max(x[5], y[5]), {*x[6]} | {*y[6]}) if same_page else (x[5] + y[5], {*x[6]} & {*y[6]})
                out.append([x[0], x[1] or y[1], x[2] or y[2], x[3] + y[3], aligned(x[4], y[4], same_page), pages, list(lines)])
        else:  # only one side has these
            out += [[n[0], n[1], True, *n[3:]] for n in a[i:j] + b[k:m]]
    return folded(out)


def site_lines(wrapper: list[Node]) -> list[int]:
    """Digests of the lines that all pages with the same slot have, where these are ``SITE_PAGES`` or more."""
    return [line for node in wrapper for line in (node[6] if node[5] >= SITE_PAGES else []) + site_lines(node[4])]


def article_place(wrapper: list[Node]) -> list[str]:
    """The path of elements that holds the host's article.

    That is an ``article`` or else a ``main`` element where the wrapper has one,
    the one with most text.  Otherwise it is the innermost element that holds at
    least nine tenths of the text that is not set aside.
    """

    def size(node: Node) -> int:
        return 0 if node[0].endswith("~") else node[3] + sum(map(size, node[4]))

    def walk(nodes: list[Node], path: list[str]) -> Iterator[tuple[list[str], Node]]:
        for node in nodes:
            if not node[0].endswith("~"):
                yield [*path, node[0]], node
                yield from walk(node[4], [*path, node[0]])

    found = list(walk(wrapper, []))
    for name in ("article", "main"):
        if named := [(size(node), path) for path, node in found if node[0] == name]:
            return max(named, key=lambda x: x[0])[1]
    place: list[str] = []
    level = wrapper
    total = sum(map(size, wrapper))
    while best := max((n for n in level if n[0] in ("html", "body", "div", "section")), key=size, default=None):
        if best[1] or size(best) < 0.9 * total:
            break
        place, level = [*place, best[0]], best[4]
    return place


def not_aside(found: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks that are not set aside; where all are, those of the largest element set aside."""
    kept = [(path, text) for path, text in found if not any(p.endswith("~") for p in path)]
    if kept or not found:
        return kept
    inside: dict[tuple[str, ...], list[tuple[tuple[str, ...], str]]] = {}
    for path, text in found:
        k = next(i for i, p in enumerate(path) if p.endswith("~"))
        inside.setdefault(path[:k + 1], []).append(((*path[:k], path[k].rstrip("~"), *path[k + 1:]), text))
    return not_aside(max(inside.values(), key=lambda rows: sum(len(text) for _, text in rows)))


def main_text(page: str | None, place: Iterable[str], lines: Iterable[int] = ()) -> str:
    """The text at ``place`` without the site's ``lines``.

    Where a page has no such place, that is all that is not set aside, and where it
    has nothing but such lines, they stay.
    """
    place, lines = tuple(place), set(lines)
    found = not_aside([(path, text) for path, text in blocks(page) if text and not text.isspace()])
    inside = [text for path, text in found if path[:len(place)] == place] or [text for _, text in found]
    own = [text for text in inside if line_digest(text) not in lines] if lines else inside
    return " ".join(filter(None, map(clean, own or inside)))


def infer_places(pages: DataFrame) -> DataFrame:
    """``host, place, lines`` for every ``host`` of ``pages`` (``host, html``), from all of its pages.

    Tasks align the pages they hold; the wrappers they made are aligned in two
    steps, so no task gets more than a part of a large host.
    """

    def local(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[Node]] = {}
        for batch in batches:
            for host, page in zip(batch.host, batch.html, strict=True):
                if (s := structure(page)) or host not in known:  # an empty page tells nothing of its host
                    known[host] = aligned(known[host], s) if known.get(host) else s
            if len(known) > 5000:
                yield pd.DataFrame({"host": known.keys(), "wrapper": map(json.dumps, known.values())})
                known = {}
        yield pd.DataFrame({"host": list(known), "wrapper": [json.dumps(w) for w in known.values()]}, dtype=object)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = json.loads(rows.wrapper.iloc[0])
        for other in rows.wrapper.iloc[1:]:
            wrapper = aligned(wrapper, json.loads(other))
        return pd.DataFrame({"host": [rows.host.iloc[0]], "wrapper": [json.dumps(wrapper)]})

    @pandas_udf("place array<string>, lines array<long>")
    def read(wrappers: pd.Series) -> pd.DataFrame:
        found = [json.loads(w) for w in wrappers]
        return pd.DataFrame({"place": [article_place(w) for w in found], "lines": [site_lines(w) for w in found]})

    kind = "host string, wrapper string"
    parts = pages.mapInPandas(local, kind)
    halfway = parts.groupBy("host", F.pmod(F.hash("wrapper"), F.lit(256))).applyInPandas(merged, kind)
    return halfway.groupBy("host").applyInPandas(merged, kind).select("host", read("wrapper").alias("at")).select("host", "at.*")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Pages without a url count as one host.  A null or empty page has the text ''.
    Long and deeply nested pages are read whole; repeated rows give equal texts, and
    other columns are ignored.
    """
    short_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:\w+:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    @pandas_udf("string")
    def text(html: pd.Series, place: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(html, place, lines, strict=True)], dtype=object)

    places = saved(infer_places(rows.select("host", "html")))
    size = places.agg(F.sum(F.length("host") + 20 * F.size("place") + 8 * F.size("lines") + 100)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(places), "host")
    else:  # a host with very many pages goes to several tasks
        parts = places.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        joined = rows.withColumn("part", F.pmod(F.hash("page_id", "html"), F.lit(PARTS))).join(parts, ["host", "part"])
    return joined.select("page_id", "url", text("html", "place", "lines").alias("text"))
