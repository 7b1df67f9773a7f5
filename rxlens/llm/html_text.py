"""Main text of web pages by a graphical model over the page's elements.

Every block element and every block of text is a node that is main text, other
text or a mix of both.  A node's state depends on its parent's, and what is
seen of it (tag, class words, length, links) on its own.  Messages passed up
and then down the tree give each block's probability of being main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIN, REST, MIXED = range(3)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
_HIDDEN = frozenset("head script style noscript template svg iframe object select textarea title canvas audio video math".split())
#: What a page's head may hold; anything else ends it.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that, with all inside them, are empty if their tag ends in a slash.
_FOREIGN = frozenset(("svg", "math"))
_RAW = frozenset("script style textarea title iframe".split())
#: An element that ends an open one of the same kind, up to the nearest of the others.
_CLOSES = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_OPEN_END = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    parent: int
    seen: tuple[str, ...]
    text: str | None = None
    label: int | None = None


def page_tree(html: str) -> list[Node]:
    """The nodes of a page, each after its parent; node 0 is the page.

    Tags that are not closed end with their parent, a new paragraph ends an
    open one, and a tag cut off by the end of the page is dropped.
    """
    nodes, stack = [Node(-1, ("page",))], [("", 0)]
    text: list[str] = []
    linked, hidden, inside_link, at = 0, 0, False, 0

    def flush() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            n, share = len(words), linked / max(sum(map(len, text)), 1)
            seen = (f"words{min(int(math.log2(n)), 6)}", f"links{math.ceil(share * 2)}", f"stop{words[-1][-1] in '.!?:'}")
            nodes.append(Node(stack[-1][1], seen, " ".join(words)))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not hidden:
            text.append(piece)
            linked += len(piece) * inside_link

    def close(depth: int) -> None:
        nonlocal hidden
        flush()
        hidden -= sum(name in _HIDDEN for name, _ in stack[depth:])
        del stack[depth:]

    html = _OPEN_END.sub("", html)
    while match := _TAG.search(html, at):
        before = html[at:match.start()]
        if stack[-1][0] == "head" and before.strip():
            close(len(stack) - 1)
        add(before)
        at = match.end()
        if not match[2]:
            continue
        name, ending = match[2].lower(), bool(match[1])
        if stack[-1][0] == "head" and not ending and name not in _IN_HEAD:
            close(len(stack) - 1)
        if name in _INLINE:
            if name == "a":
                inside_link = not ending
            elif name == "br":
                add(" ")
            continue
        if ending:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                close(depth)
            else:
                flush()
            inside_link = False
            continue
        flush()
        inside_link = False
        if stack[-1][0] == "p":
            close(len(stack) - 1)
        if name in _CLOSES:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in _CLOSES[name]:
                    break
                if stack[i][0] == name:
                    close(i)
                    break
        if name in _VOID or match[3].endswith("/") and (name in _FOREIGN or any(n in _FOREIGN for n, _ in stack)):
            continue
        words = {w for v in _NAMED.findall(match[3]) for w in _WORD.findall(v.lower())} if match[3] else ()
        label = MAIN if "data-main" in match[3] else REST if "data-rest" in match[3] else None
        nodes.append(Node(stack[-1][1], (f"<{name}>", *sorted(f".{w}" for w in words)), label=label))
        stack.append((name, len(nodes) - 1))
        hidden += name in _HIDDEN
        if name in _RAW:
            end = re.compile(rf"</{name}\b", re.I).search(html, at)
            at = end.start() if end else len(html)
    if stack[-1][0] == "head" and html[at:].strip():
        close(len(stack) - 1)
    add(html[at:])
    flush()
    return nodes


@dataclass(frozen=True)
class MainTextModel:
    start: tuple[float, ...]
    steps: tuple[tuple[float, ...], ...]  # by the parent's state, then the child's
    seen: dict[str, tuple[float, ...]]


def fit_main_text(pages: list[str]) -> MainTextModel:
    """Count states, steps from parent to child and what is seen of each state
    in pages whose elements carry ``data-main`` or ``data-rest``.

    A label holds for all that is inside, up to the next one; elements with
    text of both kinds are mixed.
    """
    start, steps, seen, sizes = Counter(), Counter(), Counter(), Counter()
    for page in pages:
        nodes = page_tree(page)
        kinds: list[set[int]] = [set() for _ in nodes]
        for i, node in enumerate(nodes):
            if node.label is None:
                node.label = nodes[node.parent].label if node.parent >= 0 else REST
            if node.text is not None:
                kinds[i].add(node.label)
        for i in range(len(nodes) - 1, 0, -1):
            kinds[nodes[i].parent] |= kinds[i]
        states = [MIXED if len(k) > 1 else min(k, default=node.label) for k, node in zip(kinds, nodes)]
        start[states[0]] += 1
        for node, state in zip(nodes[1:], states[1:]):
            steps[states[node.parent], state] += 1
            sizes[state] += 1
            seen.update((word, state) for word in node.seen)
    three = range(3)
    rows = tuple(tuple((steps[a, b] + 0.1) / (sum(steps[a, c] for c in three) + 0.3) for b in three) for a in three)
    return MainTextModel(tuple((start[s] + 0.1) / (len(pages) + 0.3) for s in three), rows,
                         {w: tuple((seen[w, s] + 0.5) / (sizes[s] + 1) for s in three) for w in {w for w, _ in seen}})


def main_probabilities(nodes: list[Node], model: MainTextModel) -> list[float]:
    """For each node its probability of being main text, given the whole page."""
    three = range(3)

    def scaled(v: list[float]) -> list[float]:
        total = sum(v) or 1.0
        return [x / total for x in v]

    own = []
    for node in nodes:
        v = [1.0, 1.0, 0.0 if node.text is not None else 1.0]
        for word in node.seen:
            if word in model.seen:
                v = scaled([a * b for a, b in zip(v, model.seen[word])])
        own.append(v)
    up: list[list[float]] = [[]] * len(nodes)
    below = [list(v) for v in own]
    for i in range(len(nodes) - 1, 0, -1):
        up[i] = scaled([sum(model.steps[s][c] * below[i][c] for c in three) for s in three])
        p = nodes[i].parent
        below[p] = scaled([a * b for a, b in zip(below[p], up[i])])
    belief = [scaled([a * b for a, b in zip(below[0], model.start)])]
    for i in range(1, len(nodes)):
        rest = scaled([b / max(u, 1e-300) for b, u in zip(belief[nodes[i].parent], up[i])])
        down = [sum(rest[s] * model.steps[s][c] for s in three) for c in three]
        belief.append(scaled([a * b for a, b in zip(below[i], down)]))
    return [b[MAIN] for b in belief]


def main_text(html: str | None, model: MainTextModel) -> str:
    """Blocks of main text in page order, joined by line ends; references are
    decoded and white space inside a block is one space."""
    nodes = page_tree(html or "")
    chances = main_probabilities(nodes, model)
    return "\n".join(n.text for n, p in zip(nodes, chances) if n.text is not None and p >= 0.5)


def main_text_column(model: MainTextModel, html: str) -> Column:
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), model) for x in pages], pa.string())

    return extracted(html)


def extract_main_text(pages: DataFrame, model: MainTextModel, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each row in the column ``into``; it is
    empty for a page without any, and for a missing page."""
    return pages.withColumn(into, main_text_column(model, html))
