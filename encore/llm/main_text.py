"""Main text of web pages: boosted trees over DOM nodes with hierarchical decoding.

Going down from the root, a page passes from *outside* into the *article* and
may leave it again for a part that does not belong to it; it never re-enters.
Two sets of boosted trees judge every block element: whether the article begins
there, and whether it is left there, from text and link density, the tokens of
tag and attributes, depth and siblings.  Dynamic programming finds the most
likely labelling of the whole tree, so an element cannot be kept inside one
that was dropped.

The trees are fitted on pages laid out in common ways around paragraphs of a
bounded sample of the given pages; see ``training_page``.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.boosted_trees import BoostedTrees

#: Pages whose paragraphs fill the training pages (in expectation), how many of these paragraphs
#: at most, and training pages.
SAMPLE_PAGES, SAMPLE_PARAGRAPHS, TRAINING_PAGES = 200, 10_000, 1200

#: Log-odds below which a page is taken to have no article at all.
LEAST_GAIN = -4.0

#: Markup: comments, declarations, elements whose content holds no tags, and tags.  A quote counts
#: only around a whole attribute value; a stray or unclosed one ends with its tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea|title)\b"
    r"[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')(?=[\s/>])|[^>])*)(?:>|\Z)",
    re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements within a line of text; every other element is a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
                   "meter picture q s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not the page's.  They may lack an end tag, and then end with their parent.
HIDDEN = frozenset("noscript template svg select button".split())
#: A new block of the key's kind ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}


class Node:
    """A block element; ``parts`` holds its own text runs and its child nodes in page order."""

    __slots__ = ("tag", "tokens", "parent", "depth", "parts", "links", "label", "hidden")

    def __init__(self, tag: str, tokens: list[str], parent: Node | None, label: int = 0):
        self.tag, self.tokens, self.parent, self.parts, self.links = tag, tokens, parent, [], 0
        self.depth = parent.depth + 1 if parent else 0
        self.label = label
        self.hidden = tag in HIDDEN or parent is not None and parent.hidden


def parse(page: str) -> list[Node]:
    """The block elements of a page, parents before children; the first is a root that holds all."""
    node = Node("root", [], None)
    nodes, in_link, at = [node], False, 0

    def text(upto: int) -> None:
        if upto > at:
            run = html.unescape(page[at:upto])
            node.parts.append(run)
            if in_link:
                node.links += len(run.strip())

    for m in MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "head":
            # Its end tag may be missing; what it holds is skipped element by element.
            continue
        if not m[2] and (node.hidden or tag in HIDDEN):
            # Hidden elements hang on their parent, but no part of the page leads to them.
            closes_itself = (node.hidden or tag == "svg") and m[4].rstrip().endswith("/")
            if tag not in VOID and not closes_itself:
                node = Node(tag, [], node)
        elif tag == "a" and not node.hidden:
            in_link = not m[2]
        elif tag == "br":
            node.parts.append(" ")
        elif tag in INLINE and not node.hidden or tag in VOID and tag != "hr":
            continue
        elif m[2]:
            up = node
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                node = up.parent
        else:
            if node.tag == "p" or node.tag in ENDS.get(tag, ()):
                node = node.parent
                if node.tag in ENDS.get(tag, ()):
                    node = node.parent
            found = [(a[0].lower(), a[1] or a[2] or a[3]) for a in ATTRIBUTE.findall(m[4])] if m[4] else []
            tokens = [t.lower() for _, value in found for t in TOKEN.findall(value)]
            child = Node(tag, tokens, node)
            node.parts.append(child)
            nodes.append(child)
            if tag != "hr":
                node = child
            in_link = False
    text(len(page))
    return nodes


def node_features(nodes: list[Node], odds: dict[str, float]) -> np.ndarray:
    """A row of numbers for each node; ``odds``: how strongly a tag or attribute token speaks for the article."""
    n = len(nodes)
    place = {id(x): i for i, x in enumerate(nodes)}
    own = np.array([sum(len(p.strip()) for p in x.parts if isinstance(p, str)) for x in nodes], dtype=float)
    stops = np.array([sum(p.count(".") + p.count(",") for p in x.parts if isinstance(p, str)) for x in nodes], dtype=float)
    size, links, dots, below = own.copy(), np.array([x.links for x in nodes], dtype=float), stops, np.ones(n)
    paragraphs = np.array([x.tag == "p" for x in nodes], dtype=float)
    for i in range(n - 1, 0, -1):
        up = place[id(nodes[i].parent)]
        for total in (size, links, dots, below, paragraphs):
            total[up] += total[i]
    tags = [Counter() for _ in nodes]
    for x in nodes[1:]:
        tags[place[id(x.parent)]][x.tag] += 1
    children = [sum(found.values()) for found in tags]
    rows = np.zeros((n, 18))
    path = np.zeros((n, 2))
    for i, x in enumerate(nodes):
        tokens = [odds.get(t, 0.0) for t in x.tokens]
        tag = odds.get(f"<{x.tag}>", 0.0)
        up = place[id(x.parent)] if x.parent else 0
        path[i] = min(path[up][0], tag, *tokens), max(path[up][1], tag, *tokens)
        siblings = tags[up] if x.parent else {}
        rows[i] = (tag, min(tokens, default=0), max(tokens, default=0), sum(tokens), *path[i], x.depth,
                   np.log1p(size[i]), np.log1p(own[i]), links[i] / (size[i] + 1), size[i] / below[i],
                   dots[i] / (size[i] + 1), paragraphs[i], size[i] / (size[0] + 1), size[i] / (size[up] + 1),
                   np.log1p(children[up] if x.parent else 0), np.log1p(siblings.get(x.tag, 0)), np.log1p(below[i]))
    return rows


def decode(nodes: list[Node], enter: np.ndarray, leave: np.ndarray) -> list[bool]:
    """Whether each node belongs to the article, by the most likely labelling of the whole tree.

    States: 0 outside, 1 article, 2 left the article.  They never fall from parent to child.
    ``enter`` and ``leave`` are the log-odds that a child of an outside node begins the
    article, and that a child of an article node leaves it.
    """
    place = {id(x): i for i, x in enumerate(nodes)}
    # Logarithms of the four probabilities, and the best score below a node in each state.
    stay_out, go_in = -np.logaddexp(0, enter), -np.logaddexp(0, -enter)
    stay_in, go_out = -np.logaddexp(0, leave), -np.logaddexp(0, -leave)
    below, moves = np.zeros((len(nodes), 2)), np.zeros((len(nodes), 2), dtype=bool)
    for i in range(len(nodes) - 1, 0, -1):
        up, (out, within) = place[id(nodes[i].parent)], below[i]
        moves[i] = go_in[i] + within > stay_out[i] + out, go_out[i] > stay_in[i] + within
        below[up] += max(go_in[i] + within, stay_out[i] + out), max(go_out[i], stay_in[i] + within)
    if len(nodes) > 1 and not moves[1:, 0].any():
        # Nearly every page has an article: take its likeliest start unless that is far-fetched.
        gain = (go_in + below[:, 1] - stay_out - below[:, 0])[1:]
        moves[1 + int(np.argmax(gain)), 0] = gain.max() > LEAST_GAIN
    state = [0] * len(nodes)
    for i in range(1, len(nodes)):
        up = state[place[id(nodes[i].parent)]]
        state[i] = 2 if up == 2 else up + int(moves[i][up])
    return [x == 1 for x in state]


def blocks(nodes: list[Node], keep: list[bool]) -> str:
    """The text blocks of kept nodes in page order, one per line."""
    kept = {id(x) for x, k in zip(nodes, keep) if k}
    out, run = [], []

    def close() -> None:
        if line := " ".join("".join(run).split()):
            out.append(line)
        run.clear()

    stack = [iter([nodes[0]])]
    owner = [None]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            close()
            stack.pop()
            owner.pop()
        elif isinstance(part, Node):
            close()
            stack.append(iter(part.parts))
            owner.append(part)
        elif id(owner[-1]) in kept:
            run.append(part)
    return "\n".join(out)


#: Invented layouts: how sites commonly mark an article and what stands around or inside it.
ARTICLE = ["article", "article class=post", "main", "div class=content", "div id=content", "div class=article-body",
           "div class=entry-content", "div class=post-content", "section class=story", "div class=text", "div id=main",
           "div role=main", "div class=page", "div", "section", "div itemprop=articleBody"]
LINKS = ["nav", "nav class=menu", "ul class=menu", "div class=navbar", "div class=breadcrumbs", "div id=navigation",
         "div class=share", "div class=social", "div class=related", "div class=tags", "ul class=links"]
TEXTS = ["aside", "aside class=sidebar", "div class=sidebar", "div id=sidebar", "div class=ad", "div class=ads",
         "div class=advert", "div class=advertisement", "div class=banner", "div class=promo", "div class=sponsored",
         "div class=cookie-notice", "div class=cookie-consent", "div class=notice", "div role=alert", "div class=popup",
         "div class=newsletter", "div class=subscribe", "form", "form class=search", "div class=widget",
         "div class=disclaimer", "div class=copyright", "div class=modal"]
COMMENTS = ["section class=comments", "div id=comments", "div class=comment-list", "div class=reader-comments",
            "ol class=commentlist", "div class=responses", "div class=discussion", "section id=comments"]


def training_page(texts: list[str], rng: random.Random) -> str:
    """An invented page in a random layout; the attribute ``y=1`` marks the article, ``y=2`` what to leave out of it."""
    def short() -> str:
        found = rng.choice(texts).split()
        at = rng.randrange(len(found))
        return html.escape(" ".join(found[at: at + rng.choice([3, 8, 15, 40])]))

    def wrap(kind: str, inner: str, mark: str = "") -> str:
        return f"<{kind}{mark}>{inner}</{kind.split()[0]}>"

    def aside(mark: str = "") -> str:
        pick = rng.random()
        if pick < 0.4:
            item = lambda: f'<a href="/x">{" ".join(short().split()[:3])}</a>'
            items = [rng.choice([lambda: f"<li>{item()}</li>", item])() for _ in range(rng.randint(2, 9))]
            return wrap(rng.choice(LINKS), "".join(items), mark)
        if pick < 0.85:
            body = short() if rng.random() < 0.5 else f"<p>{short()}</p>" * rng.randint(1, 3)
            return wrap(rng.choice(TEXTS), body, mark)
        notes = "".join(wrap(rng.choice(["div class=comment", "li", "div", "article class=comment", "p"]),
                             rng.choice(["<p>{}</p>", "{}"]).format(html.escape(rng.choice(texts)[:600])))
                        for _ in range(rng.randint(1, 6)))
        return wrap(rng.choice(COMMENTS), notes, mark)

    body = [f"<h1>{short()}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        line = html.escape(rng.choice(texts)) if rng.random() < 0.8 else short()
        body.append(rng.choice([f"<p>{line}</p>"] * 8 + [f"<h2>{short()}</h2><p>{line}</p>", f"<div>{line}</div>",
                                f"<ul><li>{short()}</li><li>{short()}</li></ul>", f"<blockquote>{line}</blockquote>",
                                f"<table><tr><td>{short()}</td><td>{short()}</td></tr></table>"]))
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        body.insert(rng.randint(0, len(body)), aside(" y=2"))
    article = wrap(rng.choice(ARTICLE), "".join(body), " y=1")
    for _ in range(rng.choice([0, 0, 1, 2])):
        around = [aside() for _ in range(rng.choice([0, 0, 1, 2]))]
        around.insert(rng.randint(0, len(around)), article)
        article = wrap(rng.choice(["div", "div class=container", "div class=wrapper", "main", "div id=page"]), "".join(around))
    top = wrap(rng.choice(["header", "div class=header", "div id=masthead"]), short() + aside()) if rng.random() < 0.6 else ""
    end = wrap(rng.choice(["footer", "div class=footer", "div id=footer"]), f"&copy; {short()}") if rng.random() < 0.9 else ""
    before, after = ("".join(aside() for _ in range(rng.randint(0, 3))) for _ in range(2))
    return f"<html><head><title>{short()}</title></head><body>{top}{before}{article}{after}{end}</body></html>"


MARK = re.compile(r"\sy=([12])")


class MainTextModel:
    """Token odds and two sets of boosted trees; ``extract`` gives the main text of a page."""

    def fit(self, texts: list[str], pages: int = TRAINING_PAGES, seed: int = 0) -> MainTextModel:
        rng, trees = random.Random(seed), []
        for _ in range(pages):
            page = training_page(texts, rng)
            # The marks stand in opening tags, in page order, as the parsed nodes do.
            marks = [int(m[1]) if (m := MARK.search(tag[4])) else 0 for tag in
                     (t.groups(default="") and ["", *t.groups(default="")] for t in MARKUP.finditer(page))
                     if tag[3] and not tag[2] and tag[3].lower() not in INLINE | VOID | {"head"}]
            nodes = parse(page)
            for node, mark in zip(nodes[1:], marks, strict=True):
                node.label = mark or node.parent.label
            trees.append(nodes)
        seen: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for nodes in trees:
            for node in nodes[1:]:
                for token in {f"<{node.tag}>", *node.tokens}:
                    seen[token][node.label == 1] += 1
        self.odds = {t: float(np.log((yes + 1) / (no + 1))) for t, (no, yes) in seen.items() if yes + no >= 5}
        x = np.concatenate([node_features(nodes, self.odds)[1:] for nodes in trees])
        parent, label = np.array([(n.parent.label, n.label) for nodes in trees for n in nodes[1:]]).T
        self.enter = BoostedTrees().fit(x[parent == 0], (label[parent == 0] == 1).astype(float))
        self.leave = BoostedTrees().fit(x[parent == 1], (label[parent == 1] == 2).astype(float))
        return self

    def extract(self, pages: list[str]) -> list[str]:
        parsed = [parse(page) for page in pages]
        x = np.concatenate([node_features(nodes, self.odds) for nodes in parsed])
        enter, leave = self.enter.predict(x), self.leave.predict(x)
        found, at = [], 0
        for nodes in parsed:
            own = slice(at, at := at + len(nodes))
            found.append(blocks(nodes, decode(nodes, enter[own], leave[own])))
        return found


def fit_main_text(pages: DataFrame, html_col: str = "html") -> MainTextModel:
    """Fit the model on training pages filled with paragraphs of about ``SAMPLE_PAGES`` of the given pages."""
    def paragraphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [" ".join("".join(p for p in node.parts if isinstance(p, str)).split())
                     for page in batch["page"] for node in parse(page) if node.tag == "p"]
            yield pd.DataFrame({"line": [line for line in lines if line]})

    pages = pages.select(F.col(html_col).alias("page")).where(F.length("page") > 0)
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page"), F.lit(10 ** 15)) < share * 10 ** 15).distinct()
    lines = chosen.mapInPandas(paragraphs, "line string").distinct().orderBy(F.xxhash64("line"), "line").limit(SAMPLE_PARAGRAPHS)
    return MainTextModel().fit(sorted(r["line"] for r in lines.collect()) or ["Words of a page without paragraphs."])


def extract_main_text(pages: DataFrame, model: MainTextModel, html_col: str = "html") -> DataFrame:
    """``pages`` with its html replaced by a column ``text``, the article's blocks joined by newlines.

    A null or empty page has the empty text.  Repeated rows and other columns
    are kept.  Broken markup is read as far as it goes: an element ends with
    its parent, and a cut tag ends the page.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 200):
                found += shared.value.extract(batch.iloc[at: at + 200].tolist())
            yield pd.Series(found, dtype=object)

    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c != html_col],
                        extract(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
