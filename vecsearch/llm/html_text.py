"""Main text of web pages: the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Words score by the elements they stand in,
tags cost a little; both weights are learnt from labelled pages. One linear scan finds the
contiguous stretch with the largest sum, which is the article; words inside it that score
below zero (an advert between two paragraphs) are left out. Such a gap costs nothing where an
element around it scores above zero, so that a long one does not cut the article in two.

A null page gives an empty text, and so does one without any main text. Every page is read
whole, unclosed and cut-off markup included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vecsearch.llm.labelled_pages import LABELLED_PAGES
from vecsearch.session import ship_package

# An attribute's name and value: a quote opens a value only directly after the equals sign.
NAME_VALUE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)?+"""
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|%s)*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""" % NAME_VALUE, re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
MAY_HIDE = re.compile(r"hidden|display\s*:\s*none", re.I)
HIDDEN = re.compile(r"""hidden=.*|aria-hidden=["']?true.*|style=.*display\s*:\s*none.*""", re.I | re.S)
NAME_WORD = re.compile(r"[a-z]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup td th time tt u var wbr".split())
UNSEEN = set("head script style noscript template textarea select option button svg iframe object canvas audio video math".split())
RAW = set("script style textarea title noscript iframe template".split())
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())


def is_hidden(attributes: str) -> bool:
    """Whether an attribute hides its element; other attributes may speak of hidden things."""
    return bool(MAY_HIDE.search(attributes)) and any(HIDDEN.fullmatch(f"{n}={v}") for n, v in re.findall(NAME_VALUE, attributes))


def read_page(html: str, score: Callable[[frozenset], float] = lambda features: 0.0):
    """``(text runs, tags)`` in page order: runs are ``(position, block, text, features, marks, gap)``,
    tags ``(position, name, gap)``. Features name the elements around the run. A gap is unseen or does
    not score above zero, but stands in an element that does."""
    runs, tags = [], []
    # Name, features, marks, whether this or an outer element scores above zero, whether it is a gap.
    stack: list[tuple[str, frozenset, frozenset, bool, bool]] = [("", frozenset(), frozenset(), False, False)]
    opened: Counter = Counter()  # open elements by name
    block = position = at = 0

    def close(first: int) -> None:
        opened.subtract(element[0] for element in stack[first:])
        del stack[first:]

    def text(part: str) -> None:
        nonlocal position
        if part and "!" not in stack[-1][1]:
            runs.append((position, block, unescape(part), stack[-1][1], stack[-1][2], stack[-1][4]))
            position += 1

    while found := MARKUP.search(html, at):
        text(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3)
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            block += 1
        elif name in ("br", "td", "th"):
            text(" ")
        tags.append((position, name, stack[-1][4]))
        position += 1
        if closing:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        ends = CLOSES_ITSELF.get(name) or ({"p"} if name in ENDS_PARAGRAPH else ())
        for i in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ends) else ():
            if stack[i][0] in ends:
                close(i)
                break
            if stack[i][0] not in INLINE:
                break
        if name in VOID:
            continue
        own = {name, *(f".{w}" for _, v in ATTRIBUTE.findall(attributes) for w in NAME_WORD.findall(v.lower()))} if attributes else {name}
        if name in UNSEEN or attributes and is_hidden(attributes):
            own.add("!")
        marks = {m for m in ("data-main", "data-rest") if m in attributes}
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        features = stack[-1][1] | own
        good = "!" not in features and score(features) > 0
        opened[name] += 1
        stack.append((name, features, stack[-1][2] | marks, good or stack[-1][3], stack[-1][3] and not good))
    text(html[at:])
    return runs, tags


def fit_weights(pages: list[str], rounds: int = 400) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of words (by element or class name around them) and of tags from labelled pages.

    Words: logistic regression of "is main text". Tags: how much rarer a tag is within main
    text, always below zero."""
    rows, counts = [], {}
    for page in pages:
        runs, tags = read_page(page)
        inside = [p for p, *_, marks, _ in runs if marks == {"data-main"}]
        rows += [(f, len(t.split()), marks == {"data-main"}) for _, _, t, f, marks, _ in runs if t.strip()]
        for p, name, _ in tags:
            counts.setdefault(name, [1, 1])[int(inside[0] <= p <= inside[-1])] += 1
    names = sorted({f for features, *_ in rows for f in features} - {"html", "body"})
    x = np.array([[1.0, *(n in features for n in names)] for features, *_ in rows])
    y = np.array([main for *_, main in rows], float)
    weight = np.sqrt([n for _, n, _ in rows])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        error = weight * (1 / (1 + np.exp(-x @ w)) - y)
        w -= 2.0 * (x.T @ error / weight.sum() + 0.0005 * w)
    tag = {n: float(np.clip(0.1 * np.log(i / o), -0.3, -0.02)) for n, (o, i) in counts.items()}
    return {"": float(w[0])} | dict(zip(names, map(float, w[1:]))), tag


def main_text(html: str | None, weights: tuple[dict[str, float], dict[str, float]]) -> str:
    """The article's blocks in page order, one a line."""
    words, tag_cost = weights
    known: dict[frozenset, float] = {frozenset(): words[""]}

    def score(features: frozenset) -> float:
        if features not in known:
            known[features] = words[""] + sum(words.get(f, 0.0) for f in features)
        return known[features]

    runs, tags = read_page(html or "", score)
    items = [(p, 0.0 if gap else tag_cost.get(name, -0.1), None) for p, name, gap in tags]
    items += [(run[0], 0.0 if run[5] else known[run[3]] * len(run[2].split()), run) for run in runs]
    items.sort(key=lambda x: x[0])
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, (_, score, _) in enumerate(items):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    blocks: dict[int, list[str]] = {}
    for _, _, run in items[slice(*region)]:
        if run and known[run[3]] > 0:
            blocks.setdefault(run[1], []).append(run[2])
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, *, html: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                 labelled: list[str] = LABELLED_PAGES) -> DataFrame:
    """``(*keep, text, n_chars)`` for every page; ``n_chars`` counts code points."""
    ship_package(pages.sparkSession)
    weights = fit_weights(labelled)
    names = [*keep, "text", "n_chars"]

    def kernel(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [main_text(h.as_py(), weights) for h in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], pa.array(texts, pa.string()),
                                                  pa.array(list(map(len, texts)), pa.int64())], names)

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html).mapInArrow(kernel, f"{kinds}, text STRING, n_chars BIGINT")
