"""Main text of web pages: a conditional random field labels the text blocks of a page in order.

A page is parsed into its leaf blocks. Their features are the names of the
elements around them (tags, classes and ids) and the look of their text. A
linear chain over "main text" and "other" is trained on labelled layouts, those
below and others composed of usual parts of pages, and decoded by Viterbi, so
that neighbours help where a block alone is unclear.

A name that stands around nearly the whole page says little about a single
block: a wrapper called "header" doesn't make an article part of the header.
Such names are features of their own.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = frozenset("script style template noscript head title textarea select option button svg iframe object".split())
#: Elements that leave an open head open, whose end tag may be missing; any other one, and text, is part of the body.
IN_HEAD = frozenset("head title style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Labelled layouts: one page a line, blocks as "label names look", label 1 for main text. A look is
#: long or short text, a link, or short text with a full stop (line).
LAYOUTS = """
0 nav,ul,li link|0 nav,ul,li link|0 div,ad line|1 article,h1 short|1 article,p long|1 article,p line|1 article,p long|0 footer short
0 header,nav,a link|0 header,div,logo short|1 main,article,h1 short|1 main,article,p long|1 main,article,p long|0 aside,sidebar,p long|0 footer,p line
0 div,menu,ul,li link|0 div,menu,ul,li link|1 div,content,h1 short|1 div,content,p long|1 div,content,p line|0 div,comments,p long|0 div,comments,p line|0 div,footer short
0 div,cookie,notice,p line|0 nav,li link|1 div,post,h2 short|1 div,post,p long|1 div,post,ul,li line|1 div,post,ul,li short|0 div,share link|0 div,related,a link|0 footer short
0 header,h1 short|0 nav,li link|1 main,p long|1 main,blockquote line|1 main,p long|0 form,label short|0 form,p line|0 footer,p line
0 div,banner,p line|1 article,h1 short|1 article,h2 short|1 article,p long|0 article,div,ad line|1 article,p long|0 article,aside,p long|1 article,p long|0 section,comments,li line|0 section,comments,li long
0 ul,li link|0 ul,li link|1 h1 short|1 p long|1 p long|1 p line|0 p link
1 p long|1 p line|1 p long
1 h1 short|1 p long|1 pre long|1 p long|0 div,copyright short
0 table,tr,td link|0 table,tr,td link|1 table,tr,td,p long|1 table,tr,td,p long|0 table,tr,td link
1 article,p line
0 nav,li link|1 article,h1 short|0 footer short
1 article,h1 short|1 article,table,tr,td short|1 article,table,tr,td short|1 article,table,tr,td line|1 article,p long|0 div,newsletter,p line
0 div,navigation,a link|0 div,breadcrumb,a link|1 div,article,h1 short|1 div,article,div long|1 div,article,div line|0 div,sidebar,div long|0 div,promo,div line|0 div,footer,div line
0 div,alert,p line|0 div,header,a link|1 div,entry,p long|1 div,entry,p link|1 div,entry,p long|0 div,comment,p long|0 div,reply,p long|0 div,subscribe,p line
"""
#: Parts that composed layouts are made of. Wrappers stand around any part, so they speak for neither label.
WRAPPERS = "div div,div section wrapper wrap container row col column page inner outer site body grid block region layout table,tr,td".split()
MAIN = "article main content post entry story blog text article,body post,content entry,content".split()
OTHER = ("nav menu header footer sidebar aside ad ads advert banner promo sponsor cookie notice consent form newsletter subscribe login search comment "
         "comments reply discussion related recommended share social breadcrumb pagination copyright legal widget").split()
COMPOSED = 200
#: Rough number of characters of each look, and the share of a page's text from which on a name stands around the page.
SIZES = {"long": 300, "line": 60, "short": 20, "link": 15}
AROUND = 0.9
EPOCHS = 100
PENALTY = 0.15


class BlockParser(HTMLParser):
    """Collects (names around, text, linked characters) of each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.hidden = 0
        self.blocks: list[tuple[frozenset[str], str, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = frozenset().union(*(names for _, names in self.open))
            self.blocks.append((around, text, self.linked))
        self.parts, self.linked = [], 0

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag == "body" or tag not in IN_HEAD and self.in_head():
            self.handle_endtag("head")
        if tag not in INLINE:
            self.flush()
            if any(t == "p" for t, _ in self.open[-8:]):
                self.handle_endtag("p")
            if self.open and self.open[-1][0] in CLOSES_ITSELF.get(tag, ()):
                self.handle_endtag(self.open[-1][0])
        said = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        self.open.append((tag, frozenset([tag, *re.findall("[a-z]+", said.lower())])))
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.parts.append(" ")

    def handle_endtag(self, tag):
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if place is None:
            return
        if any(t not in INLINE for t, _ in self.open[place:]):
            self.flush()
        self.hidden -= sum(t in HIDDEN for t, _ in self.open[place:])
        del self.open[place:]

    def handle_data(self, data):
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            self.parts.append(data)
            if any(t == "a" for t, _ in self.open[-4:]):
                self.linked += len(data.strip())


def blocks(html: str | None) -> list[tuple[frozenset[str], str, int]]:
    """The text blocks of a page in order."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def look(text: str, linked: int) -> str:
    if linked * 2 > len(text):
        return "link"
    return "long" if len(text) >= 100 else "line" if text[-1] in ".!?:;" else "short"


def features(page: list[tuple[frozenset[str] | set[str], str, int]]) -> list[list[str]]:
    """The features of each block (names around it, look, characters) of a page."""
    found = [({n.rstrip("s") if len(n) > 3 else n for n in names}, kind, size) for names, kind, size in page]
    filled: Counter = Counter()
    for names, _, size in found:
        filled.update(dict.fromkeys(names, size))
    enough = AROUND * sum(size for _, _, size in found)
    return [[*(f"around {n}" if filled[n] >= enough else f"in {n}" for n in sorted(names)), f"look {kind}", "any"] for names, kind, _ in found]


def labelled(layout: str) -> tuple[list[list[str]], list[int]]:
    """Features and labels of one line of layouts."""
    rows = [block.split(" ") for block in layout.split("|")]
    return features([(set(names.split(",")), kind, SIZES[kind]) for _, names, kind in rows]), [int(r[0]) for r in rows]


def composed(pages: int = COMPOSED) -> list[str]:
    """Layouts with a main text between other parts, each within some wrappers."""
    rng = random.Random(0)

    def part(label: int, name: str, kinds: str) -> list[str]:
        around = [*rng.sample(WRAPPERS, rng.randrange(4)), *([name] if name else [])]
        return [f"{label} {','.join([*around, rng.choice(['p', 'p', 'div', 'li'] if kind != 'link' else ['a', 'li'])])} {kind}" for kind in kinds.split()]

    def others(most: int) -> list[str]:
        return [b for _ in range(rng.randrange(most + 1)) for b in part(0, rng.choice(OTHER), rng.choice(["link link", "link", "line", "short", "long", "long line", "short link"]))]

    layouts = []
    for _ in range(pages):
        name = rng.choice([*MAIN, *[""] * len(MAIN)])
        text = part(1, name, " ".join(["long", *rng.choices(["long", "line", "short"], [6, 3, 1], k=rng.randrange(5))]))
        head = [re.sub(r",\w+ \w+$", f",{rng.choice(['h1', 'h2'])} short", text[0])] if rng.random() < 0.6 else []
        middle = rng.randrange(1, len(text) + 1)
        within = [f"0 {name or 'div'},{b[2:]}" for b in others(1)] if middle < len(text) else []
        layouts.append("|".join([*others(3), *head, *text[:middle], *within, *text[middle:], *others(3)]))
    return layouts


@lru_cache(maxsize=1)
def train(layouts: str = LAYOUTS) -> tuple[dict[str, float], tuple[tuple[float, float], tuple[float, float]]]:
    """Weights for "main text" of each feature, and of each pair of neighbouring labels.

    Gradient ascent on the penalised likelihood of all labelled pages, with steps that shrink for each feature.
    """
    pages = [labelled(line) for line in [*layouts.strip().splitlines() * 3, *composed()]]
    place = {f: i for i, f in enumerate(sorted({f for page, _ in pages for fs in page for f in fs}))}
    pages = [([[place[f] for f in fs] for fs in page], labels) for page, labels in pages]
    weight, moves, seen, turned = np.zeros(len(place)), np.zeros((2, 2)), np.ones(len(place)), np.ones((2, 2))
    for _ in range(EPOCHS):
        slope, turn = -PENALTY * weight, -PENALTY * moves
        for found, labels in pages:
            gain = np.exp(np.stack([np.zeros(len(found)), [weight[f].sum() for f in found]], axis=1))
            step = np.exp(moves)
            ahead, back = gain.copy(), np.ones_like(gain)
            for i in range(1, len(found)):
                ahead[i] *= ahead[i - 1] @ step
                ahead[i] /= ahead[i].sum()
            for i in range(len(found) - 2, -1, -1):
                back[i] = step @ (gain[i + 1] * back[i + 1])
                back[i] /= back[i].sum()
            chance = ahead * back / (ahead * back).sum(axis=1, keepdims=True)
            for i, f in enumerate(found):
                slope[f] += labels[i] - chance[i, 1]
                if i:
                    both = ahead[i - 1][:, None] * step * (gain[i] * back[i])
                    turn -= both / both.sum()
                    turn[labels[i - 1], labels[i]] += 1
        seen, turned = seen + slope ** 2, turned + turn ** 2
        weight, moves = weight + 0.5 * slope / np.sqrt(seen), moves + 0.5 * turn / np.sqrt(turned)
    return {f: float(weight[i]) for f, i in place.items()}, tuple(map(tuple, moves.tolist()))


def decode(found: list[list[str]], model: tuple) -> list[int]:
    """The likeliest labels of a page's blocks, by Viterbi."""
    weight, moves = model
    best, back = (0.0, 0.0), []
    for fs in found:
        gain = (0.0, sum(weight.get(f, 0.0) for f in fs))
        steps = [max((best[a] + (moves[a][b] if back else 0.0), a) for a in (0, 1)) for b in (0, 1)]
        back.append((steps[0][1], steps[1][1]))
        best = (steps[0][0] + gain[0], steps[1][0] + gain[1])
    labels, now = [], int(best[1] > best[0])
    for before in reversed(back):
        labels.append(now)
        now = before[now]
    return labels[::-1]


def main_text(html: str | None, model: tuple) -> str:
    """The blocks labelled as main text, joined by line ends; empty if there are none."""
    found = blocks(html)
    labels = decode(features([(names, look(text, linked), len(text)) for names, text, linked in found]), model)
    return "\n".join(text for (_, text, _), label in zip(found, labels) if label)


def page_texts(pages: DataFrame, html: str = "html", key: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, url, text, n_chars (code points) of every page.

    A null or empty page has an empty text; repeated rows are treated alike. Other columns are not read.
    """
    model = train()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, model) for h in batch], dtype=object)

    return pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), text(F.col(html)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
