"""The main text of web pages, as the best-scoring stretch of each page.

A page is read as a sequence of tags and words.  Words score positive, those
typical of articles most, and tags negative; the stretch with the highest sum is
the main text, found in one linear scan.  The scores are learnt from pages that
mark their article themselves, with an ``article`` or ``main`` element.  Tags
that articles use between their words, such as those of lists, links and tables,
cost next to nothing, and tags inside a marked article nothing at all.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 3000
MARKED = {"article", "main"}
# Elements whose content is never part of an article.
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button",
            "select", "textarea", "head", "title", "object", "dialog", "menu"}
# The same, for what pages call their elements: whole names in class, id and role.
LEFT_OUT_NAMES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disclaimer
    footer menu nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsored subscribe widget
    ad-banner ad-container ad-slot ad-unit comment-list comment-respond comments-area comments-section cookie-banner cookie-consent
    cookie-notice footer-menu main-menu main-nav main-navigation nav-menu newsletter-signup page-footer post-navigation related-articles
    related-posts share-buttons sidebar-left sidebar-right site-footer site-nav site-navigation social-links social-share widget-area
    """.split())
BLOCKS = {"address", "article", "blockquote", "body", "dd", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5",
          "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "table", "tbody", "td", "th", "thead", "tr", "ul",
          "nav", "header", "footer", "aside", "form"}
# Elements of running text: a single word outweighs the tags around it.
PROSE = {"a", "abbr", "b", "blockquote", "br", "caption", "cite", "code", "col", "colgroup", "dd", "dl", "dt", "em", "figcaption", "figure",
         "h1", "h2", "h3", "h4", "h5", "h6", "i", "li", "mark", "ol", "p", "pre", "q", "s", "small", "strong", "sub", "sup", "table", "tbody",
         "td", "tfoot", "th", "thead", "time", "tr", "u", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_TABLE_PARTS = {"table", "caption", "colgroup", "tbody", "thead", "tfoot", "tr", "td", "th"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_ENDS_P = BLOCKS - _TABLE_PARTS - {"body", "html"} | {"center", "details", "dialog", "fieldset", "hgroup", "menu", "search", "summary", "table"}
_ENDS_SVG = (BLOCKS | PROSE | {"body", "img", "span"}) - {"a"}
# Start tags that end other elements: which, and the innermost element of what group they stay within.
_ENDS = {"li": (("li",), "list"), "dd": (("dd", "dt"), "list"), "dt": (("dd", "dt"), "list"), "body": (("head",), ""), "a": (("a",), "block"),
         "button": (("button",), "cell"), "td": (("td", "th"), "table"), "th": (("td", "th"), "table"),
         "tr": (("caption", "colgroup", "tr", "td", "th"), "table"),
         **dict.fromkeys(("tbody", "thead", "tfoot"), (("caption", "colgroup", "tbody", "thead", "tfoot", "tr", "td", "th"), "table"))}
_GROUPS = {name: ("h1" if name in _HEADINGS else name, *(["block"] if name in BLOCKS else []),
                  *(["cell"] if name in ("table", "caption", "td", "th") else []),
                  *(["list"] if name in BLOCKS - {"address", "div", "p", "li", "dd", "dt"} else [])) for name in BLOCKS | {"caption"}}
# Elements that may show other pages' articles in short.
_POINTING = {"nav", "aside", "footer"}
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^<]+|<", re.S)
_ATTRIBUTES = re.compile(r"([^\s\"'=/>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_UNKNOWN = {"word": 0.5, "tag": -1.0}
_LEAST_WORD, _PROSE_TAG, _LEFT_OUT_PART = 0.12, -0.02, -1.0
# A stretch of text without tags is long from this many words on; footers and adverts are mostly shorter.
LONG_TEXT = 32
_HASHES = 1 << 40


class _OpenElements:
    """The elements open at some place of a page, with HTML's rules for end tags that authors omit."""

    def __init__(self):
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(lambda: [-1])

    def add(self, name: str, number: int) -> None:
        for group in _groups(name):
            self.places[group].append(len(self.stack))
        self.stack.append((name, number))

    def cut(self, place: int) -> None:
        """End the element at a place and all in it."""
        while len(self.stack) > place:
            for group in _groups(self.stack.pop()[0]):
                self.places[group].pop()

    def end_before(self, name: str) -> None:
        """End what the start tag ``name`` ends."""
        if self.places["svg"][-1] > self.places["foreignobject"][-1] and name in _ENDS_SVG:
            self.cut(self.places["svg"][-1])
        if self.stack[-1][0] == "head" and name not in _IN_HEAD:
            self.cut(len(self.stack) - 1)
        ended, within = _ENDS.get(name, ((), ""))
        places = [p for n in ended if (p := self.places[n][-1]) > max(0, self.places[within][-1])]
        if places:
            self.cut(min(places))
        if name in _ENDS_P and self.places["p"][-1] > max(self.places["cell"][-1], self.places["button"][-1]):
            self.cut(self.places["p"][-1])


def _named_left_out(attributes: str) -> bool:
    names = " ".join(a or b or c for name, a, b, c in _ATTRIBUTES.findall(attributes) if name.lower() in ("class", "id", "role"))
    return not LEFT_OUT_NAMES.isdisjoint(names.lower().replace("_", "-").split())


def _groups(name: str) -> tuple[str, ...]:
    """The names under which an element is looked up; all headings share one, as any heading's end tag ends them."""
    return _GROUPS.get(name) or (name,)


def _tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """Tags as ``("<name" or "</name", "", left out, marked)``, text as ``("", text, left out, marked)``.

    An element that is or contains an ``article`` or ``main`` is not left out.  Only
    a complete ``nav``, ``aside`` or ``footer`` is, with the articles it points to.
    """
    found, at, size = [], 0, len(page)
    # By element, the first being the page itself.
    parents, left_out, marked, mains, complete = [0], [False], [False], [], set()
    opened = _OpenElements()
    while at < size:
        match = _TOKEN.match(page, at)
        at = match.end()
        name = match[2]
        if name is None:
            if match[0][0] != "<" or match[0] == "<":
                if opened.stack[-1][0] == "head" and not match[0].isspace():
                    opened.cut(len(opened.stack) - 1)
                found.append(("", match[0], opened.stack[-1][1]))
            continue
        name, attributes = name.lower(), match[3]
        if match[1]:
            group = _groups(name)[0]
            place = opened.places[group][-1]
            number = opened.stack[max(place, 0)][1]
            # An end tag does not reach out of a table cell, nor that of an inline element out of a block.
            wall = "table" if name in _TABLE_PARTS else "cell" if name in BLOCKS else "block"
            if place > 0 and (place >= opened.places[wall][-1] or left_out[number]):
                opened.cut(place)
                if name in _POINTING:
                    complete.add(number)
            else:
                number = opened.stack[-1][1]
            found.append(("</" + name, "", number))
            continue
        opened.end_before(name)
        empty = name in _VOID or attributes.endswith("/") and (name == "svg" or opened.places["svg"][-1] > 0)
        if not empty:
            parents.append(opened.stack[-1][1])
            left_out.append(name in LEFT_OUT or bool(attributes) and name not in ("html", "body") and _named_left_out(attributes))
            marked.append(name in MARKED)
            if name == "main":
                mains.append(len(parents) - 1)
            opened.add(name, len(parents) - 1)
        found.append(("<" + name, "", opened.stack[-1][1]))
        if name in _RAW and not empty:
            end = re.compile(rf"</{re.escape(name)}\b", re.I).search(page, at)
            at = end.start() if end else size
    holds_main, holds_article = set(mains), {number for number, own in enumerate(marked) if own}
    for number in range(len(parents) - 1, 0, -1):
        for holding in (holds_main, holds_article):
            if number in holding:
                holding.add(parents[number])
    for number, parent in enumerate(parents):
        kept = number in holds_main or number in holds_article and number not in complete
        left_out[number] = left_out[parent] or left_out[number] and not kept
        marked[number] |= marked[parent]
    return [(tag, text, left_out[number], marked[number]) for tag, text, number in found]


def _words_kind(tag: str, words: int) -> str:
    """The surroundings that words are scored by: the tag before them, and whether their stretch is long."""
    return f"words {tag}{' long' if words >= LONG_TEXT else ''}"


def count_features(page: str | None) -> Counter:
    """How many tags and words of each kind a page has inside and outside its marked article.

    Left-out elements count as outside, so that what they look like is known
    where other pages do not name them.
    """
    found, last = Counter(), ""
    tokens = _tokens(page or "")
    if any(marked and not left_out for *_, left_out, marked in tokens):
        for tag, text, left_out, marked in tokens:
            if tag:
                last = tag
                found[tag, marked and not left_out] += 1
            elif words := len(text.split()):
                found[_words_kind(last, words), marked and not left_out] += words
    return found


def learn_scores(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Scores of tags, and of words by their surroundings, from about ``most`` pages that mark their article.

    The pages are those whose id has a small enough hash; each task counts its own.  A score is the log-ratio of how common something is inside and outside, but
    always above 0 for words and below 0 for tags.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(count_features(page))
        rows = [(kind, inside, n) for (kind, inside), n in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, (pa.string(), pa.bool_(), pa.int64()))],
                                         names=["kind", "inside", "n"])

    marked = pages.filter(F.col(html_col).rlike("(?i)<(article|main)[\\s>]")).select(id_col, html_col)
    share = min(1.0, most / max(1, marked.count()))
    chosen = marked.filter(F.pmod(F.xxhash64(id_col), F.lit(_HASHES)) < int(share * _HASHES)).select(html_col)
    rows = chosen.mapInArrow(count, "kind string, inside boolean, n bigint").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    sums, counts = Counter(), {}
    for row in rows:
        group = row["kind"].startswith("words")
        sums[group, row["inside"]] += row["n"]
        counts.setdefault(row["kind"], Counter())[row["inside"]] += row["n"]
    scores = {}
    for kind, n in counts.items():
        group = kind.startswith("words")
        ratio = math.log((n[True] + 0.5) / (sums[group, True] + 1)) - math.log((n[False] + 0.5) / (sums[group, False] + 1))
        scores[kind] = max(_LEAST_WORD, min(3.0, ratio)) if group else max(-3.0, min(-0.05, ratio - 1))
    return scores


def best_stretch(scores: list[float]) -> slice:
    """The stretch with the highest sum, the one that ends first on ties; empty if no sum is above 0."""
    best, found, total, begin = 0.0, slice(0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, found = total, slice(begin, i + 1)
    return found


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The page's main text; blocks are separated by an empty line.  Empty if nothing scores above 0."""
    parts, value, last, was_out = [], [], "", False
    for tag, text, left_out, marked in _tokens(page or ""):
        if tag:
            last = tag
            parts.append((tag, ""))
            if marked or left_out and was_out:
                value.append(0.0)
            elif left_out:
                value.append(_LEFT_OUT_PART)
            else:
                value.append(_PROSE_TAG if tag.lstrip("</") in PROSE else scores.get(tag, _UNKNOWN["tag"]))
            was_out = left_out
        elif not left_out:
            parts.append(("", text))
            words = len(text.split())
            value.append(words * scores.get(_words_kind(last, words), _UNKNOWN["word"]))
    blocks, current = [], []
    for tag, text in parts[best_stretch(value)]:
        if tag.lstrip("</") in BLOCKS:
            blocks.append(current)
            current = []
        elif tag in ("<br", "</br"):
            current.append(" ")
        elif text:
            current.append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, current])
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, scores: dict[str, float], html_col: str = "html", out_col: str = "text") -> DataFrame:
    """The pages' other columns with the main text in place of the markup; null markup gives an empty text."""
    others = [c for c in pages.columns if c not in (html_col, out_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p, scores) for p in batch.column(len(others)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(others))), texts], names=[*others, out_col])

    rows = pages.select(*(F.col(f"`{c}`") for c in others), F.col(html_col).cast("string"))
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others), f"`{out_col}` string"])
    return rows.mapInArrow(extract, schema)
