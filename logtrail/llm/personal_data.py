"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their strict forms.  People also write "name (at) mail dot com" or leave out a
country code.  Around digits and at-signs the random field cuts the text into
segments, each an entity of some kind or a single other token.  Its features
look at a whole segment at once, such as how many digits it has or which word
stands before it.  A recursion over segments of bounded length finds the best
boundaries and kinds together.  It only adds what the patterns left.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
LONGEST = 18
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"@|[(\[]at[)\]]|[0-9](?:[\x20().0/-]{0,2}[0-9]){6,}")
_TOKENS = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is right as a check digit."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Strict matches ``(kind, start, end)``, by kind and then start; those of one kind don't overlap."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def segment_features(text: str, start: int, end: int, before: str) -> list[str]:
    """What a whole segment looks like; ``before`` is the last word in front of it, in lower case, if any."""
    part = text[start:end]
    digits = re.sub("[^0-9]", "", part)
    groups = re.findall("[0-9]+", part)
    letters = sum(c.isalpha() for c in part)
    out = ["any", *([f"before {before}"] if before else []), f"ends {part[0].isalnum() or part[0] in '+('}{part[-1].isalnum()}"]
    out.append("digits " + ("none" if not digits else "few" if len(digits) < 7 else "phone" if len(digits) < 12 else "between" if len(digits) < 13 else
                            "card" if len(digits) < 20 else "many"))
    if start and text[start - 1].isalnum() or end < len(text) and text[end].isalnum():
        out.append("cuts a word")
    if start and text[start - 1] in "+(@." or end < len(text) - 1 and text[end] in "@-." and text[end + 1].isalnum():
        out.append("goes on")
    if re.search(r"@|[(\[]at[)\]]", part):
        out.append("at and dot" if re.search(r"(?:@|[(\[]at[)\]])[^@]*(?:\.|[\x20(\[]dot[)\]\x20])\x20?[A-Za-z]{2,}$", part) else "at")
        out.append(f"spaces {len(re.findall(' [A-Za-z]', re.sub(r' ?[(\[]?(?:at|dot)[)\]]? ?', '', part)))}")
    elif letters:
        out.append("letters without at")
    elif digits:
        out.append("luhn" if len(digits) >= 13 and luhn(digits) else "no luhn")
        if len(groups) == 4 and max(map(len, groups)) <= 3:
            out.append("four short groups" if all(int(g) <= 255 for g in groups) else "four groups too large")
        out.append(f"groups {min(len(groups), 5)}")
        out.append("lengths " + " ".join(str(len(g)) for g in groups[:6]))
    return out


class SpanModel:
    """Weights of a semi-Markov conditional random field over text segments."""

    def __init__(self):
        self.weights: defaultdict[tuple[str, str], float] = defaultdict(float)

    def __getstate__(self):
        return dict(self.weights)

    def __setstate__(self, weights):
        self.weights = defaultdict(float, weights)

    def _lattice(self, text: str, before: str = "") -> tuple[list[int], dict]:
        """Token borders, and for each segment its kinds with features and scores; ``before`` is the last word in front of the text."""
        borders = [0, *(m.end() for m in _TOKENS.finditer(text))]
        segments = {}
        for i, start in enumerate(borders[:-1]):
            segments[i, i + 1] = [("", [], 0.0)]
            if text[start].isalnum() or text[start] in "+(":
                for j in range(i + 1, min(len(borders), i + LONGEST + 1)):
                    part = text[start:borders[j]]
                    if "\n" in part:
                        break
                    if not part[-1].isalnum() or len(part) < 6 or not re.search(r"@|[(\[]at[)\]]|[0-9].*[0-9]", part):
                        continue
                    features = segment_features(text, start, borders[j], before)
                    segments.setdefault((i, j), []).extend(
                        (kind, features, sum(self.weights[kind, f] for f in features)) for kind in KINDS)
            word = text[start:borders[i + 1]]
            before = word.lower() if word.isalpha() else before
        return borders, segments

    def best(self, text: str, before: str = "") -> list[Span]:
        """The entities of the best segmentation."""
        borders, segments = self._lattice(text, before)
        ends = defaultdict(list)
        for (i, j), kinds in segments.items():
            kind, _, score = max(kinds, key=lambda k: k[2])
            ends[j].append((i, kind, score))
        top: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for j in range(1, len(borders)):
            top.append(max((top[i][0] + score, i, kind) for i, kind, score in ends[j]))
        found, j = [], len(borders) - 1
        while j > 0:
            _, i, kind = top[j]
            if kind:
                found.append((kind, borders[i], borders[j]))
            j = i
        return found[::-1]

    def learn(self, text: str, spans: list[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the right segmentation."""
        borders, segments = self._lattice(text)
        n = len(borders)
        forward, backward = [-1e9] * n, [-1e9] * n
        forward[0] = backward[-1] = 0.0
        order = sorted(segments)
        for i, j in sorted(order, key=lambda s: s[1]):
            for _, _, score in segments[i, j]:
                forward[j] = _log_add(forward[j], forward[i] + score)
        for i, j in sorted(order, key=lambda s: -s[0]):
            for _, _, score in segments[i, j]:
                backward[i] = _log_add(backward[i], backward[j] + score)
        right = set(spans)
        for (i, j), kinds in segments.items():
            for kind, features, score in kinds:
                if kind:
                    chance = exp(min(0.0, forward[i] + score + backward[j] - forward[-1]))
                    step = rate * (((kind, borders[i], borders[j]) in right) - chance)
                    if abs(step) > 1e-5:
                        for f in features:
                            self.weights[kind, f] += step


def _log_add(a: float, b: float) -> float:
    a, b = max(a, b), min(a, b)
    return a + log(1 + exp(b - a)) if b > a - 40 else a


def made_up_examples(count: int, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Short invented texts with personal data in common spellings, and with harmless numbers."""
    rnd = random.Random(seed)
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rnd.choice("aeioulnrstdmkb") for _ in range(rnd.randrange(2, 9)))

    def entity(kind: str) -> str:
        if kind == "email":
            at, dot = rnd.choice([("@", "."), (" (at) ", " dot "), (" [at] ", " [dot] "), (" (at) ", "."), ("(at)", ".")])
            return word() + rnd.choice(["", "." + word(), digits(2)]) + at + word() + dot + rnd.choice(["com", "org", "net", "de"])
        if kind == "ip":
            return ".".join(str(rnd.randrange(256)) for _ in range(4))
        if kind == "card":
            body = rnd.choice("3456") + digits(14)
            whole = next(body + d for d in "0123456789" if luhn(body + d))
            return rnd.choice([whole, " ".join(whole[i:i + 4] for i in range(0, 16, 4)), "-".join(whole[i:i + 4] for i in range(0, 16, 4))])
        area = digits(3)
        return rnd.choice(["+1 ", "+49 ", "", "", "1-"]) + rnd.choice([f"({area}) ", f"{area}-", f"{area} "]) + digits(3) + rnd.choice("- ") + digits(4)

    harmless = [lambda: digits(rnd.randrange(1, 6)), lambda: f"{digits(3)},{digits(3)},{digits(3)}", lambda: f"20{digits(2)}-0{rnd.randrange(1, 9)}-1{rnd.randrange(9)}",
                lambda: f"{digits(2)}:{digits(2)}:{digits(2)}.{digits(3)}", lambda: digits(rnd.randrange(20, 30)), lambda: f"{digits(9)}", lambda: f"@{word()}",
                lambda: f"{digits(1)}.{digits(8)}", lambda: f"{digits(4)} {digits(4)}"]
    out = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rnd.randrange(4))), []
        for _ in range(rnd.randrange(1, 3)):
            kind = rnd.choice([*KINDS, *KINDS, "", "", ""])
            hint = {"phone": ["call", "phone", "tel"], "email": ["mail", "contact"], "card": ["card"], "ip": ["from", "host"]}.get(kind, ["number", "on"])
            text += " " + rnd.choice([word(), rnd.choice(hint) + rnd.choice(["", ":"])]) + " "
            part = entity(kind) if kind else rnd.choice(harmless)()
            if kind:
                spans.append((kind, len(text), len(text) + len(part)))
            text += part + rnd.choice(["", ".", ","])
        out.append((text + " " + word(), spans))
    return out


def fit_span_model(examples: list[tuple[str, list[Span]]] | None = None, rounds: int = 4) -> SpanModel:
    """Train on annotated texts; by default on invented ones."""
    examples = examples or made_up_examples(500)
    model = SpanModel()
    for turn in range(rounds):
        for text, spans in examples:
            model.learn(text, spans, 0.2 / (1 + turn))
    return model


def personal_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those the model adds where no pattern matched."""
    text = text or ""
    base = pattern_spans(text)
    regions: list[list] = []
    free, before = 0, ""
    for start, stop in [*sorted((s, e) for _, s, e in base), (len(text), len(text))]:
        # The model sees nothing of a pattern's span, so it reads a number next to one by itself.
        for match in _TRIGGER.finditer(text, free, start) if free < start else ():
            begin, end = max(free, match.start() - 40), min(start, match.end() + 40)
            if regions and begin <= regions[-1][1] and end - regions[-1][0] < 2000:
                regions[-1][1] = end
            else:
                regions.append([begin, end, before if begin == free else ""])
        if words := re.findall("[A-Za-z]+", text[max(free, start - 40):start]):
            before = words[-1].lower()
        free = max(free, stop)
    added = []
    for begin, end, before in regions:
        for kind, s, e in model.best(text[begin:end], before):
            if not added or added[-1][2] <= s + begin:
                added.append((kind, s + begin, e + begin))
    return base, added


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row's whole text; a null or empty text has none.

    Returns ``doc_id``, the number of pattern matches of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` and ``spans``.
    A span reads ``kind:start:end`` in code points, end exclusive; ``spans`` has
    all of them by kind and start, joined by commas, and ``base_sha256`` is the
    digest of the same text for the pattern matches alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    written = lambda spans: ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, added = personal_spans(text, shared.value)
                rows.append((*(sum(k == kind for k, *_ in base) for kind in KINDS),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(base + added)))
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds))], names=names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string")
