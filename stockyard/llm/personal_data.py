"""Find emails, IP addresses, card and phone numbers in texts.

Fixed patterns find the plain cases.  A semi-Markov conditional random field
judges every possible span as a whole and picks the best set of spans that
don't overlap, which also splits numbers that stand side by side and finds
addresses written out in words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from math import exp, inf, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive parts and the look-behind keep the time in proportion to the text, also for endless runs.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

#: Digit runs with at most three separators between them, which a span may cut anywhere.
_NUMBERS = re.compile(r"[0-9]++(?:[ ().+-]{1,3}+[0-9]++)*+")
_AT = r" ?[\[({](?:at|AT|@)[\])}] ?| (?:at|AT) "
_DOT = r" ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) |\."
_WRITTEN = re.compile(rf"(?P<at>{_AT})[A-Za-z0-9-]+(?:(?:{_DOT})[A-Za-z0-9-]+){{1,5}}")
_DOTS = re.compile(_DOT)
#: One of these is in every written address.
_WRITTEN_HINTS = ("dot", "DOT", *(f"{word}{bracket}" for word in ("at", "AT", "@") for bracket in ")]}"))
#: Digit runs in one number, and in a chain of numbers that is judged at once.
MAX_RUNS = 8
MAX_CHAIN = 1000


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlaps within a kind, by kind and start."""
    out: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            out.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            out.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
            out.append(("phone", m.start(), m.end()))
    return out


class Candidate:
    """A possible span: its kind, place and the names of its features."""

    __slots__ = ("kind", "start", "end", "features")

    def __init__(self, kind: str, start: int, end: int, features: list[str]):
        self.kind, self.start, self.end = kind, start, end
        self.features = [kind, *(f"{kind} {f}" for f in features)]


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Digit runs that only a few separators part.

    Longer chains than ``MAX_CHAIN`` are cut at the widest of the gaps before
    that, to bound the memory; only spans across such a gap are not considered.
    """
    for region in _NUMBERS.finditer(text):
        if region.end() - region.start() < 7:
            continue
        chain: list[tuple[int, int]] = []
        for run in _DIGITS.finditer(text, *region.span()):
            if len(chain) == MAX_CHAIN:
                cut = max(range(MAX_CHAIN - MAX_RUNS, MAX_CHAIN), key=lambda i: chain[i][0] - chain[i - 1][1])
                yield chain[:cut]
                chain = chain[cut:]
            chain.append(run.span())
        yield chain


def _number_candidates(text: str, runs: list[tuple[int, int]]) -> Iterator[Candidate]:
    glued_before = [text[a - 1: a].isalnum() or text[a - 1: a] in ("_", "=", "/", '"') for a, _ in runs]
    glued_after = [text[b: b + 1].isalnum() or text[b: b + 1] in ("_", "/") for _, b in runs]
    for i, (first, _) in enumerate(runs):
        digits, gaps, sizes = "", [], []
        for j in range(i, min(i + MAX_RUNS, len(runs))):
            a, b = runs[j]
            if len(digits) + b - a > 19:
                break
            if j > i:
                gaps.append(text[runs[j - 1][1]: a])
                if "+" in gaps[-1]:
                    break
            digits += text[a:b]
            sizes.append(b - a)
            n, groups = len(digits), len(sizes)
            glued = ["after word"] * glued_before[i] + ["before word"] * glued_after[j]
            if groups == 4 and gaps == ["."] * 3 and max(sizes) <= 3:
                in_range = all(int(text[s:e]) <= 255 for s, e in runs[i: j + 1])
                more = text[first - 1: first] == "." or j + 1 < len(runs) and text[b: runs[j + 1][0]] == "."
                yield Candidate("ip", first, b, [
                    "bytes" if in_range else "large part", *["longer chain"] * more, *glued])
            if 12 <= n <= 19 and n >= 3 * groups and not any("(" in g for g in gaps):
                form = "one group" if not gaps else (
                    "fours" if set(sizes[:-1]) == {4} and len(set(gaps)) == 1 else "mixed")
                yield Candidate("card", first, b, [
                    "check digit" if luhn(digits) else "wrong check digit",
                    "16 digits" if n == 16 else "other length", form, *glued])
            if 7 <= n <= 15 and n >= 2 * (groups - 1):
                start = first
                while start > first - 2 and text[start - 1: start] in ("+", "("):
                    start -= 1
                plus = "+" in text[start:first]
                yield Candidate("phone", start, b, [
                    "plus" if plus else "no plus", f"{n - (n == 11 and plus)} digits",
                    "area in brackets" if re.search(r"\([0-9]{2,5}\)", text[start:b]) else "no brackets",
                    "ends in four" if gaps and sizes[-1] == 4 else "other end",
                    "one group" if not gaps else "groups" if groups <= 5 else "many groups",
                    *["dotted"] * (gaps != [] and set(gaps) == {"."}), *glued])


def _email(text: str, start: int, end: int, at: str, dot: str, more: bool) -> Candidate:
    last = re.split(r"[^A-Za-z0-9]+", text[max(start, end - 64): end])[-1]
    return Candidate("email", start, end, [
        at, dot, "letters last" if last.isalpha() and 2 <= len(last) <= 6 else "other last",
        *["goes on"] * more, *["digit or dot"] * any(c in "0123456789._" for c in text[start: start + 12].split(" ")[0])])


def _written_emails(text: str) -> Iterator[Candidate]:
    for m in _WRITTEN.finditer(text) if any(h in text for h in _WRITTEN_HINTS) else ():
        start = m.start()
        while start > max(0, m.start() - 64) and text[start - 1] in _LOCAL:
            start -= 1
        at = "at in brackets" if m["at"].strip() not in ("at", "AT") else "at as word"
        dots = list(_DOTS.finditer(text, m.end("at"), m.end()))
        ends = [d.start() for d in dots[1:]] + [m.end()]
        for i, end in enumerate(ends):
            dot = "dot written" if any(d.group() != "." for d in dots[: i + 1]) else "dot"
            if start < m.start() and (at, dot) != ("at as word", "dot"):
                yield _email(text, start, end, at, dot, i + 1 < len(ends))


def regions(text: str, plain: list[Span]) -> Iterator[tuple[list[Candidate], set[Span], bool]]:
    """Stretches of text with candidates: these, the ``plain`` spans there, and whether something is left open.

    Open are written addresses, and numbers that the plain patterns explain
    only in part or that could be a card or phone number in another form.
    """
    for span in plain:
        if span[0] == "email":
            yield [_email(text, span[1], span[2], "sign", "dot", False)], {span}, False
    written: list[Candidate] = []
    for candidate in _written_emails(text):
        if written and candidate.start != written[0].start:
            yield written, set(), True
            written = []
        written.append(candidate)
    if written:
        yield written, set(), True
    numbers = sorted((s for s in plain if s[0] != "email"), key=lambda s: s[1])
    at = 0
    for runs in _chains(text):
        first, last = runs[0][0], runs[-1][1]
        candidates = list(_number_candidates(text, runs))
        if not candidates:
            continue
        gold = set()
        while at < len(numbers) and numbers[at][1] < last:
            if numbers[at][2] > first:
                gold.add(numbers[at])
            at += 1
        count = lambda a, b: sum(m.end() - m.start() for m in _DIGITS.finditer(text, a, b))
        digits, explained = count(first, last), sum(count(s, e) for _, s, e in gold)
        looks_like_one = digits >= 16 or text[first - 1: first] in ("+", "(")
        yield candidates, gold, digits != explained and (bool(gold) or looks_like_one)


class SpanField:
    """Weights of span features and of the order of kinds; scores add up over a region's chosen spans."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def score(self, candidate: Candidate) -> float:
        return sum(self.weights.get(f, 0.0) for f in candidate.features)

    def best(self, candidates: list[Candidate], fixed: set[Span]) -> list[Span]:
        """The spans without overlap whose total score is highest, ``fixed`` ones before all others."""
        by_end = sorted(range(len(candidates)), key=lambda i: candidates[i].end)
        value, back = [0.0] * len(candidates), [-1] * len(candidates)
        ended: dict[str, tuple[float, int]] = {"": (0.0, -1)}  # best way so far, by the kind of its last span
        top, passed = (0.0, -1), 0
        for i in sorted(range(len(candidates)), key=lambda i: candidates[i].start):
            c = candidates[i]
            while passed < len(by_end) and candidates[by_end[passed]].end <= c.start:
                j = by_end[passed]
                ended[candidates[j].kind] = max(ended.get(candidates[j].kind, (-inf, -1)), (value[j], j))
                passed += 1
            before, back[i] = max((v + self.weights.get(f"{kind}>{c.kind}", 0.0), j) for kind, (v, j) in ended.items())
            value[i] = before + self.score(c) + 1e6 * ((c.kind, c.start, c.end) in fixed)
            top = max(top, (value[i], i))
        out, i = [], top[1]
        while i >= 0:
            out.append((candidates[i].kind, candidates[i].start, candidates[i].end))
            i = back[i]
        return out


def _plus(a: float, b: float) -> float:
    """log(exp(a) + exp(b))."""
    if a < b:
        a, b = b, a
    return a if b == -inf else a + log1p(exp(b - a))


def _expected(field: SpanField, candidates: list[Candidate]) -> dict[str, float]:
    """How often each feature is expected among the chosen spans, over all ways to choose them."""
    n = len(candidates)
    scores = [field.score(c) for c in candidates]
    order = lambda a, b: field.weights.get(f"{a}>{b}", 0.0)

    def sweep(starts: list[int], ends: list[int], link) -> tuple[list[dict[str, float]], list[float]]:
        """For each span, the ways up to it, by the kind of the span next to it on that side."""
        sides: list[dict[str, float]] = [{}] * n
        inside, gathered, passed = [0.0] * n, {"": 0.0}, 0
        by_end = sorted(range(n), key=ends.__getitem__)
        for i in sorted(range(n), key=starts.__getitem__):
            while passed < n and ends[by_end[passed]] <= starts[i]:
                j = by_end[passed]
                gathered[candidates[j].kind] = _plus(gathered.get(candidates[j].kind, -inf), inside[j])
                passed += 1
            sides[i] = {k: v + link(k, candidates[i].kind) for k, v in gathered.items()}
            total = -inf
            for v in sides[i].values():
                total = _plus(total, v)
            inside[i] = total + scores[i]
        return sides, inside

    start, end = [c.start for c in candidates], [c.end for c in candidates]
    left, forward = sweep(start, end, order)
    _, backward = sweep([-e for e in end], [-s for s in start], lambda k, own: order(own, k))
    total = 0.0  # choosing no span at all
    for i in range(n):  # every other way has exactly one last span
        total = _plus(total, forward[i])
    counts: dict[str, float] = {}
    for i, c in enumerate(candidates):
        for kind, ways in left[i].items():
            share = exp(ways + backward[i] - total)
            counts[f"{kind}>{c.kind}"] = counts.get(f"{kind}>{c.kind}", 0.0) + share
            for f in c.features:
                counts[f] = counts.get(f, 0.0) + share
    return counts


def _observed(candidates: list[Candidate], gold: set[Span]) -> dict[str, float]:
    counts: dict[str, float] = {}
    before = ""
    for c in sorted((c for c in candidates if (c.kind, c.start, c.end) in gold), key=lambda c: c.start):
        for f in [*c.features, f"{before}>{c.kind}"]:
            counts[f] = counts.get(f, 0.0) + 1
        before = c.kind
    return counts


# Made-up values that show the forms a number or address can take; texts of the corpus add theirs.
_EXAMPLES = {
    "email": ["ana.b7@mail.example.com", "kim@example.org"],
    "ip": ["192.0.2.17", "198.51.100.203"],
    "card": ["4111111111111111", "5500005555555559"],
    "phone": ["+1 (555) 010-0199", "+44 20 7946 0958"],
}
_NO_DATA = ["1234567", "20240131 120000", "3.14.15.92.65", "1024 2048 4096 8192", "1999 - 2004 - 2010", "id 12345678901234567"]


def _variants(kind: str, value: str) -> list[str]:
    """Other ways to write a value, which the plain patterns miss."""
    if kind == "email":
        local, domain = value.split("@", 1)
        spoken = domain.replace(".", " dot ")
        return [f"{local} at {spoken}", f"{local} [at] {domain}", f"{local} (at) {domain.replace('.', ' (dot) ')}"]
    if kind == "card":
        return [".".join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", value)))]
    if kind == "phone" and (local := re.search(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$", value)):
        return [local.group(), local.group().strip("(").replace(") ", "-")]
    return []


def _lessons(values: dict[str, list[str]]) -> Iterator[tuple[list[Candidate], set[Span]]]:
    """Regions with known spans: each value alone, rewritten, and beside a value of another kind."""
    singles = [(kind, form) for kind, found in values.items() for value in found
               for form in [value, *_variants(kind, value)]]
    numbers = [(kind, value) for kind, found in values.items() if kind != "email" for value in found]
    texts = [[s] for s in singles] + [[a, b] for a in numbers for b in numbers if a != b]
    for parts in texts:
        text, gold = "", set()
        for kind, value in parts:
            text += " " if text else ""
            gold.add((kind, len(text), len(text) + len(value)))
            text += value
        found = [c for candidates, _, _ in regions(text, plain_spans(text)) for c in candidates]
        if gold <= {(c.kind, c.start, c.end) for c in found}:
            yield found, gold


def _pattern(candidates: list[Candidate], gold: set[Span]) -> str:
    """A region without its text: regions alike in all features share one pattern."""
    places = {p: i for i, p in enumerate(sorted({p for c in candidates for p in (c.start, c.end)}))}
    return json.dumps([[c.kind, places[c.start], places[c.end], c.features[1:], (c.kind, c.start, c.end) in gold]
                       for c in candidates])


def _read_pattern(pattern: str) -> tuple[list[Candidate], set[Span]]:
    candidates, gold = [], set()
    for kind, start, end, features, chosen in json.loads(pattern):
        candidates.append(Candidate(kind, start, end, []))
        candidates[-1].features = [kind, *features]
        if chosen:
            gold.add((kind, start, end))
    return candidates, gold


def fit_personal_data(docs: DataFrame, max_docs: int = 20_000, seed: int = 5, steps: int = 60) -> SpanField:
    """Learn from about ``max_docs`` texts in which the plain patterns leave no number unexplained.

    Their spans, values written in other ways, and made-up examples are what
    the field is fitted to, by maximum likelihood.  Regions alike in their
    features are counted by Spark; only the patterns, whose number the sample
    bounds, reach the driver.  A table without texts leaves the made-up ones.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("text").where(F.col("text").rlike("[0-9]{2}|@"))
    share = min(1.0, max_docs / max(docs.count(), 1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_pattern(candidates, gold) for text in batch.column(0).to_pylist()
                     for candidates, gold, unclear in regions(text, plain_spans(text))
                     if not unclear and len(candidates) <= 60
                     and gold <= {(c.kind, c.start, c.end) for c in candidates}]
            yield pa.RecordBatch.from_pydict({"pattern": pa.array(found, pa.string())})

    counted = texts.sample(share, seed).mapInArrow(task, "pattern string").groupBy("pattern").count().collect()
    lessons = [(*_read_pattern(r["pattern"]), 1 + log1p(r["count"])) for r in counted]
    lessons += [(candidates, gold, 3.0) for candidates, gold in _lessons(_EXAMPLES)]
    lessons += [(candidates, set(), 3.0) for text in _NO_DATA for candidates, _, _ in regions(text, plain_spans(text))]
    return fit_field(lessons, steps)


def fit_field(lessons: list[tuple[list[Candidate], set[Span], float]], steps: int, decay: float = 0.02) -> SpanField:
    """Maximum likelihood with a small pull towards zero, by gradient steps scaled per feature."""
    field = SpanField({kind: -2.0 for kind in KINDS})
    observed = [_observed(candidates, gold) for candidates, gold, _ in lessons]
    size: dict[str, float] = {}
    for _ in range(steps):
        slope = {f: -decay * w for f, w in field.weights.items()}
        for (candidates, _, weight), seen in zip(lessons, observed):
            for f, count in seen.items():
                slope[f] = slope.get(f, 0.0) + weight * count
            for f, count in _expected(field, candidates).items():
                slope[f] = slope.get(f, 0.0) - weight * count
        for f, s in slope.items():
            size[f] = size.get(f, 0.0) + s * s
            if s:
                field.weights[f] = field.weights.get(f, 0.0) + 0.5 * s / size[f] ** 0.5
    return field


def spans_of(text: str | None, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by kind and start, and whether a plain pattern finds them."""
    if not text:
        return []
    plain = plain_spans(text)
    chosen = {s for candidates, gold, _ in regions(text, plain) for s in field.best(candidates, gold)}
    found, settled = set(plain), 0
    by_start = iter(sorted(plain, key=lambda s: s[1]))
    next_plain = next(by_start, None)
    for span in sorted(chosen.difference(plain), key=lambda s: s[1]):  # none may touch a plain span
        while next_plain and next_plain[1] < span[2]:
            settled, next_plain = max(settled, next_plain[2]), next(by_start, None)
        if settled <= span[1]:
            found.add(span)
    plain = set(plain)
    return sorted(((k, s, e, (k, s, e) in plain) for k, s, e in found), key=lambda s: (KINDS.index(s[0]), *s[1:]))


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` without ``text``, with ``spans``: kind, start, end (code points, end exclusive) and ``plain``.

    Spans are sorted by kind (email, ip, card, phone) and start.  Each text is
    searched whole, in time proportional to its length.  A null or empty text
    has no spans; a column named ``spans`` is replaced; repeated rows each get
    their spans.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "spans")]
    source = docs.select(*kept, "text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "plain"), s)) for s in spans_of(text, field)]
                     for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], names=[*kept, "spans"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(task, ", ".join(
        [*columns, "spans array<struct<kind: string, start: int, end: int, plain: boolean>>"]))
