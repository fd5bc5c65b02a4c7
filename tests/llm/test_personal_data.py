"""Personal data against the plain patterns as written, and by exhaustive search.

All addresses and numbers are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import pytest

from stockyard.llm import personal_data as pd
from stockyard.llm import queries

SCHEMA = "doc_id long, text string, spans string"


def patterns(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    card = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    phone = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return ([("email", *m.span()) for m in email]
            + [("ip", *m.span()) for m in ip if all(int(p) <= 255 for p in m.group().split("."))]
            + [("card", *m.span()) for m in card if 16 <= len(digits(m)) <= 19 and pd.luhn(digits(m))]
            + [("phone", *m.span()) for m in phone if 8 <= len(digits(m)) <= 15])


def test_plain_spans_equal_the_patterns():
    parts = ["@", ".", "+", "-", " ", "(", ")", "1", "23", "255", "4111111111111111", "a", "b_c", "é", "\n", "%",
             "12.3.4.5", "a@b.c", "+1 (555) 010-0199", "0", "٣", "x@y"]
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pd.plain_spans(text) == patterns(text), text


@pytest.fixture(scope="module")
def field():
    lessons = [(c, gold, 3.0) for c, gold in pd._lessons(pd._EXAMPLES)]
    lessons += [(c, set(), 3.0) for text in pd._NO_DATA for c, _, _ in pd.regions(text, pd.plain_spans(text))]
    return pd.fit_field(lessons, 60)


def total(field, chosen) -> float:
    before, score = "", 0.0
    for c in sorted(chosen, key=lambda c: c.start):
        score += field.score(c) + field.weights.get(f"{before}>{c.kind}", 0.0)
        before = c.kind
    return score


def test_best_spans_and_expectations_by_exhaustive_search(field):
    from math import exp, isclose

    rng = random.Random(5)
    for _ in range(60):
        text = "".join(rng.choices(["+1 (555) 010-0199", "4111111111111111", "10.0.0.1", "555", "12", " ", " ", "."], k=5))
        for candidates, _, _ in pd.regions(text, pd.plain_spans(text)):
            if len(candidates) > 10:
                continue
            ways = [c for r in range(len(candidates) + 1) for c in itertools.combinations(candidates, r)
                    if all(a.end <= b.start or b.end <= a.start for a, b in itertools.combinations(c, 2))]
            scores = [total(field, way) for way in ways]
            spans = set(field.best(candidates, set()))
            found = [c for c in candidates if (c.kind, c.start, c.end) in spans]
            assert isclose(total(field, found), max(scores), abs_tol=1e-9)
            counts = pd._expected(field, candidates)
            for kind in {c.kind for c in candidates}:
                want = sum(exp(s) * sum(c.kind == kind for c in way) for s, way in zip(scores, ways)) / sum(map(exp, scores))
                assert isclose(counts[kind], want, rel_tol=1e-6, abs_tol=1e-12)


@pytest.mark.parametrize(("text", "found"), [
    ("call +1 (578) 555-6437 4918187128635271 now", {("phone", "+1 (578) 555-6437"), ("card", "4918187128635271")}),
    ("mail b at mail dot example dot com today", {("email", "b at mail dot example dot com")}),
    ("x (at) example.org.", {("email", "x (at) example.org")}),
    ("dial (555) 010-0199", {("phone", "(555) 010-0199")}),
    ("sum 0641917ea4e9feb9cda83477b57ac265, 1999 2004, 12.5", set()),
    ("we met at noon. dot", set()),
])
def test_finds_what_the_patterns_miss(field, text, found):
    assert {(kind, text[a:b]) for kind, a, b, _ in pd.spans_of(text, field)} == found


def test_query_on_odd_rows(spark, tmp_path):
    texts = [None, "", "a@b.co", "1.2.3.4 " * 3000, "é +1 555 010 0199", "a@b.co"]
    spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id or 0] or ""
        plain = ["{}:{}:{}".format(*s) for s in patterns(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert set(plain) <= set(filter(None, row.spans.split(",")))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k) for s in plain) for k in ("email", "ip", "card", "phone")]
