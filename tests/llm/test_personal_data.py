"""Personal data against plain regular expressions and hand-made corpora. All names, addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from orgspark.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def spans(docs):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in P.find_personal_data(docs, ["doc_id"]).collect()}


def test_forms_equal_plain_search(docs_of):
    rng = random.Random(1)
    pieces = ["4111 1111 1111 1111", "378282246310005", "+45 12 34 56 78", "+1 (202) 555-0143", "10.0.0.255", "1.2.3.256", "a@b.cd_x@y.z", "a.b@c", "😀", "ü", "\n", " ", ".", "-", "@", "+", "0", "9", "x", "007.1.2.3.4"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "a@b." + "c." * 50_000 + "d", "1" * 6_000, "a" * 300_000, "+1" + " " * 100_000, "x +45 12345678 " * 3000]
    rows = list(enumerate(texts))
    got = spans(docs_of(rows))
    for i, text in rows:
        want = plain(text) if len(text or "") < 200_000 else []
        assert [s for s in got[i] if s[0] in P.FORMS] == want, text[:80] if text else text


def corpus() -> list[str]:
    """300 texts; Zorkal always stands by one address, and so does Mibbet, who also occurs elsewhere at times."""
    rng = random.Random(2)
    common = ["the", "meeting", "on", "budget", "was", "moved", "room", "call", "please", "about", "again", "soon"]
    some = lambda n: " ".join(rng.choice(common) for _ in range(n))
    texts = [f"{some(9)} Zorkal {some(3)} zk1@mail.example {some(9)}" for _ in range(8)]
    texts += [f"{some(6)} Zorkal {some(6)}"]
    texts += [f"{some(9)} mibbet {some(3)} mb2@mail.example {some(9)}" for _ in range(8)] + [f"{some(5)} Mibbet {some(9)}" for _ in range(14)]
    copy = f"{some(9)} Quandor {some(4)} qd3@mail.example {some(9)}"
    return texts + [copy] * 20 + [some(20) for _ in range(300 - len(texts) - 20)]


def test_words_that_disclose_are_found_everywhere(docs_of):
    texts = corpus()
    got = spans(docs_of(list(enumerate(texts))))
    for i, text in enumerate(texts):
        want = plain(text) + [(kind, m.start(), m.end()) for kind, name in ((P.REVEALS, "zorkal"), (P.HINTS, "mibbet")) for m in re.finditer(rf"\b{name}\b", text, re.I)]
        assert got[i] == want, text


def test_share_of_information(docs_of):
    """Both words by the formula, from counts over all texts."""
    import math

    rows = P.with_forms(docs_of(list(enumerate(corpus()))).select("text"))
    words, n = P.disclosing_words(rows)
    assert n == 2 and {r.term: r.action for r in words.collect()} == {"zorkal": P.REVEALS, "mibbet": P.HINTS}
    assert math.log(8 * 300 / (8 * 9)) / math.log(300 / 8) > P.MOST_REVEALED
    assert P.MOST_HINTED < math.log(8 * 300 / (8 * 22)) / math.log(300 / 8) < P.MOST_REVEALED


def test_sanitized_text(spark):
    text = "Ask Zorkal (zk1@mail.example, +45 12 34 56 78) or Mibbet, room 7."
    marks = [("email", 12, 28), ("phone", 30, 45), ("ip", 33, 40), (P.REVEALS, 4, 10), (P.HINTS, 50, 56), (P.HINTS, 63, 64)]
    row = spark.createDataFrame([(text, marks), ("same", [])], f"text string, spans {P.SPANS}")
    assert [r[0] for r in row.select(P.sanitized("text", "spans")).collect()] == ["Ask  ([EMAIL], [PHONE]) or [NAME], room [NUMBER].", "same"]


def test_empty_table_and_clashing_columns(spark, docs_of):
    assert spans(docs_of([])) == {}
    odd = spark.createDataFrame([(1, "a@b.cd", "x", "y"), (1, "a@b.cd", "x", "y"), (None, None, None, None)], "doc_id long, text string, spans string, found string")
    got = P.find_personal_data(odd, ["doc_id", "found"]).select("doc_id", "found", F.size("spans").alias("n")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 'y', 1)", "(1, 'y', 1)", "(None, None, 0)"]


@pytest.mark.parametrize("digits,good", [("4111111111111111", True), ("4111111111111112", False), ("0", True), ("18", True)])
def test_check_digit(spark, digits, good):
    assert spark.range(1).select(P.luhn(F.lit(digits))).first()[0] is good
