"""Text statistics agree with plain counting; the robust estimate finds planted outliers. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from orgspark.llm import quality
from orgspark.session import materialize


def _count(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics(docs_of):
    rng = random.Random(9)
    texts = ["".join(rng.choice("aabé  \t\n\r\x0b#*|😀 ") for _ in range(rng.randint(0, 400))) for _ in range(300)]
    texts += [None, "", " ", "a", "a b", "a a a", "a a a a", "x\nx\n\n\nx \nx", "one two three " * 20000]
    got = quality.text_statistics(docs_of(list(enumerate(texts))), ("doc_id",)).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _count(texts[r.doc_id]), repr(texts[r.doc_id])[:80]
    assert len(got) == len(texts)


def test_outliers_are_rejected_and_regular_texts_kept(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(max(2, round(rng.gauss(5, 1.5)))))
    rows = []
    for i in range(700):
        words = [word() for _ in range(int(50 + rng.lognormvariate(5, 0.5)))]
        if i % 10 == 0:  # a tenth are junk: words of thirty letters or symbols after each word
            words = [w * 7 for w in words] if i % 20 else [w + "###" for w in words]
        rows.append((i, " ".join(words), "en", "ab"[i % 2] if i % 50 else None))
    rows += [(1000, None, None, None), (1001, "few words", "en", "a"), (1002, "again and again " * 60, "fr", "a"), (1, rows[1][1], "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality.judged(materialize(quality.text_statistics(docs, ("doc_id", "lang", "source")), "counted")).collect()
    assert len(got) == len(rows)
    dropped = {r.doc_id for r in got if not r.kept}
    assert dropped == {i for i in range(0, 700, 10)} | {1000, 1001, 1002}
    assert {r.doc_id for r in got if r.base_failed} == {1000, 1001, 1002}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judged(quality.text_statistics(docs, ("doc_id", "lang", "source"))).collect() == []
