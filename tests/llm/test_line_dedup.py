"""Shared runs of lines go, apart from their first occurrence; everything else stays as it was. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from orgspark.llm import line_dedup


def test_shared_runs_are_removed_wherever_they_stand(docs_of):
    rng = random.Random(12)
    line = lambda: " ".join(rng.choice("abcdefghij") * 3 for _ in range(6))
    shared = [line() for _ in range(30)]
    rows = []
    for i in range(40):
        own = [line() for _ in range(rng.randint(1, 12))]
        at = rng.randint(0, len(own))
        rows.append((i, "\n".join(own[:at] + (shared if i % 2 else []) + own[at:])))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "\n\n"), (None, "x\ny"), (5, rows[5][1]), (104, "word " * 50000)]
    docs = docs_of(rows)
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    after = defaultdict(list)
    for r in got.collect():
        after[r.doc_id].append(r)
    assert sum(map(len, after.values())) == len(rows)
    assert after[1][0].text == dict(rows)[1]
    for i, text in rows:
        left = after[i][0].text
        if i is None or i % 2 == 0 or i > 99:
            assert left == text
        elif i > 1:
            gone = [x for x in text.split("\n") if x not in left.split("\n")]
            assert set(gone) <= set(shared) and len(gone) >= 20, i
            assert [x for x in text.split("\n") if x not in shared] == [x for x in left.split("\n") if x not in shared]


def test_every_line_of_a_short_run_goes(docs_of):
    """Also where a run is part of a longer one, or its parts come from different documents."""
    texts = ["a b c d e f", "u c d v", "w b c x e f", "c d e", "k l", "l m", "k l m n", "o o o", "p o o", "q  r", "s q  t", "q  r y", "a z"]
    docs = docs_of([(i, t.replace(" ", "\n")) for i, t in enumerate(texts)])
    got = {r.doc_id: (r.text.replace("\n", " "), r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    left = ["a b c d e f", "u v", "w x", "", "k l", "l m", "n", "o o o", "p", "q  r", "s q  t", "y", "a z"]
    assert got == dict(enumerate(zip(left, [0, 1, 2, 1, 0, 0, 1, 0, 1, 0, 0, 1, 0])))


def test_equals_a_search_for_all_shared_runs(docs_of):
    """Random texts from few lines, so that runs overlap, repeat within a text and come from several documents."""
    rng = random.Random(7)
    pool = [rng.choice(["", " ", "x", "y"]) + str(i % 17) * (i % 5 > 0) for i in range(60)]
    known = [[rng.choice(pool) for _ in range(rng.randint(2, 15))] for _ in range(12)]
    texts = []
    for _ in range(150):
        lines = [f"own {rng.random()}" if rng.random() < 0.6 else rng.choice(pool) for _ in range(rng.randint(0, 8))]
        for run in rng.sample(known, rng.randint(0, 3)):
            at, first = rng.randint(0, len(lines)), rng.randint(0, len(run) - 2)
            lines[at:at] = run[first : rng.randint(first + 2, len(run))]
        texts.append("\n".join(lines))
    seen, want = {}, {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        filled = [k for k, x in enumerate(lines) if x.strip()]
        for place, (a, b) in enumerate(zip(filled, filled[1:])):
            doc, at = seen.setdefault(tuple(lines[a : b + 1]), (i, place))
            if doc != i or place > at + 1:
                gone.update(range(a, b + 1))
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), sum(k - 1 not in gone for k in gone))
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(docs_of(list(enumerate(texts)))).collect()}
    assert got == want
    assert sum(n > 0 for _, n in want.values()) > 50


def test_chunks_are_cut_alike_after_a_shift(docs_of):
    """What stands before a shared run changes its first chunk alone, and chunks together cover each text once."""
    run = [f"line {i}" for i in range(80)]
    docs = docs_of([(0, "\n".join(run)), (1, "\n".join(["new", "lines", *run]))])
    chunks = defaultdict(list)
    for r in line_dedup.content_chunks(line_dedup.rolling_hashes(docs)).orderBy("doc_id", "place").collect():
        assert r.place == sum(n for n, _ in chunks[r.doc_id])
        chunks[r.doc_id].append((r.n, r.hash))
    assert len(chunks[0]) > 5
    assert chunks[1][-len(chunks[0]) + 1 :] == chunks[0][1:]


def test_empty_table(docs_of):
    assert line_dedup.without_repeated_lines(docs_of([])).collect() == []


def test_repeated_runs_are_compared_without_their_texts(docs_of, monkeypatch):
    """Each text is read once to find the runs; after that only hashes and digests are joined."""
    joined = []
    parted = line_dedup.tables.parted
    monkeypatch.setattr(line_dedup.tables, "parted", lambda rows, key, keys: joined.append(rows.columns) or parted(rows, key, keys))
    found = line_dedup.repeated_runs(docs_of([(1, "a\nb\nc"), (2, "x\na\nb\nc"), (3, "b\nx")])).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.place, r.place + r.n)} == {(2, 1), (2, 2)}
    assert joined and all("text" not in columns for columns in joined)
