"""Persons registered twice, against comparing every pair. All names and contacts are made up."""

from __future__ import annotations

import random
import unicodedata
from itertools import combinations

import pytest

from builders import frame
from orgspark.config import DirectoryNames
from orgspark.plans import duplicates as D


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(people, contacts) -> dict:
    """``contacts`` holds the plain form of each person's contacts."""
    name = {i: " ".join(unicodedata.normalize("NFC", f"{g} {f}".lower()).split()) for i, g, f in people}
    root = {i: i for i in name}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    linked = set()
    for a, b in combinations(sorted(name), 2):
        if contacts[a] & contacts[b] and edits(name[a], name[b]) <= 2:
            linked |= {a, b}
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    groups = {i: find(i) for i in linked}
    return {i: (g, sum(h == g for h in groups.values())) for i, g in groups.items()}


@pytest.mark.parametrize("few", [20, 1])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, few):
    """The second case finds all pairs by taking letters away, as for a contact that many share."""
    monkeypatch.setattr(D, "FEW_NAMES", few)
    rng = random.Random(4)
    given, family = ["Jens", "Jans", "  JENS ", "Søren", "Sóren", "Sóren", "Ann", "Anne", "Å"], ["Holm", "Hölm", "Holmer", "Lund Bech", "Lund Beck", "B", ""]
    people = [(i, rng.choice(given), rng.choice(family)) for i in range(120)]
    kinds = {"Email": lambda n: (f" Shared{n}@Mail.example ", f"e{n}"), "Phone": lambda n: (f"+45 12 34 {n:04d}", f"p{n}"), "Mobile": lambda n: (f"1234{n:04d}", f"p{n}")}
    contacts, rows = {i: set() for i, *_ in people}, []
    for i, *_ in people:
        for kind in rng.sample(list(kinds), 2):
            value, plain = kinds[kind](0 if rng.random() < 0.4 else rng.randrange(40))
            contacts[i].add(plain)
            rows += [{"address_id": len(rows) + k, "person_id": i, "type_title": kind, "value": value} for k in range(2)]
        rows.append({"address_id": 10_000 + i, "person_id": i, "type_title": rng.choice(["Postal", "Email"]), "value": " "})
    persons = frame(spark, "persons", [{"person_id": i, "given": g, "family": f} for i, g, f in people])
    got = {r.person_id: (r.group_id, r.group_size) for r in D.duplicate_persons(persons, frame(spark, "addresses", rows), DirectoryNames()).collect()}
    assert got == brute(people, contacts)


def test_one_name_with_one_contact_is_linked_once_each(spark):
    """Five hundred persons of the same name make a star, not all pairs."""
    persons = frame(spark, "persons", [{"person_id": i, "given": "Jens", "family": "Holm"} for i in range(500)])
    rows = frame(spark, "addresses", [{"address_id": i, "person_id": i, "type_title": "Phone", "value": "1"} for i in range(500)])
    got = D.duplicate_persons(persons, rows, DirectoryNames()).collect()
    assert {tuple(r)[1:] for r in got} == {(0, 500)} and len(got) == 500
