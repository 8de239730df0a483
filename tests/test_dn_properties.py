"""Name folding and DN helpers agree with plain Python versions on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from orgspark.functions import dn as D

ROOT = "OU=Staff,DC=corp,DC=example"
# Letters the folding touches, letters it must keep, separators, a combining accent and a non-BMP character.
ALPHABET = "aeÉéÀàçÇðÐñÑöÖüÜýÿŸþÞßẞæøåÆØÅ,\\ -–xZ" + "́" + "\U0001F600"


def py_fold(s: str) -> str:
    table = str.maketrans(D._FOLD_FROM, D._FOLD_TO, ",")
    return s.translate(table).replace("ß", "ss").replace("ẞ", "ss")


def py_dn(path: str) -> str:
    return ",".join("OU=" + seg for seg in reversed(py_fold(path).split("\\"))) + "," + ROOT


def py_parent(dn: str) -> str | None:
    for i, ch in enumerate(dn):
        if ch == "," and (i == 0 or dn[i - 1] != "\\"):
            return dn[i + 1 :]
    return None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=30), min_size=40, max_size=40))
def test_fold_and_target_dn_match_python(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select("p", D.fold_name("p").alias("f"), D.path_to_dn(D.fold_name("p"), ROOT).alias("t")).collect()
    for row in got:
        assert row.f == py_fold(row.p)
        assert row.t == py_dn(row.p)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="ab=,\\ ", min_size=0, max_size=20), min_size=40, max_size=40))
def test_parent_dn_matches_python(spark, dns):
    df = spark.createDataFrame([(d,) for d in dns], "d string")
    for row in df.select("d", D.parent_dn("d").alias("p")).collect():
        assert row.p == py_parent(row.d)
