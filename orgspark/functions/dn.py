"""Directory names: folding organisation names into container names, and distinguished names (DNs).

A DN lists its components leaf first, ``OU=c,OU=b,OU=Staff,DC=corp,DC=example``;
a comma preceded by a backslash is part of a value, not a separator. DNs are
compared ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgspark.functions.columns import col

# Accented letters folded to plain ones for container names, lower case then
# upper case, each followed by its replacement; æ, ø and å are kept.
_FOLD_FROM = "àáâãäçèéêëìíîïðñòóôõöùúûüýÿþ" + "ÀÁÂÃÄÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖÙÚÛÜÝŸÞ"
_FOLD_TO = "aaaaaceeeeiiiidnooooouuuuyyp" + "aaaaaceeeeiiiidnooooouuuuyyp"
# The sharp s, in both cases, becomes two letters.
_SHARP_S = ("ß", "ẞ")

# A comma that separates components: not preceded by a backslash.
COMPONENT_SEP = r"(?<!\\),"
PATH_SEP = "\\"


def fold_name(c: str | Column) -> Column:
    """Folds accented letters to plain lower-case ones and deletes commas; other characters stay.

    Only composed letters fold: a letter followed by a combining accent stays as it is.
    """
    # translate() deletes characters of the source set that have no counterpart: the comma.
    out = F.translate(col(c), _FOLD_FROM + ",", _FOLD_TO)
    for s in _SHARP_S:
        out = F.replace(out, F.lit(s), F.lit("ss"))
    return out


def path_to_dn(folded_path: str | Column, root: str) -> Column:
    """``a\\b`` becomes ``OU=b,OU=a,<root>``: segments reversed, used as they are, no escaping."""
    segments = F.split(col(folded_path), r"\\", -1)
    return F.concat(
        F.array_join(F.transform(F.reverse(segments), lambda s: F.concat(F.lit("OU="), s)), ","),
        F.lit("," + root),
    )


def parent_dn(dn: str | Column) -> Column:
    """The DN after its first separating comma; NULL when it has none."""
    d = col(dn)
    return F.when(d.rlike(COMPONENT_SEP), F.regexp_extract(d, r"^.*?(?<!\\),(.*)$", 1))


def first_value(dn: str | Column) -> Column:
    """The value of the first component: ``b`` for ``OU=b,OU=a,...``."""
    first = F.split(col(dn), COMPONENT_SEP, 2).getItem(0)
    return F.regexp_extract(first, r"^[^=]*=(.*)$", 1)


def components(dn: str | Column) -> Column:
    """The DN's components, leaf first."""
    return F.split(col(dn), COMPONENT_SEP, -1)


def component_count(dn: str | Column) -> Column:
    return F.size(components(dn))


def suffixes(dn: str | Column) -> Column:
    """The DN and each of its ancestors: every suffix starting at a component boundary."""
    parts = components(dn)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), ","),
    )


def is_below(dn: str | Column, other: str) -> Column:
    """True when the DN lies strictly below ``other``, ignoring case."""
    return F.lower(col(dn)).endswith("," + other.lower())
