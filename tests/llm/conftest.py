"""A small local session shared by the tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs, with further columns whose names might clash."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "a", None, 1, 2) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, n long, root long",
        )

    return build
