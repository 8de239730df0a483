"""Token files give back the ids of the tokenizer, in order, at the right places."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orgspark.llm import token_files
from orgspark.llm.elias_fano import EliasFano
from orgspark.llm.encoding import WordEncoder
from orgspark.llm.words import text_bytes

MODEL = token_files.tokenizer_model()


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [-5, 0, 3, 1 << 50], list(range(0, 90000, 7)), sorted(random.Random(1).choices(range(10**9), k=1000))])
def test_elias_fano_round_trip(values):
    packed = EliasFano.encode(np.array(values, dtype=np.int64)).to_bytes()
    back, end = EliasFano.from_bytes(b"xyz" + packed, 3)
    assert end == len(packed) + 3 and back.values().tolist() == values
    assert [back.select(i) for i in range(0, len(values), 13)] == values[::13]


def test_elias_fano_is_small():
    ends = np.cumsum(np.full(10000, 900))
    assert len(EliasFano.encode(ends).to_bytes()) < 10000 * 13 / 8


def test_words_encode_as_whole_texts():
    rng = random.Random(3)
    texts = ["", "a  b　 c   d", "<|endoftext|> a<|endoftext|>b", "it's  12\r\n\r\n\tx "]
    texts += ["".join(rng.choice("ab '12é 　\x85\x1c\n\t  .,!<|") for _ in range(50)) for _ in range(500)]
    ids, counts = WordEncoder(MODEL).encode(*text_bytes(pa.array(texts)))
    plain = Tokenizer.from_str(MODEL)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_index_matches_the_tokenizer(docs_of, monkeypatch):
    rng = random.Random(4)
    rows = [(i * 3 - 50, " ".join(rng.choice(["alpha", "Beta,", "ünï", "10"]) for _ in range(i % 60))) for i in range(300)]
    rows += [(None, "no id"), (None, None), (5000, None), (5001, "long text " * 20000), (7, "twice"), (7, "twice")]
    rng.shuffle(rows)
    got = token_files.tokenize_documents(docs_of(rows), MODEL).collect()
    plain, start, want = Tokenizer.from_str(MODEL), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(docs_of):
    assert token_files.tokenize_documents(docs_of([]), MODEL).collect() == []
