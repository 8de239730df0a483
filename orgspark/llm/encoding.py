"""Encoding many texts with a byte-level tokenizer, each different word once."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from orgspark.llm.words import is_space, span_hashes

# Distinct words kept by one Python worker; beyond that it starts anew.
MOST_WORDS = 1_000_000
# Pieces joined into one text for the tokenizer.
JOINED = 2000


class WordEncoder:
    """Gives the ids that ``tokenizer`` gives, for a tokenizer that never joins a word with the white space after it.

    Byte-level tokenizers of that kind cut a text before each run of white space, so the pieces between such
    cuts can be encoded alone. Pieces are told apart by 64-bit hashes.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_str(model)
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token)
        self._clear()

    def _clear(self) -> None:
        # Hashes of the known pieces in rising order, and where the ids of each lie. Arrays take a tenth of a dictionary.
        self.known = np.zeros(0, dtype=np.uint64)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash among the known ones, and whether it is there."""
        at = np.searchsorted(self.known, hashes)
        inside = at < len(self.known)
        inside[inside] = self.known[at[inside]] == hashes[inside]
        return at, inside

    def _learn(self, pieces: list[str], sizes: np.ndarray, hashes: np.ndarray) -> None:
        """Adds pieces of the given sizes in bytes. Those that no neighbour can change are encoded as joined texts."""
        apart = [k for k, p in enumerate(pieces) if not p[0].isspace() or p[-1].isspace() or "<|" in p]
        alone = np.zeros(len(pieces), dtype=bool)
        alone[apart] = True
        joined = np.flatnonzero(~alone).tolist()
        order = np.array(joined + apart, dtype=np.int64)
        texts = ["".join([pieces[k] for k in joined[i : i + JOINED]]) for i in range(0, len(joined), JOINED)]
        found = self.tokenizer.encode_batch_fast(texts + [pieces[k] for k in apart], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in found])
        token_ends, ends = np.cumsum(self.n_bytes[ids]), np.cumsum(sizes[order])
        if token_ends[-1] != ends[-1]:
            raise ValueError("the tokenizer is not byte-level")
        stops = np.searchsorted(token_ends, ends) + 1
        starts = np.append(0, stops[:-1])
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, dtype=np.uint32)])
        self.ids[self.used : end] = ids
        rising = np.argsort(hashes[order])
        added = hashes[order][rising]
        at = np.searchsorted(self.known, added)
        self.known = np.insert(self.known, at, added)
        self.starts = np.insert(self.starts, at, (self.used + starts)[rising])
        self.lengths = np.insert(self.lengths, at, (stops - starts)[rising])
        self.used = end

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts that ``ends`` delimits in the UTF-8 bytes ``data``, and how many each has."""
        base = int(ends[0])
        data, ends = data[base : int(ends[-1])], ends - base
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(ends) - 1, dtype=np.int64)
        space = is_space(data)
        cut = np.zeros(len(data), dtype=bool)
        # White space outside ASCII belongs to the run, so nothing is cut after bytes that may end such a character.
        cut[1:] = space[1:] & ~space[:-1] & (data[:-1] >= 0x20)
        after = np.flatnonzero(cut & np.append(False, data[:-1] >= 0x80))
        lead = np.where(after >= 3, data[after - 3], 0)
        cut[after[(data[after - 2] == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3))]] = False
        cut[ends[:-1][ends[:-1] < len(data)]] = True
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(data))
        inverse, hashes = pd.factorize(span_hashes(data, first, last))
        at = np.empty(len(hashes), dtype=np.int64)
        at[inverse] = np.arange(len(first))
        if len(self.known) + len(hashes) > MOST_WORDS:
            self._clear()
        places, known = self._find(hashes)
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            a, b = first[at[new]], last[at[new]]
            pieces = [raw[i:j].decode("utf-8", "replace") for i, j in zip(a.tolist(), b.tolist())]
            self._learn(pieces, b - a, hashes[new])
            places, _ = self._find(hashes)
        piece = places[inverse]
        lengths = self.lengths[piece]
        upto = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[piece] - upto + lengths, lengths) + np.arange(int(upto[-1]))]
        return ids, np.diff(np.append(0, upto)[np.searchsorted(first, ends)])
