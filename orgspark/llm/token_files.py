"""Token files: documents as one long array of ids, cut into shards, with compressed document boundaries.

A shard is one binary file:

* eight 64-bit integers: a mark, the bytes of one id (2 or 4), the place of the shard (partition, number in
  it), the documents, the ids, how many of the first documents have no doc_id, and the first byte of the ids;
* the doc_ids in rising order and the end of each document in the id array, both Elias-Fano coded;
* the ids, little-endian, up to the file's last byte, a line feed.

The shards in their order hold the documents in rising order of doc_id. A trainer can map the ids of a shard
into memory and look up any document's range without a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orgspark.llm import tables
from orgspark.llm.elias_fano import EliasFano
from orgspark.llm.encoding import WordEncoder
from orgspark.llm.words import cuts, give_back_memory, text_bytes
from orgspark.session import materialize, track, work_path

MARK = 0x31444F54  # the bytes "TOD1"
HEAD = 8 * 8
# A shard is closed once it holds so many ids; a document is never split.
SHARD_IDS = 2_000_000
# Bytes of text encoded at once.
BLOCK_BYTES = 1 << 20

_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(model: str) -> WordEncoder:
    """One encoder per Python worker, so that the words it knows serve all tasks."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(model)
    return _ENCODERS[key]


class Shard:
    """The content of one shard file."""

    def __init__(self, partition: int, number: int, doc_ids: np.ndarray, nameless: int, ends: np.ndarray, ids: np.ndarray):
        self.partition, self.number, self.doc_ids, self.nameless, self.ends, self.ids = partition, number, doc_ids, nameless, ends, ids

    def to_bytes(self) -> bytes:
        index = EliasFano.encode(self.doc_ids).to_bytes() + EliasFano.encode(self.ends).to_bytes()
        index += bytes(-len(index) % 8)
        head = [MARK, self.ids.dtype.itemsize, self.partition, self.number, len(self.ends), len(self.ids), self.nameless, HEAD + len(index)]
        return np.array(head, dtype="<i8").tobytes() + index + self.ids.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        mark, width, partition, number, n_docs, n_ids, nameless, first = np.frombuffer(data, "<i8", 8).tolist()
        if mark != MARK:
            raise ValueError("not a token shard")
        doc_ids, at = EliasFano.from_bytes(data, HEAD)
        ends, _ = EliasFano.from_bytes(data, at)
        made = cls(partition, number, doc_ids.values(), nameless, ends.values(), np.frombuffer(data, f"<u{width}", n_ids, first))
        assert len(made.ends) == n_docs
        return made


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int = 2) -> None:
    """Writes the ids of every text, each followed by ``end_id``, as shard files to the folder ``path``.

    ``docs`` needs doc_id and text; other columns are ignored. ``model`` is the text of a tokenizer file.
    NULL and empty texts hold ``end_id`` alone. Documents without doc_id come first; equal doc_ids stay apart,
    ordered by text. An empty table gives no shard.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        width = np.dtype("<u2") if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.dtype("<u4")
        partition, number = TaskContext.get().partitionId(), 0
        names: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        held = nameless = 0

        def shard() -> pa.RecordBatch:
            doc_ids = np.concatenate(names)
            made = Shard(partition, number, doc_ids, nameless, np.cumsum(np.concatenate(lengths)), np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array([made.to_bytes()], pa.binary())], names=["shard"])

        for batch in batches:
            data, ends = text_bytes(batch.column(1))
            for at, stop in cuts(ends, BLOCK_BYTES):
                ids, counts = encoder.encode(data, ends[at : stop + 1])
                with_end = np.full(len(ids) + stop - at, end_id, dtype=width)
                closing = np.cumsum(counts + 1) - 1
                keep = np.ones(len(with_end), dtype=bool)
                keep[closing] = False
                with_end[keep] = ids
                own = batch.column(0)[at:stop]
                nameless += own.null_count
                # Rows without an id sort first; they take the id that follows, so that the ids never fall.
                known = own.drop_null().to_numpy(zero_copy_only=False)
                names.append(np.append(np.full(own.null_count, known[0] if len(known) else np.iinfo(np.int64).min), known))
                parts.append(with_end)
                lengths.append(counts + 1)
                held += len(with_end)
                if held >= SHARD_IDS:
                    yield shard()
                    names, parts, lengths, held, nameless, number = [], [], [], 0, 0, number + 1
                    give_back_memory()
        if names:
            yield shard()
        names, parts, lengths = [], [], []
        give_back_memory()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(encode, "shard binary")
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: doc_id, start, n_tokens (end id included) and ids_crc32.

    ``start`` counts the ids of all documents before it, over all shards; ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                shard = Shard.from_bytes(value.as_buffer())
                starts = np.append(0, shard.ends[:-1])
                wide = shard.ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), shard.ends.tolist())]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, shard.partition)), pa.array(np.full(n, shard.number)),
                        pa.array(shard.doc_ids, mask=np.arange(n) < shard.nameless),
                        pa.array(starts), pa.array(shard.ends - starts), pa.array(np.array(sums, dtype=np.int64)),
                    ],
                    names=["partition", "number", "doc_id", "begin", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    kind = "partition long, number long, doc_id long, begin long, n_tokens long, ids_crc32 long"
    rows = materialize(files.mapInArrow(index, kind), "token-index")
    sizes = rows.groupBy("partition", "number").agg(F.sum("n_tokens").alias("size"))
    # One row per shard of millions of ids, not per document.
    before = F.sum("size").over(Window.orderBy("partition", "number")) - F.col("size")
    first = sizes.select("partition", "number", before.alias("first"))
    return rows.join(first, ["partition", "number"]).select("doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_model(name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenize_documents(docs: DataFrame, model: str) -> DataFrame:
    """Writes token files of ``docs`` to the shared work folder and returns the index read back from them."""
    spark = docs.sparkSession

    def build() -> DataFrame:
        path = track(work_path(spark, "token-files"))
        write_token_files(docs, path, model)
        return read_token_files(spark, path)

    return tables.settle(spark, "token-index", build)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files of all documents."""
    return tokenize_documents(tables.read(spark, folder, "documents"), tokenizer_model())
