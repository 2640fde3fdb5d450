"""Token ids in patched frame-of-reference blocks.

Ids are stored in blocks of 128. A block subtracts its smallest id and packs
what remains at the width that fits nine tenths of its values; the high bits of
the few larger values go to an exception list. An index holds the width and so
the start of every block, so a reader can decode any of them alone.

A shard is one row: some consecutive documents with their ids and lengths, and
the packed ids. Shards are written through Spark in Parquet files, so they can
lie in any store that Spark writes to. Tasks hold ascending ranges of doc_id.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.encoding import SpacedWords, encoder, load_tokenizer_file
from cartwise.llm.tables import read_documents
from cartwise.session import scratch_path

BLOCK = 128
FITTING = 0.9
SHARD_IDS = 500_000
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
MAGIC = b"PFR1"

SHARDS = "part int, first long, doc_ids array<long>, lengths array<long>, data binary"
ENTRIES = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as packed blocks.

    Layout, little-endian: magic, number of ids (u64), number of exceptions
    (u32); per block its minimum (u32) and width (u8); the blocks, each with
    one row of 128 bits for every bit of the width; the exceptions' positions
    (u64) and high bits (u32).
    """
    count = len(ids)
    blocks = np.resize(ids, (-(-count // BLOCK), BLOCK)) if count else np.zeros((0, BLOCK), np.uint32)
    if count % BLOCK:
        blocks[-1, count % BLOCK:] = ids[-1]
    low = blocks.min(axis=1) if count else np.zeros(0, np.uint32)
    rest = blocks - low[:, None]
    at = int(FITTING * (BLOCK - 1))
    widths = _bit_length(np.partition(rest, at, axis=1)[:, at]) if count else np.zeros(0, np.uint8)
    high = rest >> widths[:, None].astype(np.uint64)
    where = np.flatnonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    packed = np.zeros((starts[-1], BLOCK // 8), np.uint8)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        for bit in range(width):
            packed[starts[own] + bit] = np.packbits((rest[own] >> np.uint32(bit) & 1).astype(np.uint8), axis=1)
    return b"".join([MAGIC, struct.pack("<QI", count, len(where)), low.astype("<u4").tobytes(), widths.tobytes(),
                     packed.tobytes(), where.astype("<u8").tobytes(), high.ravel()[where].astype("<u4").tobytes()])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that encode_ids packed."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of packed token ids")
    count, exceptions = struct.unpack_from("<QI", data, 4)
    n, at = -(-count // BLOCK), 16
    low = np.frombuffer(data, "<u4", n, at)
    widths = np.frombuffer(data, np.uint8, n, at + 4 * n)
    starts = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    at += 5 * n
    packed = np.frombuffer(data, np.uint8, starts[-1] * BLOCK // 8, at).reshape(-1, BLOCK // 8)
    at += packed.size
    ids = np.zeros((n, BLOCK), np.uint32)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        values = np.zeros((len(own), BLOCK), np.uint32)
        for bit in range(width):
            values |= np.unpackbits(packed[starts[own] + bit], axis=1).astype(np.uint32) << np.uint32(bit)
        ids[own] = values
    where = np.frombuffer(data, "<u8", exceptions, at).astype(np.int64)
    high = np.frombuffer(data, "<u4", exceptions, at + 8 * exceptions)
    ids.ravel()[where] |= high << widths[where // BLOCK].astype(np.uint32)
    return (ids + low[:, None]).ravel()[:count]


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encodes every document, closed by end_id, and writes shards in ascending doc_id order.

    A null text counts as empty; rows with a null doc_id come first; repeated
    rows are documents of their own. Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches):
        words = encoder(SpacedWords, tokenizer_json)
        part = TaskContext.get().partitionId()
        first, size, doc_ids, texts = 0, 0, [], []

        def close():
            nonlocal first, size, doc_ids, texts
            lengths = [len(t) // 4 for t in texts]
            data = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
            batch = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                names=["part", "first", "doc_ids", "lengths", "data"])
            first, size, doc_ids, texts = first + size, 0, [], []
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                doc_ids.append(doc_id.as_py())
                texts.append(ids)
                size += len(ids) // 4
                if size >= SHARD_IDS:
                    yield close()
        if texts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "none").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids (binary, little-endian u32)."""
    return _read(spark, path, "doc_id long, start long, n_tokens long, ids binary", lambda ids: ids, pa.binary())


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Like read_token_shards, with the ids' CRC-32 in place of the ids."""
    return _read(spark, path, ENTRIES, zlib.crc32, pa.int64())


def _read(spark, path, schema, give, kind) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def decode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, data, at = (batch.column(i)[row].as_py() for i in range(4))
                ids, place, rows = memoryview(decode_ids(data).astype("<u4").tobytes()), 0, []
                for doc_id, length in zip(doc_ids, lengths):
                    rows.append((doc_id, at + place, length, give(bytes(ids[4 * place:4 * (place + length)]))))
                    place += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), kind))],
                    names=names)

    shards = spark.read.schema(SHARDS).parquet(path)
    # One row for each task that wrote shards, so the table is small whatever the data.
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = shards.join(F.broadcast(before), "part")
    return placed.select("doc_ids", "lengths", "data", (F.col("before") + F.col("first")).alias("at")).mapInArrow(
        decode, schema)


def token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of the whole documents table to files and reads each document's entry back."""
    path = scratch_path(spark, "token-ids")
    write_token_shards(read_documents(spark, data_dir), path, load_tokenizer_file(TOKENIZER, tokenizer_dir))
    return read_token_index(spark, path)
