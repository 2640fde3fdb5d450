"""Packing tokenized documents into training sequences of a fixed length.

The method is minimum bin slack: a sequence is started with the longest piece
that is left, and a subset-sum over the available lengths (bits of an integer
stand for reachable sums) finds the fullest combination for the rest of it.

Only lengths matter for that, and there are at most `capacity` different ones.
So the plan is made from the number of pieces of each length, a table whose
size does not depend on the data, and each combination is repeated while its
pieces last. Pieces then find their places by their rank among those of equal
length, in joins that spread over the cluster.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.encoding import SpacelessWords, encoder, load_tokenizer_file
from cartwise.llm.tables import read_documents
from cartwise.session import materialize

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Parts into which the pieces of one length are dealt for ranking.
RANK_PARTS = 256

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLAN = "length long, first_rank long, end_rank long, copies long, first_sequence long, base long"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut into pieces of at most `capacity`.

    `ids` holds little-endian unsigned 32-bit ids; `end_id` closes each
    document. A null or empty text gives the end id alone. Other columns of
    docs are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        words = encoder(SpacelessWords, tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = words.encode(text or "") + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                 pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to room.

    counts lists lengths in descending order, so equal sums prefer long pieces
    and leave the short ones for later. Returns copies by length.
    """
    reach, layers, within = 1, [], (1 << (room + 1)) - 1
    for length, count in counts.items():
        left, copies = min(count, room // length), 1
        while left > 0 and not reach >> room & 1:
            copies = min(copies, left)
            layers.append((length, copies, reach))
            reach |= reach << length * copies & within
            left -= copies
            copies *= 2
    target, chosen = reach.bit_length() - 1, {}
    for length, copies, before in reversed(layers):
        if not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + copies
            target -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Which ranks of each length go to which sequences, as rows of PLAN.

    Every combination is repeated until one of its lengths runs short, which at
    least halves the count of that length; so the number of combinations
    depends on the number of lengths, not on the number of pieces.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length] > 0}
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        base = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            end = used[length] + times * copies
            rows.append((length, used[length], end, copies, sequence, base))
            used[length], base = end, base + length * copies
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces with the columns doc_id, piece and length.

    Sequences hold at most `capacity` tokens and are filled without gaps from
    offset 0. Repeated rows are pieces of their own. An empty table gives an
    empty one.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN)

    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = (dealt.withColumn("_within", within)
              .join(sizes.select("length", "_part", before.alias("_before")), ["length", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_within")))
    # The plan has a bounded number of rows: see plan_sequences.
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                         (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank"))
                         & (F.col("_rank") < F.col("end_rank")))
    nth = F.col("_rank") - F.col("first_rank")
    return placed.select(*pieces.columns,
                         (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                         (F.col("base") + nth % F.col("copies") * F.col("length")).alias("offset"))


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and its ids as bytes, in order.

    pieces are those of token_pieces with distinct (doc_id, piece); places come
    from pack. A sequence has at most `capacity` ids, so each group is small.
    """
    parts = places.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))


def place_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, load_tokenizer_file(TOKENIZER, tokenizer_dir))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(materialize(narrow, "pieces"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole documents table into sequences of 4,096 tokens."""
    return place_documents(read_documents(spark, data_dir, "doc_id", "text"))
