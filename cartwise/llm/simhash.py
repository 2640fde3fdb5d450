"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Fingerprints that differ in at most `distance` of 64 bits are linked. The bits
are cut into a ring of segments. If two fingerprints are that close, then from
some segment on, every chain of l consecutive segments differs in at most
l * distance / segments bits. The first chains of that ring must be equal, which
gives an equality join; the longer ones prune its candidates before the whole
fingerprints are compared.

Equal fingerprints are merged first, so copies cost nothing. Where many
different fingerprints share a chain, comparing all pairs would grow with the
square of their number; these are linked through the fingerprints one bit away
instead, which finds the same links in linear work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.tables import read_documents
from cartwise.session import materialize

SHINGLE = 3
DISTANCE = 2
SEGMENTS = 7
SEED = 42
#: Up to so many fingerprints that share a chain are compared in pairs.
PAIRED = 64

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of UTF-8 text as a signed 64-bit integer; 0 if it has no word."""
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, total, 50_000):
        part = words[at:min(at + 50_000, total) + size - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxh64_intdigest(gram, SEED) for gram in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_key, fingerprint) for every row of docs; text_key is a hash of the text."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             names=["doc_id", "text_key", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_key long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _chain_masks(length: int, segments: int) -> list[int]:
    """For every first segment, the bits of so many consecutive segments of the ring."""
    edges = [64 * i // segments for i in range(segments + 1)]
    bits = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
    return [_signed(sum(bits[(i + k) % segments] for k in range(length))) for i in range(segments)]


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the distance of each other.

    Every link is within the distance, and any two fingerprints that close are
    connected by links. `distance` may be 1 or 2, and the ring needs more
    segments than that.
    """
    if not 1 <= distance <= 2 or segments <= distance:
        raise ValueError("distance must be 1 or 2 and smaller than the number of segments")
    budgets = {length: length * distance // segments for length in range(1, segments + 1)}
    equal = max(length for length, budget in budgets.items() if budget == 0)
    chains = F.array(*(F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                       for i, mask in enumerate(_chain_masks(equal, segments))))
    keyed = prints.select("fingerprint", F.explode(chains).alias("k")).select("fingerprint", "k.*")
    shared = keyed.groupBy("chain", "bits").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(keyed.join(shared, ["chain", "bits"]), "chains")

    paired = members.where(F.col("n") <= PAIRED)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for length in range(equal + 1, segments + 1):
        masks = F.array(*map(F.lit, _chain_masks(length, segments)))
        within &= F.bit_count(differ.bitwiseAND(F.get(masks, F.col("chain")))) <= budgets[length]
    pairs = (paired.select("chain", "bits", F.col("fingerprint").alias("a"))
             .join(paired.select("chain", "bits", F.col("fingerprint").alias("b")), ["chain", "bits"])
             .where(within).where(F.bit_count(differ) <= distance).select("a", "b"))

    crowded = members.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    # Two fingerprints 2 bits apart meet at one in the middle; for distance 1 the meeting point is one of the two.
    near = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    meeting = crowded.select("fingerprint", F.explode(near).alias("at"))
    if distance == 1:
        meeting = meeting.join(crowded.select(F.col("fingerprint").alias("at")), "at")
        return pairs.union(meeting.select("fingerprint", "at").where("fingerprint <> at"))
    first = meeting.groupBy("at").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(meeting.join(first, "at").select("fingerprint", "b").where("fingerprint <> b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id, representative) for every row of docs.

    component_id is the smallest doc_id that links reach. `representative` is
    the (doc_id, text_key) of the group's first document. Texts without a word,
    null ones included, have fingerprint 0 and are linked like any other; null
    doc_ids never become a component_id unless a group has no other. Other
    columns of docs are ignored.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key")))
    own = F.coalesce(first, F.min(F.struct("doc_id", "text_key"))).alias("first")
    prints = rows.groupBy("fingerprint").agg(own)
    parts = connected_components(link_fingerprints(prints)) if distance == DISTANCE else connected_components(
        link_fingerprints(prints, distance))
    grouped = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    known = F.min(F.when(F.col("first.doc_id").isNotNull(), F.col("first")))
    heads = grouped.groupBy("component").agg(F.coalesce(known, F.min("first")).alias("representative"))
    groups = grouped.join(heads, "component").select("fingerprint", "representative")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", F.col("representative.doc_id").alias("component_id"), "representative")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the smallest doc_id.

    Repeated rows leave one row.
    """
    heads = near_duplicate_groups(docs, shingle, distance).select("representative.*").distinct().select(
        F.struct("doc_id", "text_key").alias("_key"))
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return keyed.join(heads, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, fingerprints at most 2 bits apart."""
    groups = near_duplicate_groups(read_documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
