import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cartwise.llm import resampling

SCHEMA = "doc_id long, text string, rank string"
TARGET = "item_id long, text string"


def runs(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, min_words, buckets, longest):
    """Weights, scores and ranks in plain Python."""
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(r) for _, text, *_ in docs for r in runs(text, longest)[1])
    t = Counter(bucket(r) for _, text in target for r in runs(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for doc_id, text, *_ in docs:
        n, own = runs(text, longest)
        weight = sum(gain[bucket(r)] for r in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n))
    order = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order[:percent * len(order) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("segment_rows,longest", [(60, 1), (10 ** 6, 1), (60, 2)])
def test_equals_brute_force(table, segment_rows, longest):
    rng = random.Random(4)
    words = ["The", "a-b", "ÉCOLE", "école", "x1", "42", "no\tyes", "ſ", "ok!"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(40))), "x") for i in range(700)]
    docs += [(700, None, None), (701, "", None), (702, "the " * 200_000, None), (703, "·· !", None)]
    target = [(1, "the école x1 42"), (2, None), (2, "the the"), (None, "b")]
    got = resampling.resample(table(docs, SCHEMA).repartition(6), table(target, TARGET), 30, 10, buckets=50,
                              longest=longest, segment_rows=segment_rows)
    rows = sorted(map(tuple, got.collect()), key=lambda r: r[0])
    assert rows == brute_force(docs, target, 30, 10, 50, longest)


def test_odd_tables(table):
    docs = table([(1, "a b", None)] * 4 + [(None, "a b", None)] * 2, SCHEMA)
    target = table([(1, "a")], TARGET)
    got = resampling.resample(docs, target, 100, 1, segment_rows=2).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5, 6]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert {r["rank"] for r in resampling.resample(docs, target.limit(0)).collect()} == {None}


def test_every_document_once(spark, small_data):
    got = resampling.resample_documents(spark, small_data).collect()
    ranks = sorted(r["rank"] for r in got if r["rank"])
    assert len({r["doc_id"] for r in got}) == len(got) == 1000
    assert ranks == list(range(1, sum(r["n_features"] >= 20 for r in got) // 10 + 1))
