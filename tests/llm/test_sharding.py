import random
from collections import Counter, defaultdict

import pytest

from cartwise.llm import sharding

SCHEMA = "doc_id long, source string, slot string, part int"


@pytest.mark.parametrize("part_rows", [60, 1_000_000])
def test_equal_shards_with_the_mixture_of_all(table, part_rows):
    rng = random.Random(3)
    rows = [(i, rng.choice(["web"] * 6 + ["books", "code", None]), "x", 1) for i in range(1003)]
    got = sharding.interleave(table(rows, SCHEMA), 10, part_rows=part_rows).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1003))
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(10)) and {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    whole, by = Counter(r[1] for r in rows), Counter((r["shard"], r["source"]) for r in got)
    assert all(abs(by[shard, source] - n / 10) <= 3 for source, n in whole.items() for shard in range(10))


def test_places_depend_on_rows_and_seed_alone(table):
    rows = [(i, "ab"[i % 2], None, i) for i in range(300)]
    docs = table(rows, SCHEMA)
    places = [sorted(map(tuple, sharding.interleave(d, 7, seed=s, part_rows=n).collect()), key=str)
              for d, s, n in [(docs, 1, 50), (docs.repartition(5), 1, 50), (docs.coalesce(1), 1, 1000), (docs, 2, 50)]]
    assert places[0] == places[1] == places[2] != places[3]


def test_order_equals_sorting_by_fraction(table):
    rows = [(i, "a" if i % 3 else "b", None, 0) for i in range(90)]
    got = sorted(sharding.interleave(table(rows, SCHEMA), 1).collect(), key=lambda r: r["slot"])
    seen = Counter()
    fractions = []
    for r in got:
        fractions.append((2 * seen[r["source"]] + 1) / (2 * (60 if r["source"] == "a" else 30)))
        seen[r["source"]] += 1
    assert fractions == sorted(fractions)


def test_odd_tables(table):
    docs = table([(1, None, "s", 1), (1, None, "s", 1), (None, "a", None, None), (1, "a", "t", 2)], SCHEMA)
    got = sharding.interleave(docs, 3).collect()
    assert Counter(r["shard"] for r in got) == {0: 2, 1: 1, 2: 1}
    assert got[0].asDict().keys() == {"doc_id", "source", "part", "shard", "slot"}
    assert sharding.interleave(docs.limit(0), 3).count() == 0


def test_written_shards_keep_their_order(spark, table, tmp_path):
    docs = table([(i, "ab"[i % 2], None, i) for i in range(100)], SCHEMA)
    placed = sharding.interleave(docs, 4)
    sharding.write_shards(placed, f"{tmp_path}/shards")
    read = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, read.select(placed.columns).collect())) == sorted(map(tuple, placed.collect()))


def test_every_document_once(spark, small_data):
    got = sharding.shard_documents(spark, small_data).collect()
    assert len({r["doc_id"] for r in got}) == len(got) == 1000
    assert {c for c in Counter(r["shard"] for r in got).values()} == {25}
