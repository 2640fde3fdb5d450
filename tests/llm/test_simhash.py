import random

from xxhash import xxh64_intdigest

from cartwise.llm import simhash
from cartwise.llm.components import connected_components


def groups_of(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_components_equal_union_find(table):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    got = {r["node"]: r["component"] for r in connected_components(table(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in groups_of((a, b) for a, b in links if a != b).items()}
    assert connected_components(table([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two  Three\ntwo three four É".split()
    grams = [" ".join(w.lower() if w.isascii() else w for w in words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("One two  Three\ntwo three four É".encode()) % 2**64 == want
    assert simhash.fingerprint(b"One") % 2**64 == xxh64_intdigest(b"one", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_links_connect_what_brute_force_links(table):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:30]:
        for _ in range(3):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    crowd = rng.getrandbits(64)  # more fingerprints with common chains than are compared in pairs
    values |= {crowd ^ (1 << rng.randrange(9)) ^ (1 << rng.randrange(64)) for _ in range(250)}
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    prints = table([(v,) for v in values], "fingerprint long")
    for distance in (1, 2):
        links = [tuple(r) for r in simhash.link_fingerprints(prints, distance).collect()]
        close = [(a, b) for i, a in enumerate(values) for b in values[i:] if 0 < ((a ^ b) % 2**64).bit_count() <= distance]
        assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
        assert groups_of(links) == groups_of(close)


def test_one_document_of_each_group_stays(table):
    rng = random.Random(5)
    long = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    near = long[:1500] + ["changed"] + long[1501:]
    rows = [(4, " ".join(long), "a"), (2, " ".join(near), "b"), (9, " ".join(long), "c"), (9, " ".join(long), "c"),
            (5, None, "d"), (3, "", "e"), (7, "other words here", "f"), (None, "other words here", "g")]
    docs = table(rows, "doc_id long, text string, fingerprint string")
    close = (simhash.fingerprint(rows[0][1].encode()) ^ simhash.fingerprint(rows[1][1].encode())) % 2**64
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted([2, 3, 7] + [4] * (close.bit_count() > 2))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
