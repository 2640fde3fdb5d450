import hashlib
import random
import re

import pytest

from cartwise.llm.conversation_trie import COLUMNS, build_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def brute_force(rows):
    """The same nodes from a dictionary of all beginnings."""
    members, ending = {}, {}
    for conv, turns, *_ in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ending.setdefault(path, []).append(conv)
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        ends = ",".join(map(str, sorted(ending.get(node, []))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(table, rows, **options):
    found = build_trie(table(rows, SCHEMA), **options)
    assert found.columns == COLUMNS
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_equals_brute_force(table, container):
    rng = random.Random(5)
    # Made-up turns: few different ones, so that many conversations begin alike.
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), (None, "d  e\tf"), ("user", None), ("us", "era b")]
    rows = [(rng.randrange(10 ** 6), [rng.choice(turns) for _ in range(rng.randrange(6))], "x") for _ in range(150)]
    rows += [(i, [turns[0], turns[1]], None) for i in range(30)]
    assert trie(table, rows, container=container) == brute_force(rows)


def test_odd_conversations(table):
    rows = [(3, [], None), (3, [], None), (9, None, None), (12, [(None, None)], None), (7, [("", "")], None)]
    assert trie(table, rows) == trie(table, rows, container=1) == brute_force(rows)
    assert trie(table, rows + [(None, [("user", "hi")], None)]) == brute_force(rows)
    assert trie(table, []) == []


def test_long_conversations(table):
    long = [("user", f"turn {i % 50}") for i in range(20_000)]
    found = trie(table, [(1, long, None), (2, long[:-1] + [("user", "end")], None), (3, [("user", "word " * 300_000)], None)])
    assert len(found) == 1 + 20_000 + 1 + 1
    assert (1, 0, None, 3, 2, 3, 2 * 19_999, hashlib.sha256(b"").hexdigest()) in found
