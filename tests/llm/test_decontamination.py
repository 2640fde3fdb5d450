import hashlib
import random
import re

import pytest

from cartwise.llm import decontamination as dc


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        for j in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[j:j + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    ids = ",".join(sorted(found))
    return len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("short", [False, True])
def test_equals_brute_force(table, short, monkeypatch):
    if short:
        monkeypatch.setattr(dc, "MAX_BROADCAST_WINDOWS", 0)
    rng = random.Random(8)
    vocabulary = ["Été", "one", "TWO", "x9", "y", "zz"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(14)) for i in range(12)] + [(10, "x9 x9 y. Zz"), (11, None), (12, "--"), (2, text(11))] * short
    docs = [(i, items[i % 12][1].upper().replace("É", "É") + " " + text(i) if i % 3 else text(30 * i)) for i in range(25)]
    docs += [(1, None), (2, ""), (2, docs[4][1]), (None, docs[4][1]), (30, items[0][1]), (30, items[0][1])]
    got = dc.report_contamination(table(docs, "doc_id long, text string"), table(items, "item_id long, text string"))
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(
        ((i, *brute_force(t, items)) for i, t in docs), key=key)


def test_drops_contaminated_documents_only(table):
    item = "a question of exactly eleven words stands here for the test"
    docs = table([(1, f"Before. {item.upper()} After.", 1), (2, item[:40], 2), (3, None, 3), (None, item, 4)],
                 "doc_id long, text string, items int")
    benchmark = table([(1, item)], "item_id long, text string")
    assert {r["doc_id"] for r in dc.drop_contaminated(docs, benchmark).collect()} == {2, 3}
    assert dc.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert dc.report_contamination(docs.limit(0), benchmark).count() == 0
