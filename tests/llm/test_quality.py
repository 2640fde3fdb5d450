import random
import re
from collections import Counter

from cartwise.llm import quality

CLEAN = ("The river ran past the old mill and turned east. Two boats lay at the bank, and a man sat in one of them. "
         "He looked up when the bell rang, then went back to his book. ")


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures_equal_brute_force(table):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "a b c d e f g h", "x " * 9, "x " * 40, CLEAN * 2, "É𝒳 #a|b\n\nq\nq\x0bq\nÉ𝒳 #a|b\n q"]
    texts += [" ".join(rng.choice("ab") for _ in range(n)) for n in range(5, 90, 4)]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.text_measures(docs).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == measures(texts[r["doc_id"]]), repr(texts[r["doc_id"]])


def test_accuracies_are_recovered():
    rng, truth = random.Random(7), [(0.99, 0.7), (0.95, 0.5), (0.97, 0.8), (0.92, 0.3)]
    seen = Counter()
    for _ in range(20_000):
        good = rng.random() < 0.7
        right = [rng.random() < accuracy[not good] for accuracy in truth]
        seen[tuple(0 if rng.random() < 0.2 else 1 if r == good else -1 for r in right)] += 1
    share, found = quality.estimate_accuracies(list(seen.items()), rounds=300)
    assert abs(share - 0.7) < 0.04
    assert all(abs(a - b) < 0.06 for own, true in zip(found, truth) for a, b in zip(own, true))


def test_keeps_prose_and_drops_junk(table):
    prose = [" ".join(random.Random(i).sample(CLEAN.split(), 30)) + "." for i in range(30)]
    junk = ["THE!! " + " ".join(f"{w.upper()}***" for w in p.split()) for p in prose[:8]]
    docs = table([(i, t, 1) for i, t in enumerate(prose + junk + ["short", None])], "doc_id long, text string, kept int")
    kept = {r["doc_id"] for r in quality.judge(docs).where("kept").collect()}
    assert kept == set(range(30))
    assert quality.judge(docs.limit(0)).count() == 0
