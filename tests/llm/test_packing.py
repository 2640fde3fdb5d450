import itertools
import random
import struct
import zlib

import pytest

from cartwise.llm import packing
from cartwise.llm.encoding import SpacedWords, SpacelessWords, encoder, load_tokenizer_file

ODD_TEXTS = ["", "  a  b", " a", "a\n\nb", "a\x1cb c", "It's  1234, ÉCOLE's naïve\tx", "a\n b", "a \nb",
             "<|endoftext|> x", "ΑΣ ΑΣ. x", "a b c d", "\x00a b\x7f", "é ́x", "don't. x'll", "A.B. c,, d.",
             "\n", "x\r\ny", "ß Ñ° caf­é. À!! l'été don'", "One.\nTwo, THREE!!\nvier###"]


@pytest.mark.parametrize("kind,name", [(SpacelessWords, "word_bpe_49k.json"), (SpacedWords, "byte_bpe_50k.json")])
def test_encoding_by_words_equals_encoding_whole(kind, name):
    words = encoder(kind, load_tokenizer_file(name))
    for text in ODD_TEXTS + [" ".join(ODD_TEXTS)]:
        assert words.encode(text) == words.whole(text), repr(text)


def test_fullest_equals_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        counts = {n: rng.randint(1, 3) for n in sorted(rng.sample(range(1, 30), 5), reverse=True)}
        room = rng.randint(0, 60)
        best = max(s for pick in itertools.product(*(range(c + 1) for c in counts.values()))
                   if (s := sum(k * n for k, n in zip(pick, counts))) <= room)
        chosen = packing.fullest(counts, room)
        assert sum(k * n for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def check(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_packs_all_pieces_without_gaps_near_the_bound(table):
    rng = random.Random(2)
    rows = [(i // 2, 0, rng.choice([100, 100, rng.randint(1, 100), rng.randint(1, 40)])) for i in range(3000)]
    packed = packing.pack(table(rows, "doc_id long, piece int, length long"), 100).collect()
    assert len(packed) == 3000
    assert check(packed, 100) <= -(-sum(r[2] for r in rows) // 100) * 1.01 + 1


def test_documents_of_every_kind(table):
    docs = table([(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "x"), (None, "", None), (3, "word " * 9000, "x")],
                 "doc_id long, text string, piece string")
    got = packing.place_documents(docs).collect()
    assert check(got, 4096) == 3
    words = encoder(SpacelessWords, load_tokenizer_file(packing.TOKENIZER))
    for r in got:
        text = {1: "a b c", 3: "word " * 9000}.get(r["doc_id"], "")
        ids = (words.whole(text) + struct.pack("<I", 1))[4 * r["start"]:4 * (r["start"] + r["length"])]
        assert zlib.crc32(ids) == r["ids_crc32"]
    assert packing.place_documents(docs.limit(0)).count() == 0


def test_sequences_hold_the_ids_of_their_pieces(table):
    docs = table([(i, "some words " * i) for i in range(40)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, load_tokenizer_file(packing.TOKENIZER), capacity=64)
    sequences = packing.packed_sequences(pieces, packing.pack(pieces.drop("ids"), 64)).collect()
    assert sum(len(s["ids"]) for s in sequences) == 4 * sum(2 * i + 1 for i in range(40))
    assert max(len(s["ids"]) for s in sequences) <= 256
