"""All identifiers in these texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from cartwise.llm import personal_data as pd


def by_definition(text):
    """The four patterns as they stand, with plain backtracking."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def test_detectors_equal_their_definitions():
    rng = random.Random(10)
    parts = ["a@b.c", "@", ".", "x-1.y", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "1", "10.0.0.255", "+", "é",
             "+1 (555) 010-9999", "256.", "007", "(", "-"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert pd.detect(text) == by_definition(text), text


@pytest.mark.parametrize("disguised,kind", [
    ("jo.doe (at) mail [dot] example", "email"), ("jo.doe at mail dot example", "email"),
    ("jо.dое@mаil.example", "email"), ("\uff4a\uff4f\uff20mail\uff0eexample", "email"),
    ("one nine two dot one six eight dot zero dot one one", "ip"),
    ("plus four four two zero seven nine four six zero", "phone"),
    ("four one one one one one one one one one one one one one one one", "card")])
def test_disguises_map_back_to_the_source(disguised, kind):
    text = f"Été: write {disguised}, thanks"
    start = text.index(disguised)
    assert pd.find_spans(text) == [(kind, start, start + len(disguised), True)]
    assert pd.redact_text(text, pd.find_spans(text)) == f"Été: write <{kind}>, thanks"


@pytest.mark.parametrize("text,kind", [("+44 20 7946 zero nine five eight", "phone"),
                                       ("john (dot) smith@example.com", "email")])
def test_a_plain_piece_does_not_hide_the_whole(text, kind):
    assert (kind, 0, len(text), True) in pd.find_spans(text)
    assert pd.redact_text(f"to {text}!", pd.find_spans(f"to {text}!")) == f"to <{kind}>!"


def test_the_quick_test_misses_no_disguise(monkeypatch):
    rng = random.Random(15)
    parts = ["plus ", "PLUS four ", "44 20 7946 0958", "one two", "Six-", "\u017fix ", "seven ", " dot ", "[.]", " (at) ", " at ",
             "jo", "mail", "10.0.0", "4111 1111 1111 11", " ", "+", "@", "."]
    texts = ["call plus 44 20 7946 0958", "4111 1111 1111 11 one one"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(20_000)]
    found = [pd.find_spans(text) for text in texts]
    assert found[0] == [("phone", 5, 25, True)] and found[1] == [("card", 0, 25, True)]
    monkeypatch.setattr(pd, "_HINT", re.compile(""))
    assert found == [pd.find_spans(text) for text in texts]


def test_prose_has_no_personal_data():
    for text in ["Look at example.com for one or two dots.", "We met at noon (at three) and sat on a dot there.",
                 "Привет, мир. Καλημέρα.", "", None, "one two three four five six seven", "1 2 3 a@b"]:
        assert pd.find_spans(text) == []


def test_long_texts_take_linear_time():
    for text in ["a" * 10**6, "1" * 10**6, "1." * 10**5, "@a." * 10**5, "+1 " * 10**5]:
        pd.find_spans(text)


def test_redacts_in_place(table):
    docs = table([(1, "a@b.de é x@y.fr", "s"), (None, None, None), (3, "", "t"), (1, "a@b.de é x@y.fr", "s")],
                 "doc_id long, text string, spans string")
    got = sorted((tuple(r) for r in pd.redact(docs).collect()), key=str)
    assert got == sorted([(1, "<email> é <email>", "s"), (None, None, None), (3, "", "t"), (1, "<email> é <email>", "s")], key=str)
    assert [len(r["spans"]) for r in pd.personal_data(docs).orderBy("doc_id").collect()] == [0, 2, 2, 0]
    assert pd.redact(docs.limit(0)).count() == 0


def test_report_counts_plain_identifiers(spark, table, tmp_path):
    text = "a@b.de, c (at) d (dot) fr, 10.0.0.1"
    table([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in pd.personal_data_report(spark, str(tmp_path)).collect()}
    assert got[1]["spans"] == "email:0:6,email:8:25,ip:27:35"
    assert [got[1][f"n_{kind}"] for kind in pd.KINDS] == [1, 1, 0, 0]
    assert got[1]["base_sha256"] == hashlib.sha256(b"email:0:6,ip:27:35").hexdigest()
    assert got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
