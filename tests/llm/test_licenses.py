import random

from cartwise.llm import licenses


def test_finds_every_notice_at_any_place(table):
    rng = random.Random(11)
    filler = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows = [(i * 100 + at, f"{filler(at)} {text.upper()} {filler(30 - at)}", name)
            for i, (name, text) in enumerate(licenses.NOTICES) for at in range(0, 31, 3)]
    clean = [(-1, None, ""), (-2, "", ""), (-3, "the license", ""), (-4, filler(500), ""),
             (-5, "licensed under the terms of a contract that was signed", "")]
    templates = table(licenses.NOTICES, "license_id string, text string")
    docs = table(rows + clean + rows[:1], "doc_id long, text string, license_id string")
    got = licenses.find_licenses(docs, templates).collect()
    assert {(r["doc_id"], r["license_id"]) for r in got} == {(i, name) for i, _, name in rows}
    assert min(r["doc_id"] for r in got) >= 0
    assert licenses.find_licenses(docs, templates.limit(0)).count() == 0
    assert licenses.find_licenses(docs.limit(0), templates).count() == 0


def test_long_notices_may_differ_a_little(table, monkeypatch):
    notice = " ".join(f"term{i}" for i in range(120))
    changed = notice.replace("term60 ", "other ")
    docs = table([(1, "before " * 77 + changed), (2, notice[:300])], "doc_id long, text string")
    templates = table([("X", notice)], "license_id string, text string")
    for most in (licenses.MAX_LISTED_SHINGLES, 3):
        monkeypatch.setattr(licenses, "MAX_LISTED_SHINGLES", most)
        assert [r["doc_id"] for r in licenses.find_licenses(docs, templates).collect()] == [1]


def test_standard_headers_name_their_own_licence(table):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
              "version.")
    texts = [("GPL-2.0", header.format("General Public License", "2")), ("GPL-3.0", header.format("General Public License", "3")),
             ("LGPL-2.1", header.format("Lesser General Public License", "2.1")),
             ("LGPL-3.0", header.format("Lesser General Public License", "3")),
             ("AGPL-3.0", header.format("Affero General Public License", "3")),
             ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                     "copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
             ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                         "rights to this work.")]
    templates = table(licenses.NOTICES, "license_id string, text string")
    docs = table([(i, f"intro {text} outro") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = licenses.find_licenses(docs, templates).collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in got) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_equals_brute_force(table):
    """Made-up notices of few words, so that many share shingles, with some words changed."""
    rng = random.Random(8)
    notices = [(f"L{i}", " ".join(f"t{rng.randrange(12)}" for _ in range(rng.randrange(5, 40)))) for i in range(12)]
    notices.append(("sister", notices[3][1] + " extra"))
    docs = []
    for i in range(150):
        words = rng.choice(notices)[1].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, " ".join(["pad"] * rng.randrange(60) + words + ["pad"] * rng.randrange(60))))

    def shingles(text):
        words = text.split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = set()
    for i, text in docs:
        own = set(shingles(text))
        share = {name: len(own & set(shingles(t))) / len(set(shingles(t))) for name, t in notices}
        best = max(share.values())
        expected |= {(i, name, round(c, 6)) for name, c in share.items() if c == best >= licenses.CONTAINMENT}
    got = licenses.find_licenses(table(docs, "doc_id long, text string"), table(notices, "license_id string, text string"))
    assert {(r["doc_id"], r["license_id"], round(r["containment"], 6)) for r in got.collect()} == expected


def test_very_long_text(table):
    text = "word other " * 300_000 + "Released under the MIT License. " + "more " * 400_000
    got = licenses.find_licenses(table([(1, text)], "doc_id long, text string"),
                                 table(licenses.NOTICES, "license_id string, text string")).collect()
    assert [(r["license_id"], r["start_word"]) for r in got] == [("MIT", 600_000)]
