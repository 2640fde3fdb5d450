import math
import random
from collections import Counter, defaultdict

import numpy as np

from cartwise.llm import language
from cartwise.llm.tables import read_documents


def plain_kneser_ney(words, order, floor):
    """The same model from its definition, with dictionaries."""
    grams = Counter()
    for word, n in words.items():
        text = "\x02" * (order - 1) + word + "\x03"
        for i in range(order - 1, len(text)):
            grams[text[i - order + 1:i + 1]] += n
    levels = [grams]
    for _ in range(order - 1):
        levels.insert(0, Counter(g[1:] for g in levels[0]))

    def p(context, letter):
        value = floor
        for n, counts in enumerate(levels, 1):
            own = context[len(context) - n + 1:]
            follow = {g[-1]: c for g, c in counts.items() if g[:-1] == own}
            if follow:
                total = sum(follow.values())
                value = max(follow.get(letter, 0) - 0.75, 0) / total + 0.75 * len(follow) / total * value
        return value

    return p


def test_model_equals_its_definition():
    words = {"banana": 3, "band": 1, "and": 4, "nab": 2}
    model = language.CharacterModel(words, order=3)
    joint = language.JointModel([language.CharacterModel({"other": 1}, order=3), model])
    p = plain_kneser_ney(words, 3, model.floor)
    for word in ["banana", "dab", "xyz", "a"]:
        text = "\x02\x02" + word + "\x03"
        want = -sum(math.log(p(text[i - 2:i], text[i])) for i in range(2, len(text)))
        assert abs(joint.surprise(["and", word])[1, 1] - want) < 1e-4


def test_languages_of_held_out_documents(spark, small_data):
    docs = read_documents(spark, small_data)
    found = language.identify(docs, language.fit_languages(docs, 150)).where(language.held_out()).collect()
    known = [r for r in found if r["lang"] and r["text"] and r["lang_pred"] != "und"]
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.97
    assert np.mean([r["rejected"] for r in known]) < 0.02


def test_odd_documents(table):
    rng = random.Random(9)
    docs = defaultdict(list)
    for i in range(200):
        docs["ab"[i % 2]].append((i, " ".join("".join(rng.choice("xyz" if i % 2 else "uvw") for _ in range(4)) for _ in range(30)),
                                  "ab"[i % 2]))
    rows = docs["a"] + docs["b"]
    models = language.fit_languages(table(rows, "doc_id long, text string, lang string"))
    odd = table([(1, None, "a", 1.0), (2, "12 _ 3!", None, None), (None, "xyzx zzyx", "a", 2.0), (4, "ЖЩ ФЫВ ЪЭЖ", "a", 0.0),
                 (5, "uvwu " * 50_000, None, 0.0)], "doc_id long, text string, lang string, score double")
    got = [(r["lang_pred"], r["rejected"]) for r in language.identify(odd, models).collect()]
    assert got == [("und", True), ("und", True), ("b", False), (got[3][0], True), ("a", False)]
    assert language.identify(odd, language.fit_languages(odd.limit(0))).where("lang_pred = 'und'").count() == 5
    named = odd.withColumnsRenamed({"lang": "lang_pred"}).selectExpr("*", "'no' AS rejected")
    kept = language.drop_rejected(named, models)
    assert kept.columns == named.columns and kept.where("doc_id < 3").isEmpty()
    assert kept.where("doc_id = 5 OR doc_id IS NULL").collect() == named.where("doc_id = 5 OR doc_id IS NULL").collect()


def test_signs_without_letters_have_no_language(table):
    models = language.LanguageModels({"a": ["uvw wvu"] * 9, "b": ["xyz zyx"] * 9})
    assert [found[0] for found in models.predict_all(["½ ² 3", "①②", "xyz ½"])] == ["und", "und", "b"]


def test_without_labels_only_texts_without_letters_are_rejected():
    found = language.LanguageModels({}).predict_all(["A clean text", "12 _ 3!", None])
    assert found == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]
