"""Language identification with character models per language.

Each language gets an interpolated Kneser-Ney model of the letters of its words.
A text goes to the language with the lowest cross-entropy per letter over all its
words. A text that even its best language explains worse than nearly all of that
language's own words do is rejected, as is one without letters.

Models are learnt from a sample of labelled documents, at most DOCS_PER_LANGUAGE
for each language. They are small sorted arrays, so every task gets a copy.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.tables import read_documents

ORDER = 5
DISCOUNT = 0.75
DOCS_PER_LANGUAGE = 1500
#: Share of a language's own sample documents that its rejection limit leaves out.
REJECTED_SHARE = 0.001
#: Distance beyond that limit, in nats per letter, that a foreign text exceeds and a clean one doesn't.
MARGIN = 0.5
UNKNOWN = "und"
MAX_WORDS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(words: list[str], order: int = ORDER) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to order-grams that end at each letter and at each word's end; the word of each.

    Words are padded in front, so that no context reaches into another word.
    """
    pad = "\x02" * (order - 1)
    codes = np.frombuffer("".join(pad + w + "\x03" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.arange(len(owner)) + (owner + 1) * (order - 1)
    hashes, value = [], np.zeros(len(ends), np.uint64)
    for back in range(order):
        value = (value + codes[ends - back] + np.uint64(1)) * _MIX
        value ^= value >> np.uint64(29)
        hashes.append(value)
    return hashes, owner


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of the next letter, in arrays sorted by n-gram hash."""

    def __init__(self, words: dict[str, int], order: int = ORDER):
        """words: how often each word occurs in the sample."""
        self.order, self.tables = order, []
        names = list(words)
        grams, owner = _grams(names, order)
        contexts = self._contexts(names, order)
        weight = np.fromiter(words.values(), np.float64, len(names))[owner]
        for n in range(order, 0, -1):
            keys, first, inverse = np.unique(grams[n - 1], return_index=True, return_inverse=True)
            # Lower orders count the different letters before an n-gram, not its occurrences.
            if n == order:
                counts = np.bincount(inverse, weight)
            else:
                _, longer = np.unique(grams[n], return_index=True)
                counts = np.bincount(inverse[longer], minlength=len(keys)).astype(float)
            context, of = np.unique(contexts[n - 1][first], return_inverse=True)
            total, kinds = np.bincount(of, counts), np.bincount(of)
            self.tables.insert(0, (keys, (np.maximum(counts - DISCOUNT, 0) / total[of]).astype(np.float32), context,
                                   (DISCOUNT * kinds / total).astype(np.float32)))
        self.floor = 1 / (len(self.tables[0][0]) + 1000)

    @staticmethod
    def _contexts(words: list[str], order: int) -> list[np.ndarray]:
        """Hashes of the 0 to order-1 letters before each place of _grams."""
        pad = "\x02" * (order - 1)
        codes = np.frombuffer("".join(pad + w + "\x03" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words)), lengths)
        ends = np.arange(len(owner)) + (owner + 1) * (order - 1)
        hashes, value = [np.zeros(len(ends), np.uint64)], np.zeros(len(ends), np.uint64)
        for back in range(1, order):
            value = (value + codes[ends - back] + np.uint64(1)) * _MIX
            value ^= value >> np.uint64(29)
            hashes.append(value)
        return hashes


class JointModel:
    """The models of several languages in common arrays, so that one search serves all of them."""

    def __init__(self, models: list[CharacterModel]):
        self.order = models[0].order
        self.floors = np.array([model.floor for model in models])
        self.levels = []
        for tables in zip(*(model.tables for model in models)):
            self.levels.append((*self._merge([t[:2] for t in tables], 0), *self._merge([t[2:] for t in tables], 1)))

    @staticmethod
    def _merge(tables, missing: float):
        """Sorted hashes of all languages and a row of values for each; the last row is for unknown ones."""
        keys = np.unique(np.concatenate([t[0] for t in tables]))
        values = np.full((len(keys) + 1, len(tables)), missing, np.float32)
        for i, (own, value) in enumerate(tables):
            values[np.searchsorted(keys, own), i] = value
        return keys, values

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return values[np.where(keys[at] == wanted, at, len(keys))]

    def surprise(self, words: list[str]) -> np.ndarray:
        """Nats that each word costs under each language, its end included."""
        grams, owner = _grams(words, self.order)
        contexts = CharacterModel._contexts(words, self.order)
        p = np.tile(self.floors, (len(owner), 1))
        for n, (keys, own, known, rest) in enumerate(self.levels):
            # An unseen context leaves all to the lower order.
            p = self._find(keys, own, grams[n]) + self._find(known, rest, contexts[n]) * p
        return np.add.reduceat(-np.log(p), np.searchsorted(owner, np.arange(len(words))), axis=0)


class LanguageModels:
    """A model and a rejection limit for every language of the sample."""

    def __init__(self, sample: dict[str, list[str]]):
        """sample: texts by language."""
        self.languages, models = sorted(sample), []
        self.limits = np.full(len(sample), np.inf)
        for language in self.languages:
            words: dict[str, int] = {}
            for text in sample[language]:
                for word in _WORD.findall(text.lower()):
                    words[word] = words.get(word, 0) + 1
            models.append(CharacterModel(words or {"": 1}))
        self.model = JointModel(models) if models else None
        self.forget()
        for i, language in enumerate(self.languages):
            own = [cost.min() for words in map(self.words, sample[language])
                   if (cost := self.cross_entropies(words)) is not None]
            if own:
                self.limits[i] = np.quantile(own, 1 - REJECTED_SHARE) + MARGIN
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.costs = np.zeros((0, len(self.languages)), np.float32)

    @staticmethod
    def words(text: str | None) -> list[str]:
        """Words of the text; none if it has no letter, since signs such as ½ are in words but no letters."""
        found = _WORD.findall((text or "").lower())
        return found if any(c.isalpha() for word in found for c in word) else []

    def learn(self, words: set[str]) -> None:
        """Remembers what words cost; the memory is bounded and starts afresh when full."""
        if len(self.known) > MAX_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        size = len(self.known)
        if size + len(new) > len(self.costs):
            more = np.zeros((max(size + len(new), 2 * len(self.costs)), len(self.languages)), np.float32)
            more[:size] = self.costs[:size]
            self.costs = more
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            self.costs[size + at:size + at + len(part)] = self.model.surprise(part)
        self.known.update(zip(new, range(size, size + len(new))))

    def cross_entropies(self, words: list[str]) -> np.ndarray | None:
        """Nats per letter under each language, over all words; None if there are none."""
        if not words or not self.model:
            return None
        try:
            rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        except KeyError:
            self.learn(set(words))
            return self.cross_entropies(words)
        return self.costs[rows].sum(0, dtype=np.float64) / (sum(map(len, words)) + len(words))

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Predictions for some texts, whose new words are looked up together."""
        words = [self.words(text) for text in texts]
        if self.model:
            self.learn(set().union(*words))
        return [self.predict(own) for own in words]

    def predict(self, words: list[str]) -> tuple[str, float, bool]:
        """(language, confidence from 0 to 1, rejected). Without any model, only texts without letters are rejected."""
        costs = self.cross_entropies(words)
        if costs is None:
            return UNKNOWN, 0.0, not words
        best = int(costs.argmin())
        # How the languages' chances compare for ten letters of such a text.
        score = 1 / np.exp(10 * (costs[best] - costs)).sum()
        return self.languages[best], float(score), bool(costs[best] > self.limits[best])


def held_out():
    """True for the fifth of documents that is never learnt from, by a checksum of doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Learns models from labelled documents (doc_id, text, lang), held-out ones excepted.

    A language with more than docs_per_language documents is sampled by a hash
    of doc_id, about that many and never more than 1.2 times as many.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample: dict[str, list[str]] = {language: [] for language in counts}
    if counts:
        share = F.create_map(*[F.lit(v) for language, n in counts.items() for v in (language, docs_per_language / n)])
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
        rows = labelled.where(draw < F.element_at(share, F.col("lang"))).select("lang", F.coalesce("text", F.lit("")).alias("text"))
        for language, text in rows.collect():  # about docs_per_language rows a language
            if len(sample[language]) < docs_per_language * 6 // 5:
                sample[language].append(text)
    return LanguageModels(sample)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """docs with lang_pred, score and rejected. Only the text counts; existing columns of these names go."""
    found = "lang_pred string, score double, rejected boolean"
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]

    def run(batches):
        own = shared.value
        for batch in batches:
            texts = batch.column("text")
            results = [found for at in range(0, len(texts), 200)
                       for found in own.predict_all(texts.slice(at, 200).to_pylist())]
            columns = zip(*results) if results else ((), (), ())
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*names, "lang_pred", "score", "rejected"])

    kept = docs.select(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, {found}")


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """docs without those whose language the models reject; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            kept = [not rejected for at in range(0, len(texts), 200)
                    for *_, rejected in shared.value.predict_all(texts.slice(at, 200).to_pylist())]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of four fifths of them."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
