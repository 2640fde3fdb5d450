"""Document quality by weak supervision.

Simple rules look at each text and vote good or poor, or abstain. How far each
rule can be trusted is estimated from all documents without labels: expectation
maximisation finds the accuracies that best explain how the rules agree. A
document is kept if the votes make it more likely good than poor, so that one
unlucky vote doesn't remove it as it would if every rule had to pass.

Everything runs as built-in column functions. The estimate needs only the number
of documents with each combination of votes, at most 3 ** rules rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.tables import read_documents
from cartwise.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_QUALITY = 0.5

SPACE = r"[\x20\x09-\x0D]+"


def text_measures(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds counts of words, characters, symbols, repeated lines and repeated words to (doc_id, text).

    n_repeat_words counts the words inside windows of `window` words that stand
    at two or more places in the text. A null text has no words; all counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    counted = docs.select(
        "doc_id", words.alias("words"), lines.alias("lines"), count(SPACE).alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"\P{Lu}+").alias("n_capitals"),
        count(r"\P{L}+").alias("n_letters"), count(r"[^.!?]+").alias("n_stops"))
    start = F.size("words") - window
    hashes = F.when(start >= 0, F.transform(F.sequence(F.lit(0), start), lambda i: F.xxhash64(
        *(F.get("words", i + k) for k in range(window)))))
    hashed = counted.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("lines").alias("n_lines"), "word_chars",
        "n_symbols", "n_capitals", "n_letters", "n_stops",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), hashes.alias("hashes"))
    # Only texts with a repeated window pay for sorting their windows.
    placed = hashed.withColumn("sorted", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("hashes")

    def repeated(place, i):
        same = [F.coalesce(F.get("sorted", i + k)["h"] == place["h"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    starts = F.array_sort(F.transform(F.filter("sorted", repeated), lambda place: place["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, i: F.struct((i + window).alias("end"),
                                 (seen["n"] + i + window - F.greatest(i, seen["end"])).alias("n")))["n"]
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("sorted")


def _vote(value: Column, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """1 inside good, -1 outside fair, else 0."""
    return F.when(value.between(*good), 1).when(value.between(*fair), 0).otherwise(-1)


def rule_votes() -> dict[str, Column]:
    """The rules, each 1 (good), -1 (poor) or 0 (abstains) over the columns of text_measures."""
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(F.col("n_symbols") / words, (0, 0.02), (0, 0.1)),
        "capitals": _vote(F.col("n_capitals") / characters, (0, 0.12), (0, 0.3)),
        "letters": _vote(1 - F.col("n_letters") / characters, (0, 0.06), (0, 0.11)),
        "repeats": _vote(F.col("n_repeat_words") / words, (0, 0.05), (0, 0.2)),
        "lines": _vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), (0, 0.05), (0, 0.3)),
        "sentences": _vote(F.col("n_stops") / words, (0.03, 0.3), (0.01, 0.6)),
        "word_length": _vote(F.col("word_chars") / words, (3.5, 8), (2.5, 12)),
    }


#: Bounds for how often a voting rule is right on good and on poor documents. Poor
#: documents pass most rules, but good ones hardly ever fail one.
RIGHT_ON_GOOD, RIGHT_ON_POOR = (0.9, 0.98), (0.15, 0.9)


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50):
    """(share of good documents, [(accuracy on good, accuracy on poor) of each rule]) from vote counts.

    The bounds fix which class is the good one. Ten imagined documents of each
    class keep the estimates steady on small tables.
    """
    rules = len(patterns[0][0]) if patterns else 0
    share, accuracies = 0.9, [(0.97, 0.4)] * rules
    for _ in range(rounds):
        right = [[9.7, 4.0] for _ in range(rules)]
        voted = [[10.0, 10.0] for _ in range(rules)]
        good, total = 9.0, 10.0
        for votes, count in patterns:
            p = quality(votes, share, accuracies)
            good, total = good + p * count, total + count
            for i, vote in enumerate(votes):
                if vote:
                    voted[i][0] += count * p
                    voted[i][1] += count * (1 - p)
                    right[i][vote < 0] += count * (p if vote > 0 else 1 - p)
        share = min(max(good / total, 0.05), 0.95)
        accuracies = [tuple(min(max(r / v, low), high) for r, v, (low, high) in
                            zip(own, cast, (RIGHT_ON_GOOD, RIGHT_ON_POOR))) for own, cast in zip(right, voted)]
    return share, accuracies


def evidence(accuracy: tuple[float, float]) -> tuple[float, float]:
    """What a vote for good and a vote for poor add to the log-odds of good."""
    good, poor = accuracy
    return math.log(good / (1 - poor)), math.log((1 - good) / poor)


def quality(votes, share: float, accuracies: list[tuple[float, float]]) -> float:
    """Probability that a document with these votes is good; abstentions tell nothing."""
    odds = math.log(share / (1 - share)) + sum(evidence(a)[v < 0] for v, a in zip(votes, accuracies) if v)
    return 1 / (1 + math.exp(-odds))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, votes, quality (0 to 1), base_failed and kept for every row of docs (doc_id, text).

    base_failed marks texts under 20 words or with over 30 % repeated words;
    these are never kept. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty one.
    """
    votes = rule_votes()
    voted = materialize(text_measures(docs).withColumns(votes), "votes")
    patterns = [(tuple(r[name] for name in votes), r["count"]) for r in voted.groupBy(*votes).count().collect()]
    share, accuracies = estimate_accuracies(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for name, accuracy in zip(votes, accuracies):
        for_good, for_poor = evidence(accuracy)
        odds += F.when(F.col(name) > 0, for_good).when(F.col(name) < 0, for_poor).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= MIN_QUALITY)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the documents table."""
    return judge(read_documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
