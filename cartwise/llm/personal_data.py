"""Finding personal data, disguised forms included, at exact places of the source text.

E-mail addresses, IP addresses, card and phone numbers are first looked for in
the text as it is. Then small transducers rewrite disguises into plain form:
look-alike letters, spelled digits, "(at)" and "dot". They record which source
characters each rewritten one stands for. The same detectors run on the plain
form, and what they find there is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.tables import read_documents

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

# Possessive repeats and bounds keep every search linear in the length of the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһмтвнкАВЕКМНОРСТУХІЈЅαοενρυιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhmtbhkABEKMHOPCTYXIJSaoevpuiABEZHIKMNOPTYX"))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}

_DIGIT = f"(?a:{'|'.join(DIGITS)})"  # without (?a:), ignoring case would let "\u017f" pass for "s"
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=\w)\sat\s(?=[\w-]+(?:\sdot\s|{_OPEN}(?:dot|\.){_CLOSE})\w))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|(?<=\w)\sdot\s(?=\w))"
    rf"|(?P<plus>\b(?a:plus)\s(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<digits>\b{_DIGIT}(?:[\s-]{_DIGIT})+\b|(?<=\sdot\s){_DIGIT}\b|\b{_DIGIT}(?=\sdot\s))"
    rf"|(?P<look>[{''.join(LOOK_ALIKES)}\uff01-\uff5e])", re.IGNORECASE)
#: What a text must hold for a disguise to make a difference: a part of every form above but look-alikes.
_HINT = re.compile(rf"dot|[\[({{<]\s?(?:at|[@.])\s?[\])}}>]|plus\s(?:[0-9]|{_DIGIT})|{_DIGIT}[\s-]{_DIGIT}")
_LOOKS = re.compile(rf"[{''.join(LOOK_ALIKES)}\uff01-\uff5e]")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def detect(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers as (kind, start, end), by kind and start."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, last := match.end()))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def plain_form(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and its runs (start there, start and end in the source).

    A run is either copied, and then as long as its source, or one rewritten character.
    """
    parts, runs, at, size = [], [], 0, 0

    def add(part: str, start: int, end: int):
        nonlocal size
        parts.append(part)
        runs.append((size, start, end))
        size += len(part)

    for match in _DISGUISE.finditer(text):
        start, end = match.span()
        if start > at:
            add(text[at:start], at, start)
        if match.lastgroup == "digits":
            for word in re.finditer(r"\w+", match[0]):
                add(DIGITS[word[0].lower()], start + word.start(), start + word.end())
        elif match.lastgroup == "look":
            add(LOOK_ALIKES.get(match[0]) or unicodedata.normalize("NFKC", match[0]), start, end)
        else:
            add({"at": "@", "dot": ".", "plus": "+"}[match.lastgroup], start, end)
        at = end
    if at < len(text):
        add(text[at:], at, len(text))
    return "".join(parts), runs


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) in code points, by kind and start.

    A disguised identifier is reported unless a plain one covers all of it.
    """
    text = text or ""
    plain = detect(text)
    spans = [(*span, False) for span in plain]
    if _HINT.search(text.lower()) or not text.isascii() and _LOOKS.search(text):
        rewritten, runs = plain_form(text)
        starts = [run[0] for run in runs]
        taken = sorted((start, end) for _, start, end in plain)
        reach = list(accumulate((end for _, end in taken), max, initial=0))
        for kind, start, end in detect(rewritten):
            first, last = runs[bisect_right(starts, start) - 1], runs[bisect_right(starts, end - 1) - 1]
            begin = first[1] + start - first[0]
            stop = min(last[1] + end - last[0], last[2]) if last[2] - last[1] > 1 and _copied(runs, last, rewritten) else last[2]
            if reach[bisect_right(taken, begin, key=itemgetter(0))] < stop:
                spans.append((kind, begin, stop, True))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _copied(runs, run, rewritten) -> bool:
    at = bisect_right(runs, run)
    end = runs[at][0] if at < len(runs) else len(rewritten)
    return end - run[0] == run[2] - run[1]


def redact_text(text: str | None, spans) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1:3]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of docs (doc_id, text); a null text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("disguised", pa.bool_())]))
    fields = [field.name for field in kind.value_type]

    def run(batches):
        for batch in batches:
            spans = [[dict(zip(fields, span)) for span in find_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame) -> DataFrame:
    """docs with personal data in text replaced by its kind. Other columns stay."""
    names, schema = docs.columns, docs.schema

    def run(batches):
        for batch in batches:
            texts = [redact_text(text.as_py(), find_spans(text.as_py())) for text in batch.column("text")]
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document."""
    found = personal_data(read_documents(spark, data_dir, "doc_id", "text"))
    plain = F.filter("spans", lambda span: ~span["disguised"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
