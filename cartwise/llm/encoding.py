"""Fast whole-text encoding with a public BPE tokenizer.

Natural text repeats its words, and both kinds of tokenizer used here treat a
word the same way wherever it stands. So each Python worker remembers the ids
of the words it has met and asks the tokenizer only for new ones. The memory
is bounded: it starts afresh when full. Texts whose white space could make a
word depend on its neighbours go to the tokenizer whole.

Ids are kept as little-endian unsigned 32-bit bytes throughout.
"""

from __future__ import annotations

import os
import re
from array import array

MAX_WORDS = 500_000

#: Letters that normal form and lower case treat one by one, then ASCII marks.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)\Z")
#: How byte-level tokenizers write the bytes of these letters that have no visible character.
_SHOWN = {byte: 256 + 33 + byte - 127 for byte in range(127, 161)} | {173: 256 + 67}


def load_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The JSON of a tokenizer, read here so that tasks need no such file."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _to_bytes(ids) -> bytes:
    return array("I", ids).tobytes()


class _Words(dict):
    """word -> ids. `mark` is what the tokenizer's model writes for the space before a word."""

    space, mark = "", ""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.marks: dict[str, bytes] = {}

    def plain(self, word: str) -> str:
        return word

    def whole(self, text: str) -> bytes:
        return _to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids_of(self, word: str) -> bytes:
        return self.parts(word, self.space, self.mark)

    def parts(self, word: str, space: str, mark: str) -> bytes:
        found = _SIMPLE.match(word)
        if not found:
            return self.whole(space + word)
        letters, marks = found.groups()
        if marks:  # letters and marks are encoded apart, and mostly known
            stem = self[letters] if mark == self.mark else self.parts(letters, space, mark)
            return stem + self.marks_ids(marks)
        shown = self.plain(letters)
        if not shown.isascii():
            shown = shown.encode().decode("latin-1").translate(_SHOWN)
        return _to_bytes([t.id for t in self.model.tokenize(mark + shown)])

    def marks_ids(self, marks: str) -> bytes:
        if marks not in self.marks:
            ids = _to_bytes([t.id for t in self.model.tokenize(marks)])
            if len(self.marks) >= 10_000:
                return ids
            self.marks[marks] = ids
        return self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids = self.ids_of(word)
        return ids


class SpacelessWords(_Words):
    """For a tokenizer that lower-cases and drops white space."""

    #: Separators that str.split() takes for white space and the tokenizer does not.
    odd = re.compile("[\x1c-\x1f]")

    def plain(self, word: str) -> str:
        return word.lower()

    def encode(self, text: str) -> bytes:
        if self.odd.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


class SpacedWords(_Words):
    """For a byte-level tokenizer, where a word takes the one space before it.

    A key is a word after a space, or a line feed and the word after it.
    """

    space, mark = " ", "Ġ"
    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        self.line_feed = self.whole("\n")

    def ids_of(self, word: str) -> bytes:
        if word[0] == "\n":
            return self.line_feed + self.parts(word[1:], "", "")
        return super().ids_of(word)

    def encode(self, text: str) -> bytes:
        # White space beside white space or at either end is grouped in other ways.
        if not text or " ".join(text.split()) != text.replace("\n", " "):
            return self.whole(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


_LOADED: dict[tuple, _Words] = {}


def encoder(kind: type[_Words], tokenizer_json: str) -> _Words:
    """This worker's encoder, kept between tasks."""
    key = (kind.__name__, hash(tokenizer_json))
    if key not in _LOADED:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        _LOADED[key] = kind(tokenizer)
    return _LOADED[key]
