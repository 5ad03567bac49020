"""Whole texts to token ids with the tokenizers library."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path
from types import ModuleType

from pyspark import cloudpickle
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words whose ids are remembered, and as many parts of words, about 200 MB in all; beyond that a memory is emptied and filled again.
REMEMBERED = 500_000

#: Texts where a word may not start at each space: white space around a space can be one token.
INNER_SPACE = re.compile(r"\s \s|\s $")

#: Words that split the same way in every byte-pair tokenizer: runs of letters and runs of
#: marks, with single line breaks between them. Apostrophes can start a contraction, and
#: other letters can fall apart when they are normalised, so words with them are not plain.
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[!-&(-/:-@\[-`{-~]"
PLAIN_WORD = re.compile(rf" ?{LETTERS}+{MARKS}*(?:\n{LETTERS}+{MARKS}*)*")
PLAIN_PART = re.compile(rf" ?{LETTERS}+|{MARKS}+|\n")


def split_words(text: str) -> list[str]:
    """Parts of a text that byte-pair tokenizers encode one by one; a space starts the word after it."""
    if "\0" in text or INNER_SPACE.search(text):
        return [text]
    return text.replace(" ", "\0 ").split("\0")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder defaults to the one in ``TOKENIZER_DIR``.

    It is read once, where the job is planned, so executors need no copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Remembered(dict):
    """Ids by string; those of a new string are computed when it is looked up."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        ids = self[key] = self.compute(key)
        return ids


class TextEncoder:
    """Encodes texts as unsigned 32-bit ids in the machine's (little-endian) order.

    Byte-pair tokenizers never merge across the start of a word, and words repeat, so
    each different word is encoded once. Nor do they merge letters with marks, so most
    new words are put together from parts, which repeat more often still. Strings of
    special tokens are ordinary text.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        plain = re.findall(rf"{LETTERS}|{MARKS}|[ \n]", "".join(map(chr, range(256))))
        self.spelling = {ord(char): self._spelled(char) for char in plain}
        self.words, self.parts = Remembered(self._word), Remembered(self._part)

    def _spelled(self, char: str) -> str:
        """A character as the tokenizer's model sees it; nothing if the tokenizer drops it."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(char) if normalizer else char
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _part(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part.translate(self.spelling))]).tobytes()

    def _word(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            return b"".join(map(self.parts.__getitem__, PLAIN_PART.findall(word)))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        for memory in (self.words, self.parts):
            if len(memory) > REMEMBERED:
                memory.clear()
        return [b"".join(map(self.words.__getitem__, split_words(text or ""))) for text in texts]


def worker_encoder(vocabulary: str) -> TextEncoder:
    """This Python worker's encoder, which remembers words from task to task.

    Code that is shipped with a task has new globals in each, so it's kept with the loaded modules.
    """
    kept = sys.modules.setdefault("tillroll_encoders", ModuleType("tillroll_encoders")).__dict__
    key = sha256(vocabulary.encode()).hexdigest()
    if key not in kept:
        kept[key] = TextEncoder(vocabulary)
    return kept[key]
