"""Token ids of whole texts.

Words recur, and a tokenizer never joins the end of a word with the white space
or punctuation after it.  So each worker remembers the ids of the words it has
met lately and hands only new ones to the tokenizer; the ids are those of the
whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# A worker remembers the words of its last texts, up to this many unless told otherwise, and as many from before.
MEMORY_WORDS = 75_000
# Texts held as Python strings at once.
PART_ROWS = 500

# Latin letters, which no tokenizer's rules take for anything else.
_LETTERS = [chr(c) for c in range(ord("A"), 0x2B0) if chr(c).isalpha() and chr(c) not in "ªµº"]

# White space that tokenizers and this module may see differently; such texts are encoded whole.
_UNUSUAL_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")


def _word_pattern(letters: str, with_space: bool) -> str:
    """Words, cut where punctuation follows one of ``letters``, each with the white space before it or without."""
    other = r"[^ \n\t\r.,;:!?]*"
    word = rf"[^ \n\t\r]{other}(?:(?<![{letters}])[.,;:!?]+{other})*" if letters else r"[^ \n\t\r]+"
    return rf"[ \n\t\r]*{word}|[ \n\t\r]+" if with_space else word


class WordEncoder:
    """Encodes texts with one tokenizer file; special tokens in a text are ordinary text."""

    def __init__(self, path: str, memory_words: int | None = None):
        self.memory_words = memory_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        drops_space = self._encode([" a"]) == self._encode(["a"])
        self.merge = self.tokenizer.model.tokenize
        self.letters = self._letters()
        letters = "".join(map(chr, sorted(self.letters)[1:]))
        self.words = re.compile(_word_pattern(letters, with_space=not drops_space)).findall
        self.only_letters = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model is given of a text."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _letters(self) -> dict[int, str]:
        """What the model is given for each letter and the blank before a word.

        Empty if words of letters are not passed on letter by letter."""
        if not all(t.special for t in self.tokenizer.get_added_tokens_decoder().values()):
            return {}
        found = {c: self._pieces(c) for c in _LETTERS}
        letters = {ord(c): pieces[0] for c, pieces in found.items() if len(pieces) == 1}
        letters[ord(" ")] = self._pieces(" a")[0].removesuffix(letters.get(ord("a"), ""))
        word = "".join(map(chr, sorted(letters)))  # the blank comes first
        return letters if self._pieces(word) == [word.translate(letters)] else {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        others = []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            elif self.only_letters(word):
                ids = [t.id for t in self.merge(word.translate(self.letters))]
                self.known[word] = pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        if others:
            self.known.update(zip(others, self._encode(others)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if _UNUSUAL_SPACE.search(text):
            return self._encode([text])[0]
        words = self.words(text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > (self.memory_words or MEMORY_WORDS):
                self.older, self.known = self.known, {}
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str, memory_words: int | None = None) -> WordEncoder:
    return WordEncoder(path, memory_words)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Per document: doc_id and all_ids, the ids of its text (null: none) followed
    by ``end_id``, as little-endian unsigned 32-bit integers."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(path).encode
        for batch in batches:
            for start in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                found = [ids(text or "") + end for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.binary())], ["doc_id", "all_ids"])

    fields = StructType([docs.schema["doc_id"], StructField("all_ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, fields)
