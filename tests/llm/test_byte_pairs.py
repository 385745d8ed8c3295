"""Byte-pair coding against the tokenizers library and a plain merge loop."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopspark.llm import byte_pairs, tokens

# Texts are made up for the test: runs of one letter, unusual spaces, several scripts, marks that look like special tokens.
TEXTS = [
    None, "", " ", "\n\n  a  \n b\t\tc  ", "aaaaaaaaa aaaa aaa", "It's we'll they'RE  o'clock", "Việt Nam, điện thoại 12³½Ⅷ ok",
    "  x  y \x1c\x1d z\x85 ", "<|endoftext|> and <|endoftext|>", "日本語のテキスト 👩‍👩‍👧 ok", "x" * 3_000, " ".join(["word"] * 2_000),
]


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_file(byte_pairs.TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    found.no_truncation()
    found.no_padding()
    return found


def test_documents_are_encoded_and_decoded_as_the_library_does(spark, path, library):
    rows = [(2**60 + i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (1, "twice", "x"), (1, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")

    def expected(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        return len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))

    found = [tuple(r) for r in byte_pairs.round_trip(docs, path).collect()]
    assert sorted(found, key=str) == sorted([(i, *expected(t)) for i, t, _ in rows], key=str)
    assert byte_pairs.round_trip(docs.limit(0), path).count() == 0


def test_ids_and_texts_as_columns(spark, path, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    coded = docs.select("text", byte_pairs.encode("text", path).alias("ids")).select("*", byte_pairs.decode("ids", path).alias("back"))
    for text, ids, back in coded.collect():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert back == (text or "")


def test_long_texts_in_parts_and_forgotten_words_give_the_same_ids(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 50)
    monkeypatch.setattr(byte_pairs, "MEMORY_WORDS", 20)
    random.seed(3)
    texts = ["".join(random.choice("ab \n't,1é ") for _ in range(n)) for n in (10, 49, 51, 400, 2_000)]
    coder = byte_pairs.BytePairCoder(path)
    assert [np.frombuffer(i, "<u4").tolist() for i in coder.encode_batch(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_pair_index_equals_merging_one_pair_at_a_time():
    merges = [(0, 0, 3), (0, 1, 4), (3, 0, 5), (4, 2, 6), (3, 3, 7), (2, 2, 8), (6, 8, 9)]
    index = byte_pairs.PairMerges(*(np.array(c, np.int64) for c in zip(*merges)))
    random.seed(1)

    def plain(word):
        while pairs := [(r, i) for i in range(len(word) - 1) for r, (a, b, _) in enumerate(merges) if word[i : i + 2] == [a, b]]:
            rank, at = min(pairs)
            word = word[:at] + [merges[rank][2]] + word[at + 2 :]
        return word

    words = [[random.randrange(3) for _ in range(random.randrange(1, 12))] for _ in range(300)]
    merged = index.apply(np.array([i for w in words for i in (*w, -1)]))
    assert merged[merged != -2].tolist() == [i for w in words for i in (*plain(w), -1)]
