"""Corpus operators against brute force, exact round trips and held-out rows.

The rows are made up for the tests.  ``ODD`` holds nulls, empty texts, repeated
rows and a very long text, with an extra column of a clashing name."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopspark.llm import (
    fingerprints, language_id, license_scan, packing, page_archive,
    quality_rules, source_mix, token_files, tokens, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string"


def sentence(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(alphabet) for _ in range(r.randint(2, 7))) for _ in range(n))


ODD = [
    (1, None, "en", "a", None, "x"),
    (2, "", None, "a", 0, None),
    (3, " \n\t ", "en", None, 4, None),
    (4, "Word", "en", "b", 4, None),
    (4, "Word", "en", "b", 4, None),
    (5, sentence(1, 60), "en", "b", 1, None),
    (6, sentence(1, 60), "de", "a", 1, None),
    (7, sentence(2, 20_000), None, None, 1, None),
    (None, "no id at all", "en", "a", 1, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_measures_match_plain_counting():
    text = "a b c a b c\nx | y\n\nx | y\n# END!"
    n_words, chars, symbols, lines, repeated_lines, repeated, upper, marks = quality_rules.measure_text(text)
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    assert (n_words, chars, symbols) == (len(words), sum(map(len, words)), 3)
    assert (lines, repeated_lines, repeated, upper, marks) == (4, 1, len(covered), 3, 1)


def test_quality_rejects_what_differs_from_its_group(spark, odd, none):
    clean = [(i, sentence(i, 80), "en", "a", 0, None) for i in range(300)]
    noisy = [(1000 + i, sentence(i, 80).replace(" ", "&&& "), "en", "a", 0, None) for i in range(15)]
    kept = {r["doc_id"] for r in quality_rules.filter_quality(spark.createDataFrame(clean + noisy, SCHEMA)).collect()}
    assert kept == set(range(300))
    assert {r["doc_id"] for r in quality_rules.filter_quality(odd).collect()} == {5, 6, 7}
    assert quality_rules.filter_quality(none).count() == 0


def test_quality_limits_move_steadily_with_the_group(spark):
    noisy = [(0, sentence(i, 60).replace(" ", "&&& "), "en", "b", 0, None) for i in range(400)]

    def limit(n):
        docs = spark.createDataFrame(noisy + [(0, sentence(i, 60), "en", "a", 0, None) for i in range(n)], SCHEMA)
        limits = quality_rules.learn_limits(quality_rules.measure(docs)).filter("limit_source = 'a'")
        return limits.first()["limits"]["symbol_share"]["high"]

    assert limit(199) == pytest.approx(limit(200), abs=0.05)


def test_language_of_held_out_texts(spark, odd, none):
    rows = [(i, sentence(i, 40, a), lang, "a", 0, None) for lang, a in (("xx", "abcdef"), ("yy", "uvwxyz")) for i in range(60)]
    model = language_id.learn(spark.createDataFrame(rows, SCHEMA))
    assert model.predict([sentence(900, 30, "abcdef"), sentence(901, 30, "uvwxyz"), None, "12 !"])["lang_pred"].tolist() == ["xx", "yy", "und", "und"]
    assert not model.predict(["漢字仮名交じり文" * 50])["accepted"][0]
    assert language_id.identify(odd, model).count() == len(ODD)
    assert language_id.filter_language(none).count() == 0


def test_rare_labels_reject_unknown_languages(spark):
    rows = [(i, sentence(i, 100), "big") for i in range(40)] + [(100 + i, sentence(7, 100, "stuvwxyz"), "rare") for i in range(2)]
    rows += [(200, sentence(8, 100, "ijklmnop"), "blank"), (201, "12 34", "blank"), (202, "5", "digits")]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = model.predict([sentence(9, 300, "qrstuQRé"), sentence(9, 300, "nopqré"), rows[40][1], rows[42][1]])
    assert got["lang_pred"].tolist() == ["rare", "blank", "rare", "blank"]
    assert got["accepted"].tolist() == [False, False, True, True]


def test_budget_is_filled_exactly_where_possible():
    for seed in range(20):
        r = random.Random(seed)
        sizes = r.sample(range(1, 60), 8)
        counts = [r.randint(0, 9) for _ in sizes]
        budget = r.randint(0, sum(s * c for s, c in zip(sizes, counts)))
        taken = source_mix.fill_budget(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        words = int((taken * np.array(sizes)).sum())
        assert budget - min(sizes) < words <= budget


def test_mix_meets_its_targets(odd, none):
    sized = source_mix.add_sizes(odd)
    rows = source_mix.mix(sized, source_mix.plan_mix(sized)).select("source", "quality", "mix.*").collect()
    assert len(rows) == len(ODD)
    for source in ("a", "b", None):
        of = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in of) <= of[0]["target"] <= 2 * of[0]["source_size"]
    assert source_mix.mix_sources(odd).columns == odd.columns
    assert source_mix.mix_sources(none).count() == 0


def brute_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    return least


def test_packing_places_every_length_once():
    r = random.Random(5)
    counts = Counter(r.randint(1, 64) for _ in range(800))
    patterns = packing.plan_sequences(dict(counts), capacity=64)
    held = Counter()
    for lengths, times in patterns:
        assert sum(length * n for length, n in lengths) <= 64
        for length, n in lengths:
            held[length] += n * times
    assert held == counts
    assert sum(times for _, times in patterns) <= 1.02 * sum(k * n for k, n in counts.items()) / 64 + 1


def test_packed_pieces_fill_sequences_without_gaps(odd, none):
    rows = packing.pack_documents(odd).collect()
    by_sequence: dict[int, list] = {}
    for x in rows:
        by_sequence.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(none).count() == 0


def test_remembered_words_give_the_ids_of_the_whole_text():
    texts = ["Don't  stop\n\n now.", " a b ", "x\ty \n", "", "café <|endoftext|> 12", sentence(4, 300)]
    for name in (packing.TOKENIZER, token_files.TOKENIZER):
        encoder = tokens.encoder(tokens.tokenizer_file(name))
        for text in texts * 2:
            whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_words_are_encoded_alike_whatever_stands_around_them(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 12)
    # Texts are made up for the test: marks after letters, letters that change when lower-cased, marks that join letters.
    texts = ["a,b.c;'s x,'s y.) «été», 12,5.3", "e\u0301, c.\u0327 b", "ŒUVRE, İstanbul İ. ß! ŉ?x don't,we'll .,;a", "x²,y½.z ª,º. a_b,c _,a- ,-b", "Ωσς, привет, мир. 你好,世界。a你,b", "... \n\n a,\n,b ,\t.\n"]
    for name in (packing.TOKENIZER, token_files.TOKENIZER):
        encoder = tokens.WordEncoder(tokens.tokenizer_file(name))
        for text in texts * 2:
            whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole
            assert len(encoder.known) <= 24


def test_a_word_with_punctuation_is_remembered_once(monkeypatch):
    encoder = tokens.WordEncoder(tokens.tokenizer_file(packing.TOKENIZER))
    encoder.encode("word other. other, word")
    assert set(encoder.known) == {"word", "other", ".", ","}
    # A full memory keeps the words of the last texts.
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 4)
    encoder.encode("new")
    assert set(encoder.older) == {"word", "other", ".", ","}
    monkeypatch.setattr(encoder, "merge", None)
    assert encoder.encode("word") == encoder.older["word"]


def test_an_encoder_remembers_as_many_words_as_it_is_told(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 2)
    encoder = tokens.WordEncoder(tokens.tokenizer_file(token_files.TOKENIZER), memory_words=6)
    for text in ("one two", " three four", " five six"):
        encoder.encode(text)
    assert len(encoder.known) == 6 and not encoder.older
    encoder.encode("seven")
    assert set(encoder.known) == {"seven"} and len(encoder.older) == 6


def test_token_blocks_of_small_and_large_ids_are_alike():
    small = np.random.default_rng(2).integers(0, 400, 1001).astype("<u4")
    for ids in (small, small[:0], small[:1]):
        ranks, control, data = token_files.encode_block(ids)
        assert (token_files.decode_block(ranks, control, data, len(ids)) == ids).all()
        shifted = token_files.encode_block(ids + np.uint32(2**31))
        assert shifted[1:] == (control, data)
        assert (np.frombuffer(shifted[0], "<u4") - np.uint32(2**31)).tobytes() == ranks


def test_documents_are_encoded_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(tokens, "PART_ROWS", 3)
    path = tokens.tokenizer_file(packing.TOKENIZER)
    docs = spark.createDataFrame([(i, None if i == 4 else f"text {i}") for i in range(10)], "doc_id int, text string").coalesce(1)
    rows = tokens.encode_documents(docs, path, 0).collect()
    assert [r["doc_id"] for r in rows] == list(range(10))
    assert bytes(rows[4]["all_ids"]) == bytes(4)
    assert bytes(rows[9]["all_ids"]) == tokens.encoder(path).encode("text 9") + bytes(4)


def test_token_blocks_and_files_round_trip(odd, none, spark, tmp_path):
    ids = np.random.default_rng(1).choice([0, 7, 300, 70_000, 2**31], 1001).astype("<u4")
    assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()
    path = tokens.tokenizer_file(token_files.TOKENIZER)
    token_files.write_tokens(odd, str(tmp_path / "a"), path)
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7]
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]
    texts = {r[0]: r[1] for r in ODD}
    for r in rows:
        assert bytes(r["ids"]) == tokens.encoder(path).encode(texts[r["doc_id"]] or "") + b"\2\0\0\0"
    token_files.write_tokens(none, str(tmp_path / "b"), path)
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0


def test_fingerprints_recover_the_changed_pieces(spark):
    texts = [(sentence(i, 400), sentence(i, 300) + " " + sentence(99, 90)) for i in range(8)]
    texts += [("", None), ("same", "same"), (sentence(1, 9000), "x"), (sentence(2, 3000), sentence(3, 500))]
    df = spark.createDataFrame(texts, "a string, b string").select(fingerprints.digests(F.col("a")).alias("a"), fingerprints.digests(F.col("b")).alias("b"))
    for side in "ab":
        df = df.withColumn(f"{side}_cells", fingerprints.cells(F.col(side)))
    for r in fingerprints.compare(df, "a", "b", "near").collect():
        a, b = set(r["a"]), set(r["b"])
        assert sorted(r["near_changes"]) == sorted(a ^ b)
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_stored_fingerprints_are_enough_to_compare_versions(spark):
    long = sentence(5, 400)
    words = long.split()
    texts = [
        ("first", long, "new " + long),
        ("middle", long, " ".join([*words[:200], "new", *words[200:]])),
        ("last", long, long + " new"),
        ("grown", long, long + " " + sentence(6, 40)),
        ("same", long, long),
        ("empty", None, ""),
        ("other", long, sentence(7, 400)),
    ]
    df = spark.createDataFrame(texts, "name string, a string, b string")
    for side in "ab":
        df = df.withColumn(side, fingerprints.digests(F.col(side)))
        df = df.withColumn(f"{side}_stored", fingerprints.packed(fingerprints.cells(F.col(side))))
    df = df.withColumn("near", fingerprints.likeness(F.col("a_stored"), F.col("b_stored")))
    near = {}
    for r in df.collect():
        a, b = set(r["a"]), set(r["b"])
        near[r["name"]] = r["near"]
        assert r["near"] is None or r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert near.pop("other") is None
    assert near["same"] == near["empty"] == 1.0
    assert min(near.values()) > 0.8


def test_url_rules_and_model(spark):
    rows = [(i, f"https://good{i}.org/news/{i}", "allow") for i in range(60)]
    rows += [(i, f"https://a{i}.Example.org/es/casino/{i}?q", "block") for i in range(60)]
    rows += [(900, "http://x.net/casino/5", "block"), (901, "http://x.net/news/5#t", "allow")]
    urls = spark.createDataFrame([r[:2] for r in rows] + [(902, None), (903, "nothing")], "page_id long, url string")
    got = {(r["page_id"], r["url"]): r["verdict"] for r in url_filter.judge_urls(urls).collect()}
    assert [(i, url) for i, url, verdict in rows if got[i, url]["verdict"] != verdict] == []
    assert got[5, rows[65][1]]["host"] == "a5.example.org" and got[5, rows[65][1]]["rule"] == "example.org/es/"
    assert (got[902, None]["host"], got[903, "nothing"]["path"]) == ("", "")
    assert url_filter.judge_urls(urls.limit(0)).count() == 0


def plain_url_scores(learned: list[tuple[str, bool]], texts: list[str]) -> list[float]:
    """The scores of a model that keeps every sequence of characters in a dictionary."""
    seen, totals = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for text, allowed in learned:
        grams = [text[at - k : at] for k in range(1, 5) for at in range(k, len(text) + 1)]
        seen[allowed].update(grams)
        totals[allowed].update(g[:-1] for g in grams)

    def chance(kind, gram):
        return (seen[kind][gram] + 5 * chance(kind, gram[1:])) / (totals[kind][gram[:-1]] + 5) if gram else 1 / 256

    def ratio(gram):
        if not gram:
            return 0.0
        often = seen[True][gram] + seen[False][gram] >= 3
        return math.log(chance(True, gram) / chance(False, gram)) if often else ratio(gram[1:])

    return [sum(ratio(t[max(0, at - 4) : at]) for at in range(1, len(t) + 1)) / len(t) for t in texts]


def test_url_model_keeps_every_character_sequence(spark):
    hosts = ["good.org/", "example.org/es/", "x.net/"]
    urls = ["https://" + hosts[i % 3] + sentence(i, 12, "abcdefghijkl").replace(" ", "/") for i in range(900)]
    df = spark.createDataFrame([(u,) for u in urls + urls[:90]], "url string")
    rows = url_filter.judge_urls(df).select("verdict.*", "url", (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out")).collect()
    learned = [(r["url"], r["rule"] == "org/") for r in rows if r["rule"] and not r["held_out"]]
    assert len(rows) == 990
    assert [r["score"] for r in rows] == pytest.approx(plain_url_scores(learned, [r["url"] for r in rows]), abs=1e-6)


def test_url_model_reads_whole_urls(spark):
    urls = [f"https://a{i}.org/go?to=news{i}" for i in range(80)] + [f"https://a{i}.example.org/es/go?to=casino{i}" for i in range(80)]
    judged = {"http://x.net/go?to=casino": "block", "http://x.net/go?to=news": "allow", "casino": "block", "news": "allow"}
    df = spark.createDataFrame([(u,) for u in urls + list(judged)], "url string")
    got = {r["url"]: r["verdict"]["verdict"] for r in url_filter.judge_urls(df).collect()}
    assert {u: got[u] for u in judged} == judged


def test_archive_returns_every_record(spark, tmp_path):
    rows = [(3, "u3", "same"), (1, "u1", "same"), (1, "u1", "same"), (2, None, None), (4, "u4", ""), (None, "u5", "café")]
    page_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = page_archive.read_archive(spark, str(tmp_path / "a")).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found) == [
        (0, "response", None), (1, "response", None), (1, "revisit", 1), (2, "response", None), (3, "revisit", 1), (4, "revisit", 2),
    ]
    for r in found:
        html = next(h for i, _, h in rows if i == r["page_id"]) or ""
        assert bytes(r["payload"]) == html.encode()
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert block[length:] == b"\r\n\r\n"


def test_licence_templates():
    scan = license_scan.scan_text
    assert scan("Released under the MIT License. Under the MIT license!") == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert scan("Licensed under the terms of the GNU General Public License, version 3.")[5] == "gpl-3"
    assert scan("Licensed under the GNU General Private License, version 3.")[5] == ""
    assert scan("CC BY-NC")[4:] == ("cc-by-nc", "cc-by-nc", 0.5)
    assert scan(None) == (0, 0, None, None, "", "", 0.0)


GNU_HEADER = """
 * This {0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2}General Public License as published by
 * the Free Software Foundation{3} either version {4} of the License, or
 * (at your option) any later version."""
GNU_TEXT = """GNU {0}GENERAL PUBLIC LICENSE
    Version {1}

 Copyright (C) {2} Free Software Foundation, Inc.{3}
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""


@pytest.mark.parametrize("label, text", [
    ("gpl-3", GNU_HEADER.format("program", ":", "", ",", "3")),
    ("gpl-2", GNU_HEADER.format("program", ";", "", ";", "2")),
    ("lgpl", GNU_HEADER.format("library", ";", "Lesser ", ";", "2.1")),
    ("gpl-3", GNU_TEXT.format("", "3, 29 June 2007", "2007", " <https://fsf.org/>")),
    ("gpl-2", GNU_TEXT.format("", "2, June 1991", "1989, 1991", "\n 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA")),
    ("lgpl", GNU_TEXT.format("LESSER ", "2.1, February 1999", "1991, 1999", "\n 51 Franklin Street, Fifth Floor, Boston, MA  02110-1301  USA")),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed"),
    ("mpl-2", "Mozilla Public License Version 2.0\n====\n\n1. Definitions\n----"),
    ("mpl-1", "The contents of this file are subject to the Mozilla Public License\nVersion 1.1 (the \"License\"); you may not use this file"),
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"),
    ("bsd", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."),
    ("apache-2", "The ASF licenses this file to You under the Apache License, Version 2.0\n(the \"License\")"),
    ("apache-2", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
])
def test_standard_licence_wording(label, text):
    assert set(license_scan.scan_text(text)[5].split(",")) == {label}
    assert license_scan.scan_text(text)[6] == 1.0


def test_pipeline_keeps_columns_and_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == columns and docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= docs.count()


CLASHING = "row limits limit_lang quality target cut copies source_size mix scored_text verdict _text digest language accepted place".split()


def test_number_signs_are_no_letters():
    model = language_id.LanguageModel(["en"], np.ones((1, language_id.DIMENSIONS), np.float32), np.zeros(1), np.ones(language_id.DIMENSIONS, np.float32))
    assert model.predict(["½ ² ①", "12 !", "a", None])["lang_pred"].tolist() == ["und", "und", "en", "und"]


MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""


@pytest.mark.parametrize("label, text", [
    ("mit", MIT_TERMS),
    ("", MIT_TERMS.replace("sublicense", "never sublicense")),
    ("", MIT_TERMS[:300]),
    ("mit", "// SPDX-License-Identifier: MIT"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl-3", "Under the GNU GPL v3"),
    ("agpl-3", GNU_HEADER.format("program", ":", "Affero ", ",", "3")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "BSD 3-Clause License"),
    ("cc-by", "CC BY 4.0"),
    ("unlicense", "SPDX-License-Identifier: Unlicense"),
])
def test_identifiers_and_altered_terms(label, text):
    assert license_scan.scan_text(text)[5] == label


def test_phrase_places_equal_plain_counting():
    text = "x under the MIT license; " * 300 + "Apache License, Version 2"
    words = re.findall("[a-z0-9]+", text.lower())
    starts = [i for i in range(len(words)) for p in license_scan.PHRASES if words[i : i + len(p.split())] == p.split()]
    assert license_scan.scan_text(text)[:4] == (len(words), len(starts), min(starts), max(starts))
