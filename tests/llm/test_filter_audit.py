"""The filter audit against removing documents filter by filter.  The texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from shopspark.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, good string"


def plain_failures(docs):
    """Names of the filters that each (doc_id, text) fails."""
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and any(d[0] is not None and d[0] < doc_id and (d[1] or "") == text for d in docs),
        }
        out.append({f for f, fails in failed.items() if fails})
    return out


def made_documents():
    random.seed(4)
    texts = [None, "", "Short text."]
    for i in range(40):
        words = ["".join(random.choice("abcdefg") for _ in range(5)) for _ in range(random.choice([99, 100, 130]))]
        words[: random.choice([0, 0, 21, 60])] = []
        text = " ".join(words + words[: random.choice([0, 0, 60])])
        texts.append(random.choice([text, text, text.upper(), text + " 5%", text.replace("a", "A")]))
    docs = [(i, random.choice(texts), random.choice(["en", "de", "", None]), "x", "y") for i in range(150)]
    return docs + [docs[3], docs[3], (None, texts[5], "en", "x", "y"), (None, texts[5], "fr", "x", "y")]


def test_counts_equal_removal_step_by_step(spark):
    docs = made_documents()
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 150, 2)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed = plain_failures(docs)
    expected = {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = [d for d in own if name in d[1]]
                shares[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(len(f) == 1 for _, f in fails),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    failures = filter_audit.document_failures(spark.createDataFrame(docs, SCHEMA).repartition(4), "lang")
    found = filter_audit.filter_interactions(failures, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = found.collect()
    assert len(rows) == len(expected) == 600 * 4
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected


def test_no_documents(spark):
    failures = filter_audit.document_failures(spark.createDataFrame([], SCHEMA), "lang")
    assert filter_audit.filter_interactions(failures, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
