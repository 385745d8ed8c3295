"""Finding licence notices by template.

A template is the wording of a notice with markup:

* plain words are mandatory and must match exactly, in order;
* ``[ ... ]`` is an optional region, which may be nested;
* ``{a|b}`` is a region that any of the listed words may replace;
* ``{3}`` is a region that up to three words of any kind may replace.

Every template is compiled once into an automaton over words.  A text matches
where the automaton accepts.  Templates whose longest mandatory run is not in
the text are skipped without running it.  Plain phrases are counted as well.

Words are runs of letters and digits, ASCII letters in lower case; every
character beyond ASCII belongs to a word.

Defined results: a null or empty text has no words and no labels; repeated rows
are scanned alike; an empty table gives an empty result.  All input columns are
kept, and an input column named ``license`` is replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import tables

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_GRANT = "{licensed|released|distributed|available|published} under [the terms of] [the]"
# The file headers of the GNU licences, and the opening that their texts share.
_GNU = "redistribute {3} and or modify {3} under the terms of [the]"
_FSF = "[as published by the free software foundation] [either]"
_COPIES = "{30} everyone is permitted to copy and distribute verbatim copies of this license document"
_CC = _GRANT + " {cc|commons} [attribution]"
_SPDX = "spdx license identifier"
# Short licences are matched with all their terms, the long ones (GNU, Mozilla, Apache) by the opening of their texts.
TEMPLATES = (
    ("mit", f"{_GRANT} mit license"),
    ("apache-2", f"{_GRANT} apache [software] license [version] 2 [0]"),
    ("gpl-2", f"{_GRANT} gnu general public license [as published by the free software foundation] [either] version 2 [0]"),
    ("gpl-3", f"{_GRANT} gnu general public license [as published by the free software foundation] [either] version 3 [0]"),
    ("lgpl", f"{_GRANT} gnu {{lesser|library}} general public license"),
    ("bsd", f"{_GRANT} {{bsd|2|3}} [clause] [bsd] license"),
    ("mpl-2", f"{_GRANT} mozilla public license [version] [v] 2 [0]"),
    ("cc-by-nc", f"{_CC} by nc [{{1|2|3|4}}] [0]"),
    ("cc-by-sa", f"{_CC} by sa [{{1|2|3|4}}] [0]"),
    ("cc-by-nc", f"{_GRANT} [a] creative commons attribution {{non|noncommercial}} [commercial] [{{1|2|3|4}}] [0] [international] license"),
    ("cc-by-sa", f"{_GRANT} [a] creative commons attribution sharealike [{{1|2|3|4}}] [0] [international] license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software {8} to deal in the software without"
        " restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies"
        " of the software and to permit persons to whom the software is furnished to do so subject to the following conditions the above"
        " copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "permission to use copy modify and {or|distribute} [distribute] this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or"
        " distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means",
    ),
    ("gpl-2", f"{_GNU} gnu general public license {_FSF} version 2"),
    ("gpl-2", f"{_GNU} version 2 [or later] of the gnu general public license"),
    ("gpl-2", f"gnu general public license version 2 june 1991 {_COPIES}"),
    ("gpl-3", f"gnu general public license version 3 29 june 2007 {_COPIES}"),
    ("gpl-3", f"{_GNU} gnu general public license {_FSF} version 3"),
    ("gpl-3", f"{_GNU} version 3 [or later] of the gnu general public license"),
    ("lgpl", f"{_GNU} [version {{2|3}} [1] [or later] of the] gnu {{lesser|library}} general public license"),
    ("lgpl", f"gnu {{lesser|library}} general public license version {{2|3}} [1] {_COPIES}"),
    ("mpl-1", "subject to the mozilla public license version 1 {0|1}"),
    ("mpl-2", "subject to the terms of the mozilla public license [version] [v] 2 [0]"),
    ("mpl-2", "mozilla public license version 2 0 1 definitions"),
    ("bsd", "redistribution and use in source and binary forms [with or without modification] are permitted {10} provided that the following conditions are met"),
    ("bsd", "use of this source code is governed by a bsd [style] license"),
    ("apache-2", "licenses this file to you under the apache license version 2 [0]"),
    ("apache-2", "apache license version 2 0 january 2004 [http www apache org licenses] terms and conditions for use reproduction and distribution"),
    ("agpl-3", f"{_GNU} gnu affero general public license {_FSF} version 3"),
    ("agpl-3", f"{_GRANT} gnu affero general public license [version] [{{3|v3}}] [0]"),
    ("gpl-2", "gnu gpl [version] {2|v2}"),
    ("gpl-3", "gnu gpl [version] {3|v3}"),
    ("bsd", "bsd {2|3} clause license"),
    ("cc-by", "cc by {1|2|3|4} 0"),
    ("all-rights-reserved", "all rights reserved"),
    # The identifiers of source file headers.
    ("mit", f"{_SPDX} mit"),
    ("apache-2", f"{_SPDX} apache 2 0"),
    ("gpl-2", f"{_SPDX} gpl 2 0"),
    ("gpl-3", f"{_SPDX} gpl 3 0"),
    ("lgpl", f"{_SPDX} lgpl {{2|3}} {{0|1}}"),
    ("agpl-3", f"{_SPDX} agpl 3 0"),
    ("bsd", f"{_SPDX} bsd {{2|3}} clause"),
    ("mpl-2", f"{_SPDX} mpl 2 0"),
    ("isc", f"{_SPDX} isc"),
    ("unlicense", f"{_SPDX} unlicense"),
)

# Lower-cases ASCII letters and turns every other ASCII character but digits into a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


class Automaton:
    """The words that lead from each state to others; ``None`` stands for any word."""

    def __init__(self, template: str):
        self.moves: list[list[tuple[frozenset[bytes] | None, int]]] = [[]]
        self.free: list[set[int]] = [set()]  # moves that take no word
        opened, run, runs = [], [], [[]]
        for part in re.findall(r"\[|\]|\{[^}]*\}|[^\s\[\]{}]+", template):
            here = len(self.moves) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.free[opened.pop()].add(here)
            elif part[0] == "{" and part[1:-1].isdigit():
                for _ in range(int(part[1:-1])):
                    self._step(None)
                for state in range(here, len(self.moves) - 1):
                    self.free[state].add(len(self.moves) - 1)
            elif part[0] == "{":
                self._step(frozenset(part[1:-1].encode().split(b"|")))
            else:
                self._step(frozenset([part.encode()]))
            run = run + [part.encode()] if part[0] not in "[]{" and not opened else []
            runs.append(run)
        self.needed = b" " + b" ".join(max(runs, key=lambda r: len(b" ".join(r)))) + b" "

    def _step(self, words: frozenset[bytes] | None) -> None:
        self.moves[-1].append((words, len(self.moves)))
        self.moves.append([])
        self.free.append(set())

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return seen

    def accepts(self, words: list[bytes]) -> bool:
        """Whether the notice stands anywhere in ``words``."""
        start, states = self._reach({0}), set()
        for word in words:
            moved = {to for s in states | start for allowed, to in self.moves[s] if allowed is None or word in allowed}
            states = self._reach(moved) if moved else moved
            if len(self.moves) - 1 in states:
                return True
        return False


@lru_cache(maxsize=None)
def _automata() -> tuple[tuple[str, Automaton], ...]:
    return tuple((label, Automaton(template)) for label, template in TEMPLATES)


def scan_text(text: str | None) -> tuple:
    """The fields of ``_RESULT`` for one whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        sought = b" " + phrase.encode() + b" "
        at, counted, place = joined.find(sought), 0, 0
        while at >= 0:
            place += joined.count(b" ", counted, at)
            places.append(place)
            base.add(label)
            at, counted = joined.find(sought, at + 1), at
    found = {label for label, notice in _automata() if notice.needed in joined and notice.accepts(words)}
    score = 1.0 if found else 0.5 if base else 0.0
    ends = (min(places), max(places)) if places else (None, None)
    return (len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | found)), score)


def _scan_batch(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in _RESULT.split(",")]
    out = pd.DataFrame([scan_text(t) for t in texts], columns=names)
    return out.astype({"n_words": "int64", "n_base": "int64", "first_word": "Int64", "last_word": "Int64"})


def scan(docs: DataFrame) -> DataFrame:
    """Add the struct ``license``: words, places of phrases, labels, and a score
    of 1 where a whole notice matches, 0.5 where only a phrase does."""
    return docs.withColumn("license", F.pandas_udf(_scan_batch, _RESULT)("text"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(tables.read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "license.*")
