"""License scans by template-markup matching.

A template is the wording of a license notice with markup: ``[words]`` may be
left out, ``{2-5}`` stands for two to five replaceable words.  Each template is
compiled into a token automaton that accepts a run of words only if all its
mandatory words match exactly.  Automata start at the words that can begin a
template, so other text costs one set lookup per word.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short phrases that name a license, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Notices in template markup, and their labels.
NOTICES = (
    ("permission is hereby granted [free of charge] to any person obtaining a copy of {1-12} to deal in the software without restriction", "mit"),
    ("[the] mit license [mit] copyright", "mit"),
    ("licensed under [the] apache license [version] 2 [0]", "apache-2"),
    ("spdx license identifier mit", "mit"),
    ("spdx license identifier apache 2 0", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("[under] the [{1-1}] bsd license", "bsd"),
    ("gnu [lesser] general public license [as published by the free software foundation] [either] version 2", "gpl-2"),
    ("gnu [lesser] general public license [as published by the free software foundation] [either] version 3", "gpl-3"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license [version] [v] 2 0", "mpl-2"),
    ("licensed under [a] [the] [creative commons] cc by sa", "cc-by-sa"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution [{1-1}] 4 0 [international] license", "cc-by"),
    ("all rights reserved", "all-rights-reserved"),
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MATCH = "array<struct<template: int, start: long, end: long, exact: double>>"


class Automaton:
    """Several templates as one nondeterministic automaton over words.

    A state maps a word to following states; ``free`` moves take any word and
    ``skips`` take none.  ``accepts`` names the template that a state ends.
    """

    def __init__(self, templates: list[str]):
        self.words: list[dict[str, list[int]]] = []
        self.free: list[list[int]] = []
        self.skips: list[list[int]] = []
        self.accepts: dict[int, int] = {}
        self.starts: dict[str, set[int]] = defaultdict(set)
        for i, template in enumerate(templates):
            first = self._state()
            self.accepts[self._compile(re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template), first)] = i
            if first in self._closure({first}) and self.accepts.keys() & self._closure({first}):
                raise ValueError(f"template without mandatory words: {template!r}")
            for state in self._closure({first}):
                if self.free[state]:
                    raise ValueError(f"a template cannot begin with replaceable words: {template!r}")
                for word in self.words[state]:
                    self.starts[word].add(first)

    def _state(self) -> int:
        self.words.append(defaultdict(list))
        self.free.append([])
        self.skips.append([])
        return len(self.words) - 1

    def _compile(self, marks: list[str], state: int) -> int:
        opened = []
        for mark in marks:
            if mark == "[":
                opened.append(state)
            elif mark == "]":
                self.skips[opened.pop()].append(state)
            elif mark[0] == "{":
                least, most = map(int, mark[1:-1].split("-"))
                ends = []
                for n in range(most):
                    if n >= least:
                        ends.append(state)
                    following = self._state()
                    self.free[state].append(following)
                    state = following
                for end in ends:
                    self.skips[end].append(state)
            else:
                following = self._state()
                self.words[state][mark].append(following)
                state = following
        if opened:
            raise ValueError("an optional region is not closed")
        return state

    def _closure(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for following in self.skips[todo.pop()]:
                if following not in seen:
                    seen.add(following)
                    todo.append(following)
        return seen

    def matches(self, words: list[str]) -> list[tuple[int, int, int, float]]:
        """(template, first word, word after the last, share of words matched exactly).

        From each start, a template's shortest match counts.
        """
        found = []
        for at in [i for i, w in enumerate(words) if w in self.starts]:
            now = {s: 0 for s in self._closure(set(self.starts[words[at]]))}  # state: replaced words so far
            done: set[int] = set()
            for i in range(at, len(words)):
                following: dict[int, int] = {}
                for state, replaced in now.items():
                    for targets, cost in ((self.words[state].get(words[i], ()), 0), (self.free[state], 1)):
                        for s in self._closure(set(targets)):
                            following[s] = min(following.get(s, 1 << 30), replaced + cost)
                now = following
                for state in sorted(now.keys() & self.accepts.keys()):
                    if self.accepts[state] not in done:
                        done.add(self.accepts[state])
                        found.append((self.accepts[state], at, i + 1, 1 - now[state] / (i + 1 - at)))
                if not now:
                    break
        return found


def scan(docs: DataFrame, templates: list[str]) -> DataFrame:
    """Rows ``(doc_id, n_words, matches)`` for every whole text of ``docs``.

    Words are runs of letters and digits, A-Z lower-cased.  ``matches`` lists
    each template's places in text order.  A null or empty text has no words
    and no matches; repeated rows are scanned each; other columns are ignored.
    """
    def run(frames):
        automaton = Automaton(templates)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"], strict=True):
                words = WORD.findall(text.translate(UPPER) if not text.isascii() else text.lower())
                rows.append((doc, len(words), [dict(zip(("template", "start", "end", "exact"), m, strict=True))
                                               for m in automaton.matches(words)]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "matches"])

    return (docs.selectExpr("doc_id", "coalesce(text, '') as text")
            .mapInPandas(run, f"doc_id long, n_words long, matches {MATCH}"))


def license_report(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Places and labels of license wording per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` report the
    short phrases; ``labels`` adds those of the notices.  ``score`` is the
    greatest share of exactly matched words of any match, 0 without one.
    """
    every = [*phrases, *notices]
    names = F.array(*[F.lit(label) for _, label in every])
    base = F.filter("matches", lambda m: m["template"] < len(phrases))

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: names[m["template"]]))), ",")

    starts = F.transform(base, lambda m: m["start"])
    return scan(docs, [t for t, _ in every]).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["exact"])), F.lit(0.0)).alias("score"))
