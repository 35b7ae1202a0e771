"""Finding licence texts with a generalised suffix automaton of licence words.

All notices below go into one automaton over words. A document's words are
streamed through it, which gives for every place the longest run of words that
ends there and occurs in some notice. Long runs that lie in the same order in
the document and in a notice are chained, and a notice is found where its
chained runs cover enough of it. The base phrases are notices as well and are
found whole, at every place they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table

# Phrases reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Public licence notices and short declarations, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version"""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
]

SPANS = "array<struct<label:string,phrase:boolean,first_word:bigint,last_word:bigint,coverage:double>>"

# A-Z becomes a-z; ASCII bytes other than letters and digits become blanks.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class LicenceAutomaton:
    """Suffix automaton of several word sequences, with the places each state ends at."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], least_run: int = 3,
                 most_gap: int = 8, least_coverage: float = 0.75):
        self.least_run, self.most_gap, self.least_coverage = least_run, most_gap, least_coverage
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        self.n_phrases = len(phrases)
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        texts = [words_of(text) for text in [*phrases, *(text for _, text in notices)]]
        self.sizes = [len(text) for text in texts]
        coded = [[self.vocabulary.setdefault(word, len(self.vocabulary)) for word in text] for text in texts]
        for text in coded:
            last = 0
            for word in text:
                last = self._extend(last, word)
        # ends[state]: (text, position) wherever the state's words end; phrases[state]: those that end there.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        self.phrases: list[list[int]] = [[] for _ in self.next]
        for number, text in enumerate(coded):
            state = 0
            for position, word in enumerate(text):
                state = self.next[state][word]
                above = state
                while above > 0:
                    self.ends[above].append((number, position))
                    above = self.link[above]
            if number < self.n_phrases and text:
                own = state
                for below in range(1, len(self.next)):
                    above = below
                    while above > 0 and above != own:
                        above = self.link[above]
                    if above == own:
                        self.phrases[below].append(number)

    def _state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, holding no run longer than the one through ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int, bool]]:
        """(position, state, run length, whether the run ends here) for each place in a run of known words."""
        coded = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        known = np.concatenate([[False], coded >= 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= min(self.sizes, default=1)
        for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
            state = run = 0
            held = None
            for position, word in enumerate(coded[start:stop].tolist(), start):
                before = run
                while state and word not in self.next[state]:
                    state = self.link[state]
                    run = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    run += 1
                if held:
                    yield *held, run <= before
                held = position, state, run
            yield *held, True

    def scan(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """Found phrases and notices as (label, phrase, first word, last word, coverage)."""
        found: list[tuple[str, bool, int, int, float]] = []
        chains: dict[int, list[int]] = {}  # notice: first word, last word, last place in the notice, words covered

        def close(number: int) -> None:
            first, last, _, covered = chains.pop(number)
            if covered >= self.least_coverage * self.sizes[number]:
                found.append((self.labels[number], False, first, last, covered / self.sizes[number]))

        for position, state, run, ends in self._matches(words):
            for number in self.phrases[state]:
                if run >= self.sizes[number]:
                    found.append((self.labels[number], True, position - self.sizes[number] + 1, position, 1.0))
            if not ends or run < self.least_run:
                continue
            for number, place in self.ends[state]:
                if number < self.n_phrases:
                    continue
                chain = chains.get(number)
                if chain and place > chain[2] and position - run - chain[1] <= self.most_gap:
                    chain[3] += min(run, place - chain[2], position - chain[1])
                    chain[1:3] = position, place
                elif not chain or position - run - chain[1] > self.most_gap or run > chain[3]:
                    if chain:
                        close(number)
                    chains[number] = [position - run + 1, position, place, run]
        for number in list(chains):
            close(number)
        return sorted(found, key=lambda span: (span[2], span[3], span[0], span[1]))


def find_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licences``: every found phrase and notice.

    Each span has its label, first and last word (from 0) and the part of the
    notice it covers. Null and empty texts have no words and no spans. Other
    columns pass through; columns already so named are replaced.
    """
    added = {"n_words": F.lit(0).cast("long"), "licences": F.lit(None).cast(SPANS)}
    kept = docs.select(*[c for c in docs.columns if c not in added])
    text_at = kept.columns.index("text")
    schema = kept.withColumns(added).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, notices)
        fields = ("label", "phrase", "first_word", "last_word", "coverage")
        span_type = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64())))))
        for batch in batches:
            n_words, spans = [], []
            for text in batch.column(text_at).to_pylist():
                words = words_of(text)
                n_words.append(len(words))
                spans.append([dict(zip(fields, span)) for span in automaton.scan(words)])
            columns = [*batch.columns, pa.array(n_words, pa.int64()), pa.array(spans, span_type)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(scan, schema)


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document with the number and places of base phrases."""
    found = find_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("licences", lambda span: span["phrase"])
    starts = F.transform(base, lambda span: span["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda span: span["coverage"])), F.lit(0.0)).alias("score"),
    )
