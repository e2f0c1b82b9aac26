"""Licence texts found with a generalised suffix automaton of their words.

All templates go into one automaton that accepts every run of their words.
Reading a document through it gives, at each word, the longest run that ends
there and stands in a template.  Long runs of one template are chained, in
template order and with short gaps, into spans that cover part of it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import id_and_bytes

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Headers and characteristic passages of common licences, in lower case without punctuation.
TEMPLATES = {
    # MIT
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders "
    "be liable for any claim damages or other liability": "mit",
    # Apache 2.0
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is "
    "basis without warranties or conditions of any kind either express or implied": "apache-2",
    "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright "
    "license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work": "apache-2",
    # Creative Commons
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    # GNU licences
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general "
    "public license supplemented by the additional permissions listed below": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed "
    "to ensure cooperation with the community in the case of network server software": "agpl",
    # BSD
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but "
    "not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd",
    # ISC
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness": "isc",
    # Mozilla
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    # Unlicense
    "this is free and unencumbered software released into the public domain": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled "
    "binary for any purpose commercial or non commercial and by any means": "unlicense",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement in no event shall the authors be liable for any claim "
    "damages or other liability": "unlicense",
}
LEAST_RUN = 4
LONGEST_GAP = 8
LEAST_COVER = 0.6

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) that cover ``cover`` of template ``template``."""

    start: int
    end: int
    template: int
    cover: float


class TemplateAutomaton:
    """Suffix automaton of several word sequences, with one place of each state's runs."""

    def __init__(self, templates: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.place = [-1], [0], [(0, 0)]
        for number, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word, (number, end))

    def _state(self, next_: dict[int, int], link: int, length: int, place: tuple[int, int]) -> int:
        self.next.append(next_)
        self.link.append(link)
        self.length.append(length)
        self.place.append(place)
        return len(self.next) - 1

    def _split(self, state: int, word: int, old: int) -> int:
        copy = self._state(dict(self.next[old]), self.link[old], self.length[state] + 1, self.place[old])
        self.link[old] = copy
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int, place: tuple[int, int]) -> int:
        old = self.next[last].get(word)
        if old is not None:  # the run is known from an earlier template
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._state({}, 0, self.length[last] + 1, place)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def runs(self, words: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """(end, length, template, end in the template) of each match that the next word does not extend."""
        state = length = 0
        for i, word in enumerate(words):
            if word not in self.next[state]:
                if length:
                    yield i, length, *self.place[state]
                while state and word not in self.next[state]:
                    state = self.link[state]
                length = self.length[state]
                if word not in self.next[state]:
                    continue
            state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, *self.place[state]


class LicenceScanner:
    """Finds the phrases and template spans of one text after another."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        texts = [*phrases, *templates]
        split = [t.encode().translate(_WORDS).split() for t in texts]
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for t in split for w in t))}
        self.templates = [[self.words[w] for w in t] for t in split]
        self.labels, self.phrases = [*phrases.values(), *templates.values()], len(phrases)
        self.automaton = TemplateAutomaton(self.templates)
        self.shortest = min(map(len, self.templates), default=1)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[Span]]:
        """Number of words, (word, phrase) of each whole phrase, and the spans that cover enough of a template."""
        words = text.translate(_WORDS).split()
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        known = np.concatenate([[False], ids >= 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        places, chains = [], {}
        spans: list[Span] = []
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start < self.shortest:
                continue
            part = ids[start:end].tolist()
            for stop, length, template, at in self.automaton.runs(part):
                if length >= self.shortest:
                    places += self._phrases(part, start, stop - length, stop)
                if length >= LEAST_RUN:
                    self._chain(chains, spans, start + stop, length, template, at)
        spans += [self._span(template, c) for template, c in chains.items()]
        return len(words), sorted(set(places)), self._strongest([s for s in spans if s.cover >= LEAST_COVER])

    def _strongest(self, spans: list[Span]) -> list[Span]:
        """Of neighbouring spans that mostly overlap, the one with more words of its template.

        Licences of one family differ in single words, so a text follows several of them for a while.
        """
        kept: list[Span] = []
        matched = lambda s: s.cover * len(self.templates[s.template])
        for span in sorted(spans):
            last = kept[-1] if kept else None
            if last and 2 * (min(last.end, span.end) - span.start) > min(last.end - last.start, span.end - span.start):
                kept[-1] = max(last, span, key=matched)
            else:
                kept.append(span)
        return kept

    def _phrases(self, part: list[int], start: int, first: int, stop: int) -> Iterator[tuple[int, int]]:
        for k, phrase in enumerate(self.templates[: self.phrases]):
            for i in range(first, stop - len(phrase) + 1):
                if part[i : i + len(phrase)] == phrase:
                    yield start + i, k

    def _chain(self, chains: dict[int, list[int]], spans: list[Span], stop: int, length: int, template: int, at: int) -> None:
        chain = chains.get(template)  # [start, stop, place in the template, words covered]
        if chain and stop - length - chain[1] <= LONGEST_GAP and at - length >= chain[2]:
            chain[1:] = [stop, at, chain[3] + length]
            return
        if chain:
            spans.append(self._span(template, chain))
        chains[template] = [stop - length, stop, at, length]

    def _span(self, template: int, chain: list[int]) -> Span:
        return Span(chain[0], chain[1], template, min(1.0, chain[3] / len(self.templates[template])))


@functools.cache
def _scanner(phrases: tuple, templates: tuple) -> LicenceScanner:
    return LicenceScanner(dict(phrases), dict(templates))


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """For each document its ``n_words``, ``phrases`` (word, label) and ``spans`` (start, end, label, cover).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  ``phrases`` are whole phrases; ``spans`` cover at least
    ``LEAST_COVER`` of a template.  A null or empty text has neither.  Texts
    are read whole, each by itself, so nothing is shuffled; repeated rows each
    get their own.
    """
    key = tuple(phrases.items()), tuple(templates.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*key)
        for batch in batches:
            found = [scanner.scan(x.as_py()) for x in batch["text"]]
            whole = [[{"word": w, "label": scanner.labels[k]} for w, k in p] for _, p, _ in found]
            spans = [[{"start": s.start, "end": s.end, "label": scanner.labels[s.template], "cover": s.cover} for s in x] for *_, x in found]
            columns = [batch["doc_id"], pa.array([n for n, *_ in found], pa.int64()), pa.array(whole, whole_type), pa.array(spans, span_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "spans"])

    whole_type = pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()}))
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "cover": pa.float64()}))
    return id_and_bytes(docs).mapInArrow(
        run,
        "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
        "spans array<struct<start: long, end: long, label: string, cover: double>>",
    )


def licence_report(docs: DataFrame) -> DataFrame:
    """One row for each document: its words, phrase places, labels and the best cover as ``score``."""
    found, labels = scan_licences(docs), "array_join(array_sort(array_distinct({})), ',')"
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.expr(labels.format("phrases.label")).alias("base_labels"),
        F.expr(labels.format("concat(phrases.label, spans.label)")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"),
    )
