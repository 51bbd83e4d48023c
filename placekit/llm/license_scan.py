"""Finds licence notices in documents, also shortened or slightly changed ones.

All notices together become one suffix automaton. Reading a text through it gives, at
every word, the longest stretch of some notice that ends there. Long stretches
that follow each other as in a notice are chained; a chain that covers enough of the notice is a find.
Licences quote and resemble each other: of finds that overlap, the one with most words of its notice stays.
"""

from __future__ import annotations

import pkgutil
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placekit.llm.words import ALPHANUMERIC, Words, find_words, found_at, run_hashes, runs_inside, slices

# Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Whole texts in license_texts and their labels.
TEXTS = {
    "apache-2.0": "apache", "artistic": "artistic", "boost-1.0": "boost", "bsd-2-clause": "bsd", "bsd-3-clause": "bsd",
    "cc0-1.0": "cc0", "epl-1.0": "epl", "gfdl-1.2": "gfdl", "gfdl-1.3": "gfdl", "gpl-1": "gpl", "gpl-2": "gpl",
    "gpl-3": "gpl", "isc": "isc", "lgpl-2": "lgpl", "lgpl-2.1": "lgpl", "lgpl-3": "lgpl", "mit": "mit",
    "mpl-1.1": "mpl", "mpl-2.0": "mpl", "unlicense": "unlicense", "zlib": "zlib",
}
GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License",
       "agpl": "GNU Affero General Public License"}
CREATIVE_COMMONS = {"cc-by": "Attribution", "cc-by-sa": "Attribution-ShareAlike", "cc-by-nd": "Attribution-NoDerivatives",
                    "cc-by-nc": "Attribution-NonCommercial", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}


def _whole_texts() -> Iterator[tuple[str, str]]:
    for name, label in TEXTS.items():
        text = pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()
        yield label, text
        if name == "gpl-3":  # the Affero licence has nearly the same text under its own name
            yield "agpl", text.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")


# Notices as projects put them into their files, and whole licences.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Released under the ISC License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at"),
    ("epl", "Licensed under the Eclipse Public License, Version 2.0"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("zlib", "Released under the zlib License."),
    ("cc0", "Licensed under CC0 1.0 Universal"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "has dedicated the work to the public domain by waiving all of their rights to the work worldwide"),
    *((label, f"licensed under the {name}, version 3") for label, name in GNU.items()),
    *((label, f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} "
              "as published by the Free Software Foundation")
      for label, name in GNU.items() for what in ("program", "library")),
    *((label, f"Licensed under {label.upper().replace('-', ' ', 1)} 4.0.") for label in CREATIVE_COMMONS),
    *((label, f"licensed under a Creative Commons {name} {version} License") for label, name in CREATIVE_COMMONS.items()
      for version in ("4.0 International", "3.0 Unported")),
    # Heads the whole text of the licence.
    *((label, f"Creative Commons {name} 4.0 International Public License") for label, name in CREATIVE_COMMONS.items()),
    *_whole_texts(),
]
# The shortest stretch of a notice that counts, and the most other words inside a chain.
LEAST_WORDS, MOST_BETWEEN = 3, 8


class SuffixAutomaton:
    """All stretches of several word sequences.

    ends[state] maps the number of a sequence to the places where the state's stretches end in it, in order; it
    is empty for stretches under LEAST_WORDS.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, []).append(place)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[state] < LEAST_WORDS:
                self.ends[state] = {}
            for number, places in self.ends[state].items():
                places.sort()
                if self.length[self.link[state]] >= LEAST_WORDS:
                    self.ends[self.link[state]].setdefault(number, []).extend(places)

    def _add(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by word, cut so that it is just one word longer than this one."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._add(self.length[state] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stretches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Matches that can't be made longer: first word, number of words, state."""
        state = size = 0
        for place, word in enumerate(words):
            before = (place - size, size, state)
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            if before[1] and size <= before[1]:
                yield before
        if size:
            yield len(words) - size, size, state


def _chains(automaton: SuffixAutomaton, words: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Chained matches in one part of a text: first and last word, notice, words of it covered."""
    open_chains: dict[int, dict[int, tuple[int, int, int]]] = {}  # notice: place in it: first, last, words covered
    for first, n, state in automaton.stretches(words):
        if n < LEAST_WORDS:
            continue
        last = first + n - 1
        for notice, ends in automaton.ends[state].items():
            chains: dict[int, tuple[int, int, int]] = {}

            def keep(place: int, chain: tuple[int, int, int]) -> None:
                if place not in chains or chains[place][2] < chain[2]:
                    chains[place] = chain

            continued = False
            for place, chain in open_chains.get(notice, {}).items():
                if first - chain[1] - 1 > MOST_BETWEEN:
                    yield chain[0], chain[1], notice, chain[2]
                    continue
                new = min(n, last - chain[1])  # stretches may share words
                after = bisect_left(ends, place + new)
                if after < len(ends):
                    keep(ends[after], (chain[0], last, chain[2] + new))
                    continued = True
                if after == len(ends) or ends[after] - new - place > MOST_BETWEEN:
                    keep(place, chain)  # the stretch may be a chance match
            if not continued:
                keep(ends[0], (first, last, n))
            open_chains[notice] = chains
    for notice, chains in open_chains.items():
        for first, last, covered in chains.values():
            yield first, last, notice, covered


def _best(finds: list[tuple[int, int, int, int]], sizes: list[int]) -> list[tuple[int, int, int, int]]:
    """The finds with most words covered, none overlapping another; of equal ones the more complete notice."""
    kept: list[tuple[int, int, int, int]] = []
    for find in sorted(finds, key=lambda x: (-x[3], sizes[x[2]], x)):
        if all(find[1] < other[0] or other[1] < find[0] for other in kept):
            kept.append(find)
    return kept


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  least_covered: float = 0.7) -> DataFrame:
    """Licence notices and phrases in every document.

    docs needs doc_id (long) and text; other columns are left aside. Words are runs
    of letters and digits, and A-Z count as a-z. Returns one row per input row: doc_id,
    n_words, phrases and notices. Both list finds in the order of their first word: first_word,
    last_word (from 0), label and covered, the share of the notice that is there (1 for a
    phrase). Notices never overlap. Null and empty texts have no words and no finds.
    """
    def ids(texts: list[str]) -> list[np.ndarray]:
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        return np.split(words.hashes(), words.first[1:-1])

    sequences, wanted = ids([text for _, text in notices]), ids(list(phrases))
    automaton = SuffixAutomaton([x.tolist() for x in sequences])
    parts = np.unique(np.concatenate([run_hashes(x, LEAST_WORDS) for x in sequences]))
    sizes, labels = [len(x) for x in sequences], [label for label, _ in notices]
    find = "array<struct<first_word: long, last_word: long, label: string, covered: double>>"
    find_type = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()),
                                    ("covered", pa.float64())]))

    def phrase_finds(words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
        for phrase, label in zip(wanted, phrases.values()):
            starts = runs_inside(words, len(phrase))
            hit = run_hashes(hashes, len(phrase))[starts] == run_hashes(phrase, len(phrase))[0]
            for at in starts[hit].tolist():
                yield at, at + len(phrase) - 1, label, 1.0

    def notice_finds(words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
        starts = runs_inside(words, LEAST_WORDS)
        at = starts[found_at(parts, run_hashes(hashes, LEAST_WORDS)[starts]) >= 0]
        if not len(at):
            return
        owner = words.owners()[at]
        # Only parts of texts with stretches of some notice are read through the automaton.
        cut = np.flatnonzero((np.diff(at) > MOST_BETWEEN + LEAST_WORDS) | (np.diff(owner) > 0)) + 1
        for part in np.split(at, cut):
            first = int(part[0])
            read = hashes[first:int(part[-1]) + LEAST_WORDS].tolist()
            finds = [x for x in _chains(automaton, read) if x[3] >= least_covered * sizes[x[2]]]
            for a, b, notice, covered in _best(finds, sizes):
                yield first + a, first + b, labels[notice], covered / sizes[notice]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, owners = words.hashes(), words.owners()
            columns = []
            for finds in (phrase_finds(words, hashes), notice_finds(words, hashes)):
                rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
                for first, last, label, covered in sorted(finds):
                    text = owners[first]
                    rows[text].append({"first_word": int(first - words.first[text]), "label": label,
                                       "last_word": int(last - words.first[text]), "covered": covered})
                columns.append(pa.array(rows, find_type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts(), pa.int64()), *columns],
                                             names=["doc_id", "n_words", "phrases", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, n_words long, phrases {find}, notices {find}")
