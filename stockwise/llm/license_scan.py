"""Licence notices in texts: named phrases, and text blocks that hold a known notice.

The blocks are lines, and for notices wrapped over several lines, runs of words little
longer than the notice. They are found by an exact set-similarity join. The words of the
notices are ordered by their frequency in the whole corpus. A block that holds
the share ``containment`` of a notice's words must hold one of the notice's
rarest words (prefix filter) and enough words of notices at all (length filter),
and in both the words from the first shared one on must suffice (positional
filter). What passes is compared in full, so no matching block is missed.

Missing and empty texts have no words, no labels and score 0. Repeated texts are
scanned alike, and an empty table gives an empty table.
"""

from __future__ import annotations

from collections import Counter, deque
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stockwise.llm.words import folded_words

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common licence notices, and their labels.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

#: Short notices, and their labels. They have four different words at most, all of which a block must hold.
SHORT_NOTICES = {
    "All rights reserved": "all-rights-reserved",
    "under the MIT license": "mit",
    "under the BSD license": "bsd",
    "under the ISC license": "isc",
    "under the Apache license": "apache",
    "under the Mozilla license": "mpl",
    "under the GPL": "gpl",
    "under the LGPL": "lgpl",
    "under CC BY": "cc-by",
    "under CC BY NC": "cc-by-nc",
    "under CC BY ND": "cc-by-nd",
    "under CC BY SA": "cc-by-sa",
    "SPDX identifier MIT": "mit",
    "SPDX identifier BSD": "bsd",
    "SPDX identifier ISC": "isc",
    "SPDX identifier Apache": "apache",
    "SPDX identifier MPL": "mpl",
    "SPDX identifier GPL": "gpl",
}


def token_frequencies(text: Column, documents: DataFrame, tokens: set[bytes]) -> dict[bytes, int]:
    """How often each of the given words occurs in all documents."""

    @pandas_udf("array<long>")
    def occurrences(texts: pd.Series) -> pd.Series:
        rows = []
        for t in texts:
            found: dict[bytes, int] = {}
            for w in filter(tokens.__contains__, folded_words(t)):
                found[w] = found.get(w, 0) + 1
            rows.append([found.get(w, 0) for w in ordered])
        return pd.Series(rows)

    ordered = sorted(tokens)
    counted = documents.select(occurrences(text.cast("binary")).alias("n"))
    sums = counted.agg(*[F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(len(ordered))]).first()
    return {w: n or 0 for w, n in zip(ordered, sums, strict=True)}


class NoticeIndex:
    """Prefix index of notices whose words are ordered from rare to frequent."""

    def __init__(self, notices: dict[str, str], frequencies: dict[bytes, int], containment: float):
        self.notices, self.prefix = [], {}
        vocabulary = sorted({w for t in notices for w in folded_words(t.encode())}, key=lambda w: (frequencies.get(w, 0), w))
        self.order = {word: i for i, word in enumerate(vocabulary)}
        for text, label in notices.items():
            words = sorted(set(folded_words(text.encode())), key=self.order.__getitem__)
            needed = ceil(containment * len(words) - 1e-9)
            for place, word in enumerate(words[:len(words) - needed + 1]):
                self.prefix.setdefault(word, []).append((len(self.notices), place))
            reach = ceil(len(folded_words(text.encode())) / containment)
            self.notices.append((label, frozenset(words), needed, reach))

    def matches(self, text: bytes) -> list[tuple[int, str, float]]:
        """First line, label and highest containment of the notices that a line or several lines of the text hold."""
        found, alone = [], [set() for _ in self.notices]
        lines = [folded_words(line) for line in text.split(b"\n")]
        for line_no, line in enumerate(lines):
            if self.prefix.keys().isdisjoint(line):
                continue
            block = sorted(self.order.keys() & line, key=self.order.__getitem__)
            for notice in self.candidates(block):
                label, words, needed, _ = self.notices[notice]
                shared = len(words.intersection(block))
                if shared >= needed:
                    found.append((line_no, label, shared / len(words)))
                    alone[notice].add(line_no)
        scores: dict[tuple[int, str], float] = {}
        for line_no, label, score in found + self.wrapped(lines, alone):
            scores[line_no, label] = max(score, scores.get((line_no, label), 0))
        return [(*place, scores[place]) for place in sorted(scores)]

    def candidates(self, block: list[bytes]) -> list[int]:
        """Notices that may be in a block, given its words that any notice has, from rare to frequent."""
        first, found = set(), []
        for at, word in enumerate(block):
            for notice, place in self.prefix.get(word, ()):
                if notice not in first:  # later words of the notice say nothing new
                    first.add(notice)
                    _, words, needed, _ = self.notices[notice]
                    if min(len(words) - place, len(block) - at) >= needed:
                        found.append(notice)
        return found

    def wrapped(self, lines: list[list[bytes]], alone: list[set[int]]) -> list[tuple[int, str, float]]:
        """Matches that span lines, without the lines that hold the notice ``alone``.

        Of overlapping runs of words, the first that holds most of the notice counts.
        """
        found, held = [], set().union(*lines)
        for (label, words, needed, reach), whole in zip(self.notices, alone, strict=True):
            if len(words & held) < needed:
                continue
            run, inside, best, place = deque(), Counter(), None, 0
            for line_no, line in enumerate(lines):
                if line_no in whole:
                    run.clear()
                    inside.clear()
                for word in () if line_no in whole else line:
                    place += 1
                    if word not in words:
                        continue
                    run.append((place, line_no, word))
                    inside[word] += 1
                    while run[0][0] <= place - reach or inside[run[0][2]] > 1:
                        first = run.popleft()[2]
                        inside[first] -= 1
                        if not inside[first]:
                            del inside[first]
                    if len(inside) >= needed:
                        if best and run[0][0] > best[1]:
                            found.append((best[2], label, best[0] / len(words)))
                            best = None
                        if not best or len(inside) > best[0]:
                            best = len(inside), place, run[0][1]
            if best:
                found.append((best[2], label, best[0] / len(words)))
        return found


def phrase_starts(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """Word index and label of every place where a phrase's words stand consecutively."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        at, counted, words_before = line.find(phrase), 0, 0
        while at >= 0:
            words_before += line.count(b" ", counted, at)
            found.append((words_before, label))
            counted, at = at, line.find(phrase, at + 1)
    return found


def scan_licenses(documents: DataFrame, text: Column, notices: dict[str, str] | None = None,
                  phrases: dict[str, str] | None = None, containment: float = 0.8) -> Column:
    """Struct column with the licence findings of each document of ``documents``.

    ``n_words``, ``starts`` and ``start_labels`` (phrase places), ``blocks``,
    ``block_labels`` and ``block_scores`` (first lines of the blocks that hold a notice).
    """
    notices = NOTICES | SHORT_NOTICES if notices is None else notices
    folded = {b" " + b" ".join(folded_words(p.encode())) + b" ": label
              for p, label in (PHRASES if phrases is None else phrases).items()}
    tokens = {w for t in notices for w in folded_words(t.encode())}
    index = NoticeIndex(notices, token_frequencies(text, documents, tokens) if tokens else {}, containment)
    rare = set(index.prefix)

    @pandas_udf("n_words long, starts array<long>, start_labels array<string>, blocks array<long>, "
                "block_labels array<string>, block_scores array<double>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = folded_words(t)
            starts = phrase_starts(words, folded)
            blocks = [] if rare.isdisjoint(words) else index.matches(t)
            rows.append((len(words), [s for s, _ in starts], [s for _, s in starts],
                         [b[0] for b in blocks], [b[1] for b in blocks], [b[2] for b in blocks]))
        return pd.DataFrame(rows, columns=["n_words", "starts", "start_labels", "blocks", "block_labels",
                                           "block_scores"])

    return scan(text.cast("binary"))
