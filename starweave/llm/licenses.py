"""License scans: set-similarity join of every text block with the wording of known notices."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import map_texts, slices

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common license notices, with the label of the license.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

#: Words are runs of digits, lower-case letters and all characters beyond ASCII.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    """A notice as a set of words, the rarest word of the corpus first."""

    label: str
    ranked: tuple[bytes, ...]
    need: int  # words that a block must share with it
    block: int  # words in a block

    def best_overlap(self, text: list[bytes], present: set[bytes]) -> int:
        """The most template words in any block of ``text``; 0 if no block can reach ``need``.

        ``present`` holds the vocabulary's words that occur in the text.  The filters drop a text
        only if none of its blocks can meet the threshold.
        """
        size = len(self.ranked)
        if len(text) < self.need:  # length filter
            return 0
        first = next((i for i in range(size - self.need + 1) if self.ranked[i] in present), None)
        if first is None:  # prefix filter: a block with enough words holds one of the rarest
            return 0
        if sum(w in present for w in self.ranked[first:]) < self.need:  # positional filter
            return 0
        own, held, best = set(self.ranked), Counter(), 0
        hits = [(i, w) for i, w in enumerate(text) if w in own]
        start = 0
        for i, w in hits:
            held[w] += 1
            while hits[start][0] <= i - self.block:
                held[hits[start][1]] -= 1
                if not held[hits[start][1]]:
                    del held[hits[start][1]]
                start += 1
            best = max(best, len(held))
        return best if best >= self.need else 0


def word_frequencies(docs: DataFrame, vocabulary: Sequence[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each vocabulary word occurs.  One count per word reaches the driver."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for text in texts:
                    found.update(wanted.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "docs"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, docs long")
    return {bytes(r["word"]): r["docs"] for r in counts.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = tuple(NOTICES),
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    out: str = "license",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license phrases and notices in every text.

    Adds the struct ``out`` to the id column: n_words; n_base, first_word and last_word (places of
    the phrases and the first and last of them, null without one); base_labels (of phrases);
    labels (also of notices); score.  A text block is a run of 1.25 times a notice's words; a notice
    is found if some block holds at least ``threshold`` of its distinct words, in any order.  The
    join of blocks and notices is exact: words are ordered by how rare they are in the whole corpus,
    and prefix, length and positional filters only skip pairs that can't reach the threshold.
    Score is 1 for a phrase, else the largest share of a notice found, else 0.  Null and empty texts
    have no words and no labels; repeated rows get the same result each.
    """
    sets = [(label, list(dict.fromkeys(words(text.encode()))), len(words(text.encode()))) for label, text in notices]
    vocabulary = sorted({w for _, own, _ in sets for w in own})
    seen = word_frequencies(docs, vocabulary, text_col)
    templates = [
        Template(label, tuple(sorted(own, key=lambda w: (seen.get(w, 0), w))), math.ceil(threshold * len(own) - 1e-9), math.ceil(1.25 * n))
        for label, own, n in sets
        if own
    ]
    wanted = frozenset(vocabulary)
    spelled = [(b" " + b" ".join(words(p.encode())) + b" ", label) for p, label in phrases.items()]

    def places(joined: bytes, phrase: bytes) -> list[int]:
        found, word, last, at = [], 0, 0, joined.find(phrase)
        while at >= 0:
            word += joined.count(b" ", last, at)
            found.append(word)
            last, at = at, joined.find(phrase, at + 1)
        return found

    def scan(texts: list[bytes | None]) -> list[list]:
        rows = []
        for text in texts:
            own = words(text)
            joined = b" " + b" ".join(own) + b" "
            at = [(i, label) for phrase, label in spelled for i in places(joined, phrase)]
            starts, base = [i for i, _ in at], {label for _, label in at}
            present = wanted.intersection(own)
            shares = {}
            for t in templates:
                if best := t.best_overlap(own, present):
                    shares[t.label] = max(shares.get(t.label, 0.0), best / len(t.ranked))
            score = 1.0 if base else max(shares.values(), default=0.0)
            rows.append((len(own), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | shares.keys())), score))
        return list(zip(*rows))

    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs, text_col, out, fields, scan, keep=[id_col])
