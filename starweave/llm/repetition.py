"""Quality rules on repetition inside a document, from suffix arrays over its words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from starweave.llm.batches import map_texts

#: Shortest repeat, in words, that counts as repetition.
MIN_REPEAT = 5
_SYMBOLS = b"#*$%&|<>"


def longest_repeats(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that also starts elsewhere in
    the same text.

    ``words`` are word numbers of many texts in a row and ``owner`` the text of each.  Suffixes are
    sorted by doubling: after k rounds, equal ranks mean equal runs of 2**k words.  Only suffixes
    that are not yet unique take part in a round.  The longest repeat at a suffix is the larger of
    the longest common prefixes with its two neighbours in the suffix array.
    """
    n = len(words)
    key = owner.astype("i8") << 32 | words
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n + 1, "i4")
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    levels, step = [rank], 1
    shared = ~(new & np.append(new[1:], True))
    active = order[shared]
    while len(active):
        # The word after a text's end belongs to another text, so it never makes two runs equal.
        first, second = rank[active], rank[np.minimum(active + step, n)]
        by = np.lexsort((second, first))
        active, first, second = active[by], first[by], second[by]
        place = np.arange(len(active))
        group = np.concatenate([[True], first[1:] != first[:-1]])
        part = group | np.concatenate([[True], second[1:] != second[:-1]])
        offset = np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[active] = first + offset
        levels.append(rank)
        active = active[~(part & np.append(part[1:], True))]
        step *= 2
    suffixes = np.empty(n, "i8")
    suffixes[rank[:n]] = np.arange(n)
    at = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[at], suffixes[at + 1]
    common = np.zeros(len(at), "i8")
    for k in range(len(levels) - 1, -1, -1):
        common += (levels[k][np.minimum(a + common, n)] == levels[k][np.minimum(b + common, n)]).astype("i8") << k
    longest = np.zeros(n, "i8")
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def measure(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
    """Counts of each text: words, their characters, symbols, repeated lines, words in repeats of
    at least ``MIN_REPEAT`` words (the union of all occurrences), and the longest repeat in words."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    sizes, chars, symbols, lines, ids = [], [], [], [], []
    for text in texts:
        text = text or b""
        own = text.split()
        joined = b"".join(own)
        sizes.append(len(own))
        tails = np.frombuffer(joined, "u1") & 0xC0 == 0x80 if not joined.isascii() else np.zeros(0, bool)
        chars.append(len(joined) - int(tails.sum()))
        symbols.append(sum(joined.count(s) for s in _SYMBOLS))
        full = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(full) - len(set(full)))
        ids.append(np.fromiter(map(number.__getitem__, own), "i8", len(own)))
    owner = np.repeat(np.arange(len(texts)), sizes)
    covered, longest = np.zeros(len(texts), "i8"), np.zeros(len(texts), "i8")
    if len(owner):
        repeat = longest_repeats(np.concatenate(ids), owner)
        starts = np.flatnonzero(repeat >= MIN_REPEAT)
        edges = np.zeros(len(owner) + 1, "i8")
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + repeat[starts], -1)
        covered = np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=len(texts))
        np.maximum.at(longest, owner, repeat)
    return {"n_words": np.array(sizes), "word_chars": np.array(chars), "n_symbols": np.array(symbols), "n_dup_lines": np.array(lines), "n_repeat_words": covered, "longest_repeat": longest}


def score_repetition(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_repeat: int = 50,
    out: str = "repetition",
    keep: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add the struct ``out`` with the counts of ``measure``, base_failed and kept.

    ``base_failed``: the text has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words lie in repeated runs of five or more.  ``kept``: it did not
    fail, and its longest repeated run has at most ``max_repeat`` words.  A null text has no words
    and fails.  Each row is judged by itself, so repeated rows get equal results; ``keep`` names the
    columns to return besides ``out`` (default: all).
    """

    def judge(texts: list[bytes | None]) -> list[np.ndarray]:
        m = measure(texts)
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        return [*m.values(), failed, ~failed & (m["longest_repeat"] <= max_repeat)]

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"
    return map_texts(docs, text_col, out, fields, judge, keep)
