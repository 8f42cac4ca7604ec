"""Exact, memoised encoding of texts to token ids inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np

#: Token ids as they are stored and hashed: little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
#: Most pieces whose ids an encoder remembers (about 60 MB), and the longest piece that it remembers.
MEMO_PIECES, MEMO_CHARS = 400_000, 32
#: Python counts these characters as white space, tokenizers don't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def load_tokenizer(path: str) -> str:
    """The JSON definition of a tokenizer; it travels to the tasks with the function that uses it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: visible Latin-1 characters stand for
    themselves, the others for the characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in shown else next(others)) for b in range(256)}


class Encoder:
    """Encodes texts to ids, the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer that splits words by itself never joins a character and a white space
    after it into one token.  Texts are therefore cut at such places and each distinct piece is
    encoded once, and so is each distinct word in the pieces, as long as the memo has room.  It starts
    anew when far more pieces were missed than it holds, as after a change of language.  Texts that hold a
    special token or a separator character, and all texts of other tokenizers, are encoded whole.
    """

    _PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
    #: How byte-level tokenizers split ASCII text.
    _WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")
    _LETTERS = _byte_letters()

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.cuts = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.special = [*(t["content"] for t in spec.get("added_tokens", [])), *_SEPARATORS]
        self.stored = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        self.memo: dict[str, bytes] = {}
        self.missed = 0

    def __call__(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """The ids of each text as bytes of ``ID_TYPE``; a null text gives none."""
        return [self._one((t or b"").decode("utf-8", "replace")) for t in texts]

    def _one(self, text: str) -> bytes:
        if not self.cuts or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE).tobytes()
        memo, new = self.memo, self._piece
        return b"".join([memo.get(p) or new(p) for p in self._PIECES.findall(text)])

    def _remember(self, piece: str, ids: bytes) -> bytes:
        if len(piece) <= MEMO_CHARS:
            if len(self.memo) < MEMO_PIECES:
                self.memo[piece] = ids
            else:
                self.missed += 1
                if self.missed > 8 * MEMO_PIECES:
                    self.memo.clear()
                    self.missed = 0
        return ids

    def _piece(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():  # one word; after other characters, as in 'the, the splitter may cut
            return self._remember(piece, self._word(piece))
        if piece.isascii():
            words = self._WORDS.findall(piece)
            if len(words) == 1:
                return self._remember(piece, self._word(piece))
            return self._remember(piece, b"".join([self.memo.get(w) or self._remember(w, self._word(w)) for w in words]))
        return self._remember(piece, b"".join([self._tokens(w) for w, _ in self.splitter.pre_tokenize_str(piece)]))

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            return self._tokens(word.replace(" ", self._LETTERS[32]))
        return self._tokens(word.encode().decode("latin-1").translate(self._LETTERS))

    def _tokens(self, letters: str) -> bytes:
        stored = self.stored
        return b"".join([stored[t.id] for t in self.model.tokenize(letters)])


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of this Python worker for a definition, so that its memo outlives a task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]
