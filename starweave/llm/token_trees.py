"""Token counts that follow edits: a segment tree over runs of pre-tokens for each document."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.batches import map_texts, slices
from starweave.llm.encoding import Encoder, encoder

#: Characters of a leaf when a tree is built; a leaf ends before the next white space.
LEAF_CHARS = 256
#: The gap between a character and a white space: no token of a byte-level tokenizer spans it.
_GAP = re.compile(r"(?<=[\S\x1c-\x1f])[^\S\x1c-\x1f]")

TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,length:int,text:string>>"


def _cut(text: str, size: int, most: int | None = None) -> list[str]:
    """Cut a text at gaps into runs of at least ``size`` characters, ``most`` runs at most."""
    runs, start = [], 0
    while (most is None or len(runs) < most - 1) and (gap := _GAP.search(text, start + size)):
        runs.append(text[start : gap.start()])
        start = gap.start()
    return [*runs, text[start:]]


class TokenTree:
    """Characters and tokens of a document, summed over a binary tree.

    Node 1 is the root, nodes 2i and 2i + 1 are the children of node i, and the leaves follow each
    other in the order of the text.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens, self.width = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, runs: Sequence[str], counts: Sequence[int]) -> TokenTree:
        width = 1 << max(0, len(runs) - 1).bit_length()
        tree = cls([0] * (2 * width), [0] * (2 * width))
        for i, (run, n) in enumerate(zip(runs, counts, strict=True)):
            tree.chars[width + i], tree.tokens[width + i] = len(run), n
        for i in range(width - 1, 0, -1):
            tree.chars[i] = tree.chars[2 * i] + tree.chars[2 * i + 1]
            tree.tokens[i] = tree.tokens[2 * i] + tree.tokens[2 * i + 1]
        return tree

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and that leaf's first character."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if at - before >= self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and add the difference to the sums above it."""
        node = leaf + self.width
        more, extra = chars - self.chars[node], tokens - self.tokens[node]
        while node and (more or extra):
            self.chars[node] += more
            self.tokens[node] += extra
            node //= 2


def _count(encode: Encoder, runs: Sequence[str]) -> list[int]:
    return [len(ids) // 4 for ids in encode([r.encode("utf-8", "replace") for r in runs])]


def edit(text: str, tree: TokenTree, start: int, length: int, new: str, encode: Encoder) -> tuple[str, int]:
    """Replace ``length`` characters at ``start`` and update the tree; returns the new text and how
    many characters were encoded again.

    A leaf border stays a token border while the characters on both of its sides stay.  So the
    leaves that hold the characters just before and just after the edit bound what can change.
    """
    end = start + length
    first, begin = tree.leaf(max(0, start - 1))
    last, last_begin = tree.leaf(min(end, max(0, len(text) - 1)))
    region = text[begin:start] + new + text[end : last_begin + tree.chars[tree.width + last]]
    slots = last - first + 1
    runs = _cut(region, max(LEAF_CHARS, len(region) // slots), slots)
    counts = _count(encode, runs)
    for i in range(slots):
        tree.put(first + i, *((len(runs[i]), counts[i]) if i < len(runs) else (0, 0)))
    return text[:start] + new + text[end:], len(region)


def build_trees(docs: DataFrame, tokenizer: str, out: str = "tree", text_col: str = "text") -> DataFrame:
    """Add the token tree of every text as column ``out`` (``TREE``); the root, element 1 of
    ``tokens``, is the document's token count.  A null or empty text has 0 tokens."""

    def build(texts: list[bytes | None]) -> list[list]:
        encode = encoder(tokenizer)
        split = [_cut((t or b"").decode("utf-8", "replace"), LEAF_CHARS) if encode.cuts else [(t or b"").decode("utf-8", "replace")] for t in texts]
        counts = iter(_count(encode, [run for runs in split for run in runs]))
        trees = [TokenTree.build(runs, [next(counts) for _ in runs]) for runs in split]
        return [[t.chars for t in trees], [t.tokens for t in trees]]

    return map_texts(docs, text_col, out, TREE[7:-1].replace(":", " "), build)


def apply_edits(docs: DataFrame, tokenizer: str, edits_col: str = "edits", tree_col: str = "tree", text_col: str = "text", encoded_col: str = "encoded_chars") -> DataFrame:
    """Apply each document's edits to its text and tree without encoding the rest again.

    ``edits_col`` (``EDITS``) holds replacements at character positions of the text before any edit;
    of two that overlap the later one is left out.  Adds ``encoded_col``, the characters encoded
    again, and drops the edits.  Null edits or a null text change nothing.
    """
    schema = T.StructType([*(f for f in docs.schema if f.name not in (edits_col, encoded_col)), T.StructField(encoded_col, T.LongType())])
    tree_type = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part, raw in slices(batch, text_col):
                texts, trees, encoded = [], [], []
                for old, tree, edits in zip(raw, part.column(tree_col).to_pylist(), part.column(edits_col).to_pylist()):
                    text, again = None if old is None else old.decode("utf-8", "replace"), 0
                    if text is not None and edits:
                        nodes, apart, border = TokenTree(**tree), [], 0
                        for e in sorted(edits, key=lambda e: (e["start"], e["length"])):
                            if e["start"] >= border:
                                apart.append(e)
                                border = e["start"] + e["length"]
                        for e in reversed(apart):  # from the end, so that earlier positions hold
                            text, n = edit(text, nodes, e["start"], e["length"], e["text"] or "", encode)
                            again += n
                        tree = {"chars": nodes.chars, "tokens": nodes.tokens}
                    texts.append(text)
                    trees.append(tree)
                    encoded.append(again)
                made = {text_col: pa.array(texts, pa.string()), tree_col: pa.array(trees, tree_type), encoded_col: pa.array(encoded, pa.int64())}
                yield pa.RecordBatch.from_arrays([made[c] if c in made else part.column(c) for c in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)


def token_count(tree_col: str = "tree") -> Column:
    """The token count at the root of a tree column."""
    return F.col(tree_col)["tokens"][1].cast("long")
