"""Edit lists that a cleaning pass makes: repeated lines go, personal data is masked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starweave.llm.batches import map_texts
from starweave.llm.surrogates import find_entities


def line_and_entity_edits(text: str) -> list[tuple[int, int, str]]:
    """Edits (start, length, new text) that remove every line equal to an earlier one and replace
    each entity of the other lines by its kind in brackets."""
    edits, seen, start = [], set(), 0
    for line in text.splitlines(keepends=True):
        bare = line.strip()
        if bare and bare in seen:
            edits.append((start, len(line), ""))
        seen.add(bare)
        start += len(line)
    removed = iter([*edits, (len(text) + 1, 0, "")])
    gone = next(removed)
    for begin, end, kind, _ in find_entities(text):
        while gone[0] + gone[1] <= begin:
            gone = next(removed)
        if end <= gone[0]:
            edits.append((begin, end - begin, f"[{kind}]"))
    return edits


def with_cleaning_edits(docs: DataFrame, out: str = "cleaning", text_col: str = "text") -> DataFrame:
    """Add the struct ``out`` with the field ``edits``: each text's cleaning edits, null for none."""

    def find(texts: list[bytes | None]) -> list[list]:
        found = [line_and_entity_edits((t or b"").decode("utf-8", "replace")) for t in texts]
        return [[[{"start": s, "length": n, "text": new} for s, n, new in edits] or None for edits in found]]

    return map_texts(docs, text_col, out, "edits array<struct<start:int,length:int,text:string>>", find)
