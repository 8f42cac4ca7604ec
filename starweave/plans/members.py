"""Members of dimensions that look like misspellings of one another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.text import match_key

#: Most characters to insert, delete or replace between two members.
MAX_DISTANCE = 2


def propose_merges(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairs of values of one column within ``MAX_DISTANCE`` edits, for a person to decide on.

    Values group by the match rule, each shown by its smallest spelling; NULL forms no group.  Returns
    column_name, value (the one with fewer rows), similar_to, distance, rows and similar_rows.

    A text is cut into ``MAX_DISTANCE`` + 1 segments.  Edits leave one of them whole and move it by
    ``MAX_DISTANCE`` places at most, so only pairs that share such a segment are compared, and no
    pair is lost.
    """
    stacked = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("v")).select("v.*")
    groups = stacked.where("value IS NOT NULL").groupBy("column_name", match_key("value").alias("key")).agg(F.min("value").alias("value"), F.count("*").alias("rows"))
    groups = groups.withColumn("size", F.char_length("key"))

    def segment(size: str, part: int, moved: int = 0) -> str:
        """SQL for the segment of a text of ``size`` characters, looked for ``moved`` places further on;
        NULL where the text at hand doesn't reach."""
        parts = MAX_DISTANCE + 1
        start, length = f"({part} * ({size}) div {parts} + {moved})", f"({part + 1} * ({size}) div {parts} - {part} * ({size}) div {parts})"
        text = f"substring(key, int({start} + 1), int({length}))"
        return f"if({size} >= 0 AND {start} >= 0 AND {start} + {length} <= size, struct(int({size}) AS size, {part} AS part, {text} AS segment), NULL)"

    def exploded(segments: list[str], name: str) -> DataFrame:
        keys = F.explode(F.expr(f"array_distinct(array_compact(array({', '.join(segments)})))")).alias("s")
        return groups.select("column_name", F.struct("size", "key", "value", "rows").alias(name), keys).select("column_name", name, "s.*")

    spread = range(MAX_DISTANCE + 1)
    index = exploded([segment("size", part) for part in spread], "a")
    probes = exploded([segment(f"size - {less}", part, moved) for less in spread for part in spread for moved in range(-MAX_DISTANCE, MAX_DISTANCE + 1)], "b")
    # Two texts of one length find each other twice; the order of the keys leaves one pair.
    pairs = index.join(probes, ["column_name", "size", "part", "segment"]).where("a.size < b.size OR a.key < b.key").select("column_name", "a", "b").distinct()
    close = pairs.withColumn("distance", F.levenshtein("a.key", "b.key")).where(F.col("distance").between(1, MAX_DISTANCE))
    rarer = F.expr("a.rows < b.rows OR (a.rows = b.rows AND a.value > b.value)")
    ordered = close.select("column_name", "distance", F.when(rarer, F.col("a")).otherwise(F.col("b")).alias("less"), F.when(rarer, F.col("b")).otherwise(F.col("a")).alias("more"))
    return ordered.select("column_name", F.col("less.value").alias("value"), F.col("more.value").alias("similar_to"), "distance", F.col("less.rows").alias("rows"), F.col("more.rows").alias("similar_rows"))
