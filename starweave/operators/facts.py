"""Fact resolution: look up every dimension key of each staged row and number the fact rows.

Each lookup is a left join on match keys, so a staged row with no match keeps one fact row with
a NULL key, and a row that matches several members yields one fact row per member (the
behaviour of plain SQL left joins, kept on purpose; ``unique_keys=True`` takes only the lowest
key per lookup value instead).  NULL never matches unless its column is listed in
``null_safe``.  All dimensions are small and broadcast behind a size check, so the staged side
is never shuffled for the lookups; the only shuffle is the one that numbers the fact rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.text import match_key
from starweave.operators.lookups import small_side
from starweave.schemas import FACT_COLUMNS
from starweave.sources.warehouse import scratch_folder

# Staged rows that one task resolves and sorts; about 60 MB for a sort of their facts.
TASK_ROWS = 150_000
# Ids for each cut between ranges from which the cuts are estimated.
IDS_PER_CUT = 200
# Loads of more rows shuffle a code in the place of each group of texts that has few distinct values.
CODED_ROWS, CODED_VALUES = 2_000_000, 100_000
TEXT_GROUPS = [
    ["product", "sub_product"],
    ["issue", "sub_issue"],
    ["company_response", "public_response", "on_time", "consumer_disputed"],
    ["submitted_via", "consumer_consent_status"],
]


@dataclass
class Dimensions:
    """The five dimensions a fact resolves against, with their known row counts (``None``
    means count them when a broadcast decision is needed)."""

    product: DataFrame
    issue: DataFrame
    response: DataFrame
    calendar: DataFrame
    address: DataFrame
    rows: dict[str, int | None] | None = None

    def size(self, name: str) -> int | None:
        return (self.rows or {}).get(name)


def _eq(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def _lowest(df: DataFrame, key: str, by: Sequence[str], unique: bool) -> DataFrame:
    return df.groupBy(*by).agg(F.min(key).alias(key)) if unique else df


def resolve_facts(
    valid: DataFrame,
    dims: Dimensions,
    fold: bool = True,
    null_safe: Sequence[str] = (),
    unique_keys: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Fact rows (without the fact's own key) for the loadable staged rows ``valid``.

    ``valid`` carries the parsed ``received`` and ``sent`` days.  ``null_safe`` may hold
    'sub_product' and 'sub_issue'.  Columns in ``extra`` are passed through (row identity).
    """
    yes, no = match_key(F.lit("Yes"), fold), match_key(F.lit("No"), fold)
    s = valid.select(
        F.col("complaint_id").alias("original_id"),
        "received",
        "sent",
        "company",
        "submitted_via",
        "consumer_consent_status",
        match_key("product", fold).alias("_s_p"),
        match_key("sub_product", fold).alias("_s_sp"),
        match_key("issue", fold).alias("_s_i"),
        match_key("sub_issue", fold).alias("_s_si"),
        match_key("company_response", fold).alias("_s_r"),
        match_key("public_response", fold).alias("_s_pub"),
        match_key("on_time", fold).alias("_s_ot"),
        match_key("consumer_disputed", fold).alias("_s_d"),
        match_key("zip_code", fold).alias("_s_z"),
        match_key("state", fold).alias("_s_st"),
        *extra,
    )

    product = _lowest(
        dims.product.select("product_id", match_key("product", fold).alias("_p"), match_key("sub_product", fold).alias("_sp")),
        "product_id",
        ["_p", "_sp"],
        unique_keys,
    )
    issue = _lowest(
        dims.issue.select("issue_id", match_key("issue", fold).alias("_i"), match_key("sub_issue", fold).alias("_si")),
        "issue_id",
        ["_i", "_si"],
        unique_keys,
    )
    response = _lowest(
        dims.response.select(
            "response_id",
            match_key("response", fold).alias("_r"),
            F.when(F.col("public_response"), yes).otherwise(no).alias("_pub"),
            F.when(F.col("on_time"), yes).otherwise(no).alias("_ot"),
            match_key("consumer_disputed", fold).alias("_d"),
        ),
        "response_id",
        ["_r", "_pub", "_ot", "_d"],
        unique_keys,
    )
    address = _lowest(
        dims.address.select("zip_code_id", match_key("zip_code", fold).alias("_z"), match_key("state", fold).alias("_st")),
        "zip_code_id",
        ["_z", "_st"],
        unique_keys,
    )
    received = dims.calendar.select(F.col("date").alias("_d1"), F.col("date_key").alias("received_date_key"))
    sent = dims.calendar.select(F.col("date").alias("_d2"), F.col("date_key").alias("sent_to_company_date_key"))

    product = small_side(product, dims.size("dim_product"))
    issue = small_side(issue, dims.size("dim_issue"))
    response = small_side(response, dims.size("dim_response"))
    address = small_side(address, dims.size("dim_address"))
    received = small_side(received, dims.size("dim_date"))
    sent = small_side(sent, dims.size("dim_date"))

    j = s.join(issue, (s["_s_i"] == issue["_i"]) & _eq(s["_s_si"], issue["_si"], "sub_issue" in null_safe), "left")
    j = j.join(product, (j["_s_p"] == product["_p"]) & _eq(j["_s_sp"], product["_sp"], "sub_product" in null_safe), "left")
    j = j.join(
        response,
        (j["_s_r"] == response["_r"])
        & (j["_s_pub"] == response["_pub"])
        & (j["_s_ot"] == response["_ot"])
        & (j["_s_d"] == response["_d"]),
        "left",
    )
    j = j.join(received, j["received"] == received["_d1"], "left")
    j = j.join(sent, j["sent"] == sent["_d2"], "left")
    j = j.join(address, (j["_s_z"] == address["_z"]) & (j["_s_st"] == address["_st"]), "left")
    return j.select(*[c for c in FACT_COLUMNS if c != "complaint_id"], *extra)


def _id_ranges(valid: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``valid`` with ``_range``, the range of complaint ids that a row lies in, and the number of tasks
    for all ranges.  Ranges ascend with the id and hold about equally many rows, but one id is never cut.
    The cuts come from some of the ids, as summaries of all ids would grow with the square of the rows; every
    row lies in a range."""
    cores = valid.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-rows // TASK_ROWS), min(cores, -(-rows // 10_000)), 1)
    id_ = F.coalesce(F.col("complaint_id").cast("double"), F.lit(float("-inf")))  # NULL comes first
    n = 10 * tasks
    known = valid if IDS_PER_CUT * n >= rows else valid.sample(IDS_PER_CUT * n / rows, seed=1)
    cuts = known.agg(F.percentile_approx(id_, [i / n for i in range(1, n)], 20 * n)).first()[0] if tasks > 1 else None
    splits = [float("-inf"), *sorted({c for c in cuts or [0.0] if c > float("-inf")} or {0.0}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_id", outputCol="_range")
    return ranges.transform(valid.withColumn("_id", id_)).drop("_id").withColumn("_range", F.col("_range").cast("int")), tasks


def code_texts(rows: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``rows`` with a code in the place of each group of texts, and a function that puts the texts back for
    all codes that a frame has.

    A code (``_code0``, ``_code1``, ...) is a hash.  A group keeps its texts if two of its values share a hash, or if it has more
    than ``CODED_VALUES`` values."""
    groups = [g for g in TEXT_GROUPS if set(g) <= set(rows.columns)]
    if not groups:
        return rows, lambda df: df
    codes = [F.xxhash64(*g, *[F.isnull(c) for c in g]) for g in groups]
    values = [F.struct(F.lit(i).alias("part"), code.alias("code"), F.array(*g).alias("texts")) for i, (g, code) in enumerate(zip(groups, codes))]
    folder = scratch_folder(rows.sparkSession, "texts")
    rows.select(F.explode(F.array(*values)).alias("v")).select("v.*").distinct().write.parquet(folder)
    stored = rows.sparkSession.read.schema("part int, code long, texts array<string>").parquet(folder)
    counts = stored.groupBy("part").agg(F.count("*").alias("n"), F.countDistinct("code").alias("codes")).collect()  # one row for each group
    few = [r.part for r in counts if r.n == r.codes <= CODED_VALUES]

    def restore(df: DataFrame) -> DataFrame:
        for i in (i for i in few if f"_code{i}" in df.columns):
            texts = [F.col("texts")[k].alias(c) for k, c in enumerate(groups[i])]
            df = df.join(F.broadcast(stored.where(F.col("part") == i).select(F.col("code").alias(f"_code{i}"), *texts)), f"_code{i}").drop(f"_code{i}")
        return df

    return rows.withColumns({f"_code{i}": codes[i] for i in few}).drop(*[c for i in few for c in groups[i]]), restore


def number_facts(
    valid: DataFrame, resolve: Callable[[DataFrame], DataFrame], start: int = 0, keep: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """The fact rows that ``resolve`` gives for staged rows, with ``complaint_id`` start+1, start+2, ...
    ordered by original_id, then the remaining fact columns, NULL first.

    The staged rows are shuffled once, by ranges of their id, before the lookups multiply them; a fact's
    key is its place within its range after all facts of earlier ranges, which are counted first.
    ``resolve`` must pass the column ``_range`` on.  ``keep`` names further columns to return, ``rows`` is
    the number of staged rows, if known.
    """
    rows = valid.count() if rows is None else rows
    ranged, tasks = _id_ranges(valid, rows)
    sizes = resolve(ranged).groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = [F.col(c).asc_nulls_first() for c in FACT_COLUMNS if c != "complaint_id"]
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    coded, restore = code_texts(ranged) if rows > CODED_ROWS else (ranged, lambda df: df)
    placed = resolve(restore(coded.repartition(tasks, "_range"))).withColumn("_place", place)
    key = (F.lit(start) + F.col("_before") + F.col("_place")).cast("long").alias("complaint_id")
    return placed.join(F.broadcast(offsets), "_range").select(key, *[c for c in FACT_COLUMNS if c != "complaint_id"], *keep)


def fact_multiplicity(
    valid: DataFrame,
    dims: Dimensions,
    fold: bool = True,
) -> DataFrame:
    """Per staged row, how many fact rows its lookups yield; then how many rows have each m.

    m is the product over product, issue, response and address of the number of matching
    members (1 when none match).  Match counts are computed per distinct lookup value on the
    small dimension side, so no staged row is multiplied to count.
    """
    yes, no = match_key(F.lit("Yes"), fold), match_key(F.lit("No"), fold)

    def counts(df: DataFrame, keys: list[Column], names: list[str], rows: int | None) -> DataFrame:
        c = df.select(*[k.alias(n) for k, n in zip(keys, names)]).groupBy(*names).agg(F.count(F.lit(1)).alias(f"_m{names[0]}"))
        return small_side(c, rows)

    s = valid.select(
        match_key("product", fold).alias("_p"),
        match_key("sub_product", fold).alias("_sp"),
        match_key("issue", fold).alias("_i"),
        match_key("sub_issue", fold).alias("_si"),
        match_key("company_response", fold).alias("_r"),
        match_key("public_response", fold).alias("_pub"),
        match_key("on_time", fold).alias("_ot"),
        match_key("consumer_disputed", fold).alias("_d"),
        match_key("zip_code", fold).alias("_z"),
        match_key("state", fold).alias("_st"),
    )
    pc = counts(dims.product, [match_key("product", fold), match_key("sub_product", fold)], ["_p", "_sp"], dims.size("dim_product"))
    ic = counts(dims.issue, [match_key("issue", fold), match_key("sub_issue", fold)], ["_i", "_si"], dims.size("dim_issue"))
    rc = counts(
        dims.response,
        [
            match_key("response", fold),
            F.when(F.col("public_response"), yes).otherwise(no),
            F.when(F.col("on_time"), yes).otherwise(no),
            match_key("consumer_disputed", fold),
        ],
        ["_r", "_pub", "_ot", "_d"],
        dims.size("dim_response"),
    )
    ac = counts(dims.address, [match_key("zip_code", fold), match_key("state", fold)], ["_z", "_st"], dims.size("dim_address"))
    # Equi-joins on all key columns: NULL keys match nothing, as in the fact lookups.
    j = s.join(pc, ["_p", "_sp"], "left").join(ic, ["_i", "_si"], "left")
    j = j.join(rc, ["_r", "_pub", "_ot", "_d"], "left").join(ac, ["_z", "_st"], "left")
    m = F.coalesce(F.col("_m_p"), F.lit(1)) * F.coalesce(F.col("_m_i"), F.lit(1)) * F.coalesce(F.col("_m_r"), F.lit(1)) * F.coalesce(F.col("_m_z"), F.lit(1))
    return (
        j.groupBy(m.cast("int").alias("m"))
        .agg(F.count(F.lit(1)).alias("staged_rows"))
        .select("m", "staged_rows", (F.col("m") * F.col("staged_rows")).cast("long").alias("fact_rows"))
    )
