"""Reports over the star and over the staged complaints.

Report input is the valid staged rows of every batch (batch 0 is the initial file).  Texts group
by the match rule and each group is shown by its smallest spelling over the whole input, NULL as
its own group.  Every report aggregates on the match keys first (partial + final aggregation,
so a company holding a large share of rows is combined map-side) and attaches display
spellings afterwards from a per-key spelling table; both sides of that join are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.text import match_key
from starweave.operators.lookups import small_side
from starweave.schemas import CORE_SCHEMAS, FOREIGN_KEYS


def _k(c: str) -> str:
    return f"_k_{c}"


def spellings(df: DataFrame, col: str, fold: bool = True) -> DataFrame:
    """Smallest spelling per match key of ``col`` (NULL key omitted)."""
    return df.where(F.col(col).isNotNull()).groupBy(match_key(col, fold).alias(_k(col))).agg(F.min(col).alias(col))


def grouped(
    df: DataFrame,
    texts: Sequence[str],
    others: Sequence[Column],
    aggs: Sequence[Column],
    fold: bool = True,
    spelled_over: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``df`` by the match keys of ``texts`` plus ``others``, then show each text
    group by its smallest spelling over ``spelled_over`` (default ``df``).

    By default the smallest spelling is carried through the aggregation (per group) and then
    taken from a window over the aggregated rows, so the input is scanned once.
    """
    keys = [match_key(c, fold).alias(_k(c)) for c in texts]
    if spelled_over is not None:
        out = df.groupBy(*keys, *others).agg(*aggs)
        for c in texts:
            out = out.join(spellings(spelled_over, c, fold), _k(c), "left")
        return out.drop(*[_k(c) for c in texts])
    out = df.groupBy(*keys, *others).agg(*aggs, *[F.min(c).alias(f"_m_{c}") for c in texts])
    for c in texts:
        out = out.withColumn(c, F.min(f"_m_{c}").over(Window.partitionBy(_k(c))))
    return out.drop(*[_k(c) for c in texts], *[f"_m_{c}" for c in texts])


def rows_count() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- star reports
def star_report(fact: DataFrame, product: DataFrame, response: DataFrame) -> DataFrame:
    """Fact rows counted by received year, product and company response.

    The fact is reduced to counts per (year, product_id, response_id) before the small
    dimensions are joined, then regrouped by the texts (members with equal text group
    together).
    """
    year = F.floor(F.col("received_date_key") / 10000).cast("smallint").alias("year")
    counts = fact.groupBy(year, "product_id", "response_id").agg(rows_count().alias("n"))
    j = counts.join(small_side(product.select("product_id", "product")), "product_id", "left").join(
        small_side(response.select("response_id", "response")), "response_id", "left"
    )
    return j.groupBy("year", "product", "response").agg(F.sum("n").cast("long").alias("complaints"))


def merge_report(report: DataFrame, increment: DataFrame) -> DataFrame:
    """Add the counts of ``increment`` into ``report`` (same key columns)."""
    keys = ["year", "product", "response"]
    return report.unionByName(increment).groupBy(*keys).agg(F.sum("complaints").cast("long").alias("complaints"))


def complaints_per_product_year(fact: DataFrame, product: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows per (calendar year of the received day, product text)."""
    counts = fact.groupBy("received_date_key", "product_id").agg(rows_count().alias("n"))
    j = counts.join(small_side(calendar.select(F.col("date_key").alias("received_date_key"), "year")), "received_date_key", "left")
    j = j.join(small_side(product.select("product_id", "product")), "product_id", "left")
    return j.groupBy("year", "product").agg(F.sum("n").cast("long").alias("complaints"))


#: Fact columns that are attributes of their own.
FACT_ATTRIBUTES = ["company", "submitted_via", "consumer_consent_status"]
#: The calendar's two roles: fact key and prefix of its attributes.
DATE_ROLES = {"received_date_key": "received_", "sent_to_company_date_key": "sent_"}


def star_attributes() -> dict[str, tuple[str, str, str]]:
    """Every dimension attribute by its report name: (fact key, dimension, column)."""
    out = {}
    for fk, (dim, key) in FOREIGN_KEYS.items():
        for c in CORE_SCHEMAS[dim].fieldNames():
            if c != key:
                out[DATE_ROLES.get(fk, "") + c] = (fk, dim, c)
    return out


def _with_attributes(fact: DataFrame, dims: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """``fact`` with the dimension attributes ``names``; each key names one member at most, so no row
    is lost or multiplied, and a NULL key gives NULL."""
    known = star_attributes()
    for fk, (dim, key) in FOREIGN_KEYS.items():
        cols = [F.col(known[n][2]).alias(n) for n in names if known[n][0] == fk]
        if cols:
            fact = fact.join(small_side(dims[dim].select(F.col(key).alias(fk), *cols)), fk, "left")
    return fact


def count_by(fact: DataFrame, dims: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Fact rows counted by any attributes: ``FACT_ATTRIBUTES`` and those of :func:`star_attributes`.

    The fact is reduced to counts per key before the dimensions are joined.  Texts group by the match
    rule and show their smallest spelling.  Refuses an unknown attribute or an empty list.
    """
    known = star_attributes()
    if not by or (unknown := [a for a in by if a not in known and a not in FACT_ATTRIBUTES]):
        raise ValueError(f"unknown attributes: {', '.join(unknown)}" if by else "name at least one attribute")
    by = list(dict.fromkeys(by))
    looked_up = [a for a in by if a in known]
    keys = sorted({known[a][0] for a in looked_up}) + [a for a in by if a not in known]
    rows = _with_attributes(fact.groupBy(*keys).agg(rows_count().alias("n")), dims, looked_up)
    texts = [a for a in by if rows.schema[a].dataType == T.StringType()]
    others = [F.col(a) for a in by if a not in texts]
    return grouped(rows, texts, others, [F.sum("n").alias("complaints")]).select(*by, "complaints")


def drilldown(fact: DataFrame, calendar: DataFrame, product: DataFrame) -> DataFrame:
    """Facts and distinct complaints by time (all, year, quarter) and product (all, product, sub-product),
    with every combination of the levels.

    Columns below a row's level are NULL; the level columns tell that from a NULL value, which is a group
    of its own.  Texts group by the match rule and show their smallest spelling over all facts.

    Few complaints are stored in several groups.  The others are counted in their group once, and
    only the counts go into the subtotals, so the facts are shuffled once and not once for each level.
    """
    days = small_side(calendar.select(F.col("date_key").alias("received_date_key"), "year", "quarter"))
    leaves = fact.join(days, "received_date_key", "left").groupBy("original_id", "year", "quarter", "product_id").agg(rows_count().alias("n"))
    by_id = leaves.groupBy("original_id").agg(F.collect_list(F.struct("year", "quarter", "product_id", "n")).alias("leaves"))
    once = by_id.where(F.size("leaves") == 1).select(F.col("leaves")[0].alias("leaf")).select("leaf.*")
    once = once.groupBy("year", "quarter", "product_id").agg(F.sum("n").alias("facts"), rows_count().alias("complaints"))
    several = by_id.where(F.size("leaves") > 1).select("original_id", F.explode("leaves").alias("leaf")).select("original_id", "leaf.*")

    texts = product.select("product_id", "product", "sub_product", match_key("product").alias("_p"), match_key("sub_product").alias("_s"))
    levels = [["year", "quarter"], ["_p", "_s"]]
    sets = [[*levels[0][:t], *levels[1][:p]] for t in range(3) for p in range(3)]
    columns = [*levels[0], *levels[1]]
    level = [F.grouping(c).alias(f"_no{c}") for c in columns]

    def subtotals(df: DataFrame, ids: list[str], *aggs: Column) -> DataFrame:
        named = df.join(small_side(texts), "product_id", "left")
        return named.groupingSets([[F.col(c) for c in [*ids, *s]] for s in sets], *ids, *columns).agg(*level, *aggs)

    single = subtotals(once, [], F.sum("facts").alias("facts"), F.sum("complaints").alias("complaints"))
    multiple = subtotals(several, ["original_id"], F.sum("n").alias("facts")).withColumn("complaints", F.lit(1))
    keys = [*columns, *[f"_no{c}" for c in columns]]
    total = single.unionByName(multiple.drop("original_id")).groupBy(*keys).agg(F.sum("facts").alias("facts"), F.sum("complaints").alias("complaints"))

    used = texts.join(fact.select("product_id").distinct(), "product_id", "left_semi")
    for key, name in (("_p", "product"), ("_s", "sub_product")):
        total = total.join(small_side(used.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))), key, "left")
    time = F.when(F.col("_noyear") == 1, "all").when(F.col("_noquarter") == 1, "year").otherwise("quarter")
    kind = F.when(F.col("_no_p") == 1, "all").when(F.col("_no_s") == 1, "product").otherwise("sub_product")
    shown = total.where("facts IS NOT NULL")  # the grand total of an empty table
    return shown.select(time.alias("time_level"), "year", "quarter", kind.alias("product_level"), "product", "sub_product", "facts", "complaints")


def wide_table(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with its two days and the attributes of the members that its keys name."""
    names = [n for n, (fk, _, _) in star_attributes().items() if fk not in DATE_ROLES]
    wide = _with_attributes(fact, dims, ["received_date", "sent_date", *names])
    days = ["received_date", F.col("sent_date").alias("sent_to_company_date")]
    return wide.select("complaint_id", "original_id", *days, *FACT_ATTRIBUTES, *names)


def unresolved_fact_keys(fact: DataFrame) -> DataFrame:
    """Per foreign key column, fact rows where it is NULL, and the total fact rows."""
    cols = ["received_date_key", "sent_to_company_date_key", "product_id", "issue_id", "response_id", "zip_code_id"]
    counts = fact.agg(rows_count().alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("fk_column"), F.col(c).alias("null_rows"), F.col("_total").alias("fact_rows")) for c in cols])
        ).alias("r")
    ).select("r.*")


# ---------------------------------------------------------------- staged reports
def month_of(day: str | Column) -> Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def complaints_by_state_month(valid: DataFrame) -> DataFrame:
    out = grouped(valid, ["state"], [month_of("received").alias("month")], [rows_count().alias("complaints")])
    return out.select("state", "month", "complaints")


def company_timeliness(valid: DataFrame) -> DataFrame:
    ot = match_key("on_time")
    out = grouped(
        valid,
        ["company"],
        [],
        [rows_count().alias("complaints"), F.count_if(ot == "yes").alias("on_time_yes"), F.count_if(ot == "no").alias("on_time_no")],
    )
    rate = F.when((F.col("on_time_yes") + F.col("on_time_no")) > 0, F.col("on_time_yes") / (F.col("on_time_yes") + F.col("on_time_no")))
    return out.select("company", "complaints", "on_time_yes", "on_time_no", rate.cast("double").alias("timely_rate"))


def issue_excess_by_company(valid: DataFrame) -> DataFrame:
    """Complaints per company and issue against the number its mix of products explains.

    A product's usual share of an issue is taken over all companies; the expected number sums that
    share over all rows of the company.
    """
    cols = ["company", "product", "issue"]
    counts = valid.groupBy(*[match_key(c).alias(_k(c)) for c in cols]).agg(rows_count().alias("n"), F.min("company").alias("company"), F.min("issue").alias("issue"))
    product = Window.partitionBy("_k_product")
    usual = counts.groupBy("_k_product", "_k_issue").agg(F.sum("n").alias("n")).select(
        F.col("_k_product").alias("_p"), F.col("_k_issue").alias("_i"), (F.col("n") / F.sum("n").over(product)).alias("share")
    )
    mix = counts.groupBy("_k_company", "_k_product").agg(F.sum("n").alias("rows")).withColumnRenamed("_k_company", "_c")
    names = [F.min(c).over(Window.partitionBy(_k(c))).alias(c) for c in ("company", "issue")]
    pairs = counts.groupBy("_k_company", "_k_issue").agg(F.sum("n").alias("complaints"), F.min("company").alias("company"), F.min("issue").alias("issue"))
    pairs = pairs.select("_k_company", "_k_issue", "complaints", *names)
    explained = pairs.join(mix, F.expr("_k_company <=> _c")).join(usual, F.expr("_k_product <=> _p AND _k_issue <=> _i"))
    out = explained.groupBy("_k_company", "_k_issue", "company", "issue", "complaints").agg(F.sum(F.col("rows") * F.col("share")).alias("expected"))
    return out.select("company", "issue", "complaints", "expected", (F.col("complaints") / F.col("expected")).alias("ratio"))


def dispute_rate_by_product(valid: DataFrame) -> DataFrame:
    d = match_key("consumer_disputed")
    out = grouped(
        valid,
        ["product", "sub_product"],
        [],
        [rows_count().alias("complaints"), F.count_if(d == "yes").alias("disputed_yes"), F.count_if(d == "no").alias("disputed_no")],
    )
    total = F.col("disputed_yes") + F.col("disputed_no")
    rate = F.when(total > 0, F.col("disputed_yes") / total)
    return out.select("product", "sub_product", "complaints", "disputed_yes", "disputed_no", rate.cast("double").alias("dispute_rate"))


def dispute_rate_by_company_response(valid: DataFrame) -> DataFrame:
    """Per company response, the share of Yes among the Yes and No dispute answers."""
    d = match_key("consumer_disputed")
    counts = [rows_count().alias("complaints"), F.count_if(d == "yes").alias("disputed_yes"), F.count_if(d == "no").alias("disputed_no")]
    rate = F.try_divide("disputed_yes", F.col("disputed_yes") + F.col("disputed_no"))
    out = grouped(valid, ["company_response"], [], counts)
    return out.select("company_response", "complaints", "disputed_yes", "disputed_no", rate.cast("double").alias("dispute_rate"))


def complaints_by_channel_and_response(valid: DataFrame) -> DataFrame:
    """Per submission channel and company response, the complaints and the share answered on time
    among those that say Yes or No."""
    t = match_key("on_time")
    share = F.try_divide(F.count_if(t == "yes"), F.count_if(t.isin("yes", "no"))).cast("double")
    out = grouped(valid, ["submitted_via", "company_response"], [], [rows_count().alias("complaints"), share.alias("on_time_share")])
    return out.select("submitted_via", "company_response", "complaints", "on_time_share")


def response_mix_by_company(valid: DataFrame) -> DataFrame:
    out = grouped(valid, ["company", "company_response"], [], [rows_count().alias("complaints")])
    total = F.sum("complaints").over(Window.partitionBy("company"))
    return out.select("company", F.col("company_response").alias("response"), "complaints", (F.col("complaints") / total).cast("double").alias("share"))


def channel_share_by_year(valid: DataFrame) -> DataFrame:
    out = grouped(valid, ["submitted_via"], [F.year("received").alias("year")], [rows_count().alias("complaints")])
    total = F.sum("complaints").over(Window.partitionBy("year"))
    return out.select(F.col("year").cast("int"), "submitted_via", "complaints", (F.col("complaints") / total).cast("double").alias("share"))


def top_companies_by_year(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with most complaints per received year (ties by spelling).

    Ranking runs on the per-(year, company) counts, whose size is the number of companies per
    year, not the number of complaints."""
    out = grouped(valid, ["company"], [F.year("received").alias("year")], [rows_count().alias("complaints")])
    w = Window.partitionBy("year").orderBy(F.col("complaints").desc(), F.col("company").asc_nulls_first())
    ranked = out.select(F.col("year").cast("int"), F.row_number().over(w).alias("rank"), "company", "complaints")
    return ranked.where(F.col("rank") <= k)


def forward_delay_by_product(valid: DataFrame) -> DataFrame:
    d = valid.where(F.col("sent").isNotNull()).withColumn("_delay", F.datediff("sent", "received"))
    out = grouped(
        d,
        ["product"],
        [],
        [
            rows_count().alias("rows_with_delay"),
            F.avg("_delay").alias("avg_days"),
            F.min("_delay").alias("min_days"),
            F.max("_delay").alias("max_days"),
            F.avg(F.when(F.col("_delay") < 0, 1.0).otherwise(0.0)).alias("negative_share"),
        ],
        spelled_over=valid,
    )
    return out.select(
        "product",
        "rows_with_delay",
        F.col("avg_days").cast("double"),
        F.col("min_days").cast("int"),
        F.col("max_days").cast("int"),
        F.col("negative_share").cast("double"),
    )


def monthly_trend_yoy(valid: DataFrame) -> DataFrame:
    """Monthly counts per product against the same month a year earlier (a join of the small
    monthly table with itself shifted by twelve months)."""
    cur = valid.groupBy(match_key("product").alias("_k_product"), month_of("received").alias("month")).agg(rows_count().alias("complaints"))
    prev = cur.select(F.col("_k_product").alias("_pk"), F.add_months("month", 12).alias("_pm"), F.col("complaints").alias("prior_year"))
    j = cur.join(prev, [cur["_k_product"].eqNullSafe(prev["_pk"]), cur["month"] == prev["_pm"]], "left").select(
        "_k_product", "month", "complaints", F.coalesce("prior_year", F.lit(0)).cast("long").alias("prior_year")
    )
    j = j.join(spellings(valid, "product"), "_k_product", "left")
    yoy = F.when(F.col("prior_year") > 0, (F.col("complaints") - F.col("prior_year")) / F.col("prior_year"))
    return j.select("product", "month", "complaints", "prior_year", yoy.cast("double").alias("yoy_change"))


def rolling_30day_volume(valid: DataFrame) -> DataFrame:
    """Per product and complaint day, that day's count and the count over the 30 days ending on
    it (a range window over the per-day counts, so days without complaints count as zero)."""
    daily = valid.groupBy(match_key("product").alias("_k_product"), F.col("received").alias("day")).agg(rows_count().alias("day_count"))
    w = Window.partitionBy("_k_product").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    rolled = daily.select("_k_product", "day", "day_count", F.sum("day_count").over(w).cast("long").alias("rolling_30"))
    return rolled.join(spellings(valid, "product"), "_k_product", "left").select("product", "day", "day_count", "rolling_30")


def product_rank_within_state(valid: DataFrame) -> DataFrame:
    out = grouped(valid, ["state", "product"], [], [rows_count().alias("complaints")])
    w = Window.partitionBy("state").orderBy(F.col("complaints").desc())
    return out.select("state", "product", "complaints", F.dense_rank().over(w).cast("int").alias("rank"))


def late_arrivals(valid: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delta batch, rows received on or before the latest day of all earlier batches.

    ``batches`` lists the batch numbers to report.  The latest day per batch is one small
    aggregate; the running maximum over earlier batches is a window over that table (one row
    per batch), broadcast back to the rows."""
    latest = valid.groupBy("batch_no").agg(F.max("received").alias("_m"))
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = batches.join(latest, "batch_no", "full").select("batch_no", F.max("_m").over(w).alias("_before"))
    # ``earlier`` holds one row per batch, so broadcasting it is bounded by the batch count.
    j = valid.join(F.broadcast(earlier), "batch_no").where(F.col("received") <= F.col("_before"))
    late = j.groupBy("batch_no").agg(rows_count().alias("late_rows"), F.max(F.datediff("_before", "received")).alias("max_days_late"))
    return batches.join(late, "batch_no", "left").select(
        F.col("batch_no").cast("int"), F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), F.col("max_days_late").cast("int")
    )


def resent_complaints(valid: DataFrame) -> DataFrame:
    per_batch = valid.where(F.col("complaint_id").isNotNull()).groupBy("complaint_id", "batch_no").agg(rows_count().alias("_n"))
    out = per_batch.groupBy("complaint_id").agg(
        F.count(F.lit(1)).cast("int").alias("batches"),
        F.min("batch_no").cast("int").alias("first_batch"),
        F.max("batch_no").cast("int").alias("last_batch"),
        F.sum("_n").cast("long").alias("staged_rows"),
    )
    return out.where(F.col("batches") >= 2)


def unseen_responses(valid_delta: DataFrame, response: DataFrame) -> DataFrame:
    """Per delta batch, staged rows whose company response matches no response member."""
    known = small_side(response.select(match_key("response").alias("_k")).distinct())
    rows = valid_delta.select("batch_no", "company_response", match_key("company_response").alias("_k"))
    unseen = rows.join(known, "_k", "left_anti")
    return unseen.groupBy("batch_no", "_k").agg(F.min("company_response").alias("company_response"), rows_count().alias("rows")).select(
        F.col("batch_no").cast("int"), "company_response", "rows"
    )


def unlisted_addresses(valid: DataFrame, address: DataFrame) -> DataFrame:
    members = small_side(address.select(match_key("zip_code").alias("_z"), match_key("state").alias("_st")).distinct())
    rows = valid.select("zip_code", "state", match_key("zip_code").alias("_z"), match_key("state").alias("_st"))
    unlisted = rows.join(members, ["_z", "_st"], "left_anti")
    return unlisted.groupBy("_z", "_st").agg(F.min("zip_code").alias("zip_code"), F.min("state").alias("state"), rows_count().alias("rows")).select(
        "zip_code", "state", "rows"
    )


def address_resolution_by_state(valid: DataFrame, address: DataFrame, placeholders: int = 53) -> DataFrame:
    """Per state group: rows that found a listed address, only a placeholder, or nothing."""
    members = address.groupBy(match_key("zip_code").alias("_z"), match_key("state").alias("_st")).agg(
        F.max(F.col("zip_code_id") > placeholders).alias("_listed")
    )
    rows = valid.select("state", match_key("zip_code").alias("_z"), match_key("state").alias("_st"))
    j = rows.join(small_side(members), ["_z", "_st"], "left")
    status = F.when(F.col("_listed"), "listed").when(F.col("_listed") == F.lit(False), "placeholder").otherwise("unresolved")
    j = j.withColumn("_status", status)
    out = grouped(
        j,
        ["state"],
        [],
        [
            rows_count().alias("rows"),
            F.count_if(F.col("_status") == "listed").alias("listed"),
            F.count_if(F.col("_status") == "placeholder").alias("placeholder"),
            F.count_if(F.col("_status") == "unresolved").alias("unresolved"),
        ],
    )
    return out.select("state", "rows", "listed", "placeholder", "unresolved")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Report results stated as SQL over the landed tables; ``r`` is the report input.


def _sk(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def _spell(col: str, source: str = "r") -> str:
    return f"(SELECT {_sk(col)} AS _k, min({col}) AS {col} FROM {source} WHERE {col} IS NOT NULL GROUP BY 1)"


def _with_r(body: str) -> str:
    from starweave.operators.quality import SQL_REPORT_INPUT

    return f"WITH r AS ({SQL_REPORT_INPUT}) {body}"


COMPLAINTS_BY_STATE_MONTH_SQL = _with_r(
    f"SELECT s.state, CAST(a.month AS DATE) AS month, a.complaints FROM (SELECT {_sk('state')} AS _k, date_trunc('month', received) AS month, "
    f"count(*) AS complaints FROM r GROUP BY ALL) a LEFT JOIN {_spell('state')} s ON a._k = s._k"
)
COMPANY_TIMELINESS_SQL = _with_r(
    f"SELECT s.company, a.c, a.y, a.n, CASE WHEN a.y + a.n > 0 THEN a.y / (a.y + a.n) END FROM (SELECT {_sk('company')} AS _k, count(*) AS c, "
    f"count(*) FILTER (WHERE {_sk('on_time')} = 'yes') AS y, count(*) FILTER (WHERE {_sk('on_time')} = 'no') AS n FROM r GROUP BY 1) a LEFT JOIN {_spell('company')} s ON a._k = s._k"
)
DISPUTE_RATE_BY_PRODUCT_SQL = _with_r(
    f"SELECT p.product, q.sub_product, a.c, a.y, a.n, CASE WHEN a.y + a.n > 0 THEN a.y / (a.y + a.n) END FROM (SELECT {_sk('product')} AS _kp, "
    f"{_sk('sub_product')} AS _kq, count(*) AS c, count(*) FILTER (WHERE {_sk('consumer_disputed')} = 'yes') AS y, count(*) FILTER (WHERE {_sk('consumer_disputed')} = 'no') AS n "
    f"FROM r GROUP BY 1, 2) a LEFT JOIN {_spell('product')} p ON a._kp = p._k LEFT JOIN {_spell('sub_product')} q ON a._kq = q._k"
)
RESPONSE_MIX_BY_COMPANY_SQL = _with_r(
    f"SELECT c.company, s.company_response, a.n, a.n / sum(a.n) OVER (PARTITION BY a._kc) FROM (SELECT {_sk('company')} AS _kc, "
    f"{_sk('company_response')} AS _kr, count(*) AS n FROM r GROUP BY 1, 2) a LEFT JOIN {_spell('company')} c ON a._kc = c._k "
    f"LEFT JOIN {_spell('company_response')} s ON a._kr = s._k"
)
CHANNEL_SHARE_BY_YEAR_SQL = _with_r(
    f"SELECT a.y, s.submitted_via, a.n, a.n / sum(a.n) OVER (PARTITION BY a.y) FROM (SELECT year(received) AS y, {_sk('submitted_via')} AS _k, "
    f"count(*) AS n FROM r GROUP BY 1, 2) a LEFT JOIN {_spell('submitted_via')} s ON a._k = s._k"
)
TOP_COMPANIES_BY_YEAR_SQL = _with_r(
    f"SELECT y, rk, company, n FROM (SELECT a.y, row_number() OVER (PARTITION BY a.y ORDER BY a.n DESC, s.company) AS rk, s.company, a.n "
    f"FROM (SELECT year(received) AS y, {_sk('company')} AS _k, count(*) AS n FROM r GROUP BY 1, 2) a LEFT JOIN {_spell('company')} s ON a._k = s._k) "
    "WHERE rk <= 10"
)
FORWARD_DELAY_BY_PRODUCT_SQL = _with_r(
    f"SELECT s.product, a.n, a.av, a.mn, a.mx, a.neg FROM (SELECT {_sk('product')} AS _k, count(*) AS n, avg(sent - received) AS av, "
    "min(sent - received) AS mn, max(sent - received) AS mx, avg(CASE WHEN sent < received THEN 1.0 ELSE 0.0 END) AS neg FROM r "
    f"WHERE sent IS NOT NULL GROUP BY 1) a LEFT JOIN {_spell('product')} s ON a._k = s._k"
)
MONTHLY_TREND_YOY_SQL = _with_r(
    f"SELECT s.product, CAST(a.m AS DATE), a.n, coalesce(b.n, 0) AS prior, CASE WHEN coalesce(b.n, 0) > 0 THEN (a.n - b.n) / b.n END "
    f"FROM (SELECT {_sk('product')} AS _k, date_trunc('month', received) AS m, count(*) AS n FROM r GROUP BY 1, 2) a "
    f"LEFT JOIN (SELECT {_sk('product')} AS _k, date_trunc('month', received) AS m, count(*) AS n FROM r GROUP BY 1, 2) b "
    f"ON a._k IS NOT DISTINCT FROM b._k AND b.m = a.m - INTERVAL 12 MONTH LEFT JOIN {_spell('product')} s ON a._k = s._k"
)
_DAILY_BY_PRODUCT = f"(SELECT {_sk('product')} AS _k, received AS day, count(*) AS n FROM r GROUP BY 1, 2)"
ROLLING_30DAY_VOLUME_SQL = _with_r(
    f"SELECT s.product, a.day, a.n, sum(b.n) FROM {_DAILY_BY_PRODUCT} a JOIN {_DAILY_BY_PRODUCT} b ON a._k IS NOT DISTINCT FROM b._k "
    f"AND b.day BETWEEN a.day - 29 AND a.day LEFT JOIN {_spell('product')} s ON a._k = s._k GROUP BY ALL"
)
PRODUCT_RANK_WITHIN_STATE_SQL = _with_r(
    f"SELECT s.state, p.product, a.n, dense_rank() OVER (PARTITION BY a._ks ORDER BY a.n DESC) FROM (SELECT {_sk('state')} AS _ks, "
    f"{_sk('product')} AS _kp, count(*) AS n FROM r GROUP BY 1, 2) a LEFT JOIN {_spell('state')} s ON a._ks = s._k "
    f"LEFT JOIN {_spell('product')} p ON a._kp = p._k"
)
RESENT_COMPLAINTS_SQL = _with_r(
    "SELECT complaint_id, count(DISTINCT batch_no), min(batch_no), max(batch_no), count(*) FROM r WHERE complaint_id IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT batch_no) >= 2"
)
LATE_ARRIVALS_SQL = _with_r(
    "SELECT b.batch_no, count(r.received) AS late, max(m.mx - r.received) FROM (SELECT DISTINCT batch_no FROM complaints_delta) b "
    "LEFT JOIN (SELECT b2.batch_no, (SELECT max(received) FROM r WHERE r.batch_no < b2.batch_no) AS mx FROM (SELECT DISTINCT batch_no "
    "FROM complaints_delta) b2) m ON m.batch_no = b.batch_no LEFT JOIN r ON r.batch_no = b.batch_no AND r.received <= m.mx GROUP BY 1"
)
