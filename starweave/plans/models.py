"""Predictive jobs over the complaints: dispute scoring, volume forecast, volume anomalies.

All three are built from DataFrame aggregates and window functions, so training and scoring
scale with the data and run inside Spark's code-generated stages:

* dispute scoring is a categorical naive Bayes model: per feature value, smoothed counts of
  disputed and undisputed training rows (one aggregation for all features), turned into log-odds
  weights and summed per scored row through small broadcast lookups;
* the monthly forecast is a faded mean of each product's months (closed form from sums) times a
  month-of-year index;
* anomalies compare each company-day with the mean and spread of the company's previous
  28 days (a range window over per-day counts, days without complaints counting as zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.text import match_key
from starweave.operators.lookups import small_side
from starweave.operators.quality import valid_rows
from starweave.plans.reports import month_of, rows_count, spellings
from starweave.sources import staging as stg

# Staging columns used as features of the dispute model.
DISPUTE_FEATURES = [
    "company_response",
    "on_time",
    "public_response",
    "company",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "submitted_via",
    "consumer_consent_status",
    "state",
]
SMOOTHING = 1.0


def dispute_label() -> F.Column:
    d = match_key("consumer_disputed")
    return F.when(d == "yes", 1).when(d == "no", 0)


def train_dispute_model(train: DataFrame, features: list[str] = DISPUTE_FEATURES) -> DataFrame:
    """The log-odds weight ``w`` of every value ``v`` of every ``feature``.

    ``train`` rows carry ``label`` (1 disputed, 0 not).  The row with the feature ``""`` holds the
    prior.  Each training row gives one entry for each feature, so one aggregation counts them all.
    """
    entries = [F.struct(F.lit(f).alias("feature"), match_key(f).alias("v")) for f in features]
    entries.append(F.struct(F.lit("").alias("feature"), F.lit(None).cast("string").alias("v")))
    counts = train.select("label", F.inline(F.array(*entries))).groupBy("feature", "v").agg(F.sum("label").alias("pos"), rows_count().alias("n"))
    # One row per feature: its class totals, and its values plus one for unseen values.
    totals = counts.groupBy("feature").agg(F.sum("pos").alias("all_pos"), F.sum("n").alias("all_n"), (rows_count() + 1).alias("k"))
    pos, neg = F.col("pos") + SMOOTHING, F.col("n") - F.col("pos") + SMOOTHING
    all_pos = F.col("all_pos") + SMOOTHING * F.col("k")
    all_neg = F.col("all_n") - F.col("all_pos") + SMOOTHING * F.col("k")
    weight = F.when(F.col("feature") == "", F.log(pos / neg)).otherwise(F.log(pos / all_pos) - F.log(neg / all_neg))
    return counts.join(F.broadcast(totals), "feature").select("feature", "v", weight.alias("w"))


def score_disputes(model: DataFrame, rows: DataFrame, features: list[str] = DISPUTE_FEATURES) -> DataFrame:
    """``rows`` plus ``p_disputed``: the posterior probability under the naive Bayes model.

    ``model`` is read once for each feature, so pass a stored or checkpointed one.  Values that the
    model doesn't know weigh nothing.
    """
    sizes = {r["feature"]: (r["n"], r["w"]) for r in model.groupBy("feature").agg(rows_count().alias("n"), F.max("w").alias("w")).collect()}
    scored = rows.withColumn("_logit", F.lit(sizes.get("", (0, 0.0))[1]))
    for i, f in enumerate(features):
        weights = model.where(F.col("feature") == f).select(F.col("v").alias(f"_v{i}"), F.col("w").alias(f"_w{i}"))
        weights = small_side(weights, rows=sizes.get(f, (0,))[0])
        scored = scored.join(weights, match_key(f).eqNullSafe(F.col(f"_v{i}")), "left")
        scored = scored.withColumn("_logit", F.col("_logit") + F.coalesce(f"_w{i}", F.lit(0.0))).drop(f"_v{i}", f"_w{i}")
    return scored.withColumn("p_disputed", 1.0 / (1.0 + F.exp(-F.col("_logit")))).drop("_logit")


def predict_dispute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first batch's valid rows with a Yes/No dispute answer; score every valid
    delta row."""
    initial = valid_rows(stg.read_complaints(spark, f"{data_dir.rstrip('/')}/complaints_initial.parquet"))
    train = initial.withColumn("label", dispute_label()).where(F.col("label").isNotNull())
    model = train_dispute_model(train).checkpoint()
    delta = valid_rows(stg.read_complaints(spark, f"{data_dir.rstrip('/')}/complaints_delta.parquet", batched=True))
    scored = score_disputes(model, delta)
    return scored.select(F.col("batch_no").cast("int"), "complaint_id", "p_disputed")


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "p_disputed") -> DataFrame:
    """One row with ``auc``: the probability that a random positive outscores a random negative
    (ties count half), from per-score counts and a running sum over the distinct scores."""
    per_score = scored.groupBy(score).agg(F.sum(label).alias("pos"), (F.count(F.lit(1)) - F.sum(label)).alias("neg"))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return ranked.agg(
        (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))) / (F.sum("pos") * F.sum("neg"))).alias("auc")
    )


# ------------------------------------------------------------------ forecast
# Months after which a month of history weighs half as much in a product's level.
HALF_LIFE_MONTHS = 12


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast complaints per product and month over the delta period.

    History: valid rows of the first batch, counted per product group and received month.  A
    product's level is the mean of all its months since its first complaint, recent ones weighing
    more and months without complaints counting as zero.  It is scaled by a month-of-year index over
    all products (mean of that calendar month over the mean of all months).  The delta period runs
    from the month after the last history month to the last received month of the delta batches.
    Output also carries the actual count of delta rows received in that month, so the forecast can
    be scored.
    """
    base = data_dir.rstrip("/")
    hist = valid_rows(stg.read_complaints(spark, f"{base}/complaints_initial.parquet"))
    delta = valid_rows(stg.read_complaints(spark, f"{base}/complaints_delta.parquet", batched=True))
    monthly = hist.groupBy(match_key("product").alias("_k_product"), month_of("received").alias("month")).agg(rows_count().alias("n"))
    last = monthly.agg(F.max("month")).first()[0]
    end = delta.agg(F.max(month_of("received"))).first()[0]
    if last is None or end is None:
        return spark.createDataFrame([], "product string, month date, forecast double, actual long")
    fade = 0.5 ** (1 / HALF_LIFE_MONTHS)
    age = F.months_between(F.lit(last), "month")
    # The weights of a product's months, with or without complaints, add up to a geometric series.
    weights = (1 - F.pow(F.lit(fade), F.max(age) + 1)) / (1 - fade)
    level = monthly.groupBy("_k_product").agg((F.sum(F.col("n") * F.pow(F.lit(fade), age)) / weights).alias("level"))
    totals = monthly.groupBy("month").agg(F.sum("n").alias("n"))
    season = totals.groupBy(F.month("month").alias("moy")).agg(F.avg("n").alias("moy_avg"))
    season = season.crossJoin(totals.agg(F.avg("n").alias("all_avg"))).select("moy", (F.col("moy_avg") / F.col("all_avg")).alias("index"))

    actual = delta.groupBy(match_key("product").alias("_k_product"), month_of("received").alias("month")).agg(rows_count().alias("actual"))
    # One row per (product, forecast month): the product's level with the months as an array.
    months = F.sequence(F.add_months(F.lit(last), 1), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    grid = level.select("_k_product", "level", F.explode(months).alias("month"))
    grid = grid.withColumn("moy", F.month("month")).join(season, "moy", "left")
    out = grid.select("_k_product", "month", (F.col("level") * F.coalesce("index", F.lit(1.0))).alias("forecast"))
    out = out.join(actual, ["_k_product", "month"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)).cast("long"))
    names = spellings(hist.unionByName(delta, allowMissingColumns=True), "product")
    return out.join(names, "_k_product", "left").select("product", "month", F.col("forecast").cast("double"), "actual")


# ------------------------------------------------------------------ anomalies
BASELINE_DAYS = 28
Z_THRESHOLD = 4.0
MIN_COMPLAINTS = 5


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-days whose complaint count is far above the company's previous 28 days.

    Input: valid rows of every batch.  Per company group and received day, the count is compared
    with the mean and standard deviation of the previous ``BASELINE_DAYS`` days (missing days
    count as zero).  A day is flagged when it has at least ``MIN_COMPLAINTS`` complaints, the
    company has a full baseline behind it, and its z-score is at least ``Z_THRESHOLD``.
    """
    base = data_dir.rstrip("/")
    first = stg.read_complaints(spark, f"{base}/complaints_initial.parquet").withColumn("batch_no", F.lit(0))
    rows = valid_rows(first.unionByName(stg.read_complaints(spark, f"{base}/complaints_delta.parquet", batched=True)))
    daily = rows.groupBy(match_key("company").alias("_k_company"), F.col("received").alias("day")).agg(rows_count().alias("complaints"))
    day_no = F.unix_date("day")
    w = Window.partitionBy("_k_company").orderBy(day_no).rangeBetween(-BASELINE_DAYS, -1)
    span = Window.partitionBy("_k_company")
    stats = daily.select(
        "_k_company",
        "day",
        "complaints",
        F.coalesce(F.sum("complaints").over(w), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("complaints") * F.col("complaints")).over(w), F.lit(0)).alias("_ss"),
        F.min(day_no).over(span).alias("_first"),
    )
    mean = F.col("_s") / BASELINE_DAYS
    var = F.greatest(F.col("_ss") / BASELINE_DAYS - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    z = (F.col("complaints") - mean) / F.greatest(std, F.lit(1.0))
    flagged = stats.select("_k_company", "day", "complaints", mean.alias("baseline_mean"), std.alias("baseline_std"), z.alias("z_score"), "_first").where(
        (F.col("complaints") >= MIN_COMPLAINTS) & (F.unix_date("day") - F.col("_first") >= BASELINE_DAYS) & (F.col("z_score") >= Z_THRESHOLD)
    )
    return flagged.join(spellings(rows, "company"), "_k_company", "left").select(
        "company", "day", "complaints", "baseline_mean", "baseline_std", "z_score"
    )
