"""Customer behaviour segments and hourly volume forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuestream.functions.times import MICROS_PER_HOUR, seconds_between, utc_date, utc_hour, utc_hour_of_day
from queuestream.operators.messages import valid

FEATURES = [
    "log_messages", "wager_share", "payment_share", "account_share", "bonus_share",
    "log_avg_amount", "night_share", "active_day_share", "tenure_days",
]


def customer_features(log: DataFrame, accounts: DataFrame, event_types: DataFrame) -> DataFrame:
    """Per customer: volume, type mix, amounts and timing, plus account tenure."""
    v = valid(log, keep=["seq", "enqueued_at", "body"]).where(F.col("customer").isNotNull())
    # The event-type lookup is a fixed catalogue of event kinds.
    cats = event_types.select(F.col("type").alias("_t"), "category")
    v = v.join(F.broadcast(cats), v["type"] == F.col("_t"), "left")
    hour = utc_hour_of_day(F.col("enqueued_at"))
    per = v.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_messages"),
        *[F.avg((F.col("category") == c).cast("double")).alias(f"{c}_share") for c in ("wager", "payment", "account", "bonus")],
        F.avg(F.abs(F.col("Transaction.BaseAmount"))).alias("avg_amount"),
        F.avg(((hour < 6) | (hour >= 22)).cast("double")).alias("night_share"),
        F.countDistinct(utc_date(F.col("enqueued_at"))).alias("active_days"),
        F.min("enqueued_at").alias("first_seen"),
        F.max("enqueued_at").alias("last_seen"),
    )
    span = per.agg(F.min("first_seen").alias("s0"), F.max("last_seen").alias("s1")).first()
    span_days = max(1.0, (span["s1"] - span["s0"]).total_seconds() / 86400.0) if span["s0"] else 1.0
    acc = accounts.select(F.col("customerid").alias("customer"), "opened_at")
    out = per.join(acc, "customer", "left").select(
        "customer", "n_messages",
        F.log1p("n_messages").alias("log_messages"),
        *[F.coalesce(F.col(f"{c}_share"), F.lit(0.0)).alias(f"{c}_share") for c in ("wager", "payment", "account", "bonus")],
        F.log1p(F.coalesce("avg_amount", F.lit(0.0))).alias("log_avg_amount"),
        "night_share",
        (F.col("active_days") / F.lit(span_days)).alias("active_day_share"),
        F.coalesce(seconds_between(F.col("last_seen"), F.col("opened_at")) / F.lit(86400.0), F.lit(0.0)).alias("tenure_days"),
    )
    return out


def customer_clusters(log: DataFrame, accounts: DataFrame, event_types: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers grouped into ``k`` behaviour segments by k-means on standardized features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(log, accounts, event_types)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    return scored.select("customer", F.col("cluster").cast("int"), "n_messages", *FEATURES[1:])


def volume_forecast(log: DataFrame, history_days: int = 7) -> DataFrame:
    """Per queue, forecast messages for each hour of the day after the log ends.

    The forecast for an hour of day is the mean count at that hour over the
    ``history_days`` days before the forecast day (hours without messages count as zero),
    scaled by the ratio of the last ``history_days`` to the ones before them
    when both exist (a simple level trend); ``low`` and ``high`` are one
    standard deviation around it, floored at zero.
    """
    hourly = log.groupBy("queue", utc_hour(F.col("enqueued_at")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    last = hourly.select(F.max(F.unix_micros("hour"))).first()[0]
    if last is None:
        return log.sparkSession.createDataFrame(
            [], "queue string, hour timestamp, forecast double, low double, high double")
    day_us = 24 * MICROS_PER_HOUR
    # The forecast day starts at the first midnight after the log's last hour.
    end_us = (int(last) // day_us + 1) * day_us
    hist_start = end_us - history_days * day_us
    prev_start = hist_start - history_days * day_us
    # Every queue gets every hour of the history window, so silent hours count as zero.
    offsets = F.sequence(F.lit(0), F.lit(history_days * 24 - 1))
    grid = hourly.select("queue").distinct().select(
        "queue", F.explode(offsets).alias("_h")
    ).select("queue", F.timestamp_micros(F.lit(hist_start) + F.col("_h") * F.lit(MICROS_PER_HOUR)).alias("hour"))
    filled = grid.join(hourly, ["queue", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    profile = filled.groupBy("queue", utc_hour_of_day(F.col("hour")).alias("hod")).agg(
        F.avg("n").alias("mean"), F.coalesce(F.stddev_samp("n"), F.lit(0.0)).alias("sd")
    )
    us = F.unix_micros("hour")
    level = hourly.groupBy("queue").agg(
        F.sum(F.when((us >= hist_start) & (us < end_us), F.col("n")).otherwise(0)).alias("recent"),
        F.sum(F.when((us >= prev_start) & (us < hist_start), F.col("n")).otherwise(0)).alias("before"),
    ).withColumn("trend", F.when(F.col("before") > 0, F.col("recent") / F.col("before")).otherwise(F.lit(1.0)))
    out = profile.join(level, "queue").select(
        "queue",
        F.timestamp_micros(F.lit(end_us) + F.col("hod") * F.lit(MICROS_PER_HOUR)).alias("hour"),
        (F.col("mean") * F.col("trend")).alias("forecast"),
        F.greatest(F.lit(0.0), (F.col("mean") - F.col("sd")) * F.col("trend")).alias("low"),
        ((F.col("mean") + F.col("sd")) * F.col("trend")).alias("high"),
    )
    return out
