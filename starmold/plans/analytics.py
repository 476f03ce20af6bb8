"""Analytics over the sales data: per-product outliers and a revenue forecast.

Both are plain aggregates and joins: per-product medians and deviations come
from mergeable quantile sketches (partial aggregation before the shuffle),
and the forecast is a least-squares trend per region, computed from five
running sums per region, times a month-of-year seasonal index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.functions.text import fold_name
from starmold.operators.sequence import broadcast_if_small, materialize
from starmold.plans.dashboard import _model
from starmold.plans.sales_model import raw_sales

ANOMALY_MEASURES = ("price_per_unit", "units_sold", "total_sales", "operating_margin")
MAD_SCALE = 1.4826


def _median(col: str) -> Column:
    return F.percentile_approx(F.col(col).cast("double"), 0.5, 10_000)


def row_anomaly_scores_of(raw: DataFrame) -> DataFrame:
    """Per raw row: robust z-scores of price, units, sales and margin within its product.

    z = (value - product median) / (1.4826 * median absolute deviation); NULL
    when the value is NULL or the product's deviation is 0. ``score`` is the
    largest absolute z of the row.
    """
    medians, rows = materialize(
        raw.groupBy("product").agg(*[_median(m).alias(f"_med_{m}") for m in ANOMALY_MEASURES])
    )
    medians = broadcast_if_small(medians.withColumnRenamed("product", "_p"), rows)
    with_med = raw.join(medians, F.col("product").eqNullSafe(F.col("_p")), "left")
    deviations = with_med.select(
        "product", *[F.abs(F.col(m) - F.col(f"_med_{m}")).alias(f"_dev_{m}") for m in ANOMALY_MEASURES]
    )
    mads, _ = materialize(
        deviations.groupBy(F.col("product").alias("_q"))
        .agg(*[_median(f"_dev_{m}").alias(f"_mad_{m}") for m in ANOMALY_MEASURES])
    )
    scored = with_med.join(broadcast_if_small(mads, rows), F.col("product").eqNullSafe(F.col("_q")), "left")
    zs = []
    for m in ANOMALY_MEASURES:
        scale = F.col(f"_mad_{m}") * F.lit(MAD_SCALE)
        zs.append(F.when(scale > 0, (F.col(m) - F.col(f"_med_{m}")) / scale).alias(f"z_{m}"))
    out = scored.select("source_file", "source_row", "product", *zs)
    return out.withColumn("score", F.greatest(*[F.abs(F.col(f"z_{m}")) for m in ANOMALY_MEASURES]))


def monthly_revenue_forecast_of(fact: DataFrame, region: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue for the ``horizon`` months after the last month of history, per region.

    Trend: least squares of monthly revenue on the month index, per region.
    Season: revenue over trend, summed per calendar month (1 when unseen).
    All regions share one last month, the latest of the whole history. A
    region's months without sales count as zero from its first month to that one.
    """
    observed = (
        fact.filter(F.col("invoice_date").isNotNull())
        .groupBy("region_id", (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("t"))
        .agg(F.coalesce(F.sum("total_sales"), F.lit(0)).cast("double").alias("y"))
    )
    span = observed.groupBy("region_id").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))  # one row a region
    last = F.max("t1").over(Window.partitionBy(F.lit(0)))
    calendar = span.withColumn("last", last).select(
        F.col("region_id").alias("_region"), F.explode(F.sequence("t0", "last")).alias("_t"))
    monthly = (
        calendar.join(observed, F.col("_region").eqNullSafe(F.col("region_id")) & (F.col("_t") == F.col("t")), "left")
        .select(F.col("_region").alias("region_id"), F.col("_t").alias("t"), "y")
        .withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
        .withColumn("month", (F.col("t") % 12 + 1).cast("int"))
        .withColumn("t", F.col("t").cast("double"))
    )
    fit = monthly.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    fit = fit.withColumn(
        "slope", F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
        .otherwise(F.lit(0.0))
    ).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    season = (
        monthly.join(fit.select("region_id", "slope", "intercept"), "region_id")
        .withColumn("trend", F.greatest(trend, F.lit(0.0)))
        .groupBy("region_id", "month")
        .agg(F.when(F.sum("trend") > 0, F.sum("y") / F.sum("trend")).alias("season"))
    )
    ahead = fit.select(
        "region_id", "slope", "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_t",
    ).withColumn("t", F.col("last_t") + F.col("step"))
    ahead = ahead.withColumn("year", F.floor(F.col("t") / 12).cast("int")).withColumn(
        "month", (F.col("t") % 12 + 1).cast("int"))
    out = ahead.join(season, ["region_id", "month"], "left").join(region, "region_id", "left")
    forecast = F.greatest(F.lit(0.0), trend * F.coalesce(F.col("season"), F.lit(1.0)))
    return out.select("region_name", "year", "month", F.round(forecast).cast("bigint").alias("revenue_forecast"))


def row_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust per-product z-scores of every raw row's price, units, sales and margin."""
    return row_anomaly_scores_of(raw_sales(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months of revenue per region from the monthly history of the fact."""
    model = _model(spark, tables_dir, ("region_id",))
    return monthly_revenue_forecast_of(model.fact, model.region)


# Retailer segments ------------------------------------------------------------------

METHOD_HASH_BUCKETS, PRODUCT_HASH_BUCKETS = 16, 32


def retailer_features(raw: DataFrame) -> DataFrame:
    """Per retailer: orders, the share of each sales method, and features for clustering.

    Names that differ only in case, outer spaces or Unicode form are one
    retailer, shown in its most frequent spelling, and one method. The features
    are order shares of hashed methods and products, so there are as many of
    them however many names occur.
    """
    counts = raw.filter(F.col("retailer").isNotNull()).groupBy(
        "retailer", "sales_method", F.pmod(F.xxhash64("product"), F.lit(PRODUCT_HASH_BUCKETS)).alias("_product"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    folded = counts.select(fold_name("retailer").alias("_r"), "retailer", fold_name("sales_method").alias("_m"), "_product", "_n")
    spelling = folded.groupBy("_r", "retailer").agg(F.sum("_n").alias("_n")).groupBy("_r").agg(
        F.max_by("retailer", F.struct("_n", "retailer")).alias("retailer"))
    methods = folded.groupBy("_r", "_m").agg(F.sum("_n").alias("_n")).groupBy("_r").agg(
        F.collect_list(F.when(F.col("_m").isNotNull(), F.struct("_m", "_n"))).alias("_methods"))
    method = F.pmod(F.xxhash64("_m"), F.lit(METHOD_HASH_BUCKETS))
    sums = folded.groupBy("_r").agg(F.sum("_n").alias("orders"), F.array(
        *[F.coalesce(F.sum(F.when(F.col("_m").isNotNull() & (method == b), F.col("_n"))), F.lit(0)) for b in range(METHOD_HASH_BUCKETS)],
        *[F.coalesce(F.sum(F.when(F.col("_product") == b, F.col("_n"))), F.lit(0)) for b in range(PRODUCT_HASH_BUCKETS)],
    ).alias("_sums"))
    return sums.join(spelling, "_r").join(methods, "_r").select(
        "retailer", "orders", F.transform("_sums", lambda n: n / F.col("orders")).alias("features"),
        F.map_from_entries(F.transform("_methods", lambda m: F.struct(m["_m"], m["_n"] / F.col("orders")))).alias("method_shares"))


def retailer_segments_of(raw: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Retailers grouped by sales-method and product mix with k-means (Spark ML).

    One row per retailer with a name: its segment, order count and the share
    of its orders per sales method.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features, n = materialize(retailer_features(raw))
    data = features.withColumn("vector", array_to_vector("features"))
    if n < 2:
        return features.select("retailer", F.lit(0).alias("segment"), F.col("orders").cast("bigint"), "method_shares")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="vector", predictionCol="segment").fit(data)
    return model.transform(data).select("retailer", F.col("segment").cast("int"), F.col("orders").cast("bigint"), "method_shares")


def retailer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retailer segments by sales-method and product mix."""
    return retailer_segments_of(raw_sales(spark, tables_dir))


# Margin model ---------------------------------------------------------------------

def margin_model_of(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Learn operating margin from product, method, region and price; flag rows far off.

    A linear model (Spark ML) on hashed product, method and region and the
    log price, fitted on rows with a margin. Every raw row gets its expected
    margin and residual; ``flagged`` marks residuals beyond ``threshold``
    times the residual standard deviation. Hashing keeps the model's size fixed
    however many products there are.
    """
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.regression import LinearRegression

    cats = ["product", "sales_method", "region"]
    prepared = raw.select(
        "source_file", "source_row", *[F.coalesce(F.col(c), F.lit("<none>")).alias(c) for c in cats],
        F.log1p(F.greatest(F.coalesce(F.col("price_per_unit"), F.lit(0)), F.lit(0))).alias("log_price"),
        "operating_margin",
    )
    hashed = FeatureHasher(inputCols=[*cats, "log_price"], outputCol="x", numFeatures=1 << 14).transform(prepared)
    model = LinearRegression(featuresCol="x", labelCol="operating_margin", predictionCol="expected", regParam=0.01).fit(
        hashed.filter(F.col("operating_margin").isNotNull()))
    scored = model.transform(hashed).withColumn("residual", F.col("operating_margin") - F.col("expected"))
    sd = scored.agg(F.stddev("residual")).first()[0] or 0.0
    return scored.select(
        "source_file", "source_row", F.col("operating_margin"), F.col("expected").alias("expected_margin"),
        "residual",
        F.coalesce(F.abs(F.col("residual")) > F.lit(threshold * sd), F.lit(False)).alias("flagged"),
    )


def margin_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected margin per raw row and whether its actual margin looks wrong."""
    return margin_model_of(raw_sales(spark, tables_dir))
