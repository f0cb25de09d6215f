"""Learning from the customer-day snapshot and the order fact, with Spark ML.

Every model is trained on a snapshot at a past date with labels taken from
the days after it, and scored on a later snapshot, so nothing dated after the
scoring date shapes the model. Feature vectors are assembled by Spark ML
transformers and training runs distributed over the snapshot rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from platewise.operators.customers import customer_day_for_dates

# Snapshot measures used as features (never the customer id).
SNAPSHOT_FEATURES = [
    "orders_to_date",
    "ltv_to_date",
    "aov_to_date",
    "orders_30d",
    "revenue_30d",
    "orders_90d",
    "revenue_90d",
    "days_since_last_order",
    "R",
    "F",
    "M",
]


def _features(snapshot: DataFrame) -> DataFrame:
    """Snapshot measures as doubles, NULL as 0, with log-scaled money and counts."""
    cols = {c: F.coalesce(F.col(c).cast(DoubleType()), F.lit(0.0)) for c in SNAPSHOT_FEATURES}
    logs = {
        f"log_{c}": F.log1p(F.greatest(F.coalesce(F.col(c).cast(DoubleType()), F.lit(0.0)), F.lit(0.0)))
        for c in ("orders_to_date", "ltv_to_date", "revenue_90d", "days_since_last_order")
    }
    return snapshot.withColumns({**cols, **logs})


FEATURE_COLUMNS = SNAPSHOT_FEATURES + [
    "log_orders_to_date",
    "log_ltv_to_date",
    "log_revenue_90d",
    "log_days_since_last_order",
]


def _known(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _ordered_between(fct: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Customers with an order dated in (start, end], with their exact net revenue there."""
    window = (F.col("order_date") > F.lit(start)) & (F.col("order_date") <= F.lit(end))
    return (
        _known(fct)
        .where(window)
        .groupBy("customer_id")
        .agg(F.sum(F.col("revenue_net").cast("decimal(38,6)")).cast(DoubleType()).alias("future_revenue"))
    )


def _snapshot_at(fct: DataFrame, day: _dt.date) -> DataFrame:
    return customer_day_for_dates(_known(fct).where(F.col("order_date") <= F.lit(day)), [day])


def churn_training_set(fct: DataFrame, train_date: _dt.date, horizon: int = 45) -> DataFrame:
    """Snapshot at ``train_date`` labelled 1 when the customer does not order in the next ``horizon`` days."""
    later = _ordered_between(fct, train_date, train_date + _dt.timedelta(days=horizon))
    snap = _features(_snapshot_at(fct, train_date))
    return snap.join(later.select("customer_id", F.lit(1).alias("_came_back")), "customer_id", "left").withColumn(
        "label", F.when(F.col("_came_back").isNull(), 1.0).otherwise(0.0)
    )


def train_churn_model(training: DataFrame) -> PipelineModel:
    """Logistic regression on standardised snapshot features."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(training)


def score_churn(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """customer_id and churn_probability (probability of class 1) for every snapshot row."""
    scored = model.transform(_features(snapshot))
    return scored.select(
        "customer_id", vector_to_array(F.col("probability"))[1].alias("churn_probability")
    )


def churn_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``churn_probability`` against ``label``."""
    joined = scores.join(labels.select("customer_id", "label"), "customer_id")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(joined))


def clv_training_set(fct: DataFrame, train_date: _dt.date, horizon: int = 90) -> DataFrame:
    """Snapshot at ``train_date`` with target = net revenue in the next ``horizon`` days (0.0 if none)."""
    later = _ordered_between(fct, train_date, train_date + _dt.timedelta(days=horizon))
    snap = _features(_snapshot_at(fct, train_date))
    return snap.join(later, "customer_id", "left").withColumn(
        "label", F.coalesce(F.col("future_revenue"), F.lit(0.0))
    )


def train_clv_model(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees with absolute loss, which targets the median and so the MAE."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        lossType="absolute",
        maxIter=200,
        maxDepth=4,
        stepSize=0.2,
        minInstancesPerNode=10,
        seed=seed,
    )
    return Pipeline(stages=[assembler, gbt]).fit(training)


def score_clv(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """customer_id and a non-negative 90-day revenue forecast."""
    return model.transform(_features(snapshot)).select(
        "customer_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue_90d")
    )


def _each_day(locations: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every (location, day) pair for days in [start, end], generated per location row."""
    days = F.sequence(F.lit(start), F.lit(end))
    return locations.select("restaurant_id", F.explode(days).alias("order_date"))


def daily_location_counts(fct: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Order counts per (location, day) for every day in [start, end], 0 on days without orders."""
    counts = (
        fct.where(
            F.col("restaurant_id").isNotNull()
            & (F.col("order_date") >= F.lit(start))
            & (F.col("order_date") <= F.lit(end))
        )
        .groupBy("restaurant_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    locations = counts.select("restaurant_id").distinct()
    grid = _each_day(locations, start, end)
    return grid.join(counts, ["restaurant_id", "order_date"], "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0)).cast(DoubleType())
    )


def poisson_median(mean):
    """Median of a Poisson count with the given mean: floor(mean + 1/3 - 0.02 / mean), 0 at 0."""
    return F.when(
        mean > 0, F.greatest(F.floor(mean + F.lit(1 / 3) - F.lit(0.02) / mean), F.lit(0)).cast(DoubleType())
    ).otherwise(F.lit(0.0))


def forecast_daily_orders(
    fct: DataFrame, cutoff: _dt.date, horizon_days: int = 28, level_weeks: int = 16, season_weeks: int = 52
) -> DataFrame:
    """Forecast orders per location for each day from ``cutoff`` on, from rows dated before it.

    The forecast is a location level (mean daily orders over the last
    ``level_weeks`` weeks) times a weekday factor pooled over all locations
    (over ``season_weeks`` weeks). Pooling the weekday pattern and averaging
    the level over more days gives estimates with far less noise than a
    per-location weekday mean. Daily counts are small, so the point forecast
    is the median of a Poisson count with that mean (about floor(mean + 1/3)),
    which is what minimises the absolute error.
    """
    history = fct.where(F.col("order_date") < F.lit(cutoff))
    level_start = cutoff - _dt.timedelta(weeks=level_weeks)
    season_start = cutoff - _dt.timedelta(weeks=season_weeks)
    last_day = cutoff - _dt.timedelta(days=1)
    located = history.where(F.col("restaurant_id").isNotNull())
    known = located.select("restaurant_id").distinct()

    level_days = (last_day - level_start).days + 1
    level = (
        located.where(F.col("order_date") >= F.lit(level_start))
        .groupBy("restaurant_id")
        .agg((F.count(F.lit(1)) / F.lit(level_days)).alias("level"))
    )
    season = (
        located.where(F.col("order_date") >= F.lit(season_start))
        .groupBy(F.dayofweek("order_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_date").alias("days"))
    )
    per_day = F.col("n") / F.col("days")
    overall = F.sum("n").over(Window.partitionBy()) / F.sum("days").over(Window.partitionBy())
    factors = season.select("weekday", (per_day / overall).alias("factor"))

    horizon_end = cutoff + _dt.timedelta(days=horizon_days - 1)
    grid = _each_day(known, cutoff, horizon_end).withColumn("weekday", F.dayofweek("order_date"))
    return (
        grid.join(level, "restaurant_id", "left")
        .join(factors, "weekday", "left")
        .select(
            "restaurant_id",
            "order_date",
            poisson_median(
                F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(F.col("factor"), F.lit(1.0))
            ).alias("predicted_orders"),
        )
    )


def weekday_baseline(fct: DataFrame, cutoff: _dt.date, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Per location and weekday: mean daily count of that weekday over the ``weeks`` weeks before ``cutoff``."""
    start = cutoff - _dt.timedelta(weeks=weeks)
    counts = daily_location_counts(
        fct.where(F.col("order_date") < F.lit(cutoff)), start, cutoff - _dt.timedelta(days=1)
    )
    means = counts.groupBy("restaurant_id", F.dayofweek("order_date").alias("weekday")).agg(
        F.avg("orders").alias("baseline")
    )
    horizon_end = cutoff + _dt.timedelta(days=horizon_days - 1)
    located = means.select("restaurant_id").distinct()
    grid = _each_day(located, cutoff, horizon_end).withColumn("weekday", F.dayofweek("order_date"))
    return grid.join(means, ["restaurant_id", "weekday"]).select("restaurant_id", "order_date", "baseline")


def rfm_clusters(snapshot: DataFrame, k: int = 5, seed: int = 11, max_iter: int = 100) -> DataFrame:
    """k-means on standardised recency, log frequency and log monetary value, run to convergence.

    Clusters are numbered by mean monetary value (0 = lowest) so labels are stable.
    """
    feats = snapshot.select(
        "customer_id",
        "dt",
        F.col("days_since_last_order").cast(DoubleType()).alias("recency"),
        F.col("orders_to_date").cast(DoubleType()).alias("frequency"),
        F.coalesce(F.col("ltv_to_date"), F.lit(0.0)).alias("monetary"),
    ).withColumns(
        {
            "log_frequency": F.log1p("frequency"),
            "log_monetary": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        }
    )
    assembler = VectorAssembler(inputCols=["recency", "log_frequency", "log_monetary"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster_raw")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    assigned = model.transform(feats)
    order = (
        assigned.groupBy("cluster_raw")
        .agg(F.avg("monetary").alias("_mean_m"))
        .withColumn("cluster", F.row_number().over(Window.orderBy("_mean_m", "cluster_raw")) - 1)
    )
    return assigned.join(order.select("cluster_raw", "cluster"), "cluster_raw").select(
        "customer_id", "dt", "recency", "frequency", "monetary", F.col("cluster").cast("int").alias("cluster")
    )
