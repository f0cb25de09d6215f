"""Held-out accuracy of the learned and forecast models at sf0.01."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.operators import models
from platewise.plans import jobs
from tests.conftest import data_dir


def test_churn_auc_clv_error_and_demand_error(spark):
    source = data_dir("sf0.01")
    fct = jobs.OrderTables(spark, source).fct_order.persist()
    latest = fct.agg(F.max("order_date")).first()[0]

    scores = jobs.churn_model(spark, source)
    truth = models.churn_training_set(fct, latest - dt.timedelta(days=45))
    assert models.churn_auc(scores, truth) >= 0.70
    assert scores.agg(F.min("churn_probability"), F.max("churn_probability")).first()[0] >= 0.0

    scored_on = latest - dt.timedelta(days=90)
    forecast = jobs.clv_forecast(spark, source)
    actual = models._ordered_between(fct, scored_on, latest)
    snapshot = models._snapshot_at(fct, scored_on)
    joined = snapshot.join(forecast, "customer_id").join(actual, "customer_id", "left").withColumn(
        "y", F.coalesce("future_revenue", F.lit(0.0))
    )
    model_mae, baseline_mae, low = joined.agg(
        F.avg(F.abs(F.col("predicted_revenue_90d") - F.col("y"))),
        F.avg(F.abs(F.col("revenue_90d") - F.col("y"))),
        F.min("predicted_revenue_90d"),
    ).first()
    assert model_mae <= 0.9 * baseline_mae and low >= 0.0

    cutoff = latest - dt.timedelta(days=27)
    demand = jobs.daily_demand_forecast(spark, source)
    counts = models.daily_location_counts(fct, cutoff, latest)
    baseline = models.weekday_baseline(fct, cutoff)
    compared = (
        demand.join(counts, ["restaurant_id", "order_date"], "left")
        .join(baseline, ["restaurant_id", "order_date"], "left")
        .fillna(0.0, ["orders", "baseline"])
    )
    ours, theirs = compared.agg(
        F.avg(F.abs(F.col("predicted_orders") - F.col("orders"))),
        F.avg(F.abs(F.col("baseline") - F.col("orders"))),
    ).first()
    assert ours < theirs
    fct.unpersist()
