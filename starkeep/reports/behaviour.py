"""Customer purchase behaviour models, trained with Spark ML on one row per customer."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.money import total
from starkeep.locations import read_sales_tables
from starkeep.reports.customers import get_dated_purchases
from starkeep.runtime.frames import aggregate, feature_vector
from starkeep.runtime.scratch import pin, checkpoint_with_metrics

_SEED = 7
# Smoothing for a customer's baseline purchase rate: purchase days / (observed days + _PRIOR_DAYS).
_PRIOR_DAYS = 90


def segment_customers(purchases_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and sales (RFM)."""
    customer_totals_df = aggregate(
        purchases_df,
        ["customer_id"],
        "max(calendar_date) AS last_day",
        "sum(fact_count) AS fact_count",
        f"{total('sales_amount')} AS total_sales",
    )
    customer_totals_df, metrics = checkpoint_with_metrics(
        customer_totals_df, customers="count(*)", today="max(last_day)"
    )
    recency_expr = (
        f"datediff(DATE '{metrics['today'] or date.max}', last_day) AS recency_days"
    )
    rfm_df = customer_totals_df.selectExpr(
        "customer_id", recency_expr, "fact_count", "total_sales"
    )
    if not metrics["customers"]:
        return rfm_df.selectExpr("*", "0 AS segment")

    feature_exprs = [
        f"log1p(greatest(double({column}), 0))"
        for column in ("recency_days", "fact_count", "total_sales")
    ]
    feature_stats = rfm_df.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in feature_exprs
        )
    ).collect()[0]
    scaled_exprs = [
        f"({expr} - {mean}D) / {stddev}D" if has_variance else "0D"
        for expr, (mean, stddev, has_variance) in zip(
            feature_exprs, feature_stats, strict=True
        )
    ]
    features_df = rfm_df.withColumn("features", feature_vector(scaled_exprs))
    model = KMeans(
        k=num_segments, seed=_SEED, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def score_repeat_purchases(
    purchases_df: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Score each customer's probability of buying within the horizon, as of `horizon_days` before the last sale.

    The baseline odds are the expected number of purchases in the horizon at the customer's rate. A
    logistic regression trained on the period before the cutoff adjusts them, so `bought_again` is a
    holdout label for `score`. The training period is the shorter of the horizon and half the history.
    Odds are proportional to the horizon, so a model trained on a short horizon applies to a longer one.
    """
    daily_df = aggregate(
        purchases_df, ["customer_id", "calendar_date"], "sum(fact_count) AS facts"
    )
    daily_df, metrics = checkpoint_with_metrics(
        daily_df, first="min(calendar_date)", today="max(calendar_date)"
    )
    cutoff = (metrics["today"] or date.max) - timedelta(horizon_days)
    history_days = max((cutoff - (metrics["first"] or cutoff)).days + 1, 2)
    training_horizon = min(horizon_days, history_days // 2)
    stack_args = (
        f"true, {training_horizon}, {training_horizon}, false, 0, {horizon_days}"
    )
    periods_df = daily_df.selectExpr(
        "*", f"stack(2, {stack_args}) AS (for_training, earlier, horizon)"
    ).selectExpr(
        "*",
        f"datediff(DATE '{cutoff}', calendar_date) - earlier AS age",
        f"{history_days} - earlier AS observed",
    )
    profiles_df = aggregate(
        periods_df,
        ["customer_id", "for_training", "observed", "horizon"],
        "sum(IF(age >= 0, facts, 0)) AS prior_facts",
        "count_if(age >= 0) AS prior_days",
        f"count_if(age >= 0 AND age < {2 * horizon_days}) AS recent_days",
        "min(IF(age >= 0, age, NULL)) AS recency",
        "max(age) AS tenure",
        "any(age < 0 AND age >= -horizon) AS bought_again",
    ).filter("prior_facts > 0")

    feature_exprs = [
        "ln(prior_days)",
        "ln(prior_facts / prior_days)",
        "1 - recent_days / prior_days",
    ]
    feature_exprs += ["recency / observed", "tenure / observed"]
    log_odds_expr = f"ln(prior_days * horizon / (observed + {_PRIOR_DAYS})) AS log_odds"
    features_df = (
        pin(profiles_df)
        .selectExpr("*", log_odds_expr)
        .withColumn("features", feature_vector(feature_exprs))
    )
    training_df = features_df.filter("for_training").selectExpr(
        "features", "log_odds", "double(bought_again) AS label"
    )
    # One pseudo-observation (label 0.5) per coefficient keeps the fit well defined with little or no training data.
    unit_vectors = feature_vector(
        [f"double(id = {i})" for i in range(len(feature_exprs))]
    ).alias("features")
    priors_df = purchases_df.sparkSession.range(
        len(feature_exprs) + 1, numPartitions=1
    ).select(unit_vectors)
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=0.01,
        tol=1e-3,
        offsetCol="log_odds",
        predictionCol="score",
    )
    model = regression.fit(
        training_df.union(priors_df.selectExpr("features", "0D", "0.5D"))
    )
    scored_df = model.transform(features_df.filter("NOT for_training"))
    return scored_df.select("customer_id", "prior_facts", "bought_again", "score")


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(get_dated_purchases(read_sales_tables(spark, location)))


def repeat_purchase_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's repeat-purchase probability as of 90 days before the last sale, and the actual outcome."""
    return score_repeat_purchases(
        get_dated_purchases(read_sales_tables(spark, location))
    )
