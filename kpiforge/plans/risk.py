"""Late-delivery risk: learn from past orders which new orders will arrive late.

Features use only what is known at purchase time: the promised delivery days,
the customer's state and the order's sellers (with categories, item count,
value, freight and purchase hour available as candidates).  States, sellers and categories
enter as smoothed late rates learned from the training orders (target
encoding by grouped aggregates, so the encodings grow with the number of keys,
not with the orders).  A training order's own outcome is left out of the rates
it is encoded with (leave-one-out), so the model cannot learn its own labels
from them.  A logistic regression from Spark MLlib is fitted on the
standardized features; later orders are scored with the fitted numbers as
plain column expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.session import materialize

SPLIT_DAY = "2018-01-01"
# Pseudo-count pulling a key's late rate towards the overall rate.
SMOOTHING = 20.0
REGULARIZATION = 0.05

# Model inputs.  Item count, value, freight, purchase hour and category rates
# are computed too but left out: on a few thousand training orders they added
# noise and lowered held-out AUC, while these four carry the signal.
FEATURES = [
    "promised_days",
    "promised_inverse",
    "state_late_rate",
    "seller_late_rate",
]


def labelled_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders with a known outcome; ``label`` is 1 when delivered after the promised day."""
    return fact_orders.where(F.col("delivery_on_time").isNotNull()).withColumn(
        "label", (F.col("delivery_on_time") == 0).cast("double")
    )


def _loo_rate(late: str, n: str, own_late: Column, own_n: Column, prior: Column) -> Column:
    """Smoothed rate of a key without the row's own contribution: ``(late - own + m p) / (n - own_n + m)``."""
    m = F.lit(SMOOTHING)
    return (F.coalesce(F.col(late), F.lit(0.0)) - own_late + m * prior) / (
        F.coalesce(F.col(n), F.lit(0.0)) - own_n + m
    )


def order_features(orders: DataFrame, order_keys: DataFrame, split_day: str = SPLIT_DAY) -> DataFrame:
    """Per labelled order: purchase-time features and leave-one-out target encodings.

    ``orders`` holds labelled fact orders with ``purchase_ts`` and ``state``;
    ``order_keys`` holds one row per (order_id, seller_id, category) with the
    item count ``k``.  Orders purchased before ``split_day`` are the training
    set whose outcomes the encodings learn from.
    """
    train_flag = (F.col("purchase_date") < F.lit(split_day).cast("date")).cast("double")
    orders = orders.withColumn("_train", train_flag)
    # The overall late rate of the training orders, one number; fetched as a
    # value so the feature plan can be checkpointed.
    overall = orders.where(F.col("_train") == 1).agg(F.avg("label")).first()[0]
    prior = F.lit(float(overall) if overall is not None else 0.0)
    own = F.col("_train") * F.col("label")

    states = orders.where(F.col("_train") == 1).groupBy("state").agg(
        F.sum("label").alias("_s_late"), F.count("*").cast("double").alias("_s_n")
    )
    with_state = orders.join(states, "state", "left").withColumn(
        "state_late_rate", _loo_rate("_s_late", "_s_n", own, F.col("_train"), prior)
    )

    keyed = order_keys.join(orders.select("order_id", "label", "_train"), "order_id", "inner")
    weight = F.col("_train") * F.col("k")

    def key_rate(key: str, name: str) -> DataFrame:
        stats = keyed.where(F.col("_train") == 1).groupBy(key).agg(
            F.sum(F.col("label") * F.col("k")).alias("_late"), F.sum("k").cast("double").alias("_n")
        )
        rated = keyed.join(stats, key, "left").withColumn(
            "_rate", _loo_rate("_late", "_n", weight * F.col("label"), weight, prior)
        )
        return rated.groupBy("order_id").agg(F.max("_rate").alias(name))

    sellers = key_rate("seller_id", "seller_late_rate")
    categories = key_rate("category", "category_late_rate")
    features = with_state.join(sellers, "order_id", "left").join(categories, "order_id", "left")
    promised = F.datediff("estimated_delivery_date", "purchase_date").cast("double")
    return features.select(
        "order_id",
        "label",
        "_train",
        F.coalesce(promised, F.lit(0.0)).alias("promised_days"),
        F.coalesce(1.0 / (F.greatest(promised, F.lit(0.0)) + 1.0), F.lit(0.0)).alias("promised_inverse"),
        "state_late_rate",
        F.coalesce("seller_late_rate", F.lit(prior)).alias("seller_late_rate"),
        F.coalesce("category_late_rate", F.lit(prior)).alias("category_late_rate"),
        F.col("item_count").cast("double").alias("item_count"),
        F.log1p(F.greatest(F.col("order_value_brl").cast("double"), F.lit(0.0))).alias("log_value"),
        F.log1p(F.greatest(F.col("freight_brl").cast("double"), F.lit(0.0))).alias("log_freight"),
        F.coalesce(F.hour("purchase_ts").cast("double"), F.lit(12.0)).alias("purchase_hour"),
    )


def late_delivery_scores(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    clean_orders: DataFrame,
    customer_states: DataFrame,
    item_categories: DataFrame,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Train on orders purchased before ``split_day`` and score the later ones.

    Output: ``order_id, late_probability`` for every labelled order purchased
    on or after ``split_day``.
    """
    labelled = (
        labelled_orders(fact_orders)
        .join(clean_orders.select("order_id", "purchase_ts"), "order_id", "left")
        .join(customer_states, "customer_id", "left")
        .withColumn("state", F.coalesce(F.col("state"), F.lit("?")))
    )
    order_keys = (
        fact_items.select("order_id", "seller_id", "product_id")
        .join(item_categories, "product_id", "left")
        .withColumn("category", F.coalesce(F.col("category"), F.lit("?")))
        .groupBy("order_id", "seller_id", "category")
        .agg(F.count("*").cast("double").alias("k"))
    )
    # Fitting makes many passes and scoring one more: write the features once
    # below the checkpoint folder instead of recomputing their joins each time.
    features = materialize(order_features(labelled, order_keys, split_day), "risk-features")
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=REGULARIZATION),
    ]).fit(features.where(F.col("_train") == 1))
    scored = features.where(F.col("_train") == 0)
    return scored.select("order_id", late_probability(fitted).alias("late_probability"))


def late_probability(fitted) -> Column:
    """The fitted model's probability as a plain column expression.

    Scaling and the logistic function are written out from the fitted means,
    deviations, coefficients and intercept (a handful of numbers), so scoring
    runs inside Spark's generated code and ships no model object to the tasks.
    """
    scaler, regression = fitted.stages[1], fitted.stages[2]
    means, deviations = scaler.mean.toArray(), scaler.std.toArray()
    logit = F.lit(float(regression.intercept))
    for name, mu, sigma, weight in zip(FEATURES, means, deviations, regression.coefficients.toArray()):
        if sigma > 0:
            logit = logit + F.lit(float(weight / sigma)) * (F.col(name) - F.lit(float(mu)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
