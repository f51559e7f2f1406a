"""The late-delivery model ranks held-out orders well and scores every labelled later order."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kpiforge.plans import queries


def test_held_out_auc_and_coverage(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = queries.late_delivery_risk_model(spark, folder)
    later = queries.fact_orders(spark, folder).where(
        F.col("delivery_on_time").isNotNull() & (F.col("purchase_date") >= F.lit("2018-01-01").cast("date"))
    ).select("order_id", (F.col("delivery_on_time") == 0).cast("double").alias("label"))
    joined = scores.join(later, "order_id", "full")
    assert joined.where(F.col("late_probability").isNull() | F.col("label").isNull()).count() == 0
    assert scores.count() == scores.select("order_id").distinct().count()
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.65
