"""Invariants across tables: grains, revenue agreement, partitioning independence, lazy suites."""

from pyspark.sql import functions as F

from kpiforge.plans import checks, queries
from kpiforge.plans.pipeline import OrderPipeline


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_facts_keep_their_grain(spark, data_dir):
    folder = f"{data_dir}/odd"
    p = OrderPipeline.from_folder(spark, folder)
    assert p.fact_orders.count() == p.clean_orders.count() == p.fact_orders.select("order_id").distinct().count()
    items = p.fact_order_items
    assert items.count() == items.select("order_id", "order_item_id").distinct().count()
    known = p.clean_order_items.join(p.clean_orders.select("order_id"), "order_id", "left_semi").count()
    assert items.count() == known


def test_revenue_agrees_across_grains(spark, data_dir):
    p = OrderPipeline.from_folder(spark, f"{data_dir}/sf0.01")
    item_eur = total(p.fact_order_items, "price_eur")
    assert total(p.weekly_kpis, "revenue_eur") == item_eur
    assert total(p.supplier_scorecard, "revenue_eur") == item_eur
    known_orders = p.fact_orders.join(p.fact_order_items.select("order_id").distinct(), "order_id", "left_semi")
    assert total(known_orders, "order_value_eur") == item_eur
    assert total(p.weekly_kpis, "orders") == p.fact_orders.count()
    assert total(p.weekly_kpis, "order_items") == p.fact_order_items.count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = sorted(map(tuple, queries.fact_order_items(spark, folder).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = sorted(map(tuple, queries.fact_order_items(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_building_the_order_suite_runs_no_job(spark, data_dir):
    p = OrderPipeline.from_folder(spark, f"{data_dir}/sf0.001")
    inputs = {"orders": p.clean_orders, "order_items": p.clean_order_items, "order_reviews": p.raw_table("order_reviews"),
              "products": p.products, "sellers": p.sellers}
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("suite-build", "building the order suite")
    try:
        suite = checks.order_suite(inputs)
        assert tracker.getJobIdsForGroup("suite-build") == []
    finally:
        spark.sparkContext.setJobGroup("other", "after the suite was built")
    assert suite.count() == 13


def test_shuffled_rows_are_compressed_like_stored_tables(spark):
    from kpiforge.session import PARQUET_CODEC

    assert spark.sparkContext.getConf().get("spark.io.compression.codec") == PARQUET_CODEC


def test_scale_settings():
    from kpiforge.session import scale_settings

    huge = scale_settings(100 * 1024**4, executor_cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 245_760
    small = scale_settings(50 * 1024**2, executor_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(small["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 4 * 128 * 1024**2
