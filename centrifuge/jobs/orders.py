"""Jobs over the order tables: ``lineitem`` measures and ``part`` size and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.functions.numbers import is_finite
from centrifuge.functions.text import format_double
from centrifuge.operators.assignment import assign_nearest
from centrifuge.plans.group_fits import assign_to_models, fit_groups
from centrifuge.plans.lloyd import FitSpec, fit
from centrifuge.session import fresh_output_dir
from centrifuge.sources.landed import read_labeled_points
from centrifuge.sources.tables import LINEITEM_MEASURES, LINEITEM_ORDER, lineitem_points, part_points, table


def fit_lineitem_measures(spark: SparkSession, base: str, k: int = 5, max_iter: int = 30) -> DataFrame:
    """Order lines clustered on quantity, price, discount and tax (first-k seeds, absolute rule)."""
    pts = lineitem_points(table(spark, base, "lineitem"))
    return fit(pts, k, max_iter=max_iter, id_col="l_orderkey", order_cols=LINEITEM_ORDER).centroids_frame(spark)


def lineitem_text_lines(lineitem: DataFrame) -> DataFrame:
    """Order-line points as ``f1,f2,f3,f4,label`` text, sorted as the points.

    Numbers are written in shortest round-trip form; a null return flag
    becomes an empty label and commas or line breaks in it become spaces.
    """
    # Sorted first: a global sort reads its input twice, and numbers are smaller than their text.
    pts = lineitem_points(lineitem).orderBy(*LINEITEM_ORDER)
    label = F.regexp_replace(F.coalesce(F.col("l_returnflag"), F.lit("")), r"[,\r\n]", " ")
    line = F.concat_ws(",", *[format_double(F.col(c)) for c in LINEITEM_MEASURES], label)
    return pts.select(line.alias("value"))


def lineitem_text_round_trip_fit(spark: SparkSession, base: str, k: int = 5, max_iter: int = 30,
                                 folder: str | None = None) -> DataFrame:
    """Write the measures as labelled text in point order, read the folder back in line order and fit."""
    folder = folder or fresh_output_dir(spark, "lineitem-text")
    lines = lineitem_text_lines(table(spark, base, "lineitem"))
    # A global sort writes part files whose names follow the order; reading
    # orders lines by (file, split, position), which restores it.
    lines.write.mode("error").text(folder)
    pts = read_labeled_points(spark, folder, n_fields=len(LINEITEM_MEASURES) + 1)
    return fit(pts, k, max_iter=max_iter, id_col="id").centroids_frame(spark)


def fit_part_size_price(spark: SparkSession, base: str, k: int = 5, max_iter: int = 30) -> DataFrame:
    """Parts clustered on (size, retail price), unscaled, ordered by part key."""
    pts = part_points(table(spark, base, "part"))
    return fit(pts, k, max_iter=max_iter, id_col="p_partkey").centroids_frame(spark)


SEGMENT_FEATURES = ("orders", "spend", "recency_days", "return_share")


def customer_features(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer with orders: their number, spend, days since the last one, and the share of returned lines.

    An order counts when its customer is known and its price (finite) and date are given.
    Order lines are counted per order first, so only one row per order meets its customer.
    """
    counted = (orders.where("o_totalprice is not null and o_orderdate is not null and abs(o_totalprice) < double('Infinity')")
               .join(customers.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi"))
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("l_returnflag") == "R", 1)).alias("returned"))
    own = counted.join(per_order, "o_orderkey", "left").groupBy(F.col("o_custkey").cast("bigint").alias("c_custkey")).agg(
        F.count("*").alias("orders"), F.sum(F.col("o_totalprice").cast("double")).alias("spend"),
        F.max(F.to_date("o_orderdate")).alias("last"), F.sum("lines").alias("lines"), F.sum("returned").alias("returned"))
    latest = counted.agg(F.max(F.to_date("o_orderdate")).alias("latest"))
    return own.join(F.broadcast(latest)).select(
        "c_custkey", "orders", "spend", F.date_diff("latest", "last").alias("recency_days"),
        F.coalesce(F.try_divide("returned", "lines"), F.lit(0.0)).alias("return_share"))


def segment_customers(spark: SparkSession, base: str, k: int = 5, max_iter: int = 30, out: str | None = None) -> DataFrame:
    """Customers in ``k`` segments by standardised features; a profile of each segment is written to the new folder ``out``."""
    rows = customer_features(*(table(spark, base, name) for name in ("customer", "orders", "lineitem"))).persist()
    try:
        stats = rows.agg(*(f(name).alias(f"{label}_{name}") for name in SEGMENT_FEATURES
                           for label, f in (("mean", F.avg), ("deviation", F.stddev_pop)))).first()
        scaled = [(F.col(name) - stats[f"mean_{name}"]) / stats[f"deviation_{name}"] if stats[f"deviation_{name}"] else F.lit(0.0)
                  for name in SEGMENT_FEATURES]
        points = rows.withColumn("features", F.array(*(x.cast("double") for x in scaled)))
        result = fit(points, k, max_iter=max_iter, id_col="c_custkey")
        labelled = assign_nearest(points, result.centroid_pairs()).select(
            "c_custkey", F.col("cluster_id").alias("segment"), *SEGMENT_FEATURES)
        (labelled.groupBy("segment").agg(F.count("*").alias("customers"), *(F.avg(name).alias(f"mean_{name}") for name in SEGMENT_FEATURES))
         .write.parquet(out or fresh_output_dir(spark, "customer-segments")))
        return labelled
    finally:
        rows.unpersist()


def order_levels_by_customer(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Small, medium and large orders by each customer's own standards, for customers with at least ``k`` orders.

    Every customer's prices are clustered separately.  ``typical_price`` is the centroid nearest to an
    order and ``level`` its rank, from 1, among the customer's centroids that have orders.  Orders
    without a customer or a finite price do not count.
    """
    price = F.col("o_totalprice").cast("double")
    orders = table(spark, base, "orders").where(F.col("o_custkey").isNotNull() & is_finite(price)).select(
        "o_orderkey", "o_custkey", F.array(price).alias("features"))
    models = fit_groups(orders, FitSpec(k=k), group_col="o_custkey", id_col="o_orderkey")
    centroid_price = lambda c: F.get(c["centroid"], F.lit(0))
    labelled = assign_to_models(orders, models, "o_custkey").where("cluster_id is not null").withColumn(
        "typical_price", centroid_price(F.get(F.filter("clusters", lambda c: c["cluster_id"] == F.col("cluster_id")), F.lit(0))))
    level = F.size(F.filter("clusters", lambda c: (c["size"] > 0) & (centroid_price(c) <= F.col("typical_price"))))
    return labelled.select("o_orderkey", "o_custkey", level.alias("level"), "typical_price")
