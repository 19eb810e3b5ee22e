"""The two order pipelines: raw files to staged relations to reporting marts.

Orders pipeline::

    shop_orders -> staging_orders (view) -> refined_orders -> sales_summary

Café pipeline::

    cafe_orders    -> raw_cafe_orders    -> stg_cafe_orders -> fact_sales ---+
    cafe_customers -> raw_cafe_customers -> stg_cafe_customers ------------+-> dim_customers

Each model is a DataFrame function, so calling them in a chain gives one fused plan.
The refresh jobs store every relation in one schema, parents before children, and
read each parent back from storage, as a materialised model would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.plans.build import build_in_levels
from martlet.sources.catalog import ensure_schema, qualified, write_table, write_view

# Staging select list of the orders pipeline, shared by the DataFrame model and the
# stored view so both compute the same thing.
STAGING_ORDERS_SELECT = [
    "order_id",
    "customer_name",
    "customer_id",
    "CAST(order_date AS DATE) AS order_date",
    "amount",
    "lower(status) AS status",
]
STAGING_ORDERS_FILTER = "amount IS NOT NULL"
# Status a completed order has after staging (orders) or as typed (café).
COMPLETED = "completed"


def staging_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with an amount, the date typed and the status lower-cased (not trimmed)."""
    return raw_orders.where(STAGING_ORDERS_FILTER).selectExpr(*STAGING_ORDERS_SELECT)


def staging_orders_sql(source: str) -> str:
    """The staging model as SQL over a stored source relation, for the stored view."""
    return (f"SELECT {', '.join(STAGING_ORDERS_SELECT)} FROM {source} "
            f"WHERE {STAGING_ORDERS_FILTER}")


def refined_orders(staging: DataFrame) -> DataFrame:
    """Completed staged orders, without the status column."""
    return (staging.where(F.col("status") == COMPLETED)
            .select("order_id", "customer_id", "customer_name", "order_date", "amount"))


def sales_summary(refined: DataFrame) -> DataFrame:
    """Per customer id and name: orders with an id, and total spend."""
    return (refined.groupBy("customer_id", "customer_name")
            .agg(F.count("order_id").alias("total_orders"),
                 F.sum("amount").alias("total_spent")))


def stg_cafe_orders(raw: DataFrame) -> DataFrame:
    """Café orders typed: date as a date, amount as a double, store lower-cased."""
    return raw.select(
        "order_id", "customer_id", F.col("order_date").cast("date").alias("order_date"),
        F.lower("store_location").alias("store_location"),
        F.col("amount").cast("double").alias("amount"), "status")


def stg_cafe_customers(raw: DataFrame) -> DataFrame:
    """Café members with the join date as a date."""
    return raw.select("customer_id", "customer_name", "region",
                      F.col("join_date").cast("date").alias("join_date"), "loyalty_points")


def fact_sales(stg_orders: DataFrame) -> DataFrame:
    """Completed café orders per customer and store: orders, revenue, mean value.

    The status must equal ``completed`` exactly. Orders without an amount count as
    orders but not in the revenue or the mean.
    """
    return (stg_orders.where(F.col("status") == COMPLETED)
            .groupBy("customer_id", "store_location")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("amount").alias("total_revenue"),
                 F.avg("amount").alias("avg_order_value")))


def monthly_sales(stg_orders: DataFrame) -> DataFrame:
    """Completed café orders per month and store, beside the revenue of the month before.

    Counts the orders that ``fact_sales`` counts. Orders without a date and orders without a
    store form groups of their own. ``previous_revenue`` is that of the calendar month before,
    and NULL when the store sold nothing then.
    """
    months = (stg_orders.where(F.col("status") == COMPLETED)
              .groupBy(F.trunc("order_date", "month").alias("month"), "store_location")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")))
    by_month = Window.partitionBy("store_location").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return (months.withColumn("previous_revenue",
                              F.when(follows, F.lag("revenue").over(by_month)))
            .withColumn("ratio", F.try_divide("revenue", "previous_revenue")))


CUBE = {"month": "all_months", "store_location": "all_stores", "region": "all_regions"}


def sales_cube(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and buyers by month, store and member region, with every subtotal.

    Counts the orders that ``fact_sales`` counts, each under its customer's first region in code
    point order. A flag per column tells a subtotal from a group whose own value is NULL. Orders
    are summed per customer first, so that the subtotals add up few rows.
    """
    regions = (customers.where("region IS NOT NULL").groupBy("customer_id")
               .agg(F.min("region").alias("region")))
    bought = (stg_orders.where(F.col("status") == COMPLETED)
              .groupBy(F.trunc("order_date", "month").alias("month"), "store_location",
                       "customer_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")))
    return (bought.join(regions, "customer_id", "left").cube(*CUBE)
            .agg(*[(F.grouping(name) == 1).alias(flag) for name, flag in CUBE.items()],
                 F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers"))
            .where("orders IS NOT NULL"))  # the total of no orders at all


DIM_KEYS = ["customer_id", "customer_name", "region", "loyalty_points"]


def dim_customers(stg_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Members with their total spend on completed orders across all stores.

    The fact is summed per customer before the join, so the join sees one row per
    customer on its right side; the sum of those per-customer sums equals the sum of
    the fact rows joined one by one. A member without completed orders has NULL; an
    exactly repeated member row joins twice and so doubles the total.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.sum("total_revenue").alias("customer_revenue"))
    return (stg_customers.join(per_customer, "customer_id", "left")
            .groupBy(*DIM_KEYS)
            .agg(F.sum("customer_revenue").alias("total_spent")))


def build_dim_customers(cafe_orders: DataFrame, cafe_customers: DataFrame) -> DataFrame:
    """The café pipeline as one fused plan, ending at the customer dimension."""
    return dim_customers(stg_cafe_customers(cafe_customers),
                         fact_sales(stg_cafe_orders(cafe_orders)))


def refresh_orders(spark: SparkSession, shop_orders: DataFrame, schema: str) -> DataFrame:
    """Rebuild the orders pipeline in ``schema`` and return the sales summary.

    Stores the loaded orders as ``shop_orders``, creates ``staging_orders`` as a
    stored view over it, and writes ``refined_orders`` and ``sales_summary`` as
    tables. A rerun replaces every relation.
    """
    ensure_schema(spark, schema)
    write_table(shop_orders, schema, "shop_orders")
    write_view(spark, schema, "staging_orders",
               staging_orders_sql(qualified(schema, "shop_orders")))
    write_table(refined_orders(spark.table(qualified(schema, "staging_orders"))),
                schema, "refined_orders")
    write_table(sales_summary(spark.table(qualified(schema, "refined_orders"))),
                schema, "sales_summary")
    return spark.table(qualified(schema, "sales_summary"))


def refresh_cafe(spark: SparkSession, cafe_orders: DataFrame, cafe_customers: DataFrame,
                 schema: str) -> DataFrame:
    """Rebuild the café pipeline in ``schema`` and return the customer dimension.

    Stores both inputs, their unchanged copies, the staged tables, the sales fact and
    then the dimension, each read back from storage by its child. Relations of one
    level are written together; a level starts when its parents are stored.
    """
    ensure_schema(spark, schema)

    def table(name: str) -> DataFrame:
        return spark.table(qualified(schema, name))

    build_in_levels([
        [lambda: write_table(cafe_orders, schema, "cafe_orders"),
         lambda: write_table(cafe_customers, schema, "cafe_customers")],
        [lambda: write_table(table("cafe_orders"), schema, "raw_cafe_orders"),
         lambda: write_table(table("cafe_customers"), schema, "raw_cafe_customers")],
        [lambda: write_table(stg_cafe_orders(table("raw_cafe_orders")), schema,
                             "stg_cafe_orders"),
         lambda: write_table(stg_cafe_customers(table("raw_cafe_customers")), schema,
                             "stg_cafe_customers")],
        [lambda: write_table(fact_sales(table("stg_cafe_orders")), schema, "fact_sales")],
        [lambda: write_table(dim_customers(table("stg_cafe_customers"), table("fact_sales")),
                             schema, "dim_customers")],
    ])
    return table("dim_customers")


def orphan_cafe_orders(cafe_orders: DataFrame, cafe_customers: DataFrame) -> DataFrame:
    """Customers with orders but no member row, and the completed revenue the
    dimension leaves out. Orders are summed per customer before the anti-join."""
    per_customer = cafe_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(F.col("status") == COMPLETED, F.col("amount"))).alias("completed_revenue"))
    members = cafe_customers.select("customer_id")
    return per_customer.join(members, "customer_id", "left_anti")


def region_revenue(dim: DataFrame) -> DataFrame:
    """Customer dimension rolled up by region (NULL is its own region)."""
    return (dim.groupBy("region")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("total_spent").alias("spenders"),
                 F.sum("total_spent").alias("total_spent")))


def status_value_audit(shop_orders: DataFrame, cafe_orders: DataFrame) -> DataFrame:
    """Per source and raw status text: rows, and rows each pipeline counts as completed."""
    shop = shop_orders.select(
        F.lit("shop_orders").alias("source"), "status",
        (F.col("amount").isNotNull() & (F.lower("status") == COMPLETED)).alias("_counted"))
    cafe = cafe_orders.select(
        F.lit("cafe_orders").alias("source"), "status",
        (F.col("status") == COMPLETED).alias("_counted"))
    return (shop.unionByName(cafe).groupBy("source", "status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.coalesce(F.col("_counted"), F.lit(False))).alias("counted")))


def dim_row_check(dim: DataFrame, cafe_customers: DataFrame) -> DataFrame:
    """One row: dimension rows, distinct member tuples expected, and whether equal."""
    expected = cafe_customers.select(*DIM_KEYS).distinct()
    tagged = (dim.select(F.lit(1).alias("_dim"), F.lit(0).alias("_exp"))
              .unionByName(expected.select(F.lit(0).alias("_dim"), F.lit(1).alias("_exp"))))
    return tagged.agg(
        F.coalesce(F.sum("_dim"), F.lit(0)).cast("bigint").alias("rowcount"),
        F.coalesce(F.sum("_exp"), F.lit(0)).cast("bigint").alias("expected")
    ).withColumn("passed", F.col("rowcount") == F.col("expected"))
