"""Customer features from orders and line items, following the same pattern as the applicant features."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import (
    days_from,
    indicator,
    is_in,
    safe_divide,
    within_months,
)
from loanlens.operators.columns import derive_columns, project
from loanlens.operators.joins import join_features
from loanlens.operators.recipes import Measure, build_measures, summarize
from loanlens.sources.inputs import read_table

CUSTOMER_KEY = "c_custkey"

# Aggregation specs for all of a customer's orders, and for filtered subsets of them.
ALL_ORDER_AGGREGATIONS = {
    "o_orderkey": ["size"],
    "o_orderpriority": ["nunique"],
    "days": ["min", "max"],
    "o_totalprice": ["sum", "mean", "max", "var"],
}
FILTERED_ORDER_AGGREGATIONS = {"o_orderkey": ["size"], "o_totalprice": ["sum", "mean"]}


def _aggregate_per_customer(
    customers: DataFrame, orders: DataFrame, measures: list[Measure]
) -> DataFrame:
    features = summarize(
        orders.withColumnRenamed("o_custkey", CUSTOMER_KEY),
        [CUSTOMER_KEY],
        measures,
        few_values=True,
    )
    return join_features(project(customers, [CUSTOMER_KEY]), [features], CUSTOMER_KEY)


def customer_order_features(
    spark: SparkSession, data_dir: str, as_of: str = "2001-08-02"
) -> DataFrame:
    """Compute per-customer statistics over all orders, open orders and orders in the 12 months before ``as_of``."""
    orders = derive_columns(
        read_table(spark, data_dir, "orders"), {"days": days_from(as_of, "o_orderdate")}
    )
    measures = [
        *build_measures("ord_", ALL_ORDER_AGGREGATIONS),
        *build_measures(
            "open_", FILTERED_ORDER_AGGREGATIONS, is_in("o_orderstatus", "O")
        ),
        *build_measures(
            "last12m_", FILTERED_ORDER_AGGREGATIONS, within_months("days", 12)
        ),
    ]
    features = _aggregate_per_customer(
        read_table(spark, data_dir, "customer"), orders, measures
    )
    return derive_columns(
        features,
        {
            "open_value_ratio": safe_divide(
                "open_o_totalprice_sum", "ord_o_totalprice_sum"
            )
        },
    )


def customer_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by order and then by customer, including the total value of orders with a return."""
    order_measures = [
        Measure("line_count", "1", "size"),
        Measure("quantity_mean", "l_quantity", "mean"),
        Measure("returned_share", indicator("l_returnflag", "R"), "mean"),
    ]
    line_items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_orderkey", "o_orderkey"
    )
    line_summaries = summarize(line_items, ["o_orderkey"], order_measures)
    orders = read_table(spark, data_dir, "orders").join(
        line_summaries, "o_orderkey", "left"
    )
    customer_measures = [
        Measure("n_orders", "1", "size"),
        *build_measures(
            "",
            {
                "line_count": ["sum"],
                "quantity_mean": ["mean"],
                "returned_share": ["mean"],
            },
        ),
        *build_measures("returned_", {"o_totalprice": ["sum"]}, "returned_share > 0"),
    ]
    return _aggregate_per_customer(
        read_table(spark, data_dir, "customer"), orders, customer_measures
    )
