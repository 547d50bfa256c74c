"""Findings about orders: categories bought together, and amounts that can't be right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.schema import AMOUNT_TYPE

SUSPICIOUS_FACTOR = 100


def categories_bought_together(bought: DataFrame) -> DataFrame:
    """Pairs of categories that orders hold together, with their lift.

    ``bought`` has each dataset_id, order_id and product_category once. It is read several times, so it
    should be a stored table. Pairs are made within an order only.
    """
    by_category = bought.groupBy("dataset_id", "product_category").agg(F.count("*").alias("orders"))
    all_orders = bought.select("dataset_id", "order_id").distinct().groupBy("dataset_id").agg(F.count("*").alias("all_orders"))
    a, b = (bought.withColumnRenamed("product_category", f"category_{x}") for x in "ab")
    pairs = a.join(b, ["dataset_id", "order_id"]).filter("category_a < category_b")
    pairs = pairs.groupBy("dataset_id", "category_a", "category_b").agg(F.count("*").alias("orders_both"))
    for x in "ab":
        counts = by_category.toDF("dataset_id", f"category_{x}", f"orders_{x}")
        pairs = pairs.join(counts, ["dataset_id", f"category_{x}"])
    lift = F.col("orders_both").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(all_orders, "dataset_id").select(
        "dataset_id", "category_a", "category_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )


def magnitude(amount: Column) -> Column:
    """A whole number that grows with the amount; amounts that differ by less than about 0.2% share one."""
    size = 10_000 + F.floor(1000 * F.log10(F.abs(amount).cast("double")))
    return F.when(amount == 0, F.lit(0)).when(amount > 0, size).otherwise(-size).cast("int")


def middle_amounts(amounts: DataFrame) -> DataFrame:
    """The two middle amounts of each dataset, ``low`` and ``high``; they are the same row if the number is odd.

    Amounts are counted by magnitude first. Only those of the magnitudes that hold the middle are put
    in order, so the largest dataset is never sorted in one task.
    """
    sized = amounts.select("dataset_id", magnitude(F.col("order_amount")).alias("size"), "order_amount")
    upward = Window.partitionBy("dataset_id").orderBy("size")
    counts = sized.groupBy("dataset_id", "size").agg(F.count("*").alias("n"))
    counts = counts.withColumns({"upto": F.sum("n").over(upward), "every": F.sum("n").over(Window.partitionBy("dataset_id"))})
    counts = counts.withColumns({"low_at": F.expr("(every + 1) div 2"), "high_at": F.expr("every div 2 + 1"), "before": F.expr("upto - n")})
    middle = counts.filter("before < high_at and upto >= low_at").select("dataset_id", "size", "before", "low_at", "high_at")
    near = sized.join(middle, ["dataset_id", "size"]).groupBy("dataset_id", "size", "before", "low_at", "high_at", "order_amount")
    near = near.agg(F.count("*").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("dataset_id", "size").orderBy("order_amount"))
    ranked = near.withColumn("upto", upto)

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"upto >= {rank} and upto - n < {rank}"), F.col("order_amount")))

    return ranked.groupBy("dataset_id").agg(at("low_at").alias("low"), at("high_at").alias("high"))


def suspicious_amounts(amounts: DataFrame, factor: int = SUSPICIOUS_FACTOR) -> DataFrame:
    """Rows whose amount, without its sign, is over ``factor`` times the median of their dataset.

    ``amounts`` has row_id, dataset_id, batch_id and order_amount. It is read several times, so it
    should be a stored table. Datasets with a median of 0 or less give no rows.
    """
    twice = F.col("low") + F.col("high")
    medians = middle_amounts(amounts).filter(twice > 0)
    found = amounts.join(medians, "dataset_id").filter(2 * F.abs("order_amount") > factor * twice)
    median = F.round(twice * F.expr("0.5BD"), 8).cast(AMOUNT_TYPE)
    return found.select("row_id", "dataset_id", "batch_id", "order_amount", median.alias("median_amount"))
