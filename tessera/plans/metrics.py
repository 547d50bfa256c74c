"""Metric queries over a folder of service tables.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame: stored rows are normalised through their batch mappings, aggregated per batch,
merged per dataset, and read per owned dataset, all in one Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import finals as finals_op
from tessera.operators import normalize as norm_op
from tessera.operators import orders
from tessera.operators import partials as partials_op
from tessera.operators import reads
from tessera.operators.mapping import mapping_lookup as lookup_op
from tessera.functions.numeric import to_value
from tessera.schema import (
    ACTIVE_STATUSES,
    AGE_DISTRIBUTION,
    AVG_ORDER_VALUE,
    FINAL_COLUMNS,
    GENDER_SHARE,
    MONTHLY_REVENUE_TREND,
    PENDING_ORDERS,
    PRODUCT_CATEGORY_SALES,
    REGION_DISTRIBUTION,
    SUCCEEDED,
    TOTAL_CUSTOMERS,
    TOTAL_ORDERS,
    TOTAL_REVENUE,
)
from tessera.session import new_state_dir
from tessera.sources.tables import Tables, join_batches

KPI_METRICS = (TOTAL_REVENUE, TOTAL_CUSTOMERS, TOTAL_ORDERS, AVG_ORDER_VALUE, PENDING_ORDERS)


def _norm(t: Tables, legacy: bool = False, statuses=ACTIVE_STATUSES) -> DataFrame:
    return norm_op.normalize_with_flags(
        t.upload_rows, t.upload_batches, t.column_mappings, legacy=legacy, statuses=statuses
    )


def _partials(t: Tables, statuses=ACTIVE_STATUSES) -> DataFrame:
    return partials_op.partial_metrics(_norm(t, statuses=statuses))


def _finals(t: Tables, *metrics: int) -> DataFrame:
    """Final rows of the given metrics, or of all. Batches with impossible amounts have no part in them."""
    wanted = metrics or partials_op.STAGE_ONE_METRICS
    partials = partials_op.partial_metrics(_norm(t), flag_oversized=True, metrics=wanted)
    return finals_op.final_metrics(partials_op.without_oversized(partials))


def mapping_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The column chosen for each read field of every mapped batch."""
    return lookup_op(Tables(spark, folder).column_mappings)


def parse_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of known batches, JSON parsed into a key -> text map."""
    t = Tables(spark, folder)
    return norm_op.parse_stored_rows(t.upload_rows, t.upload_batches)


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows of every active batch."""
    t = Tables(spark, folder)
    return norm_op.normalize_rows(t.upload_rows, t.upload_batches, t.column_mappings)


def normalize_rows_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows under the older, looser rules."""
    t = Tables(spark, folder)
    return norm_op.normalize_rows(t.upload_rows, t.upload_batches, t.column_mappings, legacy=True)


def normalization_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values present versus parsed, per batch and mapped field."""
    t = Tables(spark, folder)
    return norm_op.normalization_quality(
        t.upload_rows, t.upload_batches, t.column_mappings, t.batch_columns
    )


def partial_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one over every active batch."""
    return _partials(Tables(spark, folder))


def partial_metrics_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The older stage one over every active batch."""
    return partials_op.partial_metrics_legacy(_norm(Tables(spark, folder), legacy=True))


def final_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two over the partials of every active batch."""
    return _finals(Tables(spark, folder))


def final_metrics_period_share(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two with shares computed within each month."""
    return finals_op.final_metrics(_partials(Tables(spark, folder)), share_within_period=True)


def _newest_active_batches(t: Tables) -> DataFrame:
    """Per dataset, its active batch with the largest id."""
    active = norm_op.active_batches(t.upload_batches)
    return active.groupBy("dataset_id").agg(F.max("batch_id").alias("batch_id"))


def affected_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Slices touched by each dataset's newest active batch."""
    t = Tables(spark, folder)
    norm = norm_op.normalize_batches(t.upload_rows, _newest_active_batches(t), t.column_mappings)
    return partials_op.affected_slices(partials_op.partial_metrics(norm))


def final_metrics_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Prior finals without each dataset's newest batch, upserted with that batch's slices."""
    t = Tables(spark, folder)
    partials = _stored(_partials(t), "partials")
    newest = _newest_active_batches(t)
    prior = finals_op.final_metrics(partials.join(newest, ["dataset_id", "batch_id"], "left_anti"))
    slices = partials_op.affected_slices(partials.join(newest, ["dataset_id", "batch_id"], "left_semi"))
    return finals_op.incremental_final_metrics(prior, partials, slices)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPI row per owned dataset."""
    t = Tables(spark, folder)
    return reads.kpi_summary(_finals(t, *KPI_METRICS), t.datasets)


def kpi_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact KPI per owned dataset from normalised rows."""
    t = Tables(spark, folder)
    return reads.kpi_exact(_norm(t), t.datasets)


def monthly_revenue_trend(
    spark: SparkSession,
    folder: str,
    months: int = reads.DEFAULT_MONTHS,
    as_of: dt.date = reads.DEFAULT_AS_OF,
) -> DataFrame:
    """Monthly revenue points of the last ``months`` months per owned dataset."""
    t = Tables(spark, folder)
    return reads.monthly_revenue_trend(_finals(t, MONTHLY_REVENUE_TREND), t.datasets, months, as_of)


def region_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.region_distribution(_finals(t, REGION_DISTRIBUTION), t.datasets)


def region_percent(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.region_percent(_finals(t, REGION_DISTRIBUTION), t.datasets)


def product_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.product_category_sales(_finals(t, PRODUCT_CATEGORY_SALES), t.datasets)


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.age_distribution(_finals(t, AGE_DISTRIBUTION), t.datasets)


def gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.gender_distribution(_finals(t, GENDER_SHARE), t.datasets)


def gender_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.gender_pivot(_finals(t, GENDER_SHARE), t.datasets)


def all_metrics_rows(
    spark: SparkSession,
    folder: str,
    months: int = reads.DEFAULT_MONTHS,
    as_of: dt.date = reads.DEFAULT_AS_OF,
) -> DataFrame:
    t = Tables(spark, folder)
    return reads.all_metrics_rows(_finals(t), t.datasets, months, as_of)


def dashboard_document(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.dashboard_document(_finals(t), t.datasets)


def new_and_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.new_and_returning_customers(_norm(t), t.datasets)


def approx_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reads.approx_customer_counts(_norm(Tables(spark, folder)))


def late_row_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue that changes because of rows stored after their batch was done.

    A row is late when it was stored after its batch's last update. Revenue is computed once
    over all rows and once over on-time rows only, through the same two stages, and the months
    where the two differ are reported with the number of late rows in them.
    """
    t = Tables(spark, folder)
    batches = t.upload_batches.select("batch_id", F.col("updated_at").alias("batch_updated_at"))
    rows = join_batches(t.upload_rows, batches, "left")
    late_flag = F.coalesce(F.col("created_at") > F.col("batch_updated_at"), F.lit(False))
    flagged = rows.select("row_id", "batch_id", "row_json", late_flag.alias("is_late"))
    norm = norm_op.normalize_with_flags(
        flagged, t.upload_batches, t.column_mappings, carry=("is_late",)
    )
    return late_revenue_changes(norm)


def late_revenue_changes(norm: DataFrame) -> DataFrame:
    """Key-9 revenue per (dataset, month) with and without late rows, where they differ.

    One aggregation per (dataset, batch, month) sums all amounts and on-time amounts side by
    side, each rounded per batch as stage one does; a second one merges the batches.
    """
    late = F.col("is_late")
    amount = F.col("order_amount")
    per_batch = norm.groupBy("dataset_id", "batch_id", "period_month").agg(
        F.sum(amount).alias("all_sum"),
        F.sum(F.when(~late, amount)).alias("on_time_sum"),
        F.count_if(late).alias("late_rows"),
    )
    per_month = per_batch.groupBy("dataset_id", F.col("period_month").alias("period")).agg(
        F.sum(to_value(F.col("all_sum"))).alias("revenue_all"),
        F.sum(to_value(F.col("on_time_sum"))).alias("revenue_on_time"),
        F.sum("late_rows").alias("late_rows"),
    )
    zero = F.lit(0).cast("decimal(20,4)")
    out = per_month.select(
        "dataset_id",
        "period",
        F.coalesce("revenue_on_time", zero).cast("decimal(20,4)").alias("revenue_on_time"),
        F.coalesce("revenue_all", zero).cast("decimal(20,4)").alias("revenue_all"),
        F.col("late_rows").cast("long").alias("late_rows"),
    )
    return out.filter(F.col("revenue_on_time") != F.col("revenue_all"))


def repeated_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with and without orders that a later batch of the dataset uploads again."""
    t = Tables(spark, folder)
    return revenue_of_repeated_orders(_norm(t), t.upload_batches)


def revenue_of_repeated_orders(norm: DataFrame, upload_batches: DataFrame) -> DataFrame:
    """Revenue per (dataset, month) as counted, and with each order taken from its newest batch only.

    Rows are first added up per order, batch and month, so the window over the batches of an
    order sees few rows, also for an order id that many rows share. Months without a superseded
    row are left out.
    """
    created = upload_batches.groupBy("batch_id").agg(F.max("created_at").alias("batch_created_at"))
    per_order = norm.groupBy("dataset_id", "order_id", "batch_id", F.col("period_month").alias("period")).agg(
        F.sum("order_amount").alias("amount"), F.count(F.lit(1)).alias("rows")
    )
    per_order = join_batches(per_order, created, deal_by="order_id")
    upload = F.struct("batch_created_at", "batch_id")
    newest = F.max(upload).over(Window.partitionBy("dataset_id", "order_id"))
    flagged = per_order.withColumn("superseded", F.col("order_id").isNotNull() & (upload < newest))
    zero = F.lit(0).cast("decimal(20,4)")
    return (
        flagged.groupBy("dataset_id", "period")
        .agg(
            F.coalesce(to_value(F.sum("amount")), zero).alias("revenue_counted"),
            F.coalesce(to_value(F.sum(F.when(~F.col("superseded"), F.col("amount")))), zero).alias("revenue_once"),
            F.coalesce(F.sum(F.when(F.col("superseded"), F.col("rows"))), F.lit(0)).alias("superseded_rows"),
        )
        .filter("superseded_rows > 0")
    )


def mask_personal_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the stored rows without personal values, and return what was masked.

    The copy has the columns of ``upload_rows`` and lies in a new folder of the shared storage.
    """
    t = Tables(spark, folder)
    masked = norm_op.mask_personal_fields(t.upload_rows, t.column_mappings)
    copy = masked.select("row_id", "batch_id", F.to_json("values").alias("row_json"), "created_at")
    copy.write.parquet(new_state_dir(spark, "rows-masked"))
    return masked.select("row_id", "batch_id", "values", "masked")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is read several times to the shared storage, so that rows are normalised once."""
    path = new_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories that the same orders hold, per dataset."""
    bought = _norm(Tables(spark, folder)).filter("order_id is not null and product_category is not null")
    return orders.categories_bought_together(_stored(bought.select("dataset_id", "order_id", "product_category").distinct(), "bought"))


def suspicious_amounts(spark: SparkSession, folder: str, factor: int = orders.SUSPICIOUS_FACTOR) -> DataFrame:
    """Rows whose amount is out of all proportion to their dataset's median."""
    amounts = _norm(Tables(spark, folder)).filter("order_amount is not null")
    return orders.suspicious_amounts(_stored(amounts.select("row_id", "dataset_id", "batch_id", "order_amount"), "amounts"), factor)


def rebuild_finals_of_succeeded(t: Tables) -> DataFrame:
    """Finals of every dataset computed from Succeeded batches only."""
    return finals_op.final_metrics(_partials(t, statuses=(SUCCEEDED,))).select(*FINAL_COLUMNS)
