"""Stage one: partial metrics per batch.

All metrics of a batch come from one pass over its normalised rows. Each row is expanded
into one entry per metric it feeds (at most eight), and the entries are grouped by
``(dataset_id, batch_id, metric_key, bucket, period)`` for the sum, the counts and the
distinct count every metric needs. The entries of a batch are first dealt into parts that are
grouped on their own, so a hot batch does not land on one task, and the parts are then added up.
The number of tasks grows with the input, so the memory of one does not.

Revenue (0), average order value (3) and the revenue trend (9) share the group "amounts per
month"; that group is aggregated once and emitted under all three keys afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import to_value
from tessera.schema import (
    AGE_DISTRIBUTION,
    AVG_ORDER_VALUE,
    GENDER_SHARE,
    MONTHLY_REVENUE_TREND,
    PARTIAL_COLUMNS,
    PENDING_ORDERS,
    PRODUCT_CATEGORY_SALES,
    REGION_DISTRIBUTION,
    SENTINEL_MONTH,
    TOTAL_CUSTOMERS,
    TOTAL_ORDERS,
    TOTAL_REVENUE,
    VALUE_TYPE,
)
from tessera.sources.tables import BATCH_PARTS, deal

# Metrics that come from the group "amounts per month".
AMOUNT_METRICS = (TOTAL_REVENUE, AVG_ORDER_VALUE, MONTHLY_REVENUE_TREND)
STAGE_ONE_METRICS = (
    *AMOUNT_METRICS,
    TOTAL_ORDERS,
    TOTAL_CUSTOMERS,
    PENDING_ORDERS,
    PRODUCT_CATEGORY_SALES,
    REGION_DISTRIBUTION,
    AGE_DISTRIBUTION,
    GENDER_SHARE,
)
# Metrics that count customers where a batch maps a customer id, else rows.
CUSTOMER_METRICS = (TOTAL_CUSTOMERS, REGION_DISTRIBUTION, AGE_DISTRIBUTION, GENDER_SHARE)

_ENTRY_FIELDS = ("metric_key", "bucket", "period", "amount", "distinct_key")


def _entry(cond, metric_key, bucket, period, amount, distinct_key):
    values = (
        F.lit(metric_key).cast("int"),
        bucket.cast("string"),
        period.cast("date"),
        amount,
        distinct_key.cast("string"),
    )
    return F.when(cond, F.struct(*[v.alias(n) for v, n in zip(values, _ENTRY_FIELDS)]))


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def metric_entries(norm: DataFrame, metrics: tuple[int, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each group of ``metrics`` that a normalised row feeds, with columns ``keep``.

    Revenue stands for all metrics of the group "amounts per month".
    """
    c = F.col
    period = c("period_month")
    amount = c("order_amount")
    customer = c("customer_id")
    no_amount = _null("decimal(28,8)")
    no_key = _null("string")
    sentinel = F.lit(SENTINEL_MONTH)
    sources = {
        TOTAL_REVENUE: (amount.isNotNull(), no_key, period, amount, no_key),
        TOTAL_ORDERS: (c("order_id").isNotNull(), no_key, period, no_amount, c("order_id")),
        TOTAL_CUSTOMERS: (customer.isNotNull(), no_key, period, no_amount, customer),
        PENDING_ORDERS: (c("order_status") == "pending", no_key, period, no_amount, no_key),
        PRODUCT_CATEGORY_SALES: (
            c("product_category").isNotNull(), c("product_category"), period, no_amount, no_key
        ),
        REGION_DISTRIBUTION: (c("region").isNotNull(), c("region"), sentinel, no_amount, customer),
        AGE_DISTRIBUTION: (c("age_bucket").isNotNull(), c("age_bucket"), sentinel, no_amount, customer),
        GENDER_SHARE: (c("gender").isNotNull(), c("gender"), sentinel, no_amount, customer),
    }
    wanted = {TOTAL_REVENUE if m in AMOUNT_METRICS else m for m in metrics}
    entries = F.array(*[_entry(cond, key, *values) for key, (cond, *values) in sources.items() if key in wanted])
    rows = norm.select("dataset_id", "batch_id", "has_customer_mapping", *keep, F.explode(F.array_compact(entries)).alias("e"))
    return rows.select("dataset_id", "batch_id", "has_customer_mapping", *keep, "e.*")


def grouped_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Sums and counts of metric entries by ``keys``, metric, bucket and month; ``keys`` include the batch.

    All entries of a group with the same distinct key are in one part, so distinct keys of parts add up.
    """
    group = [*keys, "metric_key", "bucket", "period"]
    other = F.when(F.col("distinct_key").isNull(), F.col("amount"))
    part = F.pmod(F.xxhash64("metric_key", "bucket", "period", "distinct_key", other), F.lit(BATCH_PARTS))
    parts = deal(entries.withColumn("_part", part.cast("int")), "batch_id", "_part").groupBy(*group, "_part").agg(
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        F.count(F.lit(1)).alias("rows"),
        F.count("distinct_key").alias("key_count"),
        F.count_distinct("distinct_key").alias("distinct_keys"),
    )
    sums = ("amount_sum", "amount_count", "rows", "key_count", "distinct_keys")
    return deal(parts, "batch_id").groupBy(*group).agg(*[F.sum(name).alias(name) for name in sums])


def partial_metrics(
    norm: DataFrame, flag_oversized: bool = False, metrics: tuple[int, ...] = STAGE_ONE_METRICS
) -> DataFrame:
    """Partial metric rows of every batch in ``norm``, for the given ``metrics``.

    Rows feed only the metrics asked for, and only the fields these need are parsed.

    ``norm`` holds normalised rows plus ``has_customer_mapping``. Customers-or-rows metrics
    (1, 10, 11, 12) count distinct non-null customer ids when the batch maps a customer id,
    else rows. Region, age and gender use the sentinel month 1900-01-01.

    A sum that does not fit ``decimal(20,4)`` fails the query. With ``flag_oversized`` it gives a
    null ``sum_value`` instead, and an added column ``oversized`` is true.
    """
    groups = grouped_entries(metric_entries(norm, metrics), "dataset_id", "batch_id", "has_customer_mapping")
    return emitted_partials(groups, metrics, flag_oversized)


def emitted_partials(groups: DataFrame, metrics: tuple[int, ...] = STAGE_ONE_METRICS, flag_oversized: bool = False) -> DataFrame:
    """Partial metric rows from groups of :func:`metric_entries`.

    ``groups`` has ``amount_sum``, ``amount_count``, ``rows`` and ``distinct_keys`` for each batch,
    metric, bucket and month.
    """
    c = F.col
    amounts = [m for m in AMOUNT_METRICS if m in metrics]
    key = c("metric_key")
    # The amounts group is emitted as revenue, average order value and revenue trend.
    key_out = F.explode(F.when(key == TOTAL_REVENUE, F.array(*map(F.lit, amounts))).otherwise(F.array(key)))
    with_keys = groups.select("*", key_out.alias("out_key"))
    k = c("out_key")
    customers_or_rows = F.when(c("has_customer_mapping"), c("distinct_keys")).otherwise(c("rows"))
    rounded = F.round("amount_sum", 4).try_cast(VALUE_TYPE) if flag_oversized else to_value(c("amount_sum"))
    oversized = [(c("amount_sum").isNotNull() & rounded.isNull()).alias("oversized")] if flag_oversized else []
    sum_value = F.when(k.isin(*AMOUNT_METRICS), rounded)
    count_value = (
        F.when(k == AVG_ORDER_VALUE, c("amount_count"))
        .when(k == TOTAL_ORDERS, c("distinct_keys"))
        .when(k.isin(PENDING_ORDERS, PRODUCT_CATEGORY_SALES), c("rows"))
        .when(k.isin(*CUSTOMER_METRICS), customers_or_rows)
    )
    return with_keys.select(
        "dataset_id",
        "batch_id",
        k.cast("int").alias("metric_key"),
        "bucket",
        "period",
        sum_value.alias("sum_value"),
        count_value.cast("long").alias("count_value"),
        *oversized,
    )


def without_oversized(partials: DataFrame) -> DataFrame:
    """``partials`` (made with ``flag_oversized``) without the batches that have a sum too large for a metric value.

    One impossible amount so leaves out its own batch, and not the dashboards of everyone else.
    """
    of_batch = F.bool_or("oversized").over(Window.partitionBy("dataset_id", "batch_id"))
    return partials.withColumn("oversized", of_batch).filter("not oversized").drop("oversized")


def partial_metrics_legacy(norm: DataFrame) -> DataFrame:
    """The older stage one: row counts per month for every metric, undated rows dropped.

    Differences from :func:`partial_metrics`: orders (2) count dated rows; the average's
    denominator (3) counts order ids among rows with an amount; product categories (8) sum
    amounts; region, age and gender (10-12) count rows per bucket and month.
    """
    c = F.col
    dated = norm.filter(c("period_month").isNotNull())
    period = c("period_month")
    amount = c("order_amount")
    no_amount = _null("decimal(28,8)")
    no_key = _null("string")
    entries = F.array_compact(
        F.array(
            _entry(amount.isNotNull(), TOTAL_REVENUE, no_key, period, amount, c("order_id")),
            _entry(F.lit(True), TOTAL_ORDERS, no_key, period, no_amount, no_key),
            _entry(c("customer_id").isNotNull(), TOTAL_CUSTOMERS, no_key, period, no_amount, c("customer_id")),
            _entry(c("order_status") == "pending", PENDING_ORDERS, no_key, period, no_amount, no_key),
            _entry(
                c("product_category").isNotNull() & amount.isNotNull(),
                PRODUCT_CATEGORY_SALES,
                c("product_category"),
                period,
                amount,
                no_key,
            ),
            _entry(c("region").isNotNull(), REGION_DISTRIBUTION, c("region"), period, no_amount, no_key),
            _entry(c("age_bucket").isNotNull(), AGE_DISTRIBUTION, c("age_bucket"), period, no_amount, no_key),
            _entry(c("gender").isNotNull(), GENDER_SHARE, c("gender"), period, no_amount, no_key),
        )
    )
    exploded = dated.select("dataset_id", "batch_id", F.explode(entries).alias("e")).select(
        "dataset_id", "batch_id", "e.*"
    )
    groups = grouped_entries(exploded, "dataset_id", "batch_id")
    key = c("metric_key")
    key_out = F.explode(
        F.when(
            key == TOTAL_REVENUE,
            F.array(F.lit(TOTAL_REVENUE), F.lit(AVG_ORDER_VALUE), F.lit(MONTHLY_REVENUE_TREND)),
        ).otherwise(F.array(key))
    )
    k = c("out_key")
    with_keys = groups.select("*", key_out.alias("out_key"))
    sum_value = F.when(
        k.isin(TOTAL_REVENUE, AVG_ORDER_VALUE, MONTHLY_REVENUE_TREND, PRODUCT_CATEGORY_SALES),
        to_value(c("amount_sum")),
    )
    count_value = (
        # Order ids among rows with an amount (the older average's denominator).
        F.when(k == AVG_ORDER_VALUE, c("key_count"))
        .when(k == TOTAL_CUSTOMERS, c("distinct_keys"))
        .when(k.isin(TOTAL_ORDERS, PENDING_ORDERS, REGION_DISTRIBUTION, AGE_DISTRIBUTION, GENDER_SHARE), c("rows"))
    )
    return with_keys.select(
        "dataset_id",
        "batch_id",
        k.cast("int").alias("metric_key"),
        "bucket",
        "period",
        sum_value.alias("sum_value"),
        count_value.cast("long").alias("count_value"),
    )


def affected_slices(partials: DataFrame) -> DataFrame:
    """Distinct (dataset, batch, metric, bucket, month) slices of the given partial rows."""
    return partials.select("dataset_id", "batch_id", "metric_key", "bucket", "period").distinct()


__all__ = ["PARTIAL_COLUMNS", "affected_slices", "partial_metrics", "partial_metrics_legacy"]
