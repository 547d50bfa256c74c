"""Stage two: merge partial metrics of many batches into final metrics per dataset.

Sums and counts add up across batches; the average divides the summed sum by the summed
count; region and gender shares divide a bucket's count by the total of its dataset and
metric. The input is dealt over tasks by slice and aggregated once; share totals are then
a window sum over the already merged groups of one (dataset, metric), which holds one row per
bucket and month rather than per stored row. Keeping a single chain matters: feeding one
DataFrame into two branches would make Spark run the whole upstream pipeline twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio, to_value
from tessera.schema import AVERAGE_KEYS, COUNT_KEYS, FINAL_COLUMNS, SHARE_KEYS, SUM_KEYS
from tessera.sources.tables import deal

SLICE_KEY = ["dataset_id", "metric_key", "bucket", "period"]


def _value(share_denominator):
    k = F.col("metric_key")
    return (
        F.when(k.isin(*SUM_KEYS), to_value(F.col("s")))
        .when(k.isin(*COUNT_KEYS), to_value(F.col("c")))
        .when(k.isin(*AVERAGE_KEYS), ratio(F.col("s"), F.col("c")))
        .when(k.isin(*SHARE_KEYS), ratio(F.col("c"), share_denominator))
    )


def by_slice(rows: DataFrame) -> DataFrame:
    """Rows dealt over tasks by slice, with a column ``_slice`` to group them by as well.

    Slices of a share stay with all others of their dataset and metric, whose total they need.
    """
    own = F.when(~F.col("metric_key").isin(*SHARE_KEYS), F.xxhash64("bucket", "period"))
    return deal(rows.withColumn("_slice", own), "dataset_id", "metric_key", "_slice")


def _sums(partials: DataFrame) -> DataFrame:
    return by_slice(partials).groupBy(*SLICE_KEY, "_slice").agg(
        F.sum("sum_value").alias("s"), F.sum("count_value").alias("c")
    )


def final_metrics(partials: DataFrame, share_within_period: bool = False) -> DataFrame:
    """Final metric rows of every dataset present in ``partials``.

    Groups by ``(dataset_id, metric_key, bucket, period)``; a null bucket groups with null.
    Values are rounded half away from zero to 4 places and null values are left out.
    ``share_within_period`` divides shares by the total of their own month instead of the
    whole dataset (identical results while shares are stored in one sentinel month).
    """
    return final_values(_sums(partials), share_within_period)


def final_values(groups: DataFrame, share_within_period: bool = False) -> DataFrame:
    """Final metric rows from the sum ``s`` and the count ``c`` of each slice.

    Only shares need the total of their dataset; all other metrics are dealt out by slice
    (:func:`by_slice`), unless ``groups`` are so already.
    """
    groups = groups if "_slice" in groups.columns else by_slice(groups)
    share_keys = ["dataset_id", "metric_key", "_slice"] + (["period"] if share_within_period else [])
    total = F.sum("c").over(Window.partitionBy(*share_keys))
    return (
        groups.select(*SLICE_KEY, _value(total).alias("value"))
        .filter(F.col("value").isNotNull())
        .select(*FINAL_COLUMNS)
    )


def _slice_match(left: DataFrame, right: DataFrame):
    """Join condition on the slice key with a null-safe bucket (stays an equi-join)."""
    return (
        (left.dataset_id == right.dataset_id)
        & (left.metric_key == right.metric_key)
        & left.bucket.eqNullSafe(right.bucket)
        & (left.period == right.period)
    )


def incremental_final_metrics(
    prior_finals: DataFrame, partials: DataFrame, slices: DataFrame
) -> DataFrame:
    """Recompute only the given slices from all partials and upsert them into prior finals.

    ``slices`` holds (dataset_id, metric_key, bucket, period) rows touched by new batches.
    For shares the denominator covers only the touched slices of the same dataset, metric and
    month, as the incremental job of the service does. Prior rows of touched slices are
    replaced; slices whose new value is null are removed.
    """
    keys = slices.select(*SLICE_KEY).distinct()
    touched = partials.join(keys, _slice_match(partials, keys), "left_semi")
    groups = _sums(touched)
    total = F.sum("c").over(Window.partitionBy("dataset_id", "metric_key", "period"))
    k = F.col("metric_key")
    value = (
        F.when(k.isin(0, 8, 9), to_value(F.col("s")))
        .when(k.isin(1, 2, 6, 11), to_value(F.col("c")))
        .when(k.isin(*AVERAGE_KEYS), ratio(F.col("s"), F.col("c")))
        .when(k.isin(*SHARE_KEYS), ratio(F.col("c"), total))
    )
    fresh = groups.select(*SLICE_KEY, value.alias("value")).filter(F.col("value").isNotNull())
    kept = prior_finals.join(keys, _slice_match(prior_finals, keys), "left_anti")
    return kept.select(*FINAL_COLUMNS).unionByName(fresh.select(*FINAL_COLUMNS))


def upsert_metric_values(current: DataFrame, supplied: DataFrame) -> DataFrame:
    """Merge supplied metric values into final rows; per slice the newest value wins.

    Both inputs hold ``dataset_id, metric_key, bucket, period, value, updated_at``. Slices
    are matched with null-safe bucket and month, as the unique key of the final table is
    meant. On equal times a supplied value wins over the current one. One aggregation by
    slice keeps the newest row (``max_by``), so no slice is ever collected as a list.
    """
    cols = FINAL_COLUMNS + ["updated_at"]
    tagged = current.select(*cols, F.lit(0).alias("source")).unionByName(
        supplied.select(*cols, F.lit(1).alias("source"))
    )
    newest = tagged.groupBy(*SLICE_KEY).agg(
        F.max_by(F.struct("value", "updated_at"), F.struct("updated_at", "source")).alias("row")
    )
    return newest.select(*SLICE_KEY, F.col("row.value").alias("value"), F.col("row.updated_at").alias("updated_at"))
