"""Stored rows -> typed order rows through each batch's column mapping.

Each stored row is a JSON text whose keys are the raw CSV headers. The JSON is parsed once
per row into a ``map<string,string>``; each read field is then a map lookup under the
column its batch maps to that field. The per-batch lookup rows are joined to the rows by a hash
join on ``batch_id``, so that a task holds lookup rows but no stored rows in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import normalize as N
from tessera.functions.sanitize import sanitize_column_name
from tessera.operators.mapping import lookup_column, mapping_lookup
from tessera.schema import ACTIVE_STATUSES, AMOUNT_TYPE, NORMALIZED_COLUMNS, PERSONAL_FIELDS, READ_FIELDS
from tessera.sources.tables import join_batches, spread

ROW_MAP_TYPE = "map<string,string>"


def parse_row_json(row_json: Column) -> Column:
    """JSON object text -> map from key to text; JSON null stays a null value."""
    return F.from_json(row_json, ROW_MAP_TYPE)


def active_batches(upload_batches: DataFrame, statuses=ACTIVE_STATUSES) -> DataFrame:
    """``batch_id, dataset_id`` of the batches whose rows feed the metrics."""
    return upload_batches.filter(F.col("status").isin(*statuses)).select("batch_id", "dataset_id")


def raw_field_values(
    upload_rows: DataFrame,
    batches: DataFrame,
    column_mappings: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of the given batches with the raw text of each read field.

    Output: ``row_id, dataset_id, batch_id, has_customer_mapping`` plus ``raw_<field>`` and
    ``<field>_col`` for each read field. An unmapped field, an absent key and a JSON null
    all give a null raw value. Keys are matched exactly (case-sensitive). Columns named in
    ``carry`` are passed through from ``upload_rows``.
    """
    plan = batches.join(mapping_lookup(column_mappings), "batch_id", "left")
    rows = join_batches(spread(upload_rows.select("row_id", "batch_id", "row_json", *carry)), plan)
    # The JSON is parsed once into its own column: Spark keeps a costly expression that is
    # used several times in a separate projection instead of repeating it per use.
    parsed = rows.withColumn("values", parse_row_json(F.col("row_json"))).drop("row_json")
    values = F.col("values")
    raw = [
        F.when(
            F.col(lookup_column(code)).isNotNull(),
            F.try_element_at(values, F.col(lookup_column(code))),
        ).alias(f"raw_{name}")
        for code, name in READ_FIELDS.items()
    ]
    return parsed.select(
        "row_id",
        "dataset_id",
        "batch_id",
        F.coalesce(F.col("has_customer_mapping"), F.lit(False)).alias("has_customer_mapping"),
        *[lookup_column(code) for code in READ_FIELDS],
        *raw,
        *carry,
    )


def _typed(raw: DataFrame, legacy: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    r = F.col
    order_date = N.safe_date(r("raw_order_date"), bounded=not legacy)
    age = N.loose_age(r("raw_age")) if legacy else N.safe_age(r("raw_age"))
    region = N.empty_to_null(r("raw_region"))
    if not legacy:
        region = N.clean_region(region)
    typed = raw.select(
        "row_id",
        "dataset_id",
        "batch_id",
        "has_customer_mapping",
        order_date.alias("order_date"),
        N.safe_amount(r("raw_order_amount")).cast(AMOUNT_TYPE).alias("order_amount"),
        N.lower_or_null(r("raw_gender")).alias("gender"),
        age.alias("age"),
        region.alias("region"),
        N.empty_to_null(r("raw_product_category")).alias("product_category"),
        N.empty_to_null(r("raw_customer_id")).alias("customer_id"),
        N.empty_to_null(r("raw_order_id")).alias("order_id"),
        N.lower_or_null(r("raw_order_status")).alias("order_status"),
        *keep,
    )
    return typed.withColumn(
        "period_month", N.month_period(F.col("order_date"), sentinel=not legacy)
    ).withColumn("age_bucket", N.age_band(F.col("age")))


def normalize_with_flags(
    upload_rows: DataFrame,
    upload_batches: DataFrame,
    column_mappings: DataFrame,
    legacy: bool = False,
    statuses=ACTIVE_STATUSES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Normalised rows plus ``has_customer_mapping``, the input of stage one.

    Columns named in ``carry`` are passed through from ``upload_rows``.
    """
    batches = active_batches(upload_batches, statuses)
    raw = raw_field_values(upload_rows, batches, column_mappings, carry)
    return _typed(raw, legacy, keep=carry)


def normalize_batches(
    upload_rows: DataFrame, batches: DataFrame, column_mappings: DataFrame
) -> DataFrame:
    """Normalised rows (with ``has_customer_mapping``) of the given ``batch_id, dataset_id`` rows."""
    return _typed(raw_field_values(upload_rows, batches, column_mappings), legacy=False)


def normalize_rows(
    upload_rows: DataFrame,
    upload_batches: DataFrame,
    column_mappings: DataFrame,
    legacy: bool = False,
) -> DataFrame:
    """One typed order row per stored row of an active (Mapped or Succeeded) batch.

    Dates must be ``yyyy-MM-dd`` real dates in 1900..2100; amounts plain decimals; ages
    digits in 0..100; gender and status are lower-cased (not trimmed); regions without any
    letter are dropped; undated rows fall in the sentinel month 1900-01-01. ``legacy``
    selects the older rules: ages may be padded and unbounded, dates unbounded, regions
    kept as they are, and undated rows keep a null month.
    """
    return normalize_with_flags(upload_rows, upload_batches, column_mappings, legacy).select(
        *NORMALIZED_COLUMNS
    )


def parse_stored_rows(upload_rows: DataFrame, upload_batches: DataFrame) -> DataFrame:
    """Stored rows of known batches with their dataset and the JSON parsed into a map."""
    batches = upload_batches.select("batch_id", "dataset_id")
    return join_batches(upload_rows, batches).select(
        "row_id", "dataset_id", "batch_id", parse_row_json(F.col("row_json")).alias("values")
    )


def is_named(key: Column, names: str) -> Column:
    """Whether a stored key is among the lower-cased ``names``, as it is or after the cleaning of column names."""
    return F.array_contains(names, F.lower(key)) | F.array_contains(names, F.lower(sanitize_column_name(key)))


def mask_personal_fields(upload_rows: DataFrame, column_mappings: DataFrame) -> DataFrame:
    """Stored rows with null in place of names, emails, phones and birth dates.

    A key is personal if its batch maps it to one of these fields, ignoring case, either as it is
    or after the cleaning that column names get at upload. Other keys and texts stay as they are.
    Returns ``row_id, batch_id, created_at, values`` and ``masked``, the number of values removed.
    """
    personal = (
        column_mappings.filter(F.col("system_field").isin(*PERSONAL_FIELDS))
        .groupBy("batch_id")
        .agg(F.collect_set(F.lower("source_column")).alias("personal"))
    )
    rows = join_batches(upload_rows, personal, "left").withColumn("stored", parse_row_json(F.col("row_json")))
    values = F.when(
        F.col("personal").isNotNull(), F.transform_values("stored", lambda k, v: F.when(~is_named(k, "personal"), v))
    ).otherwise(F.col("stored"))

    def present(column: str) -> Column:
        return F.coalesce(F.size(F.filter(F.map_values(column), lambda v: v.isNotNull())), F.lit(0))

    return rows.withColumn("values", values).select(
        "row_id", "batch_id", "created_at", "values", (present("stored") - present("values")).cast("int").alias("masked")
    )


def normalization_quality(
    upload_rows: DataFrame,
    upload_batches: DataFrame,
    column_mappings: DataFrame,
    batch_columns: DataFrame,
) -> DataFrame:
    """Per batch and mapped read field: raw values present versus values that survived.

    ``typed_number_rejected`` counts rejections in columns the upload profile typed as
    numbers, the case where the profile and the normaliser disagree (e.g. '1,234').
    One pass over the rows: each row is unpivoted into one entry per mapped field and
    the entries are counted in a single aggregation.
    """
    raw = raw_field_values(upload_rows, active_batches(upload_batches), column_mappings)
    keep = tuple(lookup_column(code) for code in READ_FIELDS) + tuple(
        f"raw_{name}" for name in READ_FIELDS.values()
    )
    both = _typed(raw, legacy=False, keep=keep)
    entries = F.array(
        *[
            F.struct(
                F.lit(code).alias("system_field"),
                F.col(lookup_column(code)).alias("source_column"),
                (F.col(f"raw_{name}").isNotNull() & (F.col(f"raw_{name}") != "")).alias("present"),
                F.col(name).isNotNull().alias("parsed"),
            )
            for code, name in READ_FIELDS.items()
        ]
    )
    exploded = both.select("batch_id", F.explode(entries).alias("e")).filter(
        F.col("e.source_column").isNotNull()
    )
    counted = exploded.groupBy("batch_id", "e.system_field").agg(
        F.count_if(F.col("e.present")).alias("raw_present"),
        F.count_if(F.col("e.parsed")).alias("parsed"),
    )
    # Every mapped field of every active batch has a row, also where the batch has no stored rows.
    mapped = F.array(*[F.struct(F.lit(c).alias("system_field"), F.col(lookup_column(c)).alias("source_column")) for c in READ_FIELDS])
    plan = mapping_lookup(column_mappings).join(active_batches(upload_batches), "batch_id", "left_semi")
    plan = plan.select("batch_id", F.inline(mapped)).filter("source_column is not null")
    counts = plan.join(counted, ["batch_id", "system_field"], "left").fillna(0, ["raw_present", "parsed"])
    profile = batch_columns.groupBy("batch_id", "source_name").agg(
        F.min("data_type").alias("profiled_type")
    )
    out = counts.join(
        profile,
        (counts.batch_id == profile.batch_id) & (counts.source_column == profile.source_name),
        "left",
    ).select(
        counts.batch_id,
        F.col("system_field").cast("int").alias("system_field"),
        "source_column",
        "raw_present",
        "parsed",
        (F.col("raw_present") - F.col("parsed")).alias("rejected"),
        "profiled_type",
    )
    return out.withColumn(
        "typed_number_rejected",
        F.when(F.col("profiled_type") == "number", F.col("rejected")).otherwise(F.lit(0).cast("long")),
    )


def mapping_key_drift(column_mappings: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Per mapping row: how many stored rows of its batch carry its column as a JSON key.

    Each row's keys are read once (``json_object_keys``) and exploded into exact keys,
    lower-cased keys (each counted once per row) and one row marker; one aggregation counts
    them per (batch, kind, key), and each mapping probes the three kinds with one join.
    """
    keys = F.coalesce(F.array_distinct(F.json_object_keys("row_json")), F.array().cast("array<string>"))

    def tagged(kind: int, values):
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("key")))

    entries = F.concat(
        tagged(0, keys),
        tagged(1, F.array_distinct(F.transform(keys, F.lower))),
        F.array(F.struct(F.lit(2).alias("kind"), F.lit(None).cast("string").alias("key"))),
    )
    counts = (
        spread(upload_rows.select("batch_id", "row_json"))
        .select("batch_id", F.explode(entries).alias("e"))
        .groupBy("batch_id", F.col("e.kind").alias("kind"), F.col("e.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    probes = column_mappings.select(
        "mapping_id",
        "batch_id",
        "source_column",
        "system_field",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("kind"), F.col("source_column").alias("key")),
                F.struct(F.lit(1).alias("kind"), F.lower("source_column").alias("key")),
                F.struct(F.lit(2).alias("kind"), F.lit(None).cast("string").alias("key")),
            )
        ).alias("p"),
    ).select("mapping_id", "batch_id", "source_column", "system_field", "p.kind", "p.key")
    matched = probes.join(
        counts,
        (probes.batch_id == counts.batch_id) & (probes.kind == counts.kind) & probes.key.eqNullSafe(counts.key),
        "left",
    )

    def count_of(kind: int):
        return F.coalesce(F.sum(F.when(probes.kind == kind, counts.n)), F.lit(0)).cast("long")

    out = matched.groupBy("mapping_id", probes.batch_id, "source_column", "system_field").agg(
        count_of(2).alias("rows"), count_of(0).alias("rows_with_key"), count_of(1).alias("rows_with_key_ignoring_case")
    )
    return out.select(
        "mapping_id",
        "batch_id",
        "source_column",
        "system_field",
        "rows",
        "rows_with_key",
        "rows_with_key_ignoring_case",
        ((F.col("rows") > 0) & (F.col("rows_with_key") == 0)).alias("drifted"),
    )
