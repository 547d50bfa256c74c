"""Catalogue queries over datasets, batches, profiled columns and mappings.

These tables grow with the number of uploads, not with stored rows, so their joins are
between modest tables; Spark broadcasts a side only when its measured size allows.
Lists nested in a row (a batch's columns, a user's datasets) are bounded by what one
upload or one user holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.schema import (
    FIELD_MAX,
    FIELD_MIN,
    FIELD_NONE,
    MAX_BATCHES_PER_DATASET,
    MAX_DATASETS_PER_USER,
    STATUSES,
)

COLUMN_ENTRY = "array<struct<source_name:string,data_type:string,is_nullable:boolean,system_field:string>>"
BATCH_FIELDS = [
    "batch_id",
    "dataset_id",
    "dataset_name",
    "owner_id",
    "source_filename",
    "total_rows",
    "status",
    "error_message",
    "created_at",
    "updated_at",
]


def columns_of_batches(batch_columns: DataFrame, column_mappings: DataFrame) -> DataFrame:
    """Per batch, its profiled columns with the mapped field code as text, sorted by name.

    A column mapped twice appears twice; the match on the name is exact.
    """
    cols = batch_columns.select("batch_id", "source_name", "data_type")
    maps = column_mappings.select(
        "batch_id",
        F.col("source_column").alias("source_name"),
        F.col("system_field").cast("string").alias("system_field"),
    )
    joined = cols.join(maps, ["batch_id", "source_name"], "left")
    entry = F.struct(
        F.col("source_name"),
        F.col("data_type"),
        F.lit(False).alias("is_nullable"),
        F.col("system_field"),
    )
    return joined.groupBy("batch_id").agg(F.sort_array(F.collect_list(entry)).alias("columns"))


def _batches_of_owned(upload_batches: DataFrame, datasets: DataFrame) -> DataFrame:
    owned = datasets.filter(F.col("owner_id").isNotNull()).select(
        "dataset_id", F.col("name").alias("dataset_name"), "owner_id"
    )
    return upload_batches.join(owned, "dataset_id")


def batch_details(
    upload_batches: DataFrame, datasets: DataFrame, batch_columns: DataFrame, column_mappings: DataFrame
) -> DataFrame:
    """Every batch of an owned dataset with its fields, dataset name, owner and columns."""
    batches = _batches_of_owned(upload_batches, datasets)
    cols = columns_of_batches(batch_columns, column_mappings)
    joined = batches.join(cols, "batch_id", "left")
    return joined.select(
        *BATCH_FIELDS, F.coalesce("columns", F.array().cast(COLUMN_ENTRY)).alias("columns")
    )


def upload_history(
    upload_batches: DataFrame,
    datasets: DataFrame,
    batch_columns: DataFrame,
    column_mappings: DataFrame,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Per owned dataset, its batches newest first, paged by ``offset`` and ``limit``.

    ``rank`` is the 1-based position before paging. The window sorts the batches of one
    dataset, a list bounded by the upload quota rather than by stored rows.
    """
    batches = _batches_of_owned(upload_batches, datasets)
    order = Window.partitionBy("dataset_id").orderBy(F.desc("created_at"), F.desc("batch_id"))
    ranked = batches.withColumn("rank", F.row_number().over(order).cast("int"))
    page = ranked.filter((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
    cols = columns_of_batches(batch_columns, column_mappings)
    joined = page.join(cols, "batch_id", "left")
    return joined.select(
        *BATCH_FIELDS,
        F.coalesce("columns", F.array().cast(COLUMN_ENTRY)).alias("columns"),
        "rank",
    )


def columns_with_mappings(
    batch_columns: DataFrame, column_mappings: DataFrame, system_fields: DataFrame
) -> DataFrame:
    """Every profiled column with the field it is mapped to (exact name match), if any."""
    maps = column_mappings.select(
        "batch_id", F.col("source_column").alias("source_name"), "system_field"
    )
    names = system_fields.select("system_field", F.col("name").alias("system_field_name"))
    joined = batch_columns.join(maps, ["batch_id", "source_name"], "left").join(
        F.broadcast(names), "system_field", "left"
    )
    return joined.select(
        "column_id", "batch_id", "source_name", "data_type", "system_field", "system_field_name"
    )


def mapping_info(
    system_fields: DataFrame, column_mappings: DataFrame, upload_batches: DataFrame
) -> DataFrame:
    """For each batch and each field of ``system_fields`` but "none", the source columns mapped to it.

    The fields are few: they are gathered into one list, which every batch gets.
    """
    known = system_fields.filter(F.col("system_field") != FIELD_NONE)
    fields = known.agg(F.collect_list(F.struct("system_field", F.col("name").alias("field_name"))))
    per_batch = upload_batches.select("batch_id", fields.scalar().alias("fields")).select("batch_id", F.inline("fields"))
    mapped = column_mappings.groupBy("batch_id", "system_field").agg(
        F.sort_array(F.collect_list("source_column")).alias("mapped_columns")
    )
    return per_batch.join(mapped, ["batch_id", "system_field"], "left").select(
        "batch_id",
        F.col("system_field").cast("int"),
        "field_name",
        F.coalesce("mapped_columns", F.array().cast("array<string>")).alias("mapped_columns"),
    )


def datasets_by_user(accounts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each user's dataset ids, ascending, with their count."""
    owned = datasets.filter(F.col("owner_id").isNotNull()).groupBy(
        F.col("owner_id").alias("user_id")
    ).agg(F.sort_array(F.collect_list("dataset_id")).alias("dataset_ids"))
    users = accounts.select("user_id").distinct()
    joined = users.join(owned, "user_id", "left")
    ids = F.coalesce("dataset_ids", F.array().cast("array<bigint>"))
    return joined.select("user_id", ids.alias("dataset_ids"), F.size(ids).cast("long").alias("dataset_count"))


def batch_count_by_dataset(datasets: DataFrame, upload_batches: DataFrame) -> DataFrame:
    """Batches per dataset in total and by status (zero when none)."""
    counts = upload_batches.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in STATUSES],
    )
    joined = datasets.select("dataset_id").join(counts, "dataset_id", "left")
    cols = ["total"] + [s.lower() for s in STATUSES]
    return joined.select(
        "dataset_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def mapped_fields_by_dataset(upload_batches: DataFrame, column_mappings: DataFrame) -> DataFrame:
    """Distinct system fields mapped in any batch of a dataset, ascending."""
    joined = column_mappings.select("batch_id", "system_field").join(
        upload_batches.select("batch_id", "dataset_id"), "batch_id"
    )
    return joined.groupBy("dataset_id").agg(
        F.sort_array(F.collect_set("system_field")).alias("fields")
    )


def quota_report(datasets: DataFrame, upload_batches: DataFrame) -> DataFrame:
    """Users at or above the dataset limit and datasets at or above the batch limit."""
    users = (
        datasets.filter(F.col("owner_id").isNotNull())
        .groupBy(F.col("owner_id").alias("subject_id"))
        .agg(F.count(F.lit(1)).alias("used"))
        .filter(F.col("used") >= MAX_DATASETS_PER_USER)
        .select(F.lit("user_datasets").alias("kind"), "subject_id", "used",
                F.lit(MAX_DATASETS_PER_USER).alias("limit_value"))
    )
    sets = (
        upload_batches.groupBy(F.col("dataset_id").alias("subject_id"))
        .agg(F.count(F.lit(1)).alias("used"))
        .filter(F.col("used") >= MAX_BATCHES_PER_DATASET)
        .select(F.lit("dataset_batches").alias("kind"), "subject_id", "used",
                F.lit(MAX_BATCHES_PER_DATASET).alias("limit_value"))
    )
    both = users.unionByName(sets)
    return both.select(
        "kind",
        "subject_id",
        F.col("used").cast("long"),
        F.col("limit_value").cast("int"),
        (F.col("used") > F.col("limit_value")).alias("over"),
    )


def repair_orphan_owners(datasets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Datasets whose owner account no longer exists lose their owner (``changed`` marks them).

    ``updated_at`` of a changed row becomes the time of the repair.
    """
    users = accounts.select(F.col("user_id").alias("owner_id")).distinct().withColumn("known", F.lit(True))
    joined = datasets.join(users, "owner_id", "left")
    changed = F.col("owner_id").isNotNull() & F.col("known").isNull()
    return joined.select(
        "dataset_id",
        "name",
        F.when(changed, F.lit(None).cast("bigint")).otherwise(F.col("owner_id")).alias("owner_id"),
        "created_at",
        F.when(changed, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
        changed.alias("changed"),
    )


def catalogue_integrity_checks(
    datasets: DataFrame,
    upload_batches: DataFrame,
    batch_columns: DataFrame,
    column_mappings: DataFrame,
    upload_rows: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """One row per violation of the catalogue's keys and rules: (kind, table_name, id)."""

    def rows(df: DataFrame, kind: str, table: str, id_col: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.lit(table).alias("table_name"), F.col(id_col).alias("id"))

    batch_ids = upload_batches.select("batch_id").distinct()
    checks = [
        rows(upload_batches.join(datasets.select("dataset_id"), "dataset_id", "left_anti"),
             "orphan", "upload_batches", "batch_id"),
        rows(batch_columns.join(batch_ids, "batch_id", "left_anti"), "orphan", "batch_columns", "column_id"),
        rows(column_mappings.join(batch_ids, "batch_id", "left_anti"), "orphan", "column_mappings", "mapping_id"),
        rows(upload_rows.select("row_id", "batch_id").join(batch_ids, "batch_id", "left_anti"),
             "orphan", "upload_rows", "row_id"),
        rows(datasets.filter(F.col("owner_id").isNotNull()).join(
            accounts.select(F.col("user_id").alias("owner_id")).distinct(), "owner_id", "left_anti"),
             "orphan", "datasets", "dataset_id"),
        rows(batch_columns.groupBy("batch_id", "source_name").count().filter("count > 1")
             .select("batch_id").distinct(), "duplicate_column", "batch_columns", "batch_id"),
        rows(column_mappings.groupBy("batch_id", "source_column").count().filter("count > 1")
             .select("batch_id")
             .unionByName(column_mappings.groupBy("batch_id", "system_field").count()
                          .filter("count > 1").select("batch_id"))
             .distinct(), "duplicate_mapping", "column_mappings", "batch_id"),
        rows(column_mappings.join(
            batch_columns.select("batch_id", F.col("source_name").alias("source_column")).distinct(),
            ["batch_id", "source_column"], "left_anti"),
             "mapping_without_column", "column_mappings", "mapping_id"),
        rows(upload_batches.filter(~F.col("status").isin(*STATUSES) | F.col("status").isNull()),
             "bad_status", "upload_batches", "batch_id"),
    ]
    out = checks[0]
    for df in checks[1:]:
        out = out.unionByName(df)
    return out.distinct()


def validate_mapping_requests(
    mapping_requests: DataFrame, upload_batches: DataFrame, batch_columns: DataFrame
) -> DataFrame:
    """The first rule each mapping request breaks, or null.

    Rules in order: 'empty', 'unknown_batch', 'unknown_column' (names compared ignoring
    case; '' never matches), 'duplicate_column' (ignoring case), 'duplicate_field' (other
    than -1), 'undefined_field' (outside -1..12). Entries are exploded once, checked against
    the batch's column names with one left join, and folded back per request.
    """
    req = mapping_requests.select("request_id", "batch_id", "mappings")
    entries = req.select(
        "request_id", "batch_id", F.explode_outer("mappings").alias("m")
    ).select(
        "request_id",
        "batch_id",
        F.col("m.source_column").alias("source_column"),
        F.col("m.system_field").alias("system_field"),
        F.col("m").isNotNull().alias("is_entry"),
    )
    names = batch_columns.select("batch_id", F.lower("source_name").alias("name_key")).distinct()
    checked = entries.join(
        names,
        (entries.batch_id == names.batch_id) & (F.lower(entries.source_column) == names.name_key),
        "left",
    ).select(
        entries.request_id,
        entries.source_column,
        entries.system_field,
        entries.is_entry,
        (names.name_key.isNull() | (entries.source_column == "")).alias("unknown"),
    )
    lowered = F.lower(F.col("source_column"))
    field = F.col("system_field")
    per_request = checked.groupBy("request_id").agg(
        F.count_if(F.col("is_entry")).alias("entries"),
        F.count_if(F.col("is_entry") & F.col("unknown")).alias("unknown_columns"),
        F.count(F.when(F.col("is_entry"), lowered)).alias("named"),
        F.count_distinct(F.when(F.col("is_entry"), lowered)).alias("distinct_named"),
        F.count(F.when(F.col("is_entry") & (field != FIELD_NONE), field)).alias("fields"),
        F.count_distinct(F.when(F.col("is_entry") & (field != FIELD_NONE), field)).alias("distinct_fields"),
        F.count_if(F.col("is_entry") & (field.isNull() | (field < FIELD_MIN) | (field > FIELD_MAX))).alias("undefined"),
    )
    known_batch = upload_batches.select("batch_id").distinct().withColumn("batch_known", F.lit(True))
    joined = req.select("request_id", "batch_id").join(per_request, "request_id", "left").join(
        known_batch, "batch_id", "left"
    )
    error = (
        F.when(F.coalesce(F.col("entries"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("batch_known").isNull(), F.lit("unknown_batch"))
        .when(F.col("unknown_columns") > 0, F.lit("unknown_column"))
        .when(F.col("named") > F.col("distinct_named"), F.lit("duplicate_column"))
        .when(F.col("fields") > F.col("distinct_fields"), F.lit("duplicate_field"))
        .when(F.col("undefined") > 0, F.lit("undefined_field"))
    )
    return joined.select("request_id", "batch_id", error.alias("error"))


def accepted_mappings(mapping_requests: DataFrame, validation: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mapping rows of each batch's newest accepted request, and the ``batch_id`` of those batches.

    Entries whose field is -1 or whose column is '' give no row.
    """
    accepted = mapping_requests.join(
        validation.filter(F.col("error").isNull()).select("request_id"), "request_id", "left_semi"
    )
    newest = accepted.groupBy("batch_id").agg(
        F.max_by("request_id", F.struct("submitted_at", "request_id")).alias("request_id")
    )
    chosen = accepted.join(newest, ["batch_id", "request_id"], "left_semi")
    rows = chosen.select("batch_id", F.explode("mappings").alias("m")).select(
        "batch_id",
        F.col("m.source_column").alias("source_column"),
        F.col("m.system_field").alias("system_field"),
    )
    kept = (F.col("system_field") != FIELD_NONE) & (F.col("source_column") != "")
    return rows.filter(kept).distinct(), newest.select("batch_id")


def accepted_mapping_table(
    mapping_requests: DataFrame, validation: DataFrame, column_mappings: DataFrame
) -> DataFrame:
    """The mapping table once accepted requests have replaced the mappings of their batches."""
    rows, replaced = accepted_mappings(mapping_requests, validation)
    kept = column_mappings.join(replaced, "batch_id", "left_anti")
    return kept.select(*rows.columns).unionByName(rows).distinct()


def upsert_columns(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Profiled columns after an upload re-profiles a batch: newest row per (batch, name).

    Both inputs have the ``batch_columns`` layout; ``incoming`` wins on equal update times.
    One aggregation keeps the newest row per key with ``max_by``.
    """
    cols = current.columns
    tagged = current.select(*cols, F.lit(0).alias("source")).unionByName(
        incoming.select(*cols, F.lit(1).alias("source"))
    )
    newest = tagged.groupBy("batch_id", "source_name").agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "source")).alias("row")
    )
    return newest.select("row.*")


def batch_size_drift(upload_batches: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Per batch, the row count reported at upload, the rows stored, and stored minus reported."""
    stored = upload_rows.groupBy("batch_id").agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0))
    return upload_batches.join(stored, "batch_id", "left").select(
        "batch_id", "dataset_id", "total_rows", n.alias("stored_rows"), (n - F.col("total_rows")).alias("difference")
    )


def metric_freshness(datasets: DataFrame, upload_batches: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Per dataset, its batches' newest update and newest stored row, and whether the row is later."""
    newest = upload_rows.groupBy("batch_id").agg(F.max("created_at").alias("row_at"))
    times = (
        upload_batches.join(newest, "batch_id", "left")
        .groupBy("dataset_id")
        .agg(F.max("updated_at").alias("newest_batch_update"), F.max("row_at").alias("newest_row"))
    )
    lagging = F.coalesce(F.col("newest_row") > F.col("newest_batch_update"), F.lit(False))
    return datasets.join(times, "dataset_id", "left").select(
        "dataset_id", "newest_batch_update", "newest_row", lagging.alias("lagging")
    )


def suggest_mappings(upload_batches: DataFrame, batch_columns: DataFrame, column_mappings: DataFrame) -> DataFrame:
    """Suggest a system field for each column of the Pending batches, by how its name was mapped before.

    A column asks for the field that columns of its name (ignoring case) were mapped to most
    often. Where several columns of a batch ask for the same field, the one with most votes gets
    it, then the first by name and id; the others get none.
    """
    votes = (
        column_mappings.filter(F.col("system_field").between(0, 12))
        .groupBy(F.lower("source_column").alias("name"), "system_field")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    best = votes.groupBy("name").agg(F.max(F.struct("votes", -F.col("system_field"), "system_field")).alias("best"))
    pending = upload_batches.filter(F.col("status") == "Pending").select("batch_id")
    asked = (
        batch_columns.join(pending, "batch_id", "left_semi")
        .join(best, F.lower("source_name") == F.col("name"), "left")
        .select("column_id", "batch_id", "source_name", "best.system_field", "best.votes")
    )
    order = Window.partitionBy("batch_id", "system_field").orderBy(F.desc("votes"), "source_name", "column_id")
    wins = (F.row_number().over(order) == 1) & F.col("system_field").isNotNull()
    return asked.withColumn("wins", wins).select(
        "column_id",
        "batch_id",
        "source_name",
        F.when(F.col("wins"), F.col("system_field")).alias("suggested_field"),
        F.when(F.col("wins"), F.col("votes")).otherwise(F.lit(0)).cast("long").alias("votes"),
    )


def decide_dataset_requests(requests: DataFrame) -> DataFrame:
    """``requests`` (request_id, user_id, name, requested_at) with ``accepted`` and ``reason``.

    Blank names and impossible users are refused and use up no quota; each user gets the first
    datasets asked for, up to the limit. Only those few rows per user are ranked in full.
    """
    refused = (
        F.when(F.coalesce(F.col("name"), F.lit("")).rlike(r"(?U)^\s*\z"), F.lit("blank_name"))
        .when(F.coalesce(F.col("user_id"), F.lit(0)) <= 0, F.lit("bad_user"))
    )
    first = Window.partitionBy("user_id").orderBy("requested_at", "request_id")
    within = (
        requests.filter(refused.isNull())
        .withColumn("place", F.row_number().over(first))
        .filter(F.col("place") <= MAX_DATASETS_PER_USER)
        .select("request_id", F.lit(True).alias("within"))
    )
    reason = F.coalesce(refused, F.when(F.col("within").isNull(), F.lit("quota")))
    decided = requests.join(within, "request_id", "left").withColumn("reason", reason)
    return decided.withColumn("accepted", F.col("reason").isNull()).drop("within")


def batch_status_history(status_log: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Each interval in which a batch kept a status, and the rows stored meanwhile.

    Neighbouring log entries with the same status are one interval, which lasts until the batch's next
    one begins. A batch's few starting times travel to its rows, so each row finds its interval without
    meeting the others.
    """
    in_order = Window.partitionBy("batch_id").orderBy("changed_at", "event_id")
    begins = ~F.col("status").eqNullSafe(F.lag("status").over(in_order))
    steps = status_log.withColumn("begins", begins.cast("int")).withColumn("step", F.sum("begins").over(in_order).cast("int"))
    intervals = steps.groupBy("batch_id", "step").agg(
        F.max("status").alias("status"), F.min("changed_at").alias("valid_from"), F.count("*").alias("entries")
    )
    starts = intervals.groupBy("batch_id").agg(F.collect_list("valid_from").alias("starts"))
    passed = F.size(F.filter("starts", lambda start: start <= F.col("created_at")))
    stored = upload_rows.select("batch_id", "created_at").join(starts, "batch_id").withColumn("step", passed)
    stored = stored.groupBy("batch_id", "step").agg(F.count("*").alias("stored"))
    until = F.lead("valid_from").over(Window.partitionBy("batch_id").orderBy("step"))
    return intervals.withColumn("valid_to", until).join(stored, ["batch_id", "step"], "left").select(
        "batch_id", "step", "status", "valid_from", "valid_to", "entries", F.coalesce("stored", F.lit(0)).alias("stored_rows")
    )


def suggest_column_corrections(
    mapping_requests: DataFrame, upload_batches: DataFrame, batch_columns: DataFrame
) -> DataFrame:
    """The closest column of its batch for each unknown column that a refused mapping request names.

    Closest is the name with the fewest characters to insert, delete or replace, ignoring case, then
    the smallest name. A name meets only the columns of its own batch, which has at most a hundred.
    """
    refused = validate_mapping_requests(mapping_requests, upload_batches, batch_columns).filter("error = 'unknown_column'")
    asked = mapping_requests.join(refused.select("request_id"), "request_id", "left_semi")
    asked = asked.select("request_id", "batch_id", F.explode("mappings.source_column").alias("source_column")).distinct()
    columns = batch_columns.select("batch_id", "source_name").distinct()
    edits = F.levenshtein(F.lower("source_column"), F.lower("source_name"))
    best = F.min(F.struct(edits.alias("edits"), "source_name")).alias("best")
    found = asked.filter("source_column <> ''").join(columns, "batch_id", "left").groupBy("request_id", "source_column", "batch_id").agg(best)
    unknown = F.coalesce(F.col("best.edits") > 0, F.lit(True))
    return found.filter(unknown).select(
        "request_id",
        "source_column",
        "batch_id",
        F.when(F.col("best.edits").isNotNull(), F.col("best.source_name")).alias("suggested_column"),
        "best.edits",
    )
