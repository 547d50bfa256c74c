"""Fixed codes and output types shared by every module."""

from __future__ import annotations

import datetime as dt

# System fields a source column can be mapped to (code -> name). -1 means "not mapped".
SYSTEM_FIELDS = {
    -1: "None",
    0: "Name",
    1: "Email",
    2: "Phone",
    3: "Gender",
    4: "BirthDate",
    5: "Age",
    6: "CustomerId",
    7: "OrderId",
    8: "OrderDate",
    9: "OrderAmount",
    10: "OrderStatus",
    11: "Region",
    12: "ProductCategory",
}
FIELD_NONE = -1
FIELD_MIN, FIELD_MAX = -1, 12

# The fields the metrics read, with the column name each gets in a normalised row.
READ_FIELDS = {
    3: "gender",
    5: "age",
    6: "customer_id",
    7: "order_id",
    8: "order_date",
    9: "order_amount",
    10: "order_status",
    11: "region",
    12: "product_category",
}
FIELD_CUSTOMER_ID = 6

# Metric keys (code -> name).
METRIC_KEYS = {
    0: "TotalRevenue",
    1: "TotalCustomers",
    2: "TotalOrders",
    3: "AvgOrderValue",
    4: "NewCustomers",
    5: "ReturningCustomers",
    6: "PendingOrders",
    7: "Regions",
    8: "ProductCategorySales",
    9: "MonthlyRevenueTrend",
    10: "RegionDistribution",
    11: "AgeDistribution",
    12: "GenderShare",
    13: "DataSummary",
}
TOTAL_REVENUE, TOTAL_CUSTOMERS, TOTAL_ORDERS, AVG_ORDER_VALUE = 0, 1, 2, 3
NEW_CUSTOMERS, RETURNING_CUSTOMERS, PENDING_ORDERS = 4, 5, 6
PRODUCT_CATEGORY_SALES, MONTHLY_REVENUE_TREND = 8, 9
REGION_DISTRIBUTION, AGE_DISTRIBUTION, GENDER_SHARE = 10, 11, 12

# How stage two merges each metric's partial rows.
SUM_KEYS = (TOTAL_REVENUE, MONTHLY_REVENUE_TREND)
COUNT_KEYS = (TOTAL_CUSTOMERS, TOTAL_ORDERS, PENDING_ORDERS, PRODUCT_CATEGORY_SALES, AGE_DISTRIBUTION)
AVERAGE_KEYS = (AVG_ORDER_VALUE,)
SHARE_KEYS = (REGION_DISTRIBUTION, GENDER_SHARE)

# Batch statuses, in lifecycle order.
STATUSES = ("Pending", "Mapped", "Processing", "Succeeded", "Failed")
PENDING, MAPPED, PROCESSING, SUCCEEDED, FAILED = STATUSES
# Batches whose rows feed the metrics.
ACTIVE_STATUSES = (MAPPED, SUCCEEDED)

# Month used for rows without a usable order date, and for metrics that have no month.
SENTINEL_MONTH = dt.date(1900, 1, 1)
# Range of order dates accepted by the normaliser.
DATE_MIN, DATE_MAX = dt.date(1900, 1, 1), dt.date(2100, 12, 31)

# Limits of the upload service.
MAX_DATASETS_PER_USER = 2
# Name, Email, Phone and BirthDate: what identifies a customer.
PERSONAL_FIELDS = (0, 1, 2, 4)
MAX_BATCHES_PER_DATASET = 5
MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_ROWS_PER_FILE = 100_000
MAX_COLUMNS_PER_FILE = 100
MAX_HEADER_LENGTH = 100
ETL_RETRIES = 3

# Output types.
AMOUNT_TYPE = "decimal(28,8)"
VALUE_TYPE = "decimal(20,4)"

PARTIAL_COLUMNS = ["dataset_id", "batch_id", "metric_key", "bucket", "period", "sum_value", "count_value"]
FINAL_COLUMNS = ["dataset_id", "metric_key", "bucket", "period", "value"]
NORMALIZED_COLUMNS = [
    "row_id",
    "dataset_id",
    "batch_id",
    "order_date",
    "order_amount",
    "gender",
    "age",
    "region",
    "product_category",
    "customer_id",
    "order_id",
    "order_status",
    "period_month",
    "age_bucket",
]

PARTIAL_SCHEMA = (
    "dataset_id bigint, batch_id bigint, metric_key int, bucket string, period date, "
    "sum_value decimal(20,4), count_value bigint"
)
FINAL_SCHEMA = "dataset_id bigint, metric_key int, bucket string, period date, value decimal(20,4)"
