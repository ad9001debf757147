"""Column lists and planning constants shared by the operators.

Every constant here is a default; the operators take them as keyword
arguments so callers can change them per job.
"""

from __future__ import annotations

# The eight columns every analysis needs.
REQUIRED_COLUMNS = (
    "order_item_quantity",
    "order_date_dateorders",
    "category_name",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "order_status",
    "sales",
    "order_profit_per_order",
)

# Numeric columns that arrive as text and are read as doubles.
NUMERIC_COLUMNS = (
    "order_item_quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "sales",
    "order_profit_per_order",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_product_price",
    "order_item_profit_ratio",
    "order_item_total",
)

# Text columns whose surrounding whitespace is stripped and whose 'nan' is NULL.
TEXT_COLUMNS = (
    "order_date_dateorders",
    "category_name",
    "department_name",
    "product_name",
    "order_status",
    "shipping_mode",
    "customer_country",
    "order_country",
    "market",
)

# Columns that must never be negative; a negative value fails the load.
NON_NEGATIVE_COLUMNS = (
    "order_item_quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)

# Column order of the clean order-line fact table.
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date_dateorders",
    "order_date",
    "category_id",
    "category_name",
    "department_name",
    "product_card_id",
    "product_name",
    "order_item_quantity",
    "order_item_product_price",
    "order_item_discount_rate",
    "order_item_discount",
    "order_item_total",
    "sales",
    "order_profit_per_order",
    "order_item_profit_ratio",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "order_status",
    "shipping_mode",
    "customer_id",
    "customer_country",
    "order_country",
    "market",
    "ingested_at",
    "source_file",
)

# Column order of the clean later delivery (revised and new lines).
EXPORT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date_dateorders",
    "order_date",
    "category_name",
    "department_name",
    "product_name",
    "order_item_quantity",
    "sales",
    "order_profit_per_order",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "order_status",
    "shipping_mode",
    "market",
    "order_country",
    "extracted_at",
)

# Statuses whose lines are not demand.
EXCLUDED_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")

# Status of a finished delivery, used by the reliability figures.
COMPLETE_STATUS = "COMPLETE"

# Z value of the baseline 95% service level.
BASELINE_Z = 1.645

# Z value per service level, as the planning view lists them.
Z_BY_SERVICE_LEVEL = {"90%": 1.282, "95%": 1.645, "99%": 2.326}

# Forecast horizon in days and the short horizon of the summaries.
FORECAST_HORIZON_DAYS = 90
SHORT_HORIZON_DAYS = 30

# A series needs this many observed days to be forecast, and this span in
# days to fit yearly seasonality.
MIN_FORECAST_DAYS = 60
MIN_YEARLY_SPAN_DAYS = 365

# Null share above which a required column is flagged as a warning.
NULL_WARNING_PCT = 20.0

# Coefficient of variation above which a category is stocked with a buffer.
BUFFER_CV_THRESHOLD = 0.5

# Sort columns the policy view accepts.
POLICY_SORT_COLUMNS = ("rop", "safety_stock", "avg_daily_demand", "avg_lead_time", "category_name")

# Columns of a published policy, in file order.
POLICY_COLUMNS = (
    "category_name",
    "avg_daily_demand",
    "std_daily_demand",
    "avg_lead_time",
    "std_lead_time",
    "safety_stock",
    "cycle_stock",
    "rop",
)

# Schema of the raw order-line feed as delivered in extract files.
RAW_ORDER_LINES_DDL = (
    "order_item_id bigint, order_id bigint, order_date_dateorders string, category_id bigint, "
    "category_name string, department_name string, product_card_id bigint, product_name string, "
    "order_item_quantity string, order_item_product_price string, order_item_discount_rate string, "
    "order_item_discount string, order_item_total string, sales string, order_profit_per_order string, "
    "order_item_profit_ratio string, days_for_shipping_real string, days_for_shipment_scheduled string, "
    "order_status string, shipping_mode string, customer_id bigint, customer_country string, "
    "order_country string, market string, ingested_at timestamp_ntz, source_file string"
)
