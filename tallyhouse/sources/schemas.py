"""Explicit schemas for the source tables. Schema inference is never used.

Exported values remain strings until cleaning. Two typed metadata columns accompany them:
``row_no``, the row's position in its export and the tiebreaker for deduplication, and
``landed_at``, the time the row first arrived.
"""

# Header columns of the nine exports, with tables listed in extraction order.
EXPORT_COLUMNS = {
    "raw_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "raw_products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "raw_sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "raw_category_names": ("product_category_name", "product_category_name_english"),
    "raw_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
}

# Archived full snapshots have the same text columns as the current exports.
TEXT_COLUMNS = EXPORT_COLUMNS | {
    "past_customers": EXPORT_COLUMNS["raw_customers"],
    "past_products": EXPORT_COLUMNS["raw_products"],
}

_TRAILING_COLUMNS = {"past_customers": {"export_date": "date"}, "past_products": {}}

_LOAD_LOG_COLUMNS = {
    "log_id": "bigint",
    "table_name": "string",
    "last_loaded_at": "timestamp_ntz",
    "rows_loaded": "int",
    "status": "string",
    "run_started_at": "timestamp_ntz",
    "run_finished_at": "timestamp_ntz",
    "error_message": "string",
}


def column_types(table: str) -> dict[str, str]:
    """Return a source table's column names and Spark SQL types, in schema order."""
    if table == "load_log":
        return dict(_LOAD_LOG_COLUMNS)
    trailing_columns = _TRAILING_COLUMNS.get(table, {"landed_at": "timestamp_ntz"})
    return (
        {"row_no": "bigint"}
        | dict.fromkeys(TEXT_COLUMNS[table], "string")
        | trailing_columns
    )


def to_ddl(types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
