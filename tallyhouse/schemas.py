"""Explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

LOAD_TS = "_load_ts"
SOURCE_FILE = "_source_file"


def table_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The CSV columns of each feed, in file order. The "lenght" typo comes from the product export.
FEED_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "products": (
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
    "payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}


def bronze_name(feed: str) -> str:
    """Return the bronze table name for a feed."""
    return f"raw_{feed}"


BRONZE = {
    bronze_name(feed): table_schema(
        **dict.fromkeys(columns, STRING), **{LOAD_TS: TIMESTAMP}
    )
    for feed, columns in FEED_COLUMNS.items()
}

SILVER = {
    "fact_orders": table_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        purchase_ts=TIMESTAMP,
        approved_ts=TIMESTAMP,
        delivered_ts=TIMESTAMP,
        estimated_delivery_ts=TIMESTAMP,
        delivery_delay_days=DOUBLE,
        is_late=BOOLEAN,
        dw_load_ts=TIMESTAMP,
    ),
    "fact_order_items": table_schema(
        order_id=STRING,
        order_item_id=LONG,
        product_id=STRING,
        seller_id=STRING,
        price=DOUBLE,
        freight_value=DOUBLE,
        total_value=DOUBLE,
        dw_load_ts=TIMESTAMP,
    ),
    "fact_payments": table_schema(
        order_id=STRING,
        payment_sequential=LONG,
        payment_type=STRING,
        payment_installments=LONG,
        payment_value=DOUBLE,
        dw_load_ts=TIMESTAMP,
    ),
    "fact_reviews": table_schema(
        review_id=STRING,
        order_id=STRING,
        review_score=LONG,
        has_comment=BOOLEAN,
        review_creation_ts=TIMESTAMP,
        dw_load_ts=TIMESTAMP,
    ),
    "dim_customers": table_schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        zip_code_prefix=STRING,
        city=STRING,
        state=STRING,
        is_current=BOOLEAN,
        dw_start_ts=TIMESTAMP,
        dw_end_ts=TIMESTAMP,
    ),
    "dim_products": table_schema(
        product_id=STRING,
        category_name_pt=STRING,
        category_name_en=STRING,
        weight_g=DOUBLE,
        length_cm=DOUBLE,
        height_cm=DOUBLE,
        width_cm=DOUBLE,
        volume_cm3=DOUBLE,
        dw_load_ts=TIMESTAMP,
    ),
}

GOLD = {
    "rpt_daily_revenue": table_schema(
        order_date=TIMESTAMP,
        total_orders=LONG,
        unique_customers=LONG,
        gross_revenue=DOUBLE,
        aov=DOUBLE,
        late_delivery_pct=DOUBLE,
    ),
    "rpt_product_performance": table_schema(
        product_id=STRING,
        category_name_en=STRING,
        total_orders=LONG,
        total_revenue=DOUBLE,
        avg_price=DOUBLE,
        avg_review_score=DOUBLE,
        review_count=LONG,
    ),
    "rpt_customer_segments": table_schema(
        customer_id=STRING,
        city=STRING,
        state=STRING,
        frequency=LONG,
        monetary=DOUBLE,
        recency_days=LONG,
        segment=STRING,
    ),
    "rpt_payment_analysis": table_schema(
        payment_type=STRING,
        order_count=LONG,
        total_value=DOUBLE,
        avg_installments=DOUBLE,
        avg_payment=DOUBLE,
    ),
    "rpt_seller_performance": table_schema(
        seller_id=STRING,
        seller_city=STRING,
        seller_state=STRING,
        orders_fulfilled=LONG,
        total_revenue=DOUBLE,
        avg_review=DOUBLE,
        late_deliveries=LONG,
    ),
}

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


def _fields_without_load_ts(table: str) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in SILVER[table]
        if field.name != "dw_load_ts"
    }


# Tables with one row per key. ``load_ts`` is the bronze load timestamp of the retained row.
CURRENT_ORDERS = table_schema(
    **_fields_without_load_ts("fact_orders"), load_ts=TIMESTAMP
)
CURRENT_REVIEWS = table_schema(
    **_fields_without_load_ts("fact_reviews"), load_ts=TIMESTAMP, times_sent=LONG
)
UNPAID_ORDERS = table_schema(
    order_id=STRING, purchase_ts=TIMESTAMP, first_payment_ts=TIMESTAMP
)

TASK_RUNS = table_schema(
    name=STRING,
    state=STRING,
    scheduled_time=TIMESTAMP,
    completed_time=TIMESTAMP,
    error_message=STRING,
)
TABLE_AUDITS = table_schema(
    name=STRING, completed_time=TIMESTAMP, row_count=LONG, control_total=DOUBLE
)

LANDING_RECORDS = table_schema(
    file_path=STRING, record_no=LONG, record_text=STRING, landed_at=TIMESTAMP
)
