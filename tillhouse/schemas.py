"""Explicit schemas for the feeds, topics and dimensions. The library never relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(26, 2)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema in which every field is a string."""
    return StructType([StructField(name, STRING) for name in names])


MESSAGE_SCHEMA = build_schema(seq=LONG, received_at=TimestampType(), payload=STRING)

RULE_SCHEMA = build_string_schema(
    "source_table",
    "operate_type",
    "sink_type",
    "sink_table",
    "sink_columns",
    "sink_pk",
    "sink_extend",
)

DISPLAY_SCHEMA = build_schema(item=STRING, pos=INT)

PAGE_LOG_SCHEMA = build_schema(
    seq=LONG,
    common=build_string_schema("mid", "vc", "ch", "ar", "is_new", "uid"),
    page=build_schema(
        page_id=STRING, last_page_id=STRING, during_time=LONG, item=STRING
    ),
    displays=ArrayType(DISPLAY_SCHEMA),
    ts=LONG,
)

# "feight_fee" is the freight fee; the misspelling matches the source database.
ORDER_SCHEMA = build_schema(
    id=LONG,
    province_id=LONG,
    order_status=STRING,
    user_id=LONG,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    expire_time=STRING,
    create_time=STRING,
    operate_time=STRING,
)

ORDER_LINE_SCHEMA = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=STRING,
    create_time=STRING,
    split_total_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
)

PAYMENT_SCHEMA = build_schema(
    id=LONG,
    order_id=LONG,
    user_id=LONG,
    total_amount=MONEY,
    subject=STRING,
    payment_type=STRING,
    create_time=STRING,
    callback_time=STRING,
)

ORDER_WIDE_SCHEMA = build_schema(
    detail_id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=STRING,
    province_id=LONG,
    order_status=STRING,
    user_id=LONG,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    split_total_amount=MONEY,
    expire_time=STRING,
    create_time=STRING,
    operate_time=STRING,
    create_date=STRING,
    create_hour=STRING,
    province_name=STRING,
    province_area_code=STRING,
    province_iso_code=STRING,
    province_3166_2_code=STRING,
    user_age=INT,
    user_gender=STRING,
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    tm_name=STRING,
    category3_name=STRING,
)

# Payment fields followed by the wide order fields. Of the order's five time columns, only create_time is kept.
PAYMENT_WIDE_SCHEMA = build_schema(
    payment_id=LONG,
    subject=STRING,
    payment_type=STRING,
    payment_create_time=STRING,
    callback_time=STRING,
    **{
        (
            "order_create_time" if field.name == "create_time" else field.name
        ): field.dataType
        for field in ORDER_WIDE_SCHEMA
        if field.name
        not in ("expire_time", "operate_time", "create_date", "create_hour")
    },
)

DIMENSION_SCHEMAS = {
    "dim_user_info": build_string_schema("id", "birthday", "gender"),
    "dim_sku_info": build_string_schema(
        "id", "sku_name", "category3_id", "spu_id", "tm_id"
    ),
    "dim_base_province": build_string_schema(
        "id", "name", "area_code", "iso_code", "iso_3166_2"
    ),
    "dim_base_category3": build_string_schema("id", "name"),
    "dim_base_trademark": build_string_schema("id", "tm_name"),
}

TABLE_SCHEMAS = {
    "ods_base_log": MESSAGE_SCHEMA,
    "ods_base_db_m": MESSAGE_SCHEMA,
    "table_process": RULE_SCHEMA,
    "dwd_page_log": PAGE_LOG_SCHEMA,
    "dwd_order_info": ORDER_SCHEMA,
    "dwd_order_detail": ORDER_LINE_SCHEMA,
    "dwd_payment_info": PAYMENT_SCHEMA,
    **DIMENSION_SCHEMAS,
}
