"""Schema definitions for all inputs. Timestamps are in UTC and stored without a time zone."""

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
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
DISTANCE = DecimalType(10, 3)

# A message is identified by its topic, partition and offset, not by its payload.
PARTITION = ["topic", "partition_no"]
OFFSET_KEY = [*PARTITION, "offset_no"]
# Reversed for grouping and joining: Spark sorts fastest with a high-cardinality leading column.
OFFSET_KEY_REVERSED = OFFSET_KEY[::-1]
EVENT_FIELDS = ["event_ts", "truck_id", "event_type", "amount"]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


_TRANSPORT_FIELDS = dict(
    topic=STRING, partition_no=LONG, offset_no=LONG, create_time=LONG
)
_CHANGE_FIELDS = dict(change_seq=LONG, op=STRING, changed_at=TIMESTAMP_NTZ)
_ORDER_PLACEMENT_FIELDS = dict(
    order_id=STRING,
    truck_id=STRING,
    customer_id=STRING,
    order_ts=TIMESTAMP_NTZ,
    order_channel=STRING,
    order_status=STRING,
)
_ORDER_FIELDS = dict(
    **_ORDER_PLACEMENT_FIELDS,
    subtotal=MONEY,
    tax=MONEY,
    tip=MONEY,
    total=MONEY,
    payment_method=STRING,
)
_DELIVERY_FIELDS = dict(prep_time_min=INT, delivery_time_min=INT, distance_km=DISTANCE)
_REVIEW_FIELDS = dict(
    review_id=STRING,
    truck_id=STRING,
    customer_id=STRING,
    review_ts=TIMESTAMP_NTZ,
    rating=INT,
    review_text=STRING,
    source=STRING,
    useful_count=INT,
)

MESSAGE = columns(**_TRANSPORT_FIELDS, payload=STRING)
BRONZE = columns(record_content=VariantType(), record_metadata=VariantType())
READING = columns(
    event_ts=TIMESTAMP_NTZ,
    truck_id=STRING,
    event_type=STRING,
    amount=MONEY,
    **_TRANSPORT_FIELDS,
)
TRUCK_CHANGE = columns(
    truck_id=STRING, truck_name=STRING, change_kind=STRING, change_seq=LONG
)

# Operational database tables. The first column of each is its primary key.
OPERATIONAL_SCHEMAS = {
    "truck": columns(truck_id=STRING, truck_name=STRING),
    "menu_item": columns(menu_item_id=STRING, item_name=STRING, base_price=MONEY),
    "fleet_customer": columns(
        customer_id=STRING,
        full_name=STRING,
        email=STRING,
        phone=STRING,
        source_system=STRING,
        created_at=TIMESTAMP_NTZ,
        is_deleted=BOOLEAN,
    ),
    "order_header": columns(**_ORDER_FIELDS, is_deleted=BOOLEAN),
    "order_item": columns(
        order_item_id=STRING,
        order_id=STRING,
        menu_item_id=STRING,
        item_name_raw=STRING,
        qty=INT,
        unit_price=MONEY,
        line_total=MONEY,
    ),
    "delivery": columns(delivery_id=STRING, order_id=STRING, **_DELIVERY_FIELDS),
    "review": columns(**_REVIEW_FIELDS, is_deleted=BOOLEAN),
}

INPUT_SCHEMAS = {
    **OPERATIONAL_SCHEMAS,
    "telemetry_message": MESSAGE,
    "telemetry_reading": READING,
    "order_request": columns(
        request_id=LONG,
        **_ORDER_PLACEMENT_FIELDS,
        payment_method=STRING,
        order_lines=ArrayType(
            columns(order_item_id=STRING, menu_item_id=STRING, qty=INT)
        ),
        delivery_info=columns(delivery_id=STRING, **_DELIVERY_FIELDS),
    ),
    "order_change": columns(**_CHANGE_FIELDS, **_ORDER_FIELDS),
    "review_change": columns(**_CHANGE_FIELDS, **_REVIEW_FIELDS),
    "analyst_question": columns(question_id=LONG, question=STRING),
}
