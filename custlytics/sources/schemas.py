"""Declared schemas of the source tables.

Jobs read with these schemas rather than inferring them, so a file whose
columns drift fails at the scan instead of producing silently different types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, STRING, DATE = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TIMESTAMP = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "plans": _schema(("plan_id", INT), ("plan_name", STRING), ("price", T.DecimalType(7, 2))),
    "subscriptions": _schema(("customer_id", LONG), ("plan_id", INT), ("start_date", DATE)),
    "regions": _schema(("region_id", INT), ("region_name", STRING)),
    "customer_nodes": _schema(
        ("customer_id", LONG),
        ("region_id", INT),
        ("node_id", INT),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    "customer_transactions": _schema(
        ("customer_id", LONG), ("txn_date", DATE), ("txn_type", STRING), ("txn_amount", LONG)
    ),
    "weekly_sales": _schema(
        ("week_date", STRING),
        ("region", STRING),
        ("platform", STRING),
        ("segment", STRING),
        ("customer_type", STRING),
        ("transactions", LONG),
        ("sales", LONG),
    ),
    "users": _schema(("user_id", LONG), ("cookie_id", STRING), ("start_date", TIMESTAMP)),
    "web_events": _schema(
        ("visit_id", STRING),
        ("cookie_id", STRING),
        ("page_id", INT),
        ("event_type", INT),
        ("sequence_number", INT),
        ("event_time", TIMESTAMP),
    ),
    "event_identifier": _schema(("event_type", INT), ("event_name", STRING)),
    "campaign_identifier": _schema(
        ("campaign_id", LONG),
        ("products", T.ArrayType(INT)),
        ("campaign_name", STRING),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    "page_hierarchy": _schema(
        ("page_id", INT), ("page_name", STRING), ("product_category", STRING), ("product_id", INT)
    ),
}
