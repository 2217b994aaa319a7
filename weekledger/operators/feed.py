"""Decode the live change messages sent by stores. Supports both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from weekledger.functions.casts import strict_date
from weekledger.functions.json_fields import with_json_object
from weekledger.functions.values import to_year_month, with_columns_no_pushdown
from weekledger.spec import DELETE, OP, UPSERT
from weekledger.store_weeks import MEASURES, STORE_WEEKS


def is_valid_message() -> Column:
    return col("status") == "ok"


def decode_messages(
    messages: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Add ``status``, ``op``, ``sale_date``, the given measures and ``sale_month`` from the JSON ``payload``.

    ``status`` is the first of 'bad_json', 'bad_op', 'bad_date', 'no_store' and 'no_time' that applies, else 'ok'.
    The other added columns are null unless the status is 'ok'. Missing or non-numeric measures are null.
    """
    body = col("_body")
    fields = {
        OP: StringType(),
        "sale_date": StringType(),
        **{name: STORE_WEEKS.types[name] for name in measures},
    }
    parsed = with_json_object(messages, col("payload"), fields, "_body")
    status = (
        when(body.isNull(), "bad_json")
        .when(body[OP].isNull() | ~body[OP].isin(UPSERT, DELETE), "bad_op")
        .when(col("_day").isNull(), "bad_date")
        .when(col("store").isNull(), "no_store")
        .when(col("sent_at").isNull(), "no_time")
        .otherwise("ok")
    )
    validated = with_columns_no_pushdown(
        parsed.withColumn("_day", strict_date(body["sale_date"])), {"status": status}
    )

    day = when(is_valid_message(), col("_day"))
    values = {
        name: when(is_valid_message() & (body[OP] == UPSERT), body[name])
        for name in measures
    }
    decoded = {
        OP: when(is_valid_message(), body[OP]),
        "sale_date": day,
        **values,
        "sale_month": to_year_month(day),
    }
    return validated.withColumns(decoded).drop("_body", "_day")
