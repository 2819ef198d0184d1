"""Declared schemas of the inputs and of the marts this library writes."""

from pyspark.sql import types as T

# The tagged payload of one event; which fields are set depends on event_type.
EVENT_STRUCT = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_ts", T.StringType()),
        T.StructField("reaction_from", T.LongType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("user", T.LongType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event", EVENT_STRUCT),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

EVENTS_CITY_SCHEMA = T.StructType(
    EVENTS_SCHEMA.fields
    + [
        T.StructField("dist", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

USER_MART_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("travel_count", T.LongType()),
        T.StructField("travel_array", T.ArrayType(T.StringType())),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)

REGION_MART_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("week", T.DateType()),
        T.StructField("region_id", T.StringType()),
    ]
    + [
        T.StructField(f"{grain}_{kind}", T.LongType())
        for grain in ("week", "month")
        for kind in ("message", "reaction", "subscription", "user")
    ]
)

REC_SYS_SCHEMA = T.StructType(
    [
        T.StructField("user_left", T.LongType()),
        T.StructField("user_right", T.LongType()),
        T.StructField("processed_dttm", T.TimestampNTZType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)

AD_AUDIENCE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("best_hour", T.IntegerType()),
        T.StructField("channels", T.ArrayType(T.LongType())),
    ]
)
