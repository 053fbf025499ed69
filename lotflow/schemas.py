"""Explicit schemas of the dumps, feeds and tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Registry dump in its own layout (Portuguese column names).
VEHICLE_DUMP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("placa", T.StringType()),
        T.StructField("modelo", T.StringType()),
        T.StructField("cor", T.StringType()),
        T.StructField("proprietario", T.StringType()),
        T.StructField("tipo", T.StringType()),
    ]
)

# Stay-history dump: times are text, the fee a double.
STAY_DUMP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("veiculo_id", T.LongType()),
        T.StructField("entrada", T.StringType()),
        T.StructField("saida", T.StringType()),
        T.StructField("valor_pago", T.DoubleType()),
    ]
)

# Raw gate feed: one row per delivery of an entry or exit event.
GATE_FEED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("plate", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("hourly_rate", T.StringType()),
    ]
)

# Registration and edit requests, as typed into the forms.
VEHICLE_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("plate", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
    ]
)

# Delete requests.
PLATE_REQUESTS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("plate", T.StringType())])

# When each registry request was sent.
REQUEST_TIMES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampNTZType())])

# The gate at which each event was read.
GATE_READINGS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("gate", T.StringType())])

# The registry table.
VEHICLES = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("plate", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
    ]
)

# The stays table: one row per visit, open while exit_ts is NULL.
STAYS = T.StructType(
    [
        T.StructField("stay_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("entry_ts", T.TimestampNTZType()),
        T.StructField("exit_ts", T.TimestampNTZType()),
        T.StructField("fee", T.DecimalType(18, 2)),
    ]
)

STAY_COLUMNS = [f.name for f in STAYS.fields]
VEHICLE_COLUMNS = [f.name for f in VEHICLES.fields]
