"""Declared schemas of the raw trip tables and the column layout of each service.

Raw tables are read against these schemas rather than inferred ones: trip times
are stored without a zone and are read as ``timestamp`` in a UTC session, and a
declared schema keeps every month of a service on the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

# Exact decimal used for money, distance and rate codes in the models.
MONEY = T.DecimalType(38, 9)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GREEN_RAW = struct(
    ("VendorID", D), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", S), ("RatecodeID", D), ("PULocationID", L), ("DOLocationID", L),
    ("passenger_count", D), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", D), ("trip_type", D),
    ("congestion_surcharge", D), ("source_month", S),
)

YELLOW_RAW = struct(
    ("VendorID", L), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", D), ("trip_distance", D), ("RatecodeID", S), ("store_and_fwd_flag", S),
    ("PULocationID", L), ("DOLocationID", L), ("payment_type", L), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
    ("airport_fee", D), ("source_month", S),
)

FHV_RAW = struct(
    ("dispatching_base_num", S), ("pickup_datetime", TS), ("dropOff_datetime", TS),
    ("PUlocationID", L), ("DOlocationID", L), ("SR_Flag", L), ("Affiliated_base_number", S),
    ("source_month", S),
)

YELLOW_CSV_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "source_month",
]
YELLOW_CSV_ROWS = struct(*[(name, S) for name in YELLOW_CSV_COLUMNS])

TRIP_MESSAGES = struct(("msg_partition", I), ("msg_offset", L), ("msg_ts", TS), ("value", S))

ZONE_LOOKUP = struct(("LocationID", L), ("Borough", S), ("Zone", S), ("service_zone", S))

RAW_TABLES = {
    "green_trips": GREEN_RAW,
    "yellow_trips": YELLOW_RAW,
    "fhv_trips": FHV_RAW,
    "yellow_csv_rows": YELLOW_CSV_ROWS,
    "trip_messages": TRIP_MESSAGES,
    "zone_lookup": ZONE_LOOKUP,
}

# Typed yellow rows as the monthly CSV ingest produces them.
YELLOW_INGESTED = struct(
    ("VendorID", L), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", L), ("trip_distance", D), ("RatecodeID", L), ("store_and_fwd_flag", S),
    ("PULocationID", L), ("DOLocationID", L), ("payment_type", L), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
    ("source_month", S),
)

# Fixed types each service is conformed to before it lands in the lake.
GREEN_CONFORMED = struct(
    ("VendorID", S), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", S), ("RatecodeID", D), ("PULocationID", D), ("DOLocationID", D),
    ("passenger_count", D), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", D), ("trip_type", D),
    ("congestion_surcharge", D),
)

YELLOW_CONFORMED = struct(
    ("VendorID", S), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", D), ("trip_distance", D), ("RatecodeID", S), ("store_and_fwd_flag", S),
    ("PULocationID", D), ("DOLocationID", D), ("payment_type", D), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
    ("airport_fee", D),
)

FHV_CONFORMED = struct(
    ("dispatching_base_num", S), ("pickup_datetime", TS), ("dropOff_datetime", TS),
    ("PUlocationID", L), ("DOlocationID", L), ("SR_Flag", L), ("Affiliated_base_number", S),
)

CONFORMED = {"green": GREEN_CONFORMED, "yellow": YELLOW_CONFORMED, "fhv": FHV_CONFORMED}

# Declared types of an FHV month read from CSV.
FHV_CSV = struct(
    ("dispatching_base_num", S), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("PULocationID", I), ("DOLocationID", I), ("SR_Flag", S), ("Affiliated_base_number", S),
)

# Where each taxi service keeps its trip times.
PICKUP = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF = {"green": "lpep_dropoff_datetime", "yellow": "tpep_dropoff_datetime", "fhv": "dropOff_datetime"}

# Columns of a staged green or yellow trip model, in order.
STAGED_TRIP_COLUMNS = [
    "trip_id", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "congestion_surcharge", "payment_type_description",
]

# Amount columns that staging turns into exact decimals.
AMOUNT_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
