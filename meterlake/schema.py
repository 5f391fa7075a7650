"""Column names and types shared by the writers, the readers and the catalog table."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROCESSED_SCHEMA = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField("passenger_count", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

PARTITION_COLUMNS = ("year", "month")

# Maps the five published raw columns to their fields in the processed schema.
PUBLISHED_FIELDS = {
    "vendorid": PROCESSED_SCHEMA["vendorid"],
    "passenger_count": PROCESSED_SCHEMA["passenger_count"],
    "total_amount": PROCESSED_SCHEMA["total_amount"],
    "tpep_pickup_datetime": PROCESSED_SCHEMA["pickup_datetime"],
    "tpep_dropoff_datetime": PROCESSED_SCHEMA["dropoff_datetime"],
}

# Trips have no primary key. Rows are duplicates if they match on all of these columns.
TRIP_VALUE_COLUMNS = tuple(field.name for field in PUBLISHED_FIELDS.values())

# All columns of a typed raw file, in their standard order.
RAW_COLUMNS = (
    "delivery_id",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# The raw columns that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
