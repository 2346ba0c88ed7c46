"""Raw and staged schemas of the trip families.

Raw yellow, green and high-volume FHV follow the batch notebooks' typed
schemas; FHV follows the lake (Arrow) schema. Column order matters because
CSV exports bind fields by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

YELLOW_DDL = (
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE"
)

GREEN_DDL = (
    "VendorID BIGINT, lpep_pickup_datetime TIMESTAMP, lpep_dropoff_datetime TIMESTAMP, "
    "store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type INT, trip_type INT, congestion_surcharge DOUBLE"
)

FHV_DDL = (
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP, dropOff_datetime TIMESTAMP, "
    "PUlocationID BIGINT, DOlocationID BIGINT, SR_Flag BIGINT, Affiliated_base_number STRING"
)

HVFHV_DDL = (
    "hvfhs_license_num STRING, dispatching_base_num STRING, pickup_datetime TIMESTAMP, "
    "dropoff_datetime TIMESTAMP, PULocationID INT, DOLocationID INT, SR_Flag STRING"
)

ZONES_DDL = "LocationID INT, Borough STRING, Zone STRING, service_zone STRING"


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}


def schema_of(ddl: str) -> T.StructType:
    """StructType of a flat ``name TYPE, ...`` list (nullable fields)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


YELLOW_SCHEMA = schema_of(YELLOW_DDL)
GREEN_SCHEMA = schema_of(GREEN_DDL)
FHV_SCHEMA = schema_of(FHV_DDL)
HVFHV_SCHEMA = schema_of(HVFHV_DDL)
ZONES_SCHEMA = schema_of(ZONES_DDL)

YELLOW_COLUMNS = YELLOW_SCHEMA.fieldNames()
GREEN_COLUMNS = GREEN_SCHEMA.fieldNames()
FHV_COLUMNS = FHV_SCHEMA.fieldNames()

SERVICE_SCHEMAS = {"yellow": YELLOW_SCHEMA, "green": GREEN_SCHEMA, "fhv": FHV_SCHEMA, "hvfhv": HVFHV_SCHEMA}

# Pickup and dropoff time columns per service.
SERVICE_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
    "hvfhv": ("pickup_datetime", "dropoff_datetime"),
}

# Staged green and yellow trips: 22 columns, in this order.
STAGED_TRIP_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]

# Money and distance columns staged as exact decimals.
STAGED_DECIMAL_COLUMNS = [
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge",
]

STAGED_DECIMAL = T.DecimalType(38, 9)

STAGED_FHV_COLUMNS = [
    "dispatching_base_num", "Affiliated_base_number", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "SR_Flag",
]

ZONE_NAME_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
