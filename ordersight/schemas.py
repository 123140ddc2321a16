"""Column names and declared types of every table the jobs read or write.

The raw export arrives as text. Cleaning gives it snake_case names and real
types, and the warehouse declares the final typed star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export columns in file order. `row_seq` is the line's position in the
# export; it defines "first" wherever a job keeps the first of several lines.
RAW_TEXT_COLUMNS = [
    "ID",
    "Delivery_person_ID",
    "Delivery_person_Age",
    "Delivery_person_Ratings",
    "Restaurant_latitude",
    "Restaurant_longitude",
    "Delivery_location_latitude",
    "Delivery_location_longitude",
    "Order_Date",
    "Time_Orderd",
    "Time_Order_picked",
    "Weatherconditions",
    "Road_traffic_density",
    "Vehicle_condition",
    "Type_of_order",
    "Type_of_vehicle",
    "multiple_deliveries",
    "Festival",
    "City",
    "Time_taken_min",
]
RAW_COLUMNS = ["row_seq", *RAW_TEXT_COLUMNS]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

# Raw name -> cleaned snake_case name, in file order.
RENAMES = {
    "ID": "order_id",
    "Delivery_person_ID": "courier_id",
    "Delivery_person_Age": "courier_age",
    "Delivery_person_Ratings": "courier_rating",
    "Restaurant_latitude": "restaurant_lat",
    "Restaurant_longitude": "restaurant_lng",
    "Delivery_location_latitude": "delivery_lat",
    "Delivery_location_longitude": "delivery_lng",
    "Order_Date": "order_date",
    "Time_Orderd": "time_ordered",
    "Time_Order_picked": "time_picked",
    "Weatherconditions": "weather",
    "Road_traffic_density": "traffic",
    "Vehicle_condition": "vehicle_condition",
    "Type_of_order": "order_type",
    "Type_of_vehicle": "vehicle_type",
    "multiple_deliveries": "multi_deliveries",
    "Festival": "is_festival",
    "City": "city_type",
    "Time_taken_min": "delivery_minutes",
}
RENAMED_COLUMNS = ["row_seq", *RENAMES.values()]

# Text columns that hold numbers and are read as doubles by cleaning.
NUMERIC_COLUMNS = [
    "courier_age",
    "courier_rating",
    "restaurant_lat",
    "restaurant_lng",
    "delivery_lat",
    "delivery_lng",
    "vehicle_condition",
    "multi_deliveries",
    "delivery_minutes",
]

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("courier_id", T.StringType()),
        T.StructField("courier_age", T.IntegerType()),
        T.StructField("courier_rating", T.DoubleType()),
        T.StructField("restaurant_lat", T.DoubleType()),
        T.StructField("restaurant_lng", T.DoubleType()),
        T.StructField("delivery_lat", T.DoubleType()),
        T.StructField("delivery_lng", T.DoubleType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("time_ordered", T.StringType()),
        T.StructField("time_picked", T.StringType()),
        T.StructField("weather", T.StringType()),
        T.StructField("traffic", T.StringType()),
        T.StructField("vehicle_condition", T.IntegerType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("multi_deliveries", T.IntegerType()),
        T.StructField("is_festival", T.StringType()),
        T.StructField("city_type", T.StringType()),
        T.StructField("delivery_minutes", T.DoubleType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("order_hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_peak_hour", T.BooleanType()),
        T.StructField("is_on_time", T.IntegerType()),
    ]
)
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]

# Star schema as modelled from the cleaned orders (before the typed load).
STAR_SCHEMAS = {
    "dim_courier": "courier_id string, courier_age int, courier_rating double, vehicle_condition int",
    "dim_restaurant": "restaurant_id bigint, restaurant_key string, restaurant_lat double, restaurant_lng double",
    "dim_date": "date_id bigint, order_date date, day_of_week string, is_weekend boolean, month string, year int",
    "dim_location": "location_id bigint, city_type string",
    "dim_conditions": "condition_id bigint, weather string, traffic string",
    "fact_orders": (
        "order_id string, courier_id string, restaurant_id bigint, date_id bigint, location_id bigint, "
        "condition_id bigint, order_type string, vehicle_type string, multi_deliveries int, "
        "is_festival string, delivery_minutes int, distance_km double, is_on_time int, order_hour int, "
        "is_peak_hour boolean, time_ordered string, time_picked string, delivery_lat double, "
        "delivery_lng double"
    ),
}

# The staged fact as handed over: minutes are still the capped double.
STAGED_FACT_DDL = STAR_SCHEMAS["fact_orders"].replace("delivery_minutes int", "delivery_minutes double")

# Warehouse tables in load order (dimensions before the fact), with their
# declared column types. The first column of each is its primary key.
WAREHOUSE_TABLES = {
    "dim_courier": [
        ("courier_id", "string"),
        ("courier_age", "int"),
        ("courier_rating", "decimal(3,2)"),
        ("vehicle_condition", "int"),
    ],
    "dim_restaurant": [
        ("restaurant_id", "bigint"),
        ("restaurant_key", "string"),
        ("restaurant_lat", "decimal(10,6)"),
        ("restaurant_lng", "decimal(10,6)"),
    ],
    "dim_date": [
        ("date_id", "bigint"),
        ("order_date", "date"),
        ("day_of_week", "string"),
        ("is_weekend", "boolean"),
        ("month", "string"),
        ("year", "int"),
    ],
    "dim_location": [
        ("location_id", "bigint"),
        ("city_type", "string"),
    ],
    "dim_conditions": [
        ("condition_id", "bigint"),
        ("weather", "string"),
        ("traffic", "string"),
    ],
    "fact_orders": [
        ("order_id", "string"),
        ("courier_id", "string"),
        ("restaurant_id", "bigint"),
        ("date_id", "bigint"),
        ("location_id", "bigint"),
        ("condition_id", "bigint"),
        ("order_type", "string"),
        ("vehicle_type", "string"),
        ("multi_deliveries", "int"),
        ("is_festival", "string"),
        ("delivery_minutes", "int"),
        ("distance_km", "decimal(6,2)"),
        ("is_on_time", "int"),
        ("order_hour", "int"),
        ("is_peak_hour", "boolean"),
        ("time_ordered", "string"),
        ("time_picked", "string"),
        ("delivery_lat", "decimal(10,6)"),
        ("delivery_lng", "decimal(10,6)"),
    ],
}
STAR_TABLES = list(WAREHOUSE_TABLES)
DIMENSION_TABLES = STAR_TABLES[:-1]

# Fact foreign key -> (dimension table, dimension key column).
FOREIGN_KEYS = {
    "courier_id": ("dim_courier", "courier_id"),
    "restaurant_id": ("dim_restaurant", "restaurant_id"),
    "date_id": ("dim_date", "date_id"),
    "location_id": ("dim_location", "location_id"),
    "condition_id": ("dim_conditions", "condition_id"),
}


def primary_key(table: str) -> str:
    """The primary-key column of a star table: its first declared column."""
    return WAREHOUSE_TABLES[table][0][0]


def warehouse_ddl(table: str) -> str:
    """Column list of a warehouse table as DDL text."""
    return ", ".join(f"{name} {dtype}" for name, dtype in WAREHOUSE_TABLES[table])
