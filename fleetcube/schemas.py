"""Declared schemas of the rental source tables and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Source tables, columns in declared order.  Ids are 64-bit; model years,
# registration years and seat counts are 16-bit; postal codes 32-bit.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "rental_cars": T.StructType([
        T.StructField("rental_car_id", T.LongType()),
        T.StructField("motor_type_id", T.LongType()),
        T.StructField("trade_mark_type_id", T.LongType()),
        T.StructField("car_type_id", T.LongType()),
        T.StructField("niv", T.StringType()),
        T.StructField("year", T.ShortType()),
        T.StructField("model", T.StringType()),
        T.StructField("expedition", T.ShortType()),
        T.StructField("capacity", T.ShortType()),
    ]),
    "rental_moment_data": T.StructType([
        T.StructField("rental_car_id", T.LongType()),
        T.StructField("office_data_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
    ]),
    "delivery_moment_data": T.StructType([
        T.StructField("rental_car_id", T.LongType()),
        T.StructField("office_data_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
    ]),
    "office_data": T.StructType([
        T.StructField("office_data_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address_1", T.StringType()),
        T.StructField("address_2", T.StringType()),
        T.StructField("cp", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "trade_mark_type": T.StructType([
        T.StructField("trade_mark_type_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("description_us", T.StringType()),
        T.StructField("description_es", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "car_type": T.StructType([
        T.StructField("car_type_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("description_us", T.StringType()),
        T.StructField("description_es", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "motor_type": T.StructType([
        T.StructField("motor_type_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("description_us", T.StringType()),
        T.StructField("description_es", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Rental agreements: one row per saved revision; the highest revision_id of a rental is its current state.
AGREEMENTS = "rental_agreements"
AGREEMENTS_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_car_id", T.LongType()),
    T.StructField("departure_office_id", T.LongType()),
    T.StructField("departure_date", T.TimestampNTZType()),
    T.StructField("entrance_office_id", T.LongType()),
    T.StructField("entrance_date", T.TimestampNTZType()),
])

# Catalog table -> its id column; the three catalogs share one layout.
CATALOGS: dict[str, str] = {
    "trade_mark_type": "trade_mark_type_id",
    "car_type": "car_type_id",
    "motor_type": "motor_type_id",
}

# Declared primary keys.  The two event tables have none.
PRIMARY_KEYS: dict[str, str] = {
    "rental_cars": "rental_car_id",
    "office_data": "office_data_id",
    "trade_mark_type": "trade_mark_type_id",
    "car_type": "car_type_id",
    "motor_type": "motor_type_id",
}

# References checked by the audits: (child table, child column, parent table,
# parent column).  The event links are declared; the car-to-catalog links are
# not, but an orphan id there still drops rows from the published totals.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("rental_moment_data", "rental_car_id", "rental_cars", "rental_car_id"),
    ("rental_moment_data", "office_data_id", "office_data", "office_data_id"),
    ("delivery_moment_data", "rental_car_id", "rental_cars", "rental_car_id"),
    ("delivery_moment_data", "office_data_id", "office_data", "office_data_id"),
    ("rental_cars", "trade_mark_type_id", "trade_mark_type", "trade_mark_type_id"),
    ("rental_cars", "car_type_id", "car_type", "car_type_id"),
    ("rental_cars", "motor_type_id", "motor_type", "motor_type_id"),
)

# Declared text lengths (characters) of the source schema.
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("trade_mark_type", "code", 20),
    ("trade_mark_type", "description_us", 20),
    ("trade_mark_type", "description_es", 20),
    ("car_type", "code", 20),
    ("car_type", "description_us", 20),
    ("car_type", "description_es", 20),
    ("motor_type", "code", 20),
    ("motor_type", "description_us", 20),
    ("motor_type", "description_es", 20),
    ("office_data", "name", 50),
    ("office_data", "address_1", 50),
    ("office_data", "address_2", 50),
    ("office_data", "city", 20),
    ("office_data", "state", 20),
    ("rental_cars", "niv", 20),
    ("rental_cars", "model", 20),
)

# Declared integer ranges: int2 columns and the int4 postal code.
INT_RANGES: tuple[tuple[str, str, int, int], ...] = (
    ("rental_cars", "year", -32768, 32767),
    ("rental_cars", "expedition", -32768, 32767),
    ("rental_cars", "capacity", -32768, 32767),
    ("office_data", "cp", -2147483648, 2147483647),
)

# The reporting hierarchy, coarsest first.  Level n groups by the first n + 1.
LEVEL_KEYS: tuple[str, ...] = (
    "trade_mark", "model", "year", "car_type", "motor_type",
    "departure_office", "entrance_office",
)
PUBLISHED_LEVELS: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
MAX_LEVEL = 6

LEVEL_KEY_TYPES: dict[str, T.DataType] = {
    "trade_mark": T.StringType(),
    "model": T.StringType(),
    "year": T.LongType(),
    "car_type": T.StringType(),
    "motor_type": T.StringType(),
    "departure_office": T.StringType(),
    "entrance_office": T.StringType(),
}


def level_keys(level: int) -> list[str]:
    """Grouping keys of one level of the hierarchy (0 = brand alone)."""
    if not isinstance(level, int) or isinstance(level, bool) or not 0 <= level <= MAX_LEVEL:
        raise ValueError(f"level must be an integer from 0 to {MAX_LEVEL}, got {level!r}")
    return list(LEVEL_KEYS[: level + 1])
