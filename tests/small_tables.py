"""A small rental dataset built in the tests, with known totals.

Brands: 1 Águila, 2 Bisonte (retired), 3 Águila again (a shared label).
Eight cars cover exact days, midnight crossings, 47-hour rentals, rentals
longer than a month, a car with 2 pickups x 2 returns (pairs include a
return before a pickup), a car never returned and a car never rented.
"""

from __future__ import annotations

import datetime as dt

from fleetcube.schemas import SOURCE_SCHEMAS
from fleetcube.sources.tables import RentalTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CATALOGS = {
    "trade_mark_type": [(1, "AGU", "Eagle", "Águila", True), (2, "BIS", "Bison", "Bisonte", False),
                        (3, "AG2", "Eagle 2", "Águila", True)],
    "car_type": [(1, "SED", "Sedan", "Sedán", True), (2, "VAN", "Van", "Camioneta", True)],
    "motor_type": [(1, "GAS", "Petrol", "Gasolina", True), (2, "ELE", "Electric", "Eléctrico", True)],
}
OFFICES = [(1, "Centro", "Calle 1", "", 1000, "Ciudad", "Estado"),
           (2, "Aeropuerto", "Calle 2", "", 2000, "Ciudad", "Estado"),
           (3, "Norte", "Calle 3", "", 3000, "Ciudad", "Estado")]
# rental_car_id, motor, brand, type, niv, year, model, expedition, capacity
CARS = [(1, 1, 1, 1, "NIV1", 2020, "A1", 2020, 5), (2, 2, 1, 1, "NIV2", 2020, "A1", 2020, 5),
        (3, 1, 3, 2, "NIV3", 2020, "A1", 2020, 7), (4, 1, 1, 1, "NIV4", 2021, "A1", 2021, 5),
        (5, 1, 2, 2, "NIV5", 2019, "B1", 2019, 7), (6, 1, 2, 1, "NIV6", 2019, "B2", 2019, 5),
        (7, 1, 2, 1, "NIV7", 2019, "B3", 2019, 5), (8, 1, 1, 1, "NIV8", 2020, "A1", 2020, 5)]
PICKUPS = [(1, 1, ts("2021-01-01 10:00")), (2, 1, ts("2021-01-01 23:00")), (3, 2, ts("2021-02-01 10:00")),
           (4, 1, ts("2021-03-01 08:00")), (5, 1, ts("2021-01-01 00:00")), (5, 2, ts("2021-01-10 12:00")),
           (6, 1, ts("2021-05-01 09:00")), (8, 1, ts("2021-06-01 09:00"))]
RETURNS = [(1, 1, ts("2021-01-04 10:00")), (2, 2, ts("2021-01-02 01:00")), (3, 2, ts("2021-02-03 09:00")),
           (4, 2, ts("2021-04-10 08:00")), (5, 1, ts("2021-01-03 00:00")), (5, 2, ts("2021-01-15 18:00")),
           (8, 1, ts("2021-06-03 09:00"))]

# Level 6 totals; every other level is their sum, and every level sums to 60.
LEVEL6 = [
    ("Bisonte", "B1", 2019, "Camioneta", "Gasolina", "Aeropuerto", "Aeropuerto", 5),
    ("Bisonte", "B1", 2019, "Camioneta", "Gasolina", "Aeropuerto", "Centro", -7),
    ("Bisonte", "B1", 2019, "Camioneta", "Gasolina", "Centro", "Aeropuerto", 14),
    ("Bisonte", "B1", 2019, "Camioneta", "Gasolina", "Centro", "Centro", 2),
    ("Águila", "A1", 2020, "Camioneta", "Gasolina", "Aeropuerto", "Aeropuerto", 1),
    ("Águila", "A1", 2020, "Sedán", "Eléctrico", "Centro", "Aeropuerto", 0),
    ("Águila", "A1", 2020, "Sedán", "Gasolina", "Centro", "Centro", 5),
    ("Águila", "A1", 2021, "Sedán", "Gasolina", "Centro", "Aeropuerto", 40),
]


def build(spark, cars=None, pickups=None, returns=None, offices=None, **catalogs) -> RentalTables:
    def frame(name, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    values = {
        "rental_cars": frame("rental_cars", CARS if cars is None else cars),
        "rental_moment_data": frame("rental_moment_data", PICKUPS if pickups is None else pickups),
        "delivery_moment_data": frame("delivery_moment_data", RETURNS if returns is None else returns),
        "office_data": frame("office_data", OFFICES if offices is None else offices),
    }
    for name, rows in CATALOGS.items():
        values[name] = frame(name, catalogs.get(name, rows))
    return RentalTables(**values)


def with_car(car_id: int, **changes) -> list[tuple]:
    """The fleet with one car's fields changed (by DDL column name)."""
    names = SOURCE_SCHEMAS["rental_cars"].fieldNames()
    out = []
    for row in CARS:
        if row[0] == car_id:
            row = tuple(changes.get(n, v) for n, v in zip(names, row))
        out.append(row)
    return out
