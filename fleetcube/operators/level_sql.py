"""Reference SQL for the level totals, written the slow, obvious way.

It lists every pickup-return pair and groups them, which is only feasible
on small data; the tests run it in DuckDB over the same tables and compare
it with the Spark jobs.  ``date_sub('day', p, r)`` counts whole 24-hour
periods truncated toward zero.
"""

# Every pair with all dimensions found (the all-joins mode), labelled.
ALL_JOIN_PAIRS_SQL = """
SELECT tm.description_es AS trade_mark, c.model AS model, CAST(c.year AS BIGINT) AS year,
       ct.description_es AS car_type, mt.description_es AS motor_type,
       o1.name AS departure_office, o2.name AS entrance_office,
       p.date AS pickup_ts, r.date AS return_ts,
       date_sub('day', p.date, r.date) AS rental_days
FROM rental_cars c
JOIN rental_moment_data p ON p.rental_car_id = c.rental_car_id
JOIN delivery_moment_data r ON r.rental_car_id = c.rental_car_id
JOIN trade_mark_type tm ON tm.trade_mark_type_id = c.trade_mark_type_id
JOIN car_type ct ON ct.car_type_id = c.car_type_id
JOIN motor_type mt ON mt.motor_type_id = c.motor_type_id
JOIN office_data o1 ON o1.office_data_id = p.office_data_id
JOIN office_data o2 ON o2.office_data_id = r.office_data_id
"""

_KEYS = ["trade_mark", "model", "year", "car_type", "motor_type", "departure_office", "entrance_office"]


def _level_select(level: int, source: str) -> str:
    keys = _KEYS[: level + 1]
    nulls = ", ".join(f"NULL AS {k}" for k in _KEYS[level + 1:])
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(keys) + (", " + nulls if nulls else "")
    return (f"SELECT CAST({level} AS INTEGER) AS level, {cols}, "
            f"CAST(coalesce(sum(rental_days), 0) AS BIGINT) AS rental_days "
            f"FROM ({source}) WHERE {where} GROUP BY {', '.join(keys)}")


def _published_select(level: int, source: str) -> str:
    keys = _KEYS[: level + 1]
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT {', '.join(keys)}, CAST(coalesce(sum(rental_days), 0) AS BIGINT) AS rental_days "
            f"FROM ({source}) WHERE {where} GROUP BY {', '.join(keys)}")


# Pairs of the needed-joins mode at one level: brand always, car type from
# level 3, motor type from 4, pickup office from 5, return office at 6.
def _needed_pairs(level: int) -> str:
    joins = ["JOIN trade_mark_type tm ON tm.trade_mark_type_id = c.trade_mark_type_id"]
    cols = ["tm.description_es AS trade_mark", "c.model AS model", "CAST(c.year AS BIGINT) AS year"]
    if level >= 3:
        joins.append("JOIN car_type ct ON ct.car_type_id = c.car_type_id")
        cols.append("ct.description_es AS car_type")
    if level >= 4:
        joins.append("JOIN motor_type mt ON mt.motor_type_id = c.motor_type_id")
        cols.append("mt.description_es AS motor_type")
    if level >= 5:
        joins.append("JOIN office_data o1 ON o1.office_data_id = p.office_data_id")
        cols.append("o1.name AS departure_office")
    if level >= 6:
        joins.append("JOIN office_data o2 ON o2.office_data_id = r.office_data_id")
        cols.append("o2.name AS entrance_office")
    return (f"SELECT {', '.join(cols)}, date_sub('day', p.date, r.date) AS rental_days "
            "FROM rental_cars c "
            "JOIN rental_moment_data p ON p.rental_car_id = c.rental_car_id "
            "JOIN delivery_moment_data r ON r.rental_car_id = c.rental_car_id " + " ".join(joins))


# Published tables acc_table_1 .. acc_table_6 (all joins).
PUBLISHED_LEVEL_SQL = {n: _published_select(n, ALL_JOIN_PAIRS_SQL) for n in range(1, 7)}

# Levels 1-6 stacked (all joins), and levels 0-6 stacked.
ALL_JOIN_LEVELS_SQL = " UNION ALL ".join(_level_select(n, ALL_JOIN_PAIRS_SQL) for n in range(1, 7))
ALL_JOIN_LEVELS_FROM_BRAND_SQL = " UNION ALL ".join(_level_select(n, ALL_JOIN_PAIRS_SQL) for n in range(0, 7))

# Levels 1-6 stacked, needed-joins mode.
NEEDED_JOIN_LEVELS_SQL = " UNION ALL ".join(_level_select(n, _needed_pairs(n)) for n in range(1, 7))

# The seven-key level numbered in key order (code-point order for text).
SORTED_LEVEL_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY trade_mark COLLATE C, model COLLATE C, year, car_type COLLATE C, "
    "motor_type COLLATE C, departure_office COLLATE C, entrance_office COLLATE C) AS BIGINT) AS position, * "
    f"FROM ({_published_select(6, ALL_JOIN_PAIRS_SQL)})")

# Per level: total days and group counts in both modes, and their difference.
JOIN_MODE_RECONCILIATION_SQL = f"""
WITH a AS ({ALL_JOIN_LEVELS_SQL}), n AS ({NEEDED_JOIN_LEVELS_SQL}),
sa AS (SELECT level, sum(rental_days) d, count(*) g FROM a GROUP BY level),
sn AS (SELECT level, sum(rental_days) d, count(*) g FROM n GROUP BY level),
lv AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) t(level))
SELECT CAST(lv.level AS INTEGER) AS level, CAST(coalesce(sa.d, 0) AS BIGINT) AS days_all,
       CAST(coalesce(sn.d, 0) AS BIGINT) AS days_needed,
       CAST(coalesce(sn.d, 0) - coalesce(sa.d, 0) AS BIGINT) AS difference,
       CAST(coalesce(sa.g, 0) AS BIGINT) AS groups_all, CAST(coalesce(sn.g, 0) AS BIGINT) AS groups_needed
FROM lv LEFT JOIN sa USING (level) LEFT JOIN sn USING (level)
"""
