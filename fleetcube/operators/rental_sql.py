"""Reference SQL for the rental history and agreement reports, run in DuckDB over the source tables."""

_ORDERED_SCANS = """
scans AS (SELECT rental_car_id, date, 0 AS is_pickup, office_data_id FROM delivery_moment_data WHERE date IS NOT NULL
          UNION SELECT rental_car_id, date, 1, office_data_id FROM rental_moment_data WHERE date IS NOT NULL),
o AS (SELECT *, lag(is_pickup) OVER w AS before, lead(is_pickup) OVER w AS after,
             lead(date) OVER w AS next_date, lead(office_data_id) OVER w AS next_office
      FROM scans WINDOW w AS (PARTITION BY rental_car_id ORDER BY date, is_pickup, office_data_id NULLS LAST))
"""

MATCHED_RENTALS_SQL = f"""
WITH {_ORDERED_SCANS}
SELECT rental_car_id, date AS pickup_ts, office_data_id AS pickup_office_id,
       CASE WHEN after = 0 THEN next_date END AS return_ts, CASE WHEN after = 0 THEN next_office END AS return_office_id,
       CASE WHEN after = 0 THEN 'closed' WHEN after IS NULL THEN 'open' ELSE 'no_return' END AS status,
       CASE WHEN after = 0 THEN (epoch_us(next_date) - epoch_us(date)) // 86400000000 END AS rental_days
FROM o WHERE is_pickup = 1
UNION ALL
SELECT rental_car_id, NULL, NULL, date, office_data_id, 'no_pickup', NULL
FROM o WHERE is_pickup = 0 AND coalesce(before, 0) = 0
"""

CAR_MOVES_SQL = f"""
WITH {_ORDERED_SCANS}
SELECT office_data_id AS from_office_id, next_office AS to_office_id, CAST(date_trunc('month', next_date) AS DATE) AS month,
       count(*) AS stands, sum(epoch_us(next_date) - epoch_us(date)) / 86400000000.0 AS idle_days
FROM o WHERE is_pickup = 0 AND after = 1 AND office_data_id IS NOT NULL AND next_office IS NOT NULL
GROUP BY ALL
"""

CARS_ON_HAND_SQL = """
WITH e AS (SELECT rental_car_id, date, office_data_id, 0 AS is_return FROM rental_moment_data WHERE date IS NOT NULL
           UNION ALL SELECT rental_car_id, date, office_data_id, 1 FROM delivery_moment_data WHERE date IS NOT NULL),
states AS (SELECT rental_car_id, date, min(office_data_id) FILTER (is_return = 1) AS office FROM e GROUP BY 1, 2),
spans AS (SELECT office, CAST(date AS DATE) AS since,
                 CAST(lead(date) OVER (PARTITION BY rental_car_id ORDER BY date) AS DATE) AS until FROM states),
days AS (SELECT CAST(unnest(generate_series(min(CAST(date AS DATE)), max(CAST(date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT o.office_data_id, d.day, count(s.office) AS cars
FROM (SELECT DISTINCT office_data_id FROM office_data WHERE office_data_id IS NOT NULL) o CROSS JOIN days d
LEFT JOIN spans s ON s.office = o.office_data_id AND d.day >= s.since AND (s.until IS NULL OR d.day < s.until)
GROUP BY 1, 2
"""

_RENTALS = """
rentals AS (SELECT * FROM rental_agreements QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY revision_id DESC) = 1)
"""


def _scan_side(name: str, date: str, office: str, table: str) -> str:
    return f"""{name}s AS (
    SELECT r.rental_id, min(abs(epoch_us(s.date) - epoch_us(r.{date}))) AS gap, bool_or(s.office_data_id = r.{office}) AS agrees
    FROM rentals r JOIN {table} s ON s.rental_car_id = r.rental_car_id
         AND s.date BETWEEN r.{date} - INTERVAL 60 MINUTE AND r.{date} + INTERVAL 60 MINUTE GROUP BY 1)"""


AGREEMENT_SCAN_CHECK_SQL = f"""
WITH {_RENTALS}, {_scan_side("pickup", "departure_date", "departure_office_id", "rental_moment_data")},
{_scan_side("giveback", "entrance_date", "entrance_office_id", "delivery_moment_data")}
SELECT r.rental_id, r.rental_car_id,
       CASE WHEN departure_date IS NULL THEN 'undated' WHEN p.gap IS NULL THEN 'missing' WHEN p.agrees THEN 'ok' ELSE 'other_office' END AS pickup_check,
       p.gap AS pickup_gap_us,
       CASE WHEN entrance_date IS NULL THEN 'undated' WHEN g.gap IS NULL THEN 'missing' WHEN g.agrees THEN 'ok' ELSE 'other_office' END AS return_check,
       g.gap AS return_gap_us
FROM rentals r LEFT JOIN pickups p USING (rental_id) LEFT JOIN givebacks g USING (rental_id)
"""

FLEET_UTILIZATION_SQL = f"""
WITH {_RENTALS},
spans AS (SELECT rental_car_id, departure_date AS a,
                 coalesce(entrance_date, (SELECT greatest(max(departure_date), max(entrance_date)) FROM rental_agreements)) AS b FROM rentals),
marked AS (SELECT *, max(b) OVER (PARTITION BY rental_car_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
           FROM spans WHERE b > a),
islands AS (SELECT *, count(*) FILTER (reached IS NULL OR a > reached) OVER (PARTITION BY rental_car_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS i
            FROM marked),
united AS (SELECT rental_car_id, min(a) AS a, max(b) AS b FROM islands GROUP BY rental_car_id, i),
months AS (SELECT *, unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS m FROM united),
pieces AS (SELECT rental_car_id, m, epoch_us(least(b, m + INTERVAL 1 MONTH)) - epoch_us(greatest(a, m)) AS us FROM months),
typed AS (SELECT DISTINCT rental_car_id, description_es AS car_type FROM rental_cars JOIN car_type USING (car_type_id)),
fleet AS (SELECT car_type, count(*) AS cars FROM typed GROUP BY 1)
SELECT car_type, CAST(m AS DATE) AS month, any_value(cars) AS cars, sum(us) / 86400000000.0 AS days_out,
       sum(us) / 86400000000.0 / (any_value(cars) * day(last_day(m))) AS utilization
FROM pieces JOIN typed USING (rental_car_id) JOIN fleet USING (car_type) WHERE us > 0 GROUP BY car_type, m
"""

_LEVEL_KEYS = ("trade_mark", "model", "year", "car_type", "motor_type", "departure_office", "entrance_office")


def _true_level(n: int) -> str:
    keys = _LEVEL_KEYS[:n + 1]
    shown = ", ".join(k if k in keys else f"NULL AS {k}" for k in _LEVEL_KEYS)
    return (f"SELECT {n} AS level, {shown}, count(*) AS rentals, CAST(sum(days) AS BIGINT) AS rental_days FROM f "
            f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)}")


TRUE_RENTAL_DAYS_SQL = f"""
WITH {_RENTALS},
cars AS (SELECT * FROM rental_cars QUALIFY row_number() OVER (PARTITION BY rental_car_id
         ORDER BY year DESC NULLS LAST, model DESC NULLS LAST, trade_mark_type_id DESC, car_type_id DESC, motor_type_id DESC) = 1),
f AS (SELECT b.description_es AS trade_mark, c.model, CAST(c.year AS BIGINT) AS year, t.description_es AS car_type, m.description_es AS motor_type,
             d.name AS departure_office, e.name AS entrance_office,
             CAST(trunc((epoch_us(entrance_date) - epoch_us(departure_date)) / 86400000000.0) AS BIGINT) AS days
      FROM rentals r JOIN cars c USING (rental_car_id) JOIN trade_mark_type b USING (trade_mark_type_id) JOIN car_type t USING (car_type_id)
      JOIN motor_type m USING (motor_type_id) JOIN office_data d ON d.office_data_id = departure_office_id
      JOIN office_data e ON e.office_data_id = entrance_office_id
      WHERE departure_date IS NOT NULL AND entrance_date IS NOT NULL)
""" + "\nUNION ALL\n".join(_true_level(n) for n in range(1, 7))
