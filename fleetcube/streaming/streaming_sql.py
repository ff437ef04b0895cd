"""Reference SQL for the streaming results, run in DuckDB over the static tables."""

# Latest dated event per car: a return wins a tie, then the smallest office.
CAR_LAST_EVENT_SQL = """
WITH e AS (SELECT rental_car_id, date, office_data_id, 'pickup' AS kind FROM rental_moment_data WHERE date IS NOT NULL
           UNION ALL
           SELECT rental_car_id, date, office_data_id, 'return' FROM delivery_moment_data WHERE date IS NOT NULL),
l AS (SELECT rental_car_id, max(date) AS last_ts FROM e GROUP BY 1),
k AS (SELECT l.rental_car_id, l.last_ts, CASE WHEN bool_or(e.kind = 'return') THEN 'return' ELSE 'pickup' END AS kind
      FROM l JOIN e ON e.rental_car_id = l.rental_car_id AND e.date = l.last_ts GROUP BY 1, 2)
SELECT k.rental_car_id, k.last_ts, k.kind,
       (SELECT CAST(min(office_data_id) AS BIGINT) FROM e
        WHERE e.rental_car_id = k.rental_car_id AND e.date = k.last_ts AND e.kind = k.kind) AS office_data_id
FROM k
"""

# Pickups per office and hour.
PICKUPS_PER_OFFICE_HOUR_SQL = """
SELECT office_data_id, date_trunc('hour', date) AS window_start, CAST(count(*) AS BIGINT) AS pickups
FROM rental_moment_data WHERE office_data_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""
