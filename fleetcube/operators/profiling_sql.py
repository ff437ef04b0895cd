"""Reference SQL for the profiles, run in DuckDB by the tests over the same tables.

Pair-based profiles list every pair, which only small data allows.
"""

from fleetcube.operators.level_sql import ALL_JOIN_PAIRS_SQL

_CATALOGS = (("trade_mark_type", "trade_mark_type_id"), ("car_type", "car_type_id"), ("motor_type", "motor_type_id"))

# Catalog labels held by two or more ids.
DUPLICATE_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS catalog, description_es AS label, list_sort(list({i})) AS ids, "
    f"CAST(count(*) AS BIGINT) AS id_count, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_count "
    f"FROM {t} WHERE description_es IS NOT NULL GROUP BY description_es HAVING count(*) >= 2"
    for t, i in _CATALOGS)

_NORMAL = "lower(regexp_replace(trim(regexp_replace(label, '\\s+', ' ', 'g')), '\\s+', ' ', 'g'))"

# Labels that differ only in case or white space.
LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS source, nf AS normal_form, list_sort(list(label)) AS variants, CAST(sum(n) AS BIGINT) AS rows "
    f"FROM (SELECT label, count(*) AS n, {_NORMAL} AS nf FROM (SELECT {col} AS label FROM {t}) "
    f"WHERE label IS NOT NULL GROUP BY label) GROUP BY nf HAVING count(*) >= 2"
    for src, t, col in [("model", "rental_cars", "model")] + [(t, t, "description_es") for t, _ in _CATALOGS])

# Per car: rows, pickups, returns, pairs, days over its pairs.
CAR_FANOUT_SQL = """
WITH k AS (SELECT rental_car_id, count(*) AS car_rows FROM rental_cars WHERE rental_car_id IS NOT NULL GROUP BY 1),
p AS (SELECT rental_car_id, count(*) AS n FROM rental_moment_data GROUP BY 1),
r AS (SELECT rental_car_id, count(*) AS n FROM delivery_moment_data GROUP BY 1),
d AS (SELECT p.rental_car_id, sum(date_sub('day', p.date, r.date)) AS days
      FROM rental_moment_data p JOIN delivery_moment_data r USING (rental_car_id) GROUP BY 1)
SELECT k.rental_car_id, CAST(car_rows AS BIGINT) AS car_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS pickups,
       CAST(coalesce(r.n, 0) AS BIGINT) AS returns, CAST(car_rows * coalesce(p.n, 0) * coalesce(r.n, 0) AS BIGINT) AS pairs,
       CAST(car_rows * coalesce(d.days, 0) AS BIGINT) AS rental_days
FROM k LEFT JOIN p USING (rental_car_id) LEFT JOIN r USING (rental_car_id) LEFT JOIN d USING (rental_car_id)
"""

# The 20 cars with most pairs.
TOP_CARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, rental_car_id) AS INTEGER) AS rank, rental_car_id, pickups, returns, pairs
FROM ({CAR_FANOUT_SQL}) ORDER BY pairs DESC, rental_car_id LIMIT 20
"""

# Cars never picked up.
NEVER_RENTED_SQL = """
SELECT rental_car_id, CAST(count(*) AS BIGINT) AS car_rows FROM rental_cars c
WHERE rental_car_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental_moment_data p WHERE p.rental_car_id = c.rental_car_id)
GROUP BY rental_car_id
"""

# Cars picked up but never returned.
NEVER_RETURNED_SQL = """
WITH p AS (SELECT * FROM rental_moment_data x
           WHERE rental_car_id IN (SELECT rental_car_id FROM rental_cars)
             AND NOT EXISTS (SELECT 1 FROM delivery_moment_data r WHERE r.rental_car_id = x.rental_car_id)),
last AS (SELECT rental_car_id, count(*) AS pickups, max(date) AS last_pickup_ts FROM p GROUP BY 1)
SELECT rental_car_id, CAST(pickups AS BIGINT) AS pickups, last_pickup_ts,
       (SELECT CAST(min(office_data_id) AS BIGINT) FROM p WHERE p.rental_car_id = last.rental_car_id AND p.date = last.last_pickup_ts) AS last_office_id
FROM last
"""

_PAIR_TOTAL = """(SELECT CAST(coalesce(sum(k.n), 0) AS BIGINT) AS pairs, CAST(coalesce(sum(k.n * date_sub('day', p.date, r.date)), 0) AS BIGINT) AS days
 FROM {p} p JOIN {r} r USING (rental_car_id)
 JOIN (SELECT rental_car_id, count(*) AS n FROM rental_cars GROUP BY 1) k USING (rental_car_id))"""

# Exact repeated event rows and the pairs and days they add.
REPEATED_EVENTS_SQL = f"""
WITH full_t AS {_PAIR_TOTAL.format(p='rental_moment_data', r='delivery_moment_data')},
dp AS {_PAIR_TOTAL.format(p='(SELECT DISTINCT * FROM rental_moment_data)', r='delivery_moment_data')},
dr AS {_PAIR_TOTAL.format(p='rental_moment_data', r='(SELECT DISTINCT * FROM delivery_moment_data)')}
SELECT 'rental_moment_data' AS table_name,
       CAST((SELECT count(*) FROM rental_moment_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_moment_data)) AS BIGINT) AS repeated_rows,
       CAST(full_t.pairs - dp.pairs AS BIGINT) AS extra_pairs, CAST(full_t.days - dp.days AS BIGINT) AS extra_days FROM full_t, dp
UNION ALL
SELECT 'delivery_moment_data',
       CAST((SELECT count(*) FROM delivery_moment_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_moment_data)) AS BIGINT),
       CAST(full_t.pairs - dr.pairs AS BIGINT), CAST(full_t.days - dr.days AS BIGINT) FROM full_t, dr
"""

_COUNTED_WITH_IDS = """
SELECT c.trade_mark_type_id, c.car_type_id, c.motor_type_id, date_sub('day', p.date, r.date) AS d
FROM rental_cars c
JOIN rental_moment_data p ON p.rental_car_id = c.rental_car_id
JOIN delivery_moment_data r ON r.rental_car_id = c.rental_car_id
JOIN trade_mark_type tm ON tm.trade_mark_type_id = c.trade_mark_type_id
JOIN car_type ct ON ct.car_type_id = c.car_type_id
JOIN motor_type mt ON mt.motor_type_id = c.motor_type_id
JOIN office_data o1 ON o1.office_data_id = p.office_data_id
JOIN office_data o2 ON o2.office_data_id = r.office_data_id
"""

# Pairs and days counted under retired catalog entries.
INACTIVE_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS catalog, x.{i} AS id, x.description_es AS label, CAST(count(*) AS BIGINT) AS pairs, "
    f"CAST(coalesce(sum(d), 0) AS BIGINT) AS rental_days FROM ({_COUNTED_WITH_IDS}) q JOIN {t} x ON x.{i} = q.{i} "
    f"WHERE NOT x.is_active GROUP BY x.{i}, x.description_es"
    for t, i in _CATALOGS)

# Fleet size per label combination.
FLEET_SQL = """
SELECT tm.description_es AS trade_mark, ct.description_es AS car_type, mt.description_es AS motor_type,
       CAST(count(DISTINCT c.rental_car_id) AS BIGINT) AS cars, CAST(count(*) AS BIGINT) AS car_rows
FROM rental_cars c JOIN trade_mark_type tm USING (trade_mark_type_id) JOIN car_type ct USING (car_type_id)
JOIN motor_type mt USING (motor_type_id) GROUP BY 1, 2, 3
"""

# Days and pairs between offices.
OFFICE_PAIR_SQL = f"""
SELECT departure_office, entrance_office, CAST(count(*) AS BIGINT) AS pairs, CAST(coalesce(sum(rental_days), 0) AS BIGINT) AS rental_days
FROM ({ALL_JOIN_PAIRS_SQL}) GROUP BY 1, 2
"""

# Daily activity per office.
OFFICE_DAY_SQL = """
WITH p AS (SELECT office_data_id, CAST(date AS DATE) AS day, count(*) AS n FROM rental_moment_data
           WHERE office_data_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT office_data_id, CAST(date AS DATE) AS day, count(*) AS n FROM delivery_moment_data
      WHERE office_data_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT office_data_id, day, CAST(coalesce(p.n, 0) AS BIGINT) AS pickups, CAST(coalesce(r.n, 0) AS BIGINT) AS returns,
       CAST(coalesce(r.n, 0) - coalesce(p.n, 0) AS BIGINT) AS net
FROM p FULL JOIN r USING (office_data_id, day)
"""

# Days and pairs by brand and pickup month.
BRAND_MONTH_SQL = f"""
SELECT trade_mark, CAST(date_trunc('month', pickup_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS pairs,
       CAST(coalesce(sum(rental_days), 0) AS BIGINT) AS rental_days
FROM ({ALL_JOIN_PAIRS_SQL}) WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
"""

# Cars with their three labels.
CAR_DIMENSION_SQL = """
SELECT c.rental_car_id, tm.description_es AS trade_mark, c.model, CAST(c.year AS BIGINT) AS year,
       ct.description_es AS car_type, mt.description_es AS motor_type
FROM rental_cars c JOIN trade_mark_type tm USING (trade_mark_type_id) JOIN car_type ct USING (car_type_id)
JOIN motor_type mt USING (motor_type_id)
"""

_PAIRS = """
SELECT p.rental_car_id, p.office_data_id AS pickup_office_id, p.date AS pickup_ts,
       r.office_data_id AS return_office_id, r.date AS return_ts
FROM rental_cars c JOIN rental_moment_data p ON p.rental_car_id = c.rental_car_id
JOIN delivery_moment_data r ON r.rental_car_id = c.rental_car_id
"""

# Every pair, once per car row.
RENTAL_PAIRS_SQL = _PAIRS
PAIR_ELAPSED_SQL = f"SELECT rental_car_id, pickup_ts, return_ts, epoch_us(return_ts) - epoch_us(pickup_ts) AS elapsed_us FROM ({_PAIRS})"
PAIR_FRACTIONAL_SQL = (f"SELECT rental_car_id, pickup_ts, return_ts, "
                       f"CAST(epoch_us(return_ts) - epoch_us(pickup_ts) AS DOUBLE) / 86400000000.0 AS elapsed_days FROM ({_PAIRS})")
PAIR_WHOLE_DAYS_SQL = f"SELECT rental_car_id, pickup_ts, return_ts, date_sub('day', pickup_ts, return_ts) AS whole_days FROM ({_PAIRS})"
PAIR_DAY_PART_SQL = (f"SELECT rental_car_id, pickup_ts, return_ts, "
                     f"CAST(date_part('day', return_ts - pickup_ts) AS BIGINT) AS day_part FROM ({_PAIRS})")

# The wide fact table behind the levels.
DENORMALIZED_PAIRS_SQL = ALL_JOIN_PAIRS_SQL


# Pairs with negative whole days per car, and all its dated pairs.
NEGATIVE_PAIRS_SQL = """
WITH k AS (SELECT rental_car_id, count(*) AS n FROM rental_cars WHERE rental_car_id IS NOT NULL GROUP BY 1),
d AS (SELECT p.rental_car_id, date_sub('day', p.date, r.date) AS days
      FROM rental_moment_data p JOIN delivery_moment_data r USING (rental_car_id)
      WHERE p.date IS NOT NULL AND r.date IS NOT NULL),
s AS (SELECT rental_car_id, count(*) FILTER (WHERE days < 0) AS neg,
             coalesce(sum(days) FILTER (WHERE days < 0), 0) AS neg_days, count(*) AS n FROM d GROUP BY 1)
SELECT rental_car_id, CAST(k.n * s.neg AS BIGINT) AS negative_pairs, CAST(k.n * s.neg_days AS BIGINT) AS negative_days,
       CAST(k.n * s.n AS BIGINT) AS all_pairs
FROM s JOIN k USING (rental_car_id) WHERE s.neg > 0
"""

# Exact median, 90th and 99th percentile (rank ceil(q * pairs)) of whole days by car type.
PAIR_DAYS_QUANTILES_SQL = f"""
WITH h AS (SELECT car_type, rental_days AS days, count(*) AS n FROM ({ALL_JOIN_PAIRS_SQL})
           WHERE rental_days IS NOT NULL GROUP BY 1, 2),
c AS (SELECT car_type, days, sum(n) OVER (PARTITION BY car_type ORDER BY days) AS cum,
             sum(n) OVER (PARTITION BY car_type) AS total FROM h)
SELECT car_type, CAST(max(total) AS BIGINT) AS pairs,
       CAST(min(days) FILTER (WHERE cum >= (50 * total + 99) // 100) AS BIGINT) AS p50,
       CAST(min(days) FILTER (WHERE cum >= (90 * total + 99) // 100) AS BIGINT) AS p90,
       CAST(min(days) FILTER (WHERE cum >= (99 * total + 99) // 100) AS BIGINT) AS p99
FROM c GROUP BY 1
"""


# Weekly pickups, returns, net inflow and running balance per office.
OFFICE_WEEK_SQL = """
WITH p AS (SELECT office_data_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS n FROM rental_moment_data
           WHERE office_data_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT office_data_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS n FROM delivery_moment_data
      WHERE office_data_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT office_data_id, week, coalesce(p.n, 0) AS pickups, coalesce(r.n, 0) AS returns,
             coalesce(r.n, 0) - coalesce(p.n, 0) AS net
      FROM p FULL JOIN r USING (office_data_id, week))
SELECT office_data_id, week, CAST(pickups AS BIGINT) AS pickups, CAST(returns AS BIGINT) AS returns,
       CAST(net AS BIGINT) AS net,
       CAST(sum(net) OVER (PARTITION BY office_data_id ORDER BY week) AS BIGINT) AS balance
FROM f
"""
