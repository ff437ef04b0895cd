"""Reference SQL for the planning reports and the clean fleet, run in DuckDB over the source tables."""

_RENTALS = """
rentals AS (SELECT * FROM rental_agreements QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY revision_id DESC) = 1)
"""

EXPECTED_RETURNS_SQL = f"""
WITH {_RENTALS},
t AS (SELECT date_trunc('day', greatest(max(departure_date), max(entrance_date))) + INTERVAL 1 DAY AS t FROM rental_agreements),
ended AS (SELECT departure_office_id AS d, entrance_office_id AS e, epoch_us(entrance_date) - epoch_us(departure_date) AS len
          FROM rentals WHERE entrance_date > departure_date),
still_out AS (SELECT rental_id, departure_office_id AS d, epoch_us((SELECT t FROM t)) - epoch_us(departure_date) AS age
              FROM rentals WHERE entrance_date IS NULL AND departure_date IS NOT NULL),
lasted AS (SELECT rental_id, o.d, (len - age) // 86400000000 + 1 AS k, count(*) OVER (PARTITION BY rental_id) AS n
           FROM still_out o JOIN ended ON len >= age),
leaving AS (SELECT d, k, sum(1.0 / n) AS cars FROM lasted WHERE k <= 28 GROUP BY ALL),
shares AS (SELECT d, e, count(*) / sum(count(*)) OVER (PARTITION BY d) AS share FROM ended GROUP BY d, e),
expected AS (SELECT e, k, sum(cars * share) AS cars FROM leaving JOIN shares USING (d) GROUP BY ALL)
SELECT o.office_data_id, CAST((SELECT t FROM t) + to_days(CAST(days.k - 1 AS INTEGER)) AS DATE) AS day, coalesce(x.cars, 0.0) AS expected_cars
FROM office_data o CROSS JOIN range(1, 29) days(k) LEFT JOIN expected x ON x.e = o.office_data_id AND x.k = days.k
"""


def _transfer_round(source: str, scope: str, area: str) -> str:
    """Number the single cars and gaps of each area; equal numbers meet, the others go on to the next round."""
    return f"""
{scope}_line AS (SELECT * EXCLUDE (k, meets), row_number() OVER (PARTITION BY month{area}, sends ORDER BY office, u) AS k,
                 least(count(*) FILTER (sends) OVER (PARTITION BY month{area}), count(*) FILTER (NOT sends) OVER (PARTITION BY month{area})) AS meets
          FROM {source}),
{scope}_moves AS (SELECT month, max(office) FILTER (sends) AS from_office_id, max(office) FILTER (NOT sends) AS to_office_id, '{scope}' AS scope
           FROM {scope}_line WHERE k <= meets GROUP BY month{area}, k),
{scope}_rest AS (SELECT * FROM {scope}_line WHERE k > meets)"""


CAR_TRANSFER_SQL = f"""
WITH {_RENTALS},
known AS (SELECT CAST(date_trunc('month', entrance_date) AS DATE) AS month, departure_office_id AS d, entrance_office_id AS e FROM rentals
          WHERE entrance_date IS NOT NULL AND departure_office_id IN (SELECT office_data_id FROM office_data)
            AND entrance_office_id IN (SELECT office_data_id FROM office_data)),
net AS (SELECT month, office, CAST(sum(n) AS BIGINT) AS n FROM (SELECT month, e AS office, 1 AS n FROM known UNION ALL SELECT month, d, -1 FROM known) GROUP BY ALL),
units AS (SELECT month, office, city, state, n > 0 AS sends, unnest(range(abs(n))) AS u, 0 AS k, 0 AS meets
          FROM net JOIN office_data ON office_data_id = office WHERE n <> 0),
{_transfer_round("units", "city", ", city, state")},
{_transfer_round("city_rest", "state", ", state")},
{_transfer_round("state_rest", "any", "")}
SELECT month, from_office_id, to_office_id, scope, count(*) AS cars
FROM (SELECT * FROM city_moves UNION ALL SELECT * FROM state_moves UNION ALL SELECT * FROM any_moves) GROUP BY ALL
"""

PLACEHOLDER_MATCHES_SQL = f"""
WITH {_RENTALS},
fits AS (SELECT DISTINCT r.rental_id, p.rental_car_id AS car, r.departure_date AS a, r.entrance_date AS b
         FROM rentals r
         JOIN rental_moment_data p ON p.office_data_id = r.departure_office_id
              AND p.date BETWEEN r.departure_date - INTERVAL 60 MINUTE AND r.departure_date + INTERVAL 60 MINUTE
         JOIN delivery_moment_data q ON q.rental_car_id = p.rental_car_id AND q.office_data_id = r.entrance_office_id
              AND q.date BETWEEN r.entrance_date - INTERVAL 60 MINUTE AND r.entrance_date + INTERVAL 60 MINUTE
         WHERE r.rental_car_id = 1 AND p.rental_car_id <> 1),
free AS (SELECT * FROM fits f WHERE NOT EXISTS (FROM rentals x WHERE x.rental_car_id = f.car AND x.departure_date < f.b
                                                AND f.a < coalesce(x.entrance_date, TIMESTAMP '9999-01-01'))),
counted AS (SELECT rental_id, count(*) AS candidates, min(car) AS car FROM free GROUP BY 1),
contested AS (SELECT DISTINCT f.rental_id FROM free f JOIN free g ON f.car = g.car AND f.rental_id <> g.rental_id AND f.a < g.b AND g.a < f.b)
SELECT r.rental_id, coalesce(c.candidates, 0) AS candidates,
       CASE WHEN c.candidates = 1 AND r.rental_id NOT IN (SELECT rental_id FROM contested) THEN c.car END AS matched_car_id
FROM rentals r LEFT JOIN counted c USING (rental_id) WHERE r.rental_car_id = 1
"""


def _form(column: str) -> str:
    return f"lower(trim(regexp_replace({column}, '\\s+', ' ', 'g')))"


def _standing(catalog: str) -> str:
    """Catalog ids with the id that stands for all alike labels."""
    key = f"{catalog}_id"
    return f"""{catalog}_standing AS (
    SELECT {key}, first_value({key}) OVER (PARTITION BY {_form("description_es")} ORDER BY (SELECT count(*) FROM kept k WHERE k.{key} = c.{key}) DESC, {key}) AS stands
    FROM {catalog} c)"""


CLEAN_CARS_SQL = f"""
WITH kept AS (SELECT * FROM rental_cars QUALIFY row_number() OVER (PARTITION BY rental_car_id
              ORDER BY year DESC NULLS LAST, model DESC NULLS LAST, trade_mark_type_id DESC, car_type_id DESC, motor_type_id DESC,
                       niv DESC NULLS LAST, expedition DESC NULLS LAST, capacity DESC NULLS LAST) = 1),
{_standing("trade_mark_type")}, {_standing("car_type")}, {_standing("motor_type")},
models AS (SELECT model, first_value(model) OVER (PARTITION BY {_form("model")} ORDER BY count(*) DESC, model) AS spelling
           FROM kept WHERE model IS NOT NULL GROUP BY model)
SELECT rental_car_id, coalesce(m.stands, k.motor_type_id) AS motor_type_id, coalesce(b.stands, k.trade_mark_type_id) AS trade_mark_type_id,
       coalesce(t.stands, k.car_type_id) AS car_type_id, niv, year, spelling AS model, expedition, capacity
FROM kept k LEFT JOIN motor_type_standing m USING (motor_type_id) LEFT JOIN trade_mark_type_standing b USING (trade_mark_type_id)
LEFT JOIN car_type_standing t USING (car_type_id) LEFT JOIN models s ON s.model = k.model
"""
