"""Reference SQL for the audits, run in DuckDB by the tests over the same tables."""

from fleetcube.schemas import INT_RANGES, PRIMARY_KEYS, REFERENCES, SOURCE_SCHEMAS, TABLE_NAMES, TEXT_LIMITS

# Nulls per declared column.
NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t in TABLE_NAMES for c in SOURCE_SCHEMAS[t].fieldNames())

# Repeated keys and extra rows per keyed table.
PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
    f"CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows "
    f"FROM (SELECT {k}, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k})"
    for t, k in PRIMARY_KEYS.items())

# Child rows whose non-null reference has no parent.
FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS violations FROM {child} x WHERE x.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} y WHERE y.{pcol} = x.{col})"
    for child, col, parent, pcol in REFERENCES)

# Overlong text (characters) and out-of-range integers.
TYPE_BOUNDS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'length' AS limit_kind, "
     f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {t}"
     for t, c, n in TEXT_LIMITS]
    + [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'range' AS limit_kind, "
       f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi})) AS BIGINT) AS violations FROM {t}"
       for t, c, lo, hi in INT_RANGES])

# All audits in one shape.
QUALITY_REPORT_SQL = f"""
SELECT table_name, column_name, 'not_null' AS rule, violations FROM ({NOT_NULL_SQL})
UNION ALL SELECT table_name, key_column, 'primary_key', extra_rows FROM ({PRIMARY_KEY_SQL})
UNION ALL SELECT child_table, child_column, 'foreign_key', violations FROM ({FOREIGN_KEY_SQL})
UNION ALL SELECT table_name, column_name, limit_kind, violations FROM ({TYPE_BOUNDS_SQL})
"""


def _quarantine_for(table: str) -> str:
    cols = SOURCE_SCHEMAS[table].fieldNames()
    any_null = " OR ".join(f"x.{c} IS NULL" for c in cols)
    conds = [f"WHEN {any_null} THEN 'not_null'"]
    if table in PRIMARY_KEYS:
        k = PRIMARY_KEYS[table]
        conds.append(f"WHEN (SELECT count(*) FROM {table} y WHERE y.{k} = x.{k}) > 1 THEN 'primary_key'")
    orphans = [f"(x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{c}))"
               for child, c, p, pc in REFERENCES if child == table]
    if orphans:
        conds.append(f"WHEN {' OR '.join(orphans)} THEN 'foreign_key'")
    longs = [f"length(x.{c}) > {n}" for t, c, n in TEXT_LIMITS if t == table]
    if longs:
        conds.append(f"WHEN {' OR '.join(longs)} THEN 'length'")
    reason = "CASE " + " ".join(conds) + " ELSE 'clean' END"
    return (f"SELECT '{table}' AS table_name, reason, CAST(count(*) AS BIGINT) AS rows "
            f"FROM (SELECT {reason} AS reason FROM {table} x) GROUP BY reason")


# Rows per table and first broken rule.
QUARANTINE_SQL = " UNION ALL ".join(_quarantine_for(t) for t in TABLE_NAMES)

# Rows read per table.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLE_NAMES)
