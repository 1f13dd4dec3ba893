"""Reference SQL (DuckDB dialect) for the queries over several loads of the sources.

The landing tables are views under their own names, as in :mod:`tierlake.plans.reference_sql`, whose
formatted tables these queries start from.
"""

from tierlake.plans.reference_sql import FORMATTED_CTES


def _settled(name: str, price: str) -> str:
    """CTEs that end in ``name``: the feature table with the price lines of the relation ``price``."""
    one_per_key = "QUALIFY count(*) OVER (PARTITION BY Codi_Barri, year) = 1"
    latest = "QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY Codi_Barri, year)"
    return f"""
{name}_income AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (_ingested_at) FROM (
        SELECT Codi_Barri, Nom_Barri, Codi_Districte, year, rfd_index, _ingested_at FROM income_typed
        WHERE Codi_Barri <> 99 AND rfd_index IS NOT NULL AND Codi_Districte IS NOT NULL AND year BETWEEN 2013 AND 2017 {latest}
    )) {one_per_key}
),
{name}_density AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (_ingested_at) FROM (
        SELECT Codi_Barri, "Any" AS year, poblacio AS population, densitat_gross AS density_gross, densitat_net AS density_net,
               superficie AS surface, _ingested_at
        FROM density_records
        WHERE Codi_Barri IS NOT NULL AND "Any" BETWEEN 2013 AND 2017 AND poblacio IS NOT NULL AND densitat_gross IS NOT NULL
              AND densitat_net IS NOT NULL AND superficie IS NOT NULL {latest}
    )) {one_per_key}
),
{name}_price AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (_ingested_at) FROM (
        SELECT d.Codi_Barri, e.year AS year, e.PerMeter AS PerMeter, _ingested_at
        FROM (SELECT neigh_name, _ingested_at, unnest(info) AS e FROM {price})
        JOIN (SELECT DISTINCT Codi_Barri, lower(trim(Nom_Barri, ' ')) AS name_key FROM income_fmt WHERE year BETWEEN 2013 AND 2017) d
          ON lower(trim(neigh_name, ' ')) = d.name_key
        WHERE e.year BETWEEN 2013 AND 2017 AND e.PerMeter IS NOT NULL {latest}
    )) {one_per_key}
),
{name} AS (
    SELECT Codi_Barri, Nom_Barri, Codi_Districte, year, rfd_index, population, density_gross, density_net, surface,
           percent_rank() OVER (PARTITION BY year ORDER BY rfd_index) AS income_rank,
           ['low', 'mid', 'high'][ntile(3) OVER (PARTITION BY year ORDER BY PerMeter, Codi_Barri)] AS price_tier
    FROM {name}_income JOIN {name}_density USING (Codi_Barri, year) JOIN {name}_price USING (Codi_Barri, year)
)"""


ALL_PRICE_LINES = "(SELECT * FROM price_records UNION ALL BY NAME SELECT * FROM price_reloads)"
_CTES = f"WITH {FORMATTED_CTES}"

SETTLED_FEATURES_SQL = f"{_CTES},{_settled('after', ALL_PRICE_LINES)}\nSELECT * FROM after"

REFRESHED_YEARS_SQL = f"""{_CTES},{_settled('before', 'price_records')},{_settled('after', ALL_PRICE_LINES)}
SELECT coalesce(b.year, a.year) AS year, count(b.year) AS rows_before, count(a.year) AS rows_after,
       count(*) FILTER (WHERE b IS DISTINCT FROM a) AS changed_rows, changed_rows > 0 AS rewritten
FROM before b FULL JOIN after a ON a.Codi_Barri = b.Codi_Barri AND a.year = b.year
GROUP BY 1"""

PRICE_HISTORY_SQL = f"""
WITH lines AS (SELECT * FROM {ALL_PRICE_LINES}),
loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) AS n, lead(_ingested_at) OVER (ORDER BY _ingested_at) AS following
    FROM (SELECT DISTINCT _ingested_at FROM lines)
),
prices AS (
    SELECT DISTINCT neigh_name, e.year AS year, e.PerMeter AS PerMeter, _ingested_at
    FROM (SELECT neigh_name, _ingested_at, unnest(info) AS e FROM lines)
    WHERE e.year IS NOT NULL AND e.PerMeter IS NOT NULL
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY neigh_name, year, PerMeter ORDER BY n) AS run
    FROM prices JOIN loads USING (_ingested_at)
)
SELECT neigh_name, year, PerMeter, min(_ingested_at) AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM loads) THEN max(following) END AS valid_to
FROM runs GROUP BY neigh_name, year, PerMeter, run
"""

STORED_TABLES_SQL = f"""{_CTES},{_settled('after', ALL_PRICE_LINES)},
tables AS (
    SELECT 'landing' AS zone, 'income' AS table_name, count(*) AS rows FROM income_records
    UNION ALL SELECT 'landing', 'density', count(*) FROM density_records
    UNION ALL SELECT 'landing', 'price', count(*) FROM {ALL_PRICE_LINES}
    UNION ALL SELECT 'formatted', 'income', count(*) FROM income_fmt
    UNION ALL SELECT 'formatted', 'density', count(*) FROM density_fmt
    UNION ALL SELECT 'formatted', 'price', count(*) FROM (SELECT unnest(info) AS e FROM {ALL_PRICE_LINES})
              WHERE e.year IS NOT NULL AND e.PerMeter IS NOT NULL
    UNION ALL SELECT 'exploitation', 'features', count(*) FROM after
)
SELECT zone, table_name, 'orc' AS stored_format, rows FROM tables"""

BY_QUERY = {
    "zones_in_one_format": STORED_TABLES_SQL,
    "feature_table_dedup": SETTLED_FEATURES_SQL,
    "refresh_feature_table": REFRESHED_YEARS_SQL,
    "price_history": PRICE_HISTORY_SQL,
}
