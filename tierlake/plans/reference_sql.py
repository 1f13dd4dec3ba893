"""Reference SQL (DuckDB dialect) stating what the panel and run-history queries return.

Each constant is a self-contained query over the landing tables registered as views under
their own names (``income_records``, ``density_records``, ``price_records``, ``model_runs``,
``scored_rows``).  The tests run them in DuckDB and compare the Spark queries' rows with them.
They are written for clarity, not speed; the Spark plans are the product.
"""

# Formatted tables: lenient index, sentinel 99 dropped, density renamed, price flattened.
FORMATTED_CTES = r"""
income_typed AS (
    SELECT Codi_Barri, Nom_Barri, Codi_Districte, "Any" AS year,
           CASE WHEN regexp_full_match(trim(rfd_raw, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(rfd_raw, ' ') AS DOUBLE) END AS rfd_index,
           rfd_raw, _ingested_at
    FROM income_records
),
income_fmt AS (
    SELECT Codi_Barri, Nom_Barri, Codi_Districte, year, rfd_index FROM income_typed
    WHERE Codi_Barri IS NOT NULL AND Codi_Barri <> 99 AND rfd_index IS NOT NULL
),
density_fmt AS (
    SELECT Codi_Barri, "Any" AS year, poblacio AS population, densitat_gross AS density_gross,
           densitat_net AS density_net, superficie AS surface
    FROM density_records
),
price_elements AS (
    SELECT price_id, neigh_name, e.year AS year, e.PerMeter AS PerMeter
    FROM (SELECT price_id, neigh_name, unnest(info) AS e FROM price_records)
),
price_fmt AS (
    SELECT neigh_name, year, PerMeter FROM price_elements WHERE year IS NOT NULL AND PerMeter IS NOT NULL
)
"""

# The panel of the analysis years 2013 to 2017: price resolved by name key, three-way join.
PANEL_CTES = FORMATTED_CTES + r""",
dim AS (
    SELECT DISTINCT Codi_Barri, Nom_Barri, lower(trim(Nom_Barri, ' ')) AS name_key
    FROM income_fmt WHERE year BETWEEN 2013 AND 2017
),
resolved AS (
    SELECT p.neigh_name, p.year, p.PerMeter, d.Codi_Barri
    FROM price_fmt p JOIN dim d ON lower(trim(p.neigh_name, ' ')) = d.name_key
    WHERE p.year BETWEEN 2013 AND 2017
),
panel AS (
    SELECT i.Codi_Barri, i.Nom_Barri, i.Codi_Districte, i.year, i.rfd_index,
           d.population, d.density_gross, d.density_net, d.surface, r.PerMeter
    FROM (SELECT * FROM income_fmt WHERE year BETWEEN 2013 AND 2017) i
    JOIN (SELECT * FROM density_fmt WHERE year BETWEEN 2013 AND 2017) d
      ON i.Codi_Barri = d.Codi_Barri AND i.year = d.year
    JOIN resolved r ON i.Codi_Barri = r.Codi_Barri AND i.year = r.year
),
tiered AS (
    SELECT *, ntile(3) OVER (PARTITION BY year ORDER BY PerMeter ASC NULLS FIRST, Codi_Barri ASC NULLS FIRST) AS bucket,
           percent_rank() OVER (PARTITION BY year ORDER BY rfd_index ASC NULLS FIRST) AS income_rank
    FROM panel
),
features AS (
    SELECT Codi_Barri, Nom_Barri, Codi_Districte, year, rfd_index, population, density_gross, density_net,
           surface, income_rank, ['low', 'mid', 'high'][bucket] AS price_tier
    FROM tiered
)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


LENIENT_INDEX_SQL = _with(FORMATTED_CTES, "SELECT rfd_raw, rfd_index FROM income_typed")

INCOME_WITHOUT_SENTINEL_SQL = """
SELECT "Any", Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, poblacio, rfd_raw, _ingested_at
FROM income_records WHERE Codi_Barri IS NOT NULL AND Codi_Barri <> 99
"""

DENSITY_WITH_REQUIRED_SQL = """
SELECT * FROM density_records WHERE Codi_Barri IS NOT NULL AND "Any" IS NOT NULL AND densitat_gross IS NOT NULL
"""

INCOME_TYPED_SQL = _with(FORMATTED_CTES, "SELECT Codi_Barri, Nom_Barri, Codi_Districte, year, rfd_index FROM income_typed")

PRICE_ELEMENTS_SQL = _with(FORMATTED_CTES, "SELECT price_id, neigh_name, year, PerMeter FROM price_elements")

NAME_KEYS_SQL = "SELECT price_id, neigh_name, lower(trim(neigh_name, ' ')) AS name_key FROM price_records"

FORMATTED_INCOME_SQL = _with(FORMATTED_CTES, "SELECT * FROM income_fmt")
FORMATTED_DENSITY_SQL = _with(FORMATTED_CTES, "SELECT * FROM density_fmt")
FORMATTED_PRICE_SQL = _with(FORMATTED_CTES, "SELECT * FROM price_fmt")

FORMATTED_COUNTS_SQL = _with(
    FORMATTED_CTES,
    """SELECT 'income' AS source, count(*) AS formatted_rows FROM income_fmt
UNION ALL SELECT 'density', count(*) FROM density_fmt
UNION ALL SELECT 'price', count(*) FROM price_fmt""",
)

INCOME_REJECTS_SQL = _with(
    FORMATTED_CTES,
    """SELECT year AS "Any", Codi_Barri, Nom_Barri, rfd_raw, _ingested_at,
       CASE WHEN Codi_Barri IS NULL THEN 'null_code' WHEN Codi_Barri = 99 THEN 'sentinel' ELSE 'bad_index' END AS reason
FROM income_typed WHERE Codi_Barri IS NULL OR Codi_Barri = 99 OR rfd_index IS NULL""",
)

PRICE_REJECTS_SQL = """
SELECT price_id, neigh_name, NULL::INTEGER AS year, NULL::DOUBLE AS PerMeter, 'no_entries' AS reason
FROM price_records WHERE info IS NULL OR len(info) = 0
UNION ALL
SELECT price_id, neigh_name, e.year, e.PerMeter,
       CASE WHEN e.year IS NULL THEN 'null_year' ELSE 'null_price' END
FROM (SELECT price_id, neigh_name, unnest(info) AS e FROM price_records)
WHERE e.year IS NULL OR e.PerMeter IS NULL
"""

MALFORMED_ROWS_SQL = """
SELECT 'income_records' AS table_name,
       count(*) FILTER (WHERE "Any" IS NULL AND Codi_Districte IS NULL AND Nom_Districte IS NULL AND Codi_Barri IS NULL
                        AND Nom_Barri IS NULL AND poblacio IS NULL AND rfd_raw IS NULL) AS malformed_rows,
       count(*) AS total_rows FROM income_records
UNION ALL
SELECT 'density_records',
       count(*) FILTER (WHERE "Any" IS NULL AND Codi_Districte IS NULL AND Nom_Districte IS NULL AND Codi_Barri IS NULL
                        AND Nom_Barri IS NULL AND poblacio IS NULL AND superficie IS NULL AND densitat_gross IS NULL
                        AND densitat_net IS NULL),
       count(*) FROM density_records
UNION ALL
SELECT 'price_records',
       count(*) FILTER (WHERE price_id IS NULL AND neigh_name IS NULL AND district_id IS NULL AND district_name IS NULL
                        AND info IS NULL),
       count(*) FROM price_records
"""

FOLDED_COPIES_SQL = """
SELECT "Any", Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, poblacio, rfd_raw,
       min(_ingested_at) AS first_landed, max(_ingested_at) AS last_landed, count(*) AS copies
FROM income_records GROUP BY ALL
"""

ROWS_PER_YEAR_FOLDER_SQL = _with(FORMATTED_CTES, "SELECT year, count(*) AS rows FROM income_fmt GROUP BY year")

INCOME_IN_RANGE_SQL = _with(
    FORMATTED_CTES,
    "SELECT Codi_Barri, year, Nom_Barri, Codi_Districte, rfd_index FROM income_fmt WHERE year BETWEEN 2013 AND 2017",
)

DIMENSION_SQL = _with(PANEL_CTES, "SELECT Codi_Barri, Nom_Barri, name_key FROM dim")

RESOLVED_ALL_YEARS_SQL = (
    "WITH "
    + FORMATTED_CTES
    + """, all_dim AS (SELECT DISTINCT Codi_Barri, Nom_Barri, lower(trim(Nom_Barri, ' ')) AS name_key FROM income_fmt)
SELECT p.neigh_name, p.year, p.PerMeter, d.Codi_Barri
FROM price_fmt p LEFT JOIN all_dim d ON lower(trim(p.neigh_name, ' ')) = d.name_key"""
)

UNRESOLVED_NAMES_SQL = _with(
    PANEL_CTES,
    """SELECT neigh_name, count(*) AS price_rows FROM price_fmt p
WHERE year BETWEEN 2013 AND 2017
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.name_key = lower(trim(p.neigh_name, ' ')))
GROUP BY neigh_name""",
)

AMBIGUOUS_NAMES_SQL = _with(
    PANEL_CTES,
    """SELECT name_key, count(DISTINCT Codi_Barri) AS codes, list_sort(list(DISTINCT Codi_Barri)) AS code_list
FROM dim WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(DISTINCT Codi_Barri) >= 2""",
)

OFFENDER_SAMPLE_SQL = _with(
    PANEL_CTES,
    """SELECT DISTINCT neigh_name FROM price_fmt p
WHERE year BETWEEN 2013 AND 2017
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.name_key = lower(trim(p.neigh_name, ' ')))
ORDER BY neigh_name ASC NULLS FIRST LIMIT 5""",
)

PRICE_ID_AGREEMENT_SQL = _with(
    FORMATTED_CTES,
    """, keys AS (SELECT lower(trim(Nom_Barri, ' ')) AS name_key, list(DISTINCT Codi_Barri) AS codes
              FROM income_fmt WHERE Nom_Barri IS NOT NULL GROUP BY 1)
SELECT count(*) AS price_lines, count(k.codes) AS resolved_lines,
       count(*) FILTER (WHERE list_contains(k.codes, p.price_id)) AS aligned_lines
FROM price_records p LEFT JOIN keys k ON lower(trim(p.neigh_name, ' ')) = k.name_key""".lstrip(),
)

PANEL_SQL = _with(PANEL_CTES, "SELECT * FROM panel")

PANEL_CONTRACT_SQL = _with(
    PANEL_CTES,
    "SELECT Codi_Barri, Nom_Barri, Codi_Districte, year, rfd_index, population, density_gross, density_net, surface FROM panel",
)

PRICE_TERCILE_SQL = _with(PANEL_CTES, "SELECT Codi_Barri, year, PerMeter, bucket FROM tiered")

INCOME_PERCENT_RANK_SQL = _with(PANEL_CTES, "SELECT Codi_Barri, year, rfd_index, income_rank FROM tiered")

TIER_LABEL_SQL = _with(PANEL_CTES, "SELECT Codi_Barri, year, bucket, ['low', 'mid', 'high'][bucket] AS price_tier FROM tiered")

FEATURE_TABLE_SQL = _with(PANEL_CTES, "SELECT * FROM features")

CLASS_BALANCE_SQL = _with(PANEL_CTES, "SELECT price_tier, count(*) AS rows FROM features GROUP BY price_tier")

TIER_VALUE_AGREEMENT_SQL = _with(
    PANEL_CTES,
    """, ordered AS (
    SELECT year, PerMeter, bucket, row_number() OVER (PARTITION BY year ORDER BY PerMeter) AS pos,
           count(*) OVER (PARTITION BY year) AS n FROM tiered
), cuts AS (
    SELECT year, max(PerMeter) FILTER (WHERE pos = ceil(n / 3.0)) AS c1,
           max(PerMeter) FILTER (WHERE pos = ceil(2 * n / 3.0)) AS c2 FROM ordered GROUP BY year
)
SELECT t.year, count(*) AS rows,
       count(*) FILTER (WHERE t.bucket = CASE WHEN t.PerMeter <= c.c1 THEN 1 WHEN t.PerMeter <= c.c2 THEN 2 ELSE 3 END)
           AS agreeing_rows
FROM tiered t JOIN cuts c USING (year) GROUP BY t.year""".lstrip(),
)

PANEL_COVERAGE_SQL = _with(
    PANEL_CTES,
    """, years AS (SELECT range::INTEGER AS year FROM range(2013, 2018))
SELECT y.year,
  (SELECT count(DISTINCT Codi_Barri) FROM income_fmt i WHERE i.year = y.year) AS income_codes,
  (SELECT count(DISTINCT Codi_Barri) FROM density_fmt d WHERE d.year = y.year) AS density_codes,
  (SELECT count(DISTINCT Codi_Barri) FROM resolved r WHERE r.year = y.year) AS price_codes,
  (SELECT count(DISTINCT Codi_Barri) FROM panel p WHERE p.year = y.year) AS joined_codes,
  (SELECT count(*) FROM panel p WHERE p.year = y.year) AS joined_rows
FROM years y""".lstrip(),
)

CANONICAL_ORDER_SQL = _with(
    PANEL_CTES,
    """SELECT * FROM features ORDER BY Codi_Barri NULLS FIRST, Nom_Barri NULLS FIRST, Codi_Districte NULLS FIRST,
       year NULLS FIRST, rfd_index NULLS FIRST, population NULLS FIRST, density_gross NULLS FIRST,
       density_net NULLS FIRST, surface NULLS FIRST, income_rank NULLS FIRST, price_tier NULLS FIRST""",
)

FEATURE_FINGERPRINT_SQL = _with(
    PANEL_CTES,
    """SELECT substr(sha256(CAST(count(*) AS VARCHAR) || '|struct<Codi_Barri:bigint,Nom_Barri:string,Codi_Districte:bigint,'
       || 'year:int,rfd_index:double,population:int,density_gross:double,density_net:double,surface:double,'
       || 'income_rank:double,price_tier:string>'), 1, 16) AS fingerprint FROM features""",
)

GATE_NOT_EMPTY_SQL = _with(PANEL_CTES, "SELECT 'not_empty' AS \"check\", count(*) AS observed, count(*) > 0 AS passed FROM features")

GATE_NO_NULLS_SQL = _with(
    PANEL_CTES,
    """SELECT column_name, nulls, nulls = 0 AS passed FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE Codi_Barri IS NULL) AS Codi_Barri,
                  count(*) FILTER (WHERE Codi_Districte IS NULL) AS Codi_Districte,
                  count(*) FILTER (WHERE year IS NULL) AS year,
                  count(*) FILTER (WHERE rfd_index IS NULL) AS rfd_index,
                  count(*) FILTER (WHERE population IS NULL) AS population,
                  count(*) FILTER (WHERE density_gross IS NULL) AS density_gross,
                  count(*) FILTER (WHERE density_net IS NULL) AS density_net,
                  count(*) FILTER (WHERE surface IS NULL) AS surface,
                  count(*) FILTER (WHERE income_rank IS NULL) AS income_rank,
                  count(*) FILTER (WHERE price_tier IS NULL) AS price_tier FROM features)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)""",
)

GATE_UNIQUE_KEY_SQL = _with(
    PANEL_CTES, "SELECT Codi_Barri, year, count(*) AS rows FROM features GROUP BY Codi_Barri, year HAVING count(*) > 1"
)

GATE_MIN_CLASSES_SQL = _with(
    PANEL_CTES,
    """SELECT 'min_classes' AS "check", count(DISTINCT price_tier) + max(CASE WHEN price_tier IS NULL THEN 1 ELSE 0 END) AS observed,
       count(DISTINCT price_tier) + max(CASE WHEN price_tier IS NULL THEN 1 ELSE 0 END) >= 3 AS passed FROM features""",
)

GATE_NAN_COUNTS_SQL = _with(
    PANEL_CTES,
    """SELECT c AS column_name, nans, nulls, nans = 0 AS passed FROM (
  SELECT 'rfd_index' AS c, count(*) FILTER (WHERE isnan(rfd_index)) AS nans, count(*) FILTER (WHERE rfd_index IS NULL) AS nulls FROM features
  UNION ALL SELECT 'density_gross', count(*) FILTER (WHERE isnan(density_gross)), count(*) FILTER (WHERE density_gross IS NULL) FROM features
  UNION ALL SELECT 'density_net', count(*) FILTER (WHERE isnan(density_net)), count(*) FILTER (WHERE density_net IS NULL) FROM features
  UNION ALL SELECT 'surface', count(*) FILTER (WHERE isnan(surface)), count(*) FILTER (WHERE surface IS NULL) FROM features
  UNION ALL SELECT 'income_rank', count(*) FILTER (WHERE isnan(income_rank)), count(*) FILTER (WHERE income_rank IS NULL) FROM features)""",
)

# Run history: metrics recomputed from scored rows, leaderboards and registry versions.
CLASS_COUNTS_CTE = r"""
cells AS (SELECT run_id, price_tier AS a, predicted_tier AS p, count(*) AS n FROM scored_rows GROUP BY ALL),
classes AS (SELECT run_id, a AS cls FROM cells UNION SELECT run_id, p FROM cells),
per_class AS (
    SELECT c.run_id, c.cls,
           coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = c.run_id AND x.a = c.cls), 0) AS support,
           coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = c.run_id AND x.p = c.cls), 0) AS predicted,
           coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = c.run_id AND x.a = c.cls AND x.p = c.cls), 0) AS hits
    FROM classes c
),
scores AS (
    SELECT *, CASE WHEN predicted > 0 THEN hits / predicted ELSE 0 END AS prec,
              CASE WHEN support > 0 THEN hits / support ELSE 0 END AS rec
    FROM per_class
)
"""

CLASSIFICATION_METRICS_SQL = _with(
    CLASS_COUNTS_CTE,
    """SELECT run_id, sum(support)::BIGINT AS rows, sum(hits) / sum(support) AS accuracy,
       sum(support * prec) / sum(support) AS weighted_precision,
       sum(support * rec) / sum(support) AS weighted_recall,
       sum(support * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(support) AS f1
FROM scores GROUP BY run_id""",
)

PER_CLASS_METRICS_SQL = """
WITH tiers AS (SELECT unnest(['low', 'mid', 'high']) AS tier),
runs AS (SELECT DISTINCT run_id FROM scored_rows)
SELECT r.run_id, t.tier,
       count(s.run_id) FILTER (WHERE s.price_tier = t.tier) AS support,
       count(s.run_id) FILTER (WHERE s.predicted_tier = t.tier) AS predicted_rows,
       coalesce(count(s.run_id) FILTER (WHERE s.price_tier = t.tier AND s.predicted_tier = t.tier)
                / nullif(count(s.run_id) FILTER (WHERE s.price_tier = t.tier), 0), 0) AS recall,
       coalesce(count(s.run_id) FILTER (WHERE s.price_tier = t.tier AND s.predicted_tier = t.tier)
                / nullif(count(s.run_id) FILTER (WHERE s.predicted_tier = t.tier), 0), 0) AS precision
FROM runs r CROSS JOIN tiers t LEFT JOIN scored_rows s ON s.run_id = r.run_id
GROUP BY r.run_id, t.tier
"""

CONFUSION_MATRIX_SQL = """
WITH tiers AS (SELECT unnest(['low', 'mid', 'high']) AS tier),
runs AS (SELECT DISTINCT run_id FROM scored_rows),
cells AS (SELECT run_id, price_tier, predicted_tier, count(*) AS n FROM scored_rows GROUP BY ALL)
SELECT r.run_id, a.tier AS actual_tier, p.tier AS predicted_tier, coalesce(c.n, 0) AS rows
FROM runs r CROSS JOIN tiers a CROSS JOIN tiers p
LEFT JOIN cells c ON c.run_id = r.run_id AND c.price_tier = a.tier AND c.predicted_tier = p.tier
"""

LEADERBOARD_SQL = """
SELECT run_id, search_id, algorithm, metrics['accuracy'] AS accuracy,
       row_number() OVER (PARTITION BY search_id ORDER BY metrics['accuracy'] DESC, position ASC, run_id ASC)::INTEGER AS rank,
       row_number() OVER (PARTITION BY search_id ORDER BY metrics['accuracy'] DESC, position ASC, run_id ASC) = 1 AS is_best
FROM model_runs WHERE status = 'FINISHED' AND metrics['accuracy'] IS NOT NULL
"""

METRICS_LONG_SQL = """
SELECT run_id, algorithm, e.key AS metric, e.value AS score
FROM (SELECT run_id, algorithm, unnest(map_entries(metrics)) AS e FROM model_runs WHERE metrics IS NOT NULL)
"""

FINISHED_RUN_LOOKUP_SQL = """
WITH pairs AS (SELECT DISTINCT experiment, fingerprint FROM model_runs),
best AS (
    SELECT experiment, fingerprint, run_id, started_at,
           row_number() OVER (PARTITION BY experiment, fingerprint ORDER BY started_at DESC, run_id DESC) AS k
    FROM model_runs WHERE status = 'FINISHED'
)
SELECT p.experiment, p.fingerprint, b.run_id, b.started_at
FROM pairs p LEFT JOIN best b ON b.experiment = p.experiment AND b.fingerprint = p.fingerprint AND b.k = 1
"""

MODEL_VERSIONS_SQL = """
WITH calls AS (
    SELECT model_name, search_id, min(started_at) AS opened
    FROM model_runs GROUP BY model_name, search_id
    HAVING bool_and(status = 'FINISHED' AND metrics['accuracy'] IS NOT NULL)
),
winners AS (
    SELECT search_id, run_id, algorithm FROM (
        SELECT search_id, run_id, algorithm,
               row_number() OVER (PARTITION BY search_id ORDER BY metrics['accuracy'] DESC, position ASC, run_id ASC) AS k
        FROM model_runs WHERE status = 'FINISHED' AND metrics['accuracy'] IS NOT NULL) WHERE k = 1
),
versioned AS (
    SELECT c.model_name, row_number() OVER (PARTITION BY c.model_name ORDER BY c.opened, c.search_id)::INTEGER AS version,
           c.search_id, w.run_id, w.algorithm
    FROM calls c JOIN winners w USING (search_id)
)
SELECT model_name, version, search_id, run_id, algorithm,
       CASE WHEN version = max(version) OVER (PARTITION BY model_name) THEN 'Production' ELSE 'Archived' END AS stage
FROM versioned
"""

ROW_COUNTS_SQL = _with(
    PANEL_CTES,
    """SELECT 'landing_income' AS stage, count(*) AS rows FROM income_records
UNION ALL SELECT 'landing_density', count(*) FROM density_records
UNION ALL SELECT 'landing_price', count(*) FROM price_records
UNION ALL SELECT 'formatted_income', count(*) FROM income_fmt
UNION ALL SELECT 'formatted_density', count(*) FROM density_fmt
UNION ALL SELECT 'formatted_price', count(*) FROM price_fmt
UNION ALL SELECT 'feature_table', count(*) FROM features""",
)

RENAMED_DENSITY_SQL = """
SELECT "Any", Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, poblacio, superficie, densitat_gross, densitat_net
FROM density_records
"""

STAMPED_PRICE_SQL = """
SELECT price_id, neigh_name, district_id, district_name, info, TIMESTAMPTZ '2020-01-01 00:00:00+00' AS _ingested_at
FROM price_records
"""

# An empty quoted field reads back as NULL from CSV, which the landing contract allows.
LANDED_INCOME_SQL = """
SELECT "Any", Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, poblacio, nullif(rfd_raw, '') AS rfd_raw,
       TIMESTAMPTZ '2020-01-01 00:00:00+00' AS _ingested_at FROM income_records
"""

LANDED_DENSITY_SQL = """
SELECT "Any", Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, poblacio, superficie, densitat_gross, densitat_net,
       TIMESTAMPTZ '2020-01-01 00:00:00+00' AS _ingested_at FROM density_records
"""

LANDED_PRICE_SQL = STAMPED_PRICE_SQL

DENSITY_SOURCE_KEYS_SQL = """
SELECT "Any", Codi_Districte, Nom_Districte, Codi_Barri, Nom_Barri, poblacio AS "Població",
       superficie AS "Superfície (ha)", densitat_gross AS "Densitat (hab/ha)", densitat_net AS "Densitat neta (hab/ha)"
FROM density_records
"""

PRICE_SOURCE_KEYS_SQL = """
SELECT price_id AS "_id", neigh_name AS "neigh_name ", district_id, district_name, info FROM price_records
"""

LANDED_COUNTS_SQL = """
SELECT 'income' AS source, count(*) AS landed_rows FROM income_records
UNION ALL SELECT 'density', count(*) FROM density_records
UNION ALL SELECT 'price', count(*) FROM price_records
"""

LABEL_INDEX_SQL = _with(
    PANEL_CTES,
    """SELECT price_tier, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, price_tier ASC) - 1)::INTEGER AS label_index
FROM features WHERE price_tier IS NOT NULL GROUP BY price_tier""",
)

TIER_TRANSITIONS_SQL = _with(
    PANEL_CTES,
    """, tiers AS (SELECT DISTINCT Codi_Barri, year, price_tier FROM features),
years AS (SELECT DISTINCT Codi_Barri, year FROM tiers),
nxt AS (SELECT Codi_Barri, year, lead(year) OVER (PARTITION BY Codi_Barri ORDER BY year) AS to_year FROM years)
SELECT n.year AS from_year, n.to_year, a.price_tier AS from_tier, b.price_tier AS to_tier,
       count(DISTINCT n.Codi_Barri) AS neighbourhoods
FROM nxt n JOIN tiers a ON a.Codi_Barri = n.Codi_Barri AND a.year = n.year
JOIN tiers b ON b.Codi_Barri = n.Codi_Barri AND b.year = n.to_year
WHERE n.to_year IS NOT NULL GROUP BY ALL""",
)

QUARANTINE_SUMMARY_SQL = _with(
    FORMATTED_CTES,
    """, rejects AS (
    SELECT 'income' AS source,
           CASE WHEN Codi_Barri IS NULL THEN 'null_code' WHEN Codi_Barri = 99 THEN 'sentinel' ELSE 'bad_index' END AS reason,
           year
    FROM income_typed WHERE Codi_Barri IS NULL OR Codi_Barri = 99 OR rfd_index IS NULL
    UNION ALL
    SELECT 'price', 'no_entries', NULL::INTEGER FROM price_records WHERE info IS NULL OR len(info) = 0
    UNION ALL
    SELECT 'price', CASE WHEN year IS NULL THEN 'null_year' ELSE 'null_price' END, year
    FROM price_elements WHERE year IS NULL OR PerMeter IS NULL
)
SELECT source, reason, year, count(*) AS rows FROM rejects GROUP BY ALL""",
)

DISTRICT_TIER_MIX_SQL = _with(
    PANEL_CTES,
    """SELECT Codi_Districte, year, count(*) FILTER (WHERE price_tier = 'low') AS low,
       count(*) FILTER (WHERE price_tier = 'mid') AS mid, count(*) FILTER (WHERE price_tier = 'high') AS high,
       count(*) AS rows
FROM features GROUP BY Codi_Districte, year""",
)

# Columns of the feature contract whose NULLs the checks count (the name column is exempt).
_CHECKED_COLUMNS = ["Codi_Barri", "Codi_Districte", "year", "rfd_index", "population", "density_gross",
                    "density_net", "surface", "income_rank", "price_tier"]

PUBLISH_CHECKS_SQL = _with(
    PANEL_CTES,
    """, unresolved AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT neigh_name FROM price_fmt p
    WHERE year BETWEEN 2013 AND 2017
      AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.name_key = lower(trim(p.neigh_name, ' '))))
), nulls AS (
    SELECT """ + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _CHECKED_COLUMNS) + """ AS n FROM features
), dup AS (
    SELECT count(*) AS n FROM (SELECT 1 FROM features GROUP BY Codi_Barri, year HAVING count(*) > 1)
), classes AS (
    SELECT count(DISTINCT price_tier) + coalesce(max(CASE WHEN price_tier IS NULL THEN 1 ELSE 0 END), 0) AS n FROM features
)
SELECT 'unresolved_names' AS "check", n AS observed, n = 0 AS passed FROM unresolved
UNION ALL SELECT 'not_empty', count(*), count(*) > 0 FROM features
UNION ALL SELECT 'columns', 0::BIGINT, true
UNION ALL SELECT 'no_nulls', n, n = 0 FROM nulls
UNION ALL SELECT 'unique_key', n, n = 0 FROM dup
UNION ALL SELECT 'min_classes', n, n >= 3 FROM classes""",
)

# The first check that fails, in the order of the rows above; training has no fixed rows, so nothing depends on it.
REBUILD_STAGES_SQL = f"""
WITH {FORMATTED_CTES},
checks AS (SELECT *, row_number() OVER () AS place FROM ({PUBLISH_CHECKS_SQL})),
failed AS (SELECT min_by("check", place) FILTER (WHERE NOT passed) AS "check" FROM checks)
SELECT 1 AS seq, 'format_income' AS stage, 'done' AS status, count(*) AS rows, NULL AS failed_check FROM income_fmt
UNION ALL SELECT 2, 'format_density', 'done', count(*), NULL FROM density_fmt
UNION ALL SELECT 3, 'format_price', 'done', count(*), NULL FROM price_fmt
UNION ALL SELECT 4, 'publish_feature_table', CASE WHEN "check" IS NULL THEN 'done' ELSE 'failed' END,
                 CASE WHEN "check" IS NULL THEN (SELECT observed FROM checks WHERE "check" = 'not_empty') END, "check" FROM failed
UNION ALL SELECT 5, 'train_and_select', CASE WHEN "check" IS NULL THEN 'done' ELSE 'not_run' END, NULL, NULL FROM failed
"""

GATE_SUITE_SQL = _with(
    PANEL_CTES,
    """, m AS (
    SELECT 1 AS seq, 'not_empty' AS "check", NULL::VARCHAR AS subject, count(*) AS observed, count(*) > 0 AS passed
    FROM features
    UNION ALL SELECT 2, 'columns', NULL, 0::BIGINT, true
"""
    + "".join(
        f"    UNION ALL SELECT {3 + i}, 'no_nulls', '{c}', count(*) FILTER (WHERE {c} IS NULL),"
        f" count(*) FILTER (WHERE {c} IS NULL) = 0 FROM features\n"
        for i, c in enumerate(_CHECKED_COLUMNS)
    )
    + f"""    UNION ALL SELECT {3 + len(_CHECKED_COLUMNS)}, 'unique_key', NULL, n, n = 0
    FROM (SELECT count(*) AS n FROM (SELECT 1 FROM features GROUP BY Codi_Barri, year HAVING count(*) > 1))
    UNION ALL SELECT {4 + len(_CHECKED_COLUMNS)}, 'min_classes', NULL, n, n >= 3
    FROM (SELECT count(DISTINCT price_tier) + coalesce(max(CASE WHEN price_tier IS NULL THEN 1 ELSE 0 END), 0) AS n
          FROM features)
)
SELECT seq::INTEGER AS seq, "check", subject, observed, passed FROM m
WHERE seq <= coalesce((SELECT max(seq) FROM m WHERE "check" = (SELECT "check" FROM m WHERE NOT passed ORDER BY seq LIMIT 1)), 1000000)
ORDER BY seq""",
)

ONE_HOT_SQL = _with(
    PANEL_CTES,
    """, fit AS (
    SELECT CAST(Codi_Districte AS VARCHAR) AS cat, count(*) AS n FROM features
    WHERE year BETWEEN 2013 AND 2016 AND Codi_Districte IS NOT NULL GROUP BY 1
), idx AS (SELECT cat, (row_number() OVER (ORDER BY n DESC, cat ASC) - 1)::INTEGER AS slot FROM fit)
SELECT f.Codi_Barri, f.year, f.Codi_Districte, i.slot, (SELECT count(*) FROM fit)::INTEGER AS width
FROM features f LEFT JOIN idx i ON CAST(f.Codi_Districte AS VARCHAR) = i.cat""",
)

ASSEMBLED_FEATURES_SQL = _with(
    PANEL_CTES,
    """SELECT Codi_Barri, year, [rfd_index, population::DOUBLE, density_gross, density_net, surface] AS features
FROM features
WHERE price_tier IS NOT NULL AND rfd_index IS NOT NULL AND population IS NOT NULL AND density_gross IS NOT NULL
  AND density_net IS NOT NULL AND surface IS NOT NULL""",
)

WRITE_ONCE_SQL = _with(
    FORMATTED_CTES,
    """SELECT 1 AS call, 'written' AS action, (SELECT count(*) FROM density_fmt) AS rows_after
UNION ALL SELECT 2, 'skipped', (SELECT count(*) FROM density_fmt)
UNION ALL SELECT 3, 'written', (SELECT count(*) FROM income_fmt)
UNION ALL SELECT 4, 'written', (SELECT count(*) FROM density_fmt)""",
)

RESUME_SQL = _with(
    FORMATTED_CTES,
    """SELECT 'landing' AS zone, 'income' AS source, 'skipped' AS action, (SELECT count(*) FROM income_records) AS rows
UNION ALL SELECT 'landing', 'density', 'skipped', (SELECT count(*) FROM density_records)
UNION ALL SELECT 'landing', 'price', 'skipped', (SELECT count(*) FROM price_records)
UNION ALL SELECT 'formatted', 'income', 'skipped', (SELECT count(*) FROM income_fmt)
UNION ALL SELECT 'formatted', 'density', 'written', (SELECT count(*) FROM density_fmt)
UNION ALL SELECT 'formatted', 'price', 'written', (SELECT count(*) FROM price_fmt)""",
)

PRICE_FEATURE_CORRELATION_SQL = _with(
    PANEL_CTES,
    """SELECT year, count(*) AS rows, corr(PerMeter, rfd_index) AS corr_rfd_index,
       corr(PerMeter, population::DOUBLE) AS corr_population, corr(PerMeter, density_gross) AS corr_density_gross,
       corr(PerMeter, density_net) AS corr_density_net, corr(PerMeter, surface) AS corr_surface
FROM panel GROUP BY year""",
)

BY_QUERY = {
    "lenient_cast": LENIENT_INDEX_SQL,
    "drop_sentinel": INCOME_WITHOUT_SENTINEL_SQL,
    "drop_nulls": DENSITY_WITH_REQUIRED_SQL,
    "typed_projection": INCOME_TYPED_SQL,
    "flatten_records": PRICE_ELEMENTS_SQL,
    "normalize_key": NAME_KEYS_SQL,
    "format_income": FORMATTED_INCOME_SQL,
    "format_density": FORMATTED_DENSITY_SQL,
    "format_price": FORMATTED_PRICE_SQL,
    "format_sources": FORMATTED_COUNTS_SQL,
    "table_scan": FORMATTED_INCOME_SQL,
    "range_scan": INCOME_IN_RANGE_SQL,
    "partitioned_sink": ROWS_PER_YEAR_FOLDER_SQL,
    "overwrite_sink": FORMATTED_PRICE_SQL,
    "income_rejects": INCOME_REJECTS_SQL,
    "price_rejects": PRICE_REJECTS_SQL,
    "malformed_records": MALFORMED_ROWS_SQL,
    "dedupe_landed_rows": FOLDED_COPIES_SQL,
    "distinct_dimension": DIMENSION_SQL,
    "resolve_by_name": RESOLVED_ALL_YEARS_SQL,
    "unresolved_names": UNRESOLVED_NAMES_SQL,
    "ambiguous_names": AMBIGUOUS_NAMES_SQL,
    "offender_sample": OFFENDER_SAMPLE_SQL,
    "price_id_code_agreement": PRICE_ID_AGREEMENT_SQL,
    "panel_join": PANEL_SQL,
    "contract_projection": PANEL_CONTRACT_SQL,
    "group_tiers": PRICE_TERCILE_SQL,
    "group_percent_rank": INCOME_PERCENT_RANK_SQL,
    "bucket_label": TIER_LABEL_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "tier_value_agreement": TIER_VALUE_AGREEMENT_SQL,
    "panel_coverage": PANEL_COVERAGE_SQL,
    "canonical_order": CANONICAL_ORDER_SQL,
    "data_fingerprint": FEATURE_FINGERPRINT_SQL,
    "model_leaderboard": LEADERBOARD_SQL,
    "metrics_long": METRICS_LONG_SQL,
    "finished_run_lookup": FINISHED_RUN_LOOKUP_SQL,
    "model_versions": MODEL_VERSIONS_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "label_index": LABEL_INDEX_SQL,
    "rename_columns": RENAMED_DENSITY_SQL,
    "load_timestamp": STAMPED_PRICE_SQL,
    "land_income": LANDED_INCOME_SQL,
    "land_density": LANDED_DENSITY_SQL,
    "land_price": LANDED_PRICE_SQL,
    "land_sources": LANDED_COUNTS_SQL,
    "json_array_scan": DENSITY_SOURCE_KEYS_SQL,
    "json_lines_scan": PRICE_SOURCE_KEYS_SQL,
    "tier_transitions": TIER_TRANSITIONS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "district_tier_mix": DISTRICT_TIER_MIX_SQL,
    "publish_feature_table": PUBLISH_CHECKS_SQL,
    "one_hot": ONE_HOT_SQL,
    "assemble_features": ASSEMBLED_FEATURES_SQL,
    "stream_format_income": FORMATTED_INCOME_SQL,
    "write_once": WRITE_ONCE_SQL,
    "resume_after_stop": RESUME_SQL,
    "price_feature_correlation": PRICE_FEATURE_CORRELATION_SQL,
}
