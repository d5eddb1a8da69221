"""DuckDB SQL equivalents of the survey ingestion queries."""

SURVEY_VARIABLE_LIST = """
WITH wanted AS (SELECT * FROM survey_variables SEMI JOIN wanted_tables USING (table_id))
SELECT year, table_id, name AS variable, 'catalog' AS origin FROM wanted
UNION ALL
SELECT year, table_id, item, 'companion'
FROM (SELECT *, unnest(string_split(attributes, ',')) AS item FROM wanted)
WHERE item <> '' AND NOT contains(item, 'A')
"""

IDENTITY_KEYS = "('GEO_ID', 'state', 'congressional district')"

# Defines the CTEs ``fields`` (one row per record and key) and ``judged`` (one row per record).
WITH_RECORDS = r"""
WITH landed AS (
    SELECT record_id, year, fetched_at, count(*) AS deliveries,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
               AS object
    FROM survey_records GROUP BY ALL
), fields AS (
    SELECT record_id, entry.key, if(entry.type = 'VARCHAR', entry.value ->> '$', NULL) AS text,
           CASE WHEN entry.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  OR regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                THEN (entry.value ->> '$')::DOUBLE END AS number
    FROM landed, json_each(object) entry
    QUALIFY row_number() OVER (PARTITION BY record_id, entry.key ORDER BY entry.id DESC) = 1
), keyed AS (
    SELECT landed.*, max(text) FILTER (key = 'GEO_ID' AND text <> '') AS geo_id,
           (max(text) FILTER (key = 'state' AND regexp_full_match(text, '[0-9]{1,2}')))::INT
               AS state
    FROM landed LEFT JOIN fields USING (record_id) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN object IS NULL THEN 'malformed'
                   WHEN geo_id IS NULL OR state IS NULL THEN 'no_key'
                   WHEN row_number() OVER (PARTITION BY year, geo_id, state IS NULL
                                           ORDER BY fetched_at DESC, record_id DESC) > 1
                   THEN 'superseded' ELSE 'kept' END AS status
    FROM keyed
)
"""

SURVEY_RECORD_VALIDATION = f"""
{WITH_RECORDS}, requested AS (SELECT DISTINCT year, variable FROM ({SURVEY_VARIABLE_LIST})),
sizes AS (SELECT year, count(*) AS n_requested FROM requested GROUP BY ALL)
SELECT record_id, judged.year, deliveries, status,
       if(status = 'malformed', NULL, coalesce(max(n_requested), 0) - count(variable))::INT
           AS n_absent,
       if(status = 'malformed', NULL,
          count(*) FILTER (variable IS NULL AND key NOT IN {IDENTITY_KEYS}))::INT AS n_unexpected
FROM judged LEFT JOIN sizes USING (year) LEFT JOIN fields USING (record_id)
LEFT JOIN requested ON requested.year = judged.year AND variable = key
GROUP BY record_id, judged.year, deliveries, status
"""

INGEST_SURVEY_SNAPSHOT = f"""
{WITH_RECORDS}, requested AS (SELECT DISTINCT year, variable FROM ({SURVEY_VARIABLE_LIST}))
SELECT year, geo_id, state, variable, number AS value
FROM judged JOIN requested USING (year)
LEFT JOIN fields ON fields.record_id = judged.record_id AND key = variable
WHERE status = 'kept'
"""
