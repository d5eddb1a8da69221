"""DuckDB SQL equivalents of the snapshot queries."""

IS_COVERED = "state BETWEEN 1 AND 56 AND state NOT IN (3, 7, 14, 43, 52)"

CELLS = " UNION ALL ".join(f"""
    SELECT {year} AS year, *, value IS NULL OR isnan(value) AS missing,
           value IS NULL OR isnan(value) OR value < 0 AS bad
    FROM (SELECT geo_id, state, name_e, COLUMNS('^q')::DOUBLE FROM snapshot_{year})
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^q')))
    """ for year in (2020, 2022))

COVERED_CELLS = f"SELECT * FROM ({CELLS}) WHERE {IS_COVERED}"

FEATURE_SCREEN = f"""
SELECT year, variable, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (value < 0) AS n_negative, NOT bool_or(bad) AS kept
FROM ({COVERED_CELLS}) GROUP BY ALL
"""

FEATURE_ALIGNMENT_REPORT = f"""
WITH verdicts AS (
    SELECT variable, max(kept) FILTER (year = 2020) AS early, max(kept) FILTER (year = 2022) AS late
    FROM ({FEATURE_SCREEN}) GROUP BY ALL
)
SELECT variable,
       CASE WHEN late IS NULL THEN 'only_2020' WHEN early IS NULL THEN 'only_2022'
            WHEN early AND late THEN 'common' WHEN early THEN 'fails_2022'
            WHEN late THEN 'fails_2020' ELSE 'fails_both' END AS status,
       CASE WHEN early AND late
            THEN count(*) FILTER (early AND late) OVER (ORDER BY variable) - 1 END::INT AS position
FROM verdicts
"""

COMMON_FEATURES = (
    f"SELECT variable FROM ({FEATURE_ALIGNMENT_REPORT}) WHERE status = 'common'"
)

ALIGNED_FEATURE_MATRIX = f"""
SELECT year, geo_id, state,
       coalesce(list(value ORDER BY variable) FILTER (is_feature), []) AS features
FROM (SELECT *, variable IN ({COMMON_FEATURES}) AS is_feature FROM ({COVERED_CELLS})) GROUP BY ALL
"""

SCREEN_BLOCKING_DISTRICTS = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (bad) OVER own AS bad_cells, count(*) OVER own AS all_cells
    FROM ({COVERED_CELLS}) WINDOW own AS (PARTITION BY year, variable)
)
SELECT year, geo_id, count(*)::INT AS n_bad, (count(*) FILTER (bad_cells = 1))::INT AS n_sole,
       min(variable) FILTER (bad_cells = 1) AS first_sole
FROM counted WHERE bad AND bad_cells < all_cells GROUP BY ALL
"""

FEATURE_VARIANCE_SHARES = f"""
WITH moments AS (
    SELECT variable AS feature, avg(value) FILTER (year = 2020) AS mean_2020,
           avg(value) FILTER (year = 2022) AS mean_2022,
           var_pop(value) FILTER (year = 2020) AS variance_2020
    FROM ({COVERED_CELLS}) WHERE NOT bad AND variable IN ({COMMON_FEATURES}) GROUP BY ALL
)
SELECT *, variance_2020 / nullif(sum(variance_2020) OVER (), 0) AS share,
       (mean_2022 - mean_2020) / nullif(sqrt(variance_2020), 0) AS shift
FROM moments
"""

STATE_VARIABLE_MEANS = f"""
SELECT year, state, variable, count(*) FILTER (NOT bad) AS n_values,
       avg(value) FILTER (NOT bad) AS mean_value
FROM ({COVERED_CELLS}) GROUP BY ALL
"""

MISSING_VALUE_INDICATORS = f"""
SELECT geo_id, name_e, list(if(missing, 0, value) ORDER BY variable) AS filled,
       list(missing::INT ORDER BY variable) AS indicators, sum(missing::INT)::INT AS n_missing
FROM ({CELLS}) WHERE year = 2022 GROUP BY ALL
"""

SNAPSHOT_CSV_INFERRED_LOAD = """
WITH fields AS (
    SELECT variable, field, nullif(field::DOUBLE, 'NaN'::DOUBLE) AS value
    FROM (SELECT COLUMNS('^q')::VARCHAR FROM snapshot_2020)
    UNPIVOT INCLUDE NULLS (field FOR variable IN (COLUMNS('^q')))
)
SELECT variable,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'integer'
            ELSE 'decimal' END AS kind,
       count(*) - count(value) AS n_missing, min(value) AS min_value, max(value) AS max_value
FROM fields GROUP BY variable
"""

SNAPSHOT_EXPORT_WINDOWS_1252 = rf"""
WITH encoded AS (
    SELECT geo_id, name_e AS original, value, missing,
           regexp_replace(name_e, '[^\x00-\x7F\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g')
               AS name_e
    FROM ({CELLS}) WHERE year = 2022
)
SELECT geo_id, name_e, name_e IS DISTINCT FROM original AS changed,
       (count(*) FILTER (NOT missing))::INT AS n_values,
       max(value) FILTER (NOT missing) AS max_value
FROM encoded GROUP BY ALL
"""
