"""DuckDB SQL reference implementations of the feature queries."""

from seatcast.queries.evaluation_sql import build_rank_auc_sql

ALL_FEATURES = ", ".join(
    [*(f"c{index}" for index in range(16)), "rep", "rep_indicator"]
)

FEATURE_VALUES = f"""
SELECT row_id, year, party_rep AS label, feature, value
FROM model_inputs UNPIVOT (value FOR feature IN ({ALL_FEATURES}))
"""

CUTS = f"""
WITH ordered AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM ({FEATURE_VALUES})
    WHERE year = 2020 GROUP BY ALL
)
SELECT DISTINCT feature, unnest([sorted[i * len(sorted) // 48 + 1] FOR i IN range(1, 48)]) AS cut
FROM ordered
"""

STRATIFIED_FOLDS = """
SELECT row_id, party_rep, (ntile(3) OVER (PARTITION BY party_rep ORDER BY row_id) - 1)::INT AS fold
FROM model_inputs WHERE year = 2020
"""

FEATURE_SET_VECTORS = f"""
SELECT feature_set, row_id, if(year = 2020, 'train', 'test') AS dataset, party_rep AS label,
       [{ALL_FEATURES}][:width] AS features
FROM (
    SELECT *, unnest(['survey_only', 'with_polls', 'staged']) AS feature_set,
           unnest([16, 18, 11]) AS width
    FROM model_inputs WHERE year IN (2020, 2022)
)
"""

SPLIT_SHAPES = """
WITH sizes AS (
    SELECT count(*) FILTER (year = 2020) AS a, count(*) FILTER (year = 2022) AS b,
           (a + 9) // 10 AS a_held, (b + 9) // 10 AS b_held
    FROM model_inputs
), sets AS (
    SELECT *, unnest(['survey_only', 'with_polls', 'staged']) AS feature_set,
           unnest([16, 18, 11]) AS n_features
    FROM sizes
)
SELECT feature_set, unnest(['train', 'validation', 'test']) AS split,
       unnest(if(feature_set = 'staged', [a, b_held, b - b_held], [a - a_held, a_held, b]))
           AS n_rows,
       n_features
FROM sets
"""

QUANTILE_BINS = f"""
WITH binned AS (
    SELECT v.feature, year, label, count(cut)::INT AS bin, max(cut) AS lower_cut
    FROM ({FEATURE_VALUES}) v LEFT JOIN ({CUTS}) c ON c.feature = v.feature AND cut <= value
    GROUP BY row_id, v.feature, year, label
)
SELECT feature, bin, lower_cut, count(*) FILTER (year = 2020) AS n_train,
       count(*) FILTER (year = 2020 AND label = 1) AS n_train_positive,
       count(*) FILTER (year = 2022) AS n_test
FROM binned WHERE year IN (2020, 2022) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH padded AS (
    SELECT feature, n_train + 0.5::DOUBLE AS a, n_test + 0.5::DOUBLE AS b FROM ({QUANTILE_BINS})
), totals AS (SELECT feature, sum(a) AS all_a, sum(b) AS all_b FROM padded GROUP BY ALL)
SELECT feature, count(*)::INT AS n_bins,
       sum((b / all_b - a / all_a) * (ln(b / all_b) - ln(a / all_a))) AS stability_index
FROM padded JOIN totals USING (feature) GROUP BY ALL
"""

BEST_SPLIT_PER_FEATURE = f"""
WITH sides AS (
    SELECT feature, cut AS threshold, count(*) FILTER (value < cut) AS n_left,
           sum(0.5::DOUBLE - label) FILTER (value < cut) AS gl, n_left / 4 AS hl,
           sum(0.5::DOUBLE - label) FILTER (value >= cut) AS gr, count(*) / 4 - hl AS hr
    FROM ({FEATURE_VALUES}) JOIN ({CUTS}) USING (feature) WHERE year = 2020 GROUP BY feature, cut
), near_best AS (
    SELECT feature, threshold,
           gl * gl / (hl + 1) + gr * gr / (hr + 1) - (gl + gr) * (gl + gr) / (hl + hr + 1) AS gain,
           n_left, -gl / (hl + 1) AS left_value, -gr / (hr + 1) AS right_value
    FROM sides WHERE hl >= 6 AND hr >= 6
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-9
)
SELECT * FROM (SELECT unnest(string_split('{ALL_FEATURES}', ', ')) AS feature)
LEFT JOIN near_best USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
"""

FEATURE_AUC = build_rank_auc_sql(FEATURE_VALUES, "year, feature", "value")
