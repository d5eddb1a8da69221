"""DuckDB SQL equivalents of the scoring queries, using a recursive CTE for tree traversal."""

from seatcast.queries.evaluation_sql import CONFUSION_COUNTS
from seatcast.queries.features_sql import ALL_FEATURES

LEAVES = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, list_position(string_split('{ALL_FEATURES}', ', '), feature) AS slot
    FROM forest_nodes
), visits AS (
    SELECT row_id, unnest(roots, recursive := true)
    FROM (SELECT row_id, (SELECT list(struct_pack(model, boost_round, tree, node)) FROM nodes
                          WHERE node = 0) AS roots FROM model_inputs)
    UNION ALL
    SELECT row_id, model, boost_round, tree,
           if([{ALL_FEATURES}][slot] < threshold, left_node, right_node)
    FROM visits JOIN nodes USING (model, boost_round, tree, node) JOIN model_inputs USING (row_id)
    WHERE left_node <> -1
)
SELECT row_id, model, boost_round, sum(leaf_value) AS added
FROM visits JOIN nodes USING (model, boost_round, tree, node) WHERE left_node = -1 GROUP BY ALL
"""

SCORE_STORED_FORESTS = f"""
SELECT model, row_id, 1 / (1 + exp(-sum(added))) AS probability,
       (probability > 0.5)::INT AS prediction
FROM ({LEAVES}) GROUP BY model, row_id
"""

SCORED_ROWS = f"""
SELECT *, party_rep AS label FROM ({SCORE_STORED_FORESTS}) JOIN model_inputs USING (row_id)
"""

STORED_FOREST_BEST_ROUND = f"""
WITH so_far AS (
    SELECT model, boost_round, party_rep,
           1 / (1 + exp(-sum(added) OVER (PARTITION BY model, row_id ORDER BY boost_round))) AS p
    FROM ({LEAVES}) JOIN model_inputs USING (row_id) WHERE year = 2022
), losses AS (
    SELECT model, boost_round, favg(-ln(greatest(if(party_rep = 1, p, 1 - p), 1e-16))) AS loss
    FROM so_far GROUP BY ALL
), steps AS (
    SELECT *, count(*) OVER earlier AS step,
           coalesce(loss < min(loss) OVER earlier - 1e-14, true) AS improves
    FROM losses WINDOW earlier AS (
        PARTITION BY model ORDER BY boost_round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waits AS (
    SELECT *, step - max(step) FILTER (improves) OVER (PARTITION BY model ORDER BY step) AS waited
    FROM steps
), marked AS (
    SELECT *, coalesce(step <= min(step) FILTER (waited = 20) OVER (PARTITION BY model), true)
                  AS reached
    FROM waits
)
SELECT model, boost_round, loss, reached,
       step = max(step) FILTER (improves AND reached) OVER (PARTITION BY model) AS is_best
FROM marked
"""

POLL_FEATURE_GAIN = f"""
WITH judged AS (
    SELECT row_id, year, rep_indicator,
           bool_or(prediction = label) FILTER (model = 'survey_only') AS plain,
           bool_or(prediction = label) FILTER (model = 'with_polls') AS polled
    FROM ({SCORED_ROWS}) GROUP BY ALL
)
SELECT year, rep_indicator, count(*) AS n_rows, count(*) FILTER (plain AND polled) AS both_right,
       count(*) FILTER (plain AND NOT polled) AS only_survey_right,
       count(*) FILTER (polled AND NOT plain) AS only_polls_right,
       count(*) FILTER (NOT plain AND NOT polled) AS both_wrong,
       avg(polled::INT - plain::INT) AS accuracy_gain
FROM judged GROUP BY ALL
"""

EXPECTED_SEATS_BY_STATE = f"""
SELECT if(grouping(code) = 1, 'total', 'state') AS level, coalesce(code, 'ALL') AS state_po,
       count(*) AS n_rows, sum(probability) AS expected_rep,
       sum(prediction)::BIGINT AS predicted_rep, sum(label)::BIGINT AS actual_rep
FROM (SELECT state_po AS code, * FROM ({SCORED_ROWS}))
WHERE model = 'with_polls' AND year = 2022 GROUP BY ROLLUP (code)
"""

STAGED_EVALUATE = f"""
SELECT unnest(['recall', 'precision', 'accuracy', 'auc']) AS metric,
       unnest([tp / greatest(tp + fn, 1), tp / greatest(tp + fp, 1),
               (tp + tn) / nullif(tp + fp + fn + tn, 0),
               (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2]) AS value,
       '' AS standard_deviation, tp, fp, fn, tn
FROM (SELECT {CONFUSION_COUNTS} FROM ({SCORED_ROWS}) WHERE model = 'staged' AND year = 2022)
"""

MODEL_BUNDLE_ROUND_TRIP = f"""
WITH sizes AS (
    SELECT model, count(DISTINCT (boost_round, tree))::INT AS n_trees, count(*)::INT AS n_nodes
    FROM forest_nodes GROUP BY ALL
)
SELECT row_id, probability, n_trees, n_nodes
FROM ({SCORED_ROWS}) JOIN sizes USING (model) WHERE model = 'with_polls' AND year = 2022
"""
