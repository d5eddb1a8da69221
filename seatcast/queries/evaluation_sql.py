"""DuckDB SQL reference implementations of the evaluation queries."""


def build_rank_auc_sql(source_sql: str, group_cols: str, score_col: str) -> str:
    """Build SQL that computes ROC AUC from average ranks using the Mann-Whitney formula."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col})
                  + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS mid_rank
        FROM ({source_sql})
    ) GROUP BY {group_cols}
    """


SCORABLE_PREDICTIONS = """
SELECT DISTINCT *, (probability > 0.5)::INT AS prediction FROM prediction_log
WHERE label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
"""

CONFUSION_COUNTS = """
count(*) FILTER (prediction = 1 AND label = 1) AS tp,
count(*) FILTER (prediction = 1 AND label = 0) AS fp,
count(*) FILTER (prediction = 0 AND label = 1) AS fn,
count(*) FILTER (prediction = 0 AND label = 0) AS tn
"""

CONFUSION_MATRIX = f"""
SELECT model_id, split, actual, predicted,
       count(*) FILTER (actual IN ('All', label::VARCHAR)
                        AND predicted IN ('All', prediction::VARCHAR)) AS n
FROM (
    SELECT *, unnest(['0', '1', 'All']) AS predicted
    FROM (SELECT *, unnest(['0', '1', 'All']) AS actual FROM ({SCORABLE_PREDICTIONS}))
) GROUP BY model_id, split, actual, predicted
"""

CLASSIFICATION_METRICS = f"""
SELECT model_id, split, count(*) AS n_rows, avg((prediction = label)::INT) AS accuracy,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
       coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
       (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2
           AS label_auc
FROM ({SCORABLE_PREDICTIONS}) GROUP BY ALL
"""

LOG_LOSS = f"""
SELECT model_id, split, count(*) AS n_rows, count(*) FILTER (q < 1e-16) AS n_clipped,
       avg(-ln(greatest(q, 1e-16))) AS loss
FROM (SELECT *, if(label = 1, probability, 1 - probability) AS q FROM ({SCORABLE_PREDICTIONS})) GROUP BY ALL
"""

AUC_FROM_SCORES = build_rank_auc_sql(
    SCORABLE_PREDICTIONS, "model_id, split", "probability"
)

ROC_CURVE = f"""
SELECT DISTINCT model_id, probability AS threshold,
       (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
       sum(label) OVER above / nullif(sum(label) OVER whole, 0) AS tpr,
       sum(1 - label) OVER above / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM ({SCORABLE_PREDICTIONS}) WHERE split = 'test'
WINDOW whole AS (PARTITION BY model_id), above AS (PARTITION BY model_id ORDER BY probability DESC)
"""

CV_PREDICTIONS = (
    f"SELECT * FROM ({SCORABLE_PREDICTIONS}) WHERE split = 'cv' AND fold IS NOT NULL"
)

RANK_CANDIDATES_BY_CV = f"""
WITH placed AS (
    SELECT model_id, count(auc)::INT AS n_folds, avg(auc) AS mean_auc,
           (row_number() OVER (ORDER BY round(avg(auc), 9) DESC NULLS LAST, model_id))::INT AS place
    FROM ({build_rank_auc_sql(CV_PREDICTIONS, "model_id, fold", "probability")}) GROUP BY model_id
)
SELECT *, place <= ceil(count(*) OVER () / 3) AS advances FROM placed
"""

METRICS_REPORT_JSON = f"""
WITH counts AS (
    SELECT model_id, {CONFUSION_COUNTS} FROM ({SCORABLE_PREDICTIONS}) WHERE split = 'test' GROUP BY ALL
), ratios(model_id, metric, above, below, unit) AS (
    SELECT model_id, 'recall', tp, greatest(tp + fn, 1), 100 FROM counts
    UNION ALL SELECT model_id, 'precision', tp, greatest(tp + fp, 1), 100 FROM counts
    UNION ALL SELECT model_id, 'accuracy', tp + tn, tp + fp + fn + tn, 1000 FROM counts
    UNION ALL SELECT model_id, 'auc', tp * (tn + fp) + tn * (tp + fn),
                     nullif(2 * (tp + fn) * (tn + fp), 0), 100 FROM counts
), rounded AS (
    SELECT *, round_even(above * unit / below, 0) AS units FROM ratios
)
SELECT model_id, metric, above / below AS value, '' AS standard_deviation,
       if(metric = 'accuracy', printf('%.1f%%', units / 10), printf('%.2f', units / 100)) AS display
FROM rounded
"""

CALIBRATION_BINS = f"""
SELECT model_id, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(label) AS observed_rate
FROM ({SCORABLE_PREDICTIONS}) WHERE split = 'test' GROUP BY ALL
"""

DECISION_THRESHOLDS = f"""
WITH tried AS (
    SELECT model_id, probability AS threshold,
           sum(2 * label - 1) OVER (PARTITION BY model_id ORDER BY probability DESC) AS gained
    FROM ({SCORABLE_PREDICTIONS}) WHERE split = 'validation'
), chosen AS (
    SELECT model_id, first(threshold ORDER BY gained DESC, threshold) AS threshold
    FROM tried GROUP BY ALL
)
SELECT model_id, threshold, count(*) AS n_test, avg((prediction = label)::INT) AS default_accuracy,
       avg(((probability >= threshold)::INT = label)::INT) AS tuned_accuracy
FROM ({SCORABLE_PREDICTIONS}) JOIN chosen USING (model_id) WHERE split = 'test' GROUP BY ALL
"""
