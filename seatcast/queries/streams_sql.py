"""DuckDB SQL for the expected final output of each streaming job."""

from seatcast.queries.evaluation_sql import CONFUSION_COUNTS, SCORABLE_PREDICTIONS
from seatcast.queries.outcomes_sql import IS_REP
from seatcast.queries.polls_sql import LATEST_POLL_AVERAGE
from seatcast.queries.scoring_sql import SCORED_ROWS
from seatcast.queries.snapshots_sql import COVERED_CELLS
from seatcast.queries.survey_sql import IDENTITY_KEYS, WITH_RECORDS

STREAM_LATEST_POLL_AVERAGE = LATEST_POLL_AVERAGE

STREAM_WEEKLY_POLL_MEANS = """
SELECT cycle, date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start,
       state_po, party, count(*) AS n_answers, avg(pct) AS mean_pct
FROM house_polls JOIN state_codes ON state = state_name
WHERE party IN ('REP', 'DEM') AND NOT isnan(pct) GROUP BY ALL
"""

STREAM_CONTEST_LEADERS = f"""
SELECT year, state_fips, district, count(*) AS n_lines, top_votes,
       count(*) FILTER (candidatevotes = top_votes) AS n_leaders,
       count(*) FILTER (candidatevotes = top_votes AND {IS_REP}) AS n_rep_leaders
FROM (
    SELECT *, max(candidatevotes) OVER (PARTITION BY year, state_fips, district) AS top_votes
    FROM house_outcomes WHERE candidatevotes IS NOT NULL
) GROUP BY year, state_fips, district, top_votes
"""

STREAM_SURVEY_UPSERT = f"""
{WITH_RECORDS}
SELECT year, geo_id, state, record_id,
       (count(number) FILTER (key NOT IN {IDENTITY_KEYS}))::INT AS n_values
FROM judged JOIN fields USING (record_id) WHERE status = 'kept' GROUP BY ALL
"""

STREAM_FEATURE_SCREEN = f"""
SELECT variable, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad, NOT bool_or(bad) AS kept,
       min(geo_id) FILTER (bad) AS first_bad
FROM ({COVERED_CELLS}) WHERE year = 2022 GROUP BY ALL
"""

STREAM_SCORE_DISTRICTS = f"""
SELECT row_id, year, probability, prediction FROM ({SCORED_ROWS}) WHERE model = 'with_polls'
"""

STREAM_DAILY_METRICS = f"""
SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, {CONFUSION_COUNTS},
       avg((prediction = label)::INT) AS accuracy
FROM ({SCORABLE_PREDICTIONS}) GROUP BY ALL
"""
