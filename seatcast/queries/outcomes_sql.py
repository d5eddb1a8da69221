"""DuckDB SQL reference implementations of the outcome queries."""

from seatcast.queries.evaluation_sql import CONFUSION_COUNTS, build_rank_auc_sql
from seatcast.queries.polls_sql import ANSWERS, PARTY_SHARES
from seatcast.queries.snapshots_sql import IS_COVERED

GEO_ID = """
CASE year WHEN 2020 THEN '5001600US' WHEN 2022 THEN '5001800US' END
|| printf('%02d%02d', state_fips, district)
"""

IS_REP = "coalesce(starts_with(party, 'REP'), false)"

AREAS = """
SELECT 2020 AS year, geo_id, state FROM snapshot_2020
UNION ALL SELECT 2022, geo_id, state FROM snapshot_2022
"""

CONTEST_WINNERS = f"""
WITH won AS (
    SELECT * FROM house_outcomes
    QUALIFY candidatevotes = max(candidatevotes) OVER (PARTITION BY year, state_fips, district)
)
SELECT year, state_fips, state_po, district, {GEO_ID} AS geo_id, candidate, left(party, 3) AS party,
       candidatevotes, totalvotes,
       (count(*) OVER (PARTITION BY year, state_fips, district))::INT AS n_winners
FROM won
"""

WINNER_PARTY_FLAGS = f"""
WITH won AS ({CONTEST_WINNERS}), paired AS (
    SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) - 1 AS position
    FROM (
        SELECT *, (SELECT list(DISTINCT party ORDER BY party) FROM won
                   WHERE year = 2020 AND party IS NOT NULL) AS codes
        FROM won WHERE year IN (2020, 2022) AND totalvotes > 0
    )
)
SELECT year, state_fips, district, candidate, 'party_' || code AS flag_name,
       position::INT AS position, (party IS NOT DISTINCT FROM code)::INT AS flag
FROM paired
"""

CONTEST_AUDIT = """
WITH lines AS (
    SELECT *, max(candidatevotes) OVER contest AS top_votes, count(*) OVER contest AS n_lines,
           sum(candidatevotes) OVER contest AS all_votes, max(totalvotes) OVER contest AS total,
           count(*) OVER (PARTITION BY year, state_fips, district, candidatevotes) AS level_with,
           sum(candidatevotes) OVER person AS own_votes, max(candidatevotes) OVER person AS own_top,
           count(*) OVER (PARTITION BY house_outcomes) AS copies
    FROM house_outcomes
    WINDOW contest AS (PARTITION BY year, state_fips, district),
           person AS (PARTITION BY year, state_fips, district, candidate)
), findings AS (
    SELECT *, unnest([
        if(top_votes IS NULL, 'no_votes', NULL),
        if(candidatevotes = top_votes AND level_with > 1, 'tied', NULL),
        if(totalvotes > 0, NULL, 'bad_total'),
        if(all_votes <> total, 'sum_mismatch', NULL),
        if(copies > 1, 'repeated_row', NULL),
        if(candidate IS NOT NULL AND own_top < top_votes AND own_votes > top_votes,
           'split_leader', NULL)
    ]) AS finding FROM lines
)
SELECT DISTINCT year, state_fips, district, finding, n_lines, top_votes
FROM findings WHERE finding IS NOT NULL
"""

SEAT_TOTALS_AND_FLIPS = f"""
WITH seats AS (
    SELECT year, state_fips, district, bool_or({IS_REP}) AS rep
    FROM ({CONTEST_WINNERS}) WHERE totalvotes > 0 GROUP BY ALL
)
SELECT s.year, s.state_fips, count(*) AS n_seats, count(*) FILTER (s.rep) AS n_rep,
       count(p.rep) AS n_compared, count(*) FILTER (s.rep AND NOT p.rep) AS n_gained,
       count(*) FILTER (p.rep AND NOT s.rep) AS n_lost
FROM seats s LEFT JOIN seats p
  ON p.year = s.year - 2 AND p.state_fips = s.state_fips AND p.district = s.district
GROUP BY ALL
"""

OUTCOMES_CSV_ROUND_TRIP = "SELECT * FROM house_outcomes"

POLLED_WINNERS = f"""
SELECT *, {IS_REP}::INT AS label
FROM ({CONTEST_WINNERS})
LEFT JOIN (SELECT cycle AS year, * FROM ({PARTY_SHARES})) USING (year, state_po, district)
WHERE totalvotes > 0
"""

DISTRICT_POLL_TABLE = f"""
SELECT year, geo_id, state_po, district, candidate, candidatevotes, totalvotes, label AS party_rep,
       coalesce(w.rep, 0) AS rep, coalesce(w.dem, 0) AS dem,
       (w.rep IS NULL)::INT AS rep_indicator, (w.dem IS NULL)::INT AS dem_indicator
FROM ({POLLED_WINNERS}) w JOIN ({AREAS}) USING (year, geo_id) WHERE {IS_COVERED}
"""

JOIN_COVERAGE = f"""
WITH lines AS (
    SELECT year, {GEO_ID} AS geo_id, count(*) AS n FROM house_outcomes
    WHERE year IN (2020, 2022) GROUP BY ALL
), answers AS (
    SELECT year, {GEO_ID} AS geo_id, count(*) AS n
    FROM (SELECT cycle AS year, state_fips, seat_number AS district
          FROM house_polls JOIN state_codes ON state = state_name)
    WHERE year IN (2020, 2022) AND district IS NOT NULL GROUP BY ALL
)
SELECT year, geo_id,
       CASE WHEN state IS NULL THEN 'absent' WHEN {IS_COVERED} THEN 'covered'
            ELSE 'excluded' END AS survey,
       coalesce(lines.n, 0) AS n_outcome_rows, coalesce(answers.n, 0) AS n_poll_rows
FROM ({AREAS}) FULL JOIN lines USING (year, geo_id) FULL JOIN answers USING (year, geo_id)
"""

POLL_LEADER_BASELINE = f"""
SELECT year, {CONFUSION_COUNTS}, avg((prediction = label)::INT) AS accuracy
FROM (SELECT *, (rep - dem > 1e-9)::INT AS prediction FROM ({POLLED_WINNERS}))
WHERE prediction IS NOT NULL GROUP BY year
"""

RACE_ANSWERS = """
SELECT cycle AS year, state_po, seat_number AS district, pollster, party, pct
FROM house_polls JOIN state_codes ON state = state_name WHERE NOT isnan(pct)
"""

LABELLED_SHARES = f"""
WITH won AS (
    SELECT * FROM house_outcomes
    QUALIFY candidatevotes = max(candidatevotes) OVER (PARTITION BY year, state_po, district)
), races AS (
    SELECT year, state_po, district, bool_or({IS_REP})::INT AS label FROM won GROUP BY ALL
)
SELECT year AS cycle, label, pct
FROM ({RACE_ANSWERS}) JOIN races USING (year, state_po, district) WHERE party = 'REP'
"""

POLL_SHARE_AUC = build_rank_auc_sql(LABELLED_SHARES, "cycle", "pct")

VOTE_SHARES = """
WITH lines AS (
    SELECT year, state_po, district, left(party, 3) AS party, candidatevotes,
           max(totalvotes) OVER (PARTITION BY year, state_po, district) AS total
    FROM house_outcomes
)
SELECT year, state_po, district, party, 100 * sum(candidatevotes) / max(total) AS actual
FROM lines WHERE total > 0 AND candidatevotes IS NOT NULL GROUP BY ALL
"""

ERROR_AGGREGATES = """
count(*) AS n_answers, avg(pct - actual) AS bias, avg(abs(pct - actual)) AS mean_abs_error
"""

POLLSTER_ERROR = f"""
SELECT pollster, party, {ERROR_AGGREGATES}
FROM ({RACE_ANSWERS}) JOIN ({VOTE_SHARES}) USING (year, state_po, district, party)
WHERE party IN ('REP', 'DEM') AND pct BETWEEN 0 AND 100 GROUP BY ALL
"""

POLL_ERROR_BY_LEAD_TIME = f"""
WITH timed AS (
    SELECT *, cycle AS year, make_date(cycle, 11, 2) AS earliest,
           earliest + ((9 - isodow(earliest)) % 7)::INT - end_day AS days_before
    FROM ({ANSWERS})
)
SELECT (days_before // 7)::INT AS weeks_before, party, {ERROR_AGGREGATES}
FROM timed JOIN ({VOTE_SHARES}) USING (year, state_po, district, party)
WHERE days_before >= 0 AND pct BETWEEN 0 AND 100 GROUP BY ALL
"""
