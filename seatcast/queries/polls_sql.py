"""DuckDB SQL reference implementations of the poll queries."""

PARSED_END_DATE = """
CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
     THEN try_strptime(left(end_date, -2) || '20' || right(end_date, 2), '%m/%d/%Y')::DATE END
"""

ANSWERS = f"""
SELECT * FROM (
    SELECT cycle, state_po, seat_number AS district, party, end_date AS end_text, {PARSED_END_DATE} AS end_day,
           poll_id, question_id, pollster, make_timestamp(epoch_us(created_at)) AS published,
           CASE WHEN NOT isnan(pct) THEN pct END AS pct
    FROM house_polls JOIN state_codes ON state = state_name
    WHERE party IN ('REP', 'DEM') AND seat_number IS NOT NULL
) WHERE end_day IS NOT NULL
"""

LATEST_ANSWERS = f"""
SELECT * FROM ({ANSWERS})
QUALIFY end_day = max(end_day) OVER (PARTITION BY cycle, state_po, district, party)
"""

LATEST_POLL_ROWS = f"""
SELECT cycle, state_po, district, party, end_day AS end_date, poll_id, question_id, pollster, pct
FROM ({LATEST_ANSWERS})
"""

LATEST_POLL_AVERAGE = f"""
SELECT cycle, state_po, district, party, end_day AS end_date, count(*) AS n_answers, avg(pct) AS pct
FROM ({LATEST_ANSWERS}) GROUP BY ALL
"""

PARTY_SHARES = f"""
SELECT cycle, state_po, district,
       max(pct) FILTER (party = 'REP') AS rep, max(pct) FILTER (party = 'DEM') AS dem
FROM ({LATEST_POLL_AVERAGE}) GROUP BY ALL
"""

POLL_MARGIN_BY_RACE = f"""
SELECT *, CASE WHEN margin IS NOT NULL
               THEN rank() OVER (PARTITION BY cycle ORDER BY abs(margin) NULLS LAST)
          END AS closeness
FROM (SELECT *, round(rep - dem, 6) AS margin FROM ({PARTY_SHARES}))
"""

POLL_AVERAGE_AS_OF = f"""
WITH known AS (
    SELECT *, make_date(cycle, month, 1) AS as_of
    FROM (SELECT *, unnest([8, 9, 10, 11]) AS month FROM ({ANSWERS}))
    WHERE published < as_of
), latest AS (
    SELECT * FROM known
    QUALIFY end_day = max(end_day) OVER (PARTITION BY cycle, as_of, state_po, district, party)
)
SELECT cycle, as_of, state_po, district, party, end_day AS end_date,
       count(*) AS n_answers, avg(pct) AS pct
FROM latest GROUP BY ALL
"""

POLL_DATE_ORDER_AUDIT = f"""
WITH marked AS (
    SELECT *, max(end_text) OVER race AS text_latest, max(end_day) OVER race AS date_latest
    FROM ({ANSWERS}) WINDOW race AS (PARTITION BY cycle, state_po, district, party)
)
SELECT cycle, state_po, district, party, text_latest, date_latest,
       avg(pct) FILTER (end_text = text_latest) AS text_pct,
       avg(pct) FILTER (end_day = date_latest) AS date_pct
FROM marked GROUP BY ALL
HAVING bool_or(end_text = text_latest AND end_day <> date_latest)
"""

POLL_STATE_LOOKUP = """
SELECT state, state_po, count(*) AS n_rows,
       count(DISTINCT (cycle, seat_number)) FILTER (seat_number IS NOT NULL) AS n_races
FROM house_polls LEFT JOIN state_codes ON state = state_name GROUP BY ALL
"""

POLLS_VALIDATED_LOAD = f"""
SELECT cycle,
       CASE WHEN state_po IS NULL THEN 'unknown_state'
            WHEN seat_number IS NULL THEN 'no_seat'
            WHEN {PARSED_END_DATE} IS NULL THEN 'bad_date'
            WHEN pct IS NULL OR isnan(pct) OR pct < 0 OR pct > 100 THEN 'bad_pct'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, count(DISTINCT poll_id) AS n_polls
FROM house_polls LEFT JOIN state_codes ON state = state_name GROUP BY ALL
"""
