"""Small input tables sampled from pools of edge-case values.

All names, numbers and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

STATES = [("Ashland", "AS", 1), ("Brévia", "BR", 6), ("Far Isles", "FI", 72)]
DISTRICTS = (0, 1, 2, 7, 12, 123)
NAMES = (
    None,
    "",
    " pad ",
    'O"Neil, Jr.',
    "back\\slash\\",
    "two\nlines",
    "Zoë – “Ł” 🗳",
    "NULL",
)
INT_COLUMNS = """
    cycle year sample_size rep_indicator party_rep boost_round tree node left_node right_node
    fold label q1_001e q1_002e q1_002m q2_001e q3_001e q4_001e q5_001e q6_001e q7_001e""".split()


def write_edge_case_tables(output_dir: Path) -> None:
    rng = Random(7)
    tables = {
        "state_codes": [
            dict(zip(("state_name", "state_po", "state_fips"), s)) for s in STATES
        ],
        "house_polls": _add_duplicates(
            rng, [_make_poll_answer(rng, n) for n in range(900)]
        ),
        "house_outcomes": _add_duplicates(
            rng, [_make_ballot_line(rng) for _ in range(170)]
        ),
        "snapshot_2020": _make_snapshot(rng, 2020, "5001600US"),
        "snapshot_2022": _make_snapshot(rng, 2022, "5001800US"),
        "survey_records": _add_duplicates(
            rng, [_make_survey_record(rng, n) for n in range(120)]
        ),
        "survey_variables": _make_catalog(),
        "wanted_tables": [{"table_id": name} for name in ("Q1", "Q2", "Q8A", "Q99")],
        "model_inputs": [_make_prepared_row(rng, n) for n in range(260)],
        "forest_nodes": _make_forests(rng),
        "prediction_log": _add_duplicates(
            rng, [_make_prediction(rng, n) for n in range(500)]
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        fields = [
            f.with_type(pa.int32()) if f.name in INT_COLUMNS else f
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), output_dir / f"{name}.parquet")


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _make_poll_answer(rng: Random, row_index: int) -> dict:
    cycle = rng.choice([2018, 2020, 2022, 2024])
    valid_dates = [
        f"{day}/{cycle % 100}"
        for day in ("9/30", "10/28", "10/5", "10/05", "7/4", "12/1")
    ]
    invalid_dates = [
        None,
        "",
        "2/30/20",
        "2020-10-28",
        " 1/1/20",
        "1/1/20\n",
        "1/1/2020",
        "001/1/20",
    ]
    boundary = datetime(
        cycle, *rng.choice([(8, 1), (10, 1), (11, 4), (11, 9)]), tzinfo=UTC
    )
    return {
        "poll_id": row_index // 4,
        "question_id": row_index // 2,
        "pollster": rng.choice([None, "", "Acme", "acme"]),
        "sample_size": rng.choice([None, 400]),
        "cycle": cycle,
        "state": rng.choice(
            [s[0] for s in STATES] * 4 + [None, "ASHLAND", "Brevia", ""]
        ),
        "seat_number": rng.choice([*DISTRICTS, 999, None]),
        "end_date": rng.choice(valid_dates * 4 + invalid_dates),
        "created_at": boundary + timedelta(microseconds=rng.choice([-1, 0, 1])),
        "party": rng.choice(["REP", "DEM"] * 6 + [None, "rep", "DEM ", "REPUBLICAN"]),
        "pct": rng.choice(
            [0.0, 40.25, 48.5, 48.5, 51.0, 100.0, -3.0, 140.0, math.nan, None]
        ),
    }


def _make_ballot_line(rng: Random) -> dict:
    _, state_po, state_fips = rng.choice(STATES)
    parties = ["REPUBLICAN", "DEMOCRAT"] * 3 + [
        "REPEAL",
        "Republican",
        "RE",
        " REP",
        "",
        None,
    ]
    return {
        "year": rng.choice([2016, 2018, 2020, 2020, 2022, 2022]),
        "state_po": state_po,
        "state_fips": state_fips,
        "district": rng.choice(DISTRICTS),
        "candidate": rng.choice(NAMES),
        "party": rng.choice(parties),
        "writein": rng.choice([True, False, None]),
        "candidatevotes": rng.choice([None, -1, 0, 40, 40, 60, 60]),
        "totalvotes": rng.choice([None, -1, 0, 100, 100, 100, 100, 120]),
    }


def _make_snapshot(rng: Random, year: int, geo_id_prefix: str) -> list[dict]:
    district_keys = [
        (state, district) for _, _, state in STATES for district in (*DISTRICTS[1:], 55)
    ]
    return [
        {
            "q2_001e": rng.randrange(900),
            "geo_id": f"{geo_id_prefix}{state:02d}{district:02d}",
            "state": state,
            "congressional_district": f"{district:02d}",
            "name_e": NAMES[index % len(NAMES)],
            "q1_001e": rng.randrange(5000),
            "q1_002e": -777777777 if state == 72 else rng.randrange(300),
            "q1_002m": 0,
            "q10_001e": rng.randrange(400) / 8,
            "q3_001e": None,
            "q4_001e": None if index == 1 else 5,
            "q5_001e": -1 if year == 2020 and index in (1, 2) else 7,
            "q5_002e": math.nan if year == 2022 and index == 3 else 2.0,
            "q6_001e" if year == 2020 else "q7_001e": 3,
        }
        for index, (state, district) in enumerate(district_keys)
    ]


def _make_survey_record(rng: Random, row_index: int) -> dict:
    state = rng.choice(STATES)[2]
    edge_case_values = [
        None,
        "n/a",
        "",
        "2,500+",
        -666666666,
        "-1.5",
        " 7",
        "1e3",
        1e30,
        True,
        [1],
    ]
    variables = (
        "Q1_001E",
        "Q1_002E",
        "Q1_002M",
        "Q2_001E",
        "Q10_001E",
        "q1_001e",
        "NOTE",
    )
    fields = {
        "GEO_ID": f"5001900US{state:02d}{rng.choice(DISTRICTS):02d}",
        "state": f"{state:02d}",
        "congressional district": "01",
    } | {
        name: rng.choice([12, 3.5, "40", "0.25"] * 12 + edge_case_values)
        for name in variables
    }
    payload = json.dumps(fields)
    corrupted_payloads = [
        None,
        "",
        "[]",
        "null",
        "<html>busy</html>",
        payload[:-9],
        f"{payload} trailing",
        f"{payload},{payload}",
        f"[{payload}]",
        payload.replace('"', "'"),
        f' \n{payload[:-1]}, "Q2_001E": "77"}} ',
        json.dumps(fields | {"GEO_ID": rng.choice(["", None, 5])}),
        json.dumps(fields | {"state": rng.choice(["", None, 6, "006", "6\n"])}),
        json.dumps({key: value for key, value in fields.items() if key != "Q1_002E"}),
    ]
    return {
        "record_id": 1000 - 7 * row_index,
        "year": rng.choice([2023, 2024, 2024, 2025]),
        "fetched_at": datetime(2025, 1, rng.randint(1, 3), tzinfo=UTC),
        "payload": (
            corrupted_payloads[row_index // 3 % len(corrupted_payloads)]
            if row_index % 3 == 0
            else payload
        ),
    }


def _make_catalog() -> list[dict]:
    entries = [
        ("Q1_001E", "Q1", None, "People"),
        ("Q1_002E", "Q1", "Q1_002EA,Q1_002M,Q1_002M, Q1_002M,", "Age"),
        ("Q1_002M", "Q1", "", None),
        ("Q2_001E", "Q2", "Q10_001E", None),
        ("Q8A_001E", "Q8A", "Q8A_001M", "Homes"),
        ("Q9_001E", "Q9", "Q9_001M", "Unwanted"),
        ("for", None, "Q1_009M", None),
        ("GEO_ID", "Q1,Q2", "NAME", None),
    ]
    return [
        {
            "name": name,
            "year": year,
            "table_id": table_id,
            "attributes": attributes,
            "concept": concept,
        }
        for year in (2020, 2023, 2024)
        for name, table_id, attributes, concept in entries
    ]


def _make_prepared_row(rng: Random, row_index: int) -> dict:
    scores = {
        f"c{index}": rng.randint(-index - 1, index + 1) / 2 for index in range(15)
    }
    rep = rng.choice([0.0, 0.0, 45.0, 55.0])
    return {
        "row_id": (row_index - 100) * 3 + (2**60 if row_index % 2 else 0),
        "year": rng.choice([2020] * 6 + [2022] * 3 + [2018]),
        "state_po": rng.choice(["AS", "BR", "ALL"]),
        **scores,
        "c15": 1.0,
        "rep": rep,
        "rep_indicator": int(rep == 0),
        "party_rep": int(scores["c3"] + rng.gauss(0, 1) > 0),
    }


def _make_forests(rng: Random) -> list[dict]:
    """Build trees with non-contiguous IDs, leaf-only roots and thresholds equal to feature values."""
    rows, node_ids = [], count()

    def add_subtree(tree_key: dict, node: int, depth: int) -> None:
        row = {"node_id": next(node_ids), **tree_key, "node": node}
        if depth == 0:
            leaf = {"feature": "", "threshold": 0.0, "left_node": -1, "right_node": -1}
            rows.append(row | leaf | {"leaf_value": rng.uniform(-0.4, 0.4)})
            return
        left, right = 10 * node + 7, 10 * node + 2
        split = {
            "feature": f"c{rng.randrange(11)}",
            "threshold": rng.randint(-2, 2) / 2,
        }
        rows.append(
            row | split | {"left_node": left, "right_node": right, "leaf_value": 0.0}
        )
        add_subtree(tree_key, left, rng.randrange(depth))
        add_subtree(tree_key, right, depth - 1)

    for model, n_rounds in (("survey_only", 30), ("with_polls", 3), ("staged", 1)):
        for boost_round in range(0, 2 * n_rounds, 2):
            for tree in (0, 5):
                key = {"model": model, "boost_round": boost_round, "tree": tree}
                add_subtree(key, 0, rng.randrange(4))
    return rows


def _make_prediction(rng: Random, prediction_id: int) -> dict:
    model_id = rng.choice([1, 1, 2, 3, 4])
    probabilities = [
        0.0,
        -0.0,
        1e-20,
        0.25,
        0.5,
        0.5,
        0.75,
        1.0,
        -0.1,
        1.5,
        math.nan,
        None,
    ]
    return {
        "prediction_id": prediction_id,
        "model_id": model_id,
        "split": rng.choice(["validation", "test", "test", "Test", "cv", "cv"]),
        "fold": rng.choice([0, 1, 2, None]),
        "label": 1 if model_id == 3 else rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
        "probability": (
            0.5 if model_id == 4 else rng.choice(probabilities + [rng.random()])
        ),
        "scored_at": datetime(2024, 3, 2, tzinfo=UTC)
        + timedelta(seconds=rng.randint(-2, 1)),
    }
