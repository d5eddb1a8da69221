"""Tests for importing CSV files with custom formats. The malformed values are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest

from seatcast.plans import imports, polls, preparation
from seatcast.plans.imports import import_tables
from seatcast.queries import outcomes_sql, polls_sql
from seatcast.sources import storage
from seatcast.sources.formats import CsvFormat
from seatcast.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    copy_tables,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_tuples,
)

ISO_POLL_FORMATS = {
    "house_polls": CsvFormat(date_format="yyyy-MM-dd", timestamp_format="M/d/yy H:mm")
}
POLL_COLUMNS_SQL = (
    f"cycle, state, seat_number, {polls_sql.PARSED_END_DATE} AS end_date, party, pct"
)


def test_every_value_is_stored_missing_or_quarantined(spark, tmp_path):
    (tmp_path / "house_polls.csv").write_text(
        "Cycle,state,seat_number,end_date,party,pct\n"
        '2020," A,\n""b",1.0,1970-01-11,None,NaN\n'
        '2020,"",one,1970-1-11,REP,4.5\n'
    )
    (tmp_path / "snapshot_2020.csv").write_text(
        "GEO_ID,state,Q2,Q1\na,06,None,1.0\nb,06,7,n/a\n"
    )
    report_df = import_tables(
        Tables(spark, str(tmp_path), ISO_POLL_FORMATS), f"{tmp_path}/typed"
    )
    assert [row[1:] for row in collect_sorted_tuples(report_df)] == [
        ("cycle", 2, 0, 0, 4040),
        ("end_date", 2, 0, 1, 10),
        ("party", 2, 0, 0, 7),
        ("pct", 2, 1, 0, 4.5),
        ("seat_number", 2, 0, 1, 1),
        ("state", 2, 1, 0, 6),
        ("geo_id", 2, 0, 0, 2),
        ("q1", 2, 0, 1, 1),
        ("q2", 2, 1, 0, 7),
        ("state", 2, 0, 0, 12),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/typed/quarantine/*")
    ) == [
        ("house_polls", "end_date", "1970-1-11"),
        ("house_polls", "seat_number", "one"),
        ("snapshot_2020", "q1", "n/a"),
    ]
    polls_df, snapshot_df = Tables(spark, f"{tmp_path}/typed").read(
        "house_polls", "snapshot_2020"
    )
    assert collect_sorted_tuples(polls_df)[1] == (
        2020,
        ' A,\n"b',
        1,
        date(1970, 1, 11),
        "None",
        None,
    )
    assert snapshot_df.dtypes[1:] == [
        ("state", "bigint"),
        ("q1", "double"),
        ("q2", "int"),
    ]


def test_import_parses_csv_once_and_scans_output_once(spark, tmp_path, monkeypatch):
    (tmp_path / "snapshot_2020.csv").write_text(
        "geo_id,state,q1,q2\na,6,1,2.5\nb,6,None,3\n"
    )
    plans = []
    original_write_table = storage.write_table

    def spy_write_table(df, folder):
        plans.append(get_physical_plan(df))
        return original_write_table(df, folder)

    monkeypatch.setattr(storage, "write_table", spy_write_table)
    report_df = import_tables(Tables(spark, str(tmp_path)), f"{tmp_path}/typed")
    quarantine_plan, typed_plan = plans
    assert "Scan ExistingRDD" not in quarantine_plan
    assert "Scan ExistingRDD" in typed_plan and "try_cast" not in typed_plan
    assert (
        len(
            re.findall(
                r"\(\d+\) Scan parquet", get_physical_plan(report_df.select("n_rows"))
            )
        )
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/typed/quarantine/*").columns == [
        "table_name",
        "column_name",
        "text",
    ]


@pytest.mark.parametrize("stays_packed", [False, True])
def test_imports_duplicate_empty_and_malformed_rows(
    spark, tmp_path, monkeypatch, stays_packed
):
    if stays_packed:
        monkeypatch.setattr(imports, "MAX_PLANNED_COLUMNS", 4)
    header = "geo_id,state,q1,q2,q3,q4,q5\n"
    malformed_row = "a,x,1e3,3000000000, +7,n.a.,nan\n"
    (tmp_path / "snapshot_2020.csv").write_text(
        f"{header}{malformed_row}{malformed_row},,,,,,\n"
    )
    (tmp_path / "snapshot_2022.csv").write_text(header)
    (tmp_path / "wanted_tables.csv").write_text(
        "table_id,Table_ID text,a.b\nB01,,xyz\n"
    )
    report_df = import_tables(Tables(spark, str(tmp_path)), f"{tmp_path}/typed")
    assert [
        row[1:]
        for row in collect_sorted_tuples(report_df.filter("column_name != 'q5'"))
    ] == [
        ("geo_id", 3, 1, 0, 2),
        ("q1", 3, 1, 0, 2e3),
        ("q2", 3, 1, 0, 6e9),
        ("q3", 3, 1, 0, 14),
        ("q4", 3, 1, 2, 0),
        ("state", 3, 1, 2, 0),
        *((name, 0, 0, 0, 0) for name in ("geo_id", "q1", "q2", "q3", "q4", "state")),
        ("a.b", 1, 0, 0, 3),
        ("table_id", 1, 0, 0, 3),
        ("table_id_text", 1, 1, 0, 0),
    ]
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/typed/quarantine/*"), "text"
    )
    assert quarantined == [("n.a.",), ("n.a.",), ("x",), ("x",)]
    stored_df = spark.read.parquet(f"{tmp_path}/typed/snapshot_2020.parquet")
    expected_dtypes = (
        ["array<double>"]
        if stays_packed
        else ["double", "double", "int", "int", "double"]
    )
    assert [dtype for _, dtype in stored_df.dtypes[2:]] == expected_dtypes


def test_builds_district_table_from_six_column_poll_import(spark, sample, tmp_path):
    typed_dir = copy_tables(sample, tmp_path / "typed")
    conn = connect_duckdb(sample)
    (tmp_path / "typed/house_polls.parquet").unlink()
    conn.sql(f"SELECT {POLL_COLUMNS_SQL} FROM house_polls").to_csv(
        f"{tmp_path}/house_polls.csv"
    )
    import_tables(Tables(spark, str(tmp_path), ISO_POLL_FORMATS), typed_dir)
    expected = conn.sql(outcomes_sql.DISTRICT_POLL_TABLE).to_arrow_table()
    assert_same_rows(
        preparation.build_district_table(Tables(spark, typed_dir)).toArrow(), expected
    )


def test_parses_dates_and_timestamps_with_configured_formats(spark, sample, tmp_path):
    conn = connect_duckdb(sample)
    created_at_sql = "strftime(make_timestamp(epoch_us(created_at)), '%-m/%-d/%y %-H:%M') AS created_at"
    source_polls = conn.sql(
        f"SELECT {POLL_COLUMNS_SQL}, {created_at_sql} FROM house_polls"
    )
    source_polls.to_csv(f"{tmp_path}/house_polls.csv")

    def compute_averages(formats):
        raw_df = Tables(spark, str(tmp_path), formats)["house_polls"]
        answers_df = polls.get_dated_answers(
            raw_df, Tables(spark, sample)["state_codes"]
        )
        return polls.compute_averages_as_of(answers_df).toArrow()

    expected = conn.sql(polls_sql.POLL_AVERAGE_AS_OF).to_arrow_table()
    assert_same_rows(compute_averages(ISO_POLL_FORMATS), expected)
    with pytest.raises(ValueError, match="name its date_format"):
        compute_averages({})
    with pytest.raises(Exception, match="created_at of house_polls holds"):
        compute_averages({"house_polls": CsvFormat(date_format="yyyy-MM-dd")})
