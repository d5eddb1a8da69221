"""Tests for input readers and crash-safe output storage."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seatcast.operators.frames import MissingColumnsError
from seatcast.operators.packing import get_packed_variables, unpack_table
from seatcast.plans import screening
from seatcast.plans.districts import COVERED_STATES
from seatcast.plans.snapshot_files import store_snapshots
from seatcast.queries import snapshots
from seatcast.session import temporary_settings
from seatcast.sources import csv_files, storage, tables
from seatcast.sources.formats import CsvFormat
from seatcast.sources.keyed_table import KeyedTable
from seatcast.sources.tables import Tables
from tests.support import (
    get_file_mtimes,
    simulate_interrupted_write,
    collect_sorted_tuples,
)

# Values that exercise CSV quoting, escaping and null handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "x\ry",
    "#",
    "\tü ",
]


class TestCsv:
    def test_edge_case_strings_round_trip(self, spark, frame, tmp_path):
        df = frame(
            "name string, id int", zip([*EDGE_CASE_STRINGS, "long" * 20_000], range(99))
        )
        for _ in range(2):
            csv_files.write_csv(df, str(tmp_path))
        assert collect_sorted_tuples(
            csv_files.read_csv(spark, str(tmp_path), df.schema)
        ) == collect_sorted_tuples(df)

    @pytest.mark.parametrize("text", ["a,b\n1,2\nx,3\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
    def test_malformed_row_or_header_mismatch_raises(self, spark, tmp_path, text):
        (tmp_path / "bad.csv").write_text(text)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            csv_files.read_csv(spark, str(tmp_path), "a int, b int").collect()

    @pytest.mark.parametrize("breaks", [False, True])
    def test_file_is_splittable_unless_fields_are_multiline(
        self, spark, frame, tmp_path, monkeypatch, breaks
    ):
        monkeypatch.setattr(csv_files, "LEAST_SHARED_BYTES", 0)
        values = [
            text
            for text in EDGE_CASE_STRINGS
            if breaks or not str(text).startswith("x")
        ]
        df = frame("id int, name string", enumerate(values * 50)).coalesce(1)
        csv_files.write_csv(df, str(tmp_path))
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            loaded_df = csv_files.read_csv(spark, str(tmp_path), df.schema)
            assert (loaded_df.rdd.getNumPartitions() == 1) == breaks
            assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(df)

    def test_output_is_encoded_as_windows_1252(self, spark, frame, tmp_path):
        df = frame("name string", [("Zoë’s – €5, Ł🗳",)])
        csv_files.write_windows_1252(df, str(tmp_path))
        written_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("*.csv"))
        assert '"Zoë’s – €5, ??"'.encode("cp1252") in written_bytes
        loaded_df = csv_files.read_windows_1252(spark, str(tmp_path), df.schema)
        assert collect_sorted_tuples(loaded_df) == [("Zoë’s – €5, ??",)]


class TestStorage:
    def test_scratch_dirs_are_unique_and_under_checkpoint_dir(self, spark):
        first_dir, second_dir = (
            storage.new_scratch_dir(spark, "job") for _ in range(2)
        )
        assert first_dir != second_dir
        assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))

    def test_write_does_not_overwrite_unrelated_files(self, spark, tmp_path):
        (tmp_path / "thesis.txt").write_text("keep me")
        for path in (tmp_path, tmp_path / "thesis.txt"):
            with pytest.raises(FileExistsError, match="thesis.txt"):
                storage.write_table(spark.range(1), str(path))
        assert (tmp_path / "thesis.txt").read_text() == "keep me"

    def test_overwrite_removes_stale_partitions(self, frame, tmp_path):
        for year in (2020, 2022):
            df = frame("year int, n int", [(year, 1)])
            stored_df = storage.write_table(df, str(tmp_path), partition_by=["year"])
        assert collect_sorted_tuples(stored_df) == [(2022, 1)]

    def test_truncated_manifest_is_treated_as_incomplete(self, spark, tmp_path):
        (tmp_path / storage.MANIFEST).write_text('{"features": ["c0"')
        with pytest.raises(storage.IncompleteOutputError):
            storage.read_manifest(spark, str(tmp_path))

    def test_cleanup_deletes_only_folders_it_created(self, spark, tmp_path):
        managed_folders = storage.ManagedFolders(spark)
        managed_folders.claim(str(tmp_path))
        first_dir, second_dir = (
            managed_folders.write(spark.range(3), "loop") for _ in range(2)
        )
        managed_folders.keep_only({second_dir})
        assert [Path(path).exists() for path in (tmp_path, first_dir, second_dir)] == [
            True,
            False,
            True,
        ]

    def test_completed_snapshot_is_reused_without_source(
        self, spark, awkward, tmp_path
    ):
        output_tables = Tables(spark, str(tmp_path))
        simulate_interrupted_write(tmp_path / "snapshot_2020.parquet")
        (built,) = collect_sorted_tuples(
            store_snapshots(Tables(spark, awkward), output_tables, [2020])
        )
        mtimes_before = get_file_mtimes(tmp_path)
        (reused,) = collect_sorted_tuples(
            store_snapshots(
                Tables(spark, str(tmp_path / "gone")), output_tables, [2020]
            )
        )
        assert built == (2020, "built", 18, 10, 19)
        assert reused == (2020, "reused", 18, 10, 19)
        assert get_file_mtimes(tmp_path) == mtimes_before


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path / "counts"), ["key"], compact_every=2)

    @pytest.fixture
    def add(self, frame, table):
        def merge_counts(batch_id: int, counts: dict[str, int]) -> bool:
            batch_df = frame("key string, n bigint", counts.items())
            total = F.sum("n").alias("n")
            return table.merge(
                batch_df,
                batch_id,
                lambda combined_df: combined_df.groupBy("key").agg(total),
            )

        return merge_counts

    def test_merge_is_idempotent_across_compactions(self, table, add):
        batches = [
            (1, {"a": 1, "b": 1}),
            (2, {"a": 2}),
            (2, {"a": 2}),
            (3, {"c": 5}),
            (4, {"b": 3}),
        ]
        assert [add(*batch) for batch in batches] == [True, True, False, True, True]
        assert not add(1, {"a": 1, "b": 1})
        assert table.applied_batches() == [1, 2, 3, 4]
        assert collect_sorted_tuples(table.read()) == [("a", 3), ("b", 4), ("c", 5)]

    def test_superseded_versions_expire(self, table, add):
        for batch_id in range(6):
            add(batch_id, {"a": 1})
        assert collect_sorted_tuples(table.read()) == [("a", 6)]
        assert len(list(Path(table.folder).iterdir())) == 2

    def test_merge_prunes_unaffected_partitions_and_buckets(
        self, spark, frame, tmp_path
    ):
        table = KeyedTable(
            spark, str(tmp_path), ["year", "key"], "year", rows_per_bucket=100
        )
        df = frame("year int, key int, n int", product([2020, 2022], range(100), [1]))
        for year in (2020, 2022):
            table.upsert(df.where(df.year == year), batch=year)
        scanned_files = []

        def record_files_and_deduplicate(combined_df):
            scanned_files.extend(combined_df.inputFiles())
            return combined_df.distinct()

        table.merge(
            df.where("year = 2022 and key = 7"), 1, record_files_and_deduplicate
        )
        scanned_pdf = spark.read.parquet(*scanned_files).toPandas()
        assert set(scanned_pdf["year"]) == {2022} and len(scanned_pdf) < 25
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)

    def test_empty_batch_is_marked_as_applied(self, table, add):
        assert [add(0, {}), add(0, {}), collect_sorted_tuples(table.read())] == [
            True,
            False,
            [],
        ]

    def test_upsert_overwrites_existing_value_with_null(self, frame, table):
        for batch_id, value in enumerate([1, None]):
            table.upsert(frame("key string, n bigint", [("a", value)]), batch_id)
        assert collect_sorted_tuples(table.read()) == [("a", None)]

    def test_failed_batch_preserves_state_and_can_be_retried(self, spark, table, add):
        add(1, {"a": 1})
        failing_df = spark.range(1).select(
            F.lit("a").alias("key"), F.expr("1 div id AS n")
        )
        with pytest.raises(PySparkException):
            table.upsert(failing_df, 2)
        assert collect_sorted_tuples(table.read()) == [("a", 1)]
        assert add(2, {"a": 1})
        assert collect_sorted_tuples(table.read()) == [("a", 2)]

    def test_read_before_first_write_raises(self, table):
        with pytest.raises(storage.IncompleteOutputError):
            table.read()


class TestTables:
    def test_error_names_missing_table_or_columns(self, spark, frame, tmp_path):
        inputs = Tables(spark, str(tmp_path))
        with pytest.raises(FileNotFoundError, match="house_polls"):
            inputs["house_polls"]
        frame("state_name string", [("Ashland",)]).write.parquet(
            inputs.location("state_codes")
        )
        with pytest.raises(MissingColumnsError, match="state_po, state_fips"):
            inputs["state_codes"]

    def test_defaults_to_standard_state_codes(self, spark, tmp_path):
        codes_pdf = Tables(spark, str(tmp_path))["state_codes"].toPandas()
        assert list(codes_pdf.nunique()) == [57, 57, 57]
        assert tuple(codes_pdf["state_fips"][:51]) == COVERED_STATES

    def test_csv_inputs_are_cast_to_declared_schema(self, spark, tmp_path):
        lines = [
            "state_fips,state_po,State Name,x",
            "NA,AS,Ash,07",
            "6.0,BR,Bre,",
            ",FI,Far,",
        ]
        (tmp_path / "state_codes.csv").write_text("\n".join(lines))
        expected = [
            (None, "AS", "Ash", "07"),
            (None, "FI", "Far", None),
            (6, "BR", "Bre", None),
        ]
        formats = {"state_codes": CsvFormat(null_markers=["NA"])}
        assert (
            collect_sorted_tuples(Tables(spark, str(tmp_path), formats)["state_codes"])
            == expected
        )
        with pytest.raises(
            PySparkException, match="state_fips of state_codes holds 'NA'"
        ):
            Tables(spark, str(tmp_path))["state_codes"].collect()

    def test_features_are_independent_of_column_count_and_file_format(
        self, spark, tmp_path
    ):
        shared_columns = {
            f"Q{n:04d}E": [n] for n in range(tables.MAX_PLANNED_COLUMNS - 4)
        }
        columns = {
            "GEO_ID": ["a"],
            "STATE": ["06"],
            "NAME_E": [1],
            "Q Text": ["2.5"],
            **shared_columns,
        }
        pd.DataFrame(columns).to_parquet(tmp_path / "snapshot_2018.parquet")
        pd.DataFrame(columns | {"MORE": [1]}).to_parquet(
            tmp_path / "snapshot_2020.parquet"
        )
        pd.DataFrame(columns).to_csv(tmp_path / "snapshot_2022.csv", index=False)
        snapshots_by_year = Tables(spark, str(tmp_path)).snapshots(2018, 2020, 2022)
        assert [
            get_packed_variables(df) is None for df in snapshots_by_year.values()
        ] == [True, False, False]
        matrix = screening.align_features(snapshots_by_year)
        assert matrix.features == [*map(str.lower, shared_columns), "q_text"]
        assert (
            collect_sorted_tuples(matrix.rows, "state", "features")
            == [(6, [*range(len(shared_columns)), 2.5])] * 3
        )

    def test_csv_snapshot_is_packed_with_lowercase_column_names(self, spark, tmp_path):
        (tmp_path / "snapshot_2020.csv").write_text(
            "Q1.M,GEO_ID,state,congressional district,Q1.E\nNone,5001600US0101,01,01,5\n"
        )
        snapshot_df = Tables(spark, str(tmp_path)).snapshot(2020)
        assert get_packed_variables(snapshot_df) == ["q1.e", "q1.m"]
        assert unpack_table(snapshot_df).first().asDict() == {
            "geo_id": "5001600US0101",
            "state": 1,
            "congressional_district": "01",
            "q1.e": 5.0,
            "q1.m": None,
        }

    @pytest.mark.parametrize(
        "query",
        [
            snapshots.feature_screen,
            snapshots.aligned_feature_matrix,
            snapshots.missing_value_indicators,
            snapshots.variable_quantiles_approx,
        ],
    )
    def test_snapshot_packing_preserves_query_results(
        self, spark, awkward, monkeypatch, query
    ):
        unpacked_result = collect_sorted_tuples(query(spark, awkward))
        monkeypatch.setattr(tables, "MAX_PLANNED_COLUMNS", 5)
        assert get_packed_variables(Tables(spark, awkward).snapshot(2020))
        assert collect_sorted_tuples(query(spark, awkward)) == unpacked_result
