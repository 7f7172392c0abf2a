"""Tests for CSV I/O, partitioned and keyed tables, and the shared folder."""

import hashlib
import os
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapsewatch.plans import measures, measures_sql
from lapsewatch.session import session_settings
from lapsewatch.sources.csv_folders import SINGLE_LINES_SETTING, read_csv, write_csv
from lapsewatch.sources.files import fingerprint
from lapsewatch.sources.keyed_table import DELETED, KeyedTable
from lapsewatch.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    PATIENTS,
    REFILLS,
    TEXT,
    schema,
)
from lapsewatch.sources.tables import (
    read_table,
    overwrite_partitions,
    create_small_df,
    write_table,
)
from lapsewatch.sources.workspace import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_shared_folder,
)
from tests.helpers import assert_matches_sql, assert_rows, get_file_mtimes, to_tuples

HEADER = ",".join(PATIENTS.names)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Build synthetic strings from tokens that CSV readers treat specially.
    tokens = [*" ,\"'\\\n\r\t#;a\0é降😀", "\r\n", '""', "null", "\\N"]
    tokens += ["\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}"]
    rng = random.Random(1)

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randint(0, 4)))] * 9]
        )

    dates = [
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2023, 12, 31),
        date(9999, 12, 31),
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, float("nan"), float("-inf")]
    rows = [
        (random_text(), rng.choice(dates), rng.choice(numbers), n, random_text())
        for n in range(5_000)
    ]
    rows += [(None,) * 5, (None,) * 5, ("x" * 100_000, None, None, None, "")]
    csv_schema = schema(first=TEXT, day=DATE, number=DOUBLE, n=INT, last=TEXT)
    write_csv(create_small_df(spark, rows, csv_schema), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), csv_schema), rows, tolerance=0)


# These files are deliberately malformed.
@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            "age,patient_id,chronic_flag,gender_proxy\n4,5,0,0\n",
            "header does not conform",
        ),
        (f"{HEADER}\nP1,forty,0,0\n", "MALFORMED_RECORD"),
        (f"{HEADER}\nP1,40,0\n", "MALFORMED_RECORD"),
    ],
)
def test_read_csv_rejects_schema_mismatch(
    spark, tmp_path, content, complaint, line_breaks
):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), PATIENTS, line_breaks).collect()


# These records are deliberately malformed, in a column or on a date that the report does not use.
@pytest.mark.parametrize("single_lines", ["false", "true"])
@pytest.mark.parametrize(
    "ending",
    ["2023-12-01,3", "2023-12-01,30,0,0,0,0", "2020-01-01,3", "2023-12-01,30,0,x,0"],
)
def test_report_on_column_subset_rejects_malformed_record(
    spark, tmp_path, ending, single_lines
):
    (tmp_path / "refills.csv").write_text(
        f"{','.join(REFILLS.names)}\nRF2,RX2,P2,statin,{ending}\n"
    )
    with session_settings(spark, {SINGLE_LINES_SETTING: single_lines}):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            measures.mpr_clipped(spark, str(tmp_path)).collect()


def test_multiline_csv_input_matches_parquet(spark, odd_dir, tmp_path):
    write_csv(read_table(spark, odd_dir, "refills"), str(tmp_path / "refills.csv"))
    for job, sql in [
        (measures.regimen_complexity, measures_sql.REGIMEN_COMPLEXITY),
        (measures.pdc_dispensed, measures_sql.DISPENSED_PDC),
        (measures.pdc_clipped, measures_sql.CLIPPED_PDC),
    ]:
        assert_matches_sql(job(spark, str(tmp_path)), odd_dir, sql)


def test_fingerprint_changes_with_any_file_mtime(spark, tmp_path):
    files = [tmp_path / "a", tmp_path / "b", tmp_path / "inner" / "c"]
    files[-1].parent.mkdir()
    for file in files:
        file.write_text("same size")
    fingerprints = {fingerprint(spark, str(tmp_path)) for _ in range(2)}
    for file in files:
        os.utime(file, (1, 1))
        fingerprints.add(fingerprint(spark, str(tmp_path)))
    assert len(fingerprints) == 4


@pytest.mark.parametrize("name", ["part-0", "a, b é}", "x; isDirectory=true"])
def test_fingerprint_sums_file_digests_for_any_file_name(spark, tmp_path, name):
    files = [tmp_path / name, tmp_path / "day=1" / name, tmp_path / "day=1" / "b"]
    expected = 0
    files[-1].parent.mkdir()
    for size, file in enumerate(files):
        file.write_text("x" * size)
        os.utime(file, (5, 7))
        expected += int.from_bytes(
            hashlib.sha256(f"{file.name} {size} 7000".encode()).digest()[:16]
        )
    assert fingerprint(spark, str(tmp_path)) == f"{expected:x}"


def test_read_table_supports_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "patients.csv").write_bytes(f"{HEADER}\r\nP1,40,,1\r\n".encode())
    assert to_tuples(read_table(spark, str(tmp_path), "patients")) == [
        ("P1", 40, None, 1)
    ]
    with pytest.raises(FileNotFoundError, match="refills"):
        read_table(spark, str(tmp_path), "refills")


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path, write):
    for i in range(5_000):
        (tmp_path / f"_{i}").touch()
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_overwrite_partitions_replaces_or_clears_only_requested_partitions(
    spark, tmp_path
):
    jan, feb, mar = (date(2023, month, 1) for month in (1, 2, 3))
    table_schema = schema(month=DATE, n=INT)
    path = str(tmp_path)
    overwrite_partitions(
        create_small_df(spark, [(jan, 1), (feb, 2), (mar, 3)], table_schema),
        path,
        "month",
    )
    mtimes_before = get_file_mtimes(tmp_path / f"month={mar}")

    updates_df = create_small_df(spark, [(jan, 10), (mar, 30)], table_schema)
    assert_rows(
        overwrite_partitions(updates_df, path, "month", [jan, feb]),
        [(jan, 10), (mar, 3)],
    )
    assert get_file_mtimes(tmp_path / f"month={mar}") == mtimes_before


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        """Return a factory for key-value DataFrames, where a null value marks the key as deleted."""

        def build_df(*pairs):
            df = create_small_df(spark, pairs, schema(key=TEXT, value=INT))
            return df.withColumn(DELETED, F.col("value").isNull())

        return build_df

    @pytest.fixture
    def stored(self, spark, tmp_path, rows):
        table = KeyedTable(spark, str(tmp_path), "key", max_layers=2)
        table.create(rows(("a", 1), ("a", 2), ("b", 3)).drop(DELETED))
        return table

    def test_upsert_replaces_all_rows_of_matching_keys_only(self, stored, rows):
        stored.upsert(rows(("a", 4), ("c", 5), ("c", 6), ("unknown", None)))
        assert_rows(stored.read(), [("a", 4), ("b", 3), ("c", 5), ("c", 6)])
        assert_rows(stored.read(before=1), [("a", 1), ("a", 2), ("b", 3)])

    def test_upserts_match_reference_dict_across_snapshots(self, stored, rows):
        rng = random.Random(3)
        expected = {"a": None, "b": 3}
        stored.upsert(rows(("a", None)))
        for step in range(7):
            changes = {
                key: rng.choice([step, step, None]) for key in rng.sample("abcd", 2)
            }
            stored.upsert(rows(*changes.items()))
            expected.update(changes)
            assert_rows(
                stored.read(),
                [pair for pair in expected.items() if pair[1] is not None],
            )
        assert [int(folder[-1]) for folder in stored.superseded_folders()] == [
            0,
            1,
            2,
            3,
            4,
            5,
        ]

    def test_small_changes_are_compacted_without_rewriting_large_table(
        self, spark, rows, tmp_path
    ):
        large_df = spark.range(20_000).selectExpr(
            "string(id) AS key", "hash(id) AS value"
        )
        table = KeyedTable(spark, str(tmp_path), "key", max_layers=2)
        table.create(large_df)
        for change in [("1", None), ("2", 20), ("2", 21), ("3", 30), ("new", 0)]:
            table.upsert(rows(change))
        assert [int(folder[-1]) for folder in table.superseded_folders()] == [1, 2]
        assert_rows(
            table.read().exceptAll(large_df), [("2", 21), ("3", 30), ("new", 0)]
        )
        assert_rows(table.read(keys=rows(("1", 0), ("2", 0))), [("2", 21)])
        assert table.read().count() == 20_000

    def test_key_lookup_on_ordered_table_avoids_full_scan(self, spark, rows, tmp_path):
        table = KeyedTable(spark, str(tmp_path), "key", ordered=True)
        table.create(
            spark.range(1_000_000).selectExpr("string(id) AS key", "int(id) AS value")
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            result_df = table.read(keys=rows(("17", 0), ("900000", 0)))
            assert sorted(result_df.collect()) == [("17", 17), ("900000", 900_000)]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 2 <= scan.metrics().apply("numOutputRows").value() <= 40_000

    def test_version_is_written_only_once(self, stored, rows):
        stored.upsert(rows(("b", 7)), version=1)
        stored.upsert(rows(("b", 8)), version=1)
        stored.create(rows(("b", 9)))
        assert_rows(stored.read().filter("key = 'b'"), [("b", 7)])

    def test_failed_write_leaves_previous_version_intact(self, stored, rows):
        with pytest.raises(Exception, match="lost"):
            stored.upsert(
                rows(("a", 0)).withColumn("value", F.raise_error("lost").cast("int"))
            )
        assert stored.read().count() == 3
        stored.upsert(rows(("a", None)))
        assert_rows(stored.read(), [("b", 3)])

    def test_version_with_truncated_commit_marker_is_ignored(
        self, stored, rows, tmp_path
    ):
        version_dir = tmp_path / "v0000000001"
        rows(("a", None)).write.parquet(str(version_dir))
        (version_dir / "_COMMITTED").write_text('{"laye')
        assert stored.read().count() == 3


def test_default_output_is_unique_folder_under_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            first, second = (
                Path(resolve_output_folder(spark, None, "job")) for _ in range(2)
            )
    assert first != second
    assert first.is_relative_to(tmp_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
