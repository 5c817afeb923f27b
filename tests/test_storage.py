"""Tests for lake layouts, compaction, period tables and exports."""

import csv
import json
from datetime import UTC, date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import at, trade
from tickloom.operators.bars import features_1m
from tickloom.plans import features, reports
from tickloom.plans.maintenance import compact_lake
from tickloom.runtime import (
    CHECKPOINT_DIR,
    ScratchTables,
    create_local_dataframe,
    create_scratch_folder,
)
from tickloom.schemas import LOG_KINDS, QUOTES, TICKS
from tickloom.sources import exports, periods
from tickloom.sources.folder import Folder, TemporaryFolder
from tickloom.sources.lake import Lake, scan_lake
from tickloom.sources.periods import Part, PeriodTables


def test_per_log_files_with_different_schemas_are_read_as_one_table(spark, tmp_path):
    columns_by_session = {
        "a": (pa.array([at(0).replace(tzinfo=UTC)] * 2), [100, 101], [1, 1]),
        "b, Ø [2]%": (["2024-01-01T23:57:00.0000009Z"] * 2, ["NA", "1.5"], [0.5, None]),
    }
    for key, (timestamps, prices, sizes) in columns_by_session.items():
        table = pa.table(
            [timestamps, ["NA"] * 2, prices, sizes, ["BUY"] * 2], names=TICKS.columns
        )
        pq.write_table(table, tmp_path / f"{key}__ticks_simple.parquet")
    file_a, file_b = (f"{key}__ticks_simple.csv" for key in columns_by_session)
    assert_rows_equal(
        scan_lake(spark, tmp_path, TICKS),
        [
            (at(0), "NA", 100, 1, "BUY", file_a, 1),
            (at(0), "NA", 101, 1, "BUY", file_a, 2),
            (at(0), "NA", None, 0.5, "BUY", file_b, 1),
            (at(0), "NA", 1.5, None, "BUY", file_b, 2),
        ],
    )
    with pytest.raises(FileNotFoundError, match="no quotes files"):
        scan_lake(spark, tmp_path, QUOTES)


def test_compaction_preserves_data_and_rerun_overwrites_day_partitions(
    spark, odd_market, tmp_path
):
    lake = Lake(spark, odd_market)
    compact_lake(lake, tmp_path)
    compacted = compact_lake(lake, tmp_path, days=[date(2025, 3, 4)])
    for kind in LOG_KINDS:
        assert_tables_equal(compacted.records(kind), lake.records(kind))
    assert_tables_equal(compacted.files(), lake.files())
    single_day_df = compacted.records(TICKS, days=[date(2025, 3, 4)])
    assert all("/day=2025-03-04/" in path for path in single_day_df.inputFiles())


def test_compaction_publishes_nothing_on_row_count_mismatch(
    spark, odd_market, tmp_path, monkeypatch
):
    original_replace = PeriodTables.replace

    def replace_with_row_loss(tables, table, records, *args, **kwargs):
        filtered_df = records.filter("seq != 1") if table == TICKS.table else records
        return original_replace(tables, table, filtered_df, *args, **kwargs)

    monkeypatch.setattr(PeriodTables, "replace", replace_with_row_loss)
    with pytest.raises(RuntimeError, match="row count"):
        compact_lake(Lake(spark, odd_market), tmp_path)
    assert Lake(spark, tmp_path).records(QUOTES, missing_ok=True).isEmpty()


def make_dated_df(spark, **values_by_day):
    timestamps = {"first": at(0), "second": at(days=1), "never": None}
    records = [(timestamps[day], value) for day, value in values_by_day.items()]
    return create_local_dataframe(spark, "t timestamp_ntz, v int", records)


def read_stored_values(spark, path) -> list[int]:
    return sorted(row.v for row in PeriodTables(spark, path).read("t").collect())


def test_partition_changes_are_visible_only_after_commit(spark, tmp_path):
    tables = PeriodTables(spark, tmp_path)
    tables.replace("t", make_dated_df(spark, first=1, second=2, never=3), "t")
    tables.commit()

    PeriodTables(spark, tmp_path).replace("t", make_dated_df(spark, first=99), "t")
    assert read_stored_values(spark, tmp_path) == [1, 2, 3]

    for value in (4, 5):
        tables.replace(
            "t", make_dated_df(spark, first=value), "t", parts=[Part("undated")]
        )
        tables.commit()
        assert read_stored_values(spark, tmp_path) == [2, value]


def test_truncated_state_file_falls_back_to_previous_commit(spark, tmp_path):
    tables = PeriodTables(spark, tmp_path)
    for value in (1, 2):
        tables.replace("t", make_dated_df(spark, first=value), "t")
        tables.commit()
    latest_state_file = tmp_path / "_state-1.json"
    latest_state_file.write_text(latest_state_file.read_text()[:20])
    assert read_stored_values(spark, tmp_path) == [1]


def test_old_snapshots_remain_readable_until_retention_expires(
    spark, tmp_path, monkeypatch
):
    tables = PeriodTables(spark, tmp_path)
    snapshots = []
    for value in range(4):
        snapshots.append(tables.replace("t", make_dated_df(spark, first=value), "t"))
        tables.commit()
    assert [snapshot.first().v for snapshot in snapshots] == [0, 1, 2, 3]

    untracked_dir = "t/day=2024-01-01/bucket=0/version=of-an-earlier-run"
    (tmp_path / untracked_dir).mkdir()
    assert len(tables.unused_folders()) == 4
    monkeypatch.setattr(periods, "RETENTION_SECONDS", 0)
    tables.commit()
    assert tables.unused_folders() == [untracked_dir]
    assert read_stored_values(spark, tmp_path) == [3]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = PeriodTables(spark, tmp_path)
    second_writer = PeriodTables(spark, tmp_path)
    first_writer.replace("t", make_dated_df(spark, first=1), "t")
    first_writer.commit()
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.replace("t", make_dated_df(spark, first=2), "t")
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.commit()
    assert read_stored_values(spark, tmp_path) == [1]


def parts(path: Path) -> list[str]:
    return [
        part_file.read_bytes().decode() for part_file in sorted(path.glob("part-*"))
    ]


def test_all_export_formats_contain_same_sorted_rows(spark, odd_market, tmp_path):
    features.build_features(Lake(spark, odd_market), tmp_path)
    features.export_dataset(spark, tmp_path, f"{tmp_path}/out", symbol="NA")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        dataset = features.export_dataset(spark, tmp_path, f"{tmp_path}/out").toArrow()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def serialize_value(value):
        return (
            value.isoformat(timespec="microseconds")
            if hasattr(value, "isoformat")
            else value
        )

    def read_csv_rows(name: str) -> list[dict]:
        records = [
            r
            for text in parts(tmp_path / name)
            for r in csv.DictReader(text.splitlines())
        ]
        numeric_columns = dataset.column_names[2:]
        return [
            r | {c: float(r[c]) if r[c] else None for c in numeric_columns}
            for r in records
        ]

    sorted_rows = sorted(
        dataset.to_pylist(), key=lambda row: (row["symbol"], row["minute"])
    )
    expected = [
        {name: serialize_value(value) for name, value in row.items()}
        for row in sorted_rows
    ]
    assert len(parts(tmp_path / "out.csv")) > 1
    assert pq.read_table(tmp_path / "out.parquet").to_pylist() == sorted_rows
    json_lines = "".join(parts(tmp_path / "out.json")).splitlines()
    assert [json.loads(line) for line in json_lines] == expected
    assert read_csv_rows("out.csv") == expected
    assert read_csv_rows("out.preview.csv") == expected[:500]


def test_text_exports_preserve_line_breaks_spaces_and_microseconds(spark, tmp_path):
    texts = [' a,"b"\\ ', "two\nlines", "#", "NA", "null", "株😀", "", None]
    ticks = rows.ticks(
        spark, [trade(at(0.000001), 0.1 + 0.2, text, None) for text in texts]
    )
    exports.export_csv(ticks, f"{tmp_path}/csv")
    exports.export_ndjson(ticks, f"{tmp_path}/json")
    assert_tables_equal(exports.load_csv(spark, f"{tmp_path}/csv", ticks.schema), ticks)
    assert_tables_equal(
        exports.load_ndjson(spark, f"{tmp_path}/json", ticks.schema), ticks
    )


def test_load_features_raises_on_missing_table(spark, odd_market, tmp_path):
    features.build_bars(
        Lake(spark, odd_market), f"{tmp_path}/{features.FEATURE_TABLES[0]}"
    )
    with pytest.raises(FileNotFoundError, match="quote_pressure"):
        features.load_features(spark, tmp_path)


def test_highlow_report_accepts_bars_without_price_columns(spark, tmp_path):
    bars = features_1m(rows.ticks(spark, [trade(at(0), 3)])).drop(
        "high_price", "low_price"
    )
    exports.export_parquet(bars, f"{tmp_path}/bars")
    report = reports.build_highlow_report(
        spark, f"{tmp_path}/bars", f"{tmp_path}/report"
    )
    leaderboard_names = ("buy_at_high", "sell_at_high", "buy_at_low", "sell_at_low")
    assert_rows_equal(
        report, [(name, 1, "A", at(0), 3, 0, 3, 0) for name in leaderboard_names]
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        create_scratch_folder(spark, "test").path for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert first_path.startswith(checkpoint_dir)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchTables() as scratch:
        file = Folder(spark, scratch.store(spark.range(1)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        exports.export_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_conflicting_publish_raises_and_leaves_target_unchanged(
    spark, tmp_path, monkeypatch
):
    root = Folder(spark, tmp_path)
    winner, loser = (
        TemporaryFolder(root / "_staging", name) for name in ("winner", "loser")
    )
    (winner / "rows").write_text("first")
    target = root / "published"

    def simulate_concurrent_publish() -> bool:
        winner.publish(root / "published")
        return False

    monkeypatch.setattr(target, "exists", simulate_concurrent_publish)
    with pytest.raises(FileExistsError):
        loser.publish(target)
    assert target.find("*") == ["rows"]


def test_export_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "ticks.parquet").write_text("keep me")
    with pytest.raises(FileExistsError, match="single file"):
        exports.export_parquet(spark.range(1), f"{tmp_path}/ticks.parquet")
    assert (tmp_path / "ticks.parquet").read_text() == "keep me"
