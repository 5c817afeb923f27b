"""Tests for CLI commands that depend on the persisted output of an earlier run."""

import json

import pytest

from tests import rows
from tests.compare import assert_tables_equal
from tests.rows import SUNDAY_NOON, at, trade
from tickloom.cli import main
from tickloom.operators.bars import features_1m
from tickloom.plans import features, incremental
from tickloom.plans.learning import MODELS
from tickloom.queries import learning
from tickloom.schemas import MINUTE_KEY


def run(spark, *args) -> int:
    return main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def feature_folder(spark, odd_market, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    assert run(spark, "features", odd_market, output_dir) == 0
    return output_dir


@pytest.mark.parametrize("model", MODELS)
def test_trained_model_scores_every_bar(spark, feature_folder, tmp_path, model):
    model_args = (model, feature_folder, tmp_path / "model.json")
    assert run(spark, "score", *model_args, tmp_path / "scores") == 1
    assert run(spark, "train", *model_args) == 0
    assert run(spark, "score", *model_args, tmp_path / "scores") == 0
    bars = features.load_features(spark, feature_folder).bars
    scores = spark.read.parquet(f"{tmp_path}/scores")
    non_null_scores = scores.dropna(subset=scores.columns[-1:])
    assert_tables_equal(non_null_scores.select(*MINUTE_KEY), bars.select(*MINUTE_KEY))


def test_training_excludes_data_at_or_after_cutoff(
    spark, odd_market, feature_folder, tmp_path
):
    model_args = ("volume", feature_folder, tmp_path / "model.json")
    run(spark, "train", *model_args, "--before", learning.TRAINING_CUTOFF)
    run(spark, "score", *model_args, tmp_path / "scores")
    held_out = learning.volume_forecast(spark, odd_market)
    scores = spark.read.parquet(f"{tmp_path}/scores").join(
        held_out, list(MINUTE_KEY), "left_semi"
    )
    assert not held_out.isEmpty()
    assert_tables_equal(scores, held_out)


def test_retained_csv_is_counted_as_published_only_once(spark, tmp_path, capsys):
    rows.write_log(tmp_path / "logs", "A", rows.format_tick_log(3))

    def run_ingest(*options) -> tuple:
        run(
            spark,
            "ingest",
            tmp_path / "logs",
            tmp_path / "lake",
            "--as-of",
            SUNDAY_NOON,
            *options,
        )
        summary = json.loads(capsys.readouterr().out)
        return (
            summary["converted"],
            summary["published_files"],
            summary["published_rows"],
        )

    assert run_ingest("--keep-csv") == (0, 1, 3)
    assert run_ingest() == (1, 0, 0)


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    logs = [rows.ticks(spark, [trade(at(n), n)], f"{n}.csv") for n in (1, 2)]
    for log in logs:
        log.coalesce(1).write.parquet(f"{tmp_path}/ticks.parquet", "append")
    assert (
        run(spark, "live", "bars", tmp_path, tmp_path / "bars", "--files-per-batch", 1)
        == 0
    )
    table = incremental.Bars(spark, tmp_path / "bars")
    assert table.tables().last_load == 1
    assert_tables_equal(
        table.read().drop("last_load"), features_1m(logs[0].union(logs[1]))
    )
