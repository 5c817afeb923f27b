"""Check that jobs produce the same results after task retries and pipeline restarts."""

import pytest
from pyspark import TaskContext

from tests.compare import assert_tables_equal, run_sql
from tickloom.operators.tape import volume_bars
from tickloom.plans import end_to_end, features
from tickloom.plans.incremental import Bars
from tickloom.queries import inputs
from tickloom.queries.features import BARS_SQL
from tickloom.queries.lake import DIAGNOSTICS_AFTER_INGEST_SQL
from tickloom.queries.tape import VOLUME_BARS_SQL
from tickloom.sources.lake import Lake
from tickloom.sources.logs import TableLogSource


@pytest.fixture
def flaky_ticks(spark, odd_market):
    """Return a ticks DataFrame whose tasks each fail partway through their first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch[len(batch) // 2 :]

    ticks = inputs.ticks(spark, odd_market)
    return ticks.mapInArrow(fail_first_attempt, ticks.schema)


def test_sliced_operator_recovers_from_task_failures(
    flaky_ticks, odd_market, tiny_slices
):
    assert_tables_equal(volume_bars(flaky_ticks), run_sql(VOLUME_BARS_SQL, odd_market))


def test_incremental_update_recovers_from_task_failures(
    spark, flaky_ticks, odd_market, tmp_path
):
    table = Bars(spark, tmp_path)
    table.apply_new_files(flaky_ticks)
    assert_tables_equal(table.read().drop("last_load"), run_sql(BARS_SQL, odd_market))


def test_pipeline_stops_at_failed_stage_and_recovers_on_restart(
    spark, odd_market, tmp_path, monkeypatch
):
    logs = TableLogSource(spark, odd_market)
    lake = Lake(spark, tmp_path / "lake", base=odd_market)

    def run_pipeline():
        output_dir = f"{tmp_path}/out"
        return end_to_end.logs_to_reports(
            logs, lake, output_dir, inputs.LISTING_INGEST_POLICY, by=["symbol"]
        )

    def fail_stage(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(features, "quote_pressure_1m", fail_stage)
        run_pipeline()
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["features"]
    expected = run_sql(DIAGNOSTICS_AFTER_INGEST_SQL, odd_market)
    assert_tables_equal(run_pipeline().market_report["diagnostics"], expected)
