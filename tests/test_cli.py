"""End-to-end CLI tests, from CSV files on disk to reports."""

import json

import pyarrow.parquet as pq
import pytest

from tests.rows import LOG_TIME, format_quote_dump, format_tick_log, write_log
from tickloom.cli import main
from tickloom.plans.incremental import SymbolBoard
from tickloom.schemas import QUOTES


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_pipeline_runs_end_to_end(spark, run, tmp_path, capsys):
    write_log(tmp_path / "logs", "A", format_tick_log(3))
    quote_log = f'{QUOTES.header}\n{LOG_TIME},A,"{format_quote_dump(1, 3, 2, 1)}"\n'
    write_log(tmp_path / "logs", "A", quote_log, QUOTES)
    options = "--as-of 2025-03-09T12:00 --wide-spread 0.5 --large-trade 3 --codec gzip"
    assert run(f"run @logs @lake @out {options}") == 0
    assert list(tmp_path.glob("lake/loads/*/table=ticks/*/*.gz.parquet"))
    assert pq.read_table(tmp_path / "out/dataset.parquet")[
        "large_trades_count"
    ].to_pylist() == [1]
    (report,) = pq.read_table(
        tmp_path / "out/market_report/diagnostics.parquet"
    ).to_pylist()
    assert (report["dominance"], report["spread_state"]) == ("buyers", "wide")
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "features",
        "market_report",
        "highlow_report.parquet",
        "dataset.parquet",
        "dataset.csv",
        "dataset.json",
        "dataset.preview.csv",
    }

    write_log(tmp_path / "logs", "empty", "")
    assert run("ingest @logs @lake --any-day") == 2
    totals = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (totals["converted"], totals["skipped"], totals["failed"]) == (0, 2, 1)

    assert run("trade-speed @lake @speed --large-trade 2 --symbol A") == 0
    assert pq.read_table(tmp_path / "speed")["large_trades_count"].to_pylist() == [2]
    assert run("upsert board @lake @board") == 0
    assert SymbolBoard(spark, tmp_path / "board").read().first().cvd_contracts == 6


@pytest.mark.parametrize(
    "command",
    [
        "ingest",
        "repair",
        "quarantine",
        "bars",
        "quote-pressure",
        "features",
        "dataset",
        "report",
        "highlow",
        "analyse",
        "capture",
        "live bars",
        "live-ingest",
    ],
)
def test_missing_input_exits_with_code_1(run, command, capsys):
    assert run(f"{command} @nowhere @out") == 1
    assert "nowhere" in capsys.readouterr().err


def test_query_command_writes_result(run, odd_market, tmp_path):
    assert run(f"query value_area {odd_market} @out") == 0
    assert "area_low" in pq.read_table(tmp_path / "out").column_names


@pytest.mark.parametrize(
    "commands, written",
    [
        (["capture {tables} @out"], "kind=quotes/batch=0"),
        (["quarantine {tables} @out --source shipped"], "_SUCCESS"),
        (["reconcile {tables} {tables} @out --source shipped"], "_SUCCESS"),
        (
            ["repair {tables} @out --base {tables} --source shipped --kind quotes"],
            "loads/load=1",
        ),
        (["compact {tables} @out --day 2025-03-04"], "daily/ticks/day=2025-03-04"),
        (["bars {tables} @bars", "highlow @bars @out --by-symbol"], "_SUCCESS"),
        (
            ["features {tables} @features", "dataset @features @out/all --symbol NA"],
            "all.json",
        ),
        (["live spans {tables} @out --grain hour"], "spans/hour=2025-03-04T00"),
        (["live-feed-bars {tables} @out"], "bars/day=2025-03-09"),
        (["live-ingest {tables} @out"], "loads/load=0/table=quarantine"),
    ],
)
def test_commands_write_expected_output(run, odd_market, tmp_path, commands, written):
    for command in commands:
        assert run(command.format(tables=odd_market)) == 0
    assert (tmp_path / "out" / written).exists()
