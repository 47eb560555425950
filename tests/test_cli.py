import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest

from barwright import cli
from barwright.queries.catalog import JOBS
from barwright.schemas import BAR_COLUMNS
from tests.comparing import REFERENCE_SQL, assert_same_rows, collect_row_counts, run_sql
from tests.markets import make_bar_series, weekdays, write_market


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__doc__ and name in help_text for name, job in JOBS.items())


def test_passes_options_to_job_and_writes_result(spark, sample_market, tmp_path):
    data_dir = str(sample_market)
    output_dir = str(tmp_path / "result")
    cli.main(
        ["compare_symbols", data_dir, "--start", "2024-03-01", "--output", output_dir]
    )
    expected = JOBS["compare_symbols"](spark, data_dir, start="2024-03-01")
    assert collect_row_counts(spark.read.parquet(output_dir)) == collect_row_counts(
        expected
    )


def test_prints_result_when_no_output_dir_is_given(spark, sample_market, capsys):
    cli.main(["table_profile", str(sample_market)])
    assert "total_rows" in capsys.readouterr().out


def test_chained_jobs_match_reference_sql(spark, sample_market, tmp_path):
    data_dir = str(sample_market)
    landing_dir = str(tmp_path / "landing")
    work_dir = str(tmp_path / "work")
    cli.main(["land_vendor_downloads", data_dir, "--work-dir", landing_dir])
    cli.main(
        [
            "reload_table",
            data_dir,
            "--landing-root",
            landing_dir,
            "--work-dir",
            work_dir,
        ]
    )
    cli.main(["merge_bar_updates", data_dir, "--work-dir", work_dir])
    cli.main(["rsi", work_dir, "--output", str(tmp_path / "rsi")])
    output_dir = str(tmp_path / "dashboard_refresh")
    cli.main(
        [
            "dashboard_refresh",
            data_dir,
            "--bars",
            f"{work_dir}/bars",
            "--output",
            output_dir,
        ]
    )

    reference_dir = write_market(tmp_path)
    shutil.copyfile(
        sample_market / "bar_updates.parquet", reference_dir / "bar_updates.parquet"
    )
    for name, source in (
        ("land_vendor_downloads", sample_market),
        ("merge_bar_updates", reference_dir),
    ):
        bars = run_sql(REFERENCE_SQL[name], source).select(BAR_COLUMNS)
        pq.write_table(bars, reference_dir / "stock_bars.parquet")
    for name in ("rsi", "dashboard_refresh"):
        result = spark.read.parquet(str(tmp_path / name)).toArrow()
        assert_same_rows(result, run_sql(REFERENCE_SQL[name], reference_dir))


@pytest.mark.parametrize(
    "name", ["price_view", "volatility_view", "rsi_view", "volume_view"]
)
def test_chart_for_symbol_and_period_matches_view_request(spark, tmp_path, name):
    days = weekdays(40)
    request = (1, dt.datetime(2025, 1, 1), "A", days[5], days[30])
    bars = make_bar_series("A", [10 + n % 7 for n in range(40)]) + make_bar_series(
        "B", range(1, 41)
    )
    data_dir = str(write_market(tmp_path, stock_bars=bars, view_requests=[request]))
    output_dir = tmp_path / name
    period_args = ["--start", str(days[5]), "--end", str(days[30])]
    cli.main(
        [name, data_dir, "--symbol", "A", *period_args, "--output", str(output_dir)]
    )
    expected = JOBS[name](spark, data_dir).drop("request_id")
    assert collect_row_counts(
        spark.read.parquet(str(output_dir))
    ) == collect_row_counts(expected)
