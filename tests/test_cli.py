"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

from rxtally.catalog import catalog
from rxtally.cli import build_parser, main
from tests.support.tables import Checker, assert_same_rows, collect_sorted
from tests.support.workbooks import read_cells


def test_help_lists_every_job_with_its_description():
    help_text = " ".join(build_parser().format_help().split())
    assert all(
        f"{name} {job.__doc__.split()[0]}" in help_text
        for name, job in catalog().items()
    )


def test_run_date_defaults_to_today():
    assert (
        build_parser().parse_args(["report_unit_compliance", "tables"]).today
        == date.today()
    )


def test_writes_result_as_parquet(spark, messy, out_dir):
    main(
        ["report_unit_compliance", messy, "--today", "2024-03-28", "--parquet", out_dir]
    )
    assert_same_rows(
        spark.read.parquet(out_dir), Checker(messy).result("report_unit_compliance")
    )


def test_writes_result_as_xlsx(spark, messy, out_dir):
    job_name = "report_indicator_dashboard"
    main([job_name, messy, "--today", "2024-03-28", "--xlsx", out_dir])
    cells = read_cells(Path(out_dir, f"v000001/workbooks/{job_name}.xlsx").read_bytes())
    expected = [
        ("position", "division", "value"),
        *collect_sorted(Checker(messy).result(job_name)),
    ]
    assert [tuple(row.values()) for row in cells.values()] == expected
