from __future__ import annotations

import pytest

from starloom.cli import main
from starloom.model.orders import STAGE
from tests import bookshop
from tests.helpers import write_table


def test_cli_runs_end_to_end_from_init_to_report(spark, tmp_path, capsys):
    warehouse_path = str(tmp_path / "shop")
    orders_path = str(tmp_path / f"{STAGE.name}.parquet")
    write_table(tmp_path, STAGE, bookshop.BATCHES[4])
    report_args = ["--set", "top=1", "--save", str(tmp_path / "top")]
    for command in (
        ["init", warehouse_path],
        ["stage", warehouse_path, orders_path],
        ["init", warehouse_path],
        ["load", warehouse_path],
        ["run", "top_products_by_quarter", warehouse_path, *report_args],
        [
            "sql",
            warehouse_path,
            "SELECT * FROM fact_order WHERE customer_key = unknown_key()",
        ],
    ):
        assert main(command, spark) == 0
    assert "|10 " in capsys.readouterr().out
    assert [
        row.product_id for row in spark.read.parquet(report_args[-1]).collect()
    ] == [310]


def test_user_errors_are_reported_without_a_traceback(spark, tmp_path, capsys):
    assert main(["load", str(tmp_path)], spark) == 1
    assert "there is no warehouse" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "star_report", str(tmp_path), "--set", "top=1"], spark)
    assert "star_report takes no top" in capsys.readouterr().err


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "star_report: List every order" in capsys.readouterr().out
