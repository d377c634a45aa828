"""Test the CLI as a scheduler would invoke it."""

import json
import uuid

import pytest

from tests.support import assert_matches_sql
from tierwise.cli import main
from tierwise.queries import refreshes


@pytest.fixture
def data(data_root):
    return lambda table: str(data_root / "sf0.001" / f"{table}.parquet")


@pytest.fixture
def shop() -> str:
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, shop, tmp_path, capsys):
    """Provide a function that runs a command on the test namespace, checks its exit code and returns its stdout lines."""

    def run_command(command: str, *args: str, exit_code: int = 0) -> list[str]:
        assert (
            main([command, shop, "--root", str(tmp_path / "tables"), *args])
            == exit_code
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def test_end_to_end_setup_invalid_delivery_and_repair(
    spark, data_root, shop, run, data
):
    run("setup", "--orders", data("orders_source"), "--changes", data("customers_cdf"))
    assert json.loads(run("refresh")[0])["is_success"]

    for expected_published in (["orders_source"], []):
        status = json.loads(
            run("deliver", "--orders", data("orders_source_bad"), "--id", "monday")[0]
        )
        assert status["published"] == expected_published
    assert json.loads(run("refresh", exit_code=1)[0])["error_class"] == "RULE_VIOLATED"
    run("check", exit_code=1)

    run("repair")
    run("refresh", "--full")
    assert len(run("check")) == 9
    gold_df = spark.table(f"{shop}.orders_curated")
    assert_matches_sql(
        gold_df, data_root / "sf0.001", refreshes.REFRESH_AFTER_REPAIR_SQL
    )
    assert "order_count" in run("show", "orders_curated")[1]
    assert sum("is_success" in line for line in run("log")) == 6
    assert sum("/orders_clean/" in directory for directory in run("unused")) == 2

    run("copy", f"{shop}_moved")
    run("drop")
    run("log", exit_code=1)
    copied_df = spark.table(f"{shop}_moved.orders_curated")
    assert_matches_sql(
        copied_df, data_root / "sf0.001", refreshes.REFRESH_AFTER_REPAIR_SQL
    )


def test_refresh_from_paths_with_configured_rules(run, data):
    source_args = "--orders", data("orders_source"), "--changes", data("customers_cdf")
    status = json.loads(
        run("refresh", *source_args, "--rules", data("quality_rules"))[0]
    )
    assert {result["table"] for result in status["rule_results"]} == {
        "orders_clean",
        "customers_history",
    }
    assert len(run("check", *source_args, "--rules", data("quality_rules"))) == 9


def test_ingests_raw_files_and_messages(run, data, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "orders.csv").write_text("1,k,2,0.5\n")
    assert (
        "orders_raw"
        in json.loads(run("land-files", str(tmp_path / "inbox"))[0])["published"]
    )
    failed_status = json.loads(
        run("land-messages", data("change_messages"), exit_code=1)[0]
    )
    assert failed_status["published"] == ["unusable_messages"]


def test_reading_missing_namespace_does_not_create_it(spark, shop, run):
    run("log", exit_code=1)
    assert not spark.catalog.databaseExists(shop)


def test_invalid_inputs_return_nonzero_exit_code(run, data):
    run(
        "setup",
        "--orders",
        data("customers_cdf"),
        "--changes",
        data("orders_source"),
        exit_code=1,
    )
    run("deliver", exit_code=1)
    run("deliver", "--orders", data("customers_cdf"), exit_code=1)
    run("deliver", "--orders", data("nowhere"), exit_code=1)
    run("show", "orders_source", exit_code=1)


def test_query_writes_its_result_and_leaves_no_scratch_tables(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "orders_raw_landing", str(data_dir), "--output", output_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), data_dir, refreshes.ORDERS_RAW_LANDING_SQL
    )
    assert spark.catalog.listDatabases("landing_*") == []
