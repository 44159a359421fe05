"""The CLI forwards typed arguments to the library."""

import pytest
from pyspark.errors import AnalysisException

from rowsmith.cli import build_parser, main
from rowsmith.plans.logins.queries import login_report
from rowsmith.registry import discover_queries
from rowsmith.sources.catalog import unique_name
from rowsmith.sources.store import Store, StoredTable
from tests.helpers import collect_multiset, collect_tuples


def test_help_lists_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_queries())


def test_query_writes_output_without_overwriting_existing_files(
    spark, small_dir, tmp_path
):
    output = str(tmp_path / "report")
    command = ["login_report", small_dir, "--levels", "3", "20", "--output", output]
    main(command)
    with pytest.raises(AnalysisException):
        main(command)
    assert collect_multiset(spark.read.parquet(output)) == collect_multiset(
        login_report(spark, small_dir, [3, 20])
    )


def test_builds_queries_and_drops_database(spark, tmp_path, capsys):
    database = unique_name("cli")
    export_dir = str(tmp_path / "tables")
    options = [
        "--employee-count",
        "2",
        "--login-count",
        "40",
        "--load-time",
        "2020-05-06",
    ]
    main(
        [
            "build_login_database",
            database,
            str(tmp_path),
            *options,
            "--export",
            export_dir,
        ]
    )
    assert "employee_log: 40 rows" in capsys.readouterr().out
    years = spark.sql(f"SELECT DISTINCT year(created_date) FROM {database}.employees")
    assert collect_tuples(years) == [(2020,)]
    main(["drop_login_database", database])
    assert not spark.catalog.databaseExists(database)
    main(["parameter_sweep", export_dir])
    assert "|2|40|1|" in capsys.readouterr().out.replace(" ", "")


def test_list_unused_files_reports_replaced_files(spark, tmp_path, capsys):
    for _ in range(2):
        with Store(spark, str(tmp_path)).change() as transaction:
            replaced_paths = transaction.paths()
            transaction.replace(StoredTable("ids", "id bigint"), spark.range(3))
    main(["list_unused_files", str(tmp_path), "--retention-hours", "0"])
    assert capsys.readouterr().out.split() == list(replaced_paths)
