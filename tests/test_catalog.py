"""Catalog tables: insert validation, identity columns, defaults, and drop safeguards."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rowsmith.operators.loading import ConstraintError
from rowsmith.plans.logins.build import build_login_database, drop_login_database
from rowsmith.plans.logins.tables import EMPLOYEE_LOG, EMPLOYEES
from rowsmith.plans.quality.queries import identity_column
from rowsmith.plans.sales.build import build_star_schema, drop_star_schema
from rowsmith.plans.warehouse.build import build_warehouse, drop_warehouse
from rowsmith.plans.warehouse.queries import (
    warehouse_scratch_run,
    warehouse_staging_run,
)
from rowsmith.sources.catalog import (
    UnownedObjectError,
    Namespace,
    ReferencedTableError,
    Table,
    TableExistsError,
    scratch_namespace,
    unique_name,
)
from rowsmith.sources.definitions import LOAD_TIME, Field, Identity, TableDefinition
from rowsmith.sources.inputs import read_input
from tests.helpers import collect_multiset, session_settings, collect_tuples

NOON_TIMESTAMP = datetime(2024, 2, 1, 12)
NOTES_TABLE = TableDefinition(
    "notes", (Field("id", "int"), Field("text", "varchar(3)"))
)


@pytest.fixture
def namespace(spark):
    with scratch_namespace(spark, "test") as temp_namespace:
        yield temp_namespace


@pytest.fixture
def log(namespace):
    namespace.create_table(EMPLOYEES).insert_values(
        [("ann", 1)], ["user_name", "permission_level"]
    )
    return namespace.create_table(EMPLOYEE_LOG)


def test_values_bind_by_position_and_omitted_columns_are_null(spark, namespace):
    table = namespace.create_table(NOTES_TABLE)
    table.insert(spark.sql("SELECT 'abc' AS id, 1 AS text"), ["text", "id"])
    table.insert_values([(1,), (None,)], ["id"])
    assert collect_multiset(table.read()) == {
        (1, "abc"): 1,
        (1, None): 1,
        (None, None): 1,
    }
    assert collect_multiset(
        spark.sql(f"SELECT * FROM {table.name}")
    ) == collect_multiset(table.read())


@pytest.mark.parametrize("columns", [["id"], ["id", "id"], ["id", "colour"]])
def test_insert_rejects_invalid_column_list(spark, namespace, columns):
    with pytest.raises(ValueError, match="columns"):
        namespace.create_table(NOTES_TABLE).insert(spark.sql("SELECT 1, 'a'"), columns)


@pytest.mark.parametrize("seed, step", [(1, 1), (100, -10)])
def test_identity_continues_across_sessions(spark, namespace, seed, step):
    definition = TableDefinition(
        "keyed", NOTES_TABLE.fields, ("id",), Identity("id", seed, step)
    )
    original_table = namespace.create_table(definition)
    new_session_table = Table(Namespace(spark.newSession(), namespace.name), definition)
    for table, texts in [
        (original_table, "aaa"),
        (new_session_table, "bb"),
        (original_table, "c"),
    ]:
        table.insert_values(list(zip(texts)), ["text"])
        stored_rows = collect_multiset(table.read())
    assert stored_rows == {
        (seed + index * step, text): 1 for index, text in enumerate("aaabbc")
    }


def test_identity_continues_after_recreating_table_from_existing_files(namespace):
    definition = TableDefinition("keyed", NOTES_TABLE.fields, ("id",), Identity("id"))
    namespace.create_table(definition).insert_values([("a",)], ["text"])
    table_dir = namespace.table_folder("keyed")
    namespace.drop_table("keyed", keep_files=True)
    table = namespace.create_table(definition, table_dir)
    table.insert_values([("b",)], ["text"])
    assert sorted(collect_tuples(table.read())) == [(1, "a"), (2, "b")]


def test_explicit_identity_values_are_rejected_unless_used_only_for_ordering(
    spark, namespace
):
    table = namespace.create_table(
        TableDefinition("keyed", NOTES_TABLE.fields, (), Identity("id"))
    )
    with pytest.raises(ValueError, match="assigns id itself"):
        table.insert_values([(7, "a")], ["id", "text"])
    for values in (
        "(2, 'b'), (1, 'a')",
        "(50, 'd'), (7, 'c')",
        "(3, 'f'), (1, 'e'), (1, 'e')",
    ):
        table.insert(spark.sql(f"VALUES {values}"), ["id", "text"], order_by="id")
    assert sorted(collect_tuples(table.read())) == list(enumerate("abcdeef", 1))


def test_parent_table_cannot_be_dropped_before_child(spark, namespace, log):
    new_session_namespace = Namespace(spark.newSession(), namespace.name)
    with pytest.raises(ReferencedTableError, match="employee_log"):
        new_session_namespace.drop_table("Employees")
    new_session_namespace.drop_table(log.definition.name)
    new_session_namespace.drop_table("employees")
    assert namespace.table_names() == []


def test_star_schema_with_empty_dimension_has_no_sales(namespace):
    assert [
        table.read().count() for table in build_star_schema(namespace, 2, 0, 5)
    ] == [2, 0, 0]


def test_customers_precede_employees_in_shared_identity_sequence(spark, any_dir):
    people = sorted(
        collect_tuples(identity_column(spark, any_dir)), key=lambda row: row[2]
    )
    assert [row[2] for row in people] == list(range(1, len(people) + 1))
    for table in ("star_customers", "employees"):
        source_keys = {
            (table, row[0]) for row in collect_tuples(read_input(spark, any_dir, table))
        }
        assert {row[:2] for row in people[: len(source_keys)]} == source_keys
        people = people[len(source_keys) :]
    assert not people


def test_defaults_fill_omitted_columns_with_one_timestamp_per_batch(spark, namespace):
    timestamp_field = Field("at", "timestamp_ntz", default=LOAD_TIME)
    fields = (
        Field("id", "int"),
        Field("state", "string", default="'new'"),
        timestamp_field,
    )
    table = namespace.create_table(TableDefinition("stamped", fields))
    start_time = datetime.now()
    table.insert(spark.range(0, 50, 1, 4))
    table.insert_values([(None, None)], ["state", "at"])
    row_counts = collect_multiset(table.read().select("state", "at"))
    assert row_counts.pop((None, None)) == 1
    [(state, load_time)] = row_counts
    assert state == "new" and start_time <= load_time <= datetime.now()


def test_invalid_batch_reports_all_violations_and_writes_nothing(log):
    columns = ["employee_id", "notes", "created_date"]
    valid_row = (1, "\U0001f511" * 1000, NOON_TIMESTAMP)
    log.insert_values([valid_row], columns)
    invalid_rows = [
        (None, None, NOON_TIMESTAMP),
        (2, None, NOON_TIMESTAMP),
        (2, "x" * 1000 + " ", None),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        log.insert_values([valid_row, *invalid_rows], columns)
    assert exc_info.value.violations == {
        "employee_id is null": 1,
        "employee_id has no parent": 2,
        "notes is too long": 1,
        "created_date is null": 1,
    }
    assert collect_tuples(log.read()) == [
        (1, 1, None, valid_row[1], NOON_TIMESTAMP, None)
    ]


@pytest.mark.parametrize("key", [("id",), ("text",), ("id", "text")])
def test_primary_keys_are_unique_within_and_across_batches(namespace, key):
    table = namespace.create_table(TableDefinition("keyed", NOTES_TABLE.fields, key))
    table.insert_values([(1, "a"), (65, "c"), (-63, "d")], ["id", "text"])
    for batch in ([(1, "a")], [(2, "b"), (2, "b")], [(None, None)]):
        with pytest.raises(ConstraintError):
            table.insert_values(batch, ["id", "text"])
    assert table.read().count() == 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_insert_casts_values_and_rejects_overflow(spark, namespace, ansi):
    fields = Field("n", "int"), Field("price", "decimal(4,2)"), Field("day", "date")
    table = namespace.create_table(TableDefinition("typed", fields))
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        table.insert_values(
            [(7, Decimal("13.5850"), NOON_TIMESTAMP)], ["n", "price", "day"]
        )
        with pytest.raises(ConstraintError) as exc_info:
            table.insert_values([(2**31, Decimal("99.995"))], ["n", "price"])
    assert set(exc_info.value.violations) == {
        "n does not fit int",
        "price does not fit decimal(4,2)",
    }
    assert collect_tuples(table.read()) == [(7, Decimal("13.59"), date(2024, 2, 1))]


def test_select_into_does_not_overwrite_existing_table(spark, namespace):
    query = spark.sql("SELECT 1 AS `a.b`, DATE '2024-01-01' AS day")
    table = namespace.select_into("copied", query)
    with pytest.raises(TableExistsError):
        namespace.select_into("copied", spark.range(5))
    assert table.read().dtypes == [("a.b", "int"), ("day", "date")]
    assert table.read().count() == 1


def test_session_table_is_session_scoped_snapshot(spark, namespace):
    source = namespace.create_table(NOTES_TABLE)
    source.insert_values([(1, "a")], NOTES_TABLE.columns)
    staged = namespace.session_table(
        TableDefinition("staged_notes", NOTES_TABLE.fields)
    )
    staged.insert(source.read())
    source.insert(staged.read())
    assert collect_tuples(spark.sql("SELECT * FROM staged_notes")) == [(1, "a")]
    assert not spark.newSession().catalog.tableExists("staged_notes")
    assert namespace.session_table(staged.definition).read().count() == 0
    assert (spark.table("staged_notes").count(), staged.read().count()) == (0, 1)
    staged.drop()
    assert not spark.catalog.tableExists("staged_notes")


def test_scratch_tables_have_unique_names_and_are_dropped_on_error(namespace):
    with pytest.raises(ConstraintError), namespace.scratch_table(
        NOTES_TABLE
    ) as outer_table:
        with namespace.scratch_table(NOTES_TABLE):
            assert len(namespace.table_names()) == 2
            outer_table.insert_values([("too long",)], ["text"])
    assert namespace.table_names() == []


@pytest.mark.parametrize("query", [warehouse_staging_run, warehouse_scratch_run])
def test_staging_leaves_catalog_unchanged(spark, small_dir, query):
    before = spark.catalog.listDatabases(), spark.catalog.listTables()
    result = query(spark, small_dir)
    assert (spark.catalog.listDatabases(), spark.catalog.listTables()) == before
    assert result.count() > 0


@pytest.mark.parametrize(
    "build, drop, sizes",
    [
        (build_login_database, drop_login_database, (9, 5)),
        (build_star_schema, drop_star_schema, (2, 3, 5)),
    ],
)
def test_rebuild_resets_namespace_and_teardown_removes_it(
    spark, tmp_path, build, drop, sizes
):
    namespace = Namespace(spark, unique_name("rebuilt"), str(tmp_path / "with space"))
    namespace.create()
    namespace.create_table(NOTES_TABLE)
    assert [build(namespace, *sizes)[-1].read().count() for _ in range(2)] == [5, 5]
    assert len(namespace.table_names()) == 3
    drop(namespace)
    drop(namespace)
    assert not namespace.exists() and not list(tmp_path.rglob("*.parquet"))


def test_warehouse_preserves_other_tables_in_namespace(spark, namespace):
    namespace.create_table(NOTES_TABLE)
    assert [
        build_warehouse(namespace, size).products.read().count() for size in (4, 3)
    ] == [4, 3]
    assert sorted(collect_tuples(spark.table(f"{namespace.name}.numbers"))) == [
        (n,) for n in range(1, 31)
    ]
    drop_warehouse(namespace)
    assert namespace.table_names() == ["notes"]


def test_logins_without_employees_fail_and_leave_log_empty(namespace):
    with pytest.raises(ConstraintError, match="employee_id has no parent"):
        build_login_database(namespace, 0, 5)
    assert Table(namespace, EMPLOYEE_LOG).read().count() == 0


def test_drop_never_deletes_unowned_data(spark, tmp_path):
    unowned_namespace = Namespace(spark, unique_name("theirs"))
    spark.sql(f"CREATE NAMESPACE {unowned_namespace.name}")
    spark.range(3).write.saveAsTable(f"{unowned_namespace.name}.managed")
    spark.range(3).write.saveAsTable(
        f"{unowned_namespace.name}.external", path=str(tmp_path / "files")
    )
    for drop in (
        unowned_namespace.drop,
        lambda: unowned_namespace.drop_table("managed"),
    ):
        with pytest.raises(UnownedObjectError):
            drop()
    unowned_namespace.drop_table("external")
    assert unowned_namespace.table_names() == ["managed"]
    assert spark.read.parquet(str(tmp_path / "files")).count() == 3


@pytest.mark.parametrize("key", ["log_id", "employee_id"])
def test_clustered_table_is_written_in_key_order_and_enforces_constraints(
    spark, namespace, key
):
    employees = spark.range(100).selectExpr(
        "'ann' AS user_name", "1 AS permission_level"
    )
    namespace.create_table(EMPLOYEES).insert(employees)
    table = namespace.create_table(replace(EMPLOYEE_LOG, clustered_by=key))
    skewed_key_expr = "if(id % 3 = 0, 7, pmod(hash(id), 100) + 1) AS employee_id"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.insert(spark.range(9_000).selectExpr(skewed_key_expr))
    keys_per_file = sorted(
        pq.read_table(file)[key].to_pylist() for file in table.read().inputFiles()
    )
    keys = [value for file_keys in keys_per_file for value in file_keys]
    assert (
        len(keys) == 9_000
        and keys == sorted(keys)
        and max(map(len, keys_per_file)) < 2_000
    )
    with pytest.raises(ConstraintError, match="has no parent"):
        table.insert_values([(101,)], ["employee_id"])
