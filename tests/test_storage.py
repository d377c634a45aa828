"""Tests for namespaces and their incremental tables."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows
from tierwise.errors import UpdateError
from tierwise.session import SHARED_FOLDER_CONF_KEY, get_shared_folder
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage import incremental
from tierwise.storage import namespace as namespaces
from tierwise.storage.incremental import AppendTable, MergeTable
from tierwise.storage.namespace import Namespace, ScratchNamespace, drop_namespace


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that opens a namespace as after a restart: files intact, but no tables in the catalog."""
    name = f"shop_{uuid.uuid4().hex}"

    def reopen_namespace() -> Namespace:
        for table in (
            spark.catalog.listTables(name) if spark.catalog.databaseExists(name) else ()
        ):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {name}.{table.name}"
            )
        return Namespace(spark, name, str(tmp_path / "the team's tables"))

    return reopen_namespace


@pytest.mark.parametrize(
    "name", ["", " ", "a b", "../up", "a.b.c", "x; DROP DATABASE y"]
)
def test_rejects_invalid_namespace_name(spark, name):
    with pytest.raises(ValueError, match="needs a name"):
        Namespace(spark, name)


def test_replace_does_not_affect_existing_readers(namespace, frame):
    namespace.replace("items", frame(("a", 1)))
    snapshot_df = namespace.read("items")
    for _ in range(2):
        namespace.replace(
            "items", namespace.read("items").selectExpr("key", "value + 1 AS value")
        )
    assert_rows(namespace.read("items"), [("a", 3)])
    assert_rows(snapshot_df, [("a", 1)])


def test_unpublished_and_failed_writes_leave_table_unchanged(spark, namespace, frame):
    namespace.replace("items", frame(("a", 1)))
    namespace.stage("items", frame(("b", 2)))
    with pytest.raises(PySparkException):
        namespace.replace(
            "items", spark.range(2).selectExpr("'c' AS key", "int(1 / id) AS value")
        )
    assert_rows(namespace.read("items"), [("a", 1)])


def test_replace_allows_schema_change(spark, namespace, frame):
    namespace.replace("items", frame(("a", 1)))
    namespace.replace("items", spark.range(1))
    assert_rows(namespace.read("items"), [(0,)])


def test_publish_fails_on_concurrent_write_conflict(namespace, frame):
    stale_version = namespace.stage("items", frame(("a", 1)))
    Namespace(
        namespace.spark, namespace.name, get_shared_folder(namespace.spark)
    ).replace("items", frame(("b", 2)))
    with pytest.raises(UpdateError, match="Another writer"):
        namespace.publish(stale_version)
    assert_rows(namespace.read("items"), [("b", 2)])


def test_reopening_namespace_restores_catalog_entries(spark, reopen, frame):
    original = reopen()
    original.replace("items", frame(("a", 1)))
    original.append("items", frame(("b", 2)))
    for batch_id, row in enumerate([("a", 1), ("b", 2)]):
        MergeTable(original, "merged", ["key"]).add(frame(row), batch_id)

    reopened = reopen()
    MergeTable(reopened, "merged", ["key"]).add(frame(("a", 3)), 2)
    assert_rows(spark.table(f"{reopened.name}.items"), [("a", 1), ("b", 2)])
    assert_rows(spark.table(f"{reopened.name}.merged"), [("a", 3), ("b", 2)])


def test_does_not_overwrite_externally_recreated_table(spark, namespace, frame):
    namespace.replace("items", frame())
    spark.sql(f"DROP TABLE {namespace.name}.items")
    spark.range(1).write.saveAsTable(f"{namespace.name}.items")
    with pytest.raises(UpdateError, match="left alone"):
        Namespace(spark, namespace.name, get_shared_folder(spark))
    assert_rows(spark.table(f"{namespace.name}.items"), [(0,)])


def test_namespace_cannot_be_opened_under_a_second_root(spark, namespace, tmp_path):
    with pytest.raises(ValueError, match="already lies at"):
        Namespace(spark, namespace.name, str(tmp_path))


def test_accepts_catalog_qualified_name(spark, namespace, frame):
    namespace.replace("items", frame(("a", 1)))
    Namespace(
        spark, f"spark_catalog.{namespace.name}", get_shared_folder(spark)
    ).replace("items", frame(("b", 2)))
    assert_rows(namespace.read("items"), [("b", 2)])


def test_unused_folders_lists_replaced_and_rejected_versions(namespace, frame):
    rejected, replaced = (namespace.stage("items", frame()) for _ in range(2))
    namespace.publish(replaced)
    namespace.replace("items", frame(("in use", 1)))
    namespace.stage("items", frame(("under way", 1)))
    for batch_id in range(2):
        AppendTable(namespace, "log").add(frame(), batch_id)
    assert namespace.unused_folders() == sorted(
        map(namespace.location, [rejected, replaced])
    )


def test_linked_data_is_read_only_and_survives_drop(spark, frame, tmp_path):
    path = str(tmp_path / "theirs")
    frame(("a", 1)).write.parquet(path)
    with ScratchNamespace(spark) as namespace:
        namespace.link("theirs", path, frame().schema)
        namespace.replace("ours", namespace.read("theirs"))
        for write in (namespace.replace, namespace.append):
            with pytest.raises(UpdateError, match="left alone"):
                write("theirs", frame())
    namespace.drop()
    assert not namespace.exists("ours")
    assert not namespace.files.exists(namespace.folder)
    assert_rows(spark.read.parquet(path), [("a", 1)])


@pytest.mark.parametrize("is_from_this_process", [True, False])
def test_drop_resets_namespace_without_affecting_others(
    spark, frame, tmp_path, is_from_this_process
):
    name = f"shop_{uuid.uuid4().hex}"
    root = str(tmp_path)
    target = Namespace(spark, name, root)
    sibling = Namespace(spark, f"{name}_2", root)
    for namespace in (target, sibling):
        AppendTable(namespace, "items").add(frame(("a", 1)), 0)
    files = sorted(tmp_path.glob(f"{name}.db/tables/**/*.parquet"))
    if not is_from_this_process:
        namespaces._owned_folders.remove(target.folder)

    assert drop_namespace(spark, name, root) == (
        None if is_from_this_process else target.folder
    )
    assert drop_namespace(
        spark, name, root
    ) is None and not spark.catalog.databaseExists(name)
    assert files and all(file.exists() != is_from_this_process for file in files)
    assert AppendTable(Namespace(spark, name, root), "items").last_portion is None
    assert_rows(sibling.read("items"), [("a", 1)])


def test_drop_rejects_empty_name_and_externally_created_tables(spark, namespace):
    with pytest.raises(ValueError, match="needs a name"):
        drop_namespace(spark, "", get_shared_folder(spark))
    spark.range(1).write.saveAsTable(f"{namespace.name}.theirs")
    with pytest.raises(UpdateError, match="left alone"):
        drop_namespace(spark, namespace.name, get_shared_folder(spark))


def test_namespace_defaults_to_persistent_root(spark):
    persistent_root = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    namespace = Namespace(spark, f"shop_{uuid.uuid4().hex}")
    assert namespace.folder.startswith(namespace.files.absolute(persistent_root))
    drop_namespace(spark, namespace.name)


def test_append_is_idempotent_per_batch_id(namespace, frame):
    table = AppendTable(namespace, "items")
    for batch_id in (0, 0, 1, 1, 0):
        table.add(frame(("a", batch_id)), batch_id)
    assert_rows(table.read(), [("a", 0), ("a", 1)])


def test_streaming_table_enforces_schema_until_reset(spark, namespace, frame):
    table = AppendTable(namespace, "items")
    table.add(frame(("a", 1)), 0)
    with pytest.raises(UpdateError, match="other columns"):
        table.add(spark.range(1), 1)
    with pytest.raises(UpdateError, match="both streamed into and replaced"):
        namespace.replace("items", frame())

    table.start_over()
    assert_rows(table.read(), [("a", 1)])
    table.add(spark.range(1), 0)
    assert_rows(table.read(), [(0,)])


@pytest.mark.parametrize(
    "limit, value", [("MAX_UNFOLDED_PORTIONS", 2), ("MIN_FOLD_BYTES", 0)]
)
def test_compaction_preserves_rows_and_tombstones(
    namespace, frame, monkeypatch, limit, value
):
    table = MergeTable(namespace, "items", ["key"], visible="value > 0")
    table.add(frame(("a", 1), ("b", 1)), 0)
    table.add(frame(("a", 0)), 1)
    assert_rows(table.read(), [("b", 1)])

    monkeypatch.setattr(incremental, limit, value)
    table.add(frame(("b", 2)), 2)
    assert (len(namespace.editions("items")), table.last_portion) == (1, 2)
    assert_rows(table.read(), [("b", 2)])
    assert_rows(table.revisions().select("key", "value"), [("a", 0), ("b", 2)])


def test_cluster_requires_shared_folder_config():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={SHARED_FOLDER_CONF_KEY: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONF_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
