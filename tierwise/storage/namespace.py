"""A catalog database backed by a directory that holds its tables and streaming checkpoints.

Overwriting Parquet in place loses the table if the job fails midway. Instead, every write is staged
in a new directory and published by pointing the catalog at it. Readers never see a partial table, a
failed or rejected write has no effect, and existing files are never overwritten.

Each commit is also recorded in a commit log in the directory, so a later process can recover the
tables even if the catalog is not persistent. Each table must have only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from itertools import count
from typing import ClassVar, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.errors import UpdateError
from tierwise.functions.text import sql_literal
from tierwise.session import (
    SHARED_FOLDER_CONF_KEY,
    refresh_and_read_table,
    get_shared_folder,
)
from tierwise.storage.files import HadoopFileSystem

# Partition column for tables partitioned by commit: the number of the commit that wrote the row.
COMMIT_COLUMN = "__EDITION"

_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_NAMESPACE_NAME_PATTERN = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)

# Marker file for a dropped namespace whose data is left for a retention job to delete.
_RETIRED_MARKER = "_RETIRED"
# Namespace directories created by this process. It never deletes any others.
_owned_folders: set[str] = set()


@dataclass(frozen=True)
class TableCommit:
    """Metadata for a single write to a table, whose data is stored in its own directory.

    Attributes:
        size: The number of bytes written.
        number: The table's sequential commit number, starting at 1.
        base: The earliest commit that is still part of the table; equals ``number`` for a full overwrite.
        view: For a table partitioned by commit, the query that defines the view exposed to readers.
        portion: The ID of the latest micro-batch reflected in the table.
        generation: The number of times the table's stream had been reset.
        progress: The stream's checkpoint location, relative to the namespace directory.
        buckets: The number of buckets the rows are hashed into by ``bucket_keys``; 0 if not bucketed.
        addition: The subdirectory of the new rows, if they are appended to the existing data in ``folder_name``.
    """

    table: str
    folder_name: str
    columns: str
    size: int
    number: int
    base: int
    view: str | None = None
    portion: int | None = None
    generation: int | None = None
    progress: str | None = None
    buckets: int = 0
    bucket_keys: Sequence[str] = ()
    addition: str | None = None


class Namespace:
    """A group of related tables. Opening a namespace is idempotent and creates it if it does not exist.

    ``name`` is a database name, optionally catalog-qualified. Data is stored under ``root``, which defaults to
    ``spark.checkpoint.dir``, then the warehouse directory. With ``must_exist``, a missing namespace raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str | None = None,
        must_exist: bool = False,
    ):
        self.spark = spark
        self.name = name.lower()
        self.folder = _resolve_namespace_folder(spark, name, root)
        self.files = HadoopFileSystem(spark, self.folder)
        self._published: dict[str, list[TableCommit]] = {}
        if must_exist and not self.files.exists(self.folder):
            raise ValueError(f"There is no namespace {name} at {self.folder}.")
        self.create()

    def create(self) -> None:
        """Create the database if it does not exist, and register the tables found in its directory."""
        is_new = not self.files.exists(self.folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {sql_literal(self.folder)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        if self.files.absolute(location) != self.folder:
            raise ValueError(
                f"The database {self.name} already lies at {location}, not at {self.folder}."
            )
        if is_new:
            _owned_folders.add(self.folder)
        for table in self.tables():
            self.editions(table)

    def tables(self) -> list[str]:
        """Return the names of the tables published in this namespace."""
        return self.files.names(f"{self.folder}/editions/*")

    def qualified(self, table: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(
                f"A table needs a name of small letters, digits and underscores, not {table!r}."
            )
        return f"{self.name}.{table}"

    def exists(self, table: str) -> bool:
        return bool(self.editions(table)) or self.spark.catalog.tableExists(
            self.qualified(table)
        )

    def read(self, table: str) -> DataFrame:
        """Return the table's current snapshot. Later commits do not affect the returned DataFrame."""
        self.editions(table)
        return refresh_and_read_table(self.spark, self.qualified(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Create or replace a table. ``rows`` may be computed from the table itself."""
        self.publish(self.stage(table, rows))

    def append(self, table: str, rows: DataFrame) -> None:
        """Atomically append rows to a table not maintained by a stream, creating it if it does not exist."""
        self.show_addition(self.stage_addition(table, rows))

    def stage_addition(self, table: str, rows: DataFrame) -> TableCommit:
        """Stage an append in a hidden subdirectory that batch and streaming readers ignore.

        Columns are matched by name. New columns or wider types stage a full rewrite with the evolved schema instead.
        """
        if not self.editions(table):
            return self.stage(table, rows)
        latest_commit = self.editions(table)[-1]
        existing_df = self.read(table)
        aligned_df = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
        string_columns = {
            name.lower()
            for df in (existing_df, rows)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        if coerced_columns := [
            name
            for name, dtype in aligned_df.dtypes
            if name.lower() in string_columns and dtype != "string"
        ]:
            raise UpdateError(
                "LAYOUT_CHANGED",
                f"In {table}, text would become another type: {', '.join(coerced_columns)}.",
            )
        if latest_commit.view or column_ddl(aligned_df) != latest_commit.columns:
            return self.stage(
                table, existing_df.unionByName(rows, allowMissingColumns=True)
            )
        append_folder = (
            f"added-{len(self.additions(table)) + 1:010d}-{uuid.uuid4().hex}"
        )
        aligned_df.write.parquet(f"{self.location(latest_commit)}/_{append_folder}")
        return replace(latest_commit, addition=append_folder)

    def show_addition(self, commit: TableCommit) -> None:
        """Publish the data staged by ``stage_addition``, unless it is already published."""
        if commit.addition is None:
            if not self.files.exists(self._note(commit.table, commit.number)):
                self.publish(commit)
        elif self.files.exists(
            staging_path := f"{self.location(commit)}/_{commit.addition}"
        ):
            self.files.rename(
                staging_path, f"{self.location(commit)}/{commit.addition}"
            )
            self.spark.catalog.refreshTable(self.qualified(commit.table))

    def additions(self, table: str) -> list[str]:
        """Return the subdirectories appended to a table since it was last replaced, oldest first."""
        return self.files.names(f"{self.location(self.editions(table)[-1])}/added-*")

    def link(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table. The data is never copied or modified."""
        location = sql_literal(HadoopFileSystem(self.spark, path).absolute(path))
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )

    def stage(
        self,
        table: str,
        rows: DataFrame,
        buckets: int = 0,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> TableCommit:
        """Write new table data without publishing it, optionally bucketed and sorted."""
        commits = self.editions(table)
        if not commits and self.spark.catalog.tableExists(self.qualified(table)):
            raise _foreign_table_error(self.qualified(table))
        number = commits[-1].number + 1 if commits else 1
        folder_name = f"{number:010d}-{uuid.uuid4().hex}"
        location = f"{self._table_folder(table)}/{folder_name}"
        if buckets:
            # Spark only supports bucketed writes to catalog tables. Dropping an external table keeps its files.
            temp_table = self.qualified(f"draft_{uuid.uuid4().hex}")
            writer = (
                rows.repartition(buckets, *keys)
                .write.bucketBy(buckets, *keys)
                .sortBy(*order)
            )
            writer.saveAsTable(temp_table, "parquet", path=location)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            rows.write.parquet(location)
        size = self.files.size(location)
        return TableCommit(
            table,
            folder_name,
            column_ddl(rows),
            size,
            number,
            number,
            buckets=buckets,
            bucket_keys=keys,
        )

    def read_staged(self, commit: TableCommit) -> DataFrame:
        return self.spark.read.schema(commit.columns).parquet(self.location(commit))

    def publish(self, commit: TableCommit) -> None:
        """Make a staged commit visible to readers. Fails if another commit was published since it was staged."""
        commits = self.editions(commit.table)
        if commits and commits[-1].number >= commit.number:
            raise UpdateError(
                "CONCURRENT_UPDATE",
                f"Another writer has published {commit.table} meanwhile.",
            )
        if commits and bool(commits[-1].view) != bool(commit.view):
            raise UpdateError(
                "LAYOUT_CHANGED",
                f"{commit.table} cannot be both streamed into and replaced.",
            )
        self.files.create_text(
            self._note(commit.table, commit.number), json.dumps(asdict(commit))
        )
        self._register([commit])
        self._published[commit.table] = [
            *(prior for prior in commits if prior.number >= commit.base),
            commit,
        ]

    def editions(self, table: str) -> list[TableCommit]:
        """Return the commits in the table's current snapshot, oldest first, or an empty list if there is no such table.

        Also syncs the catalog with any commits published by another process.
        """
        cached_commits = self._published.get(table, [])
        if not self.files.exists(
            self._note(table, cached_commits[-1].number + 1 if cached_commits else 1)
        ):
            return cached_commits
        latest_log_file = self.files.last_name(f"{self.folder}/editions/{table}/*.json")
        latest_commit = self._read_note(
            table, int(latest_log_file.removesuffix(".json"))
        )
        commits = [
            *(
                self._read_note(table, number)
                for number in range(latest_commit.base, latest_commit.number)
            ),
            latest_commit,
        ]
        self._register(commits)
        self._published[table] = commits
        return commits

    def location(self, commit: TableCommit) -> str:
        return f"{self._table_folder(commit.table)}/{commit.folder_name}"

    def parts_table(self, commit: TableCommit) -> str:
        """Return the name of the commit-partitioned table that backs the view. There is one per bucket count."""
        return self.qualified(f"{commit.table}__parts{commit.buckets or ''}")

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and rejected writes, for a retention job to delete once they have no readers."""
        unused_paths = []
        for commits in filter(None, map(self.editions, self.tables())):
            table_folder = self._table_folder(commits[-1].table)
            active_folders = {commit.folder_name for commit in commits}
            for name in self.files.names(f"{table_folder}/*-*"):
                # A higher commit number may belong to a write that is still in progress.
                if (
                    name not in active_folders
                    and int(name.partition("-")[0]) <= commits[-1].number
                ):
                    unused_paths.append(f"{table_folder}/{name}")
            location, append_count = self.location(commits[-1]), len(
                self.additions(commits[-1].table)
            )
            staged_appends = self.files.names(f"{location}/_added-*")
            unused_paths += [
                f"{location}/{name}"
                for name in staged_appends
                if int(name.split("-")[1]) <= append_count
            ]
        return unused_paths

    def _table_folder(self, table: str) -> str:
        return f"{self.folder}/tables/{table}"

    def _note(self, table: str, number: int) -> str:
        return f"{self.folder}/editions/{table}/{number:010d}.json"

    def _read_note(self, table: str, number: int) -> TableCommit:
        return TableCommit(
            **json.loads(self.files.read_text(self._note(table, number)))
        )

    def _register(self, commits: list[TableCommit]) -> None:
        """Register a table's latest commits in the catalog. Only the final statement makes them visible to readers."""
        latest_commit = commits[-1]
        name = self.qualified(latest_commit.table)
        if latest_commit.view is None:
            location_clause = f"LOCATION {sql_literal(self.location(latest_commit))}"
            if not self._declare(
                name,
                latest_commit.columns,
                f"OPTIONS (recursiveFileLookup true) {location_clause}",
            ):
                self.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
            return
        backing_table = self.parts_table(latest_commit)
        folder = sql_literal(self._table_folder(latest_commit.table))
        clauses = f"PARTITIONED BY ({COMMIT_COLUMN}) LOCATION {folder}"
        if latest_commit.buckets:
            clauses += f" CLUSTERED BY (`{'`, `'.join(latest_commit.bucket_keys)}`) INTO {latest_commit.buckets} BUCKETS"
        self._declare(
            backing_table, f"{latest_commit.columns}, `{COMMIT_COLUMN}` bigint", clauses
        )
        partition_specs = " ".join(
            f"PARTITION ({COMMIT_COLUMN} = {commit.number}) LOCATION {sql_literal(self.location(commit))}"
            for commit in commits
        )
        self.spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_specs}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {latest_commit.view}")

    def _declare(self, name: str, schema_ddl: str, clauses: str) -> bool:
        """Create an external table unless it already exists with this schema. Return whether it was created."""
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise _foreign_table_error(name)
            if column_ddl(self.spark.table(name)) == schema_ddl:
                return False
            # The table is external, so this removes only the catalog entry, not the data files.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet {clauses}")
        return True


class ScratchNamespace(Namespace):
    """An isolated, uniquely named temporary namespace for a single experiment, test or report.

    It is stored in the shared directory. When used as a context manager, it is dropped on exit.
    """

    _standing: ClassVar[set["ScratchNamespace"]] = set()

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        super().__init__(
            spark, f"{prefix}_{uuid.uuid4().hex}", get_shared_folder(spark)
        )

    def create(self) -> None:
        super().create()
        self._standing.add(self)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet for the lifetime of the namespace. Later scans benefit from column pruning."""
        folder = f"{self.folder}/kept/{uuid.uuid4().hex}"
        # Dictionary encoding costs more time than it saves for short-lived files.
        rows.write.option("parquet.enable.dictionary", "false").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def drop(self) -> None:
        """Drop the database with its tables, their data and all streaming checkpoints. Idempotent."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")
        _owned_folders.discard(self.folder)
        self._published.clear()
        self._standing.discard(self)

    @classmethod
    def drop_all(cls, spark: SparkSession) -> None:
        """Drop all scratch namespaces created by this session. Call only after their results have been read."""
        for namespace in [
            namespace for namespace in cls._standing if namespace.spark is spark
        ]:
            namespace.drop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.drop()


def drop_namespace(
    spark: SparkSession, name: str, root: str | None = None
) -> str | None:
    """Drop a namespace with its tables and streaming checkpoints, so its name can be reused. Idempotent.

    The directory is deleted only if this process created it. Otherwise it is marked as retired and
    never reopened, and its path is returned for a retention job to delete.
    """
    folder = _resolve_namespace_folder(spark, name, root)
    if not HadoopFileSystem(spark, folder).exists(folder):
        return None
    namespace = Namespace(spark, name, root)
    for table in spark.catalog.listTables(namespace.name):
        if table.tableType == "MANAGED":
            raise _foreign_table_error(f"{namespace.name}.{table.name}")
    is_owned = folder in _owned_folders
    if not is_owned:
        # Spark deletes a database's directory on drop, so point the database at an empty one first.
        namespace.files.create_folder(empty_folder := f"{folder}/_{uuid.uuid4().hex}")
        spark.sql(
            f"ALTER DATABASE {namespace.name} SET LOCATION {sql_literal(empty_folder)}"
        )
    spark.sql(f"DROP DATABASE {namespace.name} CASCADE")
    _owned_folders.discard(folder)
    if is_owned:
        return None
    namespace.files.create_text(f"{folder}/{_RETIRED_MARKER}", "")
    return folder


def _resolve_namespace_folder(spark: SparkSession, name: str, root: str | None) -> str:
    """Return the first directory for this namespace name that is not marked as retired."""
    if not _NAMESPACE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A namespace needs a name of letters, digits and underscores, not {name!r}."
        )
    root = (
        root
        or spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    fs = HadoopFileSystem(spark, root)
    base_path = fs.absolute(f"{root}/{name.lower().removeprefix('spark_catalog.')}.db")
    candidates = (
        f"{base_path}.{suffix}" if suffix else base_path for suffix in count()
    )
    return next(
        folder for folder in candidates if not fs.exists(f"{folder}/{_RETIRED_MARKER}")
    )


def column_ddl(rows: DataFrame) -> str:
    """Return the column names and types as DDL. All columns are nullable, as when read back from Parquet."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema
    )


def compute_file_fingerprint(table_df: DataFrame) -> str:
    """Hash a namespace table's schema and file paths. Files are immutable, so the hash changes whenever the data does."""
    return sha256(
        "\n".join([column_ddl(table_df), *sorted(table_df.inputFiles())]).encode()
    ).hexdigest()


def _foreign_table_error(name: str) -> UpdateError:
    return UpdateError(
        "FOREIGN_TABLE", f"{name} was not written here and is left alone."
    )
