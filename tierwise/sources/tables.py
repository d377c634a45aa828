"""Sources that support batch and streaming reads with a declared schema, as well as raw reads."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierwise.errors import UpdateError
from tierwise.session import refresh_and_read_table
from tierwise.storage.files import HadoopFileSystem
from tierwise.storage.namespace import Namespace

# By default a file stream skips files a week older than the newest one; raise the limit to keep late files.
_MAX_FILE_AGE = "36500d"

# Limits how much data is reprocessed if a stream is stopped during a large initial load.
MAX_BATCH_BYTES = 256 * 2**30


class Source(ABC):
    """Base class for a data source that has at least the columns in ``schema``."""

    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the declared columns, cast to their declared types."""
        return conform_to_schema(self.read_as_is(spark), self.schema)

    @abstractmethod
    def read_as_is(self, spark: SparkSession) -> DataFrame:
        """Read all columns with their source types."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream whose micro-batches ``rows_of`` converts to rows with the declared columns."""

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def checked(self, spark: SparkSession) -> DataFrame:
        """Like ``read_as_is``, but raise on missing declared columns, which a read would silently fill with nulls."""
        return require_columns(self.read_as_is(spark), self.schema)


@dataclass(frozen=True)
class ParquetSource(Source):
    """A Parquet file or folder. Micro-batches are limited by ``files_per_portion`` if set, otherwise by bytes."""

    path: str
    schema: StructType
    files_per_portion: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def read_as_is(self, spark: SparkSession) -> DataFrame:
        """Read with the merged schema of all files, falling back to the declared schema for an empty folder."""
        try:
            return spark.read.parquet(self.path, mergeSchema=True)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = _create_micro_batch_reader(spark, self.files_per_portion)
        return reader.schema(self.schema).parquet(self.streamable_path(spark))

    def streamable_path(self, spark: SparkSession) -> str:
        """Return the path, as a glob if it is a single file, since file streams require a folder or a glob."""
        is_file = HadoopFileSystem(spark, self.path).is_file(self.path)
        return f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path


@dataclass(frozen=True)
class TableSource(Source):
    """A catalog table, referenced by its short or qualified name and cast to the declared schema."""

    name: str
    schema: StructType
    files_per_portion: int | None = None

    def read_as_is(self, spark: SparkSession) -> DataFrame:
        return refresh_and_read_table(spark, self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        return conform_to_schema(
            _create_micro_batch_reader(spark, self.files_per_portion).table(self.name),
            self.schema,
        )


@dataclass(frozen=True)
class DeliverySource(Source):
    """A namespace table, streamed in load order with one complete delivery per micro-batch.

    Spark splits micro-batches by file, and a delivery spans many files, so the stream reads one small
    manifest per delivery that points to its files. Switching to or from this source requires a full refresh.
    """

    namespace: Namespace
    table: str
    schema: StructType

    def read_as_is(self, spark: SparkSession) -> DataFrame:
        return self.namespace.read(self.table)

    def stream(self, spark: SparkSession) -> DataFrame:
        commit = self.namespace.editions(self.table)[-1]
        fs = self.namespace.files
        location = self.namespace.location(commit)
        manifest_folder = (
            f"{self.namespace.folder}/tickets/{self.table}/{commit.number}"
        )
        for index, subfolder in enumerate(
            ["", *(f"/{name}" for name in self.namespace.additions(self.table))], 1
        ):
            if not fs.exists(manifest_path := f"{manifest_folder}/{index}"):
                fs.create_text(manifest_path, f"{location}{subfolder}/*.parquet")
                # File streams process files in order of modification time.
                fs.set_modified(manifest_path, index)
        return _create_micro_batch_reader(spark, files_per_portion=1).text(
            manifest_folder
        )

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        return ParquetSource(batch_df.first().value, self.schema).read(
            batch_df.sparkSession
        )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes all new files in one micro-batch."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def _create_micro_batch_reader(
    spark: SparkSession, files_per_portion: int | None
) -> DataStreamReader:
    reader = create_file_stream_reader(spark)
    if files_per_portion:
        return reader.option("maxFilesPerTrigger", files_per_portion)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, in schema order and cast to their declared types."""
    return df.select([col(field.name).cast(field.dataType) for field in schema])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    actual_columns = {name.lower() for name in df.columns}
    if missing := [name for name in schema.names if name.lower() not in actual_columns]:
        raise UpdateError(
            "SOURCE_COLUMN_MISSING",
            f"A source has the columns {df.columns}, but not {missing}.",
        )
    return df
