"""Read and write unquoted CSV order files in a landing folder.

A delivered file is either a single file or a ``parts_of=<digest>`` partition folder, which lets many
tasks write one large file in parallel. The folder supports any file name, because names are stored
in the landing folder's ``_names`` table. A single file is treated as in progress and skipped while
its name starts with ``_`` or ``.`` or ends with ``._COPYING_``.

Files are read as text and split here because Spark's CSV reader accepts malformed numbers and
validates only the columns a query selects.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    md5,
    replace,
    size,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tierwise.functions.numbers import number_parse_error, parse_number
from tierwise.operators.lookup import lookup
from tierwise.sources.schemas import ORDER_FILE_FIELDS
from tierwise.sources.tables import create_file_stream_reader
from tierwise.storage.files import HadoopFileSystem

_PARTS_FOLDER_KEY = "parts_of"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder`` recursively, as ``file_name`` and ``line_text``."""
    lines = _with_origin(spark.read.option("recursiveFileLookup", True).text(folder))
    return with_file_name(lines, folder).select("file_name", "line_text")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``origin`` and ``line_text``. Each micro-batch reads all new files, so no file spans batches."""
    return _with_origin(
        create_file_stream_reader(spark)
        .option("recursiveFileLookup", True)
        .text(folder)
    )


def with_file_name(df: DataFrame, folder: str) -> DataFrame:
    """Add the ``file_name`` for each ``origin``. The origin identifies a delivered file even if names collide."""
    spark = df.sparkSession
    basename = substring_index("origin", "/", -1)
    # URL decoding runs per line and is expensive, so skip it for names with no escapes.
    decoded = url_decode(replace(basename, lit("+"), lit("%2B")))
    default_name = when(basename.contains("%"), decoded).otherwise(basename)
    if not HadoopFileSystem(spark, folder).exists(f"{folder}/_names"):
        return df.withColumn("file_name", default_name)
    file_names = spark.read.schema("origin string, file_name string").parquet(
        f"{folder}/_names/all"
    )
    return lookup(df, file_names, ["origin"]).withColumn(
        "file_name", coalesce("file_name", default_name)
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines to a landing folder, one partition per file, and publish all files atomically."""
    write_id = uuid.uuid4().hex
    text = col("line_text")
    origin = md5(concat(lit(write_id), "file_name"))
    file_names = lines.select("file_name").distinct().withColumn("origin", origin)
    file_names.write.mode("append").parquet(f"{folder}/_names/all")
    # Readers strip a byte order mark at the start of a part file, so prepend an empty line to preserve it.
    bom_safe_text = when(
        text.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), text)
    ).otherwise(text)
    output = lines.select(origin.alias(_PARTS_FOLDER_KEY), bom_safe_text.alias("value"))
    # Rebalancing writes a small file as one part regardless of input partitioning, and splits a large one.
    output.hint("rebalance", _PARTS_FOLDER_KEY).write.partitionBy(
        _PARTS_FOLDER_KEY
    ).text(f"{folder}/_{write_id}")
    HadoopFileSystem(lines.sparkSession, folder).rename(
        f"{folder}/_{write_id}", f"{folder}/{write_id}"
    )


def parse_lines(lines: DataFrame, schema: StructType = ORDER_FILE_FIELDS) -> DataFrame:
    """Parse each line into typed columns and add the ``is_data`` and ``is_well_formed`` flags.

    Headers and empty lines are not data. A data line is well formed if it has one field per schema
    column and every numeric field is valid or empty. Empty fields become null; strings are never trimmed.
    """
    columns = {}
    checks = [col("is_data"), size("fields") == len(schema)]
    for index, field in enumerate(schema):
        raw_value = get("fields", index)
        if isinstance(field.dataType, NumericType):
            columns[field.name] = parse_number(raw_value, field.dataType)
            checks.append((raw_value == "") | col(field.name).isNotNull())
        else:
            columns[field.name] = when(raw_value != "", raw_value)
    typed = _split_fields(lines, schema).withColumns(columns)
    return typed.withColumn("is_well_formed", reduce(and_, checks)).drop("fields")


def find_cast_errors(
    lines: DataFrame, schema: StructType = ORDER_FILE_FIELDS
) -> DataFrame:
    """Return one row per unparseable number, with its line, ``column_name``, ``raw_value`` and ``reason``.

    Lines with the wrong field count are skipped, since their fields cannot be mapped to the schema.
    """
    cast_results = [
        struct(
            lit(field.name).alias("column_name"),
            get("fields", index).alias("raw_value"),
            number_parse_error(get("fields", index), field.dataType).alias("reason"),
        )
        for index, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    ]
    complete_lines = _split_fields(lines, schema).filter(
        col("is_data") & (size("fields") == len(schema))
    )
    return complete_lines.select(*lines.columns, inline(array(cast_results))).filter(
        "reason IS NOT NULL"
    )


def _split_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    is_data = ~col("line_text").isin("", ",".join(schema.names))
    # The generator blocks predicate pushdown, so each line is split once rather than once per reference.
    fields = explode(array(split("line_text", ",")))
    return lines.select("*", is_data.alias("is_data"), fields.alias("fields"))


def _with_origin(raw_lines: DataFrame) -> DataFrame:
    """Tag each line with its ``origin``: the partition folder's digest, or the URI of a single file."""
    path = col("_metadata.file_path")
    folder = substring_index(substring_index(path, "/", -2), "/", 1)
    origin = when(
        folder.startswith(f"{_PARTS_FOLDER_KEY}="), substring_index(folder, "=", -1)
    ).otherwise(path)
    return raw_lines.select(origin.alias("origin"), col("value").alias("line_text"))
