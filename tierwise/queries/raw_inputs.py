"""Ingest order files and JSON change messages, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.statistics import in_key_sample
from tierwise.plans.landing import (
    UNUSABLE_MESSAGES,
    ingest_change_messages,
    ingest_order_files,
)
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import read, stream_in_batches
from tierwise.retail import CUSTOMER_FEED, CUSTOMERS_HISTORY, ORDER_RULES, ORDERS_RAW
from tierwise.sources import order_files
from tierwise.storage.incremental import AppendTable
from tierwise.storage.namespace import ScratchNamespace
from tierwise.streaming.changes import HistoryTable
from tierwise.streaming.ingest import (
    LoadManifest,
    stream_change_messages,
    stream_order_files,
)

_PARSED_LINES = r"""(
    SELECT *, is_data AND len(fields) = 4 AND (fields[1] = '' OR order_id IS NOT NULL)
              AND (fields[3] = '' OR quantity IS NOT NULL) AND (fields[4] = '' OR unit_price IS NOT NULL)
              AS is_well_formed
    FROM (SELECT line_id, file_name, string_split(line_text, ',') AS fields,
                 line_text NOT IN ('', 'order_id,customer_id,quantity,unit_price') AS is_data,
                 TRY_CAST(regexp_extract(fields[1], '^ *(-?[0-9]+) *$', 1) AS BIGINT) AS order_id,
                 nullif(fields[2], '') AS customer_id,
                 TRY_CAST(regexp_extract(fields[3], '^ *(-?[0-9]+) *$', 1) AS INT) AS quantity,
                 TRY_CAST(regexp_extract(fields[4], '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS unit_price
          FROM order_files))"""

_PARSED_MESSAGES = """(
    SELECT message_id, payload,
           CASE WHEN json_type(body, 'customer_id') = 'VARCHAR' THEN body ->> 'customer_id' END AS customer_id,
           CASE WHEN json_type(body, 'tier') = 'VARCHAR' THEN body ->> 'tier' END AS tier,
           CASE WHEN json_type(body, 'city') = 'VARCHAR' THEN body ->> 'city' END AS city,
           CASE WHEN json_type(body, 'operation') = 'VARCHAR' THEN body ->> 'operation' END AS operation,
           CASE WHEN json_type(body, 'sequence_num') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'sequence_num' AS BIGINT) END AS sequence_num,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN customer_id IS NULL THEN 'no_key'
                WHEN coalesce(json_type(body, 'sequence_num'), 'NULL') = 'NULL' THEN 'no_sequence'
                WHEN sequence_num IS NULL THEN 'bad_sequence' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM change_messages))"""


def order_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived order files to a landing directory and ingest their well-formed lines as raw orders."""
    namespace = ScratchNamespace(spark, "files")
    landing_dir = f"{namespace.folder}/inbox"
    order_files.write_lines(read(spark, data_dir, "order_files"), landing_dir)
    ingest_order_files(namespace, landing_dir).raise_on_failure()
    return namespace.read(ORDERS_RAW)


ORDER_FILES_INGEST_SQL = f"""
    SELECT file_name, order_id, customer_id, quantity, unit_price FROM {_PARSED_LINES} WHERE is_well_formed"""


def order_files_stream_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files in two batches, rejecting files with an invalid quantity, and return the load manifest."""
    namespace = ScratchNamespace(spark, "files")
    landing_dir = f"{namespace.folder}/inbox"
    orders_table = AppendTable(namespace, "orders_loaded")
    manifest = LoadManifest(namespace, "load_manifest")
    in_first_batch = in_key_sample("file_name", 1 / 2)
    for batch_filter in (in_first_batch, ~in_first_batch):
        order_files.write_lines(
            read(spark, data_dir, "order_files").filter(batch_filter), landing_dir
        )
        stream_order_files(orders_table, manifest, landing_dir, ORDER_RULES)
    return manifest.read().withColumnRenamed("failing_lines", "bad_quantity_lines")


ORDER_FILES_STREAM_GATE_SQL = f"""
    SELECT file_name, count(*) FILTER (WHERE is_data) AS data_lines,
           count(*) FILTER (WHERE is_data AND NOT is_well_formed) AS malformed_lines,
           count(*) FILTER (WHERE is_well_formed AND {sql.BAD_QUANTITY}) AS bad_quantity_lines,
           bad_quantity_lines = 0 AS accepted,
           CASE WHEN accepted
                THEN count(*) FILTER (WHERE is_well_formed AND order_id IS NOT NULL AND customer_id IS NOT NULL)
                ELSE 0 END AS loaded_rows
    FROM {_PARSED_LINES} GROUP BY file_name"""


def order_files_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value in the order files that cannot be cast to its declared numeric type, with the reason."""
    errors = order_files.find_cast_errors(read(spark, data_dir, "order_files"))
    return errors.select("line_id", "column_name", "file_name", "raw_value", "reason")


ORDER_FILES_CAST_ERRORS_SQL = " UNION ALL ".join(
    f"""SELECT line_id, '{column}' AS column_name, file_name, fields[{position}] AS raw_value,
               CASE WHEN regexp_full_match(raw_value, ' *-?[0-9]+ *') THEN 'overflow' ELSE 'malformed' END
                   AS reason
        FROM {_PARSED_LINES} WHERE is_data AND len(fields) = 4 AND raw_value <> '' AND {column} IS NULL"""
    for column, position in (("order_id", 1), ("quantity", 3), ("unit_price", 4))
)


def change_messages_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history from a stream of JSON messages, quarantining the invalid ones."""
    history = HistoryTable(
        ScratchNamespace(spark, "messages"), CUSTOMERS_HISTORY, CUSTOMER_FEED
    )
    messages = stream_in_batches(history.namespace, data_dir, "change_messages")
    stream_change_messages(
        history, AppendTable(history.namespace, "messages_quarantine"), messages
    )
    return history.read()


CHANGE_MESSAGES_HISTORY_SQL = "SELECT * FROM " + sql.history(
    f"(FROM {_PARSED_MESSAGES} WHERE reason IS NULL)"
)


def change_messages_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages as a change table only if all are valid, and return any invalid ones."""
    namespace = ScratchNamespace(spark, "messages")
    ingest_change_messages(
        namespace, read(spark, data_dir, "change_messages")
    ).raise_unless_stopped_by_rule()
    return namespace.read(UNUSABLE_MESSAGES).select("message_id", "reason", "payload")


CHANGE_MESSAGES_GATE_SQL = f"SELECT message_id, reason, payload FROM {_PARSED_MESSAGES} WHERE reason IS NOT NULL"
