"""Detect gaps, conflicts, anomalies and late-arriving events in the customer change feeds."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import read
from tierwise.reports import feed


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's missing sequence number ranges and count how many numbers arrive in the next delivery."""
    return feed.find_sequence_gaps(
        read(spark, data_dir, "customers_cdf"),
        read(spark, data_dir, "customers_cdf_next"),
    )


SEQUENCE_GAPS_SQL = """
    WITH gaps AS (
        SELECT customer_id,
               lag(sequence_num, 1, 0) OVER (PARTITION BY customer_id ORDER BY sequence_num) + 1 AS missing_from,
               sequence_num - 1 AS missing_to
        FROM (SELECT DISTINCT customer_id, sequence_num FROM customers_cdf WHERE sequence_num >= 1)
        QUALIFY missing_from <= missing_to)
    SELECT gaps.*, count(DISTINCT later.sequence_num) AS arrived_later
    FROM gaps LEFT JOIN customers_cdf_next later
      ON later.customer_id = gaps.customer_id AND later.sequence_num BETWEEN missing_from AND missing_to
    GROUP BY ALL"""


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting events per customer and sequence number across both deliveries, and which takes precedence."""
    return feed.find_sequence_conflicts(
        read(spark, data_dir, "customers_cdf", "customers_cdf_next")
    )


SEQUENCE_CONFLICTS_SQL = f"""
    SELECT customer_id, sequence_num, event_rows, variants, operation = 'DELETE' AS is_delete, tier, city
    FROM (SELECT customer_id, sequence_num, count(*) AS event_rows,
                 count(DISTINCT (tier, city, operation)) AS variants
          FROM {sql.ALL_CHANGES} GROUP BY ALL HAVING variants > 1)
    JOIN {sql.steps(sql.ALL_CHANGES)} USING (customer_id, sequence_num)"""


def operation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts for existing customers, and updates or deletes for nonexistent customers."""
    return feed.find_operation_anomalies(read(spark, data_dir, "customers_cdf"))


OPERATION_ANOMALIES_SQL = """
    WITH steps AS (
        SELECT customer_id, sequence_num,
               CASE WHEN bool_or(operation = 'DELETE') THEN 'delete'
                    WHEN bool_or(operation = 'INSERT') THEN 'insert' ELSE 'update' END AS kind
        FROM customers_cdf GROUP BY ALL)
    SELECT customer_id, sequence_num,
           kind || CASE WHEN lag(kind) OVER earlier <> 'delete' THEN '_while_live' ELSE '_while_absent' END
               AS anomaly,
           lag(sequence_num) OVER earlier AS previous_sequence
    FROM steps WINDOW earlier AS (PARTITION BY customer_id ORDER BY sequence_num)
    QUALIFY anomaly IN ('insert_while_live', 'update_while_absent', 'delete_while_absent')"""


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of out-of-order account changes and the maximum arrival delay per shop and day."""
    return feed.summarize_late_changes(read(spark, data_dir, "customer_events"))


LATE_CHANGE_REPORT_SQL = """
    SELECT shop, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS event_count,
           count(*) FILTER (WHERE is_overtaken) AS out_of_order,
           max(epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds
    FROM (SELECT *, EXISTS (SELECT 1 FROM customer_events other
                            WHERE other.shop = own.shop AND other.customer_id = own.customer_id
                              AND other.changed_at > own.changed_at AND other.arrived_at < own.arrived_at)
                    AS is_overtaken
          FROM customer_events own)
    GROUP BY ALL"""


def customer_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's event count against versions, deletes and discarded duplicates."""
    return feed.reconcile_event_counts(read(spark, data_dir, "customers_cdf"))


CUSTOMER_VERSION_COUNTS_SQL = f"""
    SELECT customer_id, event_rows, versions, deletes, event_rows - versions - deletes AS discarded, is_live
    FROM (SELECT customer_id, count(*) AS event_rows FROM customers_cdf GROUP BY ALL)
    JOIN (SELECT customer_id, count(*) FILTER (WHERE operation <> 'DELETE') AS versions,
                 count(*) FILTER (WHERE operation = 'DELETE') AS deletes,
                 bool_or(next_num IS NULL AND operation <> 'DELETE') AS is_live
          FROM {sql.steps()} GROUP BY ALL) USING (customer_id)"""


def customers_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose latest event is a delete, with their last known state."""
    return feed.find_deleted_customers(read(spark, data_dir, "customers_cdf"))


CUSTOMERS_DELETED_SQL = f"""
    SELECT customer_id, deleted_at, tier AS last_tier, city AS last_city, __START_AT AS last_start
    FROM (SELECT customer_id, sequence_num AS deleted_at FROM {sql.steps()}
          WHERE next_num IS NULL AND operation = 'DELETE')
    LEFT JOIN (SELECT * FROM {sql.history()}
               QUALIFY __START_AT = max(__START_AT) OVER (PARTITION BY customer_id)) USING (customer_id)"""
