"""Run a streaming query over all available data, then stop."""

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tierwise.errors import UpdateError
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage.incremental import StreamTable

# Batch ID for data written before a stream's first micro-batch, such as a backfill.
PRE_STREAM_BATCH_ID = -1

BatchWriter = Callable[[DataFrame, int], None]


def run_stream(
    table: StreamTable,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    companions: Sequence[StreamTable] = (),
) -> list[int]:
    """Pass each new micro-batch of ``stream_df`` to ``write_batch`` and return the IDs of the batches written.

    The checkpoint belongs to ``table``, which ``write_batch`` must commit after any ``companions``.
    Spark replays any batch it has not checkpointed as complete; the replay is skipped if ``table``
    has already committed it. The tables exist after the run even if no data arrived. Exceptions
    from ``write_batch`` are re-raised unwrapped.
    """
    namespace = table.namespace
    checkpoint_location = _resolve_checkpoint_location(table, companions)
    written_batch_ids: list[int] = []
    errors: list[Exception] = []

    def write_batch_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if not table.holds(batch_id):
                write_batch(batch_df, batch_id)
                written_batch_ids.append(batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(write_batch_if_uncommitted).option(
        "checkpointLocation", checkpoint_location
    )
    query = (
        writer.queryName(namespace.qualified(table.name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()

    if table.last_portion is None:
        write_batch(
            create_local_dataframe(namespace.spark, [], stream_df.schema),
            PRE_STREAM_BATCH_ID,
        )
    return written_batch_ids


def _resolve_checkpoint_location(
    table: StreamTable, companions: Sequence[StreamTable]
) -> str:
    """Return the checkpoint location for this run. All tables of a stream resume together or are reset together."""
    if table.last_portion is not None and any(
        companion.last_portion is None for companion in companions
    ):
        table.start_over()
    checkpoint_location = table.progress_folder
    fs = table.namespace.files
    # Spark logs each batch's source offsets under "offsets" before that batch is written.
    if table.holds(0) and not fs.exists(
        f"{checkpoint_location}/offsets/{table.last_portion}"
    ):
        raise UpdateError(
            "PROGRESS_LOST",
            f"{checkpoint_location} is gone or outdated; the stream of {table.name} must start over.",
        )
    if not fs.exists(f"{checkpoint_location}/offsets"):
        for companion in companions:
            companion.start_over()
    return checkpoint_location
