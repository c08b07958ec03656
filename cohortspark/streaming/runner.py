"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortspark.runtime import with_defaults
from cohortspark.sources.filesystem import child_path

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """File source and trigger settings for a streaming query.

    Attributes:
        source_options: Options for Spark's file source. By default a micro-batch reads up to 1 TiB
            per table, and no file is skipped because of its age.
        trigger: Arguments for ``DataStreamWriter.trigger``. By default a job processes all
            available data and returns; ``{"processingTime": "10 minutes"}`` keeps it running.
    """

    source_options: Mapping[str, object] = field(
        default_factory=lambda: {"maxBytesPerTrigger": 2**40, "maxFileAge": "36500d"}
    )
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    folder: str,
    name: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its unique label to ``write_batch``.

    The query resumes from the checkpoint in ``folder/<name>_progress``. After a restart, Spark
    replays the uncommitted batch with the same rows and label. A stored table skips labels it has
    already merged, so writes are idempotent and no rows are lost or duplicated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is lost, but the new query ID keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", child_path(folder, f"{name}_progress"))
        .trigger(**options.trigger)
    )
    with with_defaults(stream.sparkSession, STATE_STORE_CONFIG):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
