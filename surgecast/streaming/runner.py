"""Helpers for running streaming queries that write to lakehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from surgecast.lake.lakehouse import Lakehouse
from surgecast.lake.task_size import small_tasks


def run_available_now(
    lake: Lakehouse,
    name: str,
    stream: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the stream ``name`` last ran, then stop.

    ``write_fn`` receives each micro-batch and a batch id that is stable when Spark replays the
    batch after a failure. It must be idempotent for a given batch.
    """

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # A new checkpoint resets batch numbers but also gets a new query id, which keeps batch ids unique.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_fn(batch_df, f"{name}-{query_id}-{batch_number}")

    with small_tasks(stream.sparkSession):
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{lake.stream_checkpoints}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a micro-batch that has fewer partitions than cores, so that parsing can use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
