"""Streaming sink that writes each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.sources.scratch import removing_steps
from duebook.sources.warehouse import Release, Warehouse


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Release, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Process all available input, publishing one release per micro-batch, and then return.

    The checkpoint is stored alongside the tables, so the next call resumes where this one ended. Each
    release records its batch ID to make writes idempotent: if a run fails after publishing but before
    Spark commits the batch, the replayed batch is detected and not written again.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.position(job_name) == str(batch_id):
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with removing_steps(warehouse.spark), warehouse.release(
            job_name, str(batch_id)
        ) as release:
            write_batch(release, batch_df)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{warehouse.output_dir}/_streams/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
