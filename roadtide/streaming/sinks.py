"""Exactly-once sinks. Each checkpoint is stored in its table's directory to keep them in sync."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from roadtide.sources.ledger import CommitLog


def to_commit_log(
    stream: DataFrame,
    commit_log: CommitLog,
    **transforms: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Commit each micro-batch, either unchanged or as one table per named transform.

    Batch n becomes commit n, so a batch replayed after a restart is not written twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < commit_log.commit_count():
            # Already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        elif transforms:
            batch_df.persist()
            try:
                commit_log.commit(
                    **{
                        name: transform(batch_df)
                        for name, transform in transforms.items()
                    }
                )
            finally:
                batch_df.unpersist()
        else:
            commit_log.commit(rows=batch_df)

    checkpoint_dir = f"{commit_log.folder}/_checkpoint"
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def to_files(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Append to a Parquet table using Spark's built-in file sink."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return writer.option("checkpointLocation", f"{folder}/_checkpoint")
