"""Exactly-once streaming writes to a table.

After a failure, Spark replays the uncommitted micro-batch. The table commits each batch ID
atomically with the batch's rows, so it can detect and skip a replay. The checkpoint is stored
inside the table directory, which keeps the checkpoint and the table in sync.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdshort.sources.table import LoadStep, Table


@dataclass(frozen=True)
class TableSink:
    """Sink that writes the stream identified by ``name`` to a table.

    With a trigger ``interval`` such as '1 minute', the query keeps polling for new input. Without
    one, it processes all available input and stops, resuming from the checkpoint on restart.
    """

    table: Table
    name: str = "stream"
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, LoadStep], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its load step."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", self.table.folder.url_of(f"streams/{self.name}")
            )
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, LoadStep(f"stream {self.name}", batch_id)
                )
            )
            .trigger(**trigger)
            .start()
        )

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append the stream's rows to the table."""
        return self.start(
            stream_df, lambda batch_df, step: self.table.append(batch_df, step=step)
        )

    def mirror(self, aggregate_df: DataFrame) -> StreamingQuery:
        """Overwrite the table with the full streaming aggregate on every micro-batch.

        A replayed micro-batch is rewritten because Spark must execute it to persist its state.
        """
        return self.start(
            aggregate_df,
            lambda batch_df, step: self.table.overwrite(batch_df),
            "complete",
        )
