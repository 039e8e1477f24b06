"""Base class for streaming jobs, with a home folder for checkpoints and tables and a ``foreachBatch`` handler."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barvault.location import Location
from barvault.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that maintains tables under ``home``. Restarts rely only on persisted state."""

    output_mode = "append"

    def __init__(self, home: Location) -> None:
        self.home = home
        self.batches_applied = 0

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch. After a crash, it is replayed with the same rows and epoch ID."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger interval such as ``every="1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.home / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._apply_and_tidy)
            .start()
        )

    def _apply_and_tidy(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, epoch_id)
        self.batches_applied += 1
