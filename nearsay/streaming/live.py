"""Result tables maintained by streaming queries."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nearsay.sources.folders import Folder


@dataclass(frozen=True)
class LiveTable:
    """A table fed by ``stream``. ``apply`` writes each labelled micro-batch, and ``read`` returns the current result.

    The checkpoint is stored in ``<output>/progress``. On restart, Spark replays an unfinished batch
    with the same rows and label, so the table can detect whether it is already committed.
    Labels are only valid for one checkpoint, so the ``tables`` under ``output`` are bound to it.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]
    output: str
    tables: Sequence[str]
    mode: str = "append"

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _claim_tables(self) -> None:
        """Tag the checkpoint and its tables with a shared stream ID. Raise if either was reset without the other."""
        folder = Folder(self.stream.sparkSession, self.output)
        (stream_id,) = folder.names("progress/_stream/*") or [uuid.uuid4().hex]
        for table in self.tables:
            matches_checkpoint = folder.names(f"{table}/_stream/*") == [stream_id]
            if not matches_checkpoint and (
                folder.count(f"{table}/*") or folder.count("progress/offsets/*")
            ):
                raise ValueError(
                    f"{self.output}/{table} does not belong to the progress in {self.output}/progress; "
                    "restore both, or start over in a new output folder"
                )
        for name in ("progress", *self.tables):
            if not folder.count(f"{name}/_stream/*"):
                folder.touch(f"{name}/_stream/{stream_id}")

    def _start(self, **trigger) -> StreamingQuery:
        self._claim_tables()
        writer = self.stream.writeStream.outputMode(self.mode).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        return (
            writer.foreachBatch(
                lambda df, batch_id: self.apply(df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )
