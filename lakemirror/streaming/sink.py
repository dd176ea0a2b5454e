"""A Structured Streaming sink that writes to the lake."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemirror.frames import create_local_df
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.store import Lake, Snapshot
from lakemirror.settings import DEFAULT_TRIGGER_SECONDS
from lakemirror.sources.topic import EARLIEST, MESSAGE_SCHEMA, Position, Topic

log = logging.getLogger(__name__)

CHECKPOINTS_DIR = "_checkpoints"

# Takes the current snapshot, a micro-batch and its batch ID, and returns the edits to commit.
BatchJob = Callable[[Snapshot, DataFrame, int], Sequence[TableEdit]]

# Spark local property holding the query ID, which is checkpointed and so stable across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def write_stream(
    stream_df: DataFrame,
    lake: Lake,
    job: BatchJob,
    checkpoint: str,
    trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Run ``job`` on every micro-batch and commit its edits exactly once.

    The batch ID is committed atomically with the edits. After a crash, Spark replays the last
    batch. It is skipped if its commit succeeded; otherwise none of its output was visible and it is
    safe to rerun. With ``trigger_seconds=None``, the query processes all available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if lake.snapshot().has_applied({query_id: batch_id}):
            # Consume the batch anyway so that upstream stateful operators advance their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            new_snapshot = lake.write(
                lambda snapshot: job(snapshot, batch_df, batch_id), {query_id: batch_id}
            )
            log.info(
                "batch %d done; %s is at version %d",
                batch_id,
                lake.root,
                new_snapshot.version,
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.foreachBatch(commit_batch).start()


class StreamView(ABC):
    """Base class for materialized views of the topic, updated incrementally per micro-batch."""

    # Name of the lake table queried by ``read``.
    TABLE: ClassVar[str]

    @abstractmethod
    def update(self, snapshot: Snapshot, batch_df: DataFrame) -> Sequence[TableEdit]:
        """Return the table edits for one micro-batch of messages."""

    @abstractmethod
    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the view's rows."""

    def start(
        self,
        topic: Topic,
        lake: Lake,
        start_position: Position = EARLIEST,
        trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint in the lake."""
        checkpoint = f"{lake.root}/{CHECKPOINTS_DIR}/{type(self).__name__}"
        stream_df = topic.stream(lake.spark, start_position, checkpoint)

        def process_batch(
            snapshot: Snapshot, batch_df: DataFrame, batch_id: int
        ) -> Sequence[TableEdit]:
            return self.update(snapshot, batch_df)

        return write_stream(stream_df, lake, process_batch, checkpoint, trigger_seconds)

    def catch_up(self, topic: Topic, lake: Lake) -> DataFrame:
        """Process all available messages, stop, and return the view's rows."""
        self.start(topic, lake, trigger_seconds=None).awaitTermination()
        snapshot = lake.snapshot()
        if self.TABLE not in snapshot.states:
            # No messages have arrived yet. Commit an empty batch to initialize the table schemas.
            empty_df = create_local_df(lake.spark, [], MESSAGE_SCHEMA)
            snapshot = lake.commit(self.update(snapshot, empty_df))
        return self.read(snapshot)
