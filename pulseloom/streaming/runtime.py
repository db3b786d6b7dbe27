"""Helpers to start streaming queries, write them to tables and report their progress."""

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pulseloom.functions.times import format_interval
from pulseloom.session import starting_stream
from pulseloom.sinks.console import show_batch
from pulseloom.sinks.snapshots import TimeRangeColumns
from pulseloom.sinks.tables import COMPACT_AFTER, BatchTable
from pulseloom.storage import create_scratch_folder

logger = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, int], object]

# Trigger value for `availableNow`: process all available data, then stop.
UNTIL_DRAINED = None


class BatchReport(NamedTuple):
    """Progress metrics for one micro-batch.

    `late_rows` counts patient windows, not readings, whose update arrived after the window
    closed. `observed` holds the counts that the job collects with `DataFrame.observe`.
    """

    batch_id: int
    input_rows: int
    changed_rows: int
    late_rows: int
    released_rows: int
    state_rows: int
    observed: dict[str, int]

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> "BatchReport":
        state_operators = progress.stateOperators
        observations = progress.observedMetrics.values()
        return cls(
            batch_id=progress.batchId,
            input_rows=progress.numInputRows,
            changed_rows=sum(op.numRowsUpdated for op in state_operators),
            late_rows=sum(op.numRowsDroppedByWatermark for op in state_operators),
            released_rows=sum(op.numRowsRemoved for op in state_operators),
            state_rows=sum(op.numRowsTotal for op in state_operators),
            observed={
                name: n for row in observations for name, n in row.asDict().items()
            },
        )

    def __str__(self) -> str:
        state_metrics = {
            "changed": self.changed_rows,
            "patient windows dropped as late": self.late_rows,
            "released": self.released_rows,
            "held in state": self.state_rows,
        }
        metrics = {"rows in": self.input_rows, **self.observed}
        if any(state_metrics.values()):
            metrics |= state_metrics
        return f"batch {self.batch_id}: " + ", ".join(
            f"{n} {name}" for name, n in metrics.items()
        )


def start_stream(
    df: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: timedelta | None,
    mode: str = "update",
) -> StreamingQuery:
    """Write each micro-batch of `df` to `sink`. `trigger` is an interval or `UNTIL_DRAINED`."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger is UNTIL_DRAINED:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(trigger))
    with starting_stream(df.sparkSession):
        return writer.foreachBatch(sink).start()


def table_sink(table: BatchTable, commit: BatchSink | None = None) -> BatchSink:
    """Return an idempotent sink for `table` that by default commits each batch's rows.

    Keyed tables are compacted periodically, so the stream can run indefinitely.
    """
    commit = commit or table.commit

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.claim(
            batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        if table.has(batch_id):
            # The batch is being replayed after a crash. It must still run so Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, batch_id)
        table.compact(COMPACT_AFTER)

    return write_batch


def start_table_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: timedelta | None,
    key: Sequence[str] = (),
    timeline: TimeRangeColumns | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Upsert a stream into a table by `key`, or append it if no key is given."""
    table = BatchTable.ensure(df.sparkSession, path, df.schema, key, timeline)
    return start_stream(df, table_sink(table), checkpoint, trigger, mode)


def start_change_stream(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    trigger: timedelta | None,
    key: Sequence[str],
    console_rows: int,
    console_order: Sequence[Column],
    timeline: TimeRangeColumns | None = None,
) -> StreamingQuery:
    """Write the rows updated by each batch to a table, the console, or both."""
    if path is None and not console_rows:
        raise ValueError("the stream needs a table or console rows to write to")
    if not console_rows:
        return start_table_stream(df, path, checkpoint, trigger, key, timeline)

    console_sink = partial(show_batch, order=console_order, limit=console_rows)
    if path is None:
        return start_stream(df, console_sink, checkpoint, trigger)

    table = BatchTable.ensure(df.sparkSession, path, df.schema, key, timeline)
    write_batch = table_sink(table)

    def write_and_show(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        # Read back from the table, because a second action would recompute the batch.
        console_sink(table.changes([batch_id]).select(*df.columns), batch_id)

    return start_stream(df, write_and_show, checkpoint, trigger)


def monitor_queries(
    *queries: StreamingQuery, poll_seconds: float = 1.0
) -> Iterator[BatchReport]:
    """Yield a report for each batch until any query stops, raising its error if it failed.

    All queries are always stopped on exit.
    """
    last_batch_ids = dict.fromkeys(queries, -1)
    has_stopped = False
    try:
        while not has_stopped:
            has_stopped = any(query.awaitTermination(poll_seconds) for query in queries)
            for query in queries:
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_batch_ids[query]
                        and "addBatch" in progress.durationMs
                    ):
                        last_batch_ids[query] = progress.batchId
                        yield BatchReport.of(progress)
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until a query stops, logging each batch (as a warning if it dropped late data)."""
    for report in monitor_queries(*queries):
        logger.log(logging.WARNING if report.late_rows else logging.INFO, "%s", report)


def run_to_completion(
    start_job: Callable[..., StreamingQuery], df: DataFrame, **settings
) -> BatchTable:
    """Run a job once over all available data in a scratch folder and return its output table."""
    folder = create_scratch_folder(df.sparkSession, "stream")
    table_path = f"{folder}/table"
    checkpoint = f"{folder}/checkpoint"
    await_queries(
        start_job(df, table_path, checkpoint, trigger=UNTIL_DRAINED, **settings)
    )
    return BatchTable(df.sparkSession, table_path)
