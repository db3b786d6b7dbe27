"""Incremental sliding-window aggregation, with the panes of open windows persisted in Parquet.

A stateful aggregation would write every window to the state store and then evict it, even the
millions in a backlog that close immediately. Instead, each batch is pre-aggregated into panes, closed
windows are built from them as in a backfill, and only the panes of open windows are kept as state.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from pulseloom.config import Windowing
from pulseloom.functions.metrics import (
    merged_total_aggs,
    reading_total_aggs,
    with_metrics,
)
from pulseloom.functions.times import shift_timestamp
from pulseloom.operators.sliding import first_window_after, pane, panes_to_windows
from pulseloom.storage import Location, OwnedFolder, write_table

logger = logging.getLogger(__name__)

_FIRST_OPEN_WINDOW = "_first_open"
_NONE_CLOSED = -(2**62)


class WindowCloser:
    """A `foreachBatch` sink for timestamped readings that emits each window once, when it closes.

    A reading contributes only to windows that were not closed by an earlier batch.

    Args:
        folder: state folder for open panes; must be retained as long as the stream's checkpoint.
        emit: callback that receives the metrics of the windows closed by a batch, and the batch id.
    """

    def __init__(
        self,
        folder: Location,
        windowing: Windowing,
        emit: Callable[[DataFrame, int], object],
    ) -> None:
        self._folder = folder
        self._windowing = windowing
        self._emit = emit
        self._last_held: OwnedFolder | None = None

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        watermark = shift_timestamp("event_time", -self._windowing.lateness)
        first_open = F.max(first_window_after(watermark, self._windowing)).alias(
            "first_open"
        )
        by_pane = readings.groupBy("patient_id", *pane(self._windowing))
        temp_dir = OwnedFolder(self._folder, "_arrived")
        try:
            new_panes = write_table(
                by_pane.agg(*reading_total_aggs(), first_open), f"{temp_dir.path}/panes"
            )
            self._close(new_panes, batch_id)
        finally:
            temp_dir.remove()

    def _close(self, new_panes: DataFrame, batch_id: int) -> None:
        min_window, batch_first_open = new_panes.agg(
            F.min("first_window"), F.max("first_open")
        ).first()
        panes = new_panes.drop("first_open")
        prev_first_open = _NONE_CLOSED
        if batch_id:
            prev_state_dir = self._held(batch_id - 1)
            prev_first_open = int((prev_state_dir / _FIRST_OPEN_WINDOW).read_text())
            if min_window is not None and min_window < prev_first_open:
                late_count = self._windows_before(panes, prev_first_open).count()
                logger.warning(
                    "batch %d: %d patient windows dropped as late", batch_id, late_count
                )
            stored_panes = panes.sparkSession.read.schema(panes.schema).parquet(
                prev_state_dir.path
            )
            panes = _clip_panes_from_window(panes, prev_first_open).unionByName(
                stored_panes
            )

        first_open = (
            prev_first_open
            if batch_first_open is None
            else max(prev_first_open, batch_first_open)
        )
        obsolete_state_dir = self._last_held
        self._last_held = self._hold(panes, first_open, batch_id)
        self._emit(with_metrics(self._windows_before(panes, first_open)), batch_id)
        if obsolete_state_dir is not None:
            obsolete_state_dir.remove()

    def _windows_before(self, panes: DataFrame, window_no: int) -> DataFrame:
        last_window = least("last_window", lit(window_no - 1))
        panes = panes.filter(col("first_window") < window_no).withColumn(
            "last_window", last_window
        )
        return panes_to_windows(panes, self._windowing, merged_total_aggs())

    def _hold(
        self, panes: DataFrame, first_open: int, batch_id: int
    ) -> OwnedFolder | None:
        """Persist the panes still open after a batch, unless a previous attempt already did."""
        if self._held(batch_id).exists():
            return None
        staging_dir = OwnedFolder(self._folder, "_draft")
        _clip_panes_from_window(panes, first_open).write.mode("append").parquet(
            staging_dir.path
        )
        (staging_dir / _FIRST_OPEN_WINDOW).write_text(str(first_open))
        staging_dir.move_to(self._held(batch_id))
        return staging_dir

    def _held(self, batch_id: int) -> Location:
        return self._folder / f"after-{batch_id}"


def _clip_panes_from_window(panes: DataFrame, window_no: int) -> DataFrame:
    first_window = greatest("first_window", lit(window_no))
    return panes.filter(col("last_window") >= window_no).withColumn(
        "first_window", first_window
    )
