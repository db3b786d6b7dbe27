"""Operations on arrays of half-open intervals, stored as structs of `start` and `end`.

Intended for positions within a single document, so the document length bounds the array size.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from pulseloom.llm.arrays import Columns, hash_rows
from pulseloom.llm.corpus import let


def collect_intervals(*extra_columns: str) -> Column:
    """Aggregate a group's intervals, deduplicated on `start`, `end` and `extra_columns`."""
    return collect_set(struct("start", "end", *extra_columns))


def merge_intervals() -> Column:
    """Aggregate a group's intervals into their union, as sorted, disjoint intervals."""
    return find_overlaps(collect_intervals(), 1)


def slice_by_interval(words: Column, span: Column) -> Column:
    """Return the array elements covered by an interval."""
    return F.slice(words, span.start + 1, span.end - span.start)


def find_gaps(spans: Column, size: Column) -> Column:
    """Return the complement of sorted, disjoint `spans` within `[0, size)`."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, size)
    return zip_with(starts, ends, _make_span)


def find_overlaps(intervals: Column, min_depth: int) -> Column:
    """Return the maximal ranges covered by at least `min_depth` intervals, in sorted order.

    With starts and ends sorted independently, the range from `starts[i + min_depth - 1]` to
    `ends[i]` has at least that depth.
    """

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left.end < right.start, lit(True))

        first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
        return zip_with(first_spans.start, last_spans.end, _make_span)

    def find_spans_at_depth(input_spans: Column) -> Column:
        starts = F.slice(sort_array(input_spans.start), min_depth, F.size(input_spans))
        spans = zip_with(starts, sort_array(input_spans.end), _make_span)
        return F.filter(spans, lambda span: span.start < span.end)

    return let(let(intervals, find_spans_at_depth), merge_spans)


def find_overlaps_by_key(
    intervals: Columns, keys: Sequence[str], min_depth: int
) -> pa.Table:
    """Compute `find_overlaps` grouped by `keys` within a task, returning one range per row."""
    group_ids, unique_hashes = pd.factorize(
        hash_rows(*(intervals[key] for key in keys))
    )
    row_by_group = np.empty(len(unique_hashes), np.int64)
    row_by_group[group_ids] = np.arange(len(group_ids))

    # Pack the group ID into the high 32 bits to sort all groups at once.
    starts = np.sort((group_ids << 32) + intervals["start"])[min_depth - 1 :]
    ends = np.sort((group_ids << 32) + intervals["end"])[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_range_start = starts > np.concatenate([[-1], ends])[:-1]
    starts, ends = starts[is_range_start], ends[np.roll(is_range_start, -1)]
    key_columns = {key: intervals[key][row_by_group[starts >> 32]] for key in keys}
    return pa.table(
        key_columns | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
