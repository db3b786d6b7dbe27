"""Exact order statistics computed without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from pulseloom.functions.times import floor_div
from pulseloom.operators.joins import join_lookup


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per key as `frequency`."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add per-key counts of smaller values (`below`) and of all values (`total`) to a histogram."""
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("frequency").over(cumulative_window) - col("frequency"),
            "total": F.sum("frequency").over(full_window),
        }
    )


def value_at_rank(rank: Column, value_col: str) -> Column:
    """Return an aggregate that selects the value at zero-based `rank` from a ranked histogram."""
    return F.max(when(col("below") <= rank, col(value_col)))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute interpolated percentiles of a low-cardinality column, such as valid heart rates.

    Returns the keys, `total`, and one column for each entry of `quantiles`.
    """

    def interpolate_percentile(quantile: float) -> Column:
        rank = (col("total") - 1) * quantile
        lower = value_at_rank(floor(rank), value_col)
        upper = value_at_rank(ceil(rank), value_col)
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        with_ranks(histogram(df, keys, value_col), keys, value_col)
        .groupBy(*keys, "total")
        .agg(
            *(
                interpolate_percentile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def high_cardinality_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, band_width: int
) -> DataFrame:
    """Compute the exact `median` per key from a `histogram` of integers that may all be distinct.

    A coarser histogram identifies the one or two bands of `band_width` containing the middle
    values, and only values in those bands are ranked. `counts` is read twice.
    """
    banded = counts.withColumn("band", floor_div(col(value_col), band_width))
    band_counts = banded.groupBy(*keys, "band").agg(
        F.sum("frequency").alias("frequency")
    )
    lower_rank = floor_div(col("total") - 1, 2)
    upper_rank = floor_div(col("total"), 2)
    median_bands = (
        with_ranks(band_counts, keys, "band")
        .filter(
            (col("below") <= upper_rank)
            & (col("below") + col("frequency") > lower_rank)
        )
        .select(
            *keys,
            "band",
            col("below").alias("below_band"),
            col("total").alias("overall")
        )
    )
    candidates = join_lookup(banded, median_bands, [*keys, "band"])
    return (
        with_ranks(candidates, [*keys, "band"], value_col)
        .withColumns(
            {"below": col("below") + col("below_band"), "total": col("overall")}
        )
        .groupBy(*keys)
        .agg(
            (
                (
                    value_at_rank(lower_rank, value_col)
                    + value_at_rank(upper_rank, value_col)
                )
                / 2
            ).alias("median")
        )
    )
