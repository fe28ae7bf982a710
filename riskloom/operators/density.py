"""Exact or binned Gaussian kernel density estimation (KDE) with Scott's bandwidth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.distributions import HISTOGRAM_BINS, non_missing_values
from riskloom.operators.joins import Lookup

GRID_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-100

# Kernel truncation radii, in bandwidths. Beyond 39 a kernel underflows to 0 in double precision; beyond 10
# it is below 2e-22, which is negligible relative to the density at the curve's endpoints for any row count.
_EXACT_KERNEL_RADIUS = 39
_BINNED_KERNEL_RADIUS = 10
# At this resolution, replacing a bin's values with their mean changes a kernel by under 0.4% within its radius.
_BINS_PER_BANDWIDTH = 64

_KDE_PARAM_COLUMNS = ("group", "n", "low", "span", "bandwidth")


def density_curve(
    df: DataFrame,
    column: str,
    by: str | None = None,
    num_points: int = GRID_POINTS,
    exact: bool = True,
) -> DataFrame:
    """Estimate the density at evenly spaced points from the minimum to the maximum, overall or per group.

    ``expected_count`` is the density scaled to the default histogram. Groups with fewer than two
    distinct values are omitted. Equal values are pre-aggregated and contribute only to nearby grid
    points. With ``exact=False``, nearby values are also binned, which keeps the error under 1% of
    the peak and the shuffle small even if all values are distinct.
    """
    values = non_missing_values(df, column, by)
    kde_params = values.groupBy("group").agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) - min(value) AS span"),
        F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
    )
    kde_params = Lookup(kde_params.filter("span > 0"), ["group"], few_rows=not by)
    if exact:
        weighted_values = kde_params.join(
            values.groupBy("group", "value").agg(F.expr("count(*) AS mass"))
        )
    else:
        bin_index = F.expr(f"floor((value - low) / bandwidth * {_BINS_PER_BANDWIDTH})")
        binned = kde_params.join(values).groupBy(*_KDE_PARAM_COLUMNS, bin_index)
        weighted_values = binned.agg(
            F.expr("avg(value) AS value"), F.expr("count(*) AS mass")
        )

    max_index = num_points - 1
    radius = f"{_EXACT_KERNEL_RADIUS if exact else _BINNED_KERNEL_RADIUS} * bandwidth"
    start_index = (
        f"int(greatest(0, floor((value - {radius} - low) / span * {max_index})))"
    )
    end_index = (
        f"int(least({max_index}, ceil((value + {radius} - low) / span * {max_index})))"
    )
    grid_amount = f"low + grid_point * span / {max_index}"
    kernels = weighted_values.withColumn(
        "grid_point", F.expr(f"explode(sequence({start_index}, {end_index}))")
    ).select(
        *_KDE_PARAM_COLUMNS,
        "grid_point",
        F.expr(
            f"mass * exp(-pow(({grid_amount} - value) / bandwidth, 2) / 2) AS height"
        ),
    )
    zero_grid = kde_params.table.select(
        *_KDE_PARAM_COLUMNS, F.expr(f"explode(sequence(0, {max_index}))"), F.lit(0.0)
    )
    curve = (
        kernels.union(zero_grid)
        .groupBy(*_KDE_PARAM_COLUMNS, "grid_point")
        .agg(F.expr("sum(height) / n / (bandwidth * sqrt(2 * pi())) AS density"))
        .withColumn(
            "density", F.expr(f"if(density < {NEGLIGIBLE_DENSITY}D, 0D, density)")
        )
    )
    return curve.selectExpr(
        *([f"`group` AS `{by}`"] if by else []),
        "grid_point",
        f"{grid_amount} AS grid_amount",
        "density",
        f"density * n * span / {HISTOGRAM_BINS} AS expected_count",
    )
