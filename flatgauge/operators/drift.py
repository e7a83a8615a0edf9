"""Feature drift detection between live data and training data.

A drift profile has one row per group and `feature`, holding the inner `edges` of the quantile bins and the histogram
of the `n_reference` training values. Drift checks need only the profile, so training data is read only during fitting.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatgauge.functions.stability import (
    bin_index,
    classify_drift,
    normalise_counts,
    population_stability_index,
)
from flatgauge.operators.lookup import Lookup
from flatgauge.operators.quantiles import SKETCH_ACCURACY, Quantile, summarize
from flatgauge.operators.reshape import melt_numbers

BINS = 10


def melt_finite_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to (`feature`, `value`) rows, keeping finite values. Features absent from `df` are skipped."""
    padded_df = df.withColumns(
        {name: F.lit(None) for name in features if name not in df.columns}
    )
    return melt_numbers(padded_df, features, id_cols).filter(F.col("value").isNotNull())


class DriftProfile:
    """Quantile bins of the training values, with the training counts per bin."""

    def __init__(self, table: DataFrame, keys: Sequence[str] = (), n_bins: int = BINS):
        self.lookup = Lookup.of(table, [*keys, "feature"])
        self.n_bins = n_bins

    @classmethod
    def fit(
        cls,
        values_df: DataFrame,
        keys: Sequence[str] = (),
        n_bins: int = BINS,
        approximate: bool = False,
    ) -> "DriftProfile":
        """Fit a profile on the output of `melt_finite_features`.

        Approximate quantiles save one of three scans; bin counts are exact either way. Duplicate quantiles are merged
        and the outer bins are unbounded, so a feature with one or two distinct quantiles has a single bin and its
        drift cannot be detected.
        """
        group_cols = [*keys, "feature"]
        quantiles = {f"_q{i}": Quantile(Fraction(i, n_bins)) for i in range(n_bins + 1)}
        if approximate:
            sketch = F.percentile_approx(
                "value", [float(q.share) for q in quantiles.values()], SKETCH_ACCURACY
            )
            quantiles_df = values_df.groupBy(*group_cols).agg(sketch.alias("quantiles"))
        else:
            quantiles_df = summarize(values_df, group_cols, "value", quantiles).select(
                *group_cols, F.array(*quantiles).alias("quantiles")
            )
        distinct = F.array_distinct("quantiles")
        edges_df = quantiles_df.withColumn(
            "edges", F.slice(distinct, 2, F.greatest(F.size(distinct) - 2, F.lit(0)))
        )
        histograms_df = _histograms(
            values_df, Lookup.of(edges_df, group_cols), n_bins
        ).drop("mean_value")
        return cls(
            histograms_df.withColumnsRenamed(
                {"n": "n_reference", "counts": "reference_counts"}
            ),
            keys,
            n_bins,
        )

    @property
    def table(self) -> DataFrame:
        """The profile as a DataFrame that can be saved and later passed back to the constructor."""
        return self.lookup.table

    def compare(self, live_df: DataFrame, period_cols: Sequence[str] = ()) -> DataFrame:
        """Return the profile columns plus `n_live`, `mean_value`, `psi` and `verdict` per profiled group and period.

        This is a single aggregation, so `live_df` may be a streaming DataFrame.
        """
        histograms_df = _histograms(
            live_df, self.lookup, self.n_bins, period_cols
        ).withColumnRenamed("n", "n_live")
        psi = population_stability_index(
            normalise_counts("reference_counts", "n_reference"),
            normalise_counts("counts", "n_live"),
        )
        return histograms_df.withColumn("psi", psi).withColumn(
            "verdict", classify_drift("psi")
        )


def explode_profile_bins(profile_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode a profile table to one row per bin, with its edges (null where unbounded), count and proportion."""
    bin_no = F.col("bin_no")
    bin_count = F.get("reference_counts", F.col("bin_no"))
    return profile_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.size("edges")))
    ).select(
        *keys,
        "feature",
        bin_no,
        F.get("edges", bin_no - 1).alias("lower_edge"),
        F.get("edges", bin_no).alias("upper_edge"),
        bin_count.alias("n"),
        (bin_count / F.col("n_reference")).alias("reference_share"),
    )


def _histograms(
    values_df: DataFrame,
    edges_lookup: Lookup,
    n_bins: int,
    period_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the values per bin. The lookup's arrays are rejoined after aggregation to keep them out of the shuffle."""
    binned_df = edges_lookup.attach(values_df).withColumn(
        "_bin", bin_index("value", "edges", max(1, n_bins - 1))
    )
    bin_counts = F.array(
        *[F.count_if(F.col("_bin") == bin_no) for bin_no in range(n_bins)]
    )
    aggregates = (
        F.count("*").alias("n"),
        F.avg("value").alias("mean_value"),
        bin_counts.alias("counts"),
    )
    return edges_lookup.attach(
        binned_df.groupBy(*period_cols, *edges_lookup.keys).agg(*aggregates)
    )
