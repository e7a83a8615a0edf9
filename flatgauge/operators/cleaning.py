"""Standard cleaning pipeline for listings, producing the modelling table and an audit report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import (
    LISTING_ID,
    LIVING_SPACE_RANGE,
    RENT_RANGE,
    ROOMS_RANGE,
    TARGET,
)
from flatgauge.functions.numbers import clip, nan_as_null
from flatgauge.operators.features import (
    choose_target,
    derive_features,
    rename_to_model_columns,
)
from flatgauge.operators.outliers import cap_outliers, fit_fences
from flatgauge.operators.ranges import RangeRule, enforce_ranges
from flatgauge.operators.reshape import explode_records, add_missing_columns
from flatgauge.sources.schemas import MODELLING_TABLE

RULES = {
    "target_range": RangeRule(TARGET, *RENT_RANGE),
    "living_space_range": RangeRule("living_space", *LIVING_SPACE_RANGE),
    "rooms_range": RangeRule("rooms", *ROOMS_RANGE),
}

# A rent counts as capped if it changes by more than this many euros.
CAP_TOLERANCE = 1e-6


def filter_plausible_listings(listings: DataFrame) -> DataFrame:
    """Standardise column names and drop listings whose rent, living space or room count is out of range."""
    return enforce_ranges(_standardize_columns(listings), list(RULES.values()))


def build_feature_table(listings: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Build the modelling table with uncapped rents, optionally selecting only `columns`.

    Capping changes no features and drops no rows, so jobs that do not train on rents can skip computing the quartiles.
    """
    return _deduplicate_listings(
        filter_plausible_listings(listings), columns or MODELLING_TABLE.names
    )


class ListingCleaner:
    """The standard cleaning pipeline, fitted to raw listings.

    Rows must pass range checks on rent, living space and room count. Rents are capped at IQR fences computed per
    group of `keys`. Deduplication runs last, so duplicate listings still count towards the quartiles.
    """

    def __init__(self, listings: DataFrame, keys: Sequence[str] = ()):
        self.listings = _standardize_columns(listings)
        self.plausible = enforce_ranges(self.listings, list(RULES.values()))
        self.fences = fit_fences(self.plausible, TARGET, keys)

    def modelling_table(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per clean listing, with its id, date, features, capped rent and group keys.

        Pass `columns`, which must include the rent, to prune all other columns from the scan and the shuffle.
        """
        return self.cap(
            _deduplicate_listings(
                self.plausible, [*(columns or MODELLING_TABLE.names), *self.fences.keys]
            )
        )

    def cap(self, df: DataFrame) -> DataFrame:
        """Cap the rents in the output of `build_feature_table` to produce the modelling table."""
        return cap_outliers(df, TARGET, self.fences).select(*df.columns)

    def audit(self, n_clean: int | None = None) -> DataFrame:
        """Return the before, affected and after row counts for each cleaning step, computed in a single scan.

        Pass the modelling table's row count as `n_clean` to avoid the shuffle that counts distinct listings.
        """
        is_valid = nan_as_null(TARGET).isNotNull()
        steps = [_audit_record("missing_target", F.count("*"), F.count_if(is_valid))]
        for name, rule in RULES.items():
            n_before = F.count_if(is_valid)
            is_valid = (
                is_valid & rule.is_met() if rule.applies_to(self.listings) else is_valid
            )
            steps.append(
                _audit_record(
                    name, n_before, F.count_if(is_valid), rule.lower, rule.upper
                )
            )

        lower = F.col("lower_bound")
        upper = F.col("upper_bound")
        n_valid = F.count_if(is_valid)
        is_capped = F.abs(clip(TARGET, lower, upper) - F.col(TARGET)) > CAP_TOLERANCE
        cap_step = _audit_record(
            "target_cap", n_valid, n_valid, F.min(lower), F.max(upper)
        )
        steps.append(cap_step | {"rows_affected": F.count_if(is_valid & is_capped)})
        n_distinct = (
            F.count_distinct(F.when(is_valid, F.col(LISTING_ID)))
            if n_clean is None
            else F.lit(n_clean)
        )
        steps.append(_audit_record("duplicates", n_valid, n_distinct))
        numbered_steps = (
            {"step_no": step_no} | step for step_no, step in enumerate(steps, start=1)
        )
        return self.fences.attach(self.listings, "left").select(
            explode_records(numbered_steps)
        )


def _standardize_columns(listings: DataFrame) -> DataFrame:
    return rename_to_model_columns(listings).withColumnRenamed(
        choose_target(listings), TARGET
    )


def _deduplicate_listings(valid_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive features and deduplicate by id. Rows that share an id are exact duplicates, so `distinct` is enough."""
    features_df = add_missing_columns(derive_features(valid_df), MODELLING_TABLE)
    return (
        features_df.select(*dict.fromkeys([LISTING_ID, *columns]))
        .distinct()
        .select(*columns)
    )


def _audit_record(
    name: str,
    before: Column,
    after: Column,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> dict:
    return dict(
        rule_name=name,
        rows_before=before,
        rows_affected=before - after,
        rows_after=after,
        lower_bound=F.lit(lower).cast("double"),
        upper_bound=F.lit(upper).cast("double"),
    )
