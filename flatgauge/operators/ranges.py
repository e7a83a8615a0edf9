"""Enforce valid ranges on numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.functions.numbers import clip, null_as_false, nan_as_null, is_between
from flatgauge.operators.reshape import explode_records

ACTIONS = ("remove", "cap", "blank")


@dataclass(frozen=True)
class RangeRule:
    """A rule for values outside [lower, upper]: drop the row (`remove`), clip (`cap`) or set to null (`blank`).

    Both bounds are optional. Null and NaN always fail the check: `remove` drops the row, the other actions yield null.
    """

    column: str
    lower: float | None = None
    upper: float | None = None
    action: str = "remove"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"Unknown action {self.action!r}; use one of {', '.join(ACTIONS)}"
            )

    def applies_to(self, df: DataFrame) -> bool:
        """Return whether the column exists in `df` and the rule has at least one bound."""
        return self.column in df.columns and (self.lower, self.upper) != (None, None)

    def is_met(self) -> Column:
        return is_between(self.column, self.lower, self.upper)

    def corrected(self) -> Column:
        """Return the column with out-of-range values clipped or set to null."""
        if self.action == "cap":
            return clip(self.column, self.lower, self.upper)
        return F.when(self.is_met(), F.col(self.column))


def enforce_ranges(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Apply the rules in order. Spark collapses them into one filter and one projection on the scan."""
    for rule in rules:
        if not rule.applies_to(df):
            continue
        if rule.action == "remove":
            df = df.filter(rule.is_met())
        else:
            df = df.withColumn(rule.column, rule.corrected())
    return df


def count_affected_rows(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Count the rows each rule drops or modifies after the preceding rules have been applied, in a single scan."""
    df = df.withColumn("_kept", F.lit(True))
    records = []
    for index, rule in enumerate(rules):
        flag = f"_touched_{index}"
        is_retained = F.col("_kept")
        if not rule.applies_to(df):
            updates = {flag: F.lit(False)}
        elif rule.action == "remove":
            updates = {
                flag: is_retained & ~null_as_false(rule.is_met()),
                "_kept": is_retained & null_as_false(rule.is_met()),
            }
        else:
            is_present = nan_as_null(rule.column).isNotNull()
            updates = {
                flag: is_retained & is_present & ~rule.is_met(),
                rule.column: rule.corrected(),
            }
        df = df.withColumns(updates)
        records.append(
            dict(
                column_name=rule.column, action=rule.action, n_touched=F.count_if(flag)
            )
        )
    return df.select(explode_records(records))
