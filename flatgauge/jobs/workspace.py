"""Workspace paths shared by the training jobs, and helpers for formatting and logging reports."""

import logging
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

log = logging.getLogger("flatgauge.jobs")

REPORT_LINES = 100


@dataclass(frozen=True)
class Workspace:
    """Directory layout for one region's model."""

    root: str

    @property
    def modelling_table(self) -> str:
        return f"{self.root}/modelling_table"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def run_history(self) -> str:
        return f"{self.root}/run_history"

    def report(self, name: str) -> str:
        """Return the path of the named report table."""
        return f"{self.root}/reports/{name}"

    def stage_marker(self, run_id: str, stage: str) -> str:
        """Return the path of the completion marker file for a run's stage."""
        return f"{self.root}/runs/{run_id}/{stage}.done"


def readable(df: DataFrame) -> str:
    """Format a report as a text table with two decimals, truncated with a notice after `REPORT_LINES` rows."""
    rows = df.take(REPORT_LINES + 1)
    if not rows:
        return "(no rows)"
    text = pd.DataFrame(rows[:REPORT_LINES], columns=df.columns).to_string(
        index=False, float_format="{:.2f}".format
    )
    return text + "\n(more rows follow)" if len(rows) > REPORT_LINES else text


def log_report(title: str, df: DataFrame) -> None:
    """Log a report."""
    log.info("%s\n%s", title, readable(df))
