"""A persisted report and its totals, updated incrementally for the keys affected by new rows.

Used by both the daily refresh and the live reports.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import stored_keys
from tallyhouse.plans.reports import Report
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.tables import KeyedTable

# Reads a dimension by name, optionally filtered to a set of materialized keys.
DimensionReader = Callable[[str, DataFrame | None], DataFrame]


@dataclass
class StoredReport:
    """A report's ``table``, keyed by its grain, and a companion table of unrounded ``totals``.

    Each method performs a single write and accepts that write's ``version`` or ``label``.
    """

    report: Report
    table: KeyedTable

    def __post_init__(self) -> None:
        totals_path = self.table.companion("totals").path
        self.totals = KeyedTable(
            self.table.spark, totals_path, key=self.report.totals.keys
        )

    def revise_totals(self, changes_df: DataFrame, **write_options) -> None:
        """Merge ``Report.changes`` into the totals. Totals of unaffected keys are not shuffled."""
        with materialized(changes_df) as changes_df:
            existing_df = self.totals.read_matching(changes_df, self.totals.key)
            self.totals.upsert(
                self.report.totals.combine(existing_df.unionByName(changes_df)),
                **write_options
            )

    def publish(
        self,
        affected_df: DataFrame | None,
        read_dimension: DimensionReader,
        as_of: date,
        **write_options
    ) -> None:
        """Upsert the report rows for the grain keys in ``affected_df``, or replace all if None."""
        report = self.report
        if affected_df is None:
            report_df = report.from_totals(
                self.totals.read(), lambda name: read_dimension(name, None), as_of
            )
            self.table.replace(report_df, **write_options)
            return
        with stored_keys(affected_df, [report.grain]) as keys_df:
            totals_df = self.totals.read_matching(keys_df, [report.grain])
            report_df = report.from_totals(
                totals_df, lambda name: read_dimension(name, keys_df), as_of
            )
            self.table.upsert(report_df, **write_options)
