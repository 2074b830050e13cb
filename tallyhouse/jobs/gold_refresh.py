"""Incrementally refresh the five gold reports from silver.

Each report has a table of unrounded totals, labeled with the fact table versions it covers.
A refresh scans each fact table once for the orders referenced by new rows, updates the totals
those orders contribute to, and rewrites only the affected report rows.
"""

import threading
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, struct

from tallyhouse.functions.money import exact_sum, amount_to_double
from tallyhouse.functions.times import utc_now
from tallyhouse.jobs.run_log import TaskRun, require_success, run_tasks
from tallyhouse.jobs.stored_report import StoredReport
from tallyhouse.operators.history import CURRENT
from tallyhouse.operators.joins import join_null_safe, filter_by_keys, stored_keys
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.reports import (
    FACT,
    REPORTS,
    Report,
    aggregate_reports,
    fact_columns,
)
from tallyhouse.schemas import SILVER
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.tables import KeyedTable, Table
from tallyhouse.sources.warehouse import Warehouse

_POSITION_SEPARATOR = "x"
_FACTS = fact_columns(REPORTS)
_JOINED_REPORTS = [report for report in REPORTS if len(report.facts) > 1]


def refresh_gold(
    warehouse: Warehouse, as_of: date | None = None, *, rebuild: bool = False
) -> DataFrame:
    """Refresh each report whose inputs have changed from the silver tables, and log the runs.

    Reports cover all of silver, so late-arriving rows can update any past day. Readers see the
    previous version of a report until the new one is complete.

    Args:
        as_of: The reporting date. Defaults to today.
        rebuild: Recompute from all orders. Required after a report's definition changes.

    Returns:
        A lazy before/after comparison of each report, computed only if it is read.
    """
    before = [warehouse.read(report.name) for report in REPORTS]
    require_success(run_gold_tasks(warehouse, as_of, rebuild=rebuild))
    after = [warehouse.read(report.name) for report in REPORTS]
    return union_by_name(map(compare_states, REPORTS, before, after))


def run_gold_tasks(
    warehouse: Warehouse,
    as_of: date | None = None,
    *,
    rebuild: bool = False,
    run_time: datetime | None = None,
) -> list[TaskRun]:
    """Refresh the reports concurrently, then log and return the task results."""
    run_time = run_time or utc_now()
    with ExitStack() as exit_stack:
        facts = _FactSnapshot(warehouse, exit_stack)
        refresh = partial(
            _refresh_report, warehouse, facts, as_of or run_time.date(), rebuild
        )
        tasks = {report.name: partial(refresh, report) for report in REPORTS}
        return run_tasks(warehouse, tasks, run_time)


def compare_states(report: Report, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a one-row summary of a report's changes, matching rows by key."""
    old = before.select(*report.key, struct("*").alias("old"))
    new = after.select(*report.key, struct("*").alias("new"))
    return join_null_safe(new, old, report.key, "full").agg(
        lit(report.name).alias("table_name"),
        count("old").alias("rows_before"),
        count("new").alias("rows_after"),
        count_if(isnull("old")).alias("rows_inserted"),
        count_if(col("old") != col("new")).alias("rows_updated"),
        amount_to_double(exact_sum(f"new.{report.amount}")).alias("control_total"),
    )


class _FactSnapshot:
    """A snapshot of the fact tables at the start of a refresh, shared across its tasks."""

    def __init__(self, warehouse: Warehouse, exit_stack: ExitStack):
        self._tables = {
            name: warehouse.silver(name) for name in SILVER if name in _FACTS
        }
        self.positions = {
            name: table.next_version() for name, table in self._tables.items()
        }
        self._scratch = exit_stack
        self._fetched = {}
        self._lock = threading.Lock()
        self._joined_totals = None

    def whole(self, name: str) -> DataFrame:
        return self._tables[name].read(before=self.positions[name])

    def add_up(self, report: Report) -> DataFrame:
        """Aggregate a report over all rows. Reports that join facts share one computation."""
        if report not in _JOINED_REPORTS:
            return report.add_up(self.whole)
        with self._lock:
            if self._joined_totals is None:
                totals = materialized(
                    aggregate_reports(_JOINED_REPORTS, self.whole), compact=True
                )
                self._joined_totals = self._scratch.enter_context(totals)
        return self._joined_totals.filter(isnotnull(report.name)).select(
            f"{report.name}.*"
        )

    def since(self, start: dict[str, int]) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows of affected orders, and the rows added since ``start``.

        The existing rows are materialized once for all reports with the same start versions.
        """
        new_rows = self._entries(
            lambda name, table: table.read_added(
                range(start[name], self.positions[name])
            )
        )
        cache_key = _label(start.values())
        with self._lock:
            if cache_key not in self._fetched:
                existing_rows = self._entries(
                    lambda name, table: table.read(before=start[name])
                )
                with stored_keys(
                    new_rows.dropna(subset="order_id"), ["order_id"]
                ) as order_keys:
                    matched_rows = filter_by_keys(
                        existing_rows, order_keys, ["order_id"]
                    )
                    affected = materialized(matched_rows, compact=True)
                    self._fetched[cache_key] = self._scratch.enter_context(affected)
        return self._fetched[cache_key], new_rows

    def _entries(self, read: Callable[[str, Table], DataFrame]) -> DataFrame:
        return union_by_name(
            read(name, table).select(lit(name).alias(FACT), *_FACTS[name])
            for name, table in self._tables.items()
        )


def _refresh_report(
    warehouse: Warehouse,
    facts: _FactSnapshot,
    as_of: date,
    rebuild: bool,
    report: Report,
) -> int:
    """Refresh one report and return the number of rows written."""
    stored = StoredReport(report, warehouse.gold(report.name))
    _update_totals(stored, facts, rebuild)

    dimensions = (
        warehouse.silver(name) for name in report.dimensions if name in SILVER
    )
    versioned_tables = [stored.totals, *dimensions]
    # These inputs can affect every row. Bronze is append-only, so its row count detects changes.
    global_inputs = [
        warehouse.read(name).count() for name in report.dimensions if name not in SILVER
    ]
    global_inputs += [as_of.toordinal()] if report.dated else []
    state = [*(table.next_version() for table in versioned_tables), *global_inputs]
    last_state = _parse_positions(stored.table.label())
    if state == last_state:
        return 0

    def read_dimension(name: str, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            df = warehouse.read(name)
        elif name in SILVER and isinstance(table := warehouse.silver(name), KeyedTable):
            df = table.read_matching(keys, [report.grain])
        else:
            df = filter_by_keys(warehouse.read(name), keys, [report.grain])
        return df.filter(CURRENT) if CURRENT in df.columns else df

    changed_keys = None
    if last_state and last_state[len(versioned_tables) :] == global_inputs:
        changed_keys = _read_added_since(versioned_tables, last_state, report.grain)
    version = stored.table.next_version()
    stored.publish(changed_keys, read_dimension, as_of, label=_label(state))
    return (
        stored.table.read()
        if changed_keys is None
        else stored.table.read_added([version])
    ).count()


def _update_totals(stored: StoredReport, facts: _FactSnapshot, rebuild: bool) -> None:
    report = stored.report
    label = _label(facts.positions.values())
    start = dict(zip(facts.positions, _parse_positions(stored.totals.label())))
    if rebuild or not start:
        stored.totals.replace(facts.add_up(report), label=label)
    elif any(start[name] != facts.positions[name] for name in report.facts):
        stored.revise_totals(report.changes(*facts.since(start)), label=label)


def _read_added_since(
    tables: list[Table], positions: list[int], column: str
) -> DataFrame | None:
    """Return ``column`` for rows added from these versions on, or None if a table was replaced."""
    added = []
    for table, position in zip(tables, positions):
        new_versions = range(position, table.next_version())
        if not set(new_versions) <= {
            v.number for v in table.versions() if not v.replaces_all
        }:
            return None
        added.append(table.read_added(new_versions).select(column))
    return union_by_name(added)


def _label(positions: Iterable[int]) -> str:
    return _POSITION_SEPARATOR.join(map(str, positions))


def _parse_positions(label: str) -> list[int]:
    return [int(position) for position in label.split(_POSITION_SEPARATOR) if position]
