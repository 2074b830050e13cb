"""Type 2 slowly changing dimensions (SCD2): one row per key and validity interval."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.times import month_index, timestamp_literal
from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.joins import join_null_safe, lookup

START = "dw_start_ts"
END = "dw_end_ts"
CURRENT = "is_current"


@dataclass(frozen=True)
class Scd2Dimension:
    """Versioning rules for an SCD2 dimension.

    A change in a ``tracked`` column opens a new version; other columns keep the values of the row
    that opened it. Comparisons are null-safe, including on the key. A version is valid from
    ``START`` (inclusive) to ``END`` (exclusive).
    """

    key: str
    tracked: tuple[str, ...]

    def sightings(self, df: DataFrame, ts_col: str) -> DataFrame:
        """Rename ``ts_col`` to ``START`` and deduplicate by key and ``START``.

        Keeps the first row in ascending order of the remaining columns, with nulls last.
        """
        return one_per_key(df.withColumnRenamed(ts_col, START), [self.key, START])

    def build(self, observations: DataFrame) -> DataFrame:
        """Build the version history from ``observations``, as returned by ``sightings``.

        To avoid a window over all rows of a key, changes are first detected within each day and
        then merged across days, which needs at most two rows per key and day.
        """
        versions = self._join_up_days(self._changes_within_days(observations))
        return versions.select(*observations.columns, END, isnull(END).alias(CURRENT))

    def compare(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Classify each row of ``batch``, which must have one row per key, by its merge action.

        Adds ``old``, the key's current version as a struct, and ``action``, which is ``new``,
        ``changed`` or ``unchanged``.
        """
        old_version = struct(*batch.columns, START).alias("old")
        current_versions = target.filter(CURRENT).select(self.key, old_version)
        is_unchanged = struct(*self.tracked) == struct(
            *(f"old.{name}" for name in self.tracked)
        )
        action = (
            when(isnull("old"), "new")
            .when(is_unchanged, "unchanged")
            .otherwise("changed")
        )
        return join_null_safe(batch, current_versions, [self.key], "left").withColumn(
            "action", action
        )

    def merge(self, target: DataFrame, batch: DataFrame, at: datetime) -> DataFrame:
        """Return the rows to upsert when ``batch`` (one row per key) takes effect at time ``at``.

        These are the new current versions and the versions they close. If ``at`` is not later than
        the current version's start, the change takes effect one microsecond after that start.
        """
        one_microsecond = lit(timedelta(microseconds=1))
        effective_ts = greatest(
            timestamp_literal(at), col(f"old.{START}") + one_microsecond
        )
        new_version = struct(
            *batch.columns, effective_ts.alias(START), lit(None).alias(END)
        )
        closed_version = col("old").withField(END, effective_ts)
        return (
            self.compare(target, batch)
            .filter(col("action") != "unchanged")
            .select(inline(array_compact(array(new_version, closed_version))))
            .withColumn(CURRENT, isnull(END))
        )

    def merged_keys(
        self, target: DataFrame, batch: DataFrame, at: datetime
    ) -> DataFrame:
        """Return the full post-merge history of every key affected by ``merge``."""
        changed_keys = (
            self.compare(target, batch)
            .filter(col("action") == "changed")
            .select(self.key)
        )
        prior_versions = join_null_safe(
            target.filter(~col(CURRENT)), changed_keys, [self.key], "semi"
        )
        return self.merge(target, batch, at).unionByName(prior_versions)

    def changes(self, versions: DataFrame) -> DataFrame:
        """Return one row per key and ``changed_at``, with ``from`` and ``to`` version structs."""
        from_versions, to_versions = (
            versions.select(
                self.key, col(ts_col).alias("changed_at"), struct("*").alias(side)
            )
            for side, ts_col in (("from", END), ("to", START))
        )
        return from_versions.join(to_versions, [self.key, "changed_at"])

    def version_at(
        self, events: DataFrame, versions: DataFrame, ts_col: str
    ) -> DataFrame:
        """Add the ``version`` struct valid at each event's ``ts_col`` with a point-in-time join.

        Events before a key's first version match that version. Events with a null key or timestamp
        match none. The first and last versions are open-ended, so they are looked up by key alone.
        Intermediate versions are joined on key and month, which distributes a hot key's events
        across tasks and compares each event only with the versions that overlap its month.
        """
        versions = versions.select(self.key, START, END, struct("*").alias("_version"))
        boundary_versions = versions.groupBy(self.key).agg(
            min_by("_version", START).alias("_first"),
            max_by("_version", START).alias("_last"),
        )
        closed_versions = versions.filter(col(END).isNotNull()).select(
            explode(sequence(month_index(START), month_index(END))).alias("_month"),
            col("_version").alias("_ended"),
        )
        event_ts = col(ts_col)
        join_conditions = [
            col(self.key) == col(f"_ended.{self.key}"),
            month_index(ts_col) == col("_month"),
            event_ts >= col(f"_ended.{START}"),
            event_ts < col(f"_ended.{END}"),
        ]
        version = (
            when(event_ts < col(f"_first.{START}"), col("_first"))
            .when(event_ts >= col(f"_last.{START}"), col("_last"))
            .otherwise(col("_ended"))
        )
        joined = lookup(events, boundary_versions, self.key, "left").join(
            closed_versions, join_conditions, "left"
        )
        return joined.select(*events.columns, version.alias("version"))

    def _changes_within_days(self, observations: DataFrame) -> DataFrame:
        """Keep each day's first observation and its changes. Set ``END`` on all but the last."""
        tracked_values = struct(*self.tracked)
        day_window = Window.partitionBy(self.key, "_day").orderBy(START)
        return (
            observations.withColumn("_day", to_date(START))
            .withColumn("_previous", lag(tracked_values).over(day_window))
            .filter(~col("_previous").eqNullSafe(tracked_values))
            .withColumns(
                {END: lead(START).over(day_window), "_opens_day": isnull("_previous")}
            )
        )

    def _join_up_days(self, changes: DataFrame) -> DataFrame:
        """Drop each day's first observation if it is unchanged, and close the day's last version."""
        tracked_values = struct(*self.tracked)
        is_first_of_day = col("_opens_day")
        # Versions between a day's first and last are final, so keep them out of the per-key window.
        finalized_day = when(~is_first_of_day & col(END).isNotNull(), col("_day"))
        boundary_window = Window.partitionBy(self.key, "_settled_day")
        lookahead_window = boundary_window.orderBy(desc(START)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_unchanged = is_first_of_day & lag(tracked_values).over(
            boundary_window.orderBy(START)
        ).eqNullSafe(tracked_values)
        next_change_ts = when(col("_repeats"), col(END)).otherwise(col(START))
        return (
            changes.withColumn("_settled_day", finalized_day)
            .withColumn("_repeats", is_unchanged)
            .withColumn(
                END, coalesce(END, F.min(next_change_ts).over(lookahead_window))
            )
            .filter(~col("_repeats"))
        )
