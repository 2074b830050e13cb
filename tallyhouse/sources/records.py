"""Splittable reader for multiline CSV files, whose quoted fields may contain line breaks.

Spark's built-in reader uses a single task for such a file. This module reads each split as lines
and computes whether each line ends inside quotes for both possible starting states (outside or
inside quotes). These transitions compose into one row per split, which gives each split's starting
state. Lines are then merged within their split, and only records that cross a split boundary are
merged in a second pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

FILE = "file_uri"

_QUOTED_REST = '(?:[^"]++|"")*+'
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_FIELD = f'(?:"{_QUOTED_REST}"|(?!"))[^,]*+'
_OPEN_FIELDS = f'(?:{_FIELD},)*+"{_QUOTED_REST}'
_OPENS_QUOTE = rf"\A{_OPEN_FIELDS}\z"
_STAYS_IN_QUOTE = rf'\A{_QUOTED_REST}(?:"[^,]*+,{_OPEN_FIELDS})?\z'


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as lines of ``text``, each with its ``FILE`` and ``split`` start offset."""
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("text"),
    )


def opens_quotes(line_col: str) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return col(line_col).contains('"') & col(line_col).rlike(_OPENS_QUOTE)


def field_count(record_col: str) -> Column:
    """Count a record's fields, ignoring commas inside quoted fields."""
    unquoted = regexp_replace(record_col, f'(?<![^,])"{_QUOTED_REST}"', "")
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def fields(record_col: str) -> Column:
    """Parse a record with any number of fields into an array of unquoted values."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    field_regex = lit(f'("{_QUOTED_REST}"|[^,]*+),')
    return transform(
        regexp_extract_all(concat(record_col, lit(",")), field_regex), unquote_field
    )


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read all non-empty records, returning ``FILE``, ``text`` and ``is_header`` columns."""
    lines = read_lines(spark, paths).withColumns(
        {
            "line": monotonically_increasing_id(),
            "if_outside": opens_quotes("text"),
            "if_inside": ~col("text").contains('"')
            | col("text").rlike(_STAYS_IN_QUOTE),
        }
    )
    split_window = Window.partitionBy(FILE, "split").orderBy("line")
    file_window = Window.partitionBy(FILE).orderBy("split")
    lines = _propagate_quote_state(lines, split_window)
    end_states = [
        max_by(name, "line").alias(name) for name in ("if_outside", "if_inside")
    ]
    splits = _propagate_quote_state(
        lines.groupBy(FILE, "split").agg(*end_states), file_window
    )
    starts_in_quotes = (
        lag("if_outside", default=False).over(file_window).alias("inside")
    )
    start_states = splits.select(FILE, "split", starts_in_quotes)

    ends_in_quotes = when(col("inside"), col("if_inside")).otherwise(col("if_outside"))
    lines = lines.join(start_states, [FILE, "split"]).withColumn("open", ends_in_quotes)
    is_continuation = coalesce(lag("open").over(split_window), "inside")
    prior_nonempty_lines = count_if(~col("text").isin("", "\r")).over(
        split_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_header = (col("split") == 0) & (prior_nonempty_lines == 0)
    metadata = {
        "continues": is_continuation,
        "is_header": is_header,
        "place": struct("split", "line"),
    }
    fragments = _merge_continuations(lines.withColumns(metadata), FILE, "split").drop(
        "split"
    )

    is_partial = col("continues") | col("open")
    records = fragments.filter(~is_partial).unionByName(
        _merge_continuations(fragments.filter(is_partial), FILE)
    )
    text = regexp_replace("text", r"\r\z", "").alias("text")
    return records.select(FILE, text, "is_header").filter(col("text") != "")


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative ones from the start of the window.

    Each row resets the state to a fixed value, toggles it or leaves it unchanged. The cumulative
    state is therefore the value at the last reset, inverted once for each toggle since then.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    df = df.withColumn(
        "flipped", count_if(if_outside & ~if_inside).over(window) % 2 == 1
    )
    parity = col("flipped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != parity), ignorenulls=True
    ).over(window)
    return df.withColumns(
        {
            "if_outside": coalesce(last_reset, lit(False)) != parity,
            "if_inside": coalesce(last_reset, lit(True)) != parity,
        }
    )


def _merge_continuations(fragments: DataFrame, *group_cols: str) -> DataFrame:
    """Append each fragment flagged ``continues`` to the preceding fragment in its group."""
    record_id = count_if(~col("continues")).over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    text = array_join(sort_array(collect_list(struct("place", "text")))["text"], "\n")
    records = fragments.withColumn("record", record_id).groupBy(*group_cols, "record")
    return records.agg(
        text.alias("text"),
        bool_and("continues").alias("continues"),
        F.min("place").alias("place"),
        max_by("open", "place").alias("open"),
        bool_or("is_header").alias("is_header"),
    ).drop("record")
