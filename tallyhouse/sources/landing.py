"""Readers for landing CSV files with headers, stored as one subdirectory or named file per feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract,
    replace,
    substr,
    try_element_at,
    url_decode,
    when,
)

from tallyhouse.functions.times import EPOCH
from tallyhouse.operators.rows import empty_table, literal_table, union_by_name
from tallyhouse.schemas import (
    FEED_COLUMNS,
    SOURCE_FILE,
    STRING,
    TIMESTAMP,
    LONG,
    table_schema,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files, records
from tallyhouse.sources.scratch import materialize

MALFORMED = "_malformed_record"
QUOTING = {"quote": '"', "escape": '"'}

_LISTING_SCHEMA = table_schema(
    file_path=STRING, size_bytes=LONG, last_modified=TIMESTAMP
)
_LISTING_BATCH_SIZE = 10_000
# Above this field count, Spark's CSV parser fails instead of marking the record as malformed.
_MAX_PARSER_FIELDS = 20_480


@dataclass(frozen=True)
class CsvDialect:
    """Naming and format of landing files. Fields may be quoted, with embedded quotes doubled.

    Attributes:
        null_tokens: Field values read as null, in addition to the empty string.
        file_names: File name or glob pattern in the landing directory for each feed that has no
            subdirectory named after it.
    """

    null_tokens: tuple[str, ...] = ("NULL", "null")
    file_names: Mapping[str, str] | None = None

    def location(self, landing_dir: str, feed: str) -> str:
        """Return a glob pattern that matches a feed's directory or files."""
        name = (self.file_names or {}).get(feed)
        return files.join_path(landing_dir, f"{{{name}}}" if name else feed)


DEFAULT_DIALECT = CsvDialect()


class HiddenFilesError(OSError):
    """Raised when a feed contains CSV files that Spark would ignore as hidden."""


def landed_feeds(
    spark: SparkSession, landing_dir: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> list[str]:
    """Return the feeds in the landing directory, raising ``FileNotFoundError`` if there are none."""
    locations = {feed: dialect.location(landing_dir, feed) for feed in FEED_COLUMNS}
    feeds = [
        feed
        for feed, location in locations.items()
        if files.glob_paths(spark, location)
    ]
    if not feeds:
        raise FileNotFoundError(
            f"There is no folder or named file of any feed in {landing_dir}."
        )
    return feeds


def require_visible(
    spark: SparkSession, landing_dir: str, feed: str, dialect: CsvDialect
) -> None:
    """Raise ``HiddenFilesError`` if any CSV files are hidden by a ``_`` or ``.`` name prefix.

    Marker files and the ``_temporary`` directories of in-progress writes are ignored.
    """
    hidden = files.hidden_files(spark, dialect.location(landing_dir, feed))
    csv_paths = (
        path
        for path in hidden
        if path.lower().endswith(".csv") and "/_temporary/" not in path
    )
    if sample_paths := list(islice(csv_paths, 5)):
        raise HiddenFilesError(
            f"Rename these files or their folders to have them loaded: {sample_paths}"
        )


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read a feed's well-formed records as string columns, with their source file paths."""
    return filter_well_formed(_read_feed_records(spark, landing_dir, feed, dialect))


def read_files(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    uris: list[str],
    dialect: CsvDialect,
) -> DataFrame:
    """Read the given files of a feed, keeping the raw text of malformed records in ``MALFORMED``.

    Large files are always split across tasks. A first pass detects files that cannot be parsed
    line by line. The ``records`` module reassembles those; the rest are read without a shuffle.
    """
    columns = FEED_COLUMNS[feed]
    schema = table_schema(**dict.fromkeys([*columns, MALFORMED], STRING))
    paths = set(map(files.exact_pattern, uris))
    irregular_paths = _find_irregular_csv_files(spark, sorted(paths)) if uris else set()
    scans = (
        [empty_table(spark, schema).withColumn(records.FILE, lit(""))]
        if not uris
        else []
    )
    if regular_paths := sorted(paths - irregular_paths):
        # Disable column pruning: the parser must see every field to validate the field count.
        options = {
            "columnNameOfCorruptRecord": MALFORMED,
            "columnPruning": False,
            **QUOTING,
        }
        parsed = spark.read.options(**options).csv(regular_paths, schema, header=True)
        # Spark rejects scans of only the corrupt record column (e.g. counts), so add a data column.
        malformed = when(isnotnull(MALFORMED), coalesce(MALFORMED, columns[0]))
        uri = col("_metadata.file_path").alias(records.FILE)
        scans.append(parsed.select(*columns, malformed.alias(MALFORMED), uri))
    if irregular_paths:
        raw_records = records.read_records(spark, sorted(irregular_paths))
        is_well_formed = records.field_count("text") == len(columns)
        fields = when(
            is_well_formed, from_csv("text", schema[:-1].toDDL(), QUOTING)
        ).alias("fields")
        malformed = when(~is_well_formed, col("text")).alias(MALFORMED)
        parsed = raw_records.filter(~col("is_header")).select(
            fields, malformed, records.FILE
        )
        scans.append(parsed.select("fields.*", MALFORMED, records.FILE))
    return union_by_name(scans).select(
        *(null_if_missing(col(name), dialect).alias(name) for name in columns),
        relative_path(spark, landing_dir, records.FILE).alias(SOURCE_FILE),
        MALFORMED,
    )


def filter_well_formed(df: DataFrame) -> DataFrame:
    """Drop malformed records and the ``MALFORMED`` column from the output of ``read_files``."""
    return df.filter(col(MALFORMED).isNull()).drop(MALFORMED)


def null_if_missing(field: Column, dialect: CsvDialect) -> Column:
    """Convert an unquoted field to null if it is empty or one of the dialect's null tokens."""
    return when(~field.isin("", *dialect.null_tokens), field)


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the path, size and UTC modification time of all files, including empty and hidden ones.

    No file is opened. Large listings are materialized in batches as the file system returns them.
    """
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"There is no folder at {landing_dir}.")
    entries = (
        (path, size, EPOCH + timedelta(milliseconds=modified))
        for path, size, modified in files.walk(spark, landing_dir)
    )
    batch_dfs = []
    while (
        len(batch := list(islice(entries, _LISTING_BATCH_SIZE))) == _LISTING_BATCH_SIZE
    ):
        batch_dfs.append(materialize(literal_table(spark, batch, _LISTING_SCHEMA)))
    return union_by_name([*batch_dfs, literal_table(spark, batch, _LISTING_SCHEMA)])


def check_files(
    spark: SparkSession, landing_dir: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Dry-run the loads, counting well-formed and malformed records in each file that has records."""
    per_file = _read_all_records(spark, landing_dir, dialect).groupBy("file_path")
    return per_file.agg(
        count_if(isnull(MALFORMED)).alias("well_formed_records"),
        count(MALFORMED).alias("malformed_records"),
    )


def malformed_records(
    spark: SparkSession, landing_dir: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return the ``file_path`` and ``record_text`` of every malformed record that the loads skip."""
    malformed = _read_all_records(spark, landing_dir, dialect).dropna(subset=MALFORMED)
    return malformed.withColumnRenamed(MALFORMED, "record_text")


def expected_columns(path_col: str) -> Column:
    """Return a file's expected columns based on its feed directory, or null if it is not in one."""
    columns = array(*(lit(list(names)) for names in FEED_COLUMNS.values()))
    columns_by_feed = map_from_arrays(lit(list(FEED_COLUMNS)), columns)
    return try_element_at(columns_by_feed, regexp_extract(path_col, "^([^/]*)/", 1))


def relative_path(spark: SparkSession, landing_dir: str, uri_col: str) -> Column:
    """Convert a column of percent-encoded URIs to paths relative to the landing directory."""
    base_uri = files.join_path(files.full_uri(spark, landing_dir), "")
    path = substr(uri_col, lit(len(base_uri) + 1))
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def _find_irregular_csv_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Find files with a line that Spark's line-based CSV reader would misparse, drop or fail on."""
    line = col("text")
    is_long = octet_length(line) >= _MAX_PARSER_FIELDS
    too_many_fields = is_long & (records.field_count("text") > _MAX_PARSER_FIELDS)
    is_blank = (line < "!") & line.rlike(r"\A[\x00-\x20]+\z") & (line != "\r")
    has_embedded_cr = line.contains("\r") & line.rlike(r"\r(?!\z)")
    lines = records.read_lines(spark, paths)
    irregular = lines.filter(
        records.opens_quotes("text") | too_many_fields | is_blank | has_embedded_cr
    )
    return {
        files.exact_pattern(uri)
        for (uri,) in irregular.select(records.FILE).distinct().collect()
    }


def _read_feed_records(
    spark: SparkSession, landing_dir: str, feed: str, dialect: CsvDialect
) -> DataFrame:
    require_visible(spark, landing_dir, feed, dialect)
    text_df = spark.read.text(
        dialect.location(landing_dir, feed), recursiveFileLookup=True
    )
    return read_files(spark, landing_dir, feed, text_df.inputFiles(), dialect)


def _read_all_records(
    spark: SparkSession, landing_dir: str, dialect: CsvDialect
) -> DataFrame:
    feeds = landed_feeds(spark, landing_dir, dialect)
    scans = run_concurrently(
        spark, lambda feed: _read_feed_records(spark, landing_dir, feed, dialect), feeds
    )
    return union_by_name(
        scan.select(col(SOURCE_FILE).alias("file_path"), MALFORMED) for scan in scans
    )
