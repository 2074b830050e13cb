"""Reading landed CSV files and loading them into bronze."""

import csv
import io
import os
import random
from datetime import datetime

import pytest

from tallyhouse.jobs.ingest import (
    FeedLoader,
    ingest,
    load_named_files,
    summarize_loaded_files,
)
from tallyhouse.schemas import FEED_COLUMNS, LOAD_TS
from tallyhouse.sources import landing
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import in_order, get_physical_plan, collect_rows
from tests.shops import write_landing_file

SELLER_COLUMNS = FEED_COLUMNS["sellers"]


@pytest.fixture
def new_warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_csv_round_trip_preserves_text(spark, tmp_path, quoting):
    # Synthetic text covering every character that a CSV parser could treat as special.
    texts = [
        'a "q", b',
        '"',
        '""',
        "two\n\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        " 007 ",
        "#1",
    ]
    texts += ["\t", "são \U0001f600", "Null", " NULL", "long " * 50_000]
    rows = [(text, "1", text, text) for text in texts]
    content = io.StringIO()
    csv.writer(content, quoting=quoting, lineterminator="\n").writerows(rows)
    landing_dir = write_landing_file(tmp_path, "sellers/a.csv", content.getvalue())
    assert collect_rows(
        landing.read_feed(spark, landing_dir, "sellers"), *SELLER_COLUMNS
    ) == in_order(rows)


@pytest.mark.parametrize("state", ["c", "two\nlines"])
def test_malformed_records_are_skipped_and_missing_values_are_null(
    spark, tmp_path, state
):
    # Records s3 and s4 intentionally have too few and too many fields.
    records = ['s1,,"",x', "", 's2,NULL,"null",x', "s3,short", "s4,a,b,c,long", ",,,"]
    landing_dir = write_landing_file(
        tmp_path, "sellers/a.csv", *records, f's5,a,b,"{state}"'
    )
    sellers_df = landing.read_feed(spark, landing_dir, "sellers")
    assert collect_rows(sellers_df, *SELLER_COLUMNS) == [
        ("s1", None, None, "x"),
        ("s2", None, None, "x"),
        ("s5", "a", "b", state),
        (None, None, None, None),
    ]
    assert sellers_df.count() == len(sellers_df.select("seller_id").collect()) == 4
    assert collect_rows(landing.check_files(spark, landing_dir)) == [
        ("sellers/a.csv", 4, 2)
    ]
    malformed_df = landing.malformed_records(spark, landing_dir)
    assert [text.strip() for _, text in collect_rows(malformed_df)] == [
        "s3,short",
        "s4,a,b,c,long",
    ]


def test_null_tokens_can_be_disabled(spark, tmp_path):
    landing_dir = write_landing_file(tmp_path, "sellers/a.csv", "s1,NULL,null,")
    sellers_df = landing.read_feed(
        spark, landing_dir, "sellers", landing.CsvDialect(null_tokens=())
    )
    assert collect_rows(sellers_df, *SELLER_COLUMNS) == [("s1", "NULL", "null", None)]


def test_large_plain_file_is_partitioned_without_shuffle(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    landing_dir = write_landing_file(
        tmp_path, "sellers/a.csv", *(f's{i},1,"a,",5"' for i in range(5000))
    )
    sellers_df = landing.read_feed(spark, landing_dir, "sellers")
    assert (
        sellers_df.rdd.getNumPartitions() > 4
        and "Exchange" not in get_physical_plan(sellers_df)
    )
    assert sellers_df.distinct().count() == sellers_df.count() == 5000


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_across_input_splits(
    spark, configure, tmp_path, line_end
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 150, "spark.sql.files.openCostInBytes": 0}
    )
    # Synthetic fields full of CSV special characters; one field spans several input splits.
    rng = random.Random(2)
    tokens = ['"', ",", "\n", "\n", '",', ',"', "é", "ab"]
    rows = [
        tuple("".join(rng.choices(tokens, k=3)) for _ in range(4)) for _ in range(150)
    ]
    rows[70] = ("s", "line\n" * 120, "x" * 400, "\n")
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows(rows)
    landing_dir = write_landing_file(
        tmp_path, "sellers/ä [1].csv", 'stray,5" disk,a,b', content.getvalue()
    )
    actual = collect_rows(
        landing.read_feed(spark, landing_dir, "sellers"), *SELLER_COLUMNS
    )
    assert actual == in_order([*rows, ("stray", '5" disk', "a", "b")])


def test_extremely_wide_record_is_skipped_and_counted(new_warehouse, tmp_path):
    # The two middle records are intentionally malformed.
    landing_dir = write_landing_file(
        tmp_path / "landing",
        "sellers/a.csv",
        "s1,1,a,b",
        "x," * 21_000,
        " ",
        "s2,1,a,b",
    )
    loader = FeedLoader(new_warehouse, landing_dir, "sellers")
    assert loader.catch_up() == 2
    assert loader.tally == {"files": 1, "rows": 2, "skipped": 2}


@pytest.mark.parametrize("hidden", ["sellers/_b.csv", "sellers/2024/.old/b.csv"])
def test_load_fails_when_feed_file_is_hidden_from_spark(
    new_warehouse, tmp_path, hidden
):
    for path in ("sellers/a.csv", "sellers/_SUCCESS", hidden):
        landing_dir = write_landing_file(tmp_path / "landing", path, "s1,1,a,b")
    (run,) = ingest(new_warehouse, landing_dir, ["sellers"])
    assert run.state == "FAILED" and hidden in run.error_message
    assert (
        "_SUCCESS" not in run.error_message
        and new_warehouse.read("raw_sellers").count() == 1
    )


def test_flat_directory_is_loaded_by_filename_pattern(new_warehouse, tmp_path):
    def run_load():
        return collect_rows(load_named_files(new_warehouse, landing_dir, dialect))

    dialect = landing.CsvDialect(
        file_names={"sellers": "shops.csv", "payments": "paid_*.csv"}
    )
    for name in ("shops.csv", "shops_old.csv"):
        landing_dir = write_landing_file(tmp_path / "flat", name, "s1,1,são,", "broken")
    with pytest.raises(FileNotFoundError, match="any feed"):
        ingest(new_warehouse, landing_dir)
    assert run_load() == [
        ("raw_payments", "missing", 0, 0, 0, 0),
        ("raw_sellers", "loaded", 1, 1, 1, 6),
    ]
    assert collect_rows(new_warehouse.run_log.read(), "state") == [
        ("SKIPPED",),
        ("SUCCEEDED",),
    ]
    write_landing_file(tmp_path / "flat", "paid_1.csv")
    assert run_load() == [
        ("raw_payments", "loaded", 0, 0, 0, 0),
        ("raw_sellers", "already_loaded", 0, 0, 1, 6),
    ]


def test_listed_paths_are_relative_to_landing_dir(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    paths = [".empty", "_archive/c.csv", "misc/100% a+b.csv", "sellers/2024/março.csv"]
    for path in paths:
        write_landing_file(landing_dir, path)
        os.truncate(landing_dir / path, 0 if path == ".empty" else 5)
        os.utime(landing_dir / path, (86400, 86400))
    expected = [
        (path, (landing_dir / path).stat().st_size, datetime(1970, 1, 2))
        for path in paths
    ]
    assert collect_rows(landing.list_files(spark, str(landing_dir))) == expected


def test_each_file_is_loaded_once(new_warehouse, tmp_path):
    def run_ingest(day):
        runs = ingest(new_warehouse, str(landing_dir), load_time=datetime(2024, 1, day))
        assert {run.state for run in runs} == {"SUCCEEDED"}
        return sum(run.rows_loaded for run in runs)

    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "sellers/a.csv", "s1,1,a,", "broken")
    write_landing_file(landing_dir, "misc/ignored.csv", "s9,1,a,b")
    assert [run_ingest(1), run_ingest(2)] == [1, 0]

    write_landing_file(landing_dir, "sellers/old [copy] 100%.csv", "s1,1,a,")
    os.utime(landing_dir / "sellers/old [copy] 100%.csv", (86400, 86400))
    write_landing_file(landing_dir, "payments/a.csv", "o1,1,voucher,1,5.00")
    write_landing_file(landing_dir, "orders/only_a_header.csv")
    assert run_ingest(3) == 2
    assert collect_rows(summarize_loaded_files(new_warehouse)) == [
        ("payments/a.csv", "raw_payments", 1, 0),
        ("sellers/a.csv", "raw_sellers", 1, 1),
        ("sellers/old [copy] 100%.csv", "raw_sellers", 1, 1),
    ]
    load_timestamps = collect_rows(new_warehouse.read("raw_sellers"), LOAD_TS)
    assert load_timestamps == [(datetime(2024, 1, 1),), (datetime(2024, 1, 3),)]


def test_streaming_query_picks_up_new_files(new_warehouse, tmp_path):
    landing_dir = write_landing_file(tmp_path / "landing", "sellers/a.csv", "s1,1,a,b")
    write_landing_file(tmp_path / "upload", "sellers/b.csv", "s2,1,a,b")
    query = FeedLoader(new_warehouse, landing_dir, "sellers").watch("100 milliseconds")
    try:
        query.processAllAvailable()
        os.link(tmp_path / "upload/sellers/b.csv", f"{landing_dir}/sellers/b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(new_warehouse.read("raw_sellers"), "seller_id") == [
        ("s1",),
        ("s2",),
    ]


def test_missing_landing_dir_raises(new_warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest(new_warehouse, str(tmp_path / "nowhere"))
