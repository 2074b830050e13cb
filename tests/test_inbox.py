"""Tests for ingesting files with schema drift. All files are synthetic."""

import os

from tallyhouse.jobs.inbox import (
    ingest_inbox,
    profile_loaded_columns,
    get_quarantined_files,
)
from tallyhouse.schemas import FEED_COLUMNS, LANDING_RECORDS
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.shops import FIRST_LOAD

HEADER = ",".join(FEED_COLUMNS["sellers"])


def test_maps_columns_by_name_and_quarantines_duplicate_files_and_invalid_headers(
    spark, tmp_path
):
    def write_inbox_file(path, *records):
        file = tmp_path / "inbox" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{record}\n" for record in records))
        os.utime(file, (2e9, 2e9))

    write_inbox_file("sellers/a.csv", HEADER, "s1,1,a,x", "s2,2,NULL,y", "short")
    drifted_header = (
        '\ufeff" Seller_State ","obs, x",seller_id,seller_city,seller_zip_code_prefix'
    )
    write_inbox_file(
        "sellers/b [1].csv",
        drifted_header,
        'z,"1,2",s3,"two\n""lines""",3',
        "s4,4,four,fields",
    )
    write_inbox_file(
        "sellers/c.csv", HEADER, '"short"', '"s2","2","NULL","y"', "s1,1,a,x"
    )
    write_inbox_file("sellers/d.csv", HEADER, "s5,5,e,v")
    write_inbox_file("sellers/e.csv", f"{HEADER},seller_id", "s6,6,f,w,s6")
    write_inbox_file("sellers/f.csv", HEADER.replace("city", "town"), "s7,7,g,u")
    write_inbox_file("sellers/g.csv", "s8,8,h,t")
    write_inbox_file("sellers/h.csv")
    write_inbox_file("loose.csv", HEADER, "s9,9,i,s")
    old_records = [(1, HEADER), (2, "s5,5,e,v")]
    archived_rows = [("sellers/old.csv", *record, FIRST_LOAD) for record in old_records]
    archive_df = spark.createDataFrame(archived_rows, LANDING_RECORDS)
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"))
    ingest_inbox(warehouse, str(tmp_path / "inbox"), archive_df)

    write_inbox_file("sellers/0.csv", HEADER, "s1,1,a,x", "s2,2,NULL,y", "short")
    write_inbox_file("sellers/1.csv", HEADER, "s1,1,a,x", "s1,1,a,x")
    ingest_inbox(warehouse, str(tmp_path / "inbox"), archive_df)
    assert collect_rows(warehouse.read("raw_sellers"), *FEED_COLUMNS["sellers"]) == [
        *[("s1", "1", "a", "x")] * 3,
        ("s2", "2", None, "y"),
        ("s3", "3", 'two\n"lines"', "z"),
    ]
    assert collect_rows(get_quarantined_files(warehouse)) == [
        ("loose.csv", "unknown_feed", None),
        ("sellers/0.csv", "repeat", "sellers/a.csv"),
        ("sellers/c.csv", "repeat", "sellers/a.csv"),
        ("sellers/d.csv", "repeat", "sellers/old.csv"),
        ("sellers/e.csv", "column_given_twice", None),
        ("sellers/f.csv", "column_missing", None),
        ("sellers/g.csv", "no_header", None),
        ("sellers/h.csv", "empty_or_hidden", None),
    ]
    profile = collect_rows(profile_loaded_columns(warehouse))
    assert ("sellers/a.csv", "seller_city", "raw_sellers", 2, 1, 1, "a") in profile
