"""Small marketplace datasets for tests. All rows are synthetic; malformed ones are intentional."""

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas

TABLES = {
    **schemas.BRONZE,
    "task_runs": schemas.TASK_RUNS,
    "landing_records": schemas.LANDING_RECORDS,
}
FIRST_LOAD = datetime(2024, 1, 1, 1)
# The current time assumed by the SQL definitions, keyed by query parameter name.
LAST_RUN = datetime(2025, 1, 1, 2)
CURRENT_TIME_ARGS = {
    **dict.fromkeys(["as_of", "later"], LAST_RUN.date()),
    **dict.fromkeys(["now", "run_time"], LAST_RUN),
}


def row(day: float = 0, **fields) -> dict:
    """Build a bronze row loaded ``day`` days after ``FIRST_LOAD``. Omitted fields are null."""
    return {**fields, schemas.LOAD_TS: FIRST_LOAD + timedelta(days=day)}


def order(
    order_id, customer_id="c1", bought="2024-01-01", status="delivered", **fields
) -> dict:
    return row(
        order_id=order_id,
        customer_id=customer_id,
        order_status=status,
        order_purchase_timestamp=f"{bought} 10:00:00",
        **fields,
    )


def line(
    order_id, price="10.00", product_id="p1", seller_id="s1", freight="0", **fields
) -> dict:
    ids = {"order_id": order_id, "product_id": product_id, "seller_id": seller_id}
    return row(price=price, freight_value=freight, **ids, **fields)


def customer(customer_id, city, state="sp", **fields) -> dict:
    return row(
        customer_id=customer_id, customer_city=city, customer_state=state, **fields
    )


def review(review_id, order_id, score, message=None, **fields) -> dict:
    ids = {"review_id": review_id, "order_id": order_id}
    return row(review_score=str(score), review_comment_message=message, **ids, **fields)


def write_bronze(folder: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each given bronze table. Missing tables are created empty."""
    for name, schema in TABLES.items():
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_bronze(folder: str) -> dict[str, list[dict]]:
    """Return the rows of each bronze table in ``folder``, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in schemas.BRONZE
    }


def write_landing_file(folder: Path, file_path: str, *records: str) -> str:
    """Write a CSV file with its feed's header into a landing folder, and return that folder."""
    header = ",".join(
        schemas.FEED_COLUMNS.get(file_path.partition("/")[0], ["unknown"])
    )
    path = folder / file_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{record}\n" for record in (header, *records)).encode())
    return str(folder)


# Five customers and six orders: small enough to calculate every report by hand.
SAMPLE_SHOP = {
    "orders": [
        'o1,c1," Delivered ",2018-06-01 10:00:00,,,2018-06-11 12:00:00,2018-06-10 00:00:00',
        "o2,c2,delivered,2018-06-01 23:59:59,,,2018-06-08 00:00:00,2018-06-10 00:00:00",
        "o3,c2,shipped,2018-03-01 08:00:00,,,,2018-03-20 00:00:00",
        "o4,c3,delivered,2018-04-02 09:00:00,,,2018-04-10 00:00:00,2018-04-10 00:00:00",
        "o5,c4,canceled,2017-06-30 12:00:00,,,,2017-07-20 00:00:00",
        "o6,c5,delivered,2017-07-01 12:00:00,,,2017-07-10 06:00:00,2017-07-10 00:00:00",
        ",c1,delivered,2018-06-01 10:00:00,,,,",
        "o7,c1",
    ],
    "order_items": [
        "o1,1,p1,s1,,300.00,20.00",
        "o1,2,p2,s1,,170.00,10.00",
        "o2,1,p1,s2,,100.00,10.00",
        "o3,1,p2,s2,,50.00,5.00",
        "o4,1,p3,s2,,40.00,4.00",
        "o4,2,p3,s2,,0.00,4.00",
        "o5,1,p1,s9,,80.00,8.00",
        "o6,1,p2,s1,,60.00,",
    ],
    "customers": [
        'c1,u1,01001," são paulo ",sp',
        "c2,u2,20010,rio de janeiro,rj",
        "c3,u3,30110,belo horizonte,mg",
        "c4,u4,40020,salvador,ba",
        "c5,u5,80010,curitiba,pr",
        "c5,u5,80010,curitiba,pr",
    ],
    "products": [
        "p1,beleza,,,,500,10,20,30",
        "p2,sem_traducao,,,,250,1.5,2.5,3.5",
        "p3,,,,,100,10,,10",
    ],
    "payments": [
        "o1,1,credit_card,4,450.00",
        "o1,2,voucher,1,30.00",
        "o1,3,voucher,1,20.00",
        "o2,1,credit_card,1,110.00",
        "o3,1,boleto,1,55.00",
        ",1,boleto,1,9.00",
    ],
    "reviews": [
        'r1,o1,5,,"bom, ""ótimo""\nchegou",2018-06-12 00:00:00,',
        'r2,o1,2,,"  ",2018-06-13 00:00:00,',
        "r3,o2,4,título,,2018-06-09 00:00:00,",
        "r3,o2,4,título,,2018-06-09 00:00:00,",
        ",o4,1,,,2018-04-11 00:00:00,",
    ],
    "sellers": ["s1,13010,campinas,SP", "s2,88010,florianopolis,SC"],
    "category_translation": ["beleza,beauty"],
}


def write_sample_shop(folder: Path) -> str:
    """Write the ``SAMPLE_SHOP`` feeds into a landing folder as CSV files."""
    for feed, records in SAMPLE_SHOP.items():
        write_landing_file(folder, f"{feed}/first.csv", *records)
    return str(folder)


def _ids(prefix: str, count: int) -> list[str | None]:
    """Return one hot key, IDs that sort differently in UTF-16 and by code point, and plain IDs."""
    edge_ids = [None, "", "～", "\U0001f600"]
    return (
        [f"{prefix}0"] * (count // 4)
        + edge_ids
        + [f"{prefix}{i}" for i in range(count)]
    )


_DAYS = [datetime(2023, 11, 5) + timedelta(days=17 * step) for step in range(27)]
_LOADS = [
    day + timedelta(hours=hour, microseconds=1500)
    for day in _DAYS[::2]
    for hour in (1, 9)
]
_LOADS += [datetime(2024, 7, 1), datetime(2024, 12, 31, 2), datetime(2025, 1, 1, 1)]
_TIMES = [str(day + timedelta(hours=hour)) for day in _DAYS for hour in (0, 1.5)]
_TIMES += [
    "2024-03-10 02:30:00",
    "2024-07-01 00:00:00",
    "2024-12-31 23:59:59",
    None,
    None,
    "",
]
_TIMES += [
    "2024-02-30 00:00:00",
    "2024-03-09",
    "2024-03-09T10:00:00",
    " 2024-03-09 10:00:00",
]
_NUMBERS = [
    "10.01",
    "10.02",
    "0.005",
    "1.005",
    "499.99",
    "250",
    " 7.5 ",
    "1e2",
    "+.5",
    "3.",
    "020",
]
_NUMBERS += ["0", "-4.115", None, "NaN", "12,90", "1e999"]
_WHOLE_NUMBERS = [
    "1",
    "1",
    "2",
    "3",
    "4",
    "5",
    "01",
    " 2",
    "0",
    "-1",
    "10",
    None,
    "3x",
    "1.0",
]
_CITIES = ["são paulo", " São Paulo ", "sao paulo", "recife", "", None]
_STATES = ["sp", "sp", " SP", "pe", None]
_CATEGORIES = ["beleza", "Beleza", "casa", "livros", "jardim", "", None]
# Each column is sampled from the first entry whose key is a suffix of the column name.
_VALUES_BY_SUFFIX = {
    "order_id": _ids("o", 120),
    "customer_id": _ids("c", 40),
    # Links are sparse so accounts form several components. Person IDs overlap with account IDs.
    "customer_unique_id": [None] * 400 + _ids("c", 400)[90:],
    "product_id": _ids("p", 24),
    "seller_id": _ids("s", 8),
    "review_id": _ids("r", 90),
    "order_status": ["delivered"] * 6
    + [" Delivered ", "delivered\t", "shipped", "canceled", None],
    "payment_type": ["credit_card", "CREDIT_CARD", "voucher", " voucher", "", None],
    "message": [
        None,
        "",
        "  ",
        "\n",
        "bom produto",
        "não chegou",
        "veio quebrado, não gostei",
    ],
    "english": ["beauty", "home", "books", None],
    "category_name": _CATEGORIES,
    "city": _CITIES,
    "state": _STATES,
    ("timestamp", "_at", "date"): _TIMES,
    ("price", "value", "_g", "_cm"): _NUMBERS,
    "": _WHOLE_NUMBERS,
}
_SIZES = {
    "orders": 220,
    "order_items": 400,
    "customers": 200,
    "payments": 150,
    "reviews": 200,
}
_SIZES |= {"products": 45, "sellers": 20, "category_translation": 6}


def generate_edge_case_shop(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with many nulls, ties, duplicates and hot keys."""
    choice = random.Random(seed).choice

    def generate_bronze_row(columns: tuple[str, ...]) -> dict:
        pools = _VALUES_BY_SUFFIX.items()
        values = (
            next(pool for suffix, pool in pools if name.endswith(suffix))
            for name in columns
        )
        return {
            **dict(zip(columns, map(choice, values))),
            schemas.LOAD_TS: choice(_LOADS),
        }

    tables = {}
    for feed, columns in schemas.FEED_COLUMNS.items():
        rows = [generate_bronze_row(columns) for _ in range(_SIZES[feed])]
        tables[schemas.bronze_name(feed)] = rows + rows[::9]
    tasks = ["t_fact_orders", "t_fact_items", "root_task"]
    states = ["SUCCEEDED", "FAILED"]
    runs = [(choice(tasks), choice(states)) for _ in range(20)] + [
        ("t_dim_products", "FAILED")
    ] * 2
    tables["task_runs"] = [
        {"name": name, "state": state, "scheduled_time": choice(_LOADS)}
        for name, state in runs
    ]
    header = ",".join(schemas.FEED_COLUMNS["sellers"])
    records = [
        header,
        "s1,1,a,b",
        "",
        " ",
        's2,"1,2","a ""b"",\nc",d',
        "s3,1",
        "s3,1",
        "s4,,,,",
    ]
    files = {
        f"{folder}/{day}.csv": records
        for folder in ("sellers", "misc")
        for day in (1, 2)
    }
    files |= {
        "payments/1.csv": records[:-1],
        "sellers/3.csv": [header],
        "sellers/4.csv": [header],
    }
    tables["landing_records"] = [
        {
            "file_path": path,
            "record_no": record_no,
            "record_text": text,
            "landed_at": FIRST_LOAD,
        }
        for path, file_records in files.items()
        for record_no, text in enumerate(file_records, start=1)
    ]
    return tables
