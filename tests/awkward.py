"""Synthetic edge-case source rows: deliberately malformed values, sampled from small pools to force collisions."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from starloom import schemas

IDS = [None, -5, 0, 2**63 - 1, *range(1, 25)]
CUSTOMER_NUMBERS = [
    None,
    "",
    "K1",
    "k1",
    "K1 ",
    "NASK2",
    *[f"K{number}" for number in range(2, 14)],
]
NAMES = [
    None,
    "",
    " ",
    "Ana",
    " Ana\u00a0",
    "ANNA",
    "Änn",
    "\x1fBo\u3000",
    'B"o,\nb\\',
    "NA",
    "Ａ",
    "\U0001d400",
]
CODES = [
    None,
    "",
    "M",
    "m ",
    "\tF",
    "S",
    "s",
    "R",
    "T\u2003",
    "Male",
    "FEMALE",
    "n/a",
    "X",
]
TEXT_DATES = [
    *[
        None,
        "",
        "2025",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "2023-02-29",
        "２０２４-01-05",
    ],
    *["1500-02-28", "2000-02-29", "2026-01-01", "2026-01-02", "9999-12-31"],
    *["2024-01-05", "2024-01-06", "2024-02-29"] * 4,
]
INTEGER_DATES = [
    *[
        None,
        0,
        -20240105,
        2024015,
        202401055,
        20230229,
        20241301,
        20240100,
        20240431,
        20211230,
        20260101,
    ],
    *[20240105, 20240106, 20240229, 20240301, 20250228, 20251231] * 3,
]
PRODUCT_KEYS = [
    *[None, "", "AA", "AA-BB-"],
    *["AA-BB-P1", "aa-bb-P1", "AA-CC-P1", "AA-BB-p1", "ZZ-ZZ-P2", "\U0001d400A-BB-P3"],
]
AMOUNTS = [
    None,
    *map(
        Decimal, ["0", "-0.01", "0.05", "-5", "10", "10", "10", "50", "100", "9999.99"]
    ),
]

VALUE_POOLS = {
    "cst_id": IDS,
    "cst_key": CUSTOMER_NUMBERS,
    "cst_firstname": NAMES,
    "cst_lastname": NAMES,
    "cst_marital_status": CODES,
    "cst_gndr": CODES,
    "cst_create_date": TEXT_DATES,
    "cid": [*CUSTOMER_NUMBERS, "NAS", "NASK3", "NASNASK2", "nasK4", "K-5", "K–6", "-"],
    "bdate": TEXT_DATES,
    "gen": CODES,
    "cntry": [
        None,
        "",
        "\u2028",
        "DE",
        " DE\r",
        "de",
        "US",
        "USA ",
        "n/a",
        "Österreich",
    ],
    "prd_id": [None, *range(1, 12)],
    "prd_key": PRODUCT_KEYS,
    "prd_nm": NAMES[:5],
    "prd_cost": AMOUNTS,
    "prd_line": CODES,
    "prd_start_dt": TEXT_DATES,
    "prd_end_dt": TEXT_DATES,
    "id": [None, "", "AA_BB", "AA_CC", "aa_bb"],
    "cat": [None, "", "Tents", "tents"],
    "subcat": [None, "Domes"],
    "maintenance": [None, "Yes", "No"],
    "sls_ord_num": [None, "", "o1", "O1 ", *[f"O{number}" for number in range(30)]],
    "sls_prd_key": [None, "", "P1", "P1", "p1", "P1 ", "P2", "P3", "P9"],
    "sls_cust_id": [*IDS, 97, 98, 99],
    "sls_order_dt": INTEGER_DATES,
    "sls_ship_dt": INTEGER_DATES,
    "sls_due_dt": INTEGER_DATES,
    "sls_sales": AMOUNTS,
    "sls_quantity": [None, 0, 1, 1, 2, 3, -2, 1000],
    "sls_price": AMOUNTS,
}
# The feeds also contain customers missing from the extract, and values too large for the warehouse.
FEED_VALUE_POOLS = VALUE_POOLS | {
    "cst_id": [*IDS, *[97, 98] * 3],
    "cst_lastname": [*NAMES, "\U0001d400" * 50, "x" * 51],
    "sls_cust_id": [None, 1, 2, 97, 98, 99],
    "sls_ord_num": [None, "", "O1", "O2", "O" * 51],
    "sls_quantity": [*VALUE_POOLS["sls_quantity"], 2**31 - 1, -(2**31)],
}
TABLE_SIZES = {
    schemas.CUSTOMERS: 90,
    schemas.DEMOGRAPHICS: 30,
    schemas.LOCATIONS: 30,
    schemas.PRODUCTS: 40,
    schemas.CATEGORIES: 6,
    schemas.SALES: 400,
}

# Event times and delays exactly at, or one microsecond past, the thresholds of the streaming jobs.
_MICROSECOND = timedelta(microseconds=1)
RECORDED_TIMES = [
    datetime(2026, 1, 4, 23, tzinfo=UTC)
    + timedelta(days=days, minutes=minutes)
    + micros * _MICROSECOND
    for days in range(4)
    for minutes in (0, 30, 60, 90)
    for micros in (0, 1)
]
DELAYS = [
    timedelta(0),
    timedelta(hours=2),
    timedelta(hours=2) + _MICROSECOND,
    timedelta(days=9),
]

_SALES_HEADER = ",".join(schemas.SALES.columns)
DELIVERIES = [
    {
        schemas.CUSTOMERS: "",
        schemas.SALES: "\ufeff \t\r\n\n",
        schemas.LOCATIONS: "cid,cntry",
    },
    {schemas.CUSTOMERS: "cst_id,cst_key\n1,a,\n", schemas.SALES: "sls_ord_num\nA,B\n"},
    {
        schemas.CUSTOMERS: '\ufeff\n \n" CST_KEY\u00a0",Cst_Id,cst_key,,"cst_lastname"\r\n'
        '"a,""b""\r\n\n c", +17.00 ,second,x,\\\r\n\t\r\n"NA",17.5\n NA,9223372036854775808\n""\n,\n'
        '"""",-9223372036854775808,,,#N/A N/A\nk,1e3\nk,17.\nk,\t5\nk,٣',
        schemas.SALES: f"{_SALES_HEADER}\n"
        "A,P,7.0,20240105,0,-1, 10.005 ,2,-0.005\n"
        "B,P,7,20240105,,,9999999999.994,2147483647,99999999.99\n"
        "C,P,7,20240105,,,9999999999.995,1,1\n"
        'D,P,7,2147483648\nE,P,7,1,1,1,"12,50"\nF,P,7.5\nG,P,NULL,1,1,1,.5\nH,P,NaN,1,1,1,1e2\n'
        f"I,P,007,1,1,1,0.{'0' * 60}9,+3,{'0' * 50}1\nJ,P,1,1,1,1,{'9' * 50}\nK\nK\n",
    },
    {table: ",".join(table.columns) + "\n1\n" for table in schemas.SOURCES},
    {},
]


def generate_edge_case_rows(seed):
    """Generate edge-case rows, as dicts, for every table."""
    rng = random.Random(seed)

    def sample_rows(table, pools):
        return [
            {name: rng.choice(pools[name]) for name in table.columns}
            for _ in range(TABLE_SIZES[table])
        ]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    tables = {
        table: add_duplicates(sample_rows(table, VALUE_POOLS))
        for table in schemas.SOURCES
    }
    for table, feed in schemas.FEEDS.items():
        messages = []
        for msg_id, row in enumerate(
            sample_rows(table, FEED_VALUE_POOLS) + tables[table][:10]
        ):
            recorded_at = rng.choice(RECORDED_TIMES)
            sent_at = recorded_at + rng.choice(DELAYS)
            messages.append(
                {
                    "msg_id": msg_id,
                    "recorded_at": recorded_at,
                    "sent_at": sent_at,
                    **row,
                }
            )
        tables[feed] = add_duplicates(messages)

    files = []
    for number, text_by_table in enumerate(DELIVERIES, 1):
        text_by_path = {
            schemas.SOURCE_PATHS[table]: text for table, text in text_by_table.items()
        } | {"source_crm/CUST_INFO.csv": "x"}
        files += [
            {"delivery_id": -number, "file_path": path, "file_text": text}
            for path, text in text_by_path.items()
        ]
    tables[schemas.DELIVERED_FILES] = [
        {"file_id": -number, **file} for number, file in enumerate(files, 1)
    ]
    return tables
