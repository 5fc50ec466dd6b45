"""Synthetic, schema-valid edge-case data: ties, nulls, duplicates and an inconsistent star schema.

The text is intentionally corrupted. The data is skewed: one product has a third of all rows and hundreds of versions.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillhouse.schemas import REQUIRED_COLUMNS

HOT_PRODUCT = "BG1001"
PRODUCTS = [HOT_PRODUCT] * 6 + [
    "0042",
    "42",
    "a1",
    "A1",
    "é7",
    "",
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
]
DESCRIPTIONS = [
    "Mug",
    "mug",
    " Mug ",
    "Mug\t",
    "",
    "  ",
    "N/A",
    "?",
    "Checked Napkin",
    "postage",
    'Tin, 7" Tall',
    "Two\nLines",
    "Crème Jug",
    "Mug [scd2 demo update]",
]
COUNTRIES = [
    "Veskar",
    "veskar",
    "Quenmark",
    "Ürlenia",
    "",
    " ",
    "N/A",
    "all",
    "Unknown",
]
CUSTOMERS = ["N/A", "N/A", "7", "10", "9", "", "007", "200117"]
NUMBER_TEXTS = [
    "6",
    "6.0",
    " +6 ",
    "1e2",
    ".85",
    "6.",
    "0",
    "-2.5",
    "0.0004",
    "0.0005",
    "1.0005",
]
BAD_NUMBER_TEXTS = [None, "", "six", "1,000", "nan", "1.5d", "0x1A", "99999999999999"]
TIME_TEXTS = ["2022-03-05 09:07:00", "\xa02022-03-13 02:30:00\t"]
TIME_TEXTS += ["3/5/2022 9:07", "25/03/2022 09:07", "12/31/2023 23:59"]
BAD_TIME_TEXTS = [
    None,
    "",
    "2022-02-30 09:07:00",
    "2022-03-05",
    "13/13/2022 9:07",
    "soon",
]


def _random_timestamp(rng: random.Random, days: int = 700) -> datetime:
    day = datetime(2022, 1, 1) + timedelta(days=rng.randrange(0, days, 5))
    return day + rng.choice(
        [
            timedelta(0),
            timedelta(hours=11, minutes=5),
            timedelta(hours=23, microseconds=7),
        ]
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _raw_lines(rng: random.Random) -> list[dict]:
    def make_line(run_id: str, allow_invalid: bool) -> dict:
        return {
            "run_id": run_id,
            "invoiceno": rng.choice(
                ["1", " 1", "C2", "c3", "4  5", *[None, "\u2003"] * allow_invalid]
            ),
            "stockcode": rng.choice(
                [*filter(None, PRODUCTS), " P1\xa0", *[None] * allow_invalid]
            ),
            "description": rng.choice([*DESCRIPTIONS, None, "BAKER'S  3d\u2003café"]),
            "quantity": rng.choice(NUMBER_TEXTS * 4 + BAD_NUMBER_TEXTS),
            "invoicedate": rng.choice(TIME_TEXTS + BAD_TIME_TEXTS * allow_invalid),
            "unitprice": rng.choice(NUMBER_TEXTS * 4 + BAD_NUMBER_TEXTS),
            "customerid": rng.choice(
                [
                    *CUSTOMERS,
                    None,
                    "007.0",
                    "7.5",
                    "-3",
                    "1e3",
                    "guest",
                    "9223372036854775808",
                ]
            ),
            "country": rng.choice(
                [
                    *COUNTRIES,
                    None,
                    "xb",
                    " XXB",
                    "901",
                    "Channel  ISLANDS",
                    "XU",
                    "shared",
                ]
            ),
        }

    runs = {"first": False, "second": False, "": False, "broken": True}
    return _with_duplicates(
        rng,
        [
            make_line(run_id, invalid)
            for run_id, invalid in runs.items()
            for _ in range(250)
        ],
    )


def _csv_extracts(rng: random.Random) -> list[dict]:
    values = [
        "007",
        "",
        '""',
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "é",
        "a\rb",
    ] * 6
    values += ['7"', '"open', '"a"b', ' "a"']

    def make_csv() -> str:
        header = [
            rng.choice([name, name.upper(), f" {name}\xa0", f'"{name}"'])
            for name in REQUIRED_COLUMNS
        ]
        header += rng.choice(
            [
                [],
                [],
                ["Till  No"],
                ["COUNTRY", "b", "b"],
                [""],
                ['"x,y"', "a.b"],
                ['bad"'],
            ]
        )
        rng.shuffle(header)
        header = header[: rng.choice([99, 99, 99, 99, 6])]
        lines = [
            ",".join(rng.choices(values, k=len(header) + rng.choice([0] * 8 + [1, -1])))
            for _ in range(8)
        ]
        endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
        text = rng.choice(["", "", *endings]) + "".join(
            line + rng.choice(endings) for line in [",".join(header), *lines]
        )
        return rng.choice([text, text.rstrip("\r\n")])

    contents = [
        "",
        "\r\n\n",
        ",".join(REQUIRED_COLUMNS),
        " \n",
        *(make_csv() for _ in range(60)),
    ]
    return [
        {"file_name": f"in/{index}.csv", "content": text}
        for index, text in enumerate(contents)
    ]


def _typed_line(rng: random.Random, quantities: list, prices: list[str]) -> dict:
    return {
        "invoiceno": rng.choice(
            [*map(str, range(12)), "C1", "c1", "", "SCD2DEMO-1", "scd2demo-1"]
        ),
        "stockcode": rng.choice(PRODUCTS),
        "description": rng.choice(DESCRIPTIONS),
        "quantity": rng.choice(quantities),
        "unitprice": Decimal(rng.choice(prices)),
        "invoicedate": _random_timestamp(rng),
        "customerid": rng.choice(CUSTOMERS),
        "country": rng.choice(COUNTRIES),
    }


def _cleaned_lines(rng: random.Random) -> list[dict]:
    quantities = [
        "1",
        "2",
        "6",
        "12",
        "0",
        "-1",
        "0.5",
        "1.5",
        "2.5",
        "0.501",
        "2147483647.499",
        "2147483647.5",
    ]
    prices = [
        "1.25",
        "0.85",
        "2.005",
        "3",
        "4.95",
        "0",
        "-1",
        "0.004",
        "0.005",
        "9999999999.994",
        "9999999999.995",
    ]
    return [
        _typed_line(rng, list(map(Decimal, quantities)), prices) for _ in range(801)
    ]


def staged_lines(rng: random.Random, count: int = 1200) -> list[dict]:
    """Generate staged lines with duplicates, grain collisions, late arrivals and frequent description changes."""
    quantities = [1, 2, 2, 6, 2147483647, -2147483648]
    prices = ["0.85", "1.25", "9999999999.99"]
    lines = [_typed_line(rng, quantities, prices) for _ in range(count)]
    for line in rng.sample(lines, count // 3):
        other_line = rng.choice(lines)
        changed_columns = rng.sample(
            ["description", "quantity", "unitprice", "country"], 2
        )
        lines.append(line | {name: other_line[name] for name in changed_columns})
    delays = [0] * 8 + [-1, 40, 200]
    return [
        line | {"arrived_at": line["invoicedate"] + timedelta(days=rng.choice(delays))}
        for line in _with_duplicates(rng, lines)
    ]


def inconsistent_versions(rng: random.Random, hot_versions: int = 200) -> list[dict]:
    """Generate SCD2 versions with gaps, overlaps, empty and inverted periods, and any number of current rows."""
    starts = {(HOT_PRODUCT, _random_timestamp(rng)) for _ in range(hot_versions)}
    starts |= {
        (product, _random_timestamp(rng))
        for product in PRODUCTS
        for _ in range(rng.randrange(6))
    }
    return [
        {
            "product_key": key,
            "stockcode": product,
            "description": rng.choice(DESCRIPTIONS),
            "effective_from": start,
            "effective_to": rng.choice(
                [None, start, _random_timestamp(rng), *[start + timedelta(days=10)] * 3]
            ),
            "is_current": rng.random() < 0.35,
        }
        for key, (product, start) in zip(
            rng.sample(range(1, 400), len(starts)), sorted(starts)
        )
    ]


def _facts(rng: random.Random, lines: list[dict]) -> list[dict]:
    sales = {
        (
            line["invoiceno"],
            line["stockcode"],
            line["customerid"],
            line["invoicedate"],
        ): line
        for line in lines
    }
    return [
        line
        | {
            name: rng.randrange(1, 12)
            for name in ("date_key", "customer_key", "country_key", "invoice_key")
        }
        | {
            "sales_key": 3 * index,
            "product_key": rng.randrange(1, 400),
            "line_count": rng.choice([1, None]),
        }
        | {
            "line_amount": rng.choice(
                [None, Decimal(0), Decimal("2.50"), Decimal("-2.50"), Decimal("10.01")]
            )
        }
        | rng.choice(
            [{}, {}, {}, {"quantity": None}, {"unitprice": None}, {"quantity": 5}]
        )
        for index, line in enumerate(sales.values())
    ]


def _load_runs(rng: random.Random) -> list[dict]:
    def make_run(run_id: str) -> dict:
        started = _random_timestamp(rng, 100)
        return {
            "run_id": run_id,
            "load_mode": rng.choice(["full", "incremental"]),
            "status": rng.choice(["SUCCESS", "SUCCESS", "FAILED", "RUNNING"]),
            "watermark_start": rng.choice([None, _random_timestamp(rng, 10)]),
            "watermark_end": rng.choice(
                [None, _random_timestamp(rng, 10), _random_timestamp(rng)]
            ),
            "started_at": started,
            "finished_at": rng.choice(
                [
                    None,
                    started,
                    started - timedelta(seconds=1.5),
                    _random_timestamp(rng, 100),
                ]
            ),
        }

    return [make_run(run_id) for run_id in ["first", "broken", *map(str, range(150))]]


def _dimension(key_column: str, member_column: str, members: list) -> list[dict]:
    return [
        {key_column: key, member_column: value}
        for key, value in enumerate(dict.fromkeys(members), 2)
    ]


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table in a data folder."""
    rng = random.Random(seed)
    staged = staged_lines(rng)
    country_codes = [
        ("XC", "XXC", "902", "Quenmark", None, "Shared"),
        ("XB", "XXB", "901", "Veskar", "Republic of Veskar", "shared"),
        ("XU", "XXU", "999", "Unspecified", None, None),
    ]
    code_fields = (
        "alpha2",
        "alpha3",
        "numeric_code",
        "country_name",
        "official_name",
        "common_name",
    )
    return {
        "raw_lines": _raw_lines(rng),
        "csv_extracts": _csv_extracts(rng),
        "country_codes": [dict(zip(code_fields, row)) for row in country_codes],
        "cleaned_lines": _cleaned_lines(rng),
        "staged_lines": staged,
        "fact_sales": _facts(rng, rng.sample(staged, 700) + staged_lines(rng, 60)),
        "dim_product": inconsistent_versions(rng),
        "dim_customer": _dimension("customer_key", "customerid", CUSTOMERS[:-1]),
        "dim_country": _dimension("country_key", "country", COUNTRIES[:-1]),
        "dim_invoice": _dimension(
            "invoice_key", "invoiceno", [*map(str, range(10)), "", "retired"]
        ),
        "dim_date": _dimension(
            "date_key", "full_date", [_random_timestamp(rng).date() for _ in range(200)]
        ),
        "load_runs": _load_runs(rng),
    }


def repairable_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Like ``edge_case_tables``, but versions and facts all come from the source, so a load can repair them."""
    rng = random.Random(seed)
    tables = edge_case_tables(seed)
    lines = sorted(
        tables["staged_lines"], key=lambda line: line["invoicedate"], reverse=True
    )
    first_sale_times = {line["stockcode"]: line["invoicedate"] for line in lines}
    versions = [
        version | {"stockcode": product, "effective_from": start}
        for version, (product, start) in zip(
            tables["dim_product"], first_sale_times.items()
        )
    ]
    return tables | {
        "dim_product": versions[1:],
        "fact_sales": _facts(rng, rng.sample(lines, 700)),
    }
