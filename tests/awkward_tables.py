"""Small test tables sampled from pools of edge-case values. All names, addresses and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "default_value",
    "Rug",
    "rug",
    "Rug ",
    " two  gaps ",
    "d'ORI-vel Ana",
    "a,b",
    'say "hi"',
    "back\\slash",
    "line\nbreak",
    "cr\r\nlf\r",
    "\ttab\xa0name\t",
    "Straße Süd",
    "📘 Blue book",
    "ｚ wide",
]
INTEGERS = [
    None,
    -(2**31),
    -7,
    -2,
    -1,
    0,
    1,
    2,
    3,
    7,
    23,
    24,
    99,
    100,
    180,
    200,
    400,
    1000,
    1001,
    2**31 - 1,
]
QUANTITIES = [None, -7, -2, -1, 0, 1, 2, 3, 3, 4, 100]
FLOATS = [None, nan, inf, -inf, 0.0, -0.0, -2.5, 0.1, 1.0, 1.0, 3.75, 800.0]
DATES = [
    None,
    "",
    "soon",
    "2023-02-29",
    "2024-02-29",
    "2024-03-10 02:30:00",
    "2025-01-01",
    "2022-12-31 23:59:59",
    "2022-01-01 24:00:00",
    "2022-01-01 10:00:60",
    " 2022-01-01",
    "2022-01-01\n",
    "2022-1-1",
    "2022-01-01T10:00:00",
    "0000-01-01",
    "0002-01-01",
    "1582-10-10",
    "9998-12-31",
]
AMOUNTS = [
    None,
    *map(
        Decimal, ["-5", "0", "0.01", "0.10", "10", "10", "25.50", "99.99", "100", "250"]
    ),
]
HUGE_AMOUNT = Decimal("9999999999999999.99")
NUMBER_FIELDS = [
    "1",
    "2",
    "+3",
    "-4",
    "007",
    '"5"',
    "",
    "NA",
    "N/A",
    "NaN",
    "NULL",
    '"null"',
    '""',
]
MALFORMED_NUMBER_FIELDS = [
    " 1",
    "1.0",
    "1e3",
    ".5",
    "two",
    "3000000000",
    "9" * 20,
    "٣",
    "1L",
    '"1,250"',
    "na",
]
PRODUCT_FIELDS = [
    "Rug",
    '"Rug"',
    "Rug ",
    '"Rug, large"',
    '"12"" Pan"',
    '""""',
    "",
    '"NA"',
    "default_value",
    "é📘",
]
MALFORMED_LINES = [
    "",
    " ",
    "1,2,Rug,3",
    "1,2,Rug,3,4,5",
    '1,2,"Rug,3,4',
    '1,2,12" Pan,3,4',
    '1,2,"a"b,3,4',
    "1;2;Rug;3;4",
]
HEADER = "order_id,customer_id,product,quantity,price"

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "text": pa.string(),
    "real": pa.float64(),
    "flag": pa.bool_(),
    "money": pa.decimal128(18, 2),
    "time": pa.timestamp("us"),
    "ints": pa.list_(pa.int32()),
    "reals": pa.list_(pa.float32()),
}


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all tables to ``folder``. Large tables are skewed, with about a third of their rows on one key."""
    rng = random.Random(seed)
    choice = rng.choice

    def write_table(
        table_name: str,
        schema_spec: str,
        rows: list[tuple],
        add_duplicates: bool = False,
    ) -> None:
        schema = pa.schema(
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema_spec.split(","))
        )
        rows = (
            rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 5
            if add_duplicates
            else rows
        )
        rng.shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )

    def sample_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def generate_timestamps() -> tuple[datetime, datetime]:
        made_at = datetime(
            2024,
            choice([1, 3, 3, 6, 7, 11]),
            choice([1, 3, 10]),
            choice([0, 2, 23]),
            choice([0, 30]),
        )
        made_at += timedelta(microseconds=choice([0, 0, 1, 900_000]))
        return made_at, made_at + timedelta(
            seconds=choice([-5, 0, 0.2, 59, 3_600, 1_700_000])
        )

    def generate_order_line(is_clean_file: bool) -> str:
        if not is_clean_file and rng.random() < 0.2:
            return choice([*MALFORMED_LINES, HEADER, "1,2," + '"x""' * 5_000 + ",3,4"])
        numbers = (
            NUMBER_FIELDS
            if is_clean_file or rng.random() < 0.5
            else NUMBER_FIELDS + MALFORMED_NUMBER_FIELDS
        )
        return ",".join(
            [
                choice(numbers),
                choice(numbers),
                choice(PRODUCT_FIELDS),
                choice(numbers),
                choice(numbers),
            ]
        )

    def generate_ratings() -> list | None:
        return choice(
            [
                None,
                [],
                [2],
                [None],
                rng.choices(
                    [None, -1, 0, 1, 2, 2, 3, 5, 2**31 - 1], k=choice([2, 3, 9])
                ),
            ]
        )

    customer_ids = [*range(1, 25), None]
    account_ids = list(range(1, 15))
    names = [*TEXTS, "n" * 51, "📘" * 50 + "  "]
    usernames = [
        "shared",
        None,
        "",
        "Ann",
        "ann",
        "ann ",
        *(f"reader{i}" for i in range(25)),
    ]
    emails = [None, "", *(f"mail{i}@mail.example" for i in range(30))]
    words = [
        "The",
        "the",
        "other",
        "und",
        "und,",
        "Und",
        "rund",
        "erere",
        "a",
        "📘",
        " ",
        "\xa0",
        "\n",
        "\r\n",
        "\r",
    ]

    write_table(
        "shop_customers",
        "customer_id long, customer_name text, age int, city text",
        [
            (choice(range(1, 30)), choice(names), choice(INTEGERS), choice(TEXTS))
            for _ in range(60)
        ],
        add_duplicates=True,
    )
    write_table(
        "shop_products",
        "product_id long, product_name text, category text, price int",
        [
            (
                i,
                choice([*TEXTS, "unsold"]),
                choice([None, "Bath", "Den"]),
                choice(INTEGERS),
            )
            for i in range(20)
        ],
        add_duplicates=True,
    )
    write_table(
        "shop_orders",
        "order_id long, customer_id long, product text, quantity int, price int",
        [
            (
                choice([i, i, 7, 10**15 + i]),
                sample_skewed(customer_ids),
                choice(TEXTS),
                choice(QUANTITIES),
                choice(INTEGERS),
            )
            for i in range(300)
        ],
        add_duplicates=True,
    )
    write_table(
        "order_file_lines",
        "file_name text, line_no long, line_text text",
        [
            (
                file_name,
                line_no,
                generate_order_line("clean" in file_name) if line_no else HEADER,
            )
            for file_name, num_lines in {
                "clean.csv": 60,
                "clean é+%.csv": 9,
                "header.csv": 1,
                "bad.csv": 120,
                "007": 4,
            }.items()
            for line_no in range(num_lines)
        ],
    )
    findings = [
        None,
        "",
        "0",
        "1",
        " -2\t",
        "2.0",
        "flat",
        "rising",
        "ｚ",
        "📘",
        "3000000000",
    ]
    flags = [None, True, False]
    small_ints = [None, 0, 1, 2, 3]
    write_table(
        "heart_exams",
        "exam_id long, age int, sex text, site text, cp text, trestbps int, chol int, fbs flag, restecg text, "
        "thalch int, exang flag, oldpeak real, slope text, ca int, thal text, num int",
        [
            (
                i,
                choice(QUANTITIES),
                choice(["F", "M", "m", None]),
                choice([None, "", "North", "South"]),
                choice(TEXTS),
                120,
                choice(INTEGERS[2:-1]),
                choice(flags),
                "clear",
                choice([None, 100, 139, 140]),
                choice(flags),
                choice([*FLOATS, 3e9]),
                choice(findings),
                choice(small_ints),
                choice(findings),
                choice([None, 0, 0, 1, 4, -1]),
            )
            for i in range(200)
        ],
    )
    write_table(
        "numeric_samples",
        "sample_id long, feature1 real, feature2 real, feature3 real, target int",
        [
            (
                i,
                choice(FLOATS),
                choice(FLOATS),
                choice(FLOATS),
                choice([None, 0, 0, 1, 1, 2]),
            )
            for i in range(300)
        ],
    )
    write_table(
        "mixed_samples",
        "sample_id long, col1 real, col2 text, col3 int, col4 real, data_col text, target text",
        [
            (
                i,
                choice(FLOATS),
                choice(TEXTS),
                None,
                choice([None, 0.1]),
                choice(DATES),
                choice(["positive", "Positive", None]),
            )
            for i in range(200)
        ],
    )
    write_table(
        "bank_accounts",
        "account_id long, account_type text, opening money, overdraft money",
        [
            (
                account_id,
                choice(["checking", "savings"]),
                choice(AMOUNTS[1:]),
                choice(AMOUNTS),
            )
            for account_id in range(13)
        ],
    )
    kinds = [
        "deposit",
        "deposit",
        "withdrawal",
        "withdrawal",
        "withdrawal",
        "transfer",
        "transfer",
        "DEPOSIT",
        None,
    ]
    write_table(
        "bank_transactions",
        "txn_id long, account_id long, kind text, amount money, to_account long, made_at time, received_at time",
        [
            (
                i,
                sample_skewed(account_ids),
                choice(kinds),
                choice(AMOUNTS),
                sample_skewed([*account_ids, None]),
                *generate_timestamps(),
            )
            for i in range(600)
        ]
        + [
            (-i, 5, "deposit", HUGE_AMOUNT, None, *generate_timestamps())
            for i in range(1, 13)
        ],
        add_duplicates=True,
    )
    write_table(
        "library_users",
        "user_id long, username text, email text",
        [(3 * i, sample_skewed(usernames[:20]), choice(emails)) for i in range(150)],
    )
    kinds = [
        "add",
        "add",
        "add",
        "get",
        "get",
        "get",
        "update",
        "update",
        "delete",
        "UPDATE",
        None,
    ]
    write_table(
        "user_requests",
        "request_id long, kind text, username text, email text, made_at time, received_at time",
        [
            (
                i,
                choice(kinds),
                sample_skewed(usernames),
                choice(emails),
                *generate_timestamps(),
            )
            for i in range(400)
        ],
        add_duplicates=True,
    )
    write_table(
        "library_books",
        "book_id long, title text, author text, isbn text, ratings ints",
        [
            (
                i,
                choice([*TEXTS, "long " * 8_000]),
                choice(TEXTS),
                choice(TEXTS),
                generate_ratings(),
            )
            for i in range(120)
        ],
    )
    write_table(
        "documents",
        "doc_id long, text text, lang text, source text",
        [(0, None, "xx", "none"), (1, "line\n" * 130, "xx", "long")]
        + [
            (
                i,
                "".join(rng.choices(words, k=i % 9)),
                choice([None, "de", "en"]),
                choice(TEXTS),
            )
            for i in range(2, 150)
        ],
    )
    write_table(
        "embeddings",
        "vec_id long, embedding reals",
        [(-1, None)]
        + [
            (length, rng.choices([None, nan, 0.5, -2.0], k=length))
            for length in (0, 1, 7, 8, 9, 16, 21)
        ],
    )
    chunks = [
        None,
        "",
        "\r",
        "\n",
        "\r\n",
        "\ufeff",
        " a\x1c",
        "\xa0b\u2028c\x85",
        "\u200b",
        "📘\x0b",
    ]
    write_table(
        "text_file_pieces",
        "piece_id long, folder_id long, file_no int, content text",
        [
            (i, sample_skewed([*range(8)]), sample_skewed([*range(8)]), choice(chunks))
            for i in range(300)
        ]
        + [(-1, 9, 0, "\ufeff"), (-2, 9, 1, None)],
    )
    kinds, delay_days = ["deposit", "withdrawal", "withdrawal", "transfer", None], [
        -40,
        0,
        31,
        90,
        270,
    ]
    timestamps = (
        (made_at, made_at + timedelta(days=choice(delay_days)))
        for made_at, _ in iter(generate_timestamps, None)
    )
    write_table(
        "bank_late_transactions",
        "txn_id long, account_id long, kind text, amount money, to_account long, made_at time, received_at time",
        [
            (
                i,
                sample_skewed(account_ids),
                choice(kinds),
                choice(AMOUNTS),
                None,
                *next(timestamps),
            )
            for i in range(570, 680)
        ],
        add_duplicates=True,
    )
    write_table(
        "customer_file_pieces",
        "piece_id long, file_id long, content text",
        [
            (10_000 * file_id + start, file_id, text[start : start + 37])
            for file_id in range(40)
            for text in [
                generate_customer_csv(rng, 120 if file_id == 0 else rng.randrange(6))[0]
            ]
            for start in range(0, len(text), 37)
        ]
        + [(-1, 40, None), (-2, 41, "\ufeff"), (-3, 42, "\r\n\n")],
    )


def generate_customer_csv(rng: random.Random, num_rows: int) -> tuple[str, list[tuple]]:
    """Return CSV text with a random mix of line endings, and the rows it encodes."""
    line_endings = rng.choice(
        [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r", "\n\r\r\n"]]
    )
    fragments = [
        *TEXTS[1:],
        *line_endings,
        "\r",
        "\r\n",
        '"',
        "\\",
        "\0",
        "#",
        "\ufeff",
        "\uffff",
        "\x85\u2028",
        "\n1,a,2,b\n",
    ]
    quote_all = rng.random() < 0.2

    def generate_text() -> str | None:
        return (
            None
            if rng.random() < 0.15
            else "".join(rng.choices(fragments, k=rng.randrange(4)))
        )

    def format_field(value: int | str | None) -> str:
        if value is None:
            return ""
        is_unquoted = (
            not quote_all and value != "" and not set(str(value)) & set('",\r\n')
        )
        return str(value) if is_unquoted else '"' + str(value).replace('"', '""') + '"'

    rows = [
        (
            rng.choice([None, 7, 10**15]),
            generate_text(),
            rng.choice(INTEGERS),
            generate_text(),
        )
        for _ in range(num_rows)
    ]
    header = (
        "customer_id",
        "customer_name",
        "age",
        rng.choice(["address", "home\r\naddress"]),
    )
    records = "".join(
        ",".join(map(format_field, row)) + rng.choice(line_endings)
        for row in [header, *rows]
    )
    prefix = rng.choice(["", "\ufeff"]) + rng.choice(["", "", line_endings[0] * 40])
    return prefix + rng.choice([records, records.rstrip("\r\n")]), rows
