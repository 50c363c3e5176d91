"""Builders for small raw tables. All customers, accounts and trades are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schemas import TRANSACTION_FIELDS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_TRADE_FIELDS = {field: _TEXT for field in TRANSACTION_FIELDS}
_TIER_ENTRY_TYPE = pa.struct(
    {
        "entry_key": _TEXT,
        "tier": _TEXT,
        "active": pa.bool_(),
        "benefits": pa.list_(_TEXT),
    }
)
_CUSTOMER_FIELDS = {
    "username": _TEXT,
    "name": _TEXT,
    "birthdate_json": _TEXT,
    "accounts": pa.list_(_ID),
    "tier_and_details": pa.list_(_TIER_ENTRY_TYPE),
}
SCHEMAS = {
    "customer_docs": {"src_ord": _ID, **_CUSTOMER_FIELDS},
    "account_docs": {
        "src_ord": _ID,
        "account_id": _ID,
        "limit_json": _TEXT,
        "products": pa.list_(_TEXT),
    },
    "transaction_docs": {
        "src_ord": _ID,
        "account_id": _ID,
        "transaction_count": _ID,
        "transactions": pa.list_(pa.struct(_TRADE_FIELDS)),
    },
    "export_files": {
        "file_id": _ID,
        "export_id": _ID,
        "collection_name": _TEXT,
        "body": _TEXT,
    },
    "customer_updates": {"update_id": _ID, "changed_at": _TIME, **_CUSTOMER_FIELDS},
    "trade_feed": {
        "message_id": _ID,
        "received_at": _TIME,
        "account_id": _ID,
        **_TRADE_FIELDS,
    },
}

POOLED_ACCOUNT = 7000


def iso(timestamp: str | datetime) -> str:
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return f'{{"$date":"{timestamp.isoformat(timespec="milliseconds")}Z"}}'


def entry(tier, benefits=(), active=True) -> dict:
    return {"entry_key": "k", "tier": tier, "active": active, "benefits": benefits}


def customer(
    username, name, accounts=(), tier_entries=(), born="1980-01-01", **fields
) -> dict:
    attributes = {
        "birthdate_json": born and iso(born),
        "accounts": accounts,
        "tier_and_details": tier_entries,
    }
    return {"username": username, "name": name} | attributes | fields


def account(account_id, limit="1000", products=("Commodity",)) -> dict:
    return {"account_id": account_id, "limit_json": limit, "products": products}


def make_trade(
    code="buy",
    amount="10",
    price="2",
    total="20",
    symbol="amzn",
    at="2021-06-01",
    **fields,
) -> dict:
    measures = {"amount": amount, "price": price, "total": total}
    return (
        {"date_json": iso(at), "transaction_code": code, "symbol": symbol}
        | measures
        | fields
    )


def bucket(account_id, *trades, **fields) -> dict:
    return {
        "account_id": account_id,
        "transaction_count": len(trades),
        "transactions": trades,
    } | fields


def update(update_id, changed_at: str, *args, **fields) -> dict:
    return {
        "update_id": update_id,
        "changed_at": datetime.fromisoformat(changed_at),
    } | customer(*args, **fields)


def make_message(
    message_id, account_id, at: str, received: str | None = None, **fields
) -> dict:
    metadata = {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received or at),
    }
    return metadata | {"account_id": account_id} | make_trade(at=at, **fields)


def make_export_file(export_id, collection, body) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"export_id": export_id, "collection_name": collection, "body": text}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all six raw tables. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        add_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def add_rows(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows as a new Parquet file in reverse order, auto-numbering the first column where it is missing."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part = len(list(table_dir.iterdir()))
    order_col = next(iter(SCHEMAS[table]))
    numbered = [
        {order_col: part * 1_000_000 + 10 * row_number} | row
        for row_number, row in enumerate(rows, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(numbered[::-1], pa.schema(SCHEMAS[table])),
        table_dir / f"{part}.parquet",
    )


VALID_DATES = {
    '{"$date":"2021-03-09T14:05:00.250Z"}': datetime(2021, 3, 9, 14, 5, 0, 250_000),
    '{"$date":"2021-3-9T4:5:6.7Z"}': datetime(2021, 3, 9, 4, 5, 6, 700_000),
    '{"$date":"2021-03-14T02:30:00.000001Z"}': datetime(2021, 3, 14, 2, 30, 0, 1),
    '{"$date":"0001-01-01T00:00:00.0Z"}': datetime(1, 1, 1),
    '{"$date":"1582-10-10T00:00:00.0Z"}': datetime(1582, 10, 10),
    ' { "note" : 1 , "\\u0024date" : "2020-02-29T23:59:59.999Z" }\n': datetime(
        2020, 2, 29, 23, 59, 59, 999_000
    ),
    '{"$date":{"$numberLong":"-86400001"}}': datetime(
        1969, 12, 30, 23, 59, 59, 999_000
    ),
    '{"$date":{"$numberLong":"+1500"}}': datetime(1970, 1, 1, 0, 0, 1, 500_000),
    '{"$date":{"$numberLong":0}}': datetime(1970, 1, 1),
    '{"$date":{"$numberLong":"253402300799999"}}': datetime(
        9999, 12, 31, 23, 59, 59, 999_000
    ),
}
INVALID_DATES = [
    '{"$date":"2021-03-09T14:05:00Z"}',
    '{"$date":"2021-03-09T14:05:00.1234567Z"}',
    '{"$date":"2021-03-09T14:05:00.250+02:00"}',
    '{"$date":"2021-03-09 14:05:00.250Z"}',
    '{"$date":"2021-02-30T00:00:00.000Z"}',
    '{"$date":"2021-03-09T24:00:00.000Z"}',
    '{"$date":"2021-03-09T23:59:60.000Z"}',
    '{"$date":"0000-01-01T00:00:00.000Z"}',
    '{"$date":"2021-03-09T14:05:00.250Z\\n"}',
    '{"$date":"2021-03-09T14:05:00.250Z"} and more',
    '{"$date":"2021-03-09T14:05:00.250Z"',
    '{"$date":{"$numberLong":"253402300800000"}}',
    '{"$date":{"$numberLong":"99999999999999999999"}}',
    '{"$date":{"$numberLong":"12x"}}',
    '{"$date":{"$numberLong":1.5}}',
    '{"$date":{"$numberLong":"2021-03-09T14:05:00.250Z"}}',
    '{"$date":"1591012800000"}',
    '{"$date":1591012800000}',
    '[{"$date":"2021-03-09T14:05:00.250Z"}]',
    '"2021-03-09T14:05:00.250Z"',
    "{}",
    "null",
    "",
]
VALID_NUMBERS = {
    "7": 7.0,
    " 97 ": 97.0,
    "-3": -3.0,
    "+4.50": 4.5,
    "2.5e2": 250.0,
    "0": 0.0,
    ".5": 0.5,
    "5.": 5.0,
    "007": 7.0,
}
INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "9" * 400,
    "1,250",
    "$5",
    "5d",
    "0x1p3",
    "\t5",
    "5\n",
    "1_0",
    "٣",
]


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build tables with every data quality issue the rules cover, skewing a third of the trades to a pooled account."""
    rng = random.Random(11)
    random_names = [
        f"Crowd {rng.choice(['Ann', 'Anne', 'Åsa', 'Bo'])} {rng.randrange(400)}"
        for _ in range(60)
    ]
    tiers = ["Gold", "Gold", "gold", "Jade", None]
    customers = [
        customer(
            "a_b",
            "c",
            [1, 2, 2, None],
            [entry("Gold", ["z", "é", None]), entry("Jade", ["", 'say "hi"'])],
        ),
        customer("a", "b_c", [3], [entry("Gold", ["never seen"])], born="1999-09-09"),
        customer(
            "sam",
            "Sam Reed",
            [4, 5],
            [entry("Jade", ["x"]), None, entry("Gold", None)],
            born="1995-05-16",
        ),
        customer(
            "sam",
            " sam reid ",
            [5, 6],
            [entry("Gold", ["idle"], active=False)],
            born="1995-05-16",
        ),
        customer("", "No Login", [4, 99]),
        customer(None, "No Login", None, None),
        customer("noname", "", [1]),
        customer("noname", None, [1]),
        customer(
            "old",
            "Olga 😀",
            [6, 0, 404],
            [entry("Gold", ["😀", "￥"], active=None), entry(None)],
            "1945-05-16",
        ),
        customer("old", "Olga", [8], [entry("Gold", ["😀", "￥"])], born="1945-05-16"),
        customer("young", "Yan", [9], born="2043-01-01"),
        customer(
            "pool",
            "Pooled Desk",
            [POOLED_ACCOUNT, *range(200, 230)],
            born=None,
            birthdate_json="{}",
        ),
        *[
            customer(
                f"u{n}",
                name,
                [100 + n, 101 + n][: 1 + (n < 25)],
                [entry(rng.choice(tiers), [f"b{n % 7}"])],
            )
            for n, name in enumerate(random_names)
        ],
        *[customer("sam", "Sam Reed", [10], born="2001-01-01")] * 30,
    ]
    limits = [
        None,
        "null",
        '"250"',
        '"under review"',
        "-500",
        "1.25E3",
        "true",
        "400.5",
        " 9 ",
        "9 9",
    ]
    products = ["Commodity", "Bond", "Fund", "commodity", "", None, "Öl"]
    known_ids = [
        0,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        99,
        None,
        *range(100, 160),
        *range(200, 230),
        *[POOLED_ACCOUNT] * 40,
    ]
    accounts = [
        account(
            account_id,
            rng.choice(limits),
            rng.choice([None, rng.choices(products, k=rng.randrange(5))]),
        )
        for account_id in known_ids
    ]
    accounts.append(account(POOLED_ACCOUNT, "900"))

    def generate_trade(trade_time: datetime, symbols: list) -> dict:
        amount = rng.choice([0.5, 1, 2, 3, 5, 8, 10, 10, 10, 400])
        price = rng.randrange(1, 40) / 4
        code = rng.choice(["buy"] * 8 + ["sell"] * 7 + ["BUY", "dividend", "", None])
        trade = make_trade(
            code,
            str(amount),
            str(price),
            str(amount * price),
            rng.choice(symbols),
            trade_time,
        )
        if rng.random() < 0.2:
            trade[rng.choice(["amount", "price", "total", "quantity"])] = rng.choice(
                [*VALID_NUMBERS, *INVALID_NUMBERS, None]
            )
        return trade

    def generate_timestamp() -> datetime:
        return datetime(
            *map(rng.choice, (range(2019, 2026), [1, 5, 6], [1, 16, 17], [0, 9]))
        )

    tickers = ["amzn", "amzn", "AMZN", "kiwi", "plum", "lime", "pear", "fig", "", None]
    traded_ids = [*known_ids[:40], 404, 555]
    buckets = [
        bucket(
            1,
            *[
                make_trade(date_json=text)
                for text in [*VALID_DATES, *INVALID_DATES, None]
            ],
        ),
        bucket(
            2,
            *[
                make_trade(amount=text, quantity="5")
                for text in [*VALID_NUMBERS, *INVALID_NUMBERS, None]
            ],
        ),
        bucket(
            2,
            None,
            make_trade(),
            make_trade(),
            make_trade(symbol="", price=None),
            make_trade(symbol=None, price=None),
        ),
        bucket(555, make_trade(code="only here", symbol="orphan", at="2001-01-01")),
        bucket(3, transaction_count=None),
        bucket(None, transactions=None, transaction_count=-2),
        *[
            bucket(
                rng.choice(traded_ids),
                *[generate_trade(generate_timestamp(), tickers) for _ in range(8)],
            )
            for _ in range(70)
        ],
        *[
            bucket(
                POOLED_ACCOUNT,
                *[generate_trade(generate_timestamp(), ["amzn"]) for _ in range(10)],
            )
            for _ in range(35)
        ],
    ]

    identities = [("sam", "Sam Reed")] * 4 + [
        ("a", "b_c"),
        ("new", "Nia"),
        ("newer", "Noor"),
        ("", "x"),
        ("u3", random_names[3]),
    ]
    updates = [
        update(
            update_id,
            f"2025-06-{rng.randrange(1, 25):02}",
            *rng.choice(identities),
            rng.choices([*known_ids[:20], 777], k=2),
            [entry(rng.choice(tiers), ["x"])],
            rng.choice(["1995-05-16", None]),
        )
        for update_id in range(1, 61)
    ]

    def generate_message(index: int) -> dict:
        trade_time = datetime(2025, 5, 21, 12) + timedelta(
            minutes=10 * rng.randrange(150)
        )
        delay = timedelta(hours=rng.choice([0, 0, 0, 1, 24, -24, 25, 900]))
        trade = generate_trade(trade_time, [*tickers, "fresh"])
        if rng.random() < 0.05:
            trade["date_json"] = rng.choice([*VALID_DATES, *INVALID_DATES])
        account_id = rng.choice(
            [POOLED_ACCOUNT] * 6 + [1, 2, 4, 5, 99, 404, None, 100, 101]
        )
        return {
            "message_id": 3 * index,
            "received_at": trade_time + delay,
            "account_id": account_id,
        } | trade

    feed = [generate_message(index) for index in range(240)]
    return {
        "customer_docs": customers,
        "account_docs": accounts,
        "transaction_docs": buckets,
        "export_files": make_dirty_exports(),
        "customer_updates": updates + updates[::7],
        "trade_feed": feed + feed[::9] + [feed[0]] * 80,
    }


def make_dirty_exports() -> list[dict]:
    """Build two well-formed exports with type mismatches, an incomplete export, and deliberately corrupted files."""
    valid_date = {"$date": "2021-06-01T00:00:00.000Z"}
    details = {
        "z": {"tier": "Jade", "active": True, "benefits": ["é", None, 5]},
        "m": None,
        "n": "not an entry",
        "a": {"tier": "Gold", "active": True, "benefits": "none"},
        "k": {"tier": "Slate", "active": "true", "benefits": ["unseen"]},
    }
    customers = [
        {
            "username": "kim",
            "name": "Kö",
            "birthdate": valid_date,
            "accounts": [1, None, 1, 2],
            "tier_and_details": details,
        },
        {
            "username": 5,
            "name": None,
            "birthdate": json.dumps(valid_date),
            "accounts": "[3]",
            "tier_and_details": '{"a": {}}',
        },
        {
            "name": "Lee",
            "username": "lee",
            "accounts": [3, "4", 5.0],
            "tier_and_details": [],
            "memo": '},{ "x": [',
        },
        {"accounts": [], "tier_and_details": {}},
        {},
    ]
    accounts = [
        {"account_id": 1, "limit": 100, "products": ["Commodity", None, "Commodity"]},
        {"account_id": 2, "products": []},
        {"account_id": 3, "limit": None, "products": "Commodity"},
        {"account_id": 1.0, "limit": " 2.5e2 "},
        {"account_id": "1", "limit": True},
        {"account_id": 2**63, "limit": {"value": 1}},
        {"account_id": -(2**63), "limit": 0.1},
    ]
    valid_trade = {
        "date": valid_date,
        "amount": 10,
        "price": "2.5",
        "total": 25.0,
        "transaction_code": "buy",
        "symbol": "amzn",
    }
    trades = [
        valid_trade,
        valid_trade
        | {
            "transaction_code": "sell",
            "price": None,
            "date": {"$date": {"$numberLong": 86400000}},
        },
        valid_trade | {"price": True},
        valid_trade | {"total": [1], "quantity": "7"},
        valid_trade | {"transaction_code": 1, "symbol": ""},
        valid_trade | {"symbol": 42, "amount": 1e-7},
        valid_trade | {"date": None},
        None,
        "text",
        {},
    ]
    buckets = [
        {"account_id": 1, "transaction_count": 10, "transactions": trades},
        {"account_id": 3, "transaction_count": "1", "transactions": [valid_trade]},
        {"account_id": 2, "transactions": valid_trade},
        {"account_id": 2, "transactions": []},
    ]
    corrupt_bodies = [None, "", "[{}", "[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]"]
    corrupt_bodies += ["[{}, null]", '["{}"]', "[[{}]]", "{}", "null"]
    return [
        make_export_file(1, "customers", json.dumps(customers, indent=2)),
        make_export_file(1, "accounts", accounts),
        make_export_file(1, "transactions", buckets),
        make_export_file(1, "transactions", []),
        make_export_file(1, "notes", "not JSON"),
        make_export_file(
            2, "customers", [{"username": "max", "name": "Max", "accounts": [2]}]
        ),
        make_export_file(2, "accounts", accounts[:2]),
        make_export_file(2, "transactions", [buckets[1] | {"account_id": 2}]),
        make_export_file(
            3, "customers", [{"username": "late", "name": "Late", "accounts": [1]}]
        ),
        make_export_file(3, "accounts", " [ ] "),
        make_export_file(4, "notes", [{"page": 1}]),
        *[
            make_export_file(5, name, body)
            for name, body in zip(
                ["customers", "accounts", "transactions"] * 4, corrupt_bodies
            )
        ],
        make_export_file(5, "accounts", "[{'account_id': 1}]"),
        make_export_file(5, "accounts", accounts[:1]),
    ]
