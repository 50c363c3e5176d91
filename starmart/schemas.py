"""Schema definitions for the raw input tables and the star schema."""

from dataclasses import dataclass

COLLECTIONS = ("customers", "accounts", "transactions")

TRANSACTION_FIELDS = (
    "date_json",
    "amount",
    "price",
    "total",
    "transaction_code",
    "symbol",
    "quantity",
)

_TRANSACTION_SCHEMA = ", ".join(f"{field} string" for field in TRANSACTION_FIELDS)
_CUSTOMER_SCHEMA = (
    "username string, name string, birthdate_json string, accounts array<bigint>, "
    "tier_and_details array<struct<entry_key string, tier string, active boolean, benefits array<string>>>"
)

RAW_TABLE_SCHEMAS = {
    "customer_docs": f"src_ord bigint, {_CUSTOMER_SCHEMA}",
    "account_docs": "src_ord bigint, account_id bigint, limit_json string, products array<string>",
    "transaction_docs": (
        f"src_ord bigint, account_id bigint, transaction_count bigint, transactions array<struct<{_TRANSACTION_SCHEMA}>>"
    ),
    "export_files": "file_id bigint, export_id bigint, collection_name string, body string",
    "customer_updates": f"update_id bigint, changed_at timestamp_ntz, {_CUSTOMER_SCHEMA}",
    "trade_feed": f"message_id bigint, received_at timestamp_ntz, account_id bigint, {_TRANSACTION_SCHEMA}",
}


@dataclass(frozen=True)
class Table:
    """A warehouse table and its constraints. The first column is the primary key."""

    name: str
    columns: dict[str, str]
    nullable: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    non_empty: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.nullable]


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null ``column`` value of ``child`` must reference a primary key of ``parent``."""

    name: str
    child: Table
    column: str
    parent: Table


DIM_DATES = Table(
    "dim_dates",
    {
        "id_date": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
    },
    unique=("full_date",),
)
DIM_SYMBOL = Table(
    "dim_symbol",
    {"id_symbol": "bigint", "name_symbol": "string"},
    unique=("name_symbol",),
)
DIM_TYPES = Table(
    "dim_type_transactions",
    {"id_type_transaction": "bigint", "name_type_transacion": "string"},
    unique=("name_type_transacion",),
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "id_customer": "bigint",
        "name_customer": "string",
        "username": "string",
        "customer_natural_key": "string",
        "birthdate": "date",
        "tier": "string",
        "benefits": "array<string>",
    },
    nullable=("name_customer", "birthdate", "tier", "benefits"),
    unique=("customer_natural_key",),
    non_empty=("username",),
)
DIM_ACCOUNTS = Table(
    "dim_accounts",
    {
        "id_account_unique": "bigint",
        "id_account": "bigint",
        "customer_id": "bigint",
        "limit_budget": "double",
        "products": "array<string>",
    },
    nullable=("limit_budget", "products"),
)
FACT_TRANSACTIONS = Table(
    "fact_transactions",
    {
        "id_transaction": "bigint",
        "date_id": "int",
        "customer_id": "bigint",
        "account_id": "bigint",
        "type_transaction_id": "bigint",
        "symbol_id": "bigint",
        "amount": "double",
        "price": "double",
        "total": "double",
        "transaction_code": "string",
        "transaction_date": "timestamp_ntz",
    },
    nullable=("symbol_id", "price", "total"),
)

STAR_TABLES = (
    DIM_DATES,
    DIM_SYMBOL,
    DIM_TYPES,
    DIM_CUSTOMERS,
    DIM_ACCOUNTS,
    FACT_TRANSACTIONS,
)

FOREIGN_KEYS = (
    ForeignKey("account_customer", DIM_ACCOUNTS, "customer_id", DIM_CUSTOMERS),
    ForeignKey("fact_date", FACT_TRANSACTIONS, "date_id", DIM_DATES),
    ForeignKey("fact_customer", FACT_TRANSACTIONS, "customer_id", DIM_CUSTOMERS),
    ForeignKey("fact_account", FACT_TRANSACTIONS, "account_id", DIM_ACCOUNTS),
    ForeignKey("fact_type", FACT_TRANSACTIONS, "type_transaction_id", DIM_TYPES),
    ForeignKey("fact_symbol", FACT_TRANSACTIONS, "symbol_id", DIM_SYMBOL),
)
