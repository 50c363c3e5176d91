"""Semantic layer over the warehouse: customers, accounts and trades.

Reports, analyses and models are written against :class:`Mart`, so they run on a stored warehouse or directly
on raw collections. They compare and sort ids but never output them, so :class:`RawMart` can use source positions,
which sort like the surrogate keys, and skip both key generation and writes.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, year

from starmart.functions.totals import AggregateSpec
from starmart.functions.trades import SOURCE_ORDER
from starmart.operators.dedup import keep_last, build_key_map
from starmart.operators.joins import lookup, star_join
from starmart.plans.accounts import AccountDirectory, owned_accounts
from starmart.plans.customers import (
    CUSTOMER_KEY,
    CustomerStats,
    deduplicate_customers,
    build_provisional_key_map,
    compute_customer_stats,
    resolve_owner_ids,
)
from starmart.plans.transactions import (
    TRADE_VALUE_COLUMNS,
    is_fact,
    is_loadable,
    resolve_bucket_keys,
    parse_buckets,
)
from starmart.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, DIM_SYMBOL, FACT_TRANSACTIONS
from starmart.settings import broadcast_bytes
from starmart.sources.store import Snapshot, Store
from starmart.sources.tables import DataFolder, RawData

TRADE_COLUMNS = (*SOURCE_ORDER, "account_id", "customer_id", *TRADE_VALUE_COLUMNS)


class Mart(ABC):
    """Customer, account and trade tables that join on ``customer_id`` and on the business ``account_id``."""

    @property
    @abstractmethod
    def customers(self) -> DataFrame:
        """One row per ``customer_id``, with the other columns of the customer dimension."""

    @property
    @abstractmethod
    def accounts(self) -> DataFrame:
        """One row per owned account document, with the sort key ``src_ord``, ``limit_budget`` and ``products``."""

    @property
    @abstractmethod
    def trades(self) -> DataFrame:
        """One row per fact, with the ``TRADE_COLUMNS``."""

    @property
    def customer_trades(self) -> DataFrame:
        """:attr:`trades` without ``account_id``, avoiding the only large join on a stored star schema."""
        return self.trades.drop("account_id")

    def totals(
        self,
        *group_cols: str,
        where: Column | None = None,
        symbol: str | None = None,
        **aggs: AggregateSpec
    ) -> DataFrame:
        """Aggregate the trades by any of ``customer_id``, ``account_id``, ``year`` and ``month``.

        Prefer this to grouping :attr:`trades`, because it lets a mart aggregate before it joins. For that reason
        ``where`` and ``aggs`` can reference only a trade's time, code and measures; ``symbol`` filters to one symbol.
        """
        return self._totals(
            group_cols, lit(True) if where is None else where, symbol, aggs
        )

    @property
    def customer_keys(self) -> DataFrame:
        return self.customers.select("customer_id", CUSTOMER_KEY)

    @property
    def current_accounts(self) -> DataFrame:
        """One row per business account id, with its owner and the limit of its last document."""
        return keep_last(self.accounts, ["account_id"], ["src_ord"]).select(
            "account_id", "customer_id", "limit_budget"
        )

    @property
    def named_accounts(self) -> DataFrame:
        """:attr:`current_accounts` joined to the owner's customer key. An owner may have any number of accounts."""
        return lookup(
            self.current_accounts,
            self.customer_keys,
            ["customer_id"],
            spread_by=["account_id"],
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``customer_id`` with the customer key, as the first column, in a per-customer aggregate."""
        other_cols = [name for name in df.columns if name != "customer_id"]
        return df.join(self.customer_keys, "customer_id").select(
            CUSTOMER_KEY, *other_cols
        )

    def _totals(
        self,
        group_cols: Sequence[str],
        where: Column,
        symbol: str | None,
        aggs: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        return _aggregate_trades(
            self.trades.filter(where & _symbol_filter(symbol)), group_cols, aggs
        )


class RawMart(Mart):
    """Mart computed on demand from ``raw``, with the same data that a load would store."""

    def __init__(self, raw: RawData):
        self.raw = raw

    @cached_property
    def customers(self) -> DataFrame:
        return deduplicate_customers(self.raw.customers).withColumnRenamed(
            "src_ord", "customer_id"
        )

    @cached_property
    def customer_keys(self) -> DataFrame:
        return build_provisional_key_map(self.raw.customers)

    @cached_property
    def accounts(self) -> DataFrame:
        return owned_accounts(self.raw.accounts, self._owners, self._sizes)

    @cached_property
    def resolved_transactions(self) -> DataFrame:
        """All transactions, including rejected ones, typed and joined to their account keys."""
        return resolve_bucket_keys(self.raw.transactions, self.directory)

    @cached_property
    def trades(self) -> DataFrame:
        return self.resolved_transactions.filter(is_fact()).select(*TRADE_COLUMNS)

    def _totals(
        self,
        group_cols: Sequence[str],
        where: Column,
        symbol: str | None,
        aggs: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        if self.directory.max_bytes <= broadcast_bytes(
            self.raw.transactions.sparkSession
        ):
            return super()._totals(group_cols, where, symbol, aggs)
        # The join needs a shuffle, so pre-aggregate per account. This also removes skew from hot accounts.
        loadable_df = parse_buckets(self.raw.transactions).filter(
            is_loadable() & where & _symbol_filter(symbol)
        )
        period_cols = [
            name for name in group_cols if name not in ("account_id", "customer_id")
        ]
        subtotals_df = _aggregate_trades(
            loadable_df, ["account_id", *period_cols], aggs
        )
        matched_df = subtotals_df.join(
            self.directory.rows.dropna(subset="account_key"), "account_id"
        )
        return _aggregate_by(
            matched_df,
            group_cols,
            {name: spec._replace(value=name) for name, spec in aggs.items()},
        )

    @cached_property
    def _sizes(self) -> CustomerStats:
        return compute_customer_stats(self.raw.customers)

    @cached_property
    def _owners(self) -> DataFrame:
        return resolve_owner_ids(self.raw.customers, self.customer_keys, self._sizes)

    @cached_property
    def directory(self) -> AccountDirectory:
        key_map_df = build_key_map(
            self.raw.accounts, "account_id", "src_ord", "account_key"
        )
        return AccountDirectory.of_owners(self._owners, key_map_df, self._sizes)


class StoredMart(Mart):
    """Mart backed by a stored star schema. A trade's ``src_ord`` is its ``id_transaction`` and its ``txn_pos`` is 0."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    @cached_property
    def customers(self) -> DataFrame:
        return self.snapshot.read(DIM_CUSTOMERS.name).withColumnRenamed(
            "id_customer", "customer_id"
        )

    @cached_property
    def accounts(self) -> DataFrame:
        renames = {"id_account_unique": "src_ord", "id_account": "account_id"}
        return self.snapshot.read(DIM_ACCOUNTS.name).withColumnsRenamed(renames)

    @cached_property
    def trades(self) -> DataFrame:
        return self._joined(account_key=self._business_ids, symbol_id=self._symbols)

    @cached_property
    def customer_trades(self) -> DataFrame:
        return self._joined(symbol_id=self._symbols)

    def _joined(self, **dimensions: DataFrame) -> DataFrame:
        facts_df = self._facts.withColumns(
            {"src_ord": col(FACT_TRANSACTIONS.key), "txn_pos": lit(0)}
        )
        joined_df = star_join(facts_df, dimensions, spread_by=["src_ord"])
        return joined_df.select(
            [name for name in TRADE_COLUMNS if name in joined_df.columns]
        )

    def _totals(
        self,
        group_cols: Sequence[str],
        where: Column,
        symbol: str | None,
        aggs: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        facts_df = self._facts.filter(where)
        if symbol is not None:
            symbol_id = (
                self._symbols.filter(_symbol_filter(symbol))
                .select("symbol_id")
                .scalar()
            )
            facts_df = facts_df.filter(col("symbol_id") == symbol_id)
        if "account_id" not in group_cols:
            return _aggregate_trades(facts_df, group_cols, aggs)
        # All facts of a business account reference one dimension row, so grouping by the surrogate key is equivalent.
        aggregated_df = _aggregate_trades(
            facts_df,
            ["account_key" if name == "account_id" else name for name in group_cols],
            aggs,
        )
        return aggregated_df.join(self._business_ids, "account_key").select(
            *group_cols, *aggs
        )

    @cached_property
    def _facts(self) -> DataFrame:
        return self.snapshot.read(FACT_TRANSACTIONS.name).withColumnRenamed(
            "account_id", "account_key"
        )

    @property
    def _business_ids(self) -> DataFrame:
        return self.accounts.select(col("src_ord").alias("account_key"), "account_id")

    @property
    def _symbols(self) -> DataFrame:
        return self.snapshot.read(DIM_SYMBOL.name).toDF("symbol_id", "symbol")


def open_mart(spark: SparkSession, path: str) -> Mart:
    """Open the mart at ``path``, which is either a stored warehouse or a folder of raw tables."""
    snapshot = Store(spark, path).snapshot()
    return StoredMart(snapshot) if snapshot.tables else RawMart(DataFolder(spark, path))


def _symbol_filter(symbol: str | None) -> Column:
    return lit(True) if symbol is None else col("symbol") == symbol


def _aggregate_trades(
    trades_df: DataFrame, group_cols: Sequence[str], aggs: Mapping[str, AggregateSpec]
) -> DataFrame:
    period_funcs = {"year": year, "month": month}
    group_exprs = [
        (
            period_funcs[name]("transaction_date").alias(name)
            if name in period_funcs
            else name
        )
        for name in group_cols
    ]
    return _aggregate_by(trades_df, group_exprs, aggs)


def _aggregate_by(
    df: DataFrame, group_cols: Sequence[Column | str], aggs: Mapping[str, AggregateSpec]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggs.items()]
    )
