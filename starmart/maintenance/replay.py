"""Replay records skipped for a missing owner once an update supplies one. Loaded rows and keys are unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.functions.trades import SOURCE_ORDER
from starmart.maintenance.append import reserve_fact_ids
from starmart.maintenance.customers import get_latest_ownership_claims, with_owner_ids
from starmart.operators.joins import lookup
from starmart.operators.ordered import add_surrogate_key
from starmart.plans import accounts, transactions
from starmart.plans.accounts import AccountDirectory
from starmart.plans.customers import CUSTOMER_KEY, CustomerStats, explode_accounts
from starmart.plans.mart import RawMart
from starmart.plans.transactions import QUARANTINE_TABLE
from starmart.plans.warehouse import verify_new_facts
from starmart.schemas import DIM_ACCOUNTS, DIM_SYMBOL, DIM_TYPES, FACT_TRANSACTIONS
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, released_afterwards
from starmart.sources.store import Draft, Snapshot, Store
from starmart.sources.tables import RawData

# Track the accounts that got their first owner from an update, and the outcomes of their replayed transactions.
ADOPTED_ACCOUNTS_TABLE = "adopted_accounts"
REPLAYED_TRANSACTIONS_TABLE = "replayed_transactions"


def replay_quarantine(store: Store, raw: RawData, updates: DataFrame) -> None:
    """Give each unowned account to the update that lists it last, and load its documents and its transactions.

    ``raw`` is what the warehouse was built from. Its quarantine is stored first if the warehouse has none. Everything
    else is published in one step, so a rerun, or a restart after a stop, ends in the same tables.
    """
    if QUARANTINE_TABLE not in store.snapshot().tables:
        store.replace(
            QUARANTINE_TABLE,
            transactions.get_rejected_transactions(RawMart(raw).resolved_transactions),
        )
    with released_afterwards(store.spark), store.update() as draft:
        owned_ids = explode_accounts(raw.customers).select("account_id").distinct()
        if ADOPTED_ACCOUNTS_TABLE in draft.tables:
            owned_ids = owned_ids.union(
                draft.read(ADOPTED_ACCOUNTS_TABLE).select("account_id")
            )
        claims = get_latest_ownership_claims(updates).join(
            owned_ids, "account_id", "left_anti"
        )
        newly_owned = draft.append(
            ADOPTED_ACCOUNTS_TABLE, claims.select("account_id", CUSTOMER_KEY)
        )
        owners = materialize(with_owner_ids(draft, newly_owned, updates), "owners")
        _replay_transactions(
            draft, owners, _insert_accounts(draft, raw.accounts, owners)
        )
        draft.merge_small_folders()


def replay_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the current owner, outcome and fact, if any, of each transaction first quarantined as ``no_owner``."""
    pending = snapshot.read(QUARANTINE_TABLE).filter("reason = 'no_owner'")
    pending = pending.select(
        *SOURCE_ORDER, "account_id", col("reason").alias("outcome")
    )
    replayed = snapshot.read(REPLAYED_TRANSACTIONS_TABLE)
    # Replayed ids are higher than all original ids, so Parquet predicate pushdown skips the original facts.
    recent_facts = snapshot.read(FACT_TRANSACTIONS.name).filter(
        col(FACT_TRANSACTIONS.key)
        >= lit(replayed.agg(F.min(FACT_TRANSACTIONS.key)).first()[0])
    )
    loaded = replayed.join(
        recent_facts.select(FACT_TRANSACTIONS.key, "amount", "transaction_date"),
        FACT_TRANSACTIONS.key,
    )
    not_loaded = replayed.filter("outcome != 'loaded'").unionByName(
        pending, allowMissingColumns=True
    )
    return not_loaded.unionByName(loaded, allowMissingColumns=True)


def _insert_accounts(
    draft: Draft, raw_accounts: DataFrame, owners: DataFrame
) -> AccountDirectory:
    stats = CustomerStats(0, owners.count(), 0)
    owner_ids = owners.drop(CUSTOMER_KEY)
    max_key = transactions.get_max_primary_key(
        draft.read(DIM_ACCOUNTS.name), DIM_ACCOUNTS
    )
    new_accounts = accounts.dim_accounts(
        accounts.owned_accounts(raw_accounts, owner_ids, stats), after=max_key
    )
    return AccountDirectory.of_owners(
        owner_ids,
        accounts.build_account_key_map(draft.append(DIM_ACCOUNTS.name, new_accounts)),
        stats,
    )


def _replay_transactions(
    draft: Draft, owners: DataFrame, directory: AccountDirectory
) -> None:
    quarantined = draft.read(QUARANTINE_TABLE)
    owner_keys = owners.select("account_id", col(CUSTOMER_KEY).alias("owner_key"))
    candidates = lookup(
        quarantined, owner_keys, ["account_id"], "left", spread_by=SOURCE_ORDER
    )
    is_replayable = (col("reason") == "no_owner") & col("owner_key").isNotNull()
    parsed = transactions.parse_transactions(
        candidates.filter(is_replayable).drop("reason")
    )
    resolved = materialize(directory.resolve(parsed, SOURCE_ORDER), "replayed")

    loadable = resolved.filter(transactions.is_fact())
    row_count = loadable.count()
    id_offset = reserve_fact_ids(draft, row_count)
    keyed = add_surrogate_key(
        loadable,
        SOURCE_ORDER,
        FACT_TRANSACTIONS.key,
        after=id_offset,
        stored=True,
        at_most=row_count,
    )
    # The dimensions already contain the dates, symbols and codes of rejected transactions.
    facts = transactions.fact_rows(
        keyed, draft.read(DIM_SYMBOL.name), draft.read(DIM_TYPES.name)
    )
    outcome = coalesce(transactions.rejection_reason(), lit("loaded")).alias("outcome")
    replay_log = keyed.unionByName(
        resolved.filter(~transactions.is_fact()), allowMissingColumns=True
    )
    still_rejected = (
        candidates.filter(~is_replayable)
        .select(quarantined.columns)
        .unionByName(transactions.get_rejected_transactions(resolved))
    )
    new_facts, *_ = run_concurrently(
        draft.spark,
        [
            lambda: draft.append(FACT_TRANSACTIONS.name, facts),
            lambda: draft.append(
                REPLAYED_TRANSACTIONS_TABLE,
                replay_log.select(
                    *SOURCE_ORDER,
                    "account_id",
                    "owner_key",
                    outcome,
                    FACT_TRANSACTIONS.key
                ),
            ),
            lambda: draft.replace(QUARANTINE_TABLE, still_rejected),
        ],
    )
    verify_new_facts(draft, new_facts)
