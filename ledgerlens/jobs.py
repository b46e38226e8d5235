"""Job functions: each reads the export tables under a folder and runs one analysis.

Every function takes ``(spark, base)`` where ``base`` is a folder holding the
exports as ``{name}.parquet`` or ``{name}.csv`` (streams: Parquet only) and
returns a lazy DataFrame. Jobs that must
write (loads, streams, reports) use folders under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import (
    addresses, blocks, calls, contracts, gas, graphs, loads, models, quality, reports, similarity, transfers, value,
)
from ledgerlens.session import new_work_dir
from ledgerlens.sources import load_export
from ledgerlens.sources.sinks import write_lines, write_single_file
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import chain, outflows
from ledgerlens.streaming import ledger as streams
from ledgerlens.streaming.runs import StreamPaths, export_stream


log = logging.getLogger(__name__)

# Part files that a stream takes in one micro-batch.
FILES_PER_BATCH = 1000


def _after_writing(spark: SparkSession, df: DataFrame, job: str, write: Callable[[DataFrame, str], object]) -> DataFrame:
    """Writes a small result below the session's shared folder and returns it; it is computed once."""
    result = df.persist()
    folder = new_work_dir(spark, job)
    write(result, folder)
    log.warning("%s written to %s", job, folder)
    return result


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load_export(spark, base, name)


# Transactions: value and counts
def monthly_value_stats(spark, base):
    """Mean wei and line count per UTC month, from the raw transactions export."""
    return _after_writing(spark, value.monthly_value_stats(_t(spark, base, "transaction_lines")), "monthly_value_stats",
                          lambda df, folder: write_single_file(df, folder, [df.columns[0]]))


def monthly_value_stats_typed(spark, base):
    """Mean wei and row count per UTC month from the typed transactions table, highest mean first."""
    return value.monthly_value_stats_typed(_t(spark, base, "transactions"))


def top_senders_by_value(spark, base):
    """The k senders with the largest exact wei sent over distinct transactions."""
    return value.top_senders_by_value(_t(spark, base, "transactions"))


def whale_transfers(spark, base):
    """Distinct transactions moving at least min_wei (default 1000 ether)."""
    return value.whale_transfers(_t(spark, base, "transactions"))


def self_transfers(spark, base):
    """Distinct transactions whose receiver equals the sender exactly."""
    return value.self_transfers(_t(spark, base, "transactions"))


def zero_value_share_monthly(spark, base):
    """Share of distinct transactions with a valid value of zero, per UTC month."""
    return value.zero_value_share_monthly(_t(spark, base, "transactions"))


def value_magnitude_histogram(spark, base):
    """Count and exact wei of distinct transactions per UTC month and power of ten."""
    return value.value_magnitude_histogram(_t(spark, base, "transactions"))


def daily_tx_stats(spark, base):
    """Per UTC day: distinct transactions, exact wei moved, mean and highest gas price."""
    return value.daily_tx_stats(_t(spark, base, "transactions"))


def monthly_tx_counts(spark, base):
    """Transaction rows and distinct transactions per UTC month."""
    return value.monthly_tx_counts(_t(spark, base, "transactions"))


def month_over_month_growth(spark, base):
    """Distinct transactions per UTC month beside the previous calendar month's."""
    return value.month_over_month_growth(_t(spark, base, "transactions"))


def rolling_7d_tx_count(spark, base):
    """Daily distinct transactions with a trailing seven-calendar-day total."""
    return value.rolling_7d_tx_count(_t(spark, base, "transactions"))


def value_parse_audit(spark, base):
    """Transaction rows per parse status of their wei text."""
    return value.value_parse_audit(_t(spark, base, "transactions"))


def sampled_value_mean(spark, base):
    """Monthly mean wei estimated from a Bernoulli sample of the transaction rows."""
    return value.sampled_value_mean(_t(spark, base, "transactions"))


# Contracts
def top_contracts_by_value(spark, base):
    """The k contracts receiving the most wei in the raw transactions export."""
    return contracts.top_contracts_by_value(_t(spark, base, "transaction_lines"), _t(spark, base, "contracts"))


def top_contracts_by_value_typed(spark, base):
    """The ten contracts receiving the most wei, from the typed transactions table."""
    return contracts.top_contracts_by_value_typed(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def contract_type_counts(spark, base):
    """Contracts rows per class NONE, ERC20, ERC721 and BOTH (rows, not addresses)."""
    return contracts.contract_type_counts(_t(spark, base, "contracts"))


def contract_classes(spark, base):
    """Token-standard class of every contracts row."""
    return contracts.contract_classes(_t(spark, base, "contracts"))


def contract_transaction_rows(spark, base):
    """Every (transaction row, contracts row) pair joined on receiver = address."""
    return contracts.contract_transaction_rows(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def monthly_contract_value(spark, base):
    """Per UTC month: distinct transactions and exact wei to contracts versus other receivers."""
    return contracts.monthly_contract_value(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def token_transfer_monthly(spark, base):
    """Per UTC month: distinct transactions to fungible and non-fungible token contracts."""
    return contracts.token_transfer_monthly(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def contract_call_share_monthly(spark, base):
    """Per UTC month: creations, transactions to known contracts and to others."""
    return contracts.contract_call_share_monthly(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def sighash_frequency(spark, base):
    """Distinct contract addresses exposing each function selector."""
    return contracts.sighash_frequency(_t(spark, base, "contracts"))


def contract_creation_monthly(spark, base):
    """Contracts created per UTC month, dated through the blocks export."""
    return contracts.contract_creation_monthly(_t(spark, base, "contracts"), _t(spark, base, "blocks"))


# Gas
def monthly_avg_gas_price(spark, base):
    """Unweighted mean gas price per UTC month over all rows, repeats included."""
    series = gas.monthly_avg_gas_price(_t(spark, base, "transactions"))
    return _after_writing(spark, series, "monthly_avg_gas_price", reports.write_monthly_series)


def monthly_avg_contract_gas(spark, base):
    """Mean gas provided per UTC month over (transaction row, contracts row) matches."""
    series = gas.monthly_avg_contract_gas(_t(spark, base, "transactions"), _t(spark, base, "contracts"))
    return _after_writing(spark, series, "monthly_avg_contract_gas", reports.write_monthly_series)


def monthly_avg_cohort_gas(spark, base):
    """Monthly mean gas of contract matches whose receiver is in cohort (an address column)."""
    cohort = gas.watched_cohort(_t(spark, base, "watchlist"))
    series = gas.monthly_avg_cohort_gas(_t(spark, base, "transactions"), _t(spark, base, "contracts"), cohort)
    return _after_writing(spark, series, "monthly_avg_cohort_gas", reports.write_monthly_series)


def monthly_avg_leading_cohort_gas(spark, base):
    """Cohort gas series whose cohort is the k contracts receiving the most wei."""
    return gas.monthly_avg_leading_cohort_gas(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def gas_price_percentiles_monthly(spark, base):
    """Exact nearest-rank median, 90th and 99th percentile gas price per UTC month."""
    return gas.gas_price_percentiles_monthly(_t(spark, base, "transactions"))


def gas_price_outliers(spark, base):
    """Distinct transactions paying more than factor times their month's median gas price."""
    return gas.gas_price_outliers(_t(spark, base, "transactions"))


def hourly_gas_price(spark, base):
    """Per UTC hour: distinct transactions, exact mean, lowest and highest gas price."""
    return gas.hourly_gas_price(_t(spark, base, "transactions"))


def approx_gas_price_quantiles(spark, base):
    """Approximate median, 90th and 99th percentile gas price per UTC month."""
    return gas.approx_gas_price_quantiles(_t(spark, base, "transactions"))


def approx_active_senders_monthly(spark, base):
    """Estimated distinct senders per UTC month (HyperLogLog++, relative std. error rsd)."""
    return addresses.approx_active_senders_monthly(_t(spark, base, "transactions"))


# Blocks and miners
def top_miners_by_size(spark, base):
    """The k miners with the largest total block bytes, every exported row counted."""
    return blocks.top_miners_by_size(_t(spark, base, "blocks"))


def block_overhead_bits(spark, base):
    """Total bits in the six hex header fields over all rows, labelled 'wasted_bits'."""
    return blocks.block_overhead_bits(_t(spark, base, "blocks"))


def block_overhead_per_block(spark, base):
    """Header overhead bits of each distinct block."""
    return blocks.block_overhead_per_block(_t(spark, base, "blocks"))


def miner_monthly_share(spark, base):
    """Distinct blocks per miner and UTC month, with the miner's share of the month."""
    return blocks.miner_monthly_share(_t(spark, base, "blocks"))


def leading_miners_per_month(spark, base):
    """The k miners with the most distinct blocks in each UTC month."""
    return blocks.leading_miners_per_month(_t(spark, base, "blocks"))


def miner_concentration_monthly(spark, base):
    """Monthly blocks, miners, Herfindahl index, top share and majority miner count."""
    return blocks.miner_concentration_monthly(_t(spark, base, "blocks"))


def block_gas_utilization(spark, base):
    """Per UTC month: mean block fullness, mean gas limit and exact gas used."""
    return blocks.block_gas_utilization(_t(spark, base, "blocks"))


def block_tx_count_reconcile(spark, base):
    """Distinct blocks whose claimed transaction count differs from the exported transactions."""
    return blocks.block_tx_count_reconcile(_t(spark, base, "blocks"), _t(spark, base, "transactions"))


def competing_blocks(spark, base):
    """Heights holding more than one distinct block, with their sorted hashes."""
    return blocks.competing_blocks(_t(spark, base, "blocks"))


def tx_block_consistency(spark, base):
    """Distinct transactions whose block reference or time disagrees with the blocks export."""
    return blocks.tx_block_consistency(_t(spark, base, "transactions"), _t(spark, base, "blocks"))


def fee_offer_by_miner(spark, base):
    """Per miner: distinct transactions in its blocks and exact sum of gas * gas price."""
    return blocks.fee_offer_by_miner(_t(spark, base, "transactions"), _t(spark, base, "blocks"))


def miner_tx_inclusion(spark, base):
    """Per miner: mean exported transactions per distinct block and share of empty blocks."""
    return blocks.miner_tx_inclusion(_t(spark, base, "blocks"), _t(spark, base, "transactions"))


def block_size_outliers(spark, base):
    """Distinct blocks whose size is more than factor MADs from their month's median."""
    return blocks.block_size_outliers(_t(spark, base, "blocks"))


# Addresses
def top_receivers_by_count(spark, base):
    """The k receivers with the most distinct transactions, with their share of all."""
    return addresses.top_receivers_by_count(_t(spark, base, "transactions"))


def nonce_replays(spark, base):
    """(sender, nonce) pairs used by two or more distinct transactions."""
    return addresses.nonce_replays(_t(spark, base, "transactions"))


def case_variant_addresses(spark, base):
    """Addresses written in more than one form (ASCII case, surrounding spaces) across exports."""
    return addresses.case_variant_addresses(
        _t(spark, base, "transactions"), _t(spark, base, "contracts"), _t(spark, base, "blocks"))


def monthly_active_addresses(spark, base):
    """Distinct senders, receivers and either, per UTC month (addresses as written)."""
    return addresses.monthly_active_addresses(_t(spark, base, "transactions"))


def new_senders_monthly(spark, base):
    """Addresses sending for the first time, per UTC month."""
    return addresses.new_senders_monthly(_t(spark, base, "transactions"))


def sender_retention_cohorts(spark, base):
    """Senders first seen in a month that send again months_after calendar months later."""
    return addresses.sender_retention_cohorts(_t(spark, base, "transactions"))


def watched_receiver_flags(spark, base):
    """Transaction rows per receiver and whether the receiver is on a watch list."""
    return addresses.watched_receiver_flags(_t(spark, base, "transactions"), _t(spark, base, "watchlist"))


def heavy_hitter_receivers(spark, base):
    """Receivers of at least support of all distinct transactions, from a frequent-items sketch."""
    return addresses.heavy_hitter_receivers(_t(spark, base, "transactions"))


# Validation and audits
def transactions_validation(spark, base):
    """Distinct transactions with malformed or missing fields and their sorted problems, kept apart from the
    clean ones.
    """
    folder = new_work_dir(spark, "transactions_validation")
    loads.write_validated_transactions(_t(spark, base, "transactions"), f"{folder}/clean", f"{folder}/quarantine")
    log.warning("transactions_validation written to %s", folder)
    return spark.read.parquet(f"{folder}/quarantine").select("hash", "problems")


def contracts_validation(spark, base):
    """Contracts rows (repeats kept) with malformed flags, addresses or creation blocks."""
    return quality.contracts_validation(_t(spark, base, "contracts"), _t(spark, base, "blocks"))


def blocks_validation(spark, base):
    """Distinct blocks whose miner, size or extra data are malformed or missing."""
    return quality.blocks_validation(_t(spark, base, "blocks"))


def line_width_audit(spark, base):
    """Lines of the raw export per kind (blank, header, data) and field count."""
    return quality.line_width_audit(_t(spark, base, "transaction_lines"))


def transaction_lines_ingest(spark, base):
    """Typed transactions from the well-formed lines of the raw export, repeats kept."""
    lines, folder = _t(spark, base, "transaction_lines"), new_work_dir(spark, "transaction_lines_ingest")
    typed = quality.transaction_lines_ingest(lines)
    loads.write_line_ingest(lines, f"{folder}/typed", f"{folder}/rejected")
    return spark.read.schema(typed.schema).parquet(f"{folder}/typed")


# Loads
def transactions_dedup_load(spark, base):
    """Loads transactions as one row per distinct hash, written partitioned by UTC month, with the count of
    dropped repeats.
    """
    out = new_work_dir(spark, "transactions_dedup_load")
    report = loads.write_transactions_dedup(_t(spark, base, "transactions"), out)
    log.warning("transactions load at %s: %d rows in, %d written, %d repeated rows dropped",
             out, report.rows_in, report.rows_written, report.repeats_dropped)
    return loads.read_transactions_table(spark, out)


def blocks_dedup_load(spark, base):
    """Loads blocks as one row per distinct hash with a competing-height flag, written partitioned by UTC
    month.
    """
    out = new_work_dir(spark, "blocks_dedup_load")
    loads.write_blocks_dedup(_t(spark, base, "blocks"), out)
    return spark.read.parquet(out).select(*loads.BLOCK_COLUMNS, "competing")


def clean_ledger_build(spark, base):
    """Writes one clean, enriched row per transaction: addresses in one form, restored times, miner, contract flag
    and fee offer.
    """
    out = new_work_dir(spark, "clean_ledger_build")
    tables = [_t(spark, base, name) for name in ("transactions", "blocks", "contracts")]
    loads.write_clean_ledger(*tables, out)
    log.warning("clean_ledger_build written to %s", out)
    return spark.read.parquet(out).drop("month_start")


def contracts_upsert(spark, base, folder=None, batch_id=None):
    """Merges the contracts export into the versioned registry in ``folder``, one row per address, latest row winning.

    ``batch_id`` names the batch: merging it again changes nothing, while another batch counts even if its rows are
    the same. A registry that is to be kept therefore needs one; without a ``folder``, a new registry is made.
    """
    if folder and batch_id is None:
        raise ValueError("a batch merged into an existing registry needs a batch_id")
    registry = loads.Registry(folder or new_work_dir(spark, "contracts_upsert"))
    merged = registry.merge(spark, _t(spark, base, "contracts"), "first" if batch_id is None else str(batch_id))
    return merged.select(*loads.CONTRACT_COLUMNS, "rows_seen")


# Streams over the export folder. A run with the ``folder`` of an earlier one goes on where that stopped.
def _stream(spark, base, table, job, folder):
    """The export of ``table`` as a stream: its own folder of part files, or its file within ``base``."""
    paths = StreamPaths(folder or new_work_dir(spark, job))
    own = table_path(base, table)
    first = spark.read.parquet(own).select("_metadata.file_path").first()  # works wherever Spark can read
    if first and not first[0].endswith(f"/{table}.parquet"):
        return export_stream(spark, own, table, max_files_per_trigger=FILES_PER_BATCH), paths
    return export_stream(spark, base, table, file_glob=f"{table}.parquet"), paths


def stream_monthly_value_stats(spark, base, folder=None):
    """Monthly mean wei and row count kept current while transactions stream in; changed months are
    upserted.
    """
    s, paths = _stream(spark, base, "transactions", "stream_monthly_value_stats", folder)
    streams.run_monthly_value_stats(s, paths)
    return streams.read_monthly_value_stats(spark, paths)


def stream_transactions_dedup(spark, base, folder=None):
    """Appends each distinct hash once to a Parquet table partitioned by UTC month."""
    s, paths = _stream(spark, base, "transactions", "stream_transactions_dedup", folder)
    streams.run_transactions_dedup(s, paths)
    return streams.read_transactions_dedup(spark, paths)


def stream_gas_price_windows(spark, base, folder=None):
    """Hourly event-time gas price windows over the transactions stream, window state in the checkpoint."""
    s, paths = _stream(spark, base, "transactions", "stream_gas_price_windows", folder)
    streams.run_gas_price_windows(s, paths)
    return streams.read_gas_price_windows(spark, paths)


def stream_late_rows(spark, base, folder=None):
    """Reports late rows per micro-batch, carrying the newest time seen between batches."""
    s, paths = _stream(spark, base, "transactions", "stream_late_rows", folder)
    streams.run_late_rows(s, paths)
    return streams.read_late_rows(spark, paths)


def stream_block_ingest_restart(spark, base, folder=None):
    """Upserts blocks by hash: each distinct hash is appended once, however often it arrives."""
    s, paths = _stream(spark, base, "blocks", "stream_block_ingest_restart", folder)
    streams.run_block_ingest(s, paths)
    return streams.read_block_ingest(spark, paths)


def stream_contract_gas_monthly(spark, base, folder=None):
    """Monthly mean gas of streamed transactions joined to the static contracts table."""
    s, paths = _stream(spark, base, "transactions", "stream_contract_gas_monthly", folder)
    streams.run_contract_gas(s, _t(spark, base, "contracts"), paths)
    return streams.read_contract_gas(spark, paths)


def incremental_monthly_stats(spark, base, folder=None):
    """Folds each arriving batch into the monthly table, upserting only the changed months."""
    s, paths = _stream(spark, base, "transactions", "incremental_monthly_stats", folder)
    streams.run_incremental_monthly_stats(s, paths)
    return streams.read_incremental_monthly_stats(spark, paths)


def stream_transaction_blocks(spark, base, folder=None):
    """Joins transactions and blocks while both stream in: each transaction with its block's miner and time."""
    t, paths = _stream(spark, base, "transactions", "stream_transaction_blocks", folder)
    b, _ = _stream(spark, base, "blocks", "stream_transaction_blocks", paths.root)
    streams.run_transaction_blocks(t, b, paths)
    return streams.read_transaction_blocks(spark, paths)


def stream_watched_outflow_alerts(spark, base, folder=None):
    """Alerts for watched wallets that have sent more than 1000 ether within an hour, late transfers included."""
    s, paths = _stream(spark, base, "transactions", "stream_watched_outflow_alerts", folder)
    outflows.run_watched_outflow_alerts(s, _t(spark, base, "watchlist"), paths)
    return outflows.read_watched_outflow_alerts(spark, paths)


def surviving_chain_ledger(spark, base, folder=None):
    """Keeps a ledger of the transactions in surviving blocks while both exports arrive, and takes back those that lose."""
    t, paths = _stream(spark, base, "transactions", "surviving_chain_ledger", folder)
    b, _ = _stream(spark, base, "blocks", "surviving_chain_ledger", paths.root)
    chain.run_surviving_chain(t, b, paths)
    return chain.read_surviving_chain(spark, paths)


# Reports
def ranked_contract_report(spark, base):
    """RANK:n,ADDRESS:a,VALUE:v lines for the top contracts by wei received."""
    report = reports.ranked_contract_report(_t(spark, base, "transaction_lines"), _t(spark, base, "contracts"))
    return _after_writing(spark, report, "ranked_contract_report", write_lines)


def ranked_miner_report(spark, base):
    """RANK:n,MINER:m,SIZE OF BLOCKS MINED:s lines for the top miners by block bytes."""
    return _after_writing(spark, reports.ranked_miner_report(_t(spark, base, "blocks")), "ranked_miner_report", write_lines)


def monthly_gas_series_export(spark, base):
    """The three monthly gas series relabelled like 'Aug-15', without the 'other' row."""
    cohort = gas.watched_cohort(_t(spark, base, "watchlist"))
    series = reports.monthly_gas_series_export(_t(spark, base, "transactions"), _t(spark, base, "contracts"), cohort)
    return _after_writing(spark, series, "monthly_gas_series_export", reports.write_gas_series)


def full_report_run(spark, base):
    """Runs the eight core ledger analyses and writes each to its own run-stamped folder."""
    return reports.full_report_run(spark, base, new_work_dir(spark, "full_report_run"))


# Transaction graph
def address_pagerank(spark, base):
    """PageRank of every address, edges weighted by distinct transactions between them."""
    return graphs.address_pagerank(_t(spark, base, "transactions"))


def address_components(spark, base):
    """Connected address groups: each address's smallest connected address and the group size."""
    return graphs.address_components(_t(spark, base, "transactions"))


def address_communities(spark, base):
    """Groups of addresses that deal mostly with each other, each with its smallest address and its size."""
    return graphs.address_communities(_t(spark, base, "transactions"))


def exchange_hops(spark, base):
    """Addresses within max_hops directed transaction hops of watched wallets, with the hop count."""
    return graphs.exchange_hops(_t(spark, base, "transactions"), _t(spark, base, "watchlist"))


def watched_funds_trace(spark, base):
    """Addresses that wei from watched wallets can have reached in time order, when it first did, and through whom."""
    return graphs.watched_funds_trace(_t(spark, base, "transactions"), _t(spark, base, "watchlist"))


# Models and similarity
def erc20_classifier(spark, base):
    """Learns fungible-token contracts from their function selectors, saves the model and scores every
    address.
    """
    model_path = new_work_dir(spark, "erc20_classifier") + "/model"
    return models.erc20_classifier(_t(spark, base, "contracts"), model_path)


def gas_price_forecast(spark, base):
    """Next month's mean daily gas price from a log-linear trend of the monthly history."""
    return models.gas_price_forecast(_t(spark, base, "transactions"))


def sender_clusters(spark, base):
    """k-means clusters of senders over standardised behaviour features."""
    return models.sender_clusters(_t(spark, base, "transactions"))


def value_anomaly_scores(spark, base):
    """Per distinct transaction: z-scores of log value, gas and gas price against its sender."""
    return models.value_anomaly_scores(_t(spark, base, "transactions"))


def bytecode_near_duplicates(spark, base):
    """Pairs of distinct addresses (a < b) whose code has exact Jaccard similarity >= threshold."""
    return similarity.bytecode_near_duplicates(_t(spark, base, "contracts"))


# Further ledger analyses
def monthly_block_gas_used(spark, base):
    """Per UTC month over distinct blocks: gas actually used (total and per block) and claimed
    transactions.
    """
    return blocks.monthly_block_gas_used(_t(spark, base, "blocks"))


def miner_gas_price_floor_monthly(spark, base):
    """Per miner and UTC month: the lowest and median gas price of the transactions it included."""
    return blocks.miner_gas_price_floor_monthly(_t(spark, base, "transactions"), _t(spark, base, "blocks"))


def top_contracts_by_gas(spark, base):
    """The k contracts whose matched transaction rows provided the most gas."""
    return contracts.top_contracts_by_gas(_t(spark, base, "transactions"), _t(spark, base, "contracts"))



def monthly_fee_offer_by_contract_class(spark, base):
    """Per UTC month and receiver class: distinct transactions and exact gas * gas price offered."""
    return contracts.monthly_fee_offer_by_contract_class(_t(spark, base, "transactions"), _t(spark, base, "contracts"))



def monthly_contract_value_by_class(spark, base):
    """Per UTC month and receiver class: distinct transactions and exact wei received."""
    return contracts.monthly_contract_value_by_class(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


# Statements, round trips and contract use
def address_monthly_balances(spark, base):
    """Per address and UTC month: exact wei received and sent, and the running balance."""
    return transfers.address_monthly_balances(_t(spark, base, "transactions"))


def round_trip_transfers(spark, base):
    """Pairs of addresses that sent wei both ways, with the exact amount each way."""
    return transfers.round_trip_transfers(_t(spark, base, "transactions"))


def receiver_class_transitions(spark, base):
    """Addresses whose token class changes between contracts rows, with the blocks where it changed."""
    return calls.receiver_class_transitions(_t(spark, base, "contracts"))


def contract_function_calls(spark, base):
    """Per contract and called function: calls, senders and whether the contract declares it."""
    return calls.contract_function_calls(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def contract_complexity_monthly(spark, base):
    """Per UTC month over contract calls: mean gas, mean code size and their correlation."""
    return calls.contract_complexity_monthly(_t(spark, base, "transactions"), _t(spark, base, "contracts"))


def network_hash_rate_monthly(spark, base):
    """Per UTC month: counted blocks, mean difficulty and the network's hashes per second."""
    return blocks.network_hash_rate_monthly(_t(spark, base, "blocks"))


def contract_class_at_call(spark, base):
    """Writes the dated history of all contracts and gives each call the token class its receiver had at that block."""
    out = new_work_dir(spark, "contract_history")
    calls.contract_history(_t(spark, base, "contracts")).write.parquet(out)
    log.warning("contract history written to %s", out)
    return calls.contract_class_at_call(_t(spark, base, "transactions"), spark.read.parquet(out))


def address_profiles(spark, base):
    """Per address: lifetime, traffic and exact wei each way, counterparties, mined blocks and whether it is a contract."""
    return transfers.address_profiles(*(_t(spark, base, name) for name in ("transactions", "blocks", "contracts")))


def block_documents(spark, base):
    """Writes every block with its transactions as one line of JSON, and returns the documents as read from there."""
    out = new_work_dir(spark, "block_documents")
    documents = blocks.block_documents(_t(spark, base, "blocks"), _t(spark, base, "transactions"))
    documents.write.json(out, ignoreNullFields=False)
    log.warning("block_documents written to %s", out)
    return spark.read.schema(documents.schema).json(out)
