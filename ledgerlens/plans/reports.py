"""Report renderings and the one-call run of the eight core ledger analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import chart_label
from ledgerlens.plans import blocks as block_plans
from ledgerlens.plans import contracts as contract_plans
from ledgerlens.plans import gas as gas_plans
from ledgerlens.plans import value as value_plans
from ledgerlens.sources import load_export, read_lines
from ledgerlens.sources.csv import read_csv_export
from ledgerlens.sources.tables import LAYOUTS
from ledgerlens.sources.sinks import export_series_csv, run_folder, write_lines, write_single_file


def ranked_contract_report(lines: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """``RANK:n,ADDRESS:a,VALUE:v`` lines for the top contracts by wei received."""
    top = contract_plans.top_contracts_by_value(lines, contracts, k)
    return top.select("rank", F.concat(
        F.lit("RANK:"), F.col("rank").cast("string"), F.lit(",ADDRESS:"), F.col("address"),
        F.lit(",VALUE:"), F.col("total_value").cast("string")).alias("line")).orderBy("rank")


def ranked_miner_report(blocks: DataFrame, k: int = 10) -> DataFrame:
    """``RANK:n,MINER:m,SIZE OF BLOCKS MINED:s`` lines for the top miners by block bytes."""
    top = block_plans.top_miners_by_size(blocks, k)
    return top.select("rank", F.concat(
        F.lit("RANK:"), F.col("rank").cast("string"), F.lit(",MINER:"), F.coalesce(F.col("miner"), F.lit("")),
        F.lit(",SIZE OF BLOCKS MINED:"), F.col("total_size").cast("string")).alias("line")).orderBy("rank")


RANKED_MINER_REPORT_SQL = """
WITH t AS (SELECT miner, CAST(sum(size) AS BIGINT) AS total_size FROM blocks WHERE size IS NOT NULL GROUP BY miner),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_size DESC, miner ASC NULLS FIRST) AS BIGINT) AS rank, miner,
             total_size FROM t ORDER BY rank LIMIT 10)
SELECT rank, 'RANK:' || rank || ',MINER:' || coalesce(miner, '') || ',SIZE OF BLOCKS MINED:' || total_size AS line
FROM r ORDER BY rank
"""


def monthly_gas_series_export(tx: DataFrame, contracts: DataFrame, cohort: DataFrame) -> DataFrame:
    """The three monthly gas series relabelled like 'Aug-15', without the 'other' row."""
    parts = [
        ("gas_price", gas_plans.gas_price_series(tx).withColumnRenamed("avg_gas_price", "value")),
        ("contract_gas", gas_plans.contract_gas_series(tx, contracts).withColumnRenamed("avg_gas", "value")),
        ("cohort_gas", gas_plans.cohort_gas_series(tx, contracts, cohort).withColumnRenamed("avg_gas", "value")),
    ]
    out = None
    for name, series in parts:
        s = series.select(F.lit(name).alias("series"), F.col("m").alias("month_start"),
                          chart_label("m").alias("label"), "value")
        out = s if out is None else out.unionByName(s)
    return out.orderBy("series", "month_start")


def write_gas_series(export: DataFrame, folder: str) -> dict[str, str]:
    """One headerless ``label,value`` CSV per series, chronological, under ``folder``."""
    paths = {}
    for name in ("gas_price", "contract_gas", "cohort_gas"):
        paths[name] = export_series_csv(export.where(F.col("series") == name), f"{folder}/{name}")
    return paths


def write_monthly_series(series: DataFrame, folder: str) -> str:
    """Writes a series of ``MM/YYYY`` months and values as headerless CSV with labels like 'Aug-15', without 'other'."""
    start = F.try_to_timestamp(F.concat(F.lit("01/"), "month"), F.lit("dd/MM/yyyy")).cast("date")
    months = series.select(start.alias("month_start"), F.col(series.columns[1]).alias("value")).where("month_start IS NOT NULL")
    return export_series_csv(months.withColumn("label", chart_label("month_start")), folder)


REPORT_INPUTS = ("transaction_lines", "transactions", "contracts", "blocks", "watchlist")


def load_report_inputs(spark: SparkSession, tables: str | dict[str, str], input_format: str = "parquet"
                       ) -> dict[str, DataFrame]:
    """The report's inputs from a folder of ``{table}.parquet`` or ``{table}.csv`` exports, or from one path per table.

    With ``input_format="csv"`` each path is a headered CSV export bound by
    position (the raw transactions lines are read as plain text) and the
    watch list is a two-column CSV.
    """
    out = {}
    for name in REPORT_INPUTS:
        if isinstance(tables, str):
            out[name] = load_export(spark, tables, name)
        elif input_format == "parquet":
            out[name] = spark.read.parquet(tables[name]).select(*LAYOUTS[name])
        elif name == "transaction_lines":
            out[name] = read_lines(spark, tables[name])
        else:
            out[name] = read_csv_export(spark, tables[name], name)
    return out


def full_report_run(spark: SparkSession, tables: str | dict[str, str], out_base: str,
                    at: dt.datetime | None = None, input_format: str = "parquet") -> DataFrame:
    """Runs the eight core ledger analyses and writes each to its own run-stamped folder.

    ``tables`` is a folder of Parquet exports or a mapping from table name to
    path (Parquet, or CSV/text with ``input_format="csv"``). Results are
    small (months, top-k lists, class counts), so each is written as one
    sorted text part. Returns one row per analysis: its name, folder and row
    count.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    inputs = load_report_inputs(spark, tables, input_format)
    lines, tx, contracts, blocks = (inputs[n] for n in ("transaction_lines", "transactions", "contracts", "blocks"))
    cohort = gas_plans.watched_cohort(inputs["watchlist"])
    analyses = [
        ("monthly_value_stats", value_plans.monthly_value_stats(lines), [F.desc("avg_value"), "month"]),
        ("top_contracts_by_value", ranked_contract_report(lines, contracts), ["rank"]),
        ("top_miners_by_size", ranked_miner_report(blocks), ["rank"]),
        ("contract_type_counts", contract_plans.contract_type_counts(contracts), ["contract_type"]),
        ("monthly_avg_gas_price", gas_plans.monthly_avg_gas_price(tx), [_chronological_key()]),
        ("monthly_avg_contract_gas", gas_plans.monthly_avg_contract_gas(tx, contracts), [_chronological_key()]),
        ("monthly_avg_cohort_gas", gas_plans.monthly_avg_cohort_gas(tx, contracts, cohort), [_chronological_key()]),
        ("block_overhead_bits", block_plans.block_overhead_bits(blocks), ["metric"]),
    ]
    written = []
    for name, df, order in analyses:
        folder = run_folder(out_base, name, at)
        if name in ("top_contracts_by_value", "top_miners_by_size"):
            write_lines(df, folder)
        else:
            write_single_file(df, folder, order)
        written.append((name, folder, spark.read.text(folder).count()))
    return spark.createDataFrame(written, "analysis string, folder string, rows bigint")


def _chronological_key():
    """Sort key of an 'MM/YYYY' month label as 'YYYYMM', with 'other' after every month."""
    m = F.col("month")
    return F.when(m == "other", F.lit("999999")).otherwise(F.concat(F.substring(m, 4, 4), F.substring(m, 1, 2)))
