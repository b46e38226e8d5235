"""Every analysis with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.plans import addresses, blocks, calls, contracts, gas, graphs, loads, quality, reports, transfers, value
from ledgerlens.streaming import chain, outflows
from ledgerlens.streaming import ledger as streams
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

MODULES = (value, transfers, calls, contracts, gas, blocks, addresses, quality, loads, streams, chain, outflows, reports, graphs)
PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(m, name))
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_")
)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb_small(spark, duck_small, name, sql):
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    assert_same_rows(df.collect(), duck_small.execute(sql).fetchall())


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb_mid(spark, duck_mid, name, sql):
    df = getattr(jobs, name)(spark, sf_dir("sf0.01"))
    assert_same_rows(df.collect(), duck_mid.execute(sql).fetchall())


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb_odd(spark, duck_odd, name, sql):
    df = getattr(jobs, name)(spark, sf_dir("odd"))
    assert_same_rows(df.collect(), duck_odd.execute(sql).fetchall())


def test_column_names_match_sql(spark, duck_small):
    for name, sql in PAIRS:
        df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
        cols = [d[0] for d in duck_small.execute(sql).description]
        assert df.columns == cols, name
