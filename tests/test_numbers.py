"""Wei parsing and wide totals."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import halves_to_double, parse_long, parse_wei, wei_halves, wei_magnitude, wei_status


def test_parse_and_status(spark):
    # Made-up value texts covering each status.
    texts = ["12", " +5 ", "-0", "1.5", "1e3", "", "   ", None, "9" * 38, "9" * 39, "0x1f", "1_000", "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(parse_wei("v").cast("string"), wei_status("v"), wei_magnitude("v"), parse_long("v")).collect()
    assert [r[0] for r in got] == ["12", "5", "0", None, None, None, None, None, "9" * 38, None, None, None, None]
    assert [r[1] for r in got] == ["valid", "valid", "valid", "not_integer", "not_integer", "empty", "empty", "null",
                                   "valid", "too_long", "not_integer", "not_integer", "not_integer"]
    assert [r[2] for r in got][:4] == [1, 0, -1, None]
    assert got[9][3] is None and got[0][3] == 12


def test_wide_totals_round_once(spark):
    # Made-up groups whose totals reach past 38 digits.
    rng = random.Random(5)
    groups = [[rng.choice([1, -1]) * rng.randint(0, 10 ** rng.randint(1, 38) - 1) for _ in range(rng.randint(1, 12))]
              for _ in range(200)]
    df = spark.createDataFrame([(g, str(v)) for g, vals in enumerate(groups) for v in vals], "g int, v string")
    hi, lo = wei_halves("v")
    out = df.groupBy("g").agg(F.sum(hi).alias("h"), F.sum(lo).alias("l")).select(
        "g", halves_to_double("h", "l").alias("d")).collect()
    assert all(r["d"] == float(Decimal(sum(groups[r["g"]]))) for r in out)
