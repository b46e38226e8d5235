"""Texts that end in a line break are not numbers, addresses or hex."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import is_address, parse_wei


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", "\u2028"])
def test_line_break_at_the_end_is_refused(spark, end):
    # Made-up values, each valid without its ending.
    df = spark.createDataFrame([("99999999999999999999" + end, "0x" + "a" * 40 + end)], "value string, address string")
    row = df.select(parse_wei("value").alias("wei"), is_address("address").alias("ok")).first()
    assert row.wei is None and not row.ok
    plain = df.select(F.lit("12").alias("value")).select(parse_wei("value").alias("wei")).first()
    assert plain.wei == 12
