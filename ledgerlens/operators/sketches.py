"""Bounded-memory summaries computed inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; shipping them by value
# means executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], key: str, counters: int) -> Iterator[pd.DataFrame]:
    """Mergeable Misra-Gries summary of one partition, fed an Arrow batch at a time.

    Each batch is counted exactly and merged into the running summary; when
    the summary exceeds ``counters`` keys, the (counters+1)-th largest count
    is subtracted from every key and non-positive keys are dropped. Every
    count then undercounts by at most n/(counters+1) for n items seen.
    """
    summary = pd.Series(dtype="float64")
    for batch in batches:
        counts = batch[key].value_counts(dropna=True).astype("float64")
        summary = summary.add(counts, fill_value=0.0)
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({key: summary.index.astype(str), "count_estimate": summary.to_numpy()})


def frequent_items(df: DataFrame, key: str, counters: int = 2000) -> DataFrame:
    """``key, count_estimate``: candidate frequent keys with merged lower-bound counts.

    Partitions are summarised independently (bounded by ``counters`` keys
    each) and the summaries are summed per key, which keeps the error bound:
    each estimate is below the true count by at most N/(counters+1).
    """
    schema = f"{key} string, count_estimate double"
    parts = df.select(key).mapInPandas(lambda it: _misra_gries(it, key, counters), schema)
    return parts.groupBy(key).agg(F.sum("count_estimate").alias("count_estimate"))
