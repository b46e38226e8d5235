"""Quality rules whose cutoffs are proven on labelled documents.

Each rule compares one measure of a text with a cutoff. Loose cutoffs are tried
first; a stricter one is allowed only while an exact binomial test shows, for
the good documents of its language, that the rule rejects less than its part of
the permitted share. The tests of all rules and languages together err with at
most the stated probability (Bonferroni); stopping at the first failure keeps
that true for any number of cutoffs. Among the allowed cutoffs, the one that
best separates the labelled documents is used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored

_SPACE = r"[\x20\x09-\x0D]+"


def _repeated_words() -> Column:
    """Words inside 3-word windows that occur at least twice, from ``words`` and the sorted window list ``sorted``.

    Every entry of ``sorted`` holds a window's hash and its position, so equal
    windows are neighbours; their words decide.
    """
    def same(a: Column, b: Column) -> Column:
        one, other = F.get("sorted", a), F.get("sorted", b)
        return F.coalesce(reduce(Column.__and__, (
            F.get("words", one["at"] + k) == F.get("words", other["at"] + k) for k in range(3)),
            one["hash"] == other["hash"]), F.lit(False))

    numbers = F.sequence(F.lit(0), F.size("sorted") - 1)
    return F.transform(F.filter(numbers, lambda k: same(k, k - 1) | same(k, k + 1)), lambda k: F.get("sorted", k)["at"])


def text_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``keep`` columns and five counts for every text.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in
    them), ``n_symbols`` (any of #*$%&|<>), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words inside 3-word
    windows that the text holds more than once). Null and empty texts count 0.
    The measures are stored in the session's shared folder, as several steps read them.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda k: F.struct(
        F.xxhash64(*(F.get("words", k + i) for i in range(3))).alias("hash"), k.alias("at")))
    starts = F.col("starts")
    covered = F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0), lambda total, k: total + F.least(
        F.lit(3), F.coalesce(F.get(starts, k + 1) - F.get(starts, k), F.lit(3))))
    none = F.array().cast("array<int>")
    measures = (
        docs.select(F.col(doc_id).alias("doc_id"), *keep, F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("words", F.filter(F.split("text", _SPACE), lambda w: w != ""))
        .select("doc_id", *keep, "words", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("sorted", F.when(F.col("n_words") > 3, F.sort_array(windows)))
        .withColumn("starts", F.when(F.col("n_words") > 3, F.sort_array(_repeated_words())).otherwise(none))
        .withColumn("n_repeat_words", F.when(F.size("starts") > 0, covered).otherwise(0).cast("long"))
        .drop("words", "lines", "sorted", "starts"))
    return stored(measures, "text-measures")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def ratios() -> dict[str, Column]:
    """The rules' measures in thousandths, of which the first 14 binary digits count; higher is worse.

    So a measure has at most 16,384 values below 16.384 and 8,192 in every doubling above.
    """
    def per(top: Column, bottom: str) -> Column:
        exact = F.floor(1000 * top / F.greatest(F.col(bottom), F.lit(1)))
        return exact - exact % F.pow(F.lit(2.0), F.greatest(F.length(F.bin(exact)) - 14, F.lit(0))).cast("long")

    return {"symbols": per(F.col("n_symbols"), "n_words"), "dup_lines": per(F.col("n_dup_lines"), "n_words"),
            "repeats": per(F.col("n_repeat_words"), "n_words"), "long_words": per(F.col("word_chars"), "n_words"),
            "short_words": per(F.col("n_words"), "word_chars")}


def most_rejections(n: Column, share: float, error: float) -> Column:
    """The largest k with P(Binomial(n, share) <= k) <= error, or -1: so few rejections prove a rate below ``share``."""
    odds = F.log(F.lit(share / (1 - share)))
    start = F.struct((n * F.log(F.lit(1 - share))).alias("term"), (n * F.log(F.lit(1 - share))).alias("sum"),
                     F.lit(-1).alias("best"))

    def add(state: Column, k: Column) -> Column:  # before: the sum is log P(X <= k)
        term = state["term"] + F.log((n - k) / (k + 1.0)) + odds
        high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"),
                        F.when(state["sum"] <= F.log(F.lit(error)), k.cast("int")).otherwise(state["best"]).alias("best"))

    # Above the mean the probability exceeds any useful error, so the search ends there.
    return F.aggregate(F.sequence(F.lit(0), F.ceil(n * share).cast("int")), start, add, lambda state: state["best"])


def proven_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = 0.02,
                   error: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff``: values above a cutoff are rejected.

    ``labels`` gives documents a ``quality`` of 0 or 1. In every stratum, all
    rules together reject less than ``share`` of the good documents, with
    probability 1 - ``error`` for all strata at once. A stratum with too few
    good documents to prove anything has no cutoffs. Copies prove nothing, so a
    ``doc_id`` counts once, with the lowest of its labels, however often it occurs.
    """
    rules = ratios()
    values = F.array(*(F.struct(F.lit(r).alias("rule"), c.alias("value")) for r, c in rules.items()))
    known = measures.join(labels.select("doc_id", "quality").dropna(), "doc_id").where(~base_failed()).groupBy("doc_id").agg(
        F.min(F.struct("quality", F.coalesce(stratum, F.lit("")).alias("stratum"), values.alias("values"))).alias("x"))
    counts = known.select("x.stratum", "x.quality", F.explode("x.values").alias("v")).groupBy(
        "stratum", "v.rule", "v.value").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    family = Window.partitionBy("stratum", "rule")
    above = family.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    tests = counts.select("stratum").distinct().count() * len(rules)
    tried = counts.withColumns({
        "good_above": F.coalesce(F.sum("good").over(above), F.lit(0)),
        "bad_above": F.coalesce(F.sum("bad").over(above), F.lit(0)), "n": F.sum("good").over(family)})
    limits = tried.select("stratum", "rule", "n").distinct().withColumn(
        "most", most_rejections(F.col("n"), share / len(rules), error / max(tests, 1)))
    # Ten good documents weigh more than the bad ones they take along unless these are ten times as many.
    gain = F.struct((F.col("bad_above") - 10 * F.col("good_above")).alias("gain"), F.col("value").alias("value"))
    return tried.join(limits.drop("n"), ["stratum", "rule"]).where("good_above <= most").groupBy("stratum", "rule").agg(
        F.max(gain)["value"].alias("cutoff"))


def judge(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed`` and ``kept``: passed the base rules and every cutoff of its stratum."""
    rules = ratios()
    wide = cutoffs.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"most_{r}") for r in rules))
    passed = reduce(Column.__and__, (F.coalesce(c <= F.col(f"most_{r}"), F.lit(True)) for r, c in rules.items()))
    judged = measures.withColumn("stratum", F.coalesce(stratum, F.lit(""))).join(wide, "stratum", "left")
    return judged.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passed).drop(
        "stratum", *(f"most_{r}" for r in rules))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of the ``documents`` table, with cutoffs proven on ``labels``."""
    measures = text_measures(spark.read.parquet(f"{folder}/documents.parquet"), keep=("lang",))
    cutoffs = proven_cutoffs(measures, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(measures, cutoffs).drop("lang")
