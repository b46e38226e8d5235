"""Text measures against plain Python, binomial limits against exact sums, and cutoffs on made-up labels."""

import random
import re
from math import comb

from pyspark.sql import functions as F

from ledgerlens.llm.rules import judge, most_rejections, proven_cutoffs, ratios, text_measures


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))


def test_measures(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a", "a b", "a b c", "a a a a", " x y z x y z\n", "é|é\n\né|é\n \t\n \t", "a\x0bb\x85c"]
    texts += [rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in rng.choices("a b c d& é #".split(), k=n))
              for n in range(3, 60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in text_measures(df).collect()}
    assert got == {i: direct(t) for i, t in enumerate(texts)}


def test_binomial_limits_are_exact(spark):
    def limit(n, p, error):
        total, best = 0.0, -1
        for k in range(n + 1):
            total += comb(n, k) * p ** k * (1 - p) ** (n - k)
            if total > error:
                return best
            best = k
        return best
    for p, error in ((0.1, 0.05), (0.02, 0.001)):
        rows = spark.createDataFrame([(n,) for n in (1, 30, 200, 999)], "n long").select(
            "n", most_rejections(F.col("n"), p, error).alias("k")).collect()
        assert {r.n: r.k for r in rows} == {n: limit(n, p, error) for n in (1, 30, 200, 999)}


def test_cutoffs_reject_junk_and_spare_good_texts(spark):
    rng = random.Random(1)  # made-up texts: prose and tables full of bars
    def prose(sign): return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + sign for _ in range(80))
    rows = [(i, prose(" |" if i % 10 == 0 else ""), "en" if i % 3 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3000)], "doc_id long, quality int")
    measures = text_measures(docs, keep=("lang",))
    verdict = {r.doc_id: r.kept for r in judge(measures, proven_cutoffs(measures, labels, share=0.05)).collect()}
    assert not any(verdict[i] for i in range(0, 3000, 10))
    assert sum(verdict.values()) >= 0.95 * 2700


def test_copies_prove_nothing(spark):
    def cutoffs(copies):
        rows = [(i, "word " * (50 + i) + "x y z " * 2, "en") for i in range(40)] * copies
        measures = text_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string"), keep=("lang",))
        labels = spark.createDataFrame([(i, 1) for i in range(40)] * copies, "doc_id long, quality int")
        return proven_cutoffs(measures.withColumn("n_repeat_words", F.lit(0)), labels, share=0.3).count()
    assert cutoffs(20) == cutoffs(1) == 0


def test_measures_have_no_upper_end(spark):
    words = spark.createDataFrame([(1, n, 1) for n in (0, 16, 17, 40, 10 ** 6, 10 ** 6 + 1000)], "n_words long, word_chars long, one int")
    counts = words.withColumns({c: F.lit(0) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")})
    assert [r[0] for r in counts.select(ratios()["long_words"]).collect()] == [0, 16_000, 17_000, 40_000, 999_948_288, 1_000_996_864]


def test_no_labels_means_no_cutoffs(spark):
    docs = spark.createDataFrame([(1, "word " * 60, "en"), (2, "a b c " * 20 + "x", None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    measures = text_measures(docs, keep=("lang",))
    assert {r.doc_id: r.base_failed for r in judge(measures, proven_cutoffs(measures, none)).collect()} == {1: True, 2: True}
