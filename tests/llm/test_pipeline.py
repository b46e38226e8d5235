"""The stages from raw documents to training sequences."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, at_target_weights, run, without_near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    def text(topic):
        return " ".join(f"{topic}{k}" for k in range(60))

    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (3, text("b")), (3, text("b")),  # loaded twice
            (None, text("a")), (None, text("c")), (None, text("c")), (None, text("c") + " more"), (None, text("d")),
            (4, text("e")), (4, text("f")), (4, text("f") + " more"),  # one id for two documents
            (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "")[:1]) for r in without_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, "a"), (3, "b"), (None, "c"), (None, "d"), (4, "e"), (4, "f"), (5, ""), (6, "")], key=str)


def test_mixing_keeps_rows_with_missing_and_shared_ids_apart(spark):
    rows = [(None, f"text number {k} of these", "en", "a1", 1) for k in range(12)]
    rows += [(7, "shared id", "en", "a1", 1), (7, "shared id", "en", "a2", 1), (8, "twice", "en", "a1", 1), (8, "twice", "en", "a1", 1)]
    drawn = Counter(tuple(r) for r in at_target_weights(spark, spark.createDataFrame(rows, DOCS), "").collect())
    assert drawn == Counter(rows)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: toxic ones with a telling word, near copies, a notice in every text, and odd rows."""
    folder = tmp_path_factory.mktemp("corpus")
    rows, labels = [], []
    for k in range(120):
        toxic = k % 4 == 0
        words = " ".join(f"w{k}x{j}" for j in range(40)) + (" vilething" if toxic else " harmless")
        rows.append((k, f"All rights reserved\n{words}", ["en", "de"][k % 2], f"s{k % 3}", 0))
        labels.append((k, 1 - k % 2, int(toxic)))
    rows += [(200 + k, rows[k][1] + " more", "en", "s1", 0) for k in (1, 2, 3)] + [rows[5], rows[5]]
    rows += [(300, None, None, None, None), (301, "", "en", "s1", 0), (None, "no id here", "en", "s1", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_take_effect_in_turn(spark, corpus):
    stages, docs = dict(STAGES), spark.read.parquet(f"{corpus}/documents.parquet")
    clean = stages["toxicity"](spark, docs, corpus)
    assert sorted(r.doc_id or -1 for r in clean.collect()) == sorted((r.doc_id or -1) for r in docs.collect() if "vilething" not in (r.text or ""))
    plain = stages["line dedup"](spark, clean, corpus)
    assert plain.count() == clean.count() and not plain.where("text like '%rights%'").count()
    single = stages["near-duplicate removal"](spark, plain, corpus)
    assert single.count() == clean.count() - 5 and single.columns == docs.columns
    assert run(spark, corpus).count() > 0


def test_empty_corpus(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert run(spark, str(tmp_path)).collect() == []
