"""Stages of the corpus pipeline on rows with null and repeated ids, made up for the tests."""

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def test_mix_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text {i} of ten words or so", "web") for i in range(60)]
    mix = Counter(r["text"] for r in corpus_pipeline.mixed(spark, spark.createDataFrame(rows, COLUMNS), "").collect())
    # One source gives one and a half times its words: each row once or twice.
    assert set(mix) == {text for _, text, _ in rows} and set(mix.values()) <= {1, 2} and mix.total() == 90


def test_one_row_stays_of_each_group_of_copies(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(5, text("a"), "x"), (5, text("a"), "x"), (3, text("b"), "x"), (2, text("b"), "y"), (5, text("c"), "x"),
            (None, text("d"), "x"), (None, text("d"), "x"), (None, text("b"), "x"), (9, text("e"), "x")]
    left = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert sorted(map(tuple, left), key=lambda r: r[1]) == [
        (5, text("a"), "x"), (2, text("b"), "y"), (5, text("c"), "x"), (None, text("d"), "x"), (9, text("e"), "x")]


def test_extra_columns_keep_their_names_and_values(spark):
    # Made-up columns named like those that the stages add for themselves.
    names = ["doc_id", "text", "source", "lang", "n_chars", "ROW", "row_", "col", "copies", "class_id", "lang_pred", "score", "ambiguous"]
    texts = ["the cat sat on the mat and looked at the dog", "der Hund und die Katze sind nicht im Haus gewesen"]
    rows = [(i, f"{texts[i % 2]} {i}", "web", "en" if i % 2 == 0 else "de", 50, *[f"{c}{i}" for c in range(8)]) for i in range(40)]
    docs = spark.createDataFrame(rows, names)
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, "")
        assert left.columns == names
        extra = {tuple(r)[5:] for r in left.collect()}
        assert extra and extra <= {r[5:] for r in rows}
