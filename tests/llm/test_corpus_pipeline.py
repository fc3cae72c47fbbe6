"""Stages of the corpus pipeline on rows whose ids are missing, repeated or shared."""

from __future__ import annotations

import corpus_pipeline


def _words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Invented texts: repeated rows, copies without an id, and an id shared by a copy and a text of its own.
    a, b, c, own = (_words(x, 100) for x in ("a", "b", "c", "own"))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, own), (None, c), (4, None), (4, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c), (3, own), (4, None), (4, None)], key=str)


def test_passages_are_cut_from_rows_with_any_id(spark):
    # Invented texts that all hold one passage of 60 words.
    passage = _words("p", 60)
    rows = [(1, f"{passage} one"), (1, f"{passage} two"), (None, f"{passage} three"), (None, passage)]
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sum(passage in r.text for r in kept) == 1
    assert sorted(r.text.split()[-1] for r in kept) == ["one", "three", "two"]


def test_columns_with_the_operators_own_names_come_back_unchanged(spark, tmp_dir):
    # Invented rows: good prose, a copy, and columns named like those that the stages add.
    sentence = "The quiet river turns north at {} and the old mill beside it has ground rye for {} years . "
    text = lambda k: "".join(sentence.format(f"place{k}x{i}", 7 * k + i) for i in range(12))
    rows = [(k, text(k if k != 9 else 3), "ab"[k % 2], f"size{k}", f"good{k}", f"words{k}", f"c{k}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, good string, n_words string, _copy string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == ["doc_id", "text", "source", "size", "good", "n_words", "_copy"]
    for r in corpus_pipeline.run(spark, tmp_dir).collect():
        assert (r.size, r.good, r.n_words, r._copy) == (f"size{r.doc_id}", f"good{r.doc_id}", f"words{r.doc_id}", f"c{r.doc_id}")
        assert r.doc_id != 9 and r.n_ids == len(r.ids) > 100
