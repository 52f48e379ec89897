"""Each pipeline stage on documents with missing and repeated ids. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

# Columns named like those that the stages use inside.
SCHEMA = "doc_id long, text string, lang string, source string, key string, row int, n long"


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(90, 40)), (None, prose(91, 40)), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(100, 160)] + [(None, 1, None), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None, None, n) for n, (i, t) in enumerate(rows)], SCHEMA)


def places(df):
    return sorted(r["n"] for r in df.collect())


def test_quality_keeps_good_rows_whatever_their_id(spark, side_tables):
    good = [(i, prose(i, 60)) for i in range(101, 160, 2)]
    bad = [(i, " ".join(w.upper() + "###" for w in prose(i, 60).split())) for i in range(100, 160, 2)]
    docs = table(spark, [*good, (None, prose(5, 60)), (101, prose(6, 60)), *bad, (None, bad[0][1])])
    kept = corpus_pipeline.keep_good_quality(spark, docs, side_tables)
    assert kept.columns == docs.columns
    assert places(kept) == list(range(32))


def test_one_row_of_each_group_stays(spark, side_tables):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = table(spark, [(4, a), (None, a), (2, a), (5, b), (5, c), (None, None), (9, ""), (None, prose(4, 80))])
    docs = docs.unionByName(docs.where("n in (2, 3, 7)")).unionByName(docs.where("n = 3"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, side_tables)
    assert kept.columns == docs.columns
    assert places(kept) == [2, 3, 4, 6, 7]


def test_leaks_go_and_rows_sharing_their_id_stay(spark, side_tables):
    first, second = prose(90, 40), prose(91, 40)
    docs = table(spark, [(1, f"{prose(1, 30)} {first}"), (1, prose(2, 50)), (None, second), (None, prose(3, 50)), (None, None), (6, "")])
    docs = docs.unionByName(docs.where("n < 2"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, side_tables)
    assert kept.columns == docs.columns
    assert places(kept) == [1, 1, 3, 4, 5]


def test_mixture_repeats_rows_by_their_epochs_only(spark, side_tables):
    docs = table(spark, [(None if i % 3 else i % 6, prose(i, 50)) for i in range(30)])
    docs = docs.unionByName(docs)  # every row twice
    mixed = corpus_pipeline.mix_sources(spark, docs, side_tables)
    assert mixed.columns == docs.columns
    assert places(mixed) == places(docs)  # one leaf with all of the budget: each row is read once


def test_all_stages_run_on_no_documents(spark, side_tables):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, side_tables).count() == 0
