"""Which rows the pipeline's stages keep, on made-up documents that hold odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(6)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, texts):
    near = texts[0].split()
    near[30] = "changed"
    rows = [(1, texts[0]), (2, " ".join(near)), (3, texts[1]), (4, None), (5, ""), (6, f"{texts[2]} {texts[5]}"), (7, texts[3]), (7, texts[4]), (None, texts[1]), (3, texts[1])]
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], SCHEMA)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_one_of_similar_documents_stays(spark, docs, folder):
    got = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    kept = ids(got)
    assert len({1, 2} & set(kept)) == 1 and kept.count(7) == 2 and {4, 5, 6} <= set(kept)
    # The text of document 3 is there three times, once without an id.
    assert len(kept) == 7 and kept.count(3) + kept.count(None) == 1


def test_repeated_strings_leave_the_rows(spark, docs, folder):
    got = corpus_pipeline.cut_repeats(spark, docs, folder)
    assert got.columns == docs.columns and ids(got) == ids(docs)
    assert not any(r["text"] for r in got.where("doc_id IN (4, 5)").collect())
    assert got.where("n_chars != char_length(text)").count() == 0


def test_only_documents_with_benchmark_passages_go(spark, docs, folder):
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == ids(docs.where("doc_id IS NULL OR doc_id != 6"))


@pytest.mark.parametrize("stage", ["keep_one_of_similar", "cut_repeats", "drop_contaminated"])
def test_empty_table(spark, docs, folder, stage):
    assert getattr(corpus_pipeline, stage)(spark, docs.limit(0), folder).count() == 0
