from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from pinmap.llm.queries import resolve_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = random_text(1000, 60)
JUNK_DOC_IDS = range(100, 130)


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, "en" if doc_id != 9 else None, "src1") for doc_id, text in texts
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    documents = documents.withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(documents).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, int(doc_id not in JUNK_DOC_IDS), 0) for doc_id in range(0, 130, 2)
    ] + [(1, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [(doc_id, random_text(doc_id, 150)) for doc_id in range(60)]
    # Junk documents are synthetic, deliberately corrupted text.
    texts += [
        (doc_id, random_text(doc_id, 150).upper().replace(" ", "!! "))
        for doc_id in JUNK_DOC_IDS
    ]
    texts += [
        (200, random_text(0, 150)),
        (201, replace_random_words(random_text(1, 150), 0, 1)),
        texts[2],
        (202, None),
    ]
    texts += [
        (
            doc_id,
            f"{random_text(doc_id, 80)}\n{PASSAGE}\n{random_text(doc_id + 50, 40)}",
        )
        for doc_id in (300, 301)
    ]
    texts += [
        (302, f"{random_text(3, 70)} {random_text(4, 70)}"),
        (None, random_text(400, 150)),
    ]
    folder = tmp_path_factory.mktemp("corpus")
    write_corpus(spark, folder, texts)
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, folder):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {"input": documents.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, folder).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
        rows_by_stage[name] = documents.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_all_stages_except_last_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name][0].__fields__ == stages["input"][0].__fields__
    assert all(
        row[name] == "mine"
        for row in stages["encoding"]
        for name in CONFLICTING_COLUMNS
    )


def test_removes_low_quality_documents_then_duplicates(stages):
    assert ids(stages["input"]) - ids(stages["quality"]) == {*JUNK_DOC_IDS, 202}
    assert ids(stages["quality"]) - ids(stages["near_duplicates"]) == {200, 201}
    assert len(stages["near_duplicates"]) == len(ids(stages["near_duplicates"]))


def test_removes_only_later_occurrences_of_repeated_passages(stages):
    before = set(stages["near_duplicates"])
    after = set(stages["repeated_passages"])
    assert ids(before - after) == {301, 302}
    (shortened,) = after - before
    assert shortened.text == f"{random_text(301, 80)}\n{random_text(351, 40)}"
    assert shortened.n_chars == len(shortened.text)


def test_encodes_documents_sampled_by_mixing_stage(stages):
    assert set(stages["mixing"]) < set(stages["repeated_passages"])
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = [
        tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in stages["mixing"]
    ]
    assert sorted(row.token_ids for row in stages["encoding"]) == sorted(expected)


@pytest.mark.parametrize("earlier, name", list(pairwise(dict(corpus_pipeline.STAGES))))
def test_task_retries_do_not_change_stage_output(spark, folder, stages, earlier, name):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    documents = spark.read.parquet(f"{folder}/{earlier}")
    renamed_df = documents.toDF(*(f"_{i}" for i in range(len(documents.columns))))
    flaky_df = renamed_df.mapInArrow(fail_once, renamed_df.schema).toDF(
        *documents.columns
    )
    assert_same_rows(
        dict(corpus_pipeline.STAGES)[name](spark, flaky_df, folder), stages[name]
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", [3, 3, 4, 5, None]),
        ("near_duplicates", [0, 1, 2, 3, 5, None]),
        ("repeated_passages", [0, 1, 2, 3, 3, 5, None]),
        ("mixing", None),
        ("encoding", [0, 1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, expected):
    texts = [
        (0, None),
        (1, ""),
        (2, " \n"),
        *((doc_id, random_text(0, 150)) for doc_id in (3, 3, 4, None)),
    ]
    rows = [(*row, None, None, None) for row in (*texts, (5, random_text(5, 100_000)))]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, n_chars long")
    )
    documents = documents.withColumns(
        {column: lit("mine") for column in ("epoch", "n_removed", "component_id")}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, folder).collect()
    assert all(
        r.epoch == r.n_removed == r.component_id == r.kept == "mine" for r in result
    )
    if expected:
        assert sorted((row.doc_id for row in result), key=str) == expected
    else:
        # The long document exhausts the budget, so others are sampled only if shuffled ahead of it.
        assert {5} <= ids(result) <= {3, 4, 5, None}


def test_interrupted_run_resumes_and_empty_input_returns_no_rows(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("stopped")

    write_corpus(spark, tmp_path, [])
    first, second, *remaining = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, (second[0], fail)])
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["quality"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first[0], fail), second, *remaining]
    )
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert "token_ids" in result.columns and result.collect() == []
