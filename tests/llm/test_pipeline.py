"""Test the pipeline stages in sequence on a synthetic corpus with a test case for each stage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from slatehouse.sources.scratch import materialize_as_parquet
from tests.llm.support import prose, replace_random_words
from tests.support import make_df

CORPUS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score int"
)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(documents, items):
        make_df(spark, CORPUS_SCHEMA, documents).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark = make_df(spark, "item_id long, text string", list(enumerate(items)))
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder_of):
    labels = {doc_id: ("aa", "bb")[doc_id % 2] for doc_id in range(12)}
    item = prose(99, 30)
    clean_texts = {
        doc_id: prose(doc_id, 200, language) for doc_id, language in labels.items()
    }
    texts = {doc_id: f"Share this page\n{text}" for doc_id, text in clean_texts.items()}
    texts |= {20: None, 21: "1 + 2", 22: "Share this page", 23: texts[0]}
    texts |= {
        24: replace_random_words(clean_texts[2], 2, 0),
        26: f"{prose(50, 300)} {item}",
    }
    rows = [
        (doc_id, text, labels.get(doc_id), None, 0, 7) for doc_id, text in texts.items()
    ]
    data_dir = folder_of(rows + rows[:1], [item, None])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids[name] = sorted(row.doc_id for row in dropped_df.collect())
    assert set(dropped_ids.pop("language_id") + dropped_ids.pop("line_dedup")) == {
        20,
        21,
        22,
    }
    assert dropped_ids == {"near_dedup": [0, 23, 24], "decontamination": [26]}
    remaining_rows = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
    assert remaining_rows == [
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(clean_texts)


def test_keeps_one_copy_of_article_with_many_near_duplicates(spark, folder_of):
    paragraphs = [prose(seed, 40) for seed in range(8)]
    article = "\n".join(paragraphs)
    near_duplicates = [
        article.replace(paragraph, replace_random_words(paragraph, 1, 0))
        for paragraph in paragraphs
    ]
    texts = [article, article, *near_duplicates]
    data_dir = folder_of(
        [(doc_id, text, None, None, 0, 7) for doc_id, text in enumerate(texts)], []
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
    assert [row.doc_id for row in docs_df.collect() if row.text == article] == [0]


def test_run_deletes_intermediate_results_once_no_longer_needed(
    spark, folder_of, monkeypatch
):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs_df, data_dir):
        input_files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abcd"]
    )
    result_df = corpus_pipeline.run(
        spark, folder_of([(1, "text", None, None, 4, 7)], [])
    )
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]
    assert result_df.count() == 1


def test_empty_corpus_returns_no_sequences(spark, folder_of):
    packed_df = corpus_pipeline.run(spark, folder_of([], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
