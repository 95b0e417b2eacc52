"""Test the five stages individually and end to end on a synthetic corpus with known defects."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from ordertrail.llm.queries import tokenizer_path
from ordertrail.session import materialize, create_local_dataframe
from tests.llm import samples
from tests.llm.samples import SYLLABLES, generate_text
from tests.support import assert_same_rows, index_by_key

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text("benchmark", 20)


def documents(spark, rows):
    records = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_removes_injected_defects_and_preserves_clean_documents(spark, folder):
    langs = list(SYLLABLES)
    clean_texts = {n: generate_text(n, 150, langs[n % 3]) for n in range(30)}
    passage = generate_text("passage", 60)
    dirty_texts = {
        100: "12 34 ...",
        101: clean_texts[0],
        102: f"{clean_texts[3]} and more",
        103: f"{generate_text(103, 150)}<{passage}>",
        104: f"{generate_text(104, 150)}[{passage}]",
        105: passage,
        106: f"{generate_text(106, 150)} {BENCHMARK_TEXT}",
        107: f"{generate_text(107, 900)} {BENCHMARK_TEXT}",
    }
    rows = [(n, text, langs[n % 3]) for n, text in clean_texts.items()]
    rows += [(n, text, "aa") for n, text in dirty_texts.items()]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")

    result = index_by_key(corpus_pipeline.run(spark, folder), "doc_id")

    deduplicated_texts = {
        n: dirty_texts[n].replace(passage, "") for n in (103, 104, 107)
    }
    assert {
        doc_id: row.text for doc_id, row in result.items()
    } == clean_texts | deduplicated_texts
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    for row in result.values():
        assert (row.n_chars, row.token_ids) == (
            len(row.text),
            tokenizer.encode(row.text).ids,
        )
        assert row.n_tokens == len(row.token_ids)


@pytest.fixture
def toy_stages(spark, folder, monkeypatch):
    """Patch in three stub stages that each drop one document id.

    Return a list recording the id of each executed stage and a mutable set of ids whose stages
    should fail.
    """
    executed_ids, failing_ids = [], set()

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            executed_ids.append(doc_id)
            filtered_df = materialize(docs_df).filter(col("doc_id") != doc_id)
            return (
                filtered_df.filter(raise_error("stopped").isNull())
                if doc_id in failing_ids
                else filtered_df
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    rows = [(1, "ação", None), (2, None, None), (3, "three", None), (4, "four", None)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return executed_ids, failing_ids


def test_failed_run_resumes_from_first_incomplete_stage(spark, folder, toy_stages):
    (executed_ids, failing_ids), output_dir = toy_stages, f"{folder}/output"
    failing_ids.add(2)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, output_dir, "first")
    assert not corpus_pipeline.stage_table(spark, output_dir, "without_2").exists()

    failing_ids.clear()
    assert_same_rows(
        corpus_pipeline.run(spark, folder, output_dir, "first").select("doc_id"), [(4,)]
    )
    assert executed_ids == [1, 2, 2, 3]

    corpus_pipeline.run(spark, folder, output_dir)
    assert executed_ids[4:] == [1, 2, 3]


def test_cleans_up_intermediate_stage_files(spark, folder, monkeypatch):
    files = []

    def stage(spark, docs_df, sf_dir):
        materialized_df = materialize(docs_df)
        files.extend(Path(urlparse(file).path) for file in materialized_df.inputFiles())
        assert all(file.exists() for file in files)
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stage)])
    documents(spark, [(1, "one", None)]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 1
    assert files and not any(file.exists() for file in files)


def test_cli_reports_stage_yields(spark, folder, toy_stages, capsys):
    corpus_pipeline.main([folder, f"{folder}/output"])
    assert "without_3" in capsys.readouterr().out
    assert corpus_pipeline.summarize_stage_yields(
        spark, folder, f"{folder}/output"
    ).collect() == [
        (0, "input", 4, 15),
        (1, "without_1", 3, 9),
        (2, "without_2", 2, 9),
        (3, "without_3", 1, 4),
    ]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [4, 5, 5, 5, None, -6]),
        ("near_dedup", [1, 2, 3, 4, 5, 5, None, None, -6]),
        ("suffix_dedup", [1, 2, 3, 4, 5, None, None, -6]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 5, None, None, -6]),
        ("bpe", [1, 2, 3, 4, 5, 5, 5, None, None, -6]),
    ],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, folder, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    output_columns = (
        "lang_score",
        "kept",
        "n_removed",
        "contaminated",
        "decoded",
        "aside_2",
    )
    unlabelled_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in samples.make_edge_case_rows()]
    )
    docs_df = materialize(
        samples.with_conflicting_columns(unlabelled_df, *output_columns)
    )

    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()

    assert result_df.dtypes[: None if name != "bpe" else -3] == docs_df.dtypes
    assert_same_rows([(row.doc_id,) for row in rows], zip(kept_ids))
    samples.assert_extra_columns_preserved(rows)
    assert all(row[column] == column for row in rows for column in output_columns)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
