"""Five-stage pipeline that converts raw documents into training tokens.

Each stage is a function of `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and
`sf_dir` is the input table directory. Every stage except the last preserves its input columns.
All stages handle null and duplicate ids, duplicate rows, extra columns and empty tables.
"""

import argparse
import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from ordertrail.llm import bpe
from ordertrail.llm.decontamination import drop_contaminated, find_benchmark_text
from ordertrail.llm.language import fit_language_model, identify_language
from ordertrail.llm.near_duplicates import drop_near_duplicates
from ordertrail.llm.queries import read_table, tokenizer_path
from ordertrail.llm.repeats import remove_repeats
from ordertrail.llm.workers import shuffle_cleanup
from ordertrail.operators.joins import union_all
from ordertrail.session import create_session, scratch_folder, scratch_scope
from ordertrail.sinks.table import Table

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE`.

    The language model is trained on documents with a `lang` label. If none are labeled, every
    document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_docs = identify_language(_alias_passthrough_columns(docs), model)
    return scored_docs.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        *_restore_column_names(docs)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Texts that are null or have no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings on character boundaries and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Those with nothing to remove, including
    those with null text, are unchanged.
    """
    deduplicated = remove_repeats(
        _alias_passthrough_columns(docs), whole_characters=True
    )
    is_modified = col("n_removed") > 0
    remaining_text = col("kept").cast("string")
    updates = {"text": remaining_text, "n_chars": length(remaining_text)}
    return deduplicated.filter(~is_modified | (length("kept") > 0)).select(
        *(
            (
                when(is_modified, updates[name]).otherwise(column).alias(name)
                if name in updates
                else column
            )
            for name, column in zip(docs.columns, _restore_column_names(docs))
        )
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in n-grams from the `benchmark` table.

    All other documents, including those with null text, are unchanged.
    """
    scored_docs = find_benchmark_text(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated(scored_docs).select(*_restore_column_names(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite `token_ids`, `n_tokens` and `decoded_sha256`, a hash of the decoded text.

    Null and empty texts have no tokens.
    """
    encoded = bpe.round_trip(
        _alias_passthrough_columns(docs), bpe.BytePairCodec.from_file(tokenizer_path())
    )
    token_columns = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.select(
        *(
            column
            for name, column in zip(docs.columns, _restore_column_names(docs))
            if name.lower() not in token_columns
        ),
        *(column.alias(name) for name, column in token_columns.items()),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", decontaminate_documents),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the pipeline on the `documents` table, checkpointing each stage to Parquet.

    Stage tables are stored under `output` (a scratch directory by default) and replaced atomically.
    A stage's intermediate data is released as soon as its table is written. To resume an
    interrupted run at the first unfinished stage, rerun with the same `output` and `run_id`.
    """
    output = output or scratch_folder(spark)
    run_id = run_id or uuid4().hex
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = stage_table(spark, output, name)
        if run_id not in table.snapshot().loads:
            logger.info("Run %s starts the stage %s", run_id, name)
            with scratch_scope(), shuffle_cleanup(spark):
                table.replace(stage(spark, docs, sf_dir), load_id=run_id)
        docs = table.read()
    return docs


def stage_table(spark: SparkSession, output: str, name: str) -> Table:
    """Return the table under `output` that stores the named stage's result."""
    return Table(spark, f"{output}/{name}")


def summarize_stage_yields(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Count documents and text bytes in the input and in each stage's output for a finished run."""
    docs_by_stage = {"input": read_table(spark, sf_dir, "documents")}
    docs_by_stage |= {
        name: stage_table(spark, output, name).read() for name, _ in STAGES
    }
    return union_all(
        docs.agg(
            lit(step).alias("step"),
            lit(name).alias("stage"),
            count("*").alias("n_documents"),
            coalesce(F.sum(octet_length("text")), lit(0)).alias("n_bytes"),
        )
        for step, (name, docs) in enumerate(docs_by_stage.items())
    ).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print a per-stage summary."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table for each stage")
    parser.add_argument("--run-id", help="give a stopped run's id to resume it")
    options = parser.parse_args(argv)
    logging.basicConfig()
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    run(spark, options.tables, options.output, options.run_id)
    summarize_stage_yields(spark, options.tables, options.output).show()


def _temp_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"aside_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias every column except `doc_id` and `text` so that operators cannot overwrite them."""
    return docs.toDF(*_temp_column_names(docs))


def _restore_column_names(docs: DataFrame) -> list[Column]:
    """Return column expressions that reverse `_alias_passthrough_columns`."""
    return [
        col(temp_name).alias(name)
        for temp_name, name in zip(_temp_column_names(docs), docs.columns)
    ]


if __name__ == "__main__":
    main()
