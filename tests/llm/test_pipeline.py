"""Test the corpus pipeline stage by stage on synthetic cases, and end to end."""

import random

import pytest

import corpus_pipeline
from creditloom.llm import jobs
from creditloom.llm.piece_codec import PieceCodec
from creditloom.llm.tokenizer_files import resolve_tokenizer_path
from creditloom.sources.scratch import store
from creditloom.sources.small import create_small_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

CLEAN = range(150)
TOXIC = range(200, 230)
FOREIGN = range(300, 303)
COPIES = range(400, 440)


def write_corpus(spark, output_dir, rows, labels) -> str:
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    create_small_table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 120, lang), lang, f"s{i % 4}")
        for i, lang in zip(CLEAN, 75 * ["aa", "bb"])
    ]
    # The insults are synthetic test data.
    rows += [
        (
            i,
            f"{generate_text(rng, 60)} zorblax, {generate_text(rng, 9)} you idiot.",
            "aa",
            "s0",
        )
        for i in TOXIC
    ]
    rows += [
        (i, f"Это совсем другой язык номер {i}. " * 9, None, "s1") for i in FOREIGN
    ]
    rows += [(i, rows[i % 5][1] + " more" * (i % 3), *rows[i % 5][2:]) for i in COPIES]
    labels = [(i, int(i in TOXIC)) for i in [*CLEAN, *TOXIC] if i % 3]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows + make_edge_case_documents(1000),
        labels,
    )


def test_each_stage_removes_expected_documents(spark, planted_dir):
    stage_dfs = [spark.read.parquet(f"{planted_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], planted_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    rows = [df.collect() for df in stage_dfs[:-1]]
    ids = [
        {
            row.doc_id
            for row in stage_rows
            if row.doc_id is not None and row.doc_id < 1000
        }
        for stage_rows in rows
    ]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        set(TOXIC),
        set(FOREIGN),
        set(COPIES),
    ]
    assert len(rows[1]) == len(rows[0]) - len(TOXIC) and all(
        row.text for row in rows[2]
    )
    assert len(rows[3]) == len({row.doc_id for row in rows[3]})

    n_deduped_words, n_mixed_words = (
        sum(len(words_of(row.text)) for row in stage_rows) for stage_rows in rows[3:]
    )
    assert abs(n_mixed_words - 1.5 * n_deduped_words) < 3 and all(
        row.n_chars == len(row.text) for row in rows[4]
    )
    decoded = (
        stage_dfs[-1]
        .select(PieceCodec.load(resolve_tokenizer_path(jobs.PIECE_MODEL)).decode())
        .collect()
    )
    assert sorted(row[0] for row in decoded) == sorted(row.text for row in rows[4])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert encoded_df.isEmpty() and "ids" in encoded_df.columns
