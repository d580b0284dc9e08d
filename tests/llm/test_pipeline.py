"""End-to-end pipeline tests with injected test cases. All texts and addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    generate_text,
)
from tillsift.llm import bpe
from tillsift.llm.tables import read_vocabulary
from tillsift.operators.staging import create_small_dataframe

BENCHMARK_ITEM = generate_text(20, "item")
CLEAN_DOCS = [(n, generate_text(80, n)) for n in range(120)]
TOXIC_DOCS = [
    (200 + n, f"{generate_text(40, -n - 1)} grubbish snarf {generate_text(40, (n,))}")
    for n in range(30)
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 300),
    (None, generate_text(30, "nameless")),
    (320, generate_text(30_000, "long")),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1]),
    (401, replace_random_words(CLEAN_DOCS[2][1], 1, 0)),
]
CONTAMINATED_DOC = (402, f"{generate_text(50, 'leak')} {BENCHMARK_ITEM}")
PII_DOC = (403, f"{generate_text(20, 'private')} Maria Quenby, mq@example.org")


def write_tables(spark, base_dir, rows):
    extra_cols = {
        "n_chars": F.length("text").cast("long"),
        "score": F.lit(7),
        "surrogates": F.lit(8),
    }
    documents(spark, rows).withColumns(extra_cols).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    labels = [(n, 0) for n, _ in CLEAN_DOCS[:100]] + [
        (n, 1) for n, _ in TOXIC_DOCS[:20]
    ]
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the stages in order and return the input DataFrame followed by each stage's output."""
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *EDGE_CASE_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        PII_DOC,
    ]
    base_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [spark.read.parquet(f"{base_dir}/documents.parquet")]
    for name, apply_stage in corpus_pipeline.STAGES:
        apply_stage(spark, stage_dfs[-1], base_dir).write.parquet(f"{base_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{base_dir}/{name}"))
    return stage_dfs


@pytest.mark.parametrize(
    ("stage", "planted"),
    [*enumerate([TOXIC_DOCS, DUPLICATE_DOCS, [CONTAMINATED_DOC], [PII_DOC]])],
)
def test_each_stage_affects_exactly_its_injected_rows(results, stage, planted):
    input_df, output_df = results[stage : stage + 2]
    assert output_df.schema == input_df.schema
    assert (
        sorted(input_df.exceptAll(output_df).select("doc_id", "text").collect())
        == planted
    )
    assert output_df.exceptAll(input_df).count() == (planted == [PII_DOC])


def test_tokens_decode_to_the_pseudonymized_texts(spark, results):
    actual = collect_and_check_passthrough(
        bpe.decode(results[-1], read_vocabulary(spark))
    )
    assert len(actual) == len(CLEAN_DOCS) + len(EDGE_CASE_DOCS) + 1
    for row in actual:
        assert (
            row["decoded"].decode() == (row["text"] or "")
            and b"Quenby" not in row["decoded"]
        )
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert (row["n_tokens"], row["score"], row["surrogates"]) == (
            len(row["token_ids"]),
            7,
            8,
        )


def test_empty_corpus_passes_through_all_stages(spark, results, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.schema == results[-1].schema and result_df.isEmpty()
