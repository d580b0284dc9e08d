"""Training corpus preprocessing pipeline, from raw documents to token IDs.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the input
columns, regardless of their names. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.llm import bpe
from tillsift.llm.batches import pack_columns, text_of, unpack_columns
from tillsift.llm.decontamination import drop_contaminated
from tillsift.llm.minhash import drop_near_duplicates
from tillsift.llm.pii import replace_personal_data
from tillsift.llm.tables import read_corpus_table, read_vocabulary, get_surrogate_key
from tillsift.llm.toxicity import drop_toxic, fit_toxicity
from tillsift.session import build_session
from tillsift.sources.storage import make_work_dir_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop rows scoring 0.5 or higher.

    Only the text is scored, so duplicate rows get the same result and null IDs are safe. Null or
    empty text scores like text with no informative words. With no toxic labels, all rows are kept.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster.

    Identical rows count as duplicates, and null IDs sort last. Rows whose text is null or has no
    words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full.

    Rows with null or empty text are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for the affected rows.

    No rows are dropped. Rows with no detected PII, including null or empty text, are unchanged.
    """
    pseudonymized_df = replace_personal_data(
        pack_columns(docs, text=F.col("text")), get_surrogate_key(spark)
    )
    updated_cols = [F.col("text")]
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        updated_cols.append(n_chars.alias("n_chars"))
    return unpack_columns(pseudonymized_df, F.struct(*updated_cols))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, failing if the IDs do not decode to the original text.

    Null or empty text yields no tokens. Existing columns with either name are overwritten.
    """
    tokenized_df = bpe.round_trip(
        pack_columns(docs, text=text_of("text")), read_vocabulary(spark)
    )
    ids = F.when(F.col("decoded") == F.col("text").cast("binary"), F.col("token_ids"))
    ids = ids.otherwise(F.raise_error("token ids don't decode to their text")).alias(
        "token_ids"
    )
    return unpack_columns(
        tokenized_df, F.struct(ids, F.size("token_ids").cast("long").alias("n_tokens"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", pseudonymize),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    work_dir = make_work_dir_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (stage_name, apply_stage) in enumerate(STAGES, 1):
        path = f"{work_dir}/{stage_number}-{stage_name}"
        apply_stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
