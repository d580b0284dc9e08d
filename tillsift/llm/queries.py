"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.llm import bpe, warc
from tillsift.llm.decontamination import find_contamination
from tillsift.llm.language import identify_language, learn_profiles
from tillsift.llm.minhash import MinMaxHash, cluster_near_duplicates
from tillsift.llm.passages import remove_repeated_passages
from tillsift.llm.pii import replace_personal_data
from tillsift.llm.spotsigs import cluster_by_fingerprint
from tillsift.llm.tables import read_corpus_table, read_vocabulary, get_surrogate_key
from tillsift.llm.toxicity import fit_toxicity, score_toxicity
from tillsift.operators.staging import spread
from tillsift.sources.storage import make_work_dir_path


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(_read_documents(spark, data_dir), read_vocabulary(spark))
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents on four-word shingles and flag the ones to keep."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), MinMaxHash(shingle_words=4)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(1, 3)
    )
    profiles = learn_profiles(documents.where("NOT held_out"))
    return identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report their positions."""
    pseudonymized = replace_personal_data(
        _read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.withColumn("n_replaced", F.size("surrogates").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on the labels of four of five folds."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def same_story_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by spot signature similarity."""
    return cluster_by_fingerprint(_read_documents(spark, data_dir))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page index."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"))
    archive_dir = make_work_dir_path(spark, "archives")
    warc.write_archives(pages, archive_dir)
    index = warc.build_page_index(warc.read_archives(spark, archive_dir))
    id_type = pages.schema["page_id"].dataType
    typed_index = index.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )
    return typed_index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and flag documents that share any."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.withColumn(
        "repeated", F.expr("n_removed_words > 0 OR n_later_copies > 0")
    )
