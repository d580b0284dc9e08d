"""Load the inputs of the predefined queries: corpus tables, vocabulary and pseudonymization key."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillsift.errors import SetupError
from tillsift.llm.bpe import Vocabulary

log = logging.getLogger(__name__)

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.tillsift.surrogateSecret"
_PUBLIC_FALLBACK_KEY = "a public key for trial runs"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` with all of its stored columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level BPE vocabulary from a local directory, defaulting to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)
    if not tokenizer_dir:
        raise SetupError(
            f"set {TOKENIZER_ENV_VAR} to the folder that holds {RANK_FILE}"
        )
    return Vocabulary.load(spark, f"file://{Path(tokenizer_dir, RANK_FILE).absolute()}")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and use a publicly known fallback."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set: anyone can test guesses against these surrogates",
            SURROGATE_KEY_CONF,
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()
