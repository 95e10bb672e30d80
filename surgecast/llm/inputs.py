"""Helpers for locating the input tables, tokenizer files and pseudonymization key of the built-in corpus jobs."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

PSEUDONYM_KEY_CONF = "spark.surgecast.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, warn and fall back to a publicly known default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return key or _INSECURE_DEFAULT_KEY
