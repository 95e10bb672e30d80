"""Limit the size of write tasks regardless of input size.

Spark sizes tasks by compressed bytes. A polled price takes two bytes in Parquet and over two hundred
in a sort, so a default-sized split would hold about sixty million rows and spill most of them to disk.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from surgecast.lake.folders import size_in_bytes

SPLIT_BYTES = 2 * 1024 * 1024

_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * SPLIT_BYTES,
}
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FILE_SAMPLE_SIZE = 8

_conf_lock = threading.Lock()
_requested_partitions: dict[SparkSession, list[int]] = defaultdict(list)
_original_conf: dict[SparkSession, dict[str, str | None]] = {}


def _parse_byte_size(size: str) -> int:
    normalized = size.strip().lower().removesuffix("b")
    return int(normalized.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(normalized[-1]) + 1)


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate the number of input splits for ``df`` from a sample of its file sizes."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    return math.ceil(
        len(files)
        * fmean(size_in_bytes(df.sparkSession, unquote(uri)) for uri in sampled_files)
        / SPLIT_BYTES
    )


def _sync_session_conf(spark: SparkSession) -> None:
    """Apply the config required by active ``small_tasks`` contexts, or restore the original if none remain."""
    conf = dict(_original_conf[spark])
    if _requested_partitions[spark]:
        conf |= {
            key: str(min(limit, _parse_byte_size(conf[key] or str(limit))))
            for key, limit in _BYTE_LIMITS.items()
        }
        configured_partitions = int(
            conf[_INITIAL_PARTITIONS_CONF]
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        if max(_requested_partitions[spark]) > configured_partitions:
            conf[_INITIAL_PARTITIONS_CONF] = str(max(_requested_partitions[spark]))
    else:
        del _requested_partitions[spark], _original_conf[spark]
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 0) -> Iterator[None]:
    """Temporarily use small input splits and at least ``partitions`` initial shuffle partitions.

    Contexts may nest and overlap across threads; the session config is restored when the last one exits.
    """
    with _conf_lock:
        _original_conf.setdefault(
            spark,
            {
                key: spark.conf.get(key, None)
                for key in (*_BYTE_LIMITS, _INITIAL_PARTITIONS_CONF)
            },
        )
        _requested_partitions[spark].append(partitions)
        _sync_session_conf(spark)
    try:
        yield
    finally:
        with _conf_lock:
            _requested_partitions[spark].remove(partitions)
            _sync_session_conf(spark)
