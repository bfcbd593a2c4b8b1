"""Session settings and the shared folder where jobs keep their state.

Jobs that write (ledger appends, quarantine tables, stream checkpoints) keep
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. The library never invents a machine-local
folder; only tests and local runs set that setting when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: exact decimals, timestamps without a zone, and
# adaptive execution to coalesce small shuffles and split skewed partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume (safe to call repeatedly)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    raise when neither is set, rather than fall back to a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tallyroll-runs/{label}-{uuid.uuid4().hex[:12]}"
