"""The shared folder jobs write intermediate and output tables to.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (set by the
cluster administrator to shared storage). It is read from the session, never
invented, so no job writes to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder, not used before, in the cluster's shared storage."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Cuts the lineage, so that a lost executor costs one stage and nothing is
    computed twice, and gives joins a plain scan whose skewed keys Spark can split.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
