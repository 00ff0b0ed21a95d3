"""Session-level settings: object-store access and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def s3a_options(endpoint: str, access_key_env: str = "AWS_ACCESS_KEY_ID",
                secret_key_env: str = "AWS_SECRET_ACCESS_KEY", proxy_host: str | None = None,
                proxy_port: int | None = None, path_style: bool = True,
                ssl: bool = False) -> dict[str, str]:
    """Spark settings that route ``s3://`` and ``s3a://`` paths to an S3-compatible store.

    Keys are read from the named environment variables when the options are
    built; pass the result to ``SparkSession.builder.config(map=...)``.  Needs
    the ``hadoop-aws`` jar matching the cluster's Hadoop on the classpath.
    """
    opts = {
        "spark.hadoop.fs.s3.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "spark.hadoop.fs.s3a.access.key": os.environ[access_key_env],
        "spark.hadoop.fs.s3a.secret.key": os.environ[secret_key_env],
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }
    if proxy_host is not None:
        opts["spark.hadoop.fs.s3a.proxy.host"] = proxy_host
    if proxy_port is not None:
        opts["spark.hadoop.fs.s3a.proxy.port"] = str(proxy_port)
    return opts


SECRET_KEYS = ("spark.hadoop.fs.s3a.access.key", "spark.hadoop.fs.s3a.secret.key")


def redacted(options: dict[str, str]) -> dict[str, str]:
    """The options with credentials masked, safe to log or store."""
    return {k: ("***" if k in SECRET_KEYS else v) for k, v in options.items()}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  When that is unset and Spark runs in
    local mode (tests, single machine), a fresh local folder is set instead; on a
    cluster an unset folder is an error, since machine-local storage would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lakezones-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local
