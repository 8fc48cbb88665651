"""Session helpers: a configured SparkSession and reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "basketlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no UI.

    Cluster deployments usually pass their own master and sizes through spark-submit;
    any ``conf`` given here is applied on top.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Remove checkpoint files of ranking tables once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    The setting is read from the session; a job never invents a machine-local folder,
    because on a cluster a checkpoint must outlive any one executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can "
            "reach (for example on HDFS or object storage) before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def complete_outputs(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Names of the tables in ``folder`` that match ``pattern`` and were written to the end."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}/_SUCCESS")
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return [mark.getPath().getParent().getName() for mark in found or []]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and cut its lineage.

    Used where a result must stay identical if recomputed, for example a range
    partitioning whose split points come from a sample.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
