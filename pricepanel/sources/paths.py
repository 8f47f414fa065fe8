"""Path helpers for any Hadoop file system configured in the Spark session."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. On a cluster, a path without a scheme is usually not local."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, glob = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]
