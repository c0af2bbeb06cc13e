"""File system helpers that use the Hadoop FileSystem API with the Spark session's credentials."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in directory ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def filter_existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the ``paths`` that exist. All must be on the same file system."""
    if not paths:
        return []
    file_system, _ = _get_fs_and_path(spark, paths[0])
    path_class = _get_hadoop_path_class(spark)
    return [path for path in paths if file_system.exists(path_class(path))]


def glob_paths(spark: SparkSession, pattern: str, most: int | None = None) -> list[str]:
    """Return the paths matching a glob ``pattern``, limited to the first ``most`` if given."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = islice(file_system.globStatus(hadoop_path) or (), most)
    return [status.getPath().toString() for status in matches]


def count_input_files(df: DataFrame) -> int:
    """Count the input files Spark has listed for ``df`` without fetching their names."""
    return len(df._jdf.inputFiles())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if ``path`` already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
