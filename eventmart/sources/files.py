"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from typing import NamedTuple

from pyspark.sql import SparkSession

# The job commit marker, and the write option that enables it even if the cluster disables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class FileEntry(NamedTuple):
    """A file or folder returned by ``list_folder``."""

    path: str
    name: str
    is_folder: bool


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a committed Spark job."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List entries sorted by name, skipping those Spark treats as hidden. A missing folder yields an empty list."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    listing = [
        (status.getPath().toString(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    ]
    entries = [
        FileEntry(path, path.rsplit("/", 1)[1], is_folder)
        for path, is_folder in listing
    ]
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first data file under the folder, or ``None``, without listing the whole tree."""
    for entry in list_folder(spark, folder):
        file_path = (
            find_first_data_file(spark, entry.path) if entry.is_folder else entry.path
        )
        if file_path:
            return file_path
    return None


def list_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the URL-encoded names of zero-byte files directly in a folder. Spark's scans skip these files."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    empty_paths = (
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if not status.getLen() and status.isFile()
    )
    names = (path.toUri().getRawPath().rsplit("/", 1)[1] for path in empty_paths)
    return [name for name in names if not name.startswith(("_", "."))]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single small file."""
    source_fs, source_path = get_fs_and_path(spark, source)
    target_fs, target_path = get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, source_fs.getConf()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    parent = target_path.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def replace_atomically(spark: SparkSession, draft: str, target: str) -> None:
    """Overwrite ``target`` with the file at ``draft`` in a single rename, so that readers never see a partial file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = get_fs_and_path(spark, target)
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop.Path(draft), target_path, options)
