"""Directory listing and marker file helpers for Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from cohortspark.runtime import resolve_output_folder, run_concurrently

SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w .-]*")
PARTITION_FOLDER_PATTERN = re.compile(r"/(\w+)=")
FIELD_NAME_PATTERN = re.compile(r"^  (?:required|optional) \S+ (\w+)", re.MULTILINE)
FOOTERS_PER_BATCH = 32


def child_path(parent_dir: str, name: str) -> str:
    """Join ``parent_dir`` and ``name``, rejecting unsafe names to prevent path traversal."""
    if not parent_dir or not SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain name inside folder {parent_dir!r}")
    return f"{str(parent_dir).rstrip('/')}/{name}"


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[str]:
        """Yield a temporary directory path in the shared scratch space and delete it on exit."""
        path = resolve_output_folder(spark)
        temp_dir = cls(spark, path)
        try:
            yield path
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


def read_parquet_columns(df: DataFrame) -> dict[str, set[str]]:
    """Map each input file of ``df`` to its lowercase column names, including partition columns.

    Only the Parquet footers are read, in concurrent batches, so no Spark job is triggered.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    hadoop_conf = spark._jsc.hadoopConfiguration()
    num_files = len(files)
    uri_cls = getattr(spark._jvm, "java.net.URI")
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    open_parquet = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).open

    def read_batch(start: int) -> dict[str, set[str]]:
        columns_by_file = {}
        for file in (
            files[i] for i in range(start, min(start + FOOTERS_PER_BATCH, num_files))
        ):
            with closing(open_parquet(hadoop_conf, path_cls(uri_cls(file)))) as reader:
                names = FIELD_NAME_PATTERN.findall(
                    reader.getFileMetaData().getSchema().toString()
                )
            columns_by_file[file] = {
                name.lower() for name in names + PARTITION_FOLDER_PATTERN.findall(file)
            }
        return columns_by_file

    if num_files <= FOOTERS_PER_BATCH:
        return read_batch(0)
    batches = run_concurrently(
        spark, read_batch, range(0, num_files, FOOTERS_PER_BATCH)
    )
    return {file: names for batch in batches for file, names in batch.items()}


def mark_as_managed_output(spark: SparkSession, path: str) -> None:
    """Mark a path as an output of this library, allowing later runs to overwrite it.

    Raises:
        FileExistsError: If the path holds unmanaged data, such as a raw table of the same name.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    has_existing_data = bool(HadoopPath(spark, path).names())
    marker = HadoopPath(spark, f"{parent}/_{name}.result")
    if marker.exists():
        return
    if has_existing_data:
        raise FileExistsError(
            f"{path} was not written by this library and will not be replaced"
        )
    # Sites are written concurrently, so another writer may have just created the same marker.
    with suppress(FileExistsError):
        marker.create()
