"""Utilities for shared storage paths and the intermediate tables that jobs materialize there."""

import atexit
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import datetime
from functools import lru_cache
from urllib.parse import urlsplit

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.frames import session_setting

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# The JVM does not JIT-compile methods with more bytes of bytecode than this.
_HUGE_METHOD_LIMIT = 8000

_scratch_tables: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "scratch_tables", default=None
)


@lru_cache(maxsize=1)
def _get_default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve a location without a scheme against the cluster's default file system, as Spark's readers do."""
    if urlsplit(location).scheme or _get_default_file_system(spark).startswith("file:"):
        return location
    return f"{_get_default_file_system(spark).rstrip('/')}/{location.lstrip('/')}"


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path of a qualified location, for tasks that read raw files in chunks."""
    scheme, authority = urlsplit(location)[:2]
    path = (
        location.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme
        else location
    )
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors: `spark.checkpoint.dir`, or a temporary folder in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wiresift-"))
    return context.getCheckpointDir()


def generate_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path inside the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/wiresift-{purpose}-{uuid.uuid4().hex}"
    )


class Folder:
    """Directory listing and small-file I/O using the Spark session's Hadoop file systems and credentials.

    Names are relative to the folder. A `Folder` is driver-only and cannot be serialized to tasks.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop("Path")
        self._file_system = self._path().getFileSystem(self._settings)

    def child(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        return self._file_system.makeQualified(self._path(name)).toUri().toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the direct children of the folder or a subfolder. Return an empty list if it does not exist."""
        children = (
            self._file_system.listStatus(self._path(subfolder))
            if self.has(subfolder)
            else []
        )
        return [child.getPath().getName() for child in children]

    def iterate_names(self) -> Iterator[str]:
        """Yield the names of the folder's direct children using a paginated listing."""
        children = self._file_system.listStatusIterator(self._path())
        while children.hasNext():
            yield children.next().getPath().getName()

    def n_bytes(self, name: str) -> int:
        """Return the size of a file or the recursive size of a folder, or 0 if the path does not exist."""
        return (
            self._file_system.getContentSummary(self._path(name)).getLength()
            if self.has(name)
            else 0
        )

    def written_since(self, subfolder: str, cutoff: datetime) -> bool:
        """Return whether any file under `subfolder` was modified after `cutoff`."""
        files = self._file_system.listFiles(self._path(subfolder), True)
        while files.hasNext():
            if files.next().getModificationTime() > 1000 * cutoff.timestamp():
                return True
        return False

    def make(self, subfolder: str) -> None:
        self._file_system.mkdirs(self._path(subfolder))

    def read(self, name: str) -> bytes:
        with closing(self._file_system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Write a new file atomically."""
        temp_path = self._path(f"{name}.partial")
        with closing(self._file_system.create(temp_path)) as stream:
            stream.write(content)
        if not self._file_system.rename(temp_path, self._path(name)):
            raise OSError(f"Cannot write {self.location}/{name}.")

    def replace(self, name: str, content: bytes) -> None:
        """Atomically replace a small file with a single rename, so readers never see a partial write."""
        folder = self._file_system.resolvePath(self._path())
        file_system = folder.getFileSystem(self._settings)
        target = self._new_path(folder, name)
        # Bypass local checksums: they live in a sidecar file that cannot be replaced in the same atomic rename.
        file_system = (
            file_system.getRawFileSystem()
            if file_system.getUri().getScheme() == "file"
            else file_system
        )
        temp_path = self._new_path(folder, f".{name}.{uuid.uuid4().hex}.partial")
        with closing(file_system.create(temp_path)) as stream:
            stream.write(content)
        # Only local file systems let a plain rename overwrite its target.
        if not file_system.rename(temp_path, target):
            self._rename_over(temp_path, target)

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 1
        )
        options[0] = self._hadoop("Options$Rename").OVERWRITE
        self._hadoop("FileContext").getFileContext(
            target.toUri(), self._settings
        ).rename(source, target, options)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _path(self, name: str = "") -> JavaObject:
        return self._new_path(self.child(name))


class ManagedFolder(Folder):
    """A folder created by the running job under a new random name. The library only deletes folders of this type."""

    def remove(self, name: str = "") -> None:
        self._file_system.delete(self._path(name), True)


class ScratchFolder(ManagedFolder):
    """A uniquely named temporary folder inside the shared folder."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, generate_folder_path(spark, purpose))

    def store(self, frame: DataFrame, compression: str | None = None) -> DataFrame:
        frame.write.parquet(self.location, compression=compression)
        return frame.sparkSession.read.schema(frame.schema).parquet(self.location)


def materialize(
    frame: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a Parquet table in the shared folder and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, and later passes read only the columns they need. It is deleted
    when the enclosing `job_scope` ends, or at process exit if there is none.
    """
    return create_scratch_folder(frame.sparkSession, purpose).store(frame, compression)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate tables."""
    folder = create_scratch_folder(spark, purpose)
    with job_scope(spark):
        return folder.store(job())


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a folder that is deleted when the enclosing `job_scope` ends, or at process exit if there is none."""
    folder = ScratchFolder(spark, purpose)
    if (scratch_folders := _scratch_tables.get()) is not None:
        scratch_folders.append(folder)
    else:
        atexit.register(folder.remove)
    return folder


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Scope a job's materialized tables. They are deleted on exit, which invalidates any DataFrames that read them.

    Within the scope, a lower codegen limit makes Spark split the huge methods generated when scaling a wide table,
    which makes those passes three times faster.
    """
    scratch_folders: list[ScratchFolder] = []
    token = _scratch_tables.set(scratch_folders)
    try:
        with session_setting(
            spark, "spark.sql.codegen.hugeMethodLimit", _HUGE_METHOD_LIMIT
        ):
            yield
    finally:
        _scratch_tables.reset(token)
        for folder in scratch_folders:
            folder.remove()
