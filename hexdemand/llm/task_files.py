"""Binary file I/O and a commit protocol for Spark tasks that use a shared folder.

Each task attempt writes its own hidden temp files and lists them in its output rows. Spark keeps
the rows of one attempt per task, and only those files are renamed to their final names. Output from
failed or duplicate attempts is never visible. The index is written last and marks the folder as
complete.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from hexdemand.session import parallelism
from hexdemand.sources import files
from hexdemand.sources.scratch import stage

TEMP_FILE_FIELD = pa.field("draft", pa.string())


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder as resolved by Spark, for use in tasks."""
    fs, path = files.get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def generate_file_names(file_number: int) -> tuple[str, str]:
    """Return the temporary and final names for one of the current task's output files."""
    return (
        f"_draft-{uuid.uuid4().hex}",
        f"{TaskContext.get().partitionId():06d}-{file_number:04d}",
    )


def create_file(uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    return fs.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{folder}/{name}")


def commit(
    entries: DataFrame,
    uri: str,
    index_path: str,
    name_column: str,
    suffixes: Sequence[str] = ("",),
) -> None:
    """Materialize `entries`, rename their temp files, and write the rows to `index_path`.

    The folder must not exist yet, so that files from another run are never overwritten.
    """
    spark = entries.sparkSession
    fs, folder = FileSystem.from_uri(uri)
    if (
        files.exists(spark, index_path)
        or fs.get_file_info(folder).type != FileType.NotFound
    ):
        raise FileExistsError(f"{uri} or its index exists already")

    def rename_temp_files(rows: Iterator[Row]) -> None:
        fs, folder = FileSystem.from_uri(uri)
        for (temp_name, final_name), suffix in product(rows, suffixes):
            # An earlier attempt of this task may have already renamed the file.
            if (
                fs.get_file_info(f"{folder}/{temp_name}{suffix}").type
                != FileType.NotFound
            ):
                fs.move(
                    f"{folder}/{temp_name}{suffix}", f"{folder}/{final_name}{suffix}"
                )

    entries = stage(entries, "index")
    renames = entries.select(TEMP_FILE_FIELD.name, name_column).distinct()
    renames.repartition(parallelism(spark), name_column).foreachPartition(
        rename_temp_files
    )
    entries.drop(TEMP_FILE_FIELD.name).write.parquet(index_path)
