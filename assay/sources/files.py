"""Plain file formats: header CSV and text corpora."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.sources.snapshot_files import file_system_uri

# Texts are handed on once this many bytes were read.
READ_BYTES = 16 << 20


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Header CSV from any Hadoop-compatible path; an explicit schema avoids an inference pass."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV without an index column, replacing what the path holds."""
    df.write.mode("overwrite").option("header", True).csv(path)


def files_by_folder(filesystem, top: str) -> Iterator[list[str]]:
    """Paths of the files in `top` and in each folder below it, one list per folder, so that the names of a
    large corpus are never all in memory. Names that start with `.` or `_` are left out."""
    from pyarrow import fs

    waiting = [top]
    while waiting:
        found = filesystem.get_file_info(fs.FileSelector(waiting.pop()))
        waiting += [f.path for f in found if f.type == fs.FileType.Directory]
        yield [f.path for f in found if f.is_file and f.base_name[0] not in "._"]


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per UTF-8 file under `folder`: (path, label, text), with the path below `folder` and as
    label the name of the file's parent folder (for corpora stored as one folder per class).

    Spark's own readers skip empty files, which are texts like any other here, so tasks list and read
    the files. Names that start with `.` or `_` are hidden, as elsewhere in Spark.
    """
    root = file_system_uri(folder)

    def list_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for pdf in batches:
            for below in pdf["path"]:
                for found in files_by_folder(filesystem, f"{base}/{below}".rstrip("/")):
                    yield pd.DataFrame({"path": [path[len(base):].lstrip("/") for path in found]}, dtype=object)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for pdf in batches:
            paths, texts, size = [], [], 0
            for name in pdf["path"]:
                with filesystem.open_input_stream(f"{base}/{name}") as file:
                    content = file.read()
                paths.append(name)
                texts.append(content.decode("utf-8", "replace"))
                size += len(content)
                if size > READ_BYTES:
                    yield pd.DataFrame({"path": paths, "text": texts})
                    paths, texts, size = [], [], 0
            yield pd.DataFrame({"path": paths, "text": texts}, dtype=object)

    names = spark.createDataFrame([("",)], "path string").mapInPandas(list_files, "path string")
    # A fixed number of partitions: the names are small, but the texts behind them are not.
    spread = names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInPandas(read, "path string, text string").select(
        "path", F.regexp_extract("path", r"([^/]*)/[^/]+$", 1).alias("label"), "text")


def write_corpus(texts: DataFrame, folder: str) -> None:
    """Write each (file, text) row to `<folder>/<file>` as UTF-8, from the task that holds it."""
    root = file_system_uri(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        made = set()
        for pdf in batches:
            for name, text in zip(pdf["file"], pdf["text"]):
                parent = f"{base}/{name}".rpartition("/")[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(f"{base}/{name}") as out:
                    out.write(text.encode("utf-8"))
            yield pdf[["file"]]

    texts.select("file", "text").mapInPandas(write, "file string").write.format("noop").mode("overwrite").save()
