"""Helpers shared by the corpus operators: inputs, lineage cuts, folders,
and files that tasks write themselves."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizspark.session import ensure_checkpoint_dir, new_run_id, settle

TOKENIZER_DIR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that the
    environment names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run's files, which all executors see."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{new_run_id()}"


def open_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a URI or a plain path."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def write_then_publish(fs: pafs.FileSystem, path: str, attempt: int, write) -> None:
    """Write a file under a name of this task attempt and rename it when it
    is whole, so that retried and doubled tasks never show partial files."""
    fs.create_dir(os.path.dirname(path), recursive=True)
    partial = f"{path}.{attempt}"
    with fs.open_output_stream(partial) as out:
        write(out)
    fs.move(partial, path)


def rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a bounded slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            yield from zip(*(part.column(c).to_pylist() for c in columns))


#: Rows below which a settled table may be broadcast (some ten MB at most).
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a settled table for broadcast if it is small; otherwise leave the
    join to Spark, which shuffles both sides and splits hot keys."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def load_tokenizer(content: str) -> Tokenizer:
    """A tokenizer that keeps to the one core of its task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(content)
