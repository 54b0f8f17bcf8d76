"""Shared pieces of the corpus operators: tables, training splits and files on shared storage."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; `lower` does just that where every character is ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo `modulus`; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % modulus


def text_key(text: str) -> Column:
    """A 64-bit content hash that tells rows with the same id but other texts apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), posixpath.normpath(path.removeprefix("file:"))


def create(path: str):
    """Open a new file of the shared folder for writing, from any executor."""
    store, name = _resolve(path)
    store.create_dir(posixpath.dirname(name), recursive=True)
    return store.open_output_stream(name, compression=None)


def read_stream(path: str):
    store, name = _resolve(path)
    return store.open_input_stream(name, compression=None)


def read_mapped(path: str):
    """The whole file as a buffer: memory-mapped where the shared folder is mounted."""
    store, name = _resolve(path)
    if isinstance(store, fs.LocalFileSystem):
        import pyarrow as pa

        return pa.memory_map(name).read_buffer()
    with store.open_input_file(name) as source:
        return source.read_buffer()


def attempt_name() -> str:
    """Unique per task attempt, so that a repeated task never touches another's file."""
    from pyspark import TaskContext

    task = TaskContext.get()
    return f"{task.partitionId():06d}-{task.taskAttemptId()}"


def for_each_file(spark: SparkSession, count: int, read, schema: str) -> DataFrame:
    """One task per file: `read(i)` yields the Arrow batches of file number i."""
    def run(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield from read(i)

    return spark.range(0, count, 1, max(1, count)).mapInArrow(run, schema)


def sampling_hash(text: str) -> Column:
    return F.xxhash64(F.lit(7), text)


def labelled_sample(rows: DataFrame, label: str, per_label: int, *columns: str) -> DataFrame:
    """About `per_label` rows of each non-null label, chosen by a hash of the text.

    The share kept of a label follows from its count, so the sample's size is bounded
    at every corpus size, and reruns choose the same rows.
    """
    return chosen_rows(rows, label, per_label, sampling_hash("text")).select(label, "text", *columns)


def chosen_rows(rows: DataFrame, label: str, per_label: int, text_hash: Column) -> DataFrame:
    """The rows of a labelled sample, which may have their text's `sampling_hash` in place of the text."""
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    keep = F.lit(False)
    spread = F.pmod(text_hash, F.lit(1 << 30))
    for value, count in counts.items():
        keep = keep | ((F.col(label) == value) & (spread < int(min(1.0, per_label / count) * (1 << 30))))
    return rows.where(keep)


def word_hashes(text: Column, end: bool = False) -> Column:
    """Hashes of a text's words, A-Z lower-cased; with `end`, one of the empty word follows."""
    blanks = " \t\n\v\f\r"
    bare = F.rtrim(F.ltrim(F.coalesce(ascii_lower(text), F.lit("")), F.lit(blanks)), F.lit(blanks))
    words = F.split(F.concat(bare, F.lit(" ")) if end else bare, r"[\x20\x09-\x0D]+")
    none = F.array(F.lit("")) if end else F.array().cast("array<string>")
    return F.transform(F.when(bare == "", none).otherwise(words), lambda w: F.xxhash64(w))


def ragged(column) -> tuple:
    """Values and document offsets of an Arrow list column, as numpy arrays."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]
