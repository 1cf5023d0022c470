"""Token ids of documents in compressed files that give single documents back.

Each document's ids are compressed on their own, with one zstandard dictionary for all of
them, so a short document costs little more than its share of a large block and can be
read without its neighbours. An archive is a folder of

* ``dictionary-<hash>``: the dictionary, named by its SHA-256,
* ``ids-<part>-<attempt>``: the dictionary's hash, then one zstandard frame after the
  other, each the ids of a document as little-endian integers,
* ``index``: a Parquet table of every document's file, offset and size.

Only files named by the index belong to the archive; a task that is run again writes a new one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rillet.llm.encoders import uncased_encoder
from rillet.llm.words import text_slices

#: The dictionary is trained on so many documents, and so many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 1000, 8000, 1 << 16
#: Documents whose ids a task holds at once when it reads.
READ_AT_ONCE = 500
_PLACE = "part bigint, file string, offset bigint, size bigint, first bigint, n_tokens bigint"


def _serial(ids: np.ndarray, wide: bool) -> bytes:
    return ids.astype("<u4" if wide else "<u2").tobytes()


def train_dictionary(docs: DataFrame, model: str, wide: bool) -> bytes:
    """A dictionary for the ids of documents (text), from a bounded sample.

    Any sample gives the same ids back; it only decides how small files are. Where the sample
    is too small to train on, its ids are the dictionary.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = uncased_encoder(model)
        ids = [_serial(encode([t]).ids, wide) for b in batches for t in b.column("text").to_pylist()]
        try:
            found = zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
        except zstandard.ZstdError:
            found = b"".join(ids)[:DICTIONARY_BYTES]
        yield pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], ["dictionary"])

    sample = docs.where("text <> ''").select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).limit(SAMPLE_DOCUMENTS)
    rows = sample.coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0].dictionary) if rows else b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _write(folder: str, name: str, data: bytes) -> None:
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)


def write_archive(docs: DataFrame, folder: str, model: str, end: int) -> None:
    """Write the token ids of documents (doc_id, text) into the new ``folder``, by doc_id.

    ``model`` is the file content of a tokenizer that drops white space and case, ``end`` the id that
    closes each document. Ids take two bytes where all of them fit. Null and empty have the closing id only; documents without an id come first, and equal ids by text.
    ``folder`` is a path or URI that all executors reach.
    """
    wide = max(Tokenizer.from_str(model).get_vocab_size(), end + 1) > 1 << 16
    data = train_dictionary(docs, model, wide)
    digest = hashlib.sha256(data).hexdigest()
    _write(folder, f"dictionary-{digest}", data)
    shared = docs.sparkSession.sparkContext.broadcast((model, data))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, data = shared.value
        encode, pack = uncased_encoder(model), zstandard.ZstdCompressor(level=3, dict_data=_dictionary(data))
        part = TaskContext.get().partitionId()
        files, path = FileSystem.from_uri(folder)
        name, out, offset, first = f"ids-{part:06d}-{uuid.uuid4().hex}", None, len(digest), 0
        try:
            for batch in text_slices(batches, "text"):
                if out is None:
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(digest.encode())
                found = encode([t or "" for t in batch.column("text").to_pylist()])
                frames = [pack.compress(_serial(np.append(ids, end), wide)) for ids in np.split(found.ids, np.cumsum(found.counts)[:-1])]
                out.write(b"".join(frames))
                sizes, counts = np.fromiter(map(len, frames), np.int64, len(frames)), found.counts + 1
                n = len(frames)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([part] * n, pa.int64()), pa.array([name] * n), pa.array(offset + np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array(first + np.cumsum(counts) - counts), pa.array(counts)],
                    ["doc_id", "part", "file", "offset", "size", "first", "n_tokens"])
                offset, first = offset + int(sizes.sum()), first + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T.StructType.fromDDL(_PLACE).fields])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, file, offset, size, start (ids of all documents before it) and n_tokens of the
    documents of an archive."""
    index = spark.read.parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return index.join(starts, "part").select(
        "doc_id", "file", "offset", "size", (F.col("before") + F.col("first")).alias("start"), "n_tokens")


def read_archive(places: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents that ``places`` lists, rows of :func:`read_index`.

    Returns doc_id, start, n_tokens and ids (little-endian, four bytes each). Only the frames
    of these documents are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name = source = unpack = None
        try:
            for batch in (b.slice(i, READ_AT_ONCE) for b in batches for i in range(0, len(b), READ_AT_ONCE)):
                ids = []
                for file, offset, size, n in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size", "n_tokens"))):
                    if file != name:
                        if source:
                            source.close()
                        name, source = file, files.open_input_file(f"{path}/{file}")
                        digest = source.read(64).decode()
                        with files.open_input_stream(f"{path}/dictionary-{digest}", compression=None) as f:
                            data = f.read()
                        if hashlib.sha256(data).hexdigest() != digest:
                            raise ValueError(f"the dictionary of {file} is damaged")
                        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
                    frame = unpack.decompress(source.read_at(size, offset))
                    ids.append(np.frombuffer(frame, f"<u{len(frame) // n}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])
        finally:
            if source:
                source.close()

    schema = T.StructType([*(places.schema[c] for c in ("doc_id", "start", "n_tokens")), T.StructField("ids", T.BinaryType())])
    return places.mapInArrow(run, schema)
