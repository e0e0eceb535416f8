"""Token files: one independent zstandard frame per document and a trailing seek table.

A file is a run of frames in the public seekable format: each document's ids in a frame of its own, a
skippable frame with the documents' keys and lengths, and the seek table with every frame's size and
checksum. A reader finds a document in the tables at the end and decompresses its frame alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.llm.tokens import TextEncoder, tokenizer_path
from lakeops.session import checkpoint_root, fresh_work_dir
from lakeops.tables import read_table

END_ID = 1
FILE_BYTES = 16_000_000
NO_ID = -(1 << 63)  # stands in the files for a document without a doc_id

_SKIPPABLE, _TABLE = 0x184D2A50, 0x184D2A5E
_FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
_FRAME = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("tokens", "<i8")])


def _skippable(magic: int, data: bytes) -> bytes:
    return np.array([magic, len(data)], "<u4").tobytes() + data


class TokenFile:
    """Collects documents and gives the finished file's bytes."""

    def __init__(self) -> None:
        self._packer = zstandard.ZstdCompressor(level=3)
        self._frames, self._table, self._documents, self.size = [], [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._packer.compress(ids)
        self._frames.append(frame)
        self._table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.size += len(frame)

    def finish(self) -> bytes:
        index = _skippable(_SKIPPABLE, np.array(self._documents, _DOCUMENT).tobytes())
        table = np.array([*self._table, (len(index), 0, 0)], _FRAME)
        footer = np.array([(len(table), 0x80, 0x8F92EAB1)], _FOOTER)
        return b"".join([*self._frames, index, _skippable(_TABLE, table.tobytes() + footer.tobytes())])


def read_index(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a file and the table of its frames."""
    footer = np.frombuffer(data[-_FOOTER.itemsize:], _FOOTER)[0]
    if footer["magic"] != 0x8F92EAB1:
        raise ValueError("not a seekable token file")
    end = len(data) - _FOOTER.itemsize
    begin = end - int(footer["frames"]) * _FRAME.itemsize
    frames = np.frombuffer(data[begin:end], _FRAME)
    index_end = begin - 8
    documents = data[index_end - int(frames[-1]["packed"]) + 8:index_end]
    return np.frombuffer(documents, _DOCUMENT), frames[:-1]


def read_documents(data: bytes, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """The ids of the wanted documents (all unless given). Other frames are not decompressed."""
    documents, frames = read_index(data)
    ends = np.cumsum(frames["packed"], dtype=np.int64)
    chosen = range(len(documents)) if wanted is None else np.flatnonzero(np.isin(documents["doc_id"], list(wanted)))
    unpacker = zstandard.ZstdDecompressor()
    for i in chosen:
        ids = unpacker.decompress(data[int(ends[i] - frames["packed"][i]):int(ends[i])])
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != frames["checksum"][i]:
            raise ValueError(f"document {documents['doc_id'][i]} is damaged")
        yield int(documents["doc_id"][i]), ids


def write_token_files(documents: DataFrame, path: str, vocabulary: str, file_bytes: int = FILE_BYTES) -> None:
    """Encode every text and write the ids in ascending doc_id order, in files of about ``file_bytes``.

    A NULL text has the end id only. Documents without a doc_id come first. The files go through Spark's text writer, one row a file, so they reach any
    store that Spark writes to and a lost executor leaves no half-written file. The writer ends each row with
    a separator, which here is the last byte of the format's own ending.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = TextEncoder(vocabulary), TokenFile()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                file.add(doc_id, encoder.encode(text.as_py() or "") + end)
                if file.size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([file.finish()[:-1]], pa.binary())], ["content"])
                    file = TokenFile()
        if file.size:
            yield pa.RecordBatch.from_arrays([pa.array([file.finish()[:-1]], pa.binary())], ["content"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, "content binary").select(F.col("content").cast("string")).write.options(
        maxRecordsPerFile=1, encoding="ISO-8859-1", lineSep="\x8f").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows, at = [], 0
                for doc_id, ids in read_documents(data.as_py()):
                    rows.append((name.as_py(), doc_id, at, len(ids) // 4, zlib.crc32(ids)))
                    at += len(ids) // 4
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                                 ["path", "doc_id", "within", "n_tokens", "ids_crc32"])

    checkpoint_root(spark)
    rows = files.mapInArrow(decode, "path string, doc_id long, within long, n_tokens long, ids_crc32 long").checkpoint()
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = rows.groupBy(F.col("path").alias("file")).agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens")).select(
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return rows.join(starts, F.col("path") == F.col("file")).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write the document table's token files below the shared work folder and read them back."""
    path = fresh_work_dir(spark, "token-files") + "/files"
    write_token_files(read_table(spark, root, "documents"), path, vocabulary or tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path)
