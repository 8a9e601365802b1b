"""Write documents as files of token ids and read them back.

A file holds documents in ascending order of their id: a header of six unsigned 64-bit
numbers (magic, documents, ids, blocks, words, escapes), then the documents' ids and
lengths, the blocks' first words, the coded words and the escaped values, each as
64-bit numbers, all little-endian. Files are named so that their names sort
as their documents do.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, stored
from pulsewatch.llm.tokens import encoder, read_vocabulary, tokenizer_path
from pulsewatch.session import new_output_dir
from pulsewatch.sources.tables import read_table

MAGIC = int.from_bytes(b"S8BTOKS1", "little")
#: Ids after which a task starts a new file; a file is read as one value.
IDS_PER_FILE = 4_000_000
_NO_ID = -(1 << 63)


def pack_file(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """One file of documents, whose token ids come as little-endian unsigned 32-bit bytes."""
    import numpy as np

    from pulsewatch.llm import simple8b

    lengths = np.array([len(t) // 4 for t in texts], "<u8")
    words, offsets, escaped = simple8b.encode(np.frombuffer(b"".join(texts), "<u4"))
    header = np.array([MAGIC, len(texts), int(lengths.sum()), len(offsets), len(words), len(escaped)], "<u8")
    keys = np.array([_NO_ID if d is None else d for d in doc_ids], "<i8")
    return b"".join(a.astype(a.dtype.newbyteorder("<")).tobytes() for a in (header, keys, lengths, offsets, words, escaped))


def unpack_file(content: bytes):
    """The documents' ids, their lengths and all their token ids (unsigned 32-bit) in one array."""
    import numpy as np

    from pulsewatch.llm import simple8b

    magic, docs, ids, blocks, words, escapes = np.frombuffer(content, "<u8", 6).tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    parts, at = [], 48
    for kind, n in (("<i8", docs), ("<i8", docs), ("<i8", blocks), ("<u8", words), ("<u8", escapes)):
        parts.append(np.frombuffer(content, kind, n, at))
        at += 8 * n
    keys, lengths, offsets, words, escaped = parts
    doc_ids = [None if k == _NO_ID else k for k in keys.tolist()]
    return doc_ids, lengths, simple8b.decode(words, offsets, escaped, ids).astype("<u4")


def _writer(path: str, vocabulary, end_id: int, ids_per_file: int):
    """Encode the texts of a partition and write them; a row for each file written."""

    def write(batches):
        import pyarrow as pa
        from pyarrow import fs
        from pyspark import TaskContext

        filesystem, folder = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
        filesystem.create_dir(folder, recursive=True)
        context, encode = TaskContext.get(), encoder(vocabulary.value).encode
        end = end_id.to_bytes(4, "little")
        keys, texts, held, files = [], [], 0, 0

        def flush():
            name = f"tokens-{context.partitionId():08d}-{files:06d}.bin"
            hidden = f"{folder}/.{name}.{context.taskAttemptId()}"
            with filesystem.open_output_stream(hidden) as out:
                out.write(pack_file(keys, texts))
            filesystem.move(hidden, f"{folder}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "documents": [len(keys)], "ids": [held]})

        for batch in batches:
            ids = encode([t or "" for t in batch.column("text").to_pylist()])
            for key, tokens in zip(batch.column("doc_id").to_pylist(), ids):
                keys.append(key)
                texts.append(tokens + end)
                held += len(tokens) // 4 + 1
                if held >= ids_per_file:
                    yield flush()
                    keys, texts, held, files = [], [], 0, files + 1
        if keys:
            yield flush()

    return write


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, ids_per_file: int = IDS_PER_FILE
) -> DataFrame:
    """Write `doc_id` and `text` (null: empty) as token files into the new folder `path`.

    Each document's ids are followed by `end_id`. Rows with one id stand in the order of
    their texts' hashes, null ids first; repeated rows are written each time. Returns the
    manifest, a row for each file: name, documents, ids, and the ids before it. A retried
    task writes the same content under the same names.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer))
    ordered = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("hash"))
        .repartitionByRange("doc_id", "hash")
        .sortWithinPartitions("doc_id", "hash")
        .select("doc_id", "text")
    )
    files = stored(
        ordered.mapInArrow(
            _writer(path, vocabulary, end_id, ids_per_file), "file string, documents long, ids long"
        ),
        "token-manifest",
    )
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _reader(batches):
    import pyarrow as pa

    for batch in batches:
        for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            doc_ids, lengths, ids = unpack_file(content.as_py())
            stops = lengths.cumsum()
            view = memoryview(ids).cast("B")
            yield pa.RecordBatch.from_pydict(
                {
                    "file": [name] * len(doc_ids),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "offset": stops - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": pa.array(
                        [zlib.crc32(view[4 * (b - n) : 4 * b]) for b, n in zip(stops.tolist(), lengths.tolist())],
                        pa.int64(),
                    ),
                }
            )


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the token files: its file, place and length there, and a checksum of its ids."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
        .mapInArrow(_reader, "file string, doc_id long, offset long, n_tokens long, ids_crc32 long")
    )


def token_file_round_trip(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document lies.

    `start` counts the ids of all documents before it. An empty table writes no file
    and gives an empty table.
    """
    configure_text(spark)
    path = new_output_dir(spark, "token-files")
    documents = read_table(spark, tables_root, "documents", ("doc_id", "text"))
    manifest = write_token_files(documents, path, tokenizer_path(), end_id=2)
    if manifest.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return (
        read_token_digests(spark, path)
        .join(manifest.select("file", "ids_before"), "file")
        .select("doc_id", (F.col("ids_before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
