"""Token ids as length-delimited binary records, with an index for shuffled reads.

A data file is a run of records. Each is the byte length of its data (8 bytes), the masked
CRC-32 of those 8 bytes (4), the data (token ids, little-endian, 2 bytes each for vocabularies
up to 65,536 ids), and the masked CRC-32 of the data (4). The index file beside it has 24 bytes
per record: doc_id, byte offset in the data file, and ids before it in the file (8 each).

Files hold ascending ranges of doc_id. They are written under a temporary name and then moved,
with the same content on every attempt, so a repeated task replaces its file by an equal one.

Defined results: a null or empty text is a record of the end id alone; repeated rows are
repeated records; an empty table has no files and reads back as no rows. Other columns are
ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.subwords import encoder, vocabulary_path
from tavola.llm.tables import materialized, table
from tavola.session import work_path
from tavola.sources.storage import qualified

END_ID = 2
_IDS = "<u2"
_HEADER = "<QI"
_INDEX = "<qQQ"
_CHECKSUM = "<I"
FILES = "file string, first_doc long, records long, tokens long"


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that checksums of checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + struct.pack(_CHECKSUM, masked_checksum(length)) + data + struct.pack(_CHECKSUM, masked_checksum(data))


def read_record(source) -> bytes | None:
    """The next record's data, None at the end of the file; damage raises ValueError."""
    header = source.read(struct.calcsize(_HEADER))
    if not header:
        return None
    if len(header) < struct.calcsize(_HEADER) or masked_checksum(header[:8]) != struct.unpack(_HEADER, header)[1]:
        raise ValueError("damaged record length")
    data = source.read(struct.unpack(_HEADER, header)[0])
    end = source.read(struct.calcsize(_CHECKSUM))
    if len(end) < struct.calcsize(_CHECKSUM) or masked_checksum(data) != struct.unpack(_CHECKSUM, end)[0]:
        raise ValueError("damaged record data")
    return data


def read_index(folder: str, file: str) -> np.ndarray:
    """(doc_id, offset, start) per record of a data file."""
    system, path = FileSystem.from_uri(folder)
    with system.open_input_stream(f"{path}/{file}.index") as source:
        return np.frombuffer(source.read(), [("doc_id", "<i8"), ("offset", "<u8"), ("start", "<u8")])


def read_at(folder: str, file: str, offset: int) -> np.ndarray:
    """The ids of the record at a byte offset that the index names."""
    system, path = FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/{file}") as source:
        source.seek(offset)
        return np.frombuffer(read_record(source), _IDS)


def write_records(documents: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write all texts under ``folder`` (a URI that every task can reach); one row per file."""
    end = np.array([END_ID], _IDS).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, _IDS).encode
        task = TaskContext.get()
        name = f"ids-{task.partitionId():06d}.records"
        attempt = f".{task.taskAttemptId()}.tmp"
        system, path = FileSystem.from_uri(folder)
        first, records, tokens, offset = None, 0, 0, 0
        data = index = None
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if data is None:
                    first = doc_id
                    data = system.open_output_stream(f"{path}/{name}{attempt}")
                    index = system.open_output_stream(f"{path}/{name}.index{attempt}")
                ids = encode(text.as_py()) + end
                record = frame(ids)
                data.write(record)
                index.write(struct.pack(_INDEX, doc_id, offset, tokens))
                records, tokens, offset = records + 1, tokens + len(ids) // 2, offset + len(record)
        if data is not None:
            data.close()
            index.close()
            system.move(f"{path}/{name}{attempt}", f"{path}/{name}")
            system.move(f"{path}/{name}.index{attempt}", f"{path}/{name}.index")
            yield pa.record_batch({"file": [name], "first_doc": [first], "records": [records], "tokens": [tokens]})

    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialized(ordered.mapInArrow(run, FILES), "record_files")


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): all records; ``start`` counts the ids of all files before."""
    rows, before = [], 0
    for row in sorted(files.collect(), key=lambda row: row["file"]):
        rows.append((row["file"], before))
        before += row["tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for batch in batches:
            for file, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                index = read_index(folder, file)
                with system.open_input_stream(f"{path}/{file}") as source:
                    for at in range(0, len(index), 1000):
                        part = index[at:at + 1000]
                        ids = [np.frombuffer(read_record(source), _IDS).astype("<u4").tobytes() for _ in range(len(part))]
                        yield pa.record_batch({
                            "doc_id": pa.array(part["doc_id"]), "start": pa.array(part["start"].astype(np.int64) + before),
                            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})

    spark = files.sparkSession
    named = spark.createDataFrame(rows, "file string, before long").repartition(max(1, len(rows)))
    return named.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_records_at(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document as token-id records, read the files back and describe each record."""
    folder = qualified(spark, work_path(spark, "llm", "token_records"))
    files = write_records(table(spark, data_dir, "documents"), folder, vocabulary_path(tokenizer_dir))
    return read_records(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
