"""Token files: flat unsigned integers with 64-bit document offsets, ready for memory mapping.

Layout of a folder, one pair of files for each range of document ids:

``*.bin``  token ids of the range's documents, one after the other, as unsigned integers;
``*.idx``  64-bit integers: the ids of the n documents, then n + 1 offsets into the ``.bin`` file;
``manifest``  one row per pair, in order (Parquet).  The tokens before a file (its base) are the
prefix sum of the counts there, so no task waits for another to know its place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.batches import slices
from starweave.llm.encoding import ID_TYPE, encoder

_MANIFEST = "part int, file string, n_docs long, n_tokens long, width int"
#: Stands for a null document id in an index; null ids come first, as this number does.
_NO_ID = np.iinfo("i8").min


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; a path without a scheme is local."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every document and write token files in ascending id order; returns the manifest.

    ``tokenizer`` is a definition from ``load_tokenizer``.  ``end_id`` closes each document.  A null
    or empty text gives just ``end_id``; documents of one id stand in the order of their texts;
    documents without an id come first.  An empty table gives an empty manifest.  Ids are stored in
    16 bits if the vocabulary allows it.  Each attempt of a task writes files of its own, and only
    those of the successful attempt enter the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(end_id, encode.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        end = np.array([end_id], dtype=ID_TYPE).tobytes()
        where, path = _filesystem(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        ids, lengths, out = [], [], None
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                if out is None:
                    where.create_dir(path, recursive=True)
                    out = where.open_output_stream(f"{path}/{name}.bin")
                found = [x + end for x in encode(texts)]
                out.write(np.frombuffer(b"".join(found), dtype=ID_TYPE).astype(f"<u{width}").tobytes())
                ids.append(rows.column("id").fill_null(_NO_ID).to_numpy())
                lengths.append(np.array([len(x) // 4 for x in found], dtype="<i8"))
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        with where.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(np.concatenate(ids).astype("<i8").tobytes() + offsets.tobytes())
        row = [[part], [name], [len(offsets) - 1], [int(offsets[-1])], [width]]
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=["part", "file", "n_docs", "n_tokens", "width"])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder: doc_id, start (tokens of all documents before it)
    and ids (bytes of little-endian unsigned 32-bit integers).  Local files are memory-mapped."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = _filesystem(folder)

        def buffer(name: str) -> pa.Buffer:
            if isinstance(where, fs.LocalFileSystem):
                return pa.memory_map(f"{path}/{name}").read_buffer()
            return where.open_input_file(f"{path}/{name}").read_buffer()

        for batch in batches:
            for row in batch.to_pylist():
                n = row["n_docs"]
                index = np.frombuffer(buffer(row["file"] + ".idx"), dtype="<i8")
                ids, offsets = index[:n], index[n:]
                tokens = np.frombuffer(buffer(row["file"] + ".bin"), dtype=f"<u{row['width']}")
                first = 0
                while first < n:
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
                    spans = zip(offsets[first:last], offsets[first + 1 : last + 1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[first:last], mask=ids[first:last] == _NO_ID),
                            pa.array(offsets[first:last] + row["base"]),
                            pa.array([tokens[a:b].astype(ID_TYPE).tobytes() for a, b in spans], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )
                    first = last

    files = max(1, manifest.count())
    return placed.repartition(files).mapInArrow(read, "doc_id long, start long, ids binary")
