"""Token ids of a corpus as ORC files in document order.

ORC stores the ids with integer run-length encoding.  Row indexes and a Bloom
filter on ``doc_id`` let a reader skip stripes and row groups by their
metadata, and separate stripes can be read in parallel.
"""

from __future__ import annotations

import zlib

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoder import encoder, groups_of_texts

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, *,
                      stripe_bytes: int = 64 << 20, index_rows: int = 1000) -> None:
    """Encode whole texts and write them to ``path`` in ascending order of ``doc_id``.

    NULL text counts as empty, so each document has the end id at least.  NULL
    ids come first; rows that repeat an id follow one another in a fixed order.
    Further columns are not read.  ``path`` must not exist yet.

    Every file holds the documents of one range of ids and their places within
    it, so a document's place in the corpus needs one further sum per file.
    """
    def encode(batches):
        import numpy as np
        import pyarrow as pa

        part, start = TaskContext.get().partitionId(), 0
        for ids, texts in groups_of_texts(batches):
            tokens = [np.frombuffer(own, dtype="<u4") for own in encoder(tokenizer_file).encode_all(texts)]
            lengths = np.array([len(x) + 1 for x in tokens], dtype=np.int64)
            ends = np.cumsum(lengths)
            flat = np.full(ends[-1], end_id, dtype=np.int32)
            for x, end in zip(tokens, ends):
                flat[end - 1 - len(x):end - 1] = x
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(start + ends - lengths), pa.array(lengths),
                 pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), flat)],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "zstd")
     .option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", index_rows)
     .option("orc.bloom.filter.columns", "doc_id")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per file, so this side stays small at any number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("total"))
              .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start")))
    return (files.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def with_checksums(documents: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def checksums(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column("ids")
            # The ids are read where they lie, as a batch of long documents is large.
            data = memoryview(lists.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy().astype(np.int64))) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (documents.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"))
