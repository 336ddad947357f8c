"""Store a corpus as a single stream of token ids in compressed bit or byte planes.

The stream is split into chunks with a fixed number of ids. Each chunk is transposed so that a plane
holds one bit or byte of every id, and each plane is compressed as a separate zstandard frame. With a
small vocabulary, the high-order planes compress to almost nothing. A store is a folder containing:

``chunks/``      one row per chunk: its planes, a checksum, and the documents that overlap it
``index/``       one row per chunk: its file, stream offset, document id range and plane sizes
``shards/``      the starting stream offset of each shard (the chunks written by one task)
``format.json``  the storage layout; written last to mark the store as complete

The tables are Parquet, so Spark's commit protocol prevents task retries from leaving orphaned files.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tradeloom.errors import InputError
from tradeloom.llm.texts import slices, text_bytes
from tradeloom.llm.tokenizing import Encoder
from tradeloom.paths import ClusterPath

_ENCODE_BYTES = 4 << 20
# Chunk rows are large, so keep Parquet row groups small to limit the size of read batches.
_ROW_GROUP_BYTES = 8 << 20

# Offsets are measured in tokens from the start of the shard.
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int32(),
        "crc32": pa.int64(),
        "plane_bytes": pa.list_(pa.int32()),
        "documents": pa.list_(_DOCUMENT_TYPE),
        "planes": pa.binary(),
    }
)
_PART_SCHEMA = pa.schema([*_DOCUMENT_TYPE, ("part", pa.int64()), ("ids", pa.binary())])


@dataclass(frozen=True)
class StorageLayout:
    """Storage settings: ``chunk_ids`` token ids per chunk, split into planes of ``plane_bits`` (1 or 8) bits."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a chunk holds at least one id"
            )

    def compress(self, ids: np.ndarray) -> list[bytes]:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        compressor = zstandard.ZstdCompressor(self.level)
        return [compressor.compress(plane.tobytes()) for plane in planes]

    def decompress(self, chunk: dict) -> bytes:
        """Decompress a chunk to little-endian uint32 token ids and verify its checksum."""
        ends = np.cumsum(chunk["plane_bytes"])
        frames = (
            chunk["planes"][end - size : end]
            for end, size in zip(ends, chunk["plane_bytes"])
        )
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        if self.plane_bits == 1:
            bits = np.unpackbits(np.stack(planes), axis=1, count=chunk["n_ids"])
            planes = list(np.packbits(bits, axis=0, bitorder="little"))
        ids = np.stack(planes, axis=1).tobytes()
        if zlib.crc32(ids) != chunk["crc32"]:
            raise ValueError(
                f"the chunk at offset {chunk['offset']} of shard {chunk['shard']} is damaged"
            )
        return ids


class TokenStore:
    """Reader for a completed token store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = ClusterPath(spark, folder)
        if not (self._folder / "format.json").exists():
            raise InputError(f"{folder} is not a finished token store")
        self.layout = StorageLayout(
            **json.loads((self._folder / "format.json").read_text())["layout"]
        )

    def index(self) -> DataFrame:
        """Return the index, one row per chunk. ``start`` is the chunk's token offset in the stream."""
        return self._table("index")

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

        Only documents that span multiple chunks are shuffled for reassembly.
        """
        single_chunk_docs = self._document_parts(whole=True).drop("part")
        sorted_parts = sort_array(collect_list(struct("part", "ids")))["ids"]
        multi_chunk_docs = (
            self._document_parts(whole=False)
            .groupBy("doc_id", "offset", "n_tokens")
            .agg(
                aggregate(
                    sorted_parts, lit(b""), lambda acc, ids: concat(acc, ids)
                ).alias("ids")
            )
        )
        return single_chunk_docs.unionByName(multi_chunk_docs).withColumnRenamed(
            "offset", "start"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token ids in ``[start, stop)`` as one row (``start``, ``ids``) per overlapping chunk.

        The index is used to prune shards and offsets, so no other chunks are decompressed.
        """
        layout = self.layout
        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        min_shard, max_shard = (
            self.index().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )

        def slice_chunks(batches):
            for chunk in _rows(batches):
                begin = max(start, chunk["start"])
                ids = layout.decompress(chunk)[
                    4 * (begin - chunk["start"]) : 4 * (stop - chunk["start"])
                ]
                yield pa.record_batch({"start": [begin], "ids": [ids]})

        chunks = self._chunks().where(
            col("shard").between(min_shard, max_shard) & overlaps
        )
        return chunks.mapInArrow(slice_chunks, "start long, ids binary")

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(str(self._folder / name))

    def _chunks(self) -> DataFrame:
        return _with_stream_offsets(self._table("chunks"), self._table("shards"))

    def _document_parts(self, whole: bool) -> DataFrame:
        layout = self.layout

        def split_by_document(batches):
            for chunk in _rows(batches):
                ids, parts = layout.decompress(chunk), []
                for document in chunk["documents"]:
                    begin = document["offset"] - chunk["offset"]
                    part_bytes = ids[
                        4 * max(0, begin) : 4 * (begin + document["n_tokens"])
                    ]
                    if whole == (len(part_bytes) == 4 * document["n_tokens"]):
                        parts.append(
                            {
                                **document,
                                "offset": chunk["start"] + begin,
                                "part": -begin,
                                "ids": part_bytes,
                            }
                        )
                yield pa.RecordBatch.from_pylist(parts, _PART_SCHEMA)

        return self._chunks().mapInArrow(
            split_by_document, from_arrow_schema(_PART_SCHEMA)
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    layout: StorageLayout = StorageLayout(),
    split_special_tokens: bool = False,
) -> TokenStore:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty. If ``split_special_tokens`` is set, special token strings in the
    input are encoded as ordinary text. Only the last chunk of a shard may be partially filled.

    Every row is written as a document. Rows with the same id, such as copies produced by dataset
    mixing, are ordered by text, and null ids sort last. A null or empty text encodes to ``eos_id``
    alone, and long texts span as many chunks as needed. Empty input produces an empty store.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    root = ClusterPath(spark, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    def write_shard(batches):
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(
                worker_state.value["definition"], split_special_tokens
            )
        shard = TaskContext.get().partitionId()
        for chunk in _build_chunks(
            _encode_batches(batches, worker_state.value["encoder"], eos_id), layout
        ):
            yield pa.RecordBatch.from_pylist([{"shard": shard, **chunk}], _CHUNK_SCHEMA)

    sort_key = asc_nulls_last("doc_id")
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_texts = texts.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    writer = sorted_texts.mapInArrow(
        write_shard, from_arrow_schema(_CHUNK_SCHEMA)
    ).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        str(root / "chunks"), compression="none"
    )
    worker_state.unpersist()
    _write_index(spark, root)
    metadata = {
        "end_id": eos_id,
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
    }
    (root / "format.json").write_text(
        json.dumps({"layout": asdict(layout), **metadata})
    )
    return TokenStore(spark, folder)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple[list, np.ndarray]]:
    """Yield the (doc_id, n_tokens) pairs and concatenated token ids for each slice of documents."""
    for batch in batches:
        for row_slice, texts in slices(batch["text"], _ENCODE_BYTES):
            ids, bounds = encoder.encode(texts)
            doc_sizes = zip(
                batch["doc_id"][row_slice].to_pylist(), (np.diff(bounds) + 1).tolist()
            )
            yield list(doc_sizes), np.insert(ids, bounds[1:], eos_id)


def _build_chunks(
    encoded_batches: Iterable[tuple[list, np.ndarray]], layout: StorageLayout
) -> Iterator[dict]:
    buffer, pending_docs, n_written, doc_offset = np.empty(0, "<u4"), deque(), 0, 0

    def flush_chunk() -> dict:
        nonlocal buffer, n_written
        ids, buffer = buffer[: layout.chunk_ids], buffer[layout.chunk_ids :]
        offset, n_written, chunk_docs = n_written, n_written + len(ids), []
        while pending_docs and pending_docs[0]["offset"] < n_written:
            chunk_docs.append(pending_docs.popleft())
        if chunk_docs[-1]["offset"] + chunk_docs[-1]["n_tokens"] > n_written:
            pending_docs.appendleft(chunk_docs[-1])
        planes = layout.compress(ids)
        payload = {
            "crc32": zlib.crc32(ids),
            "plane_bytes": list(map(len, planes)),
            "planes": b"".join(planes),
        }
        return {"offset": offset, "n_ids": len(ids), "documents": chunk_docs, **payload}

    for doc_sizes, token_ids in encoded_batches:
        for doc_id, n_tokens in doc_sizes:
            pending_docs.append(
                {"doc_id": doc_id, "offset": doc_offset, "n_tokens": n_tokens}
            )
            doc_offset += n_tokens
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) >= layout.chunk_ids:
            yield flush_chunk()
    if len(buffer):
        yield flush_chunk()


def _write_index(spark: SparkSession, root: ClusterPath) -> None:
    chunks = spark.read.parquet(str(root / "chunks")).withColumn(
        "file", col("_metadata.file_name")
    )
    window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_starts = shard_sizes.select(
        "shard", coalesce(F.sum("size").over(window), lit(0)).alias("shard_start")
    )
    shard_starts.write.parquet(str(root / "shards"))
    _with_stream_offsets(chunks, spark.read.parquet(str(root / "shards"))).select(
        *("file", "shard", "offset", "start", "n_ids", "crc32", "plane_bytes"),
        array_min("documents.doc_id").alias("first_doc_id"),
        array_max("documents.doc_id").alias("last_doc_id"),
    ).write.parquet(str(root / "index"))


def _with_stream_offsets(chunks: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each chunk's stream offset as ``start``.

    ``shards`` is safe to broadcast because it has at most one row per shuffle partition.
    """
    return chunks.join(broadcast(shards), "shard").withColumn(
        "start", expr("shard_start + offset")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]
