"""Sharded storage for a tokenised corpus, supporting sequential reads and searches without full decoding.

Each shard is one Zstandard-compressed file holding a wavelet matrix of token ids and the document end offsets.
The container is a single-row Parquet file, so Spark commits shards atomically to any file system, and readers
that need only shard sizes or a subset of shards skip the other bit-planes.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.llm.batches import map_batches, sanitize_strings, slices
from nearsay.llm.encoder import Encoder
from nearsay.llm.totals import with_exclusive_prefix_sums
from nearsay.llm.wavelet import WaveletMatrix
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store

# Shards are ordered by ``shard``, whose values are not consecutive.
SHARD_SCHEMA = "shard bigint, length bigint, doc_ids array<bigint>, doc_ends array<bigint>, planes binary, ranks binary"

_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}

# Bin size, in tokens, for the range join of positions to shards.
_CHUNK_SIZE = 1 << 20


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 22,
) -> "TokenShards":
    """Tokenise each full ``text``, append ``end_id`` and write the token ids to the new directory ``path``.

    Documents are sorted by ``doc_id`` ascending, nulls last, with ties broken by text hash. Duplicate rows are
    all written, and other columns are ignored. Null or empty text produces only ``end_id``. A shard closes after
    the document that fills it, so documents are never split, regardless of length. Empty input produces no shards.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError("the end id must not be negative, and a shard must hold an id")
    encoder = Encoder(documents.sparkSession, tokenizer_file)
    keyed_df = documents.selectExpr(
        "bigint(doc_id)",
        "text",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS origin",
    )
    # Identical rows can go in any order, so the source partition id spreads heavily duplicated rows across ranges.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards_df = map_batches(
        sorted_df, partial(_build_shards, encoder, end_id, shard_tokens), SHARD_SCHEMA
    )
    shards_df.write.options(**_FILE_OPTIONS).parquet(path)
    return TokenShards(documents.sparkSession, path)


class TokenShards:
    """Reader for the output of :func:`write_token_shards`. Positions are zero-based token offsets in the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(SHARD_SCHEMA).parquet(path)

    @cached_property
    def extents(self) -> DataFrame:
        """Each ``shard`` with its ``length`` and ``origin``, the corpus position of its first token."""
        return store(
            with_exclusive_prefix_sums(
                self._files.select("shard", "length"), ["shard"], origin=F.col("length")
            )
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
        return map_batches(
            self._placed(),
            _read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each ``token_id``, using two rank queries per plane and shard."""
        matrices_df = self._files.select("length", "planes", "ranks")
        counts_df = map_batches(
            matrices_df,
            partial(_count_occurrences, sorted(set(token_ids))),
            "token_id bigint, n bigint",
        )
        return counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of ``token_id``, with its ``doc_id`` and its ``offset`` in that document."""
        return map_batches(
            self._placed(),
            partial(_locate_occurrences, token_id),
            "position bigint, doc_id bigint, offset bigint",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping positions outside the corpus."""
        bins_expr = f"explode(sequence(origin div {_CHUNK_SIZE}, (origin + length - 1) div {_CHUNK_SIZE})) AS stretch"
        requested_df = (
            positions.selectExpr("bigint(position)")
            .distinct()
            .selectExpr("*", f"position div {_CHUNK_SIZE} stretch")
        )
        per_shard_df = (
            requested_df.join(self.extents.selectExpr("*", bins_expr), "stretch")
            .filter("position >= origin AND position < origin + length")
            .groupBy("shard", "origin")
            .agg(F.collect_list("position").alias("positions"))
        )
        matrices_df = lookup_join(
            self._files.drop("doc_ids", "doc_ends"), store(per_shard_df), ["shard"]
        )
        return map_batches(
            matrices_df, _lookup_tokens, "position bigint, token_id bigint"
        )

    def _placed(self) -> DataFrame:
        return lookup_join(self._files, self.extents.drop("length"), ["shard"])


def _build_shards(
    encoder: Encoder, end_id: int, limit: int, batches: Iterator[pa.RecordBatch]
):
    n_bits = max(encoder.n_ids - 1, end_id).bit_length()
    shard_id = TaskContext.get().partitionId() << 32
    doc_ids = []
    offsets = [0]
    id_arrays = []
    for doc_id, ids in _encode_documents(encoder, end_id, batches):
        doc_ids.append(doc_id)
        offsets.append(offsets[-1] + len(ids))
        id_arrays.append(ids)
        if offsets[-1] >= limit:
            yield _shard_row(
                shard_id,
                doc_ids,
                offsets[1:],
                WaveletMatrix.of(np.concatenate(id_arrays), n_bits),
            )
            shard_id = shard_id + 1
            doc_ids = []
            offsets = [0]
            id_arrays = []
    if id_arrays:
        yield _shard_row(
            shard_id,
            doc_ids,
            offsets[1:],
            WaveletMatrix.of(np.concatenate(id_arrays), n_bits),
        )


def _encode_documents(
    encoder: Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for rows in slices(batch):
            ids = encoder.encode(sanitize_strings(rows[1]))
            doc_ends = ids.offsets.to_numpy()[1:]
            terminated_ids = np.insert(ids.values.to_numpy(), doc_ends, end_id)
            yield from zip(
                rows[0].to_pylist(),
                np.split(terminated_ids, doc_ends + np.arange(1, len(doc_ends) + 1)),
            )


def _shard_row(
    shard_id: int, doc_ids: list, doc_ends: list[int], matrix: WaveletMatrix
) -> pa.RecordBatch:
    planes, ranks = matrix.to_bytes()
    index = {
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_ends": [doc_ends],
    }
    return pa.record_batch(
        {
            "shard": [shard_id],
            "length": doc_ends[-1:],
            **index,
            "planes": [planes],
            "ranks": [ranks],
        }
    )


def _load_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, WaveletMatrix]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            planes = shard["planes"].as_buffer()
            ranks = shard["ranks"].as_buffer()
            yield shard, WaveletMatrix.from_bytes(
                planes, ranks, shard["length"].as_py()
            )


def _bounds(shard: pa.StructScalar) -> np.ndarray:
    return np.append(0, shard["doc_ends"].values.to_numpy())


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, matrix in _load_shards(batches):
        bounds = _bounds(shard)
        ids = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(matrix.values().astype("<u4"), bounds[1:-1])
        ]
        columns = [
            shard["doc_ids"].values,
            shard["origin"].as_py() + bounds[:-1],
            np.diff(bounds),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _count_occurrences(
    token_ids: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, matrix in _load_shards(batches):
        columns = np.array(
            [token_ids, [matrix.count(token_id) for token_id in token_ids]], np.int64
        )
        yield pa.record_batch(list(columns), ["token_id", "n"])


def _locate_occurrences(
    token_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, matrix in _load_shards(batches):
        positions = matrix.occurrences(token_id)
        bounds = _bounds(shard)
        doc_idx = np.searchsorted(bounds, positions, "right") - 1
        columns = [
            shard["origin"].as_py() + positions,
            shard["doc_ids"].values.take(doc_idx),
            positions - bounds[doc_idx],
        ]
        yield pa.record_batch(columns, ["position", "doc_id", "offset"])


def _lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, matrix in _load_shards(batches):
        for position_batch in slices(
            pa.record_batch([shard["positions"].values], ["position"])
        ):
            token_ids = matrix.access(
                position_batch["position"].to_numpy() - shard["origin"].as_py()
            )
            yield position_batch.append_column("token_id", pa.array(token_ids))
