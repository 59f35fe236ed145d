"""Storage for a corpus as one token id stream, entropy-coded in independently decodable blocks.

A store is a directory of three Parquet tables, so it works on any storage that Spark can write to:

``blocks``       whole documents in ascending ``doc_id`` order: their token ids as one
                 :mod:`fieldcheck.llm.rans` block, their ``doc_ids`` and ``lengths``, and the
                 block's ``shard`` and ``offset`` within that shard. Each shard is one file.
``frequencies``  the frequency table shared by all blocks, computed over the whole corpus.
``shards``       each shard's range in the stream. Written last, it marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldcheck.llm import rans
from fieldcheck.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    iter_batch_slices,
    with_arrow_columns,
)
from fieldcheck.llm.pieces import Encoded, PieceEncoder, read_tokenizer
from fieldcheck.runtime.checkpoints import parquet_writer, checkpoint_to_parquet
from fieldcheck.runtime.control import collect_bounded, create_control_df

BLOCK_TOKENS = 1 << 20
MAX_SHARDS = 2_000_000

_BLOCKS_SCHEMA = "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
_FREQUENCIES_SCHEMA = "id bigint, frequency bigint"
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_end bigint"


def write_texts(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode each full ``text`` with the tokenizers library, append ``end_id`` and write a store.

    ``path`` must not already contain a store. Null or empty text is stored as just ``end_id``. All
    rows are stored, including duplicates. Null ids sort first, and ties on ``doc_id`` are broken by
    a hash of the tokens. Empty input produces an empty store. Other columns are ignored.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer_file)
    id_type = _id_type(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_build_library_encoder, definition)
    )

    def tokenize_and_pack(texts: pa.Array) -> tuple:
        ids, offsets = get_encoder().encode(texts)
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return (to_binary_array(terminated_ids, offsets + np.arange(len(offsets))),)

    packed_df = with_arrow_columns(docs, tokenize_and_pack, "packed binary", "text")
    _write(packed_df, path, id_type, block_tokens)


def write_ids(
    encoded_df: DataFrame,
    path: str,
    vocabulary_size: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Like ``write_texts`` for rows that already have ``ids``. A null list is an empty document."""
    id_type = _id_type(vocabulary_size - 1)

    def pack_ids(id_lists: pa.Array) -> tuple:
        ids, offsets = flatten_lists(id_lists)
        if not ((ids >= 0) & (ids < vocabulary_size)).all():
            raise ValueError(
                f"an id is null or lies outside the vocabulary of {vocabulary_size}"
            )
        return (to_binary_array(ids.astype(id_type), offsets),)

    _write(
        with_arrow_columns(encoded_df, pack_ids, "packed binary", "ids"),
        path,
        id_type,
        block_tokens,
    )


def read(
    spark: SparkSession,
    path: str,
    *,
    as_bytes: bool = False,
    between: tuple[int, int] = (0, np.iinfo(np.int64).max),
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    ``between`` selects documents that start in a half-open range of the stream. Only the shards
    and segments that contain them are read and decoded. Corrupt data raises ``CorruptBlockError``.
    """
    frequencies_df = spark.read.schema(_FREQUENCIES_SCHEMA).parquet(
        f"{path}/frequencies"
    )
    get_codec = cache_per_worker(
        spark, partial(rans.Codec, _to_dense_array(frequencies_df))
    )
    low, high = between

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                start_idx, stop_idx = np.searchsorted(
                    start.as_py() + offsets[:-1], (low, high)
                )
                ids = get_codec().decode(
                    block.as_py(), int(offsets[start_idx]), int(offsets[stop_idx])
                )
                bounds = offsets[start_idx : stop_idx + 1] - offsets[start_idx]
                if as_bytes:
                    ids = to_binary_array(ids, bounds).cast(pa.binary())
                else:
                    ids = to_list_array(ids.astype(np.int32), bounds)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[start_idx:stop_idx],
                        "start": start.as_py() + offsets[start_idx:stop_idx],
                        "n_tokens": np.diff(bounds),
                        "ids": ids,
                    }
                )

    ids_type = "binary" if as_bytes else "array<int>"
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    shards = shards.filter((F.col("shard_start") < high) & (F.col("shard_end") >= low))
    return (
        _read_blocks(spark, path)
        .filter(
            F.col("shard").between(*shards.agg(F.min("shard"), F.max("shard")).first())
        )
        # Safe to broadcast: a store has at most MAX_SHARDS shards.
        .join(F.broadcast(shards), "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
        .filter((F.col("start") < high) & (F.col("start") + F.col("n_tokens") >= low))
        .select("start", "doc_ids", "lengths", "block")
        .mapInArrow(
            decode_blocks,
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )
    )


def _write(
    packed_df: DataFrame, path: str, id_type: np.dtype, block_tokens: int
) -> None:
    spark = packed_df.sparkSession
    docs = checkpoint_to_parquet(
        packed_df.selectExpr("bigint(doc_id) AS doc_id", "packed")
    )
    frequencies = rans.quantise_frequencies(_to_dense_array(_count_ids(docs, id_type)))
    used_ids = np.flatnonzero(frequencies)
    frequencies_df = spark.createDataFrame(
        pa.table({"id": used_ids, "frequency": frequencies[used_ids]})
    )
    frequencies_df.coalesce(1).write.parquet(f"{path}/frequencies")
    get_codec = cache_per_worker(spark, partial(rans.Codec, frequencies))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for documents in _group_into_blocks(batches, block_tokens * id_type.itemsize):
            data, bounds = flatten_bytes(documents["packed"].combine_chunks())
            ids = data.view(id_type)
            list_offsets = [0, len(documents)]
            yield pa.record_batch(
                {
                    "shard": documents["shard"][:1].combine_chunks(),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(
                        documents["doc_id"].combine_chunks(), list_offsets
                    ),
                    "lengths": to_list_array(
                        np.diff(bounds) // id_type.itemsize, list_offsets
                    ),
                    "block": [get_codec().encode(ids)],
                }
            )
            offset += len(ids)

    blocks = (
        docs.withColumn("tie", F.xxhash64("packed"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "packed")
        .mapInArrow(encode_shard, f"{_BLOCKS_SCHEMA}, block binary")
    )
    parquet_writer(blocks, large_rows=True).parquet(
        f"{path}/blocks", compression="none"
    )
    shard_sizes = _read_blocks(spark, path).groupBy("shard").sum("n_tokens")
    shard_sizes = dict(sorted(collect_bounded(shard_sizes, "shards", MAX_SHARDS)))
    shards = (
        {"shard": shard, "shard_start": end - shard_sizes[shard], "shard_end": end}
        for shard, end in zip(shard_sizes, accumulate(shard_sizes.values()))
    )
    create_control_df(spark, shards, _SHARDS_SCHEMA).write.parquet(f"{path}/shards")


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Group documents into blocks of at most ``block_bytes``; an oversized one gets its own block."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        documents = pa.Table.from_batches([*pending, batch])
        *full_slices, last_slice = iter_batch_slices(
            get_lengths(documents["packed"]), block_bytes
        )
        yield from (documents[block_slice] for block_slice in full_slices)
        pending = documents[last_slice].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _count_ids(df: DataFrame, id_type: np.dtype) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = flatten_bytes(batch["packed"])[0].view(id_type)
            for start in range(0, len(ids), BLOCK_TOKENS):
                chunk_counts = np.bincount(
                    ids[start : start + BLOCK_TOKENS], minlength=len(counts)
                )
                counts = chunk_counts + np.pad(
                    counts, (0, len(chunk_counts) - len(counts))
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    return (
        df.select("packed")
        .mapInArrow(count_tokens, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
    )


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by id, bounded by the vocabulary size."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    array = np.zeros(ids.max(initial=0) + 1, np.int64)
    array[ids] = values
    return array


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCKS_SCHEMA}, block binary").parquet(
        f"{path}/blocks"
    )


def _id_type(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _build_library_encoder(definition: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: pa.Array) -> Encoded:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        piece_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int32), np.searchsorted(
            piece_indices, np.arange(len(texts) + 1)
        )

    return PieceEncoder(definition, encode_pieces)
