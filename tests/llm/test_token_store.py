"""Tests for the rANS codec and token store: lossless round trips and corruption detection."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fieldcheck.llm import rans, token_store
from tests.helpers import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, load_reference_tokenizer, generate_prose

TOKENIZER = "byte_bpe_50k.json"


def generate_skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


def build_codec(ids):
    return rans.Codec(rans.quantise_frequencies(np.bincount(ids)))


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5_000, 262_144, 700_001])
def test_blocks_of_any_length_round_trip(count):
    ids = generate_skewed_ids(count)
    assert np.array_equal(build_codec(ids).decode(build_codec(ids).encode(ids)), ids)


def test_single_repeated_id_round_trips():
    ids = np.full(3_000, 7)
    assert np.array_equal(build_codec(ids).decode(build_codec(ids).encode(ids)), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids = generate_skewed_ids(1_000_000)
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(build_codec(ids).encode(ids)) < 1.06 * entropy_bytes


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (262_143, 262_145), (600_000, 10**7), (5, 5)]
)
def test_checkpoints_support_range_decoding(start, stop):
    ids = generate_skewed_ids(700_001)
    codec = build_codec(ids)
    assert np.array_equal(codec.decode(codec.encode(ids), start, stop), ids[start:stop])


def test_detects_corruption_and_mismatched_frequency_table():
    ids = generate_skewed_ids(3_000)
    codec = build_codec(ids)
    block = codec.encode(ids)
    # Simulate corruption with bit flips and truncation.
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 9, 40, 900)
    ]
    for corrupt_block in [*flipped, block[:-5], b""]:
        with pytest.raises(rans.CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(rans.CorruptBlockError, match="frequency table"):
        build_codec(generate_skewed_ids(4_000)).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        build_codec(np.array([0, 2])).encode(np.array([1]))


def test_texts_are_stored_in_id_order_across_blocks_and_shards(
    spark, tmp_path, small_batches
):
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", generate_prose(50_000, 0)]
    texts += [generate_prose(n, n) for n in range(1, 150)]
    doc_ids = (
        np.random.default_rng(0).permutation(len(texts)) * 10**15 - 10**16
    ).tolist()
    docs_df = create_df(
        spark, "doc_id bigint, text string", zip(doc_ids, texts)
    ).repartition(3)
    token_store.write_texts(
        docs_df, path := str(tmp_path / "store"), TOKENIZER, 2, block_tokens=2_000
    )

    tokenizer = load_reference_tokenizer(TOKENIZER)
    expected = []
    start = 0
    for doc_id, text in sorted(zip(doc_ids, texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(token_store.read(spark, path).collect()) == expected
    range_df = token_store.read(spark, path, between=(expected[40][1], expected[90][1]))
    assert sorted(range_df.collect()) == expected[40:90]

    files = sorted((tmp_path / "store" / "blocks").glob("part-*"))
    blocks = [
        block for file in files for block in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert [doc_id for block in blocks for doc_id in block] == sorted(doc_ids)


def test_stores_nulls_duplicate_rows_and_large_token_ids(spark, tmp_path):
    rows = [(5, [1, 99_999]), (None, [3]), (5, [1, 99_999]), (4, None), (6, [])]
    encoded_df = create_df(spark, "doc_id bigint, ids array<int>", rows)
    token_store.write_ids(
        encoded_df, path := str(tmp_path / "store"), vocabulary_size=100_000
    )
    stored = token_store.read(spark, path).orderBy("start", "doc_id").collect()
    large_ids = [1, 99_999]
    assert stored == [
        (None, 0, 1, [3]),
        (4, 1, 0, []),
        (5, 1, 2, large_ids),
        (5, 3, 2, large_ids),
        (6, 5, 0, []),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_ids(encoded_df, path, vocabulary_size=100_000)
