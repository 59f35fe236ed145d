"""Tests for the built-in reports and the pipeline on the smallest dataset."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import cycle
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldcheck.llm import queries
from fieldcheck.llm.ledger import RULES
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal, get_file_mtimes
from tests.llm import plain
from tests.llm.corpus import load_reference_tokenizer, load


@pytest.fixture(scope="module")
def docs(small_dir):
    return sorted(load(small_dir, "documents"), key=lambda doc: doc["doc_id"])


def sha256_hex(text):
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_bpe_round_trip(spark, small_dir, docs):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc in docs:
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)


def test_token_store_round_trip(spark, small_dir, docs):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    expected = []
    start = 0
    for doc in docs:
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_rows_equal(queries.token_store_round_trip(spark, small_dir), expected)


def test_language_prediction_accuracy_on_held_out_documents(spark, small_dir, docs):
    actual = collect_by_id(queries.language_predictions(spark, small_dir))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {key for key, row in actual.items() if row.held_out} == {
        d["doc_id"] for d in held_out
    }
    labelled = [doc for doc in held_out if doc["lang"] and doc["text"]]
    assert (
        np.mean([actual[doc["doc_id"]].lang_pred == doc["lang"] for doc in labelled])
        >= 0.97
    )


def test_source_mix(spark, small_dir, docs):
    actual = collect_by_id(queries.source_mix(spark, small_dir))
    sizes = Counter()
    sampled = Counter()
    for doc in docs:
        row = actual[doc["doc_id"]]
        assert row.size == len(plain.words(doc["text"])) and row.taken <= 2 * row.size
        sizes[doc["source"]] += row.size
        sampled[doc["source"]] += row.taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((3, 1, 2))))
    targets = plain.water_filling_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for source, target in targets.items():
        source_rows = [row for row in actual.values() if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], round(target, 6))
        }
        assert abs(sampled[source] - target) <= max(row.size for row in source_rows) / 2


def test_jaccard_classes(spark, small_dir, docs):
    clusters = plain.jaccard_clusters([doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], docs[min_index]["doc_id"], n_links, doc is docs[min_index])
        for doc, (min_index, n_links) in zip(docs, clusters)
    ]
    assert_rows_equal(queries.jaccard_classes(spark, small_dir), expected)


def test_repeated_strings(spark, small_dir, docs):
    results = plain.remove_repeated_spans([doc["text"] for doc in docs], 200)
    expected = []
    for doc, (spans, deduped) in zip(docs, results):
        size = len((doc["text"] or "").encode())
        expected.append(
            (doc["doc_id"], size, size - len(deduped), len(spans), sha256_hex(deduped))
        )
    assert_rows_equal(queries.repeated_strings(spark, small_dir), expected)


def test_importance_selection_keeps_high_quality_documents(spark, small_dir, docs):
    actual = collect_by_id(queries.importance_selection(spark, small_dir))
    selected = {True: [], False: []}
    for label in load(small_dir, "labels"):
        selected[label["quality"] == 1].append(actual[label["doc_id"]].kept)
    assert len(actual) == len(docs) and np.mean(selected[True]) > 0.9 > 0.6 > np.mean(
        selected[False]
    )


def test_importance_selection_drops_held_out_junk_and_toxic_documents(
    spark, small_dir, tmp_path
):
    large_dir = Path(small_dir).with_name("sf0.1")
    labels = load(large_dir, "labels")
    train_labels = [label for i, label in enumerate(labels) if i % 4]
    pq.write_table(pa.Table.from_pylist(train_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(large_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    actual = collect_by_id(queries.importance_selection(spark, str(tmp_path)))
    selected = defaultdict(list)
    for label in labels[::4]:
        category = (
            "junk" if not label["quality"] else "toxic" if label["toxic"] else "clean"
        )
        selected[category].append(actual[label["doc_id"]].kept)
    keep_rates = {category: np.mean(flags) for category, flags in selected.items()}
    assert (
        keep_rates["clean"] > 0.97
        and keep_rates["toxic"] < 0.1
        and keep_rates["junk"] < 0.1
    )


def test_personal_data(spark, small_dir, docs):
    actual = collect_by_id(queries.personal_data(spark, small_dir))
    for doc in docs:
        spans, row = plain.find_pii_spans(doc["text"]), actual[doc["doc_id"]]
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in plain.PATTERNS
        ]
        assert row[1:6] == (*counts, sha256_hex(",".join(expected_spans)))
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert not row.spans or any(map(str.isdigit, doc["text"]))


@pytest.mark.parametrize(
    "report", [queries.quality_ledger, queries.embedding_duplicates]
)
def test_reports_match_reference_sql(spark, small_dir, report):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.get_reference_sql(report.__name__))
        result_df = report(spark, small_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_ablation_counts_match_failure_bitmasks(spark, small_dir):
    masks = [row.failures for row in queries.quality_ledger(spark, small_dir).collect()]
    expected = [
        (rule, sum(mask >> bit & 1 for mask in masks)) for bit, rule in enumerate(RULES)
    ]
    ablations_df = queries.quality_rule_ablations(spark, small_dir)
    assert_rows_equal(ablations_df.select("rule", "failed_documents"), expected)


@pytest.mark.parametrize(
    "report", [queries.jaccard_classes, queries.repeated_strings, queries.source_mix]
)
def test_results_are_unchanged_after_cache_and_shuffle_loss(spark, small_dir, report):
    result_df = report(spark, small_dir)
    expected = result_df.collect()
    jsc = spark.sparkContext._jsc
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)


def test_each_stage_is_applied_and_skipped_on_rerun(spark, small_dir, docs, tmp_path):
    encoded = corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    warehouse = Warehouse(spark, str(tmp_path))
    stage_dfs = [warehouse.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    input_dtypes = queries.read_documents(spark, small_dir).dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    filtered, deduped, redacted, mixed = (sorted(df.collect()) for df in stage_dfs)

    assert len(filtered) >= 0.97 * sum(bool(doc["text"]) for doc in docs)
    clusters = plain.jaccard_clusters([row.text for row in filtered])
    assert deduped == [
        filtered[i] for i in sorted({min_index for min_index, _ in clusters})
    ]
    assert any(plain.find_pii_spans(row.text) for row in deduped)
    for before, after in zip(deduped, redacted, strict=True):
        assert not plain.find_pii_spans(after.text) and after.n_chars == len(after.text)
        assert after.text == before.text or any(map(str.isdigit, before.text))
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected

    mtimes = get_file_mtimes(tmp_path)
    assert corpus_pipeline.run(spark, small_dir, str(tmp_path)).count() == len(encoded)
    assert get_file_mtimes(tmp_path) == mtimes
