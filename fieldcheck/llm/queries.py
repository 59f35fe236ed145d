"""Predefined reports that run each operator over a full table with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding). Where an operator returns texts or token ids, its
report contains their hashes, which are small enough to store for every run and compare across runs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm import (
    bpe,
    embeddings,
    importance,
    language,
    ledger,
    repeats,
    token_store,
)
from fieldcheck.llm.jaccard import JaccardJoin
from fieldcheck.llm.mixing import MixPlan
from fieldcheck.llm.pii import jobs as pii
from fieldcheck.llm.pii.patterns import PII_KINDS
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import new_scratch_folder, checkpoint_to_parquet
from fieldcheck.runtime.partitions import repartition_for_parallelism

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report its token count and hashes of both outputs."""
    encoded_df = bpe.encode(
        read_documents(spark, data_dir), WORD_TOKENIZER, with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, read it back, and report offsets, counts and checksums."""
    path = output_dir or new_scratch_folder(spark)
    token_store.write_texts(
        read_documents(spark, data_dir), path, BYTE_TOKENIZER, END_OF_DOCUMENT
    )
    stored_df = token_store.read(spark, path, as_bytes=True)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter held out of training for evaluation."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    model = language.train(_read(spark, data_dir, "documents").filter(~held_out))
    predictions_df = language.identify(read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using ``MIX_CONFIG``, and report the words ``taken`` from each document."""
    allocation_df = MixPlan(read_documents(spark, data_dir), **MIX_CONFIG).allocation()
    return allocation_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count at Jaccard threshold 0.8 on 5-word shingles."""
    clusters_df = JaccardJoin(read_documents(spark, data_dir)).classes()
    return clusters_df.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id <=> class_id AS kept"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings, and report removal statistics per document."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled good and non-toxic.

    Documents containing markers learned from the toxic examples are excluded. The rest are sampled
    at a rate equal to the fraction of non-toxic labels that are good. When labels conflict, the
    worse one is used for training. A null ``toxic`` is treated as non-toxic. If there are no
    labels, every text with at least one word is kept.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels_df = _read(spark, data_dir, "labels").filter("doc_id IS NOT NULL")
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.expr("every(quality <=> 1) AS is_good"),
        F.expr("any(toxic <=> 1) AS is_toxic"),
    )
    label_lookup = Lookup(doc_labels_df, ["doc_id"])
    train_df = checkpoint_to_parquet(
        label_lookup.attach(docs).filter("is_good IS NOT NULL")
    )
    toxic_df = train_df.filter("is_toxic")
    non_toxic_df = train_df.filter("NOT is_toxic")
    markers = importance.fit_markers(toxic_df, non_toxic_df)
    ratios = importance.fit(docs, non_toxic_df.filter("is_good"))
    scored_df = checkpoint_to_parquet(
        importance.score(docs, ratios, markers).drop("text")
    )
    (good_fraction,) = (
        labels_df.filter("NOT toxic <=> 1")
        .selectExpr("nvl(avg(int(quality = 1)), 1)")
        .first()
    )
    sample_size = round(
        good_fraction * scored_df.filter(importance.NOT_FLAGGED).count()
    )
    sample_df = importance.resample(
        scored_df, sample_size, eligible=importance.NOT_FLAGGED
    )
    return sample_df.withColumnRenamed("selected", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the regex matches, plus all detected spans."""
    tagger = pii.train(_read(spark, data_dir, "documents").select("text"))
    spans_df = pii.find(read_documents(spark, data_dir), tagger)
    counts = [
        F.expr(
            f"bigint(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PII_KINDS
    ]
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return spans_df.select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint each document's quality metrics and failed rules, and apply the standard policy."""
    ledger_df = _materialize_ledger(spark, data_dir)
    evaluated_df = ledger.apply(ledger_df).withColumn(
        "base_failed", ~ledger.BASE_POLICY.keeps(F.col("failures"))
    )
    leading_cols = ["doc_id", *list(ledger.MEASUREMENTS)[:5], "base_failed", "kept"]
    return evaluated_df.select(*leading_cols, "failures", "policy_version")


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quality rule's failures and the effect of removing it from the standard policy."""
    return ledger.compute_ablations(_materialize_ledger(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate embeddings at cosine similarity 0.9, keeping one per connected component."""
    components_df = embeddings.near_duplicates(_read(spark, data_dir, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if Spark's input splits would leave cores idle."""
    return repartition_for_parallelism(_read(spark, data_dir, "documents"))


def get_reference_sql(report: str) -> str:
    """Return the reference DuckDB query for a report. Not every report has one."""
    return (
        resources.files(__package__).joinpath("sql", f"{report}.sql").read_text("utf-8")
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = ledger.with_quality_metrics(read_documents(spark, data_dir))
    return checkpoint_to_parquet(
        metrics_df.select("doc_id", *ledger.MEASUREMENTS, "failures")
    )


def _format_spans(spans: Column) -> Column:
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
