"""Five-stage pipeline that converts raw documents to token IDs.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including extra ones, and all return empty output for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm import bpe, language
from fieldcheck.llm.jaccard import JaccardJoin
from fieldcheck.llm.mixing import MixPlan
from fieldcheck.llm.pii import jobs as pii
from fieldcheck.llm.queries import MIX_CONFIG, WORD_TOKENIZER, read_documents
from fieldcheck.runtime.session import build_session
from fieldcheck.storage.warehouse import Warehouse

# Scores come from one-vs-rest regression: the target is 1 for the language and 0 for all others.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents to the languages learned from the labels in the ``lang`` column.

    Rows whose text is null or has no letters are dropped. A null ``lang`` only excludes a row from
    training. With no training data, all texts containing a letter are kept. Duplicate rows are
    kept or dropped together.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(language.HAS_LETTER)
    scored_df = language.identify(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ``doc_id`` per cluster.

    Identical rows count as duplicates. Rows whose text is null or has no words are always kept.
    """
    return JaccardJoin(docs).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` if the column is present.

    All rows are preserved, including duplicates. Null text stays null.
    """
    redacted_df = pii.redact(docs, pii.train(docs.select("text")))
    return redacted_df.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    Upsampled rows keep their ``doc_id``. Null is its own source; null text counts as zero words.
    """
    return MixPlan(docs, **MIX_CONFIG).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded_df = bpe.encode(docs, WORD_TOKENIZER).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, checkpointing each stage as Parquet.

    Reusing the ``output_dir`` of an interrupted run resumes after its last completed stage. If any
    input files have since been added, modified or deleted, the run restarts from the first stage.
    """
    warehouse = Warehouse(spark, output_dir)
    journal = warehouse.journal("progress")
    corpus_version = _corpus_version(spark, sf_dir)
    latest = journal.last
    completed = (
        latest["finished"] if latest and latest["corpus"] == corpus_version else []
    )
    docs = read_documents(spark, sf_dir)
    stage_names = []
    for name, stage in STAGES:
        stage_names.append(name)
        if completed[: len(stage_names)] != stage_names:
            # Also log before the write, so a crash right after it cannot mix corpus versions.
            journal.append({"corpus": corpus_version, "finished": stage_names[:-1]})
            warehouse.write(stage(spark, docs, sf_dir), name)
            journal.append({"corpus": corpus_version, "finished": stage_names})
        docs = warehouse.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data_dir, args.output_dir)
    warehouse = Warehouse(spark, args.output_dir)
    for name, _ in STAGES:
        print(f"{name}: {warehouse.read(name).count()} rows")


def _corpus_version(spark: SparkSession, sf_dir: str) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading any text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    meta = docs.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        meta["file_path"], meta["file_size"], meta["file_modification_time"]
    )
    return (
        docs.select(file_hash.alias("version"))
        .distinct()
        .agg(F.bit_xor("version"))
        .first()[0]
    )


if __name__ == "__main__":
    main()
