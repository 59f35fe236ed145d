"""Tests for every operator and stage with empty input, edge-case rows and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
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
from fieldcheck.llm.queries import importance_selection
from fieldcheck.runtime.checkpoints import new_scratch_folder
from tests.helpers import create_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_prose

# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = """
    ids decoded packed tie shard start n_tokens lang_pred SCORE stratum place draw rows row
    size copies target documents weight digest id node tokens bucket class_id n_links version starts
    stops removed kept n_words log_importance selected count descending spans failures n_lines
    marker_excess policy_version codes scale error component_id a.b c`d""".split()


def stored_and_read(docs):
    path = new_scratch_folder(docs.sparkSession)
    token_store.write_texts(docs, path, "byte_bpe_50k.json", 2)
    return token_store.read(docs.sparkSession, path)


def resampled(docs):
    return importance.resample(
        importance.score(docs, importance.fit(docs, docs.limit(0))), 3
    )


def stage_as_job(stage):
    return lambda docs: stage(docs.sparkSession, docs, "")


JOBS = {
    "bpe": lambda docs: bpe.encode(docs, "word_bpe_49k.json", with_decoded=True),
    "token_store": stored_and_read,
    "language": lambda docs: language.identify(docs, language.train(docs)),
    "mixing": lambda docs: MixPlan(docs, (3, 1, 2)).allocation(),
    "jaccard": lambda docs: JaccardJoin(docs).classes(),
    "repeats": repeats.remove_repeats,
    "importance": resampled,
    "pii": lambda docs: pii.find(docs, pii.train(docs, steps=40)),
    "ledger": lambda docs: ledger.apply(ledger.with_quality_metrics(docs)),
    "embeddings": embeddings.near_duplicates,
    **{f"stage_{name}": stage_as_job(stage) for name, stage in corpus_pipeline.STAGES},
}


def table(spark, rows):
    embedding = F.expr("if(text IS NULL, NULL, array(double(length(text)), 3.0D))")
    return create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"vec_id": "doc_id", "embedding": embedding}
    )


@pytest.fixture(scope="module")
def odd_rows():
    rows = [
        (n, text, "aa", "web", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000, 0)])
    ]
    rows += [(50, generate_prose(80, 1, "bb"), "bb", None, 1)] * 3 + [
        (50, generate_prose(80, 2), None, "web", 1)
    ]
    return [*rows, (None,) * 5, (None, generate_prose(80, 3), "aa", "", 0)]


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_output(spark, name):
    assert JOBS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not name.startswith("stage")]
)
def test_all_null_row_returns_one_row(spark, name):
    assert len(JOBS[name](table(spark, [(None,) * 5])).collect()) == 1


@pytest.mark.parametrize("name", JOBS)
def test_extra_columns_pass_through_or_are_overwritten_without_changing_results(
    spark, name, odd_rows
):
    docs = table(spark, odd_rows)
    baseline_df = JOBS[name](docs)
    result_df = JOBS[name](
        docs.withColumns({column: F.lit("extra") for column in CONFLICTING_COLUMNS})
    )
    rows = [row.asDict() for row in result_df.collect()]
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert name.startswith("stage") or len(rows) == len(odd_rows)
    assert Counter(
        repr([row.pop(column) for column in baseline_df.columns]) for row in rows
    ) == Counter(repr(list(row)) for row in baseline_df.collect())
    assert {value for row in rows for value in row.values()} <= {"extra"}
    if "n_chars" in baseline_df.columns:
        assert set(rows[0]) == {
            c for c in CONFLICTING_COLUMNS if c.lower() not in baseline_df.columns
        }


@pytest.mark.parametrize("lang, kept", [("aa", [0, 1]), (None, [0, 1, 2])])
def test_language_stage_rejects_only_documents_it_can_evaluate(spark, lang, kept):
    texts = [generate_prose(50, 1), "中文", "123", None]
    rows = [
        (0, generate_prose(50, 0), lang),
        *((doc_id, text, None) for doc_id, text in enumerate(texts, 1)),
    ]
    docs = create_df(spark, "doc_id bigint, text string, lang string", rows)
    assert (
        sorted(row.doc_id for row in JOBS["stage_language_id"](docs).collect()) == kept
    )


@pytest.mark.parametrize(
    "labels, dropped",
    [
        ([], []),
        (
            [(50, 1, None), (50, 0, 1), (None, 1, 1), (0, 1, 0), (8, None, None)],
            [50] * 3,
        ),
    ],
)
def test_importance_selection_handles_missing_null_and_conflicting_labels(
    spark, odd_rows, labels, dropped, tmp_path
):
    table(spark, odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(spark, "doc_id bigint, quality int, toxic int", labels)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = importance_selection(spark, str(tmp_path)).collect()
    assert len(rows) == len(odd_rows) and all(row.n_words for row in rows if row.kept)
    assert [row.doc_id for row in rows if row.n_words and not row.kept] == dropped
