"""Tests for pipeline resumption, using stub stages that record their calls."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldcheck.storage.warehouse import Warehouse


@pytest.fixture
def calls(monkeypatch):
    stage_calls = []

    def make_stage(name):
        def record_call(spark, docs, data_dir):
            stage_calls.append(name)
            return docs

        return name, record_call

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    return stage_calls


def add_document(data_dir, doc_id):
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    document = pa.table(
        {"doc_id": [doc_id], "text": ["a"], "_metadata": ["a clashing name"]}
    )
    pq.write_table(document, table_dir / f"{doc_id}.parquet")


def run_and_collect_ids(spark, data_dir, output_dir):
    result_df = corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    return sorted(row.doc_id for row in result_df.collect())


def interrupt_after_write(table_name, spark, data_dir, output_dir):
    original_write = Warehouse.write

    def write_and_interrupt(warehouse, df, name):
        original_write(warehouse, df, name)
        if name == table_name:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "write", write_and_interrupt)
        run_and_collect_ids(spark, data_dir, output_dir)


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, calls):
    add_document(tmp_path, 1)
    interrupt_after_write("second", spark, tmp_path, tmp_path / "out")
    assert run_and_collect_ids(spark, tmp_path, tmp_path / "out") == [1]
    assert calls == ["first", "second", "second"]
    add_document(tmp_path, 2)
    assert run_and_collect_ids(spark, tmp_path, tmp_path / "out") == [1, 2]


def test_output_of_interrupted_run_on_other_corpus_is_not_reused(
    spark, tmp_path, calls
):
    data_dir, other_dir, output_dir = (
        tmp_path / name for name in ("ours", "other", "out")
    )
    add_document(data_dir, 1)
    add_document(other_dir, 2)
    run_and_collect_ids(spark, data_dir, output_dir)
    interrupt_after_write("first", spark, other_dir, output_dir)
    assert run_and_collect_ids(spark, data_dir, output_dir) == [1]
    assert Warehouse(spark, str(output_dir)).read("first").first().doc_id == 1


def test_cli_prints_row_count_per_stage(spark, tmp_path, calls, capsys, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    add_document(tmp_path, 1)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert capsys.readouterr().out.splitlines() == ["first: 1 rows", "second: 1 rows"]
