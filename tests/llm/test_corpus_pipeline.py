import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.corpora import make_documents_df


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_documents_df(spark, [(n, "text") for n in range(10)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    attempted_conditions = []

    def make_filter_stage(condition):
        def stage(_spark, docs, _data_dir):
            attempted_conditions.append(condition)
            return docs.filter(condition)

        return stage

    def run_pipeline(*conditions):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip(["first", "second"], map(make_filter_stage, conditions))),
        )
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    failing_condition = "assert_true(doc_id != 3) IS NULL"
    with pytest.raises(SparkRuntimeException):
        run_pipeline("doc_id < 6", failing_condition)
    assert run_pipeline("doc_id < 6", "doc_id > 1") == {
        "documents": 10,
        "first": 6,
        "second": 4,
    }
    assert attempted_conditions == ["doc_id < 6", failing_condition, "doc_id > 1"]
