"""Test the corpus pipeline stages on a sample with added edge-case rows and on an empty table."""

import pytest

import corpus_pipeline
from barolake.llm.corpus import read_table
from barolake.sources.scratch import materialize
from tests.compare import collect_dicts
from tests.llm.texts import with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    sample = read_table(spark, medium_dir, "documents")
    # The email address is synthetic.
    pii_text = (
        "Write to jo@mail.example, and the answer is sure to come in a week or so."
    )
    edge_case_rows = [(-1, None, None, None, None), (-2, "", "en", "a", 0)]
    edge_case_rows += [(None, pii_text, None, None, 0)] * 2
    docs = with_conflicting_columns(
        sample.union(spark.createDataFrame(edge_case_rows, sample.schema))
    )
    columns = docs.columns
    rows_by_stage = {"input": collect_dicts(docs)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, medium_dir))
        rows_by_stage[name] = collect_dicts(docs)
    texts = {
        name: [row["text"] for row in rows] for name, rows in rows_by_stage.items()
    }
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]

    def count_contaminated(stage_name):
        return sum(any(item in text for item in items) for text in texts[stage_name])

    assert 0.75 < len(texts["quality"]) / len(texts["input"]) < 0.95
    assert all(texts["quality"])
    assert len(set(texts["near_duplicates"])) == len(texts["near_duplicates"])
    assert len(texts["near_duplicates"]) < len(set(texts["quality"]))
    assert (
        count_contaminated("decontamination")
        == 0
        < count_contaminated("near_duplicates")
    )
    assert len(texts["personal_data"]) == len(texts["decontamination"])
    assert (
        texts["personal_data"].count(pii_text.replace("jo@mail.example", "[EMAIL]"))
        == 1
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows_by_stage["personal_data"]
    )
    assert set(texts["mixing"]) < set(texts["personal_data"])
    sampled_fraction = sum(map(len, texts["mixing"])) / sum(
        map(len, texts["personal_data"])
    )
    assert sampled_fraction == pytest.approx(0.5, abs=0.1)


def test_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
