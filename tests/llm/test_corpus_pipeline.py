"""Every stage of the corpus pipeline by itself, on rows with repeated and missing ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(5000)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A folder with documents and a benchmark."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(1, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, prose(100 + i)) for i in range(30)] + [(50, prose(100)), (51, f"see {prose(1, 40)} there"), (52, None), (53, "")]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def kept(frame):
    return sorted((r.doc_id or 0, r.text or "") for r in frame.collect())


def test_quality_stage_keeps_clean_rows(spark, folder):
    rows = [(1, prose(5)), (1, prose(6)), (None, prose(7)), (2, "too short"), (3, None), (4, "again and again and so on " * 9)]
    assert kept(pipeline.keep_quality(spark, documents(spark, rows), folder)) == sorted([(1, prose(5)), (1, prose(6)), (0, prose(7))])


def test_one_row_of_each_group_stays(spark, folder):
    rows = [(7, prose(5)), (7, prose(5)), (7, prose(6)), (8, prose(5) + " end"), (None, prose(6)), (None, prose(9)), (None, prose(9)), (9, None), (10, "")]
    got = kept(pipeline.keep_one_of_each_group(spark, documents(spark, rows), folder))
    texts = [t.removesuffix(" end") for _, t in got]
    assert sorted(texts) == sorted([prose(5), prose(6), prose(9), "", ""])


def test_only_repeated_rows_are_shuffled_with_their_texts(spark, folder):
    rows = [(n, prose(n % 20)) for n in range(30)] + [(3, prose(3))]
    kept_rows = pipeline.keep_one_of_each_group(spark, documents(spark, rows), folder)
    plan = kept_rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "LeftAnti, BuildRight" in plan
    assert sorted(r.text for r in kept_rows.collect()) == sorted(prose(n) for n in range(20))


def test_only_leaking_rows_go(spark, folder):
    leak = f"{prose(8)} {prose(1, 40)}"
    rows = [(None, leak), (None, prose(9)), (3, leak), (3, prose(10)), (4, None)]
    assert kept(pipeline.drop_benchmark_leaks(spark, documents(spark, rows), folder)) == sorted([(0, prose(9)), (3, prose(10)), (4, "")])


def test_personal_data_stage_keeps_columns_and_rows(spark, folder):
    # An invented address, made up for this test.
    rows = [(1, "write to jane.roe@corp.example today"), (1, prose(3)), (None, None)]
    made = pipeline.replace_personal_data(spark, documents(spark, rows), folder)
    assert made.dtypes == documents(spark, rows).dtypes
    got = kept(made)
    assert len(got) == 3 and (1, prose(3)) in got and not any("jane.roe" in t for _, t in got)


def test_stages_take_empty_tables(spark, folder):
    for name, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0, name


def test_whole_pipeline(spark, folder):
    packed = pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(ids) == 30 and len(ids & {0, 50}) == 1 and not ids & {51, 52, 53}
