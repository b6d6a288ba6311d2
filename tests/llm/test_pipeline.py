"""Every stage of the corpus pipeline on odd rows: nulls, repeated rows, clashing column names, no rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelscope.llm import exact_dedup, near_dedup
from tests.llm.test_operators import SCHEMA, WORDS

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(8)
    long = [" ".join(rng.choices(WORDS, k=60)) for _ in range(40)]
    rows = [(i, t, "en", rng.choice(["a", None]), 0) for i, t in enumerate(long)]
    rows += [rows[0], rows[0], (50, long[1].upper(), None, "a", 0), (51, long[2] + " end", "en", None, 0), (None, long[3], "en", "a", None)]
    rows += [(60, None, None, None, None), (61, "", "en", "a", 0)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"a.b": F.lit(1), "row": F.lit("x"), "class": F.lit(2), "key": F.lit(3)}).cache()


@pytest.mark.parametrize("name,left", [("language", 45), ("exact copies", 42), ("near copies", 42)])
def test_filter_stages_keep_whole_rows(spark, odd_docs, name, left):
    kept = STAGES[name](spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert kept.count() == left and kept.exceptAll(odd_docs).isEmpty()


def test_mix_and_tokens_keep_whole_rows(spark, odd_docs):
    mix = STAGES["mix"](spark, odd_docs, "")
    assert mix.columns == odd_docs.columns and mix.distinct().exceptAll(odd_docs.distinct()).isEmpty()
    tokens = STAGES["tokens"](spark, odd_docs, "")
    assert tokens.columns == [*odd_docs.columns, "ids"] and tokens.count() == odd_docs.count()


@pytest.mark.parametrize("name", STAGES)
def test_stages_without_rows(spark, odd_docs, name):
    assert STAGES[name](spark, odd_docs.limit(0), "").count() == 0


def test_language_stage_sends_only_texts_to_python(spark, odd_docs):
    """Whole rows in Python, with each text twice, would take memory in every worker."""
    plan = STAGES["language"](spark, odd_docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_exact_copies_stage_sends_only_texts_to_python(spark, odd_docs):
    plan = STAGES["exact copies"](spark, odd_docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def python_workers(df) -> int:
    """The most Python workers that a task of ``df`` needs at a time: one for each Python step between two exchanges."""
    most = 0

    def steps(node) -> int:
        nonlocal most
        below = node.children()
        here = sum(steps(below.apply(i)) for i in range(below.size())) + ("Arrow" in node.nodeName())
        most = max(most, here)
        return 0 if "Exchange" in node.nodeName() else here

    plan = df._jdf.queryExecution().executedPlan()
    steps(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return most


def test_copies_stages_need_one_python_worker_per_task(spark, odd_docs, monkeypatch):
    """Workers stay for later stages, so a task that needs two doubles the memory of all that follow."""
    found = {}

    def watched(df, name, written=exact_dedup.written):
        found[name] = max(found.get(name, 0), python_workers(df))
        return written(df, name)

    monkeypatch.setattr(exact_dedup, "written", watched)
    monkeypatch.setattr(near_dedup, "written", watched)
    for stage in ("exact copies", "near copies"):
        watched(STAGES[stage](spark, odd_docs, ""), stage.replace(" ", "-"))
    assert {name: n for name, n in found.items() if n > 1} == {}
    assert found["packets"] == found["close-pairs"] == 1
