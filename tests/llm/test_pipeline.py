"""The pipeline and its stages on a small invented collection, and very long texts."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_hash string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 39 are good prose, 40 to 79 shouted."""
    root = str(tmp_path_factory.mktemp("collection"))
    items = [(k, prose(500 + k, 30)) for k in range(10)]
    texts = {k: prose(k, 200) if k < 40 else prose(k, 200).upper().replace(" ", "!! ") for k in range(80)}
    words = texts[2].split()
    texts |= {100: texts[1] + "\n", 101: " ".join([*words[:90], "changed", *words[91:]]),
              102: f"{prose(200, 90)} {items[3][1]} {prose(201, 90)}", 103: None, 104: ""}
    rows = [(i, t, "en", None, len(t or ""), "x") for i, t in texts.items()]
    tables = {"documents": ([*rows, rows[5], rows[5]], COLUMNS), "benchmark": (items, "item_id bigint, text string"),
              "labels": ([(k, int(k < 40), 0) for k in range(80)], "doc_id bigint, quality int, toxic int")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect() if r.doc_id not in (103, 104))


def test_each_stage_takes_out_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    extra = [100, 101, 102]
    expected = {
        "quality": sorted([*range(40), 5, 5, *extra]),
        "exact copies": [0, *range(2, 80), *extra],
        "near copies": [*range(80), 102],
        "benchmark leaks": sorted([*range(80), 5, 5, 100, 101]),
    }
    for name, kept in expected.items():
        result = stages[name](spark, docs, folder)
        assert ids(result) == kept, name
        assert result.columns == docs.columns, name
        assert stages[name](spark, docs.limit(0), folder).collect() == [], name


def test_pipeline_packs_what_all_stages_keep(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, folder)
    assert sorted(set(ids(packed))) == [0, *range(2, 40), 100]
