import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from routemart.llm.tasks import stored
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
)
from tests.support import make_arrow_table

METADATA_SCHEMA_SUFFIX = ", lang string, source string, n_chars long"
QUESTION = generate_words(900, 25)
JUNK = set(range(200, 240))
COPY = 300
NEAR_COPY = 301
LEAK = 302


@pytest.fixture
def source_dir(tmp_path):
    labels = [(n, int(n not in JUNK)) for n in (*range(100), *range(200, 230))]
    tables = {
        "labels": make_arrow_table("doc_id long, quality int", labels),
        "benchmark": make_arrow_table(
            "item_id long, text string", [(1, " ".join(QUESTION))]
        ),
        "documents": make_arrow_table(
            f"doc_id long, text string{METADATA_SCHEMA_SUFFIX}", []
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_filters_expected_documents(spark, source_dir):
    texts = {n: " ".join(generate_words(n, 100)) for n in range(120)}
    texts |= {n: " | ".join(generate_words(n, 50)) for n in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: " ".join(replace_words(generate_words(2, 100), 50)),
    }
    texts[LEAK] = " ".join(generate_words(901, 75) + QUESTION)
    rows = [(n, text, "en", f"source {n % 2}", len(text)) for n, text in texts.items()]
    docs, edge_cases = make_documents_df(
        spark, rows, METADATA_SCHEMA_SUFFIX
    ), make_documents_df(spark, make_edge_case_rows(1000), METADATA_SCHEMA_SUFFIX)

    ids_by_stage = {}
    for name, stage in STAGES:
        docs = stored(stage(spark, docs.unionByName(edge_cases), source_dir)).filter(
            "doc_id < 1000"
        )
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
        assert docs.columns == edge_cases.columns or name == "sharding"
    assert ids_by_stage["quality"] == [*range(120), COPY, NEAR_COPY, LEAK]
    assert ids_by_stage["near_duplicates"] == [*range(120), LEAK]
    assert ids_by_stage["decontamination"] == list(range(120))
    assert (
        ids_by_stage["mixing"].count(0) > 1
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, source_dir):
    shards = run(spark, source_dir)
    assert shards.columns[-2:] == ["shard", "slot"] and shards.collect() == []
