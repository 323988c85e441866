from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from airtally.llm.queries import read_table
from airtally.llm.steps import store
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents, preserves_other_columns, read_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    tables = [read_table(spark, sample_dir, "documents")]
    for name, stage in STAGES.items():
        tables.append(store(stage(spark, tables[-1], sample_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[1:-1])
    raw, non_toxic, line_deduped, doc_deduped, mixed = (
        collect_sorted_rows(table, "doc_id", "text") for table in tables[:-1]
    )

    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id, _ in set(raw) - set(non_toxic)
    )
    assert dropped_by_label[1] > 0.8 * sum(labels.values()) and dropped_by_label[
        0
    ] < 0.02 * len(labels)
    lines = [
        line for _, text in line_deduped for line in text.split("\n") if line.strip()
    ]
    assert (
        len(lines) == len(set(lines))
        and tables[2].where("n_chars != length(text)").isEmpty()
    )
    assert (
        set(mixed) < set(doc_deduped) < set(line_deduped)
        and max(Counter(mixed).values()) > 1
    )
    assert collect_sorted_rows(tables[-1], "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir)
    ) == collect_sorted_rows(tables[-1])


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [-4, -3, -2, -1, -1, None]),
        ("line_dedup", [-4, -3, -2, -1, -1, None]),
        ("jaccard_join", [-4, -3, -2, -1, None]),
        ("source_mixing", [-4, -1, -1, None]),
        ("bpe", [-4, -3, -2, -1, -1, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, ids):
    rows = [
        *[(-1, "twice")] * 2,
        (-2, None),
        (-3, ""),
        (-4, "long " * 300_000),
        (None, "x"),
    ]
    docs = make_documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    result = STAGES[name](spark, docs, sample_dir)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == ids
    assert name == "bpe" or preserves_other_columns(result, docs)
    assert STAGES[name](spark, docs.limit(0), sample_dir).isEmpty()
