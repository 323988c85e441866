import random
from collections import Counter, defaultdict

import pytest

from airtally.llm import queries
from airtally.llm.mixing import plan_mix, allocate_source_targets
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    preserves_other_columns,
    read_rows,
    split_words,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0}
    weights = {"a": 2, "b": 1, "c": 1, "d": 5}
    assert allocate_source_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
    }
    assert allocate_source_targets(sizes, {"a": 1}, 100, 3) == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    """With a scale of 0.2, lengths 1, 4 and 100 have inclusion probabilities 0.2, 0.4 and 1."""
    lengths = [1] * 2000 + [4] * 2000 + [100] * 20
    docs_df = make_documents(
        spark, [(n, "x " * length, "only") for n, length in enumerate(lengths)]
    )
    samples = []
    for seed in (0, 1):
        mix = plan_mix(
            docs_df, {"only": 1}, share=1 + 5600 / 12_000, seed=seed, draws=1
        )
        rows = collect_sorted_rows(mix.allocate(docs_df), "doc_id", "size", "copies")
        upsampled_counts = Counter(size for _, size, copies in rows if copies == 2)
        assert {copies for *_, copies in rows} == {
            1,
            2,
        } and upsampled_counts.total() == 1220
        assert (
            upsampled_counts == pytest.approx({1: 400, 4: 800, 100: 20}, abs=50)
            and upsampled_counts[100] == 20
        )
        samples.append(rows)
    assert samples[0] != samples[1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (None, "c", "a"),
        (2, None, "é"),
        (3, " ", "Z"),
    ]
    rows += [(10 + n, "x " * 10, None) for n in range(10)]
    docs_df = make_documents(spark, rows)
    mix = plan_mix(docs_df, queries.rotating_weights)
    assert set(
        collect_sorted_rows(mix.allocate(docs_df), "source", "source_size", "target")
    ) == {*(("Z", 4, 12.0), ("a", 1, 3.0), ("é", 0, 0.0), (None, 100, 90.0))}
    assert Counter(collect_sorted_rows(mix.sample(docs_df), "source")) == {
        ("Z",): 6,
        ("a",): 3,
        (None,): 9,
    }
    assert preserves_other_columns(mix.sample(docs_df), docs_df)


@pytest.mark.parametrize(
    "rows, taken", [([], []), ([(1, "x " * 10**6, "a")], [(10**6,)])]
)
def test_handles_empty_input_and_single_large_document(spark, rows, taken):
    docs_df = make_documents(spark, rows)
    assert (
        collect_sorted_rows(
            plan_mix(docs_df, queries.rotating_weights).allocate(docs_df), "taken"
        )
        == taken
    )


def test_query_approximates_targets_regardless_of_row_order(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    result_df = queries.source_mix(spark, sample_dir)
    assert collect_sorted_rows(result_df, "doc_id", "size") == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        rows_by_source[row.source].append(row)
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
    for source_rows in rows_by_source.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.03
        )
    shuffled_df = make_documents(
        spark, random.Random(0).sample(rows, len(rows)), partitions=7
    )
    shuffled_result_df = plan_mix(shuffled_df, queries.rotating_weights).allocate(
        shuffled_df
    )
    assert collect_sorted_rows(shuffled_result_df) == collect_sorted_rows(result_df)
