from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, largest_partition_share, get_query_plan
from tierwise.llm.mixing import mix_sources, plan_mix
from tierwise.llm.recipe import assign_source_weights


def weights(spark, weight_by_source: dict):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def make_uniform_corpus(spark, counts: dict):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_documents_df(
        spark, [(doc_id, "a b", "en", source) for doc_id, source in enumerate(sources)]
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark, any_size):
    docs = make_uniform_corpus(spark, {"a": 5, "b": 30, None: 65})
    plan = plan_mix(
        docs, weights(spark, {"a": 5, "b": 2, None: 1}), total_share=1.5, max_repeats=2
    )
    # With a 300-word budget, a is capped at 20. Only after redistribution does b (186.7) exceed its cap of 120.
    assert_rows(
        plan.groupBy("source", "source_size", "target").sum("copies"),
        [("a", 10, 20.0, 10), ("b", 60, 120.0, 60), (None, 130, 160.0, 80)],
    )


def test_rounding_errors_cancel_per_source_and_plan_is_deterministic(spark, configure):
    rng = Random(1)
    rows = [
        (n, random_text(rng, int(rng.lognormvariate(3, 1))), "en", rng.choice("aab"))
        for n in range(900)
    ]
    plan = plan_mix(
        make_documents_df(spark, rows), weights(spark, {"a": 1, "b": 1})
    ).collect()
    for source in "ab":
        source_rows = [row for row in plan if row.source == source]
        expected_copies = source_rows[0].target / source_rows[0].source_size
        assert all(abs(row.copies - expected_copies) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= 1.1 * max(row.size for row in source_rows)

    configure("spark.sql.shuffle.partitions", "3")
    assert_rows(
        plan_mix(
            make_documents_df(spark, rows[::-1], 5), weights(spark, {"a": 1, "b": 1})
        ),
        plan,
    )


def test_edge_case_and_duplicate_rows_are_copied_unchanged(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", None, None)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert_rows(
        mix_sources(docs, weights(spark, {None: 1}), total_share=2), docs.collect() * 2
    )
    sizes = plan_mix(docs, weights(spark, {None: 1})).select("text", "size", "slice")
    assert_rows(sizes, [(text, len(split_words(text)), "mine") for _, text, *_ in rows])


def test_sampling_with_duplicate_or_null_ids_is_independent_of_input_order(spark):
    rows = [(doc_id, f"text {n}", "en", "a") for doc_id in (None, 7) for n in range(40)]
    forward_df, reversed_df = (
        mix_sources(
            make_documents_df(spark, input_rows, 1), weights(spark, {"a": 1}), 0.5
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_rows(forward_df, reversed_df)


def test_unweighted_and_empty_sources_are_excluded(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a b", "en", "unlisted"),
            (2, "", "en", "empty"),
            (3, "a b", "en", "listed"),
        ],
    )
    mixed_df = mix_sources(docs, weights(spark, {"empty": 9, "listed": 1, "absent": 9}))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {3: 2}


def test_empty_corpus(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, assign_source_weights(docs)).count() == 0


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_uniform_corpus(
        spark, dict.fromkeys([None, "b", "\U0001f600", "ａ", "B"], 1)
    )
    assert_rows(
        assign_source_weights(docs),
        [("B", 5), ("b", 2), ("ａ", 1), ("\U0001f600", 5), (None, 2)],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_single_source_is_spread_across_partitions_without_python_udfs(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plan = plan_mix(
        make_uniform_corpus(spark, {"hot": 2000}), weights(spark, {"hot": 1})
    )
    assert largest_partition_share(plan) < 0.3
    assert "Python" not in get_query_plan(plan) and "Arrow" not in get_query_plan(plan)
