from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, largest_partition_share, get_query_plan
from tierwise.llm.sharding import assign_shards, write_shards

SOURCE_ROWS = {"hot": 700, "b": 190, None: 101, "rare": 12}
ROWS = [
    (n, "same text", "en", source)
    for n, source in enumerate(Counter(SOURCE_ROWS).elements())
]


def assert_balanced_and_contiguous(sharded, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in sharded if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(sharded)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(spark, any_size):
    sharded = assign_shards(make_documents_df(spark, ROWS), 7).collect()
    assert_balanced_and_contiguous(sharded, 7)
    for shard in range(7):
        for slot_limit in (70, 1000):
            counts = Counter(
                row.source
                for row in sharded
                if row.shard == shard and row.slot < slot_limit
            )
            assert all(
                abs(counts[name] - counts.total() * n / len(ROWS)) < 2.5
                for name, n in SOURCE_ROWS.items()
            )


def test_shard_assignment_changes_only_with_seed(spark, configure):
    sharded = assign_shards(make_documents_df(spark, ROWS), 4).collect()
    configure("spark.sql.shuffle.partitions", "3")
    assert_rows(assign_shards(make_documents_df(spark, ROWS[::-1], 5), 4), sharded)
    assert (
        len(
            set(sharded)
            & set(assign_shards(make_documents_df(spark, ROWS), 4, seed=1).collect())
        )
        < 20
    )


def test_edge_case_and_duplicate_rows_are_each_assigned_a_slot(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", None, "a")
    ] * 2
    sharded = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), 32
    ).collect()
    assert_balanced_and_contiguous(sharded, 32)
    assert_rows(
        [(*row[:4], row.rank, row["a.b"]) for row in sharded],
        [(*row, "mine", "mine") for row in rows],
    )


def test_sharding_with_duplicate_or_null_ids_is_independent_of_input_order(spark):
    rows = [(doc_id, f"text {n}", "en", "a") for doc_id in (None, 7) for n in range(40)]

    def collect_assignments(input_rows):
        docs = make_documents_df(spark, input_rows, 1).selectExpr(
            "*", "map('cannot', 'be sorted') AS notes"
        )
        return assign_shards(docs, 4).drop("notes").collect()

    assert_rows(collect_assignments(rows[::-1]), collect_assignments(rows))


def test_empty_corpus(spark):
    assert assign_shards(make_documents_df(spark, []), 4).count() == 0


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(make_documents_df(spark, ROWS), str(tmp_path / "shards"), 3)
    assert_balanced_and_contiguous(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 3
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_skewed_source_is_spread_across_partitions_without_python_udfs(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharded = assign_shards(make_documents_df(spark, ROWS), 2)
    assert largest_partition_share(sharded) < 0.3
    assert "Python" not in get_query_plan(sharded) and "Arrow" not in get_query_plan(
        sharded
    )
