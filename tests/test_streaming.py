"""Tests that streaming results match a single batch run, regardless of micro-batch boundaries or crashes."""

import random
import shutil
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import batched, count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import udf

from tests.support import (
    assert_rows,
    brute_force_current,
    brute_force_history,
    make_changes_df,
    make_orders_df,
    random_events,
    make_table_stream,
)
from tierwise.errors import UpdateError
from tierwise.plans.drills import PlannedCrash, simulate_history_crash
from tierwise.retail import CUSTOMER_FEED, ORDER_RULES
from tierwise.sources import order_files, schemas
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage import incremental
from tierwise.storage.incremental import AppendTable
from tierwise.streaming.changes import CurrentTable, HistoryTable
from tierwise.streaming.ingest import (
    LoadManifest,
    stream_change_messages,
    stream_order_files,
    stream_with_quarantine,
)
from tierwise.streaming.totals import (
    DailyTierRevenue,
    LiveTierRevenue,
    RestatedTierRevenue,
    RuleMetrics,
)

EVENTS = random_events(random.Random(5), 240)


@pytest.fixture
def history(namespace):
    return HistoryTable(namespace, "history", CUSTOMER_FEED)


@pytest.fixture
def feed(spark, namespace):
    """Return a function that appends each event list as one micro-batch and returns a stream of all events so far."""
    return lambda *batches: make_table_stream(
        namespace, "feed", *[make_changes_df(spark, events) for events in batches]
    )


@pytest.fixture(params=["before", "after"])
def with_crashes(request, namespace, monkeypatch):
    """Return a function that retries a job to completion, injecting one crash before or after each publish."""
    publish = namespace.publish
    attempted_versions = set()

    def flaky_publish(version):
        is_first_attempt = (version.table, version.number) not in attempted_versions
        attempted_versions.add((version.table, version.number))
        if request.param == "after" or not is_first_attempt:
            publish(version)
        if is_first_attempt:
            raise PlannedCrash

    def run_with_retries(job):
        with monkeypatch.context() as patch:
            patch.setattr(namespace, "publish", flaky_publish)
            for crash_count in count():
                try:
                    job()
                    break
                except PlannedCrash:
                    assert crash_count < 10
        assert crash_count > 0

    return run_with_retries


def test_history_matches_brute_force_across_batches_and_compactions(
    history, feed, any_size, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_UNFOLDED_PORTIONS", 3)
    assert history.follow(feed(*[EVENTS[start::5] for start in range(5)])) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert len(history.namespace.editions(history.name)) == 2
    assert_rows(history.read(), brute_force_history(EVENTS))


def test_current_rows_match_brute_force_across_batches(namespace, feed, any_size):
    customers = CurrentTable(namespace, "customers", CUSTOMER_FEED)
    customers.follow(feed(*[EVENTS[start::4] for start in range(4)]))
    assert_rows(customers.read(), brute_force_current(EVENTS))


def test_incremental_run_reads_only_new_events_and_writes_only_changed_rows(
    history, feed
):
    initial_events = [
        ("k", "Basic", "Ash", "UPDATE", sequence_num)
        for sequence_num in range(0, 100, 2)
    ]
    history.follow(feed(initial_events))
    assert history.follow(feed()) == []
    assert history.follow(
        feed([*initial_events, ("k", "Top", "Ash", "UPDATE", 51)])
    ) == [1]
    written_df = (
        history.revisions()
        .filter("__EDITION = 2")
        .select("tier", "__START_AT", "__END_AT")
    )
    assert_rows(written_df, [("Basic", 50, 51), ("Top", 51, 52)])


def test_history_recovers_from_crashes_during_merge_and_compaction(
    history, feed, with_crashes, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_UNFOLDED_PORTIONS", 1)
    events = feed(EVENTS[:100], EVENTS[100:])
    with_crashes(lambda: history.follow(events))
    assert_rows(history.read(), brute_force_history(EVENTS))


def test_crash_simulation_triggers_crash(feed):
    history = simulate_history_crash(feed(EVENTS[:100], EVENTS[100:]), CUSTOMER_FEED)
    assert history.namespace.has_crashed
    assert len(history.namespace.unused_folders()) == 1


def test_reported_merge_actions_are_applied(spark, history):
    history.merge(make_changes_df(spark, EVENTS[:150]), 0)
    assert (
        history.merge_with_actions(make_changes_df(spark, EVENTS[100:]), 1).count() > 0
    )
    assert_rows(history.read(), brute_force_history(EVENTS))
    assert_rows(history.merge_with_actions(make_changes_df(spark, EVENTS), 2), [])


def test_stream_continues_from_backfill(spark, history, feed):
    history.backfill(make_changes_df(spark, EVENTS[:150]))
    assert history.follow(feed(EVENTS[100:])) == [0]
    assert_rows(history.read(), brute_force_history(EVENTS))


@pytest.mark.parametrize(
    "is_restored", [False, True], ids=["missing", "restored from an old copy"]
)
def test_missing_or_stale_checkpoint_fails_stream_until_reset(
    history, feed, is_restored
):
    checkpoint_dir = Path(urlparse(history.progress_folder).path)
    history.follow(feed(EVENTS[:60]))
    stale_checkpoint = shutil.copytree(
        checkpoint_dir, checkpoint_dir.with_name("old_copy")
    )
    history.follow(feed(EVENTS[60:120]))
    checkpoint_dir.rename(checkpoint_dir.with_name("misplaced"))
    if is_restored:
        stale_checkpoint.rename(checkpoint_dir)
    with pytest.raises(UpdateError, match="must start over"):
        history.follow(feed(EVENTS[120:]))

    history.start_over()
    assert history.follow(feed()) == [0, 1, 2]
    assert_rows(history.read(), brute_force_history(EVENTS))


def test_each_order_is_loaded_or_quarantined_exactly_once(
    spark, namespace, with_crashes
):
    valid = (1, "k", 1, None)
    null_customer = (2, None, 1, None)
    zero_quantity = (3, "k", 0, None)
    orders = make_table_stream(
        namespace,
        "orders",
        make_orders_df(spark, [valid, null_customer]),
        make_orders_df(spark, [valid, zero_quantity]),
    )
    clean = AppendTable(namespace, "clean")
    quarantine = AppendTable(namespace, "quarantine")
    with_crashes(lambda: stream_with_quarantine(clean, quarantine, orders, ORDER_RULES))
    assert_rows(clean.read(), [valid, valid])
    assert_rows(
        quarantine.read(),
        [(*null_customer, "has_customer_id"), (*zero_quantity, "positive_quantity")],
    )


@pytest.mark.parametrize("restarted", ["clean", "quarantine"])
def test_resetting_one_sink_resets_both(spark, namespace, restarted):
    null_customer = (2, None, 1, None)
    zero_quantity = (3, "k", 0, None)
    orders = make_table_stream(
        namespace, "orders", make_orders_df(spark, [null_customer, zero_quantity])
    )
    clean = AppendTable(namespace, "clean")
    quarantine = AppendTable(namespace, "quarantine")
    stream_with_quarantine(clean, quarantine, orders, ORDER_RULES[:2])
    AppendTable(namespace, restarted).start_over()
    stream_with_quarantine(clean, quarantine, orders, ORDER_RULES[2:])
    assert_rows(clean.read(), [null_customer])
    assert_rows(quarantine.read(), [(*zero_quantity, "positive_quantity")])


def test_invalid_messages_are_quarantined_exactly_once(
    spark, namespace, history, with_crashes
):
    # Synthetic messages; the second is deliberately truncated.
    payloads = ['{"customer_id": "k", "sequence_num": 1}', '{"customer_id": "k", "seq']
    messages = make_table_stream(
        namespace,
        "messages",
        create_local_dataframe(spark, enumerate(payloads), schemas.CHANGE_MESSAGES),
    )
    quarantine = AppendTable(namespace, "quarantine")
    with_crashes(lambda: stream_change_messages(history, quarantine, messages))
    assert_rows(history.read(), [("k", None, None, 1, None)])
    assert_rows(quarantine.read(), [(1, payloads[1], "malformed")])


def test_file_loads_are_atomic_and_idempotent(namespace, tmp_path, with_crashes):
    target = AppendTable(namespace, "loaded")
    manifest = LoadManifest(namespace, "manifest")
    # Synthetic files, with one deliberately malformed line.
    accepted_csv = "1,k,1,1\n,k,1,1\nbroken\n"
    rejected_csv = "2,k,1,1\n,k,0,1\n"
    deliveries = [
        {
            "a/good.csv": accepted_csv,
            "b/good.csv": accepted_csv,
            "a/bad.csv": rejected_csv,
            "a/corrected.csv": rejected_csv,
        },
        {
            "c/good.csv": "1,k,1,1\n",
            "c/corrected.csv": "2,k,1,1\n",
            "c/new.csv": rejected_csv,
            "d/new.csv": "3,k,1,1\n",
        },
    ]
    for files in deliveries:
        for name, text in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_text(text)
        with_crashes(
            lambda: stream_order_files(target, manifest, str(tmp_path), ORDER_RULES)
        )
    assert_rows(
        target.read().select("file_name", "order_id"),
        [("good.csv", 1), ("corrected.csv", 2), ("new.csv", 3)],
    )
    entries = [("good.csv", 3, 1, 0, True, 1), ("bad.csv", 2, 0, 1, False, 0)]
    assert_rows(
        manifest.read(),
        entries + [(name, 1, 0, 0, True, 1) for name in ("corrected.csv", "new.csv")],
    )


def test_multipart_file_is_fully_loaded(spark, namespace, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", "1")
    target = AppendTable(namespace, "loaded")
    manifest = LoadManifest(namespace, "manifest")
    name = "я" * 127 + "a"
    lines = create_local_dataframe(
        spark,
        [(name, f"{n},k,1,1") for n in range(3)],
        "file_name string, line_text string",
    )
    for _ in range(2):
        order_files.write_lines(lines, str(tmp_path))
    assert len(list(tmp_path.rglob("part-*.txt"))) == 6
    stream_order_files(target, manifest, str(tmp_path), ORDER_RULES)
    assert_rows(
        target.read().select("file_name", "order_id"), [(name, n) for n in range(3)]
    )


def test_live_totals_reassign_past_orders_on_tier_change(
    spark, namespace, feed, with_crashes
):
    totals = LiveTierRevenue(namespace, "totals")

    def process_batch(orders, events):
        streams = make_table_stream(
            namespace, "orders", make_orders_df(spark, orders)
        ), feed(events)
        with_crashes(lambda: totals.follow(*streams))
        return totals.read().select("tier", "order_count", "revenue")

    orders = [(1, "a", 2, "0.10"), (2, "b", 1, None), (3, "c", 1, "5.00")]
    inserts = [("a", "Top", None, "INSERT", 1), ("b", "Top", None, "INSERT", 1)]
    assert_rows(process_batch(orders, inserts), [("Top", 2, 0.2), (None, 1, 5.0)])

    tier_changes = [
        ("a", "Plus", None, "UPDATE", 3),
        ("a", None, None, "DELETE", 2),
        ("c", "Plus", None, "INSERT", 1),
    ]
    assert_rows(
        process_batch([(4, "a", 1, "0.10")], tier_changes),
        [("Top", 1, None), ("Plus", 3, 5.3)],
    )


def test_late_orders_update_past_days_exactly_once(spark, namespace, with_crashes):
    day1 = datetime(2025, 1, 1, 12)
    day2 = datetime(2025, 1, 2, 12)
    batches = [
        [
            (1, "web", 1, "k", 1, None, day1, day1),
            (2, "web", 2, "k", 0, None, day2, day2),
        ],
        [(3, "web", 3, "k", 1, None, day1, day2)],
    ]
    orders = make_table_stream(
        namespace,
        "orders",
        *[
            create_local_dataframe(spark, rows, schemas.ORDER_EVENTS)
            for rows in batches
        ],
    )
    accounts = create_local_dataframe(
        spark,
        [("web", "k", "Basic", day1, day2), ("web", "k", "Top", day2, None)],
        "shop string, customer_id string, tier string, __START_AT timestamp_ntz, __END_AT timestamp_ntz",
    )
    revenue = DailyTierRevenue(namespace, "revenue")
    metrics = RuleMetrics(namespace, "metrics")
    with_crashes(lambda: revenue.follow(orders, accounts))
    with_crashes(lambda: metrics.follow(orders, ORDER_RULES[2:]))
    daily_df = revenue.read().select("order_day", "tier_at_order", "order_count")
    assert_rows(
        daily_df, [(date(2025, 1, 1), "Basic", 2), (date(2025, 1, 2), "Top", 1)]
    )
    assert_rows(
        metrics.read().drop("rule_name"),
        [(date(2025, 1, 1), 1, 0, 0.0), (date(2025, 1, 2), 2, 1, 0.5)],
    )


def test_late_changes_restate_already_aggregated_orders(spark, namespace, with_crashes):
    totals, (day1, day2, day3) = RestatedTierRevenue(namespace, "totals"), [
        datetime(2025, 1, n) for n in (1, 2, 3)
    ]

    def process_batch(orders, events):
        orders = [
            (n, "web", n, "k", 1, price, ts, ts) for n, (price, ts) in enumerate(orders)
        ]
        events = [
            (event_id, "web", "k", tier, None, operation, ts, ts)
            for event_id, tier, operation, ts in events
        ]
        streams = (
            make_table_stream(
                namespace,
                "orders",
                create_local_dataframe(spark, orders, schemas.ORDER_EVENTS),
            ),
            make_table_stream(
                namespace,
                "events",
                create_local_dataframe(spark, events, schemas.CUSTOMER_EVENTS),
            ),
        )
        with_crashes(lambda: totals.follow(*streams))
        return totals.read().selectExpr(
            "day(order_day)", "tier_at_order", "order_count", "revenue"
        )

    orders = [(Decimal(1), day1), (Decimal(2), day2), (None, day3), (Decimal(8), None)]
    initial_df = process_batch(
        orders, [(1, "Basic", "INSERT", day1), (2, "Plus", "UPDATE", day2)]
    )
    assert_rows(
        initial_df,
        [
            (1, "Basic", 1, 1.0),
            (2, "Plus", 1, 2.0),
            (3, "Plus", 1, None),
            (None, None, 1, 8.0),
        ],
    )
    late_events = [
        (0, "Loser", "UPDATE", day1),
        (3, "Top", "UPDATE", day2),
        (4, None, "DELETE", day3),
    ]
    restated_df = process_batch([], late_events)
    assert_rows(
        restated_df,
        [
            (1, "Basic", 1, 1.0),
            (2, "Top", 1, 2.0),
            (3, None, 1, None),
            (None, None, 1, 8.0),
        ],
    )


def test_restatement_scans_large_batch_twice_and_leaves_no_scratch_namespace(
    spark, namespace, as_if_huge
):
    totals = RestatedTierRevenue(namespace, "totals")
    days = [datetime(2025, 1, n) for n in (1, 2, 3)]
    rows_read = spark.sparkContext.accumulator(0)
    namespace_count = spark.sql("SHOW DATABASES").count()
    track_read = udf(
        lambda _: rows_read.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()
    for batch_id, (tier, changed_at) in enumerate(
        [("Basic", days[0]), ("Top", days[1])]
    ):
        orders = [
            (batch_id, "web", batch_id, "k", 1, Decimal(1), ts, ts) for ts in days
        ]
        events = [(batch_id, "web", "k", tier, None, "UPDATE", changed_at, days[2])]
        totals.follow(
            make_table_stream(
                namespace,
                "orders",
                create_local_dataframe(spark, orders, schemas.ORDER_EVENTS),
            ).filter(track_read("shop")),
            make_table_stream(
                namespace,
                "events",
                create_local_dataframe(spark, events, schemas.CUSTOMER_EVENTS),
            ),
        )
    totals_df = totals.read().selectExpr(
        "day(order_day)", "tier_at_order", "order_count", "revenue"
    )
    assert_rows(
        totals_df, [(1, "Basic", 2, 2.0), (2, "Top", 2, 2.0), (3, "Top", 2, 2.0)]
    )
    assert rows_read.value == 2 * 6
    assert spark.sql("SHOW DATABASES").count() == namespace_count


def test_restated_totals_match_brute_force_after_each_batch(spark, namespace):
    totals = RestatedTierRevenue(namespace, "totals")
    rng = random.Random(3)
    days = [datetime(2025, 1, n) for n in range(1, 10)]
    orders = []
    events = []

    def get_tier_as_of(customer_id, ts):
        prior_events = [
            event for event in events if event[2] == customer_id and event[6] <= ts
        ]
        latest_event = max(
            prior_events, key=lambda event: (event[6], event[0]), default=None
        )
        return latest_event[3] if latest_event and latest_event[5] != "DELETE" else None

    for ids in batched(rng.sample(range(60), 60), 20):
        for n in ids:
            orders.append(
                (
                    n,
                    "web",
                    n,
                    rng.choice("abcd"),
                    1,
                    Decimal(1),
                    rng.choice(days),
                    days[-1],
                )
            )
            change_fields = (
                rng.choice(["Basic", "Plus", "Top"]),
                None,
                rng.choice(["UPDATE", "UPDATE", "DELETE"]),
            )
            events.append(
                (
                    n,
                    "web",
                    rng.choice("abc"),
                    *change_fields,
                    rng.choice(days),
                    days[-1],
                )
            )
        totals.follow(
            make_table_stream(
                namespace,
                "orders",
                create_local_dataframe(spark, orders[-20:], schemas.ORDER_EVENTS),
            ),
            make_table_stream(
                namespace,
                "events",
                create_local_dataframe(spark, events[-20:], schemas.CUSTOMER_EVENTS),
            ),
        )
        expected_counts = Counter(
            (order[6].date(), get_tier_as_of(order[3], order[6])) for order in orders
        )
        actual_df = totals.read().select("order_day", "tier_at_order", "order_count")
        assert_rows(
            actual_df,
            [
                (*group_key, order_count)
                for group_key, order_count in expected_counts.items()
            ],
        )
