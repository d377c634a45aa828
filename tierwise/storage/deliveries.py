"""Atomic multi-table appends, idempotent by delivery ID.

Rows for all tables are staged first, then a single log entry commits the delivery. Without that entry,
none of the data becomes visible. With it, all of the data eventually does, because the next load or
refresh publishes anything a crash left unpublished.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from tierwise.session import run_concurrently
from tierwise.storage.namespace import TableCommit, Namespace

DELIVERY_LOG_FOLDER = "deliveries"
# Log entries are named by sequence number and ID digest. This marker in place of a digest voids all earlier entries.
_RESET_MARKER = "reset"


def load_delivery_once(
    namespace: Namespace, delivery_id: str, tables: Mapping[str, DataFrame]
) -> bool:
    """Append rows to each table and return True, or return False if ``delivery_id`` was already loaded."""
    recover_last_delivery(namespace)
    digest = sha256(delivery_id.encode()).hexdigest()
    if _get_latest_log_entry(namespace, digest) > _get_latest_log_entry(
        namespace, _RESET_MARKER
    ):
        return False
    staged = run_concurrently(
        namespace.spark,
        *(partial(namespace.stage_addition, *table) for table in tables.items()),
    )
    _append_log_entry(
        namespace,
        digest,
        {"delivery_id": delivery_id, "editions": [asdict(commit) for commit in staged]},
    )
    recover_last_delivery(namespace)
    return True


def recover_last_delivery(namespace: Namespace) -> None:
    """Publish any data still staged for the last committed delivery. Earlier deliveries are always complete."""
    if name := _get_latest_log_entry(namespace):
        for commit in json.loads(
            namespace.files.read_text(
                f"{namespace.folder}/{DELIVERY_LOG_FOLDER}/{name}"
            )
        )["editions"]:
            namespace.show_addition(TableCommit(**commit))


def reset_delivery_ids(namespace: Namespace) -> None:
    """Allow all earlier deliveries to be reloaded after their tables have been replaced."""
    if _get_latest_log_entry(namespace):
        _append_log_entry(namespace, _RESET_MARKER, {"editions": []})


def copy_delivery_ids(target: Namespace, source: Namespace) -> None:
    """Copy the loaded delivery IDs from ``source`` to a ``target`` namespace that holds a copy of its tables."""
    for name in source.files.names(f"{source.folder}/{DELIVERY_LOG_FOLDER}/*.json"):
        if not target.files.exists(
            path := f"{target.folder}/{DELIVERY_LOG_FOLDER}/{name}"
        ):
            entry = json.loads(
                source.files.read_text(f"{source.folder}/{DELIVERY_LOG_FOLDER}/{name}")
            )
            target.files.create_text(path, json.dumps(entry | {"editions": []}))


def _append_log_entry(namespace: Namespace, key: str, entry: dict) -> None:
    sequence = int(_get_latest_log_entry(namespace).partition("-")[0] or 0) + 1
    namespace.files.create_text(
        f"{namespace.folder}/{DELIVERY_LOG_FOLDER}/{sequence:010d}-{key}.json",
        json.dumps(entry),
    )


def _get_latest_log_entry(namespace: Namespace, key: str = "*") -> str:
    """Return the file name of the latest log entry matching ``key``, or an empty string if there is none."""
    return (
        namespace.files.last_name(
            f"{namespace.folder}/{DELIVERY_LOG_FOLDER}/*-{key}.json"
        )
        or ""
    )
