"""Quality-checked order tables and a versioned customer history on Apache Spark."""

from tierwise.errors import UpdateError
from tierwise.operators.changes import ChangeFeed
from tierwise.operators.rules import Policy, Rule
from tierwise.plans.builds import Builds
from tierwise.plans.refresh import Definitions, Sources, deliver, load_sources, refresh
from tierwise.plans.relocation import copy_tables
from tierwise.plans.update import (
    Update,
    UpdateStatus,
    run_update,
    update_log,
    write_checked,
)
from tierwise.session import build_session
from tierwise.sources.tables import DeliverySource, ParquetSource, TableSource
from tierwise.storage.namespace import Namespace, ScratchNamespace, drop_namespace
from tierwise.streaming.changes import CurrentTable, HistoryTable

__all__ = [
    "Builds",
    "ChangeFeed",
    "CurrentTable",
    "Definitions",
    "DeliverySource",
    "HistoryTable",
    "Namespace",
    "ParquetSource",
    "Policy",
    "Rule",
    "ScratchNamespace",
    "Sources",
    "TableSource",
    "Update",
    "UpdateError",
    "UpdateStatus",
    "build_session",
    "copy_tables",
    "deliver",
    "drop_namespace",
    "load_sources",
    "refresh",
    "run_update",
    "update_log",
    "write_checked",
]
