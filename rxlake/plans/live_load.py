"""Frequent incremental fact loads from live silver."""

from datetime import datetime

from rxlake.events.domains import Domain
from rxlake.events.layers import silver_schema
from rxlake.events.silver import IS_VALID
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec
from rxlake.streaming.silver import newest_copies
from rxlake.warehouse.facts import load_facts, read_facts
from rxlake.warehouse.staging import read_staging, stage


def pending_events_spec(domain: Domain) -> TableSpec:
    """Return the table spec for events awaiting master data. Its version is the last loaded live silver version."""
    return TableSpec(
        f"live/waiting/{domain.name}", ("event_id",), silver_schema(domain)
    )


def load_live_silver(lake: Lake, domain: Domain, run_time: datetime) -> int:
    """Load pending events and live silver changes since the last load; return the number of facts inserted.

    Progress is tracked by table version rather than by time, so late-arriving records are still loaded.
    """
    lake.require(newest_copies(domain).folder)
    live_table = lake.table(newest_copies(domain))
    pending_table = lake.table(pending_events_spec(domain))
    live_version = live_table.latest_version() or 0
    changed = live_table.written_between(
        pending_table.latest_version() or 0, live_version
    )
    unchanged = pending_table.read().join(
        changed.select("event_id"), "event_id", "left_anti"
    )
    stage(
        lake,
        domain,
        unchanged.unionByName(changed.filter(IS_VALID).select(*unchanged.columns)),
    )
    inserted_count = load_facts(lake, domain, run_time)
    loaded_ids = read_facts(lake, domain).select("event_id")
    pending_table.replace(
        read_staging(lake, domain).join(loaded_ids, "event_id", "left_anti"),
        live_version,
    )
    return inserted_count
