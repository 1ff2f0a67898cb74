"""Jobs that ingest raw edges into the warehouse and validate them."""

from __future__ import annotations

from collections.abc import Sequence

from stakelens.operators.edges import decode, get_rejected_rows
from stakelens.sources.exports import list_exported_days, read_export
from stakelens.sources.register import EDGE_TABLES, Register
from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse

HOLDER = Field("srcid", "bigint", "the holder's id")
COMPANY = Field("dstid", "bigint", "the held company's id")
RATIO = Field("ratio", "double", "the share held; 0 if undisclosed")
_RATIO_TEXT = Field("stock_ratio", "string", "the share held, as the source spells it")
_KIND = Field("holder_kind", "string", "'person' or 'company'")

RAW_EDGES = Table(
    "raw_edges",
    "One source's direct holdings",
    (HOLDER, COMPANY, _RATIO_TEXT, DAY_PARTITION),
)
RAW_EDGES_BY_KIND = Table(
    "raw_edges_by_kind",
    "Both sources' direct holdings",
    (*RAW_EDGES.fields, Field(_KIND.name, _KIND.type, _KIND.comment, partition=True)),
)
ACCEPTED_EDGES = Table(
    "accepted_edges",
    "Usable edge rows, typed",
    (_KIND, HOLDER, COMPANY, RATIO, DAY_PARTITION),
)
# Not partitioned, so even a malformed dt value is preserved exactly as received.
QUARANTINE = Table(
    "edge_quarantine",
    "Rejected edge rows, unchanged",
    (
        _KIND,
        Field("dt", "string", "the snapshot day"),
        HOLDER,
        COMPANY,
        _RATIO_TEXT,
        Field("reason", "string", "'null_id' or 'unreadable_ratio'"),
    ),
    lifecycle=90,
)


def load_exports(
    warehouse: Warehouse, folder: str, only: Sequence[str] | None = None
) -> None:
    """Load both sources' text exports into the input tables of the holdings jobs.

    ``<folder>/person_edges`` and ``<folder>/company_edges`` are loaded into tables of the same
    names. The partition for each exported day, or each day in ``only``, is overwritten. Other
    partitions are left unchanged.
    """
    days_by_table = {
        name: list_exported_days(warehouse.spark, f"{folder}/{name}")
        for name in EDGE_TABLES.values()
    }
    for name, exported_days in days_by_table.items():
        if missing_days := sorted(set(only or ()) - set(exported_days)):
            raise LookupError(
                f"{folder}/{name} has no export for {', '.join(missing_days)}"
            )
    for name, exported_days in days_by_table.items():
        table = RAW_EDGES.named(name)
        warehouse.create(table)
        if days_to_load := sorted(set(only or exported_days)):
            export_df = read_export(warehouse.spark, f"{folder}/{name}", days_to_load)
            warehouse.overwrite_days(table, export_df, days_to_load)


def validate(register: Register, warehouse: Warehouse) -> None:
    """Split raw edges into accepted and quarantined rows, overwriting both tables."""
    raw_df = register.raw_edges()
    warehouse.overwrite(ACCEPTED_EDGES, decode(raw_df))
    warehouse.overwrite(QUARANTINE, get_rejected_rows(raw_df))
