"""Jobs that publish each company's beneficial owners and ownership chart."""

from __future__ import annotations

from stakelens.operators.edges import deduplicate_edges, decode, get_persons
from stakelens.operators.graph import Graph
from stakelens.operators.owners import (
    find_beneficial_owners,
    build_chart_documents,
    select_chart_edges,
)
from stakelens.sources.register import Register
from stakelens.sources.scratch import scratch_scope
from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse

BENEFICIAL_OWNERS = Table(
    "beneficial_owners",
    "Persons holding at least a quarter of a company",
    (
        Field("company", "bigint", "the company owned"),
        Field("person", "bigint", "the owner"),
        Field("company_name", "string", "as registered; null if the company is not"),
        Field("ratio", "double", "the direct and indirect stake"),
        Field(
            "needs_look_through",
            "boolean",
            "whether the direct share alone falls short",
        ),
        DAY_PARTITION,
    ),
)
CHARTS = Table(
    "ownership_charts",
    "The significant holdings above each company, one JSON document per line",
    (
        Field("company", "bigint", "the company at the foot of the chart"),
        Field(
            "edges",
            "array<struct<tier:int,srcid:bigint,dstid:bigint,ratio:double>>",
            "by tier",
        ),
        DAY_PARTITION,
    ),
    file_format="json",
)


@scratch_scope()
def publish_beneficial_owners(
    register: Register, warehouse: Warehouse, dt: str
) -> None:
    """Overwrite one day's partition of the beneficial owners table."""
    decoded_df = decode(register.raw_edges(dt))
    graph = Graph(deduplicate_edges(decoded_df))
    owners_df = find_beneficial_owners(
        graph, get_persons(decoded_df), register.table("companies")
    )
    warehouse.overwrite_partition(BENEFICIAL_OWNERS, owners_df, dt)


@scratch_scope()
def export_charts(register: Register, warehouse: Warehouse, dt: str) -> None:
    """Export every company's ownership chart to the day's partition as JSON Lines."""
    edges_df = select_chart_edges(deduplicate_edges(decode(register.raw_edges(dt))))
    warehouse.overwrite_partition(CHARTS, build_chart_documents(edges_df), dt)
