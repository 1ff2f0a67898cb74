"""Incremental updates to direct holdings and look-through stakes between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.days import check_day, end_ms
from stakelens.operators.changes import (
    EDGE_KEYS,
    get_latest_changes,
    parse_valid_changes,
)
from stakelens.operators.edges import deduplicate_edges, decode
from stakelens.operators.graph import Graph
from stakelens.operators.walks import MAX_HOPS, validate_max_hops, compute_stakes
from stakelens.sources.register import FolderRegister
from stakelens.sources.scratch import Stored, scratch_scope, store
from stakelens.streaming.base import ChangeLogJob
from stakelens.streaming.tables import INITIAL_BATCH, BatchTable

_EDGE_SCHEMA = "srcid bigint, dstid bigint, ratio double"


class CurrentEdges(ChangeLogJob):
    """Maintains direct holdings using only the change log.

    The state store retains the latest change per edge, including deletes, so an older change
    arriving out of order cannot restore a deleted edge.
    """

    def __init__(self, register: FolderRegister, folder: str):
        super().__init__(register, folder)
        self.table = self._table(
            "edges", f"{_EDGE_SCHEMA}, event_ms bigint, change_id bigint", *EDGE_KEYS
        )

    def select(self, change_log_df: DataFrame) -> DataFrame:
        return get_latest_changes(parse_valid_changes(change_log_df)).drop("logged_ms")

    def apply(self, batch: Stored, batch_id: int) -> None:
        upserts_df = batch.rows.where(F.col("ratio").isNotNull())
        self.table.write(batch_id, upserts_df, replacing=batch.rows)


class CurrentStakes(ChangeLogJob):
    """Maintains total stakes from a daily snapshot and all changes logged after that day.

    Edges are stored in two tables, one bucketed by holder and one by company. Each micro-batch
    updates both, traverses upstream to find the affected holders, and recomputes their stakes
    from their downstream edges.
    """

    def __init__(
        self, register: FolderRegister, folder: str, dt: str, degree: int = MAX_HOPS
    ):
        super().__init__(register, folder)
        self.dt = check_day(dt)
        self.degree = validate_max_hops(degree)
        self.by_holder = self._table(
            "edges_by_holder", _EDGE_SCHEMA, *EDGE_KEYS, bucket_by="srcid"
        )
        self.by_company = self._table(
            "edges_by_company", _EDGE_SCHEMA, *EDGE_KEYS, bucket_by="dstid"
        )
        self.table = self._table(
            "stakes", "id bigint, company bigint, ratio double", "id"
        )

    @scratch_scope()
    def prepare(self) -> None:
        """Initialize the edge and stake tables from the snapshot, unless already initialized."""
        if not self.table.has_batch(INITIAL_BATCH):
            graph = Graph(deduplicate_edges(decode(self.register.raw_edges(self.dt))))
            for edge_table in (self.by_holder, self.by_company):
                edge_table.write(INITIAL_BATCH, graph.edges)
            self.table.write(INITIAL_BATCH, compute_stakes(graph, max_hops=self.degree))

    def select(self, change_log_df: DataFrame) -> DataFrame:
        return get_latest_changes(
            parse_valid_changes(
                change_log_df.where(F.col("logged_ms") >= end_ms(self.dt))
            )
        )

    def apply(self, batch: Stored, batch_id: int) -> None:
        upserts_df = batch.rows.where(F.col("ratio").isNotNull()).select(
            *EDGE_KEYS, "ratio"
        )
        for edge_table in (self.by_holder, self.by_company):
            edge_table.write(batch_id, upserts_df, replacing=batch.rows)
        affected_ids_df = _find_reachable_ids(
            self.by_company, batch.rows.select("srcid"), "srcid", self.degree - 1
        )
        downstream_ids_df = _find_reachable_ids(
            self.by_holder, affected_ids_df, "dstid", self.degree - 1
        )
        graph = Graph(self.by_holder.rows_of(downstream_ids_df))
        stakes_df = compute_stakes(
            graph, max_hops=self.degree, first=graph.held_by(affected_ids_df).stored()
        )
        self.table.write(batch_id, stakes_df, replacing=affected_ids_df)


def _find_reachable_ids(
    edge_table: BatchTable, seeds_df: DataFrame, neighbour_col: str, max_hops: int
) -> DataFrame:
    """Return the seed IDs and all IDs reachable within ``max_hops``, as a single ``id`` column.

    Runs a breadth-first search, following each edge to its ``neighbour_col`` endpoint.
    """
    visited_df = frontier_df = store(seeds_df.toDF("id").distinct()).rows
    for _ in range(max_hops):
        neighbours_df = (
            edge_table.rows_of(frontier_df)
            .select(F.col(neighbour_col).alias("id"))
            .distinct()
        )
        next_frontier = store(neighbours_df.join(visited_df, "id", "anti"))
        if not next_frontier.size:
            break
        visited_df = visited_df.union(next_frontier.rows)
        frontier_df = next_frontier.rows
    return visited_df
