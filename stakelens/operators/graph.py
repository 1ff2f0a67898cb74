"""A stored edge list with the joins that all graph operators are made of."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame

from stakelens.operators.skew import HotKeys, grid_join
from stakelens.sources.scratch import Stored, store


class Graph:
    """Edges ``(srcid, dstid, ...)`` with non-null ids and at most one row per pair at any time.

    Building a graph runs a job: the edges are computed once and stored, because operators read
    them many times. Its hubs are found on first need and split in every join.

    A few edges that are ``part_of`` a large graph can still meet huge results from the rest, so
    :attr:`scale`, by which a graph counts as small, is the table of the whole.
    """

    def __init__(self, edges: DataFrame, part_of: Graph | None = None):
        self.table = store(edges)
        self.scale = part_of.scale if part_of else self.table
        self.edges = self.table.rows
        self.size = self.table.size

    @cached_property
    def hot_holders(self) -> HotKeys:
        """The funds and fronts that hold too many companies for one task."""
        return HotKeys.of(self.table, ["srcid"], spread_by="dstid")

    @cached_property
    def hot_companies(self) -> HotKeys:
        """The listed companies that have too many holders for one task."""
        return HotKeys.of(self.table, ["dstid"], spread_by="srcid")

    @cached_property
    def inner(self) -> Graph:
        """The edges whose holder is itself held: the only ones that can continue a walk.

        Most edges start at a person or a top company, so loops run on this much smaller graph.
        """
        return self.held_by(self.companies()).stored()

    def holders(self) -> DataFrame:
        """``(id)``: everyone who holds something."""
        return self.edges.selectExpr("srcid AS id").distinct()

    def companies(self) -> DataFrame:
        """``(id)``: everything that is held."""
        return self.edges.selectExpr("dstid AS id").distinct()

    def where(self, condition: Column) -> Subgraph:
        """The edges that meet a condition."""
        return Subgraph(self, self.edges.where(condition))

    def held_by(self, holders: DataFrame) -> Subgraph:
        """The edges that start at the ids in the ``id`` column of ``holders``."""
        return Subgraph(
            self, self.join_on_holder(holders.selectExpr("id AS srcid"), "semi")
        )

    def into(self, companies: DataFrame) -> Subgraph:
        """The edges that end at the ids in the ``id`` column of ``companies``."""
        return Subgraph(
            self, self.join_on_company(companies.selectExpr("id AS dstid"), "semi")
        )

    def join_on_holder(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges with rows keyed by ``srcid``, of which no holder has more than a few."""
        return self.hot_holders.join(self.edges, other, how)

    def join_on_company(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges with rows keyed by ``dstid``, of which no company has more than a few."""
        return self.hot_companies.join(self.edges, other, how)

    def multiply(
        self,
        other: Stored | DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        weight: Column | None = None,
    ) -> DataFrame:
        """Join the edges with any number of rows per key, splitting keys by what they produce."""
        return grid_join(self.table, other, keys, how, weight, self.scale)

    def join_derived(
        self, left: DataFrame, right: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join rows that were computed from this graph, and so have its hubs, with others."""
        return grid_join(left, right, [key], how, scale=self.scale)

    def join_on_both(self, attributes: DataFrame) -> DataFrame:
        """The edges with both ends in ``attributes``, which has one row per ``id``.

        Its other columns are attached twice, as ``src_<name>`` and ``dst_<name>``.
        """

        def at(end: str) -> DataFrame:
            names = [
                f"{end}id" if name == "id" else f"{end}_{name}"
                for name in attributes.columns
            ]
            return attributes.toDF(*names)

        return self.hot_companies.join(self.join_on_holder(at("src")), at("dst"))

    def release(self) -> None:
        """Free the stored edges. The graph cannot be used afterwards."""
        self.table.release()


class Subgraph(Graph):
    """Some or all edges of a graph, perhaps with other columns, computed whenever they are read.

    It runs no job of its own. It has the hubs of the whole graph, and its ``size`` is the whole
    graph's, as an upper bound.
    """

    def __init__(self, whole: Graph, edges: DataFrame):
        self._whole = whole
        self.table = replace(whole.table, rows=edges)
        self.scale = whole.scale
        self.edges = edges
        self.size = whole.size

    @property
    def hot_holders(self) -> HotKeys:
        return self._whole.hot_holders

    @property
    def hot_companies(self) -> HotKeys:
        return self._whole.hot_companies

    def stored(self) -> Graph:
        """These edges as a graph of their own, worth it if they are few or are read often."""
        return Graph(self.edges, part_of=self)

    def release(self) -> None:
        """There is nothing to free; the whole graph stays usable."""
