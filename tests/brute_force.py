"""Brute-force reference implementations of logic that SQL cannot express, for small graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np

from stakelens.plans.definitions import single_day_sql
from stakelens.plans.inputs import REPORT_DAY
from tests.compare import connect

Edges = Sequence[tuple[int, int, float]]


def fetch_rows(folder: str, query: str, dt: str = REPORT_DAY) -> list[tuple]:
    """Run a query against one day's ``edges``, ``persons``, ``walks`` and ``stakes``."""
    with connect(folder) as connection:
        return connection.sql(f"{single_day_sql(dt)} {query}").fetchall()


def read_edges(folder: str) -> Edges:
    return fetch_rows(folder, "SELECT srcid, dstid, ratio FROM edges")


def enumerate_walks(
    edges: Edges, max_hops: int = 5
) -> Iterator[tuple[tuple[int, ...], float]]:
    """Yield the node IDs and product of edge ratios for every walk of up to ``max_hops`` edges."""
    holdings = defaultdict(list)
    for holder, company, ratio in edges:
        holdings[holder].append((company, ratio))
    walks = [((holder,), 1.0) for holder in holdings]
    for _ in range(max_hops):
        walks = [((*ids, c), p * r) for ids, p in walks for c, r in holdings[ids[-1]]]
        yield from walks


def _sum_shares(edges: Edges, holders: set[int]) -> Counter:
    shares = Counter()
    for holder, company, ratio in edges:
        if holder in holders:
            shares[company] += ratio
    return shares


def compute_control(edges: Edges) -> Iterator[tuple[int, int, float]]:
    edges = [edge for edge in edges if edge[2] > 0 and edge[0] != edge[1]]
    for controller in {holder for holder, _, _ in edges}:
        voters, controlled = set(), {controller}
        while not controlled <= voters:
            voters |= controlled
            votes = _sum_shares(edges, voters)
            controlled = {
                company for company, share in votes.items() if round(share, 12) > 0.5
            }
        yield from (
            (controller, company, votes[company])
            for company in controlled - {controller}
        )


def compute_blocked(
    edges: Edges, members: Iterable[tuple[str, int]]
) -> Iterator[tuple]:
    edges, blocked_by_list = [edge for edge in edges if edge[2] > 0], defaultdict(set)
    for list_name, member in members:
        blocked_by_list[list_name].add(member)
    for list_name, blocked in blocked_by_list.items():
        for iteration in count(1):
            shares = _sum_shares(edges, blocked)
            newly_blocked = {
                company for company, share in shares.items() if round(share, 12) >= 0.5
            } - blocked
            if not newly_blocked:
                break
            yield from (
                (list_name, company, iteration, shares[company])
                for company in newly_blocked
            )
            blocked |= newly_blocked


def compute_components(edges: Edges) -> list[tuple[int, int, int]]:
    components = {node: {node} for edge in edges for node in edge[:2]}
    for holder, company, _ in edges:
        if components[holder] is not components[company]:
            merged = components[holder] | components[company]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def compute_distances(
    adjacency: dict[int, set[int]], start: int, max_hops: int = 5
) -> dict[int, int]:
    distances = {start: 0}
    for hops in range(1, max_hops + 1):
        distances = {
            neighbour: hops
            for node in distances
            for neighbour in adjacency.get(node, ())
        } | distances
    return distances


def compute_banzhaf(ratios: Sequence[float]) -> list[float]:
    """Compute each holder's Banzhaf power, exactly for up to 17 holders and by sampling otherwise."""
    weights, n_holders = np.array(ratios), len(ratios)
    if n_holders <= 17:
        coalitions = (np.arange(2**n_holders) >> np.arange(n_holders)[:, None]) & 1
    else:
        coalitions = np.random.default_rng(2024).integers(
            0, 2, (n_holders, 2**17), dtype=np.int8
        )
    votes = sum(is_member * weight for is_member, weight in zip(coalitions, weights))
    threshold = round(weights.sum() / 2, 12)
    powers = []
    for is_member, weight in zip(coalitions, weights):
        other_votes = votes - is_member * weight
        powers.append(
            np.mean(
                (other_votes.round(12) <= threshold)
                & ((other_votes + weight).round(12) > threshold)
            )
        )
    return powers
