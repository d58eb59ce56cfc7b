"""Compute per-source word targets for a data mix and allocate document groups to meet them."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Membership = tuple[Source, ...]


def compute_capped_targets(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source and redistributing the excess among the others."""
    targets = dict.fromkeys(caps, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        target = min(
            remaining_words * positive_weights[source] / remaining_weight, caps[source]
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Membership, int],
    quotas: Mapping[Source, int],
    max_passes: int,
    steps_per_pass: int = 16,
) -> dict[Source, Counter[Membership]]:
    """Compute a min-cost max-flow from document groups to the quotas of the sources they belong to.

    A group supplies its words up to ``max_passes`` times, in slices of increasing cost. This convex cost spreads
    repetition evenly. Only the slices have a cost, so any augmenting path from the cheapest unsaturated slice is a
    shortest path, and processing the slices in order is the successive shortest path algorithm.
    """
    flows = {source: Counter() for source in quotas}
    remaining_quotas, used = dict(quotas), Counter()
    blocked_sources: set[Source] = set()
    for step in range(1, max_passes * steps_per_pass + 1):
        for group, size in sizes.items():
            while (supply := size * step // steps_per_pass - used[group]) > 0:
                path = _find_augmenting_path(
                    group, flows, remaining_quotas, blocked_sources
                )
                if not path:
                    break
                last_source = path[-1][2]
                bottleneck = min(
                    supply,
                    remaining_quotas[last_source],
                    *(
                        flows[old_source][path_group]
                        for path_group, old_source, _ in path[1:]
                    ),
                )
                for path_group, _, new_source in path:
                    flows[new_source][path_group] += bottleneck
                for path_group, old_source, _ in path[1:]:
                    flows[old_source][path_group] -= bottleneck
                used[group] += bottleneck
                remaining_quotas[last_source] -= bottleneck
    return {source: +group_flows for source, group_flows in flows.items()}


def _find_augmenting_path(
    group: Membership,
    flows: Mapping[Source, Counter],
    remaining_quotas: Mapping[Source, int],
    blocked_sources: set[Source],
) -> list[tuple[Membership, Source, Source]]:
    """Find an augmenting path by breadth-first search, as a list of ``(group, old source, new source)`` steps.

    The first step adds new flow, and the others reroute existing flow to free capacity for it. A source that cannot
    reach any remaining quota never will, so it is added to ``blocked_sources`` and skipped in later searches.
    """
    paths = {
        source: [(group, source, source)]
        for source in group
        if source not in blocked_sources
    }
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if remaining_quotas[source] > 0:
            return paths[source]
        for supplier in +flows[source]:
            for neighbor in supplier:
                if neighbor not in paths and neighbor not in blocked_sources:
                    paths[neighbor] = [*paths[source], (supplier, source, neighbor)]
                    queue.append(neighbor)
    blocked_sources.update(paths)
    return []
