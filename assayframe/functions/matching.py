"""Maximum matching on molecular graphs: a largest set of bonds that share no atoms."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def maximum_matching(
    sources: np.ndarray,
    targets: np.ndarray,
    is_allowed: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return a mask that selects a maximum matching of the allowed bonds in a batch.

    Atom indices are global to the batch, and `offsets` delimits each molecule's bonds. A greedy
    pass in bond order solves most molecules; only those with unmatched atoms need a full search.
    """
    atom_count = targets.max(initial=0) + 1
    candidates = np.flatnonzero(is_allowed)
    in_matching = np.zeros(len(sources), bool)
    is_free = np.ones(atom_count, bool)
    first_bond = np.empty(atom_count, np.int64)
    while len(candidates):
        endpoints = np.stack([sources[candidates], targets[candidates]])
        first_bond[endpoints] = len(sources)
        np.minimum.at(first_bond, endpoints.ravel(), np.tile(candidates, 2))
        is_selected = (first_bond[endpoints] == candidates).all(axis=0)
        in_matching[candidates[is_selected]], is_free[endpoints[:, is_selected]] = (
            True,
            False,
        )
        candidates = candidates[is_free[endpoints].all(axis=0)]

    unresolved_bonds = np.flatnonzero(
        is_allowed & (is_free[sources] | is_free[targets])
    )
    for end_idx in np.unique(
        np.searchsorted(offsets, unresolved_bonds, side="right")
    ).tolist():
        bond_slice = slice(offsets[end_idx - 1], offsets[end_idx])
        in_matching[bond_slice] = _compute_matching(
            sources[bond_slice], targets[bond_slice], is_allowed[bond_slice]
        )
    return in_matching


def _compute_matching(
    sources: np.ndarray, targets: np.ndarray, is_allowed: np.ndarray
) -> list[bool]:
    adjacency, mate = defaultdict(list), {}
    for source, target in zip(
        sources[is_allowed].tolist(), targets[is_allowed].tolist()
    ):
        adjacency[source].append(target)
        adjacency[target].append(source)
        if source not in mate and target not in mate:
            mate[source], mate[target] = target, source
    for atom in adjacency:
        if atom not in mate:
            _augment_matching(atom, adjacency, mate)
    return [
        mate.get(source) == target
        for source, target in zip(sources.tolist(), targets.tolist())
    ]


def _augment_matching(
    root: int, adjacency: dict[int, list[int]], mate: dict[int, int]
) -> None:
    """Update `mate` along an augmenting path from `root`, if any (Edmonds' blossom algorithm)."""
    parent = {}
    contracted_into = {}
    outer = {root}
    queue = [root]

    def find_base(atom: int) -> int:
        while atom in contracted_into:
            atom = contracted_into[atom]
        return atom

    def iter_bases_to_root(atom: int) -> Iterator[int]:
        yield (atom := find_base(atom))
        while atom in mate:
            yield (atom := find_base(parent[mate[atom]]))

    def mark_blossom_path(atom: int, previous: int, blossom_base: int) -> Iterator[int]:
        while find_base(atom) != blossom_base:
            parent[atom], previous = previous, mate[atom]
            yield from (atom, previous)
            atom = parent[previous]

    for atom in queue:
        for neighbor in adjacency[atom]:
            reached = []
            if neighbor in outer:
                ancestors = set(iter_bases_to_root(atom))
                blossom_base = next(
                    base for base in iter_bases_to_root(neighbor) if base in ancestors
                )
                reached = [
                    *mark_blossom_path(atom, neighbor, blossom_base),
                    *mark_blossom_path(neighbor, atom, blossom_base),
                ]
                contracted_into.update(
                    {find_base(member): blossom_base for member in reached}
                )
            elif neighbor not in parent:
                parent[neighbor] = atom
                if neighbor not in mate:
                    while neighbor is not None:
                        atom, previous_mate = parent[neighbor], mate.get(
                            parent[neighbor]
                        )
                        mate[atom], mate[neighbor], neighbor = (
                            neighbor,
                            atom,
                            previous_mate,
                        )
                    return
                reached = [mate[neighbor]]
            queue.extend(member for member in reached if member not in outer)
            outer.update(reached)
