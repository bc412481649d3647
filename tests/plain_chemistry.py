"""Brute-force Python reference for ring perception and aromaticity, using atoms parsed by SQL."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, pairwise

from assayframe.queries.graphs_sql import ATOM_VALENCES, ALL_STRUCTURES, graph_ctes
from tests.compare import to_rows, run_sql

Bond = frozenset[int]


def expected_ring_systems(data_dir: str) -> Iterator[tuple]:
    """Yield the expected rows of the `ring_systems` query."""
    base_sql = f"WITH {graph_ctes(ALL_STRUCTURES)} FROM ({ALL_STRUCTURES}) NATURAL JOIN"
    atoms = defaultdict(dict)
    bonds = defaultdict(dict)
    for atom in run_sql(
        data_dir, f"{base_sql} atoms NATURAL JOIN ({ATOM_VALENCES})"
    ).to_pylist():
        atoms[atom["origin"], atom["molregno"]][atom["idx"]] = atom
    bonds_sql = f"{base_sql} bonds SELECT origin, molregno, bond_type, source, target"
    for origin, molregno, bond_type, *endpoints in to_rows(
        run_sql(data_dir, bonds_sql)
    ):
        bonds[origin, molregno][frozenset(endpoints)] = bond_type
    for key in atoms:
        yield from (
            (*key, *system) for system in _find_ring_systems(atoms[key], bonds[key])
        )


def _find_ring_systems(
    atoms: dict[int, dict], bonds: dict[Bond, str]
) -> Iterator[tuple]:
    bonds_by_atom = defaultdict(list)
    for bond in bonds:
        for atom in bond:
            bonds_by_atom[atom].append(bond)
    rings = {
        ring for bond in bonds for ring in _find_shortest_rings(bond, bonds_by_atom)
    }
    ring_bonds = set().union(*rings)

    def can_kekulize(unmatched: set[int]) -> bool:
        candidates = [
            bond
            for bond in bonds_by_atom[min(unmatched, default=None)]
            if bond <= unmatched
        ]
        eligible = [
            bond
            for bond in candidates
            if bond in ring_bonds and bonds[bond] == "AROMATIC"
        ]
        return not unmatched or any(can_kekulize(unmatched - bond) for bond in eligible)

    def count_pi_electrons(idx: int) -> int | None:
        atom = atoms[idx]
        bond_types = [bonds[bond] for bond in bonds_by_atom[idx]]
        double_bonds = [bond for bond in bonds_by_atom[idx] if bonds[bond] == "DOUBLE"]
        if (
            atom["symbol"] not in "B C N O P S Se Te".split()
            or len(bond_types) + atom["num_explicit_hs"] + atom["implied_hs"] > 3
            or len(double_bonds) + atom["needs_double"] + 2 * ("TRIPLE" in bond_types)
            > 1
        ):
            return None
        for bond in double_bonds:
            if bond in ring_bonds or atoms[sum(bond) - idx]["symbol"] == "C":
                return 1
            return 0 if atom["symbol"] == "C" else None
        if atom["needs_double"]:
            return 1
        if atom["symbol"] == "C" and atom["formal_charge"] >= 0:
            return 0 if atom["formal_charge"] else None
        return 0 if atom["symbol"] == "B" else 2

    if (
        any(atom["spare"] is None for atom in atoms.values())
        or any(
            atoms[idx]["is_aromatic"] and ring_bonds.isdisjoint(bonds_by_atom[idx])
            for idx in atoms
        )
        or not can_kekulize({idx for idx in atoms if atoms[idx]["needs_double"]})
    ):
        return
    aromatic_bonds = set()
    for cycle in [
        *rings,
        *(a ^ b for a, b in combinations(rings, 2) if len(a & b) == 1),
    ]:
        pi_electrons = list(map(count_pi_electrons, set().union(*cycle)))
        if None not in pi_electrons and sum(pi_electrons) % 4 == 2:
            aromatic_bonds |= cycle
    while ring_bonds:
        system_atoms = set(min(ring_bonds, key=min))
        while (
            frontier := {a for bond in ring_bonds if bond & system_atoms for a in bond}
            - system_atoms
        ):
            system_atoms |= frontier
        system_bonds = {bond for bond in ring_bonds if bond <= system_atoms}
        max_ring_size = max(len(ring) for ring in rings if ring <= system_bonds)
        yield min(system_atoms), len(system_atoms), max_ring_size, len(
            system_bonds & aromatic_bonds
        )
        ring_bonds = ring_bonds - system_bonds


def _find_shortest_rings(
    bond: Bond, bonds_by_atom: dict[int, list[Bond]]
) -> list[frozenset[Bond]]:
    target, start = sorted(bond)
    paths, visited = [[start]], {start}
    while paths and target not in visited:
        extensions = [
            (path, edge)
            for path in paths
            for edge in bonds_by_atom[path[-1]]
            if edge != bond
        ]
        paths = [
            [*path, *edge - visited] for path, edge in extensions if edge - visited
        ]
        visited |= {path[-1] for path in paths}
    cycles = [[*path, start] for path in paths if path[-1] == target]
    return [frozenset(map(frozenset, pairwise(path))) for path in cycles]
