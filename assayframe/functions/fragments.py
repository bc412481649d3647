"""Find a molecule's fragments (connected components) to detect salts and mixtures."""

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from assayframe.functions.bonds import find_bonds
from assayframe.functions.smiles import simplify_smiles

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FRAGMENT_FIELDS = ("first_atom", "atom_count", "bond_count")
_FRAGMENTS_TYPE = "array<struct<first_atom:int,atom_count:int,bond_count:int>>"


def fragments(smiles: Column) -> Column:
    """Return a molecule's fragments ordered by first atom, or null for unparseable SMILES.

    A SMILES without a dot is a single fragment, so its counts are vectorized over the batch. Only
    SMILES with a dot need a connected-components search, as a ring closure may span the dot.
    """
    return F.arrow_udf(_find_fragments, _FRAGMENTS_TYPE).asNondeterministic()(
        simplify_smiles(smiles)
    )


def _find_fragments(outlines: pa.Array) -> pa.Array:
    bonds = find_bonds(outlines)
    row_count = len(outlines)
    atom_counts = pc.count_substring_regex(outlines, "[A-Za-z]").cast(pa.int32())
    fields = (
        np.zeros(row_count, np.int32),
        atom_counts,
        bonds.field("source").value_lengths(),
    )
    single_fragments = pa.ListArray.from_arrays(
        np.arange(row_count + 1),
        pa.StructArray.from_arrays(fields, _FRAGMENT_FIELDS),
        mask=bonds.is_null(),
    )
    dotted_rows = pc.indices_nonzero(
        pc.and_(bonds.is_valid(), pc.match_substring(outlines, "."))
    )
    components = [
        _find_connected_components(atom_count, row_bonds["source"], row_bonds["target"])
        for atom_count, row_bonds in zip(
            atom_counts.take(dotted_rows).tolist(), bonds.take(dotted_rows).tolist()
        )
    ]
    result_idx = np.arange(row_count)
    result_idx[dotted_rows.to_numpy()] = row_count + np.arange(len(dotted_rows))
    return pa.concat_arrays(
        [single_fragments, pa.array(components, single_fragments.type)]
    ).take(result_idx)


def _find_connected_components(
    atom_count: int, sources: list[int], targets: list[int]
) -> list[tuple[int, int, int]]:
    """Find connected components with union-find, rooting each at its lowest atom index."""
    parent = list(range(atom_count))

    def find_root(atom: int) -> int:
        while parent[atom] != atom:
            parent[atom] = parent[parent[atom]]
            atom = parent[atom]
        return atom

    for bond in zip(sources, targets):
        min_root, max_root = sorted(map(find_root, bond))
        parent[max_root] = min_root
    atom_counts = Counter(map(find_root, range(atom_count)))
    bond_counts = Counter(map(find_root, sources))
    return [(root, count, bond_counts[root]) for root, count in atom_counts.items()]
