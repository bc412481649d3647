"""Parse bonds from SMILES by matching parentheses and ring-closure labels.

Matching requires a cumulative sum and two sorts over a string's characters. No built-in function
does this within a row, and window functions would shuffle one row per character. This step
therefore runs in NumPy on Arrow batches; syntax checks, atoms and documents stay in Spark.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from assayframe.functions.smiles import simplify_smiles

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOND_TYPES = ("SINGLE", "DOUBLE", "TRIPLE", "AROMATIC")
UNSIGNED, SINGLE, DOUBLE, TRIPLE, AROMATIC = range(5)

_KIND_OF_SIGN = np.full(128, UNSIGNED, np.int8)
_KIND_OF_SIGN[list(b"-/\\=#:")] = SINGLE, SINGLE, SINGLE, DOUBLE, TRIPLE, AROMATIC

_ROWS_AT_ONCE = 1000

_BOND_FIELDS = "source:array<int>,target:array<int>,kind:array<tinyint>"
_BY_ATOM = (
    "by_atom:array<struct<bonds:array<int>,doubles:int,triples:int,aromatic_bonds:int>>"
)


def bond_arrays(smiles: Column, by_atom: bool = False) -> Column:
    """Return bonds as parallel `source`, `target` and `kind` arrays, or null if unparseable.

    Each bond appears once with `source < target`, sorted by source and then target. The optional
    `by_atom` field holds each atom's bond indices (`bonds`) and its bond counts by type.
    """
    parser = find_bonds_by_atom if by_atom else find_bonds
    schema = (
        f"struct<{_BOND_FIELDS},{_BY_ATOM}>" if by_atom else f"struct<{_BOND_FIELDS}>"
    )

    def parse_bonds(outlines: pa.Array) -> pa.Array:
        return apply_in_batches(parser, outlines)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(parse_bonds, schema).asNondeterministic()(
        simplify_smiles(smiles)
    )


def bond_type(kind: Column) -> Column:
    """Return the bond type name for a `kind` code."""
    return F.element_at(F.lit(list(BOND_TYPES)), kind.cast("int"))


def apply_in_batches(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply a function to small batches of rows to limit peak memory usage."""
    starts = range(0, max(len(columns[0]), 1), _ROWS_AT_ONCE)
    batches = (
        [column.slice(start, _ROWS_AT_ONCE) for column in columns] for start in starts
    )
    return pa.concat_arrays([func(*batch) for batch in batches])


def find_bonds(outlines: pa.Array) -> pa.Array:
    """Parse bonds from a batch of simplified SMILES, concatenated with a dot before each row."""
    texts = ["." + (text or "") for text in outlines.to_pylist()]
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = lengths.cumsum() - lengths
    chars = np.frombuffer("".join(texts).encode(), np.uint8)
    row_idx = np.repeat(np.arange(len(texts)), lengths)
    is_atom = (chars >= ord("A")) & (chars != ord("\\"))

    depth_delta = (chars == ord("(")).astype(np.int32) - (chars == ord(")"))
    depth = depth_delta.cumsum()
    depth -= depth[starts][row_idx]
    is_invalid = (lengths == 1) | (depth[starts + lengths - 1] != 0)
    is_invalid[row_idx[depth < 0]] = True

    attachment_pos = _find_attachment_atoms(
        is_atom, np.maximum(depth - (depth_delta > 0), 0)
    )
    ring_bonds, unclosed_ring_rows = _parse_ring_bonds(chars, row_idx, attachment_pos)
    is_invalid[unclosed_ring_rows] = True
    bonds = np.hstack([_parse_chain_bonds(chars, is_atom, attachment_pos), ring_bonds])
    bond_keys = bonds[0] * len(chars) + bonds[1]
    order = bond_keys.argsort(kind="stable")
    source, target, kind = bonds[:, order]
    is_invalid[
        row_idx[
            source[(source == target) | (np.diff(bond_keys[order], prepend=-1) == 0)]
        ]
    ] = True

    both_aromatic = np.minimum(chars[source], chars[target]) >= ord("a")
    kind = np.where(kind == UNSIGNED, np.where(both_aromatic, AROMATIC, SINGLE), kind)
    atom_idx = is_atom.cumsum(dtype=np.int32)
    atom_idx -= atom_idx[starts][row_idx] + 1
    offsets = np.searchsorted(source, np.append(starts, len(chars))).astype(np.int32)
    fields = [atom_idx[source], atom_idx[target], kind.astype(np.int8)]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, values) for values in fields],
        names=["source", "target", "kind"],
        mask=pa.array(is_invalid),
    )


def find_bonds_by_atom(outlines: pa.Array) -> pa.Array:
    """Return the result of `find_bonds` with each atom's bond indices and counts by type."""
    bonds = find_bonds(outlines)
    fields = bonds.flatten()
    source, target, kind = (field.flatten().to_numpy() for field in fields)
    bond_counts = fields[0].value_lengths().fill_null(0).to_numpy()
    atom_offsets = _sizes_to_offsets(
        pc.count_substring_regex(outlines, "[A-Za-z]").fill_null(0).to_numpy()
    )
    endpoints = (
        np.stack([source, target]) + np.repeat(atom_offsets[:-1], bond_counts)
    ).T
    bond_idx = np.arange(len(kind), dtype=np.int32) - np.repeat(
        _sizes_to_offsets(bond_counts)[:-1], bond_counts
    )

    def count_by_atom(atom_idx: np.ndarray) -> np.ndarray:
        return np.bincount(atom_idx.ravel(), minlength=atom_offsets[-1]).astype(
            np.int32
        )

    incident_bonds = bond_idx[endpoints.ravel().argsort(kind="stable") // 2]
    type_counts = [
        count_by_atom(endpoints[kind == bond_kind])
        for bond_kind in (DOUBLE, TRIPLE, AROMATIC)
    ]
    atoms = pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(
                _sizes_to_offsets(count_by_atom(endpoints)), incident_bonds
            ),
            *type_counts,
        ],
        names=["bonds", "doubles", "triples", "aromatic_bonds"],
    )
    return pa.StructArray.from_arrays(
        [*fields, pa.ListArray.from_arrays(atom_offsets, atoms)],
        names=["source", "target", "kind", "by_atom"],
        mask=bonds.is_null(),
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum()).astype(np.int32)


def _find_attachment_atoms(is_atom: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Return the position of the most recent atom at each character's nesting depth."""
    depth_order = depth.astype(np.min_scalar_type(depth.max(initial=0))).argsort(
        kind="stable"
    )
    last_atom = np.maximum.accumulate(np.arange(len(depth)) * is_atom[depth_order])
    attachment_pos = np.empty_like(depth_order)
    attachment_pos[depth_order] = depth_order[last_atom]
    return attachment_pos


def _parse_chain_bonds(
    chars: np.ndarray, is_atom: np.ndarray, attachment_pos: np.ndarray
) -> np.ndarray:
    """Bond each atom to the preceding attachment atom, skipping atoms that follow a dot."""
    atom_pos = np.flatnonzero(is_atom & (np.roll(chars, 1) != ord(".")))
    kind = _KIND_OF_SIGN[chars[atom_pos - 1]]
    return np.stack([attachment_pos[atom_pos - 1 - (kind != UNSIGNED)], atom_pos, kind])


def _parse_ring_bonds(
    chars: np.ndarray, row_idx: np.ndarray, attachment_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair successive equal ring labels and return the bonds and the rows with unclosed rings."""
    digit = chars.astype(np.int16) - ord("0")
    is_percent = chars == ord("%")
    is_single_digit = (
        (digit >= 0) & (digit <= 9) & ~np.roll(is_percent, 1) & ~np.roll(is_percent, 2)
    )
    ring_numbers = np.where(
        is_percent, 10 * np.roll(digit, -1) + np.roll(digit, -2), digit
    )
    label_pos = np.flatnonzero(is_single_digit | is_percent)
    ring_keys = row_idx[label_pos] * 100 + ring_numbers[label_pos]
    is_paired = np.bincount(ring_keys)[ring_keys] % 2 == 0
    paired_pos = label_pos[is_paired][ring_keys[is_paired].argsort(kind="stable")]
    open_pos = paired_pos[0::2]
    close_pos = paired_pos[1::2]
    open_kind = _KIND_OF_SIGN[chars[open_pos - 1]]
    close_kind = _KIND_OF_SIGN[chars[close_pos - 1]]
    kind = np.where(open_kind == UNSIGNED, close_kind, open_kind)
    return (
        np.stack([attachment_pos[open_pos], attachment_pos[close_pos], kind]),
        row_idx[label_pos[~is_paired]],
    )
