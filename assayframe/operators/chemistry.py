"""Chemical validation and normalization of molecular graphs.

1. No atom may exceed the allowed valences of its element.
2. Atoms written as aromatic must be in rings, and those that can take a double bond must pair up
   along aromatic ring bonds. This gives the structure's Kekulé form.
3. A ring, or the envelope of two rings fused at one bond, is aromatic if all its atoms are
   conjugated and contribute 4n + 2 pi electrons (Hückel's rule), regardless of its size or input
   notation. All other bonds keep their Kekulé form.
4. A plain hydrogen on a heavy atom is removed and counted in that atom's `num_explicit_hs`.
   Isotopes such as `[2H]` remain atoms, since a count cannot distinguish them from plain hydrogen.

Each molecule stays in a single row, as arrays of atoms and bonds, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import SMILES
from assayframe.functions.bonds import AROMATIC, DOUBLE, SINGLE, bond_type
from assayframe.functions.columns import record
from assayframe.functions.rings import find_ring_systems
from assayframe.functions.smiles import parse_failure_reason
from assayframe.operators.graphs import parse_structures
from assayframe.operators.projection import with_non_inlined_columns
from assayframe.operators.valences import with_valences

# Elements that can be part of an aromatic ring.
CONJUGATING_ELEMENTS = ("B", "C", "N", "O", "P", "S", "Se", "Te")


def checked_documents(structures: DataFrame, smiles: str = SMILES) -> DataFrame:
    """Validate each structure, adding its `status` and, if `valid`, its `graph_data`.

    The other statuses are `missing`, `invalid` for unparseable SMILES, `bad_valence`, and
    `not_aromatic` when the atoms written as aromatic cannot be kekulized. Valid structures also
    get `folded_hydrogens` and `aromatic_atoms` counts.
    """
    molecules_df = with_non_inlined_columns(
        _perceive_structures(structures, smiles),
        aromatic=F.flatten("systems.aromatic"),
        kinds=F.transform("bond_kind", _perceived_bond_type),
        folded=F.filter(
            _array_indices("atoms"),
            lambda atom: _is_removable_hydrogen(_get_atom(atom)),
        ),
    )
    output_exprs = {
        "folded_hydrogens": F.size("folded"),
        "aromatic_atoms": F.size(_get_bond_atom_indices(F.col("aromatic"))),
        "graph_data": _build_graph_document(),
    }
    is_valid = F.col("status") == "valid"
    output_cols = [
        F.when(is_valid, expr).alias(name) for name, expr in output_exprs.items()
    ]
    return molecules_df.select(*structures.columns, "status", *output_cols)


def ring_systems(
    structures: DataFrame, keys: list[str], smiles: str = SMILES
) -> DataFrame:
    """Return one row per ring system (atoms connected by ring bonds) in each valid structure."""

    def summarize_system(system: Column) -> Column:
        return record(
            first_atom=F.col("bond_source")[system.bonds[0]],
            atom_count=F.size(_get_bond_atom_indices(system.bonds)),
            largest_ring=system.largest_ring,
            aromatic_bond_count=F.size(system.aromatic),
        )

    valid_df = _perceive_structures(structures, smiles).filter(
        F.col("status") == "valid"
    )
    return valid_df.select(*keys, F.inline(F.transform("systems", summarize_system)))


def _perceive_structures(structures: DataFrame, smiles: str) -> DataFrame:
    """Add `atoms`, the bond arrays, the `paired` double-bond flags, ring `systems` and `status`."""
    empty_bonds = record(
        **dict.fromkeys(["source", "target", "kind", "by_atom"], F.array())
    )
    parsed_df = parse_structures(structures, smiles, by_atom=True).withColumns(
        {
            "atoms": F.coalesce("atoms", F.array()),
            "bonds": F.coalesce("bonds", empty_bonds),
        }
    )
    # Flatten the struct, since Spark can lose nested fields when pruning across several generators.
    bond_cols = {
        f"bond_{name}": F.col("bonds")[name] for name in ("source", "target", "kind")
    }

    def may_be_double(kind: Column, bond: Column) -> Column:
        source, target = _get_bond_endpoints(bond)
        return (kind == AROMATIC) & source.needs_double & target.needs_double

    conjugation_mask = F.transform("atoms", _may_conjugate)
    bonds = record(source=F.col("bond_source"), target=F.col("bond_target"))
    rings = find_ring_systems(
        bonds, conjugation_mask, F.transform("bond_kind", may_be_double)
    )
    with_rings_df = with_valences(parsed_df.withColumns(bond_cols)).withColumn(
        "_rings", rings
    )
    return with_non_inlined_columns(
        with_rings_df.select("*", F.inline(F.array("_rings"))).drop("_rings"),
        status=_validation_status(F.col(smiles)),
        systems=F.transform(
            "systems", lambda s: s.withField("aromatic", _aromatic_bonds(s.rings))
        ),
    )


def _validation_status(smiles: Column) -> Column:
    n_unpaired = F.size(F.filter("atoms", lambda atom: atom.needs_double)) - 2 * F.size(
        F.array_remove("paired", False)
    )
    has_acyclic_aromatic = F.exists(
        "atoms", lambda a: a.is_aromatic & ~F.exists(a.bonds, _is_cyclic)
    )
    return (
        F.when(F.size("atoms") == 0, parse_failure_reason(smiles))
        .when(F.exists("atoms", lambda atom: atom.spare.isNull()), "bad_valence")
        .when((n_unpaired > 0) | has_acyclic_aromatic, "not_aromatic")
        .otherwise("valid")
    )


def _may_conjugate(atom: Column) -> Column:
    total_degree = F.size(atom.bonds) + atom.num_explicit_hs + atom.implied_hs
    n_double_bonds = atom.doubles + atom.needs_double.cast("int")
    is_planar = (total_degree <= 3) & (n_double_bonds <= 1) & (atom.triples == 0)
    return atom.symbol.isin(*CONJUGATING_ELEMENTS) & is_planar


def _count_pi_electrons(atom: Column) -> Column:
    """Return the pi electrons a candidate atom contributes to a ring, or null if it is ineligible.

    An exocyclic double bond to a heteroatom, as in C=O, withdraws the atom's electrons.
    """

    def is_contributing_double_bond(bond: Column) -> Column:
        source, target = _get_bond_endpoints(bond)
        neighbour_is_carbon = (
            source.atomic_num + target.atomic_num - atom.atomic_num == 6
        )
        return (F.col("bond_kind")[bond] == DOUBLE) & (
            neighbour_is_carbon | _is_cyclic(bond)
        )

    is_carbon = atom.symbol == "C"
    return (
        F.when(atom.needs_double | F.exists(atom.bonds, is_contributing_double_bond), 1)
        .when(atom.doubles > 0, F.when(is_carbon, 0))
        .when((atom.symbol == "B") | (is_carbon & (atom.formal_charge > 0)), 0)
        .when(~is_carbon | (atom.formal_charge < 0), 2)
    )


def _aromatic_bonds(rings: Column) -> Column:
    """Return the bonds of the rings and fused-pair envelopes that satisfy Hückel's rule."""

    def get_fused_envelopes(ring: Column, place: Column) -> Column:
        previous_rings = F.slice(rings, 1, place)
        fused = F.filter(
            previous_rings, lambda other: F.size(F.array_intersect(ring, other)) == 1
        )
        return F.transform(
            fused,
            lambda other: F.concat(
                F.array_except(ring, other), F.array_except(other, ring)
            ),
        )

    def satisfies_huckel_rule(cycle: Column) -> Column:
        atoms = F.transform(_get_bond_atom_indices(cycle), _get_atom)
        return (
            F.aggregate(
                atoms, F.lit(0), lambda acc, atom: acc + _count_pi_electrons(atom)
            )
            % 4
            == 2
        )

    cycles = F.concat(rings, F.flatten(F.transform(rings, get_fused_envelopes)))
    return F.array_distinct(F.flatten(F.filter(cycles, satisfies_huckel_rule)))


def _perceived_bond_type(written: Column, bond: Column) -> Column:
    return (
        F.when(_is_cyclic(bond) & F.array_contains("aromatic", bond), AROMATIC)
        .when(F.col("paired")[bond], DOUBLE)
        .when(written == AROMATIC, SINGLE)
        .otherwise(written)
    )


def _is_removable_hydrogen(atom: Column) -> Column:
    def is_single_bond_to_heavy_atom(bond: Column) -> Column:
        source, target = _get_bond_endpoints(bond)
        return (F.col("bond_kind")[bond] == SINGLE) & (
            source.atomic_num + target.atomic_num > 2
        )

    return (atom.token == "[H]") & F.exists(atom.bonds, is_single_bond_to_heavy_atom)


def _build_graph_document() -> Column:
    """Serialize the graph to JSON, removing the `folded` hydrogens and reindexing other atoms."""

    def when_hs_removed(adjusted: Column, default: Column) -> Column:
        return F.when(F.size("folded") > 0, adjusted).otherwise(default)

    def is_retained_atom(atom: Column) -> Column:
        return ~F.array_contains("folded", atom)

    def is_removed_bond(bond: Column) -> Column:
        return ~is_retained_atom(F.col("bond_source")[bond]) | ~is_retained_atom(
            F.col("bond_target")[bond]
        )

    def reindex_atom(atom: Column) -> Column:
        return when_hs_removed(
            atom - F.size(F.filter("folded", lambda removed_idx: removed_idx < atom)),
            atom,
        )

    def build_atom_struct(atom: Column, idx: Column) -> Column:
        n_removed_hs = when_hs_removed(
            F.size(F.filter(atom.bonds, is_removed_bond)), F.lit(0)
        )
        return record(
            idx=idx,
            atomic_num=atom.atomic_num,
            symbol=atom.symbol,
            formal_charge=atom.formal_charge,
            num_explicit_hs=atom.num_explicit_hs + n_removed_hs,
            is_aromatic=F.exists(
                atom.bonds, lambda bond: F.col("kinds")[bond] == AROMATIC
            ),
        )

    def build_bond_struct(bond: Column) -> Column:
        source, target = (
            reindex_atom(F.col(f"bond_{end}")[bond]) for end in ("source", "target")
        )
        return record(
            source=source, target=target, bond_type=bond_type(F.col("kinds")[bond])
        )

    atoms = when_hs_removed(
        F.filter("atoms", lambda _, place: is_retained_atom(place)), F.col("atoms")
    )
    bonds = when_hs_removed(
        F.filter(_array_indices("kinds"), lambda bond: ~is_removed_bond(bond)),
        _array_indices("kinds"),
    )
    graph = record(
        atoms=F.transform(atoms, build_atom_struct),
        bonds=F.transform(bonds, build_bond_struct),
    )
    return F.to_json(graph)


def _array_indices(array_col: str) -> Column:
    return F.transform(array_col, lambda _, place: place)


def _get_atom(place: Column) -> Column:
    return F.col("atoms")[place]


def _get_bond_endpoints(bond: Column) -> tuple[Column, Column]:
    return _get_atom(F.col("bond_source")[bond]), _get_atom(F.col("bond_target")[bond])


def _get_bond_atom_indices(bonds: Column) -> Column:
    sources = F.transform(bonds, lambda bond: F.col("bond_source")[bond])
    return F.array_union(
        sources, F.transform(bonds, lambda bond: F.col("bond_target")[bond])
    )


def _is_cyclic(bond: Column) -> Column:
    return F.col("cyclic")[bond]
