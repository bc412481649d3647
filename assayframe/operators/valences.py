"""Atom valences, and the implicit hydrogens and double bonds derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import SMILES
from assayframe.functions.columns import constant_map, record
from assayframe.functions.smiles import ATOM_FEATURES, ELEMENTS, atom_features
from assayframe.operators.graphs import filter_parseable_structures
from assayframe.operators.projection import with_non_inlined_columns

# Allowed valences per element, ascending. Unlisted elements, mostly metals, are unrestricted.
VALENCES = {
    "H": [1],
    "B": [3],
    "C": [4],
    "N": [3],
    "O": [2],
    "F": [1],
    "Al": [3],
    "Si": [4],
    "P": [3, 5],
    "S": [2, 4, 6],
    "Cl": [1],
    "Ge": [4],
    "As": [3, 5],
    "Se": [2, 4, 6],
    "Br": [1],
    "Sb": [3, 5],
    "Te": [2, 4, 6],
    "I": [1, 3, 5],
}


def atom_valences(
    structures: DataFrame, keys: list[str], smiles_col: str = SMILES
) -> DataFrame:
    """Return one row per atom of each parseable structure, with fields from `with_valences`."""
    valences_df = with_valences(
        filter_parseable_structures(structures, smiles_col, by_atom=True)
    )
    return valences_df.select(*keys, F.posexplode("atoms").alias("idx", "atom")).select(
        *keys,
        "idx",
        "atom.valence",
        "atom.spare",
        "atom.needs_double",
        "atom.implied_hs",
    )


def with_valences(parsed_df: DataFrame) -> DataFrame:
    """Convert the tokens in `atoms` to structs holding the atom features and these fields:

    - `bonds`: the atom's bond indices, with double and triple bond counts in `doubles`, `triples`.
    - `valence`: explicit hydrogens plus bond orders, counting aromatic bonds as single.
    - `spare`: the deficit to the next allowed valence, or null if all are exceeded. An ion uses
      the valences of its isoelectronic element, and can have no bonds if that one is unlisted.
    - `needs_double`: whether the atom is written as aromatic and has valence for a double bond.
    - `implied_hs`: implicit hydrogens that fill the remaining valence; always 0 for bracket atoms.

    The structures must have been parsed with `by_atom`.
    """
    by_atomic_num = {
        ELEMENTS.index(symbol) + 1: allowed for symbol, allowed in VALENCES.items()
    }
    valence_map = constant_map(by_atomic_num, "array<int>")

    def explicit_valence(atom: Column, bonding: Column) -> Column:
        return (
            atom.num_explicit_hs
            + F.size(bonding.bonds)
            + bonding.doubles
            + 2 * bonding.triples
        )

    def valence_deficit(atom: Column, valence: Column) -> Column:
        allowed = F.coalesce(
            valence_map[atom.atomic_num - atom.formal_charge], F.array(F.lit(0))
        )
        deficit = (
            F.get(F.filter(allowed, lambda candidate: candidate >= valence), 0)
            - valence
        )
        return F.when(atom.atomic_num.isin(*by_atomic_num), deficit).otherwise(0)

    def build_atom(atom: Column, idx: Column) -> Column:
        token, bonding, deficit = (
            F.col(name)[idx] for name in ("atoms", "_links", "_spare")
        )
        free_valence = F.coalesce(deficit, F.lit(0))
        needs_double = (free_valence > 0) & (
            atom.is_aromatic | (bonding.aromatic_bonds > 0)
        )
        return record(
            **{name: atom[name] for name in ATOM_FEATURES},
            **{name: bonding[name] for name in ("bonds", "doubles", "triples")},
            token=token,
            valence=F.col("_valences")[idx],
            spare=deficit,
            needs_double=needs_double,
            implied_hs=F.when(token.startswith("["), 0).otherwise(
                free_valence - needs_double.cast("int")
            ),
        )

    temp_cols = {
        "_features": F.transform("atoms", atom_features),
        "_valences": F.zip_with("_features", "_links", explicit_valence),
        "_spare": F.zip_with("_features", "_valences", valence_deficit),
    }
    bonds_df = parsed_df.withColumn("_links", F.col("bonds.by_atom"))
    valences_df = with_non_inlined_columns(
        bonds_df, **temp_cols, atoms=F.transform("_features", build_atom)
    )
    return valences_df.drop("_links", *temp_cols)
