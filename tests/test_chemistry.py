"""Tests for chemical validation, using textbook molecules."""

import json
import random
from itertools import combinations

import numpy as np
import pytest
from assayframe.functions import matching
from assayframe.operators.chemistry import checked_documents, ring_systems
from assayframe.operators.graphs import graph_table
from assayframe.operators.valences import atom_valences
from assayframe.queries import datasets, graphs, graphs_sql
from tests.compare import assert_same_rows, to_rows, run_sql
from tests.plain_chemistry import expected_ring_systems

# Maps Kekule SMILES (alternating bonds) to the equivalent lowercase aromatic SMILES.
AROMATIC = {
    "C1=CC=CC=C1": "c1ccccc1",
    "C1=CC=NC=C1": "c1ccncc1",
    "C1=COC=C1": "c1cocc1",
    "C1=C[NH]C=C1": "c1c[nH]cc1",
    "C[N+]1=CC=CC=C1": "C[n+]1ccccc1",
    "O=C1C=CC=CN1C": "O=c1ccccn1C",
    "C1=CC=C2C=CC=CC2=C1": "c1ccc2ccccc2c1",
    "C1=CC2=CC=CC=CC2=C1": "c1cc2cccccc-2c1",
    "C1=CC=CC=C1C1=CC=CC=C1": "c1ccccc1-c1ccccc1",
    "CN1C(=O)C2=C(N=CN2C)N(C)C1=O": "Cn1c(=O)c2c(ncn2C)n(C)c1=O",
    "[CH-]1C=CC=C1": "[cH-]1cccc1",
    "[CH+]1C=CC=CC=C1": "[cH+]1cccccc1",
    "C1:C:C:C:C:C:1": "c1ccccc1",
    "C1=C" + "C=C" * 10 + "1": "c1" + "c" * 21 + "1",
    "C1=C" + "C=C" * 100 + "1": "c1" + "c" * 201 + "1",
}
NOT_AROMATIC = [
    "C1=CC=C1",
    "C1=CCC=C1",
    "O=C1C=CC(=O)C=C1",
    "C1=CC=CC=CC=C1",
    "C1CCCCC1",
]
PORPHINE = "c1cc2cc3ccc(cc4ccc(cc5ccc(cc1n2)[nH]5)n4)[nH]3"
QUINONE = "O=c1ccc(=O)cc1"
EXPECTED_STATUSES = {
    "C(C)(C)(C)(C)C": "bad_valence",
    "CO(C)C": "bad_valence",
    "[NH4]": "bad_valence",
    "C[H]C": "bad_valence",
    "[H]C([H])([H])([H])[H]": "bad_valence",
    "[NH4+]": "valid",
    "F[B-](F)(F)F": "valid",
    "F[P-](F)(F)(F)(F)F": "valid",
    "CS(=O)(=O)C": "valid",
    "C[N+](=O)[O-]": "valid",
    "N[Pt](N)(Cl)Cl": "valid",
    "[H+].[Cl-]": "valid",
    "C[C+6](C)(C)(C)(C)C": "bad_valence",
    "C[O-3](C)(C)(C)(C)C": "bad_valence",
    PORPHINE: "valid",
    QUINONE: "valid",
    "C=c1ccccc1": "not_aromatic",
    "c1cc2cccc3cccc(c1)c23": "not_aromatic",
    "CoC": "not_aromatic",
    "cc": "not_aromatic",
    "c1ccnc1": "not_aromatic",
    "C1CC": "invalid",
    "": "missing",
    None: "missing",
}
EXPLICIT_HYDROGEN_SMILES = ["[H]OC([H])([2H])C", "[H][H]"]


@pytest.fixture(scope="module")
def molecules(table):
    smiles_list = [
        *AROMATIC,
        *AROMATIC.values(),
        *NOT_AROMATIC,
        *EXPECTED_STATUSES,
        *EXPLICIT_HYDROGEN_SMILES,
    ]
    return table("molregno bigint, canonical_smiles string", *enumerate(smiles_list))


@pytest.fixture(scope="module")
def checked(molecules):
    return {row.canonical_smiles: row for row in checked_documents(molecules).collect()}


@pytest.fixture(scope="module")
def as_written(molecules):
    return dict(
        graph_table(molecules).select("canonical_smiles", "graph_data").collect()
    )


@pytest.mark.parametrize(("alternating", "lower_case"), AROMATIC.items())
def test_detects_aromatic_rings_in_either_notation(
    checked, as_written, alternating, lower_case
):
    assert checked[alternating].graph_data == as_written[lower_case]
    assert checked[lower_case].graph_data == as_written[lower_case]


@pytest.mark.parametrize("smiles", NOT_AROMATIC)
def test_non_aromatic_rings_are_unchanged(checked, as_written, smiles):
    assert checked[smiles].graph_data == as_written[smiles]


@pytest.mark.parametrize(("smiles", "status"), EXPECTED_STATUSES.items())
def test_builds_graphs_only_for_valid_molecules(checked, smiles, status):
    assert checked[smiles].status == status
    assert (checked[smiles].graph_data is not None) == (status == "valid")


def test_kekulizes_non_aromatic_ring_written_as_aromatic(checked, as_written):
    assert checked[QUINONE].graph_data == as_written["O=C1C=CC(=O)C=C1"]


def test_atom_valences_identify_invalid_atom(table):
    structure_df = table("canonical_smiles string", ["O=c1cc[nH]c1.CO(C)[S-].[Na+]"])
    assert [
        tuple(row)[1:] for row in sorted(atom_valences(structure_df, []).collect())
    ] == [
        (2, 0, False, 0),
        (4, 0, False, 0),
        (2, 2, True, 1),
        (2, 2, True, 1),
        (3, 0, False, 0),
        (2, 2, True, 1),
        (1, 3, False, 3),
        (3, None, False, 0),
        (1, 3, False, 3),
        (1, 0, False, 0),
        (0, 0, False, 0),
    ]


def make_fused_benzene_smiles(height, width):
    """Build SMILES for a grid of fused benzene rings, as zigzag chains linked by ring closures."""

    def format_atom(row, position):
        ring_row = row - (position % 2 == 0)
        return (
            f"c%{10 + ring_row % 2 * 40 + position // 2}"
            if 0 <= ring_row < height
            else "c"
        )

    spans = [
        range(row == 0, 2 * width + 2 - (row == height)) for row in range(height + 1)
    ]
    return ".".join(
        "".join(format_atom(row, position) for position in span)
        for row, span in enumerate(spans)
    )


def test_detects_ring_systems_of_any_size(table):
    expected = {
        "CCO": [],
        "c1ccnc1": [],
        "Cc1ccccc1C1CC1": [(1, 6, 6, 6), (7, 3, 3, 0)],
        "C1CC12CCC2": [(0, 6, 4, 0)],
        "C1CC2CCC1CC2": [(0, 8, 6, 0)],
        "C1=CC2=CC=CC=CC2=C1": [(0, 10, 7, 10)],
        "O=S1C=CC=C1": [(1, 5, 5, 0)],
        "N1NN1": [(0, 3, 3, 3)],
        "C1=C" + "C=C" * 21 + "1": [(0, 44, 44, 0)],
        make_fused_benzene_smiles(12, 12): [(0, 336, 6, 479)],
    }
    structures_df = table("canonical_smiles string", *zip(expected))
    actual = ring_systems(structures_df, ["canonical_smiles"]).collect()
    assert sorted(actual) == sorted(
        (smiles, *system) for smiles in expected for system in expected[smiles]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_ring_systems_match_exhaustive_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = graphs.ring_systems(spark, data_dir).collect()
    assert sorted(actual) == sorted(expected_ring_systems(data_dir))


def generate_random_graphs():
    rng = random.Random(1)
    for _ in range(1500):
        num_nodes = rng.randint(2, 11)
        pairs = list(combinations(range(num_nodes), 2))
        yield num_nodes, rng.sample(
            pairs, min(len(pairs), rng.randint(num_nodes - 1, num_nodes + 5))
        ), rng


def test_matchings_have_maximum_cardinality():
    def max_matching_size(edges):
        if not edges:
            return 0
        return max(
            max_matching_size(edges[1:]),
            1 + max_matching_size([e for e in edges if not {*e} & {*edges[0]}]),
        )

    for _, edges, _ in generate_random_graphs():
        matched = np.array(edges)[
            matching._compute_matching(*np.array(edges).T, np.ones(len(edges), bool))
        ]
        assert matched.size == len(set(matched.flat)) == 2 * max_matching_size(edges)


def test_collapses_non_isotopic_hydrogens_and_reindexes_atoms(checked):
    graph = json.loads(checked["[H]OC([H])([2H])C"].graph_data)
    atoms = [
        (atom["idx"], atom["symbol"], atom["num_explicit_hs"])
        for atom in graph["atoms"]
    ]
    assert atoms == [(0, "O", 1), (1, "C", 1), (2, "H", 0), (3, "C", 0)]
    assert [(bond["source"], bond["target"]) for bond in graph["bonds"]] == [
        (0, 1),
        (1, 2),
        (1, 3),
    ]
    assert [
        checked[smiles].folded_hydrogens for smiles in EXPLICIT_HYDROGEN_SMILES
    ] == [2, 0]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_validation_only_reclassifies_parseable_structures(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    status_df = graphs.chemically_checked_graphs(spark, data_dir).select(
        "molregno", "status"
    )
    parse_status_df = status_df.replace(["bad_valence", "not_aromatic"], "valid")
    assert_same_rows(
        parse_status_df.collect(),
        to_rows(run_sql(data_dir, graphs_sql.STRUCTURE_AUDIT)),
    )


def test_validation_preserves_dataset_of_canonical_structures(spark, sample_dir):
    assert_same_rows(
        datasets.build_checked_dataset(spark, sample_dir).collect(),
        datasets.build_dataset_graph_only(spark, sample_dir).collect(),
    )


def test_validation_columns_can_be_selected_individually(molecules):
    structure_df = molecules.filter("molregno = 0")
    result_dfs = (
        checked_documents(structure_df),
        ring_systems(structure_df, []),
        atom_valences(structure_df, []),
    )
    for df in result_dfs:
        assert {len(df.select(c).collect()) for c in df.columns[-4:]} == {df.count()}
