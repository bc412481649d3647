"""Tests for molecular graphs, using hand-computed results and a recursive-descent parser."""

import json
import random
import re
from itertools import product

import pytest

from assayframe.functions.smiles import ELEMENTS
from assayframe.operators import graphs
from tests.awkward import STRUCTURES

ATOM_PATTERN = r"Cl|Br|[BCNOPSFIbcnops]|\[[0-9]*([A-Z][a-z]?|se|as|[bcnops])@?@?(H[0-9]?)?([+-][0-9]?)?\]"
BOND_TYPES = {"=": "DOUBLE", "#": "TRIPLE", ":": "AROMATIC"}


class ReferenceSmilesParser:
    """Recursive-descent parser for one SMILES string. Raises ValueError on invalid input."""

    def __init__(self, text):
        self.rest = text or ""
        self.symbols = []
        self.bonds = {}
        self.open_rings = {}
        self.chain(None, "")
        if self.rest or self.open_rings:
            raise ValueError(text)

    def take(self, pattern):
        if match := re.match(pattern, self.rest):
            self.rest = self.rest[match.end() :]
        return match

    def chain(self, previous_atom, bond_symbol):
        while True:
            atom = self.atom()
            if previous_atom is not None and bond_symbol != ".":
                self.bond(previous_atom, atom, bond_symbol)
            while closure := self.take(r"([-=#:/\\]?)(?:([0-9])|%([0-9]{2}))"):
                self.ring(int(closure[2] or closure[3]), atom, closure[1])
            while branch := self.take(r"\(([-=#:/\\]?)"):
                self.chain(atom, branch[1])
                if not self.take(r"\)"):
                    raise ValueError(self.rest)
            if self.rest[:1] in ("", ")"):
                return
            previous_atom, bond_symbol = atom, self.take(r"[-=#:/\\.]?")[0]

    def atom(self):
        match = self.take(ATOM_PATTERN)
        if not match or (match[1] or match[0]).capitalize() not in ELEMENTS:
            raise ValueError(self.rest)
        self.symbols.append(match[1] or match[0])
        return len(self.symbols) - 1

    def ring(self, ring_number, atom, bond_symbol):
        if ring_number in self.open_rings:
            opening_atom, opening_bond_symbol = self.open_rings.pop(ring_number)
            self.bond(opening_atom, atom, opening_bond_symbol or bond_symbol)
        else:
            self.open_rings[ring_number] = atom, bond_symbol

    def bond(self, source, target, bond_symbol):
        if source == target or (source, target) in self.bonds:
            raise ValueError(self.rest)
        implicit_symbol = (
            ":" if (self.symbols[source] + self.symbols[target]).islower() else "-"
        )
        self.bonds[source, target] = BOND_TYPES.get(
            bond_symbol or implicit_symbol, "SINGLE"
        )


@pytest.fixture(scope="module")
def structures(table):
    return lambda *smiles: table(
        "molregno bigint, canonical_smiles string", *enumerate(smiles)
    )


def test_periodic_table_is_complete_and_in_order():
    atomic_numbers = {
        "H": 1,
        "C": 6,
        "Cl": 17,
        "Fe": 26,
        "Br": 35,
        "I": 53,
        "Pt": 78,
        "Og": 118,
    }
    assert len(set(ELEMENTS)) == 118
    assert {
        symbol: ELEMENTS.index(symbol) + 1 for symbol in atomic_numbers
    } == atomic_numbers


def test_parses_every_element_with_hydrogens_and_charge(structures):
    suffixes = {"": (0, 0), "H": (1, 0), "@@H3-": (3, -1), "+2": (0, 2)}
    cases = list(product(enumerate(ELEMENTS, start=1), suffixes.items()))
    smiles_list = [f"[7{symbol}{suffix}]" for (_, symbol), (suffix, _) in cases]
    atoms_df = graphs.atom_table(structures(*smiles_list)).orderBy("molregno")
    actual_df = atoms_df.select(
        "atomic_num", "symbol", "num_explicit_hs", "formal_charge"
    )
    assert actual_df.collect() == [
        (*element, *counts) for element, (_, counts) in cases
    ]


def test_graph_json_has_fixed_compact_format(structures):
    assert graphs.graph_table(structures("[nH+]=[18O-2]")).first().graph_data == (
        '{"atoms":[{"idx":0,"atomic_num":7,"symbol":"N","formal_charge":1,"num_explicit_hs":1,'
        '"is_aromatic":true},{"idx":1,"atomic_num":8,"symbol":"O","formal_charge":-2,'
        '"num_explicit_hs":0,"is_aromatic":false}],'
        '"bonds":[{"source":0,"target":1,"bond_type":"DOUBLE"}]}'
    )


def test_arrays_resolve_branches_rings_and_salts(structures):
    arrays_df = graphs.graph_arrays(
        structures("CC(C)(C(F)Br)Cl", "C1CC1C1CC1", "[Na+].[Cl-]")
    )
    assert sorted(arrays_df.collect()) == [
        (0, [6, 6, 6, 6, 9, 35, 17], [0, 1, 1, 1, 3, 3], [1, 2, 3, 6, 4, 5]),
        (1, [6] * 6, [0, 0, 1, 2, 3, 3, 4], [1, 2, 2, 3, 4, 5, 5]),
        (2, [11, 17], [], []),
    ]


def test_graphs_match_reference_parser(structures):
    # Synthetic, mostly malformed SMILES: all short strings over a small alphabet, plus random ones.
    smiles_strings = {
        "".join(chars) for n in range(1, 7) for chars in product("C1()=.", repeat=n)
    }
    rng = random.Random(7)
    tokens = "C C C C c c n Cl Br [nH] [13CH3-] [se] [Sr]".split()
    tokens += r"( ) (C) (=O) 1 1 2 %02 %12 = # : \ .".split()
    smiles_strings |= {
        "".join(rng.choices(tokens, k=rng.randint(2, 14))) for _ in range(40_000)
    }
    smiles_strings |= {smiles for smiles in STRUCTURES if smiles}

    expected = {}
    for smiles in smiles_strings:
        try:
            parsed = ReferenceSmilesParser(smiles)
        except ValueError:
            continue
        bonds = [
            [*endpoints, bond_type]
            for endpoints, bond_type in sorted(parsed.bonds.items())
        ]
        expected[smiles] = [symbol.capitalize() for symbol in parsed.symbols], bonds
    assert len(expected) > 1000

    actual = {}
    for row in graphs.graph_table(structures(*smiles_strings)).collect():
        graph = json.loads(row.graph_data)
        symbols = [atom["symbol"] for atom in graph["atoms"]]
        actual[row.canonical_smiles] = symbols, [
            list(bond.values()) for bond in graph["bonds"]
        ]
    assert actual == expected


def test_parses_long_and_deeply_nested_smiles_without_truncation(structures):
    peptide = "N" + "[C@@H](Cc1ccccc1)C(=O)N" * 10_000
    nested = "C" + "(C" * 70_000 + ")" * 70_000
    graphs_df = graphs.graph_table(
        structures(peptide, nested, peptide + "1", nested + ")")
    )
    assert sorted(graphs_df.select("atom_count", "bond_count").collect()) == [
        (70_001, 70_000),
        (110_001, 120_000),
    ]


def test_audit_distinguishes_missing_from_invalid(structures):
    audit_df = graphs.audit_structures(structures(None, "", " ", "C1CC", "C(C", "CCO"))
    statuses = [row.status for row in sorted(audit_df.collect())]
    assert statuses == ["missing", "missing", "invalid", "invalid", "invalid", "valid"]


def test_fragments_are_connected_components_regardless_of_dots(structures):
    fragments_df = graphs.graph_fragments(
        structures("C1.N.C1", "O.C(C.N)C", "N.O", "C1CC1", "C(")
    )
    assert sorted(fragments_df.collect()) == [
        (0, 0, 2, 1, True),
        (0, 1, 1, 0, False),
        (1, 0, 1, 0, False),
        (1, 1, 3, 2, True),
        (1, 3, 1, 0, False),
        (2, 0, 1, 0, True),
        (2, 1, 1, 0, False),
        (3, 0, 3, 3, True),
    ]
