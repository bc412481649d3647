"""SMILES syntax validation and atom feature extraction.

Structures are parsed as written: implicit hydrogens are not counted as atoms, and lowercase atoms
are aromatic. `assayframe.operators.chemistry` applies chemical rules on top of this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayframe.functions.columns import constant_map, record

# Element symbols in order of atomic number, one period per line.
ELEMENTS = """
    H He
    Li Be B C N O F Ne
    Na Mg Al Si P S Cl Ar
    K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe
    Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn
    Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og
""".split()

# Symbols allowed without brackets (most common first), and lowercase aromatic symbols.
ORGANIC_SUBSET_SYMBOLS = "c C n N o O F Cl s S Br I p P b B".split()
AROMATIC_SYMBOLS = "b c n o p s se as".split()

ATOM_FEATURES = {
    "atomic_num": "int",
    "symbol": "string",
    "formal_charge": "int",
    "num_explicit_hs": "int",
    "is_aromatic": "boolean",
}

# Matches one atom token in well-formed SMILES.
ATOM_TOKEN_PATTERN = r"\[[^\]]*+\]|Cl|Br|[A-Za-z]"

_SYMBOL_PATTERN = "|".join([*AROMATIC_SYMBOLS, *ELEMENTS])
_ATOM_PATTERN = rf"(?:Cl|Br|[BCNOPSFIbcnops]|\[\d*+(?:{_SYMBOL_PATTERN})@{{0,2}}(?:H\d?)?(?:[+-]\d?)?\])"
_BOND_PATTERN = r"[-=#:/\\]"
_LABELLED_ATOM_PATTERN = rf"{_ATOM_PATTERN}(?:{_BOND_PATTERN}?(?:\d|%\d\d))*+"
_CONNECTOR_PATTERN = rf"\)*+(?:\({_BOND_PATTERN}?|{_BOND_PATTERN}|\.)?"
# Possessive quantifiers let the regex engine loop instead of recurse, so any input length is safe.
_SMILES_PATTERN = rf"\A{_LABELLED_ATOM_PATTERN}(?:{_CONNECTOR_PATTERN}{_LABELLED_ATOM_PATTERN})*+\)*+\z"

_BRACKET_ATOM_PATTERN = r"\[\d*([A-Za-z][a-z]?)@*(H\d?)?([+-]\d?)?\]"


def is_well_formed(smiles: Column) -> Column:
    """Check that the token sequence is valid. Unclosed branches and rings are not detected."""
    return smiles.rlike(_SMILES_PATTERN)


def parse_failure_reason(smiles: Column) -> Column:
    """Classify unparseable SMILES as `missing` if null or empty, otherwise `invalid`."""
    return F.when(smiles != "", "invalid").otherwise("missing")


def simplify_smiles(smiles: Column) -> Column:
    """Replace each atom with the first letter of its symbol. Malformed SMILES become null."""
    simplified = F.regexp_replace(smiles, r"\[\d*+([A-Za-z])[^\]]*+\]|[lr]", "$1")
    return F.when(is_well_formed(smiles), simplified)


def tokenize_atoms(smiles: Column) -> Column:
    """Extract the atom tokens from well-formed SMILES, from left to right."""
    return F.regexp_extract_all(smiles, F.lit(ATOM_TOKEN_PATTERN), 0)


def atom_features(token: Column) -> Column:
    """Return a token's `ATOM_FEATURES`, using a lookup for unbracketed atoms (the common case)."""
    organic_features = {
        symbol: dict(
            zip(
                ATOM_FEATURES,
                [_get_atomic_number(symbol), symbol.title(), 0, 0, symbol.islower()],
            )
        )
        for symbol in ORGANIC_SUBSET_SYMBOLS
    }
    schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in ATOM_FEATURES.items()
    )
    return F.coalesce(
        constant_map(organic_features, f"struct<{schema}>")[token],
        _parse_bracket_atom(token),
    )


def atomic_number(token: Column) -> Column:
    """Return the atomic number of an atom token."""
    return atom_features(token)["atomic_num"]


def element_symbol(atomic_num: Column) -> Column:
    """Return the element symbol for an atomic number, or null if it is out of range."""
    return F.get(F.split(F.lit(" ".join(ELEMENTS)), " "), atomic_num - 1)


def _parse_bracket_atom(token: Column) -> Column:
    symbol, hydrogens, charge = (
        F.regexp_extract(token, _BRACKET_ATOM_PATTERN, group) for group in (1, 2, 3)
    )
    atomic_numbers = {
        element: _get_atomic_number(element)
        for element in [*AROMATIC_SYMBOLS, *ELEMENTS]
    }
    atomic_num = constant_map(atomic_numbers, "int")[symbol]
    return record(
        atomic_num=atomic_num,
        symbol=element_symbol(atomic_num),
        formal_charge=_parse_signed_count(charge),
        num_explicit_hs=_parse_signed_count(F.translate(hydrogens, "H", "+")),
        is_aromatic=symbol.isin(AROMATIC_SYMBOLS),
    )


def _parse_signed_count(text: Column) -> Column:
    """Parse a sign and an optional digit (default 1) as an integer. An empty string is 0."""
    return F.when(text == "", 0).otherwise(F.rpad(text, 2, "1").cast("int"))


def _get_atomic_number(symbol: str) -> int:
    return ELEMENTS.index(symbol.title()) + 1
