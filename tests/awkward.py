"""Small source tables covering edge cases that are rare in real data.

All data is synthetic, including the malformed structures and CSV records.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assayframe.sources.schemas import DUMP_COLUMNS, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    " padded\t",
]
TEXTS += [
    "two\nlines",
    "cr\rlf\r\n",
    "\r",
    "\n",
    "#hash",
    "検査",
    "😀",
    "￮",
    "nul\0",
    "\ufeffx",
]
UNITS = [
    None,
    "",
    "uM",
    "µM",
    "μM",
    "\tµM",
    "nM\xa0",
    "\u3000pM",
    "mM",
    "M",
    "microM",
    "%",
    "ÄB",
]
VALUES = [None, NAN, INF, -INF, 0.0, -1.0, 0.1, 0.11, 100.0, 100.5, 1.0, 1e-3, 6.4e10]
ORGANISMS = [
    None,
    "",
    "Unknown",
    "Other",
    "homo sapiens",
    "B. sp. (x, `y`)",
    "Mus é",
    "Rattus",
]
FORMATS = [None, "", "Unknown", "bao_1", "format", "column", "a.b", "it's"]
NAMES = [
    None,
    "",
    "Unknown",
    "EGFR",
    "vegfr2",
    "Epidermal Growth Factor Receptor",
    "EGF R",
]
NAMES += ["Epidermal  growth factor receptor", "Epİdermal growth factor receptor"]
NAMES += ["Kinase", 'α "1", β']
MEASURES = ["Ki", "Ki", "Kd", "ic50", "IC50 ", "", None]
VALIDITY_COMMENTS = [
    "",
    "Manually validated",
    "Outside typical range",
    "outside typical range",
]

STRUCTURES = r"""
    C CCO c1ccccc1 CC(=O)[O-] CC#N c1cc[nH]c1 [Na+].[Cl-] CC(C)(C(F)Br)Cl C1CC1C1CC1 C/C=C\C
    c1ccc(-c2ccccc2)cc1 C1.C1 C(C.N)O C=1CCC#1 C1CCC=1 C%01CC1 C%123CC%12C3 [2H][13C@@H2-2]
    [se]1cccc1 [as] [Og] [HH] [Hg+2] C:C ClBr Sc C(C(C(C)C)C)C C1.N2.O12.S.P3.C3 [N-0] C0CC0
    C1CC C(C C) )C( C11 C1C1 C12CC12 C() C((C)) C(C)1CC1 C(.C) C..C .C C. C= =C C==C C=(C)C C(=1)C1
    [Xq] [C [c+] [te] [CH22] [C++] [C@@@] [] H Na xyz C%1CC%1 C.1C1 C(C1)1 C)(C Unknown C١CC١
""".split()
STRUCTURES += [
    None,
    "",
    " C",
    "C\n",
    "C C",
    "C" + "(C" * 300 + ")" * 300,
    "N" + "C(=O)N" * 400,
]
DEPOSITED_STRUCTURES = [
    None,
    "",
    *"C( [H]C1:C:C:[N-]:C:1 CO(C)C C[C+6]C F[P-](F)(F)F [Al]([H+])I".split(),
]

NUMERIC_STRINGS = [
    "http://x",
    "NaN",
    "Infinity",
    "1e999",
    " 7 ",
    "\t7",
    "+3",
    "1.",
    ".5",
    "1e1",
]
NUMERIC_STRINGS += [
    "0x1",
    "1d",
    "1_0",
    "3000000000",
    "9" * 20,
    "-0",
    "007",
    "٣",
    "",
    '""',
    '"4"',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(2,1)": pa.decimal128(2, 1),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(9,2)": pa.decimal128(9, 2),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using a source table's schema. Missing columns are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables, creating empty ones for any missing from `tables`."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


class EdgeCaseTableGenerator:
    """Generates tables with edge cases. Most values are valid so that enough rows pass cleaning."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self, num_activities: int = 1500) -> dict[str, list[dict]]:
        molecules = [
            {"molregno": n, **self.molecule(n)} for n in range(len(STRUCTURES))
        ]
        target_components = {
            (self.random.randrange(-1, 16), self.random.randrange(26))
            for _ in range(30)
        }
        revisions = [
            self.revision(n, num_activities) for n in range(num_activities // 3)
        ]
        return {
            "activities": [self.activity(n - 5) for n in range(num_activities)],
            "assays": [{"assay_id": n, **self.assay()} for n in range(50)],
            "target_dictionary": [self.target(n) for n in range(20)],
            "target_components": [
                {"tid": t, "component_id": c} for t, c in sorted(target_components)
            ],
            "component_sequences": [
                {
                    "component_id": n,
                    "organism": self.usually("Homo sapiens", ORGANISMS, 0.3),
                }
                for n in range(24)
            ],
            "molecule_dictionary": self.most_of(molecules),
            "compound_structures": self.most_of(molecules),
            "compound_properties": self.most_of(molecules),
            "activity_revisions": revisions
            + self.random.sample(revisions, len(revisions) // 10),
            "dump_records": [
                {"record_id": n, "csv_text": self.record()}
                for n in range(num_activities // 2)
            ],
            "archived_datasets": [self.archived(n) for n in range(num_activities // 3)],
            "deposited_structures": [
                {"molregno": n, "smiles": s} for n, s in enumerate(DEPOSITED_STRUCTURES)
            ],
        }

    def usually(
        self, default: object, alternatives: list, default_prob: float = 0.92
    ) -> object:
        return (
            default
            if self.random.random() < default_prob
            else self.random.choice(alternatives)
        )

    def most_of(self, rows: list[dict]) -> list[dict]:
        return [row for row in rows if self.random.random() < 0.96]

    def decimal(self, low: float, high: float) -> Decimal:
        return Decimal(f"{self.random.uniform(low, high):.2f}")

    def activity(self, activity_id: int) -> dict:
        molregno = self.random.randrange(len(STRUCTURES) + 2)
        return {
            "activity_id": activity_id,
            "assay_id": self.usually(self.random.randrange(52), [0], 0.7),
            "molregno": self.usually(molregno, [2, 2, 3, None], 0.6),
            "standard_type": self.usually("IC50", MEASURES, 0.75),
            "standard_value": self.usually(
                round(10 ** self.random.uniform(0, 4), 1), VALUES, 0.85
            ),
            "standard_units": self.usually("nM", UNITS, 0.8),
            "standard_relation": self.usually("=", [None, ">", "= ", ""]),
            "potency_value": self.usually(self.decimal(5, 8), [None], 0.5),
            "data_validity_comment": self.usually(None, VALIDITY_COMMENTS),
            "activity_comment": self.usually(None, TEXTS, 0.4),
            "potential_duplicate": self.usually(0, [1, None, -1]),
            "bao_endpoint": self.usually("BAO_8", TEXTS),
            "src_id": self.usually(None, [1, 2, 2**40], 0.5),
        }

    def assay(self) -> dict:
        return {
            "tid": self.usually(self.random.randrange(20), [None, 99, -1]),
            "assay_type": self.usually("B", ["F", "F", "b", "A", "", None], 0.75),
            "bao_format": self.usually("BAO_1", FORMATS, 0.5),
            "confidence_score": self.usually(self.random.randrange(10), [None]),
        }

    def target(self, target_id: int) -> dict:
        organism = self.usually("Homo sapiens", [*ORGANISMS, "Homo sapiens "], 0.6)
        return {
            "tid": target_id,
            "pref_name": NAMES[target_id % len(NAMES)],
            "organism": organism,
        }

    def molecule(self, molregno: int) -> dict:
        num_acceptors = self.random.randrange(12)
        return {
            "registry_id": self.usually(f"CPD{molregno}", [None, "", "CPD0"], 0.8),
            "max_phase": self.usually(None, [Decimal("0.5"), Decimal("4.0")], 0.9),
            "standard_inchi_key": self.usually(
                f"KEY{molregno}", [None, "", "Unknown", "KEY0"], 0.75
            ),
            "canonical_smiles": self.usually(STRUCTURES[molregno], ["CCO"]),
            "mw_freebase": self.usually(
                self.decimal(100, 600), [None, None, Decimal("20000")]
            ),
            "alogp": self.usually(self.decimal(-2, 7), [None], 0.97),
            "hba": self.usually(num_acceptors, [None], 0.97),
            "hbd": self.usually(num_acceptors // 2, [0]),
            "psa": self.decimal(12 * num_acceptors, 12 * num_acceptors + 20),
            "rtb": 3,
            "num_ro5_violations": self.usually(0, [1, 2, None], 0.85),
        }

    def revision(self, revision_id: int, num_activities: int) -> dict:
        activity_id = self.usually(
            self.random.randrange(num_activities + 50), [7, 8, 9], 0.8
        )
        withdrawn = self.random.random() < 0.2
        return {
            "revision_id": revision_id,
            "revised_at": datetime(2025, 3, 8)
            + timedelta(minutes=150 * self.random.randrange(30)),
            "withdrawn": withdrawn,
            **(
                {"activity_id": activity_id}
                if withdrawn
                else self.activity(activity_id)
            ),
        }

    def record(self) -> str | None:
        values = {
            **self.activity(self.random.randrange(200)),
            **self.assay(),
            **self.molecule(self.random.randrange(8)),
            "target_name": self.usually("Kinase", NAMES),
            "organism": self.usually("Homo sapiens", [*ORGANISMS, "Danio"], 0.6),
        }
        text = ",".join(self.field(values[name]) for name in DUMP_COLUMNS)
        malformed = [
            None,
            "",
            ",".join(DUMP_COLUMNS),
            text[:40],
            text + ",",
            text + "\n",
            '"' + text,
        ]
        return self.usually(
            text, [*malformed, text.replace("BAO", 'B"AO'), text + '""'], 0.85
        )

    def field(self, value: object) -> str:
        if not isinstance(value, str):
            return self.usually(
                "" if value is None else str(value), NUMERIC_STRINGS, 0.98
            )
        skip_quoting = not set(value) & set(',"\r\n') and self.random.random() < 0.9
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    def archived(self, row_index: int) -> dict:
        dataset_names = [
            "human_meta",
            "human_graph",
            "Human_meta",
            "",
            "é/b=%",
            "007",
            "constant",
            "void",
        ]
        dataset_name = self.usually("all_graph", dataset_names, 0.35)
        label = self.usually(
            round(self.random.gauss(6, 1), 2), [None, NAN, INF, -INF, 40.0]
        )
        organism = self.usually("Homo sapiens", ORGANISMS, 0.5)
        return {
            "row_id": 1000 - row_index,
            "dataset_name": dataset_name,
            "input_smiles": self.usually("CCO", STRUCTURES, 0.3),
            "target_pic50": {"constant": 0.1, "void": NAN}.get(dataset_name, label),
            "meta_organism": organism if "meta" in dataset_name else None,
        }
