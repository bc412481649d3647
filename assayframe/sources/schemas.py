"""Schema definitions for the source tables, CSV exports and graph documents."""

from collections.abc import Iterable, Mapping

_ACTIVITIES_SCHEMA = {
    "activity_id": "bigint",
    "assay_id": "bigint",
    "molregno": "bigint",
    "standard_type": "string",
    "standard_value": "double",
    "standard_units": "string",
    "standard_relation": "string",
    "potency_value": "decimal(4,2)",
    "data_validity_comment": "string",
    "activity_comment": "string",
    "potential_duplicate": "int",
    "bao_endpoint": "string",
    "src_id": "bigint",
}

TABLE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "activities": _ACTIVITIES_SCHEMA,
    "assays": {
        "assay_id": "bigint",
        "tid": "bigint",
        "assay_type": "string",
        "bao_format": "string",
        "confidence_score": "int",
    },
    "target_dictionary": {"tid": "bigint", "pref_name": "string", "organism": "string"},
    "target_components": {"tid": "bigint", "component_id": "bigint"},
    "component_sequences": {"component_id": "bigint", "organism": "string"},
    "molecule_dictionary": {
        "molregno": "bigint",
        "registry_id": "string",
        "max_phase": "decimal(2,1)",
    },
    "compound_structures": {
        "molregno": "bigint",
        "standard_inchi_key": "string",
        "canonical_smiles": "string",
    },
    "compound_properties": {
        "molregno": "bigint",
        "mw_freebase": "decimal(9,2)",
        "alogp": "decimal(9,2)",
        "hba": "int",
        "hbd": "int",
        "psa": "decimal(9,2)",
        "rtb": "int",
        "num_ro5_violations": "int",
    },
    "activity_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **_ACTIVITIES_SCHEMA,
    },
    "dump_records": {"record_id": "bigint", "csv_text": "string"},
    "archived_datasets": {
        "row_id": "bigint",
        "dataset_name": "string",
        "input_smiles": "string",
        "target_pic50": "double",
        "meta_organism": "string",
    },
    "deposited_structures": {"molregno": "bigint", "smiles": "string"},
}

ACTIVITY_COLUMNS = tuple(_ACTIVITIES_SCHEMA)

# Column order for the flat view, the CSV export with descriptors and the strict export.
VIEW_COLUMNS = tuple("""
    activity_id assay_id standard_type standard_value standard_units standard_relation
    potency_value data_validity_comment activity_comment potential_duplicate bao_endpoint
    assay_type bao_format confidence_score target_name organism registry_id max_phase
    standard_inchi_key canonical_smiles mw_freebase alogp hba hbd psa rtb num_ro5_violations
    """.split())
DUMP_COLUMNS = tuple("""
    activity_id assay_id registry_id standard_inchi_key canonical_smiles standard_type
    standard_value standard_units standard_relation potency_value data_validity_comment
    activity_comment potential_duplicate bao_endpoint mw_freebase alogp hba hbd psa rtb
    num_ro5_violations max_phase target_name organism assay_type bao_format confidence_score
    """.split())
STRICT_DUMP_COLUMNS = tuple("""
    activity_id assay_id assay_type standard_type standard_value standard_units standard_relation
    potency_value activity_comment data_validity_comment potential_duplicate bao_endpoint src_id
    confidence_score registry_id canonical_smiles organism target_name
    """.split())

GRAPH_DOCUMENT_SCHEMA = """
    atoms array<struct<idx:int, atomic_num:int, symbol:string, formal_charge:int,
                       num_explicit_hs:int, is_aromatic:boolean>>,
    bonds array<struct<source:int, target:int, bond_type:string>>
"""

# Decimal columns are cast to double on read.
_NORMALIZED_TYPES = {
    name: "double" if data_type.startswith("decimal") else data_type
    for schema in TABLE_SCHEMAS.values()
    for name, data_type in schema.items()
}


def table_schema(table_name: str) -> str:
    """Return the storage schema of a source table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table_name].items()
    )


def flat_schema(columns: Iterable[str]) -> str:
    """Return the schema of a flat view or export with the given columns as a DDL string."""
    column_types = {**_NORMALIZED_TYPES, "target_name": "string"}
    return ", ".join(f"{name} {column_types[name]}" for name in columns)
