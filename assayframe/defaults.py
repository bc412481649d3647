"""Default curation settings: the value lists and thresholds used by the operators."""

LABEL = "label"
SMILES = "canonical_smiles"
IS_PARSEABLE = "is_readable"

# Marks rows whose replicates are all colocated in one partition after the molecule join.
COLOCATION_KEY = "_together"

# Placeholders for a missing group key and for organisms outside the top N by frequency.
UNKNOWN = "Unknown"
OTHER = "Other"

# Organism and target names for the scope filters, as spelled in the target dictionary.
HUMAN = "Homo sapiens"
EGFR_SYNONYMS = ("EGFR", "Epidermal growth factor receptor")

# Data validity comments that exclude a measurement.
BLOCKED_COMMENTS = (
    "Outside typical range",
    "Potential transcription error",
    "Potential missing data",
    "Potential author error",
)

# Concentration-based measure types, and the binding (B) and functional (F) assay types.
MEASURE_TYPES = ("IC50", "Ki", "Kd", "EC50", "AC50", "GI50")
ASSAY_TYPES = ("B", "F")

# Conversion factors to mol/L, keyed by lowercase unit. "µm" uses the micro sign, not Greek mu.
MOLAR_FACTORS = {
    "nm": 1e-9,
    "um": 1e-6,
    "µm": 1e-6,
    "microm": 1e-6,
    "pm": 1e-12,
    "mm": 1e-3,
    "m": 1.0,
}

# A missing unit is inferred as nanomolar above the first bound and molar at or below the second.
NANOMOLAR_LOWER_BOUND = 100.0
MOLAR_UPPER_BOUND = 0.1

# Molecular descriptors, and the subset that must be non-null for a measurement to be kept.
DESCRIPTORS = ("mw_freebase", "alogp", "hba", "hbd", "psa", "rtb", "num_ro5_violations")
REQUIRED_DESCRIPTORS = ("alogp", "hba", "hbd", "psa", "rtb", "num_ro5_violations")

# Measurements that share these keys are replicates. They conflict when the standard
# deviation of their labels exceeds the threshold, in log units.
REPLICATE_KEYS = (
    "standard_inchi_key",
    "target_name",
    "organism",
    "standard_type",
    "bao_format",
)
CONFLICT_STDDEV_THRESHOLD = 1.0

# Columns of the curated table, which has one row per replicate group.
CURATED_COLUMNS = (
    *REPLICATE_KEYS,
    LABEL,
    "activity_id",
    "assay_id",
    "registry_id",
    SMILES,
    "standard_value",
    "value_molar",
    "activity_comment",
    "confidence_score",
    "max_phase",
    *DESCRIPTORS,
)

# Pruning drops one column from each pair whose correlation exceeds the threshold, and
# keeps the four rule-of-five descriptors where possible.
CORRELATION_THRESHOLD = 0.75
PROTECTED_DESCRIPTORS = ("mw_freebase", "alogp", "hba", "hbd")

# Pruning keeps the earlier column of a pair, so each candidate list follows its input's order.
PRUNING_CANDIDATES = (
    "assay_id",
    "confidence_score",
    "max_phase",
    *DESCRIPTORS,
    "value_molar",
)
DUMP_PRUNING_CANDIDATES = (
    "assay_id",
    *DESCRIPTORS,
    "max_phase",
    "confidence_score",
    "value_molar",
)

# Descriptors to standardize; the other three are left unscaled.
SCALED_DESCRIPTORS = ("mw_freebase", "alogp", "hbd", "rtb")

# Categorical features, and their indicator column prefixes after organisms are grouped.
CATEGORICAL_COLUMNS = ("standard_type", "bao_format", "organism")
INDICATOR_PREFIXES = {
    "standard_type": "type",
    "bao_format": "bao",
    "organism_group": "org",
}
TOP_ORGANISMS = 5

# Columns of the correlation report.
CORRELATION_COLUMNS = (
    "standard_value",
    LABEL,
    *DESCRIPTORS,
    "max_phase",
    "confidence_score",
    "value_molar",
)

# Descriptors screened for outliers, and the interquartile range multiplier for the bounds.
OUTLIER_DESCRIPTORS = (
    "mw_freebase",
    "alogp",
    "hba",
    "hbd",
    "psa",
    "num_ro5_violations",
)
IQR_MULTIPLIER = 1.5

# Number of label histogram bins in the imputation report and in the dataset audits.
IMPUTATION_BINS = 40
LABEL_BINS = 30

# Input features of the boosted potency model.
MODEL_FEATURES = ("mw_freebase", "alogp", "hbd", "rtb", "num_ro5_violations")

# Current and legacy names of the SMILES and label columns in stored datasets, newest first.
SMILES_COLUMN_ALIASES = ("canonical_smiles", "input_smiles", "smiles")
LABEL_COLUMN_ALIASES = ("target", "potency_value", "target_pic50", "label")
