"""The type 2 diabetes preset.

The values below must equal the published phenotype definition that this
engine reproduces, so they are stated as they are written there.
"""

from __future__ import annotations

from cohort_engine.criteria.model import Criteria, LabRule

# Type 1 diabetes diagnosis codes (ICD-9-CM): 250.x1 and 250.x3.
T1DM_DX = [
    "250.01", "250.03", "250.11", "250.13", "250.21", "250.23", "250.31", "250.33", "250.41", "250.43",
    "250.51", "250.53", "250.61", "250.63", "250.71", "250.73", "250.81", "250.83", "250.91", "250.93",
]

# Type 2 diabetes diagnosis codes (ICD-9-CM).
T2DM_DX = [
    "250.3", "250.32", "250.2", "250.22", "250.9", "250.92", "250.8", "250.82", "250.7", "250.72", "250.6",
    "250.62", "250.5", "250.52", "250.4", "250.42", "250.00", "250.02",
]

# Type 1 diabetes drugs (insulins), lower-case; one name holds a comma.
T1DM_MED = [
    "lantus", "insulin glargine", "insulin aspart", "insulin detemir", "insulin lente", "insulin nph",
    "insulin reg", "insulin,ultralente",
]

# Type 2 diabetes drugs, lower-case, as the definition writes them. "glucatrol "
# ends in a space there, so it equals no drug name, which are all stripped.
T2DM_MED = [
    "chlorpropamide", "diabinese", "diabanase", "diabinase", "glipizide", "glucotrol", "glucotrol xl",
    "glucatrol ", "glyburide", "micronase", "glynase", "diabetamide", "diabeta", "glimepiride", "amaryl",
    "repaglinide", "prandin", "nateglinide", "metformin", "rosiglitazone", "pioglitazone", "acarbose",
    "miglitol", "sitagliptin", "exenatide", "tolazamide", "acetohexamide", "troglitazone", "tolbutamide",
    "avandia", "actos", "actos", "glipizide",
]

# Diabetes-related diagnosis codes that rule out a control, as the rule's code
# lists them ("648" appears twice there); every "250." code counts as well.
DM_RELATED_DX = [
    "790.21", "790.22", "790.2", "790.29", "648.81", "648.82", "648.83", "648.84", "648", "648",
    "648.01", "648.02", "648.03", "648.04", "791.5", "277.7", "V77.1", "256.4",
]
DM_RELATED_PREFIXES = ["250."]

# The same list as the criteria file writes it: "648.0" and "648.00" where the
# code has "648", and the wildcard "250.*" for the whole 250 family.
DM_RELATED_DX_FILE = [
    "790.21", "790.22", "790.2", "790.29", "648.81", "648.82", "648.83", "648.84", "648.0", "648.00",
    "648.01", "648.02", "648.03", "648.04", "791.5", "277.7", "V77.1", "256.4", "250.*",
]

# Abnormal lab values for controls: (test name, threshold, inclusive), with
# names lower-cased as lab events carry them.
ABNORMAL_LABS = [
    ("hba1c", 6.0, True),
    ("hemoglobin a1c", 6.0, True),
    ("fasting glucose", 110.0, True),
    ("fasting blood glucose", 110.0, True),
    ("fasting plasma glucose", 110.0, True),
    ("glucose", 110.0, False),
    ("glucose", 110.0, False),
    ("glucose, serum", 110.0, False),
]

DIABETES_CRITERIA = Criteria(
    exact={
        "T1DM_DX": frozenset(T1DM_DX),
        "T2DM_DX": frozenset(T2DM_DX),
        "T1DM_MED": frozenset(T1DM_MED),
        "T2DM_MED": frozenset(T2DM_MED),
        "DM_RELATED_DX": frozenset(DM_RELATED_DX),
    },
    prefixes={"DM_RELATED_DX": frozenset(DM_RELATED_PREFIXES)},
    lab_rules=tuple(dict.fromkeys(LabRule(n, t, i) for n, t, i in ABNORMAL_LABS)),
)


def dm_related_file_rows() -> list[tuple[str, str, str]]:
    """The criteria file's related-code list as criteria-set rows; a trailing
    ``*`` marks a prefix."""
    rows = []
    for entry in DM_RELATED_DX_FILE:
        if entry.endswith("*"):
            rows.append(("DM_RELATED_DX", entry[:-1], "prefix"))
        else:
            rows.append(("DM_RELATED_DX", entry, "exact"))
    return rows


def _file_criteria() -> Criteria:
    exact = [c for s, c, m in dm_related_file_rows() if m == "exact"]
    prefixes = [c for s, c, m in dm_related_file_rows() if m == "prefix"]
    return DIABETES_CRITERIA.with_set("DM_RELATED_DX", exact, prefixes)


DIABETES_FILE_CRITERIA = _file_criteria()
