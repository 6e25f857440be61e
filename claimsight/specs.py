"""Declared schemas, vocabularies, band maps and feature names.

Everything the pipeline must agree on byte for byte lives here as data, so the
operators stay generic: a vocabulary is an ordered list whose n-th entry feeds
output column n, and ``None`` stands for the SQL NULL slot.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --------------------------------------------------------------------------
# Raw table schemas, applied by column name when a table is read.

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("ProviderID", T.StringType()),
        T.StructField("Vendor", T.StringType()),
        T.StructField("PCP", T.StringType()),
        T.StructField("Year", T.StringType()),
        T.StructField("Specialty", T.StringType()),
        T.StructField("PlaceSvc", T.StringType()),
        T.StructField("PayDelay", T.StringType()),
        T.StructField("LengthOfStay", T.StringType()),
        T.StructField("DSFS", T.StringType()),
        T.StructField("PrimaryConditionGroup", T.StringType()),
        T.StructField("CharlsonIndex", T.StringType()),
        T.StructField("ProcedureGroup", T.StringType()),
        T.StructField("SupLOS", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
CLAIMS_COLUMNS = [f.name for f in CLAIMS_SCHEMA.fields]

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("AgeAtFirstClaim", T.StringType()),
        T.StructField("Sex", T.StringType()),
    ]
)

DRUG_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("Year", T.StringType()),
        T.StructField("DSFS", T.StringType()),
        T.StructField("DrugCount", T.StringType()),
    ]
)

LAB_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("Year", T.StringType()),
        T.StructField("DSFS", T.StringType()),
        T.StructField("LabCount", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("ClaimsTruncated", T.StringType()),
        T.StructField("DaysInHospital", T.StringType()),
    ]
)

CONDITION_CODES_SCHEMA = T.StructType(
    [
        T.StructField("PrimaryConditionGroup", T.StringType()),
        T.StructField("Description", T.StringType()),
    ]
)

PROCEDURE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("ProcedureGroup", T.StringType()),
        T.StructField("Description", T.StringType()),
    ]
)

# Table name -> declared schema, for readers that work by name.
SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "drug_count": DRUG_COUNT_SCHEMA,
    "lab_count": LAB_COUNT_SCHEMA,
    "days_y2": OUTCOME_SCHEMA,
    "days_y3": OUTCOME_SCHEMA,
    "days_y4": OUTCOME_SCHEMA,
    "condition_codes": CONDITION_CODES_SCHEMA,
    "procedure_codes": PROCEDURE_CODES_SCHEMA,
}

# --------------------------------------------------------------------------
# Fixed category vocabularies, in output-column order. None is the NULL slot.

# Primary condition group codes feeding pcg1 .. pcg46 (NULL is slot 29).
CONDITION_SLOTS = [
    "MSC2a3", "METAB3", "ARTHSPIN", "NEUMENT", "RESPR4", "MISCHRT", "SKNAUT",
    "GIBLEED", "INFEC4", "TRAUMA", "HEART2", "RENAL3", "ROAMI", "MISCL5",
    "ODaBNCA", "UTI", "COPD", "GYNEC1", "CANCRB", "FXDISLC", "AMI", "PRGNCY",
    "HEMTOL", "HEART4", "SEIZURE", "APPCHOL", "CHF", "GYNECA", None, "PNEUM",
    "RENAL2", "GIOBSENT", "STROKE", "CANCRA", "FLaELEC", "MISCL1", "HIPFX",
    "METAB1", "PERVALV", "LIVERDZ", "CATAST", "CANCRM", "PERINTL", "PNCRDZ",
    "RENAL1", "SEPSIS",
]

# Provider specialties feeding sp1 .. sp13 (NULL is the last slot).
SPECIALTY_SLOTS = [
    "Internal", "Laboratory", "General Practice", "Surgery",
    "Diagnostic Imaging", "Emergency", "Other", "Pediatrics", "Rehabilitation",
    "Obstetrics and Gynecology", "Anesthesiology", "Pathology", None,
]

# Procedure group codes feeding pg1 .. pg18 (NULL is slot 16).
PROCEDURE_SLOTS = [
    "EM", "PL", "MED", "SCS", "RAD", "SDS", "SIS", "SMS", "ANES", "SGS",
    "SEOA", "SRS", "SNS", "SAS", "SUS", None, "SMCD", "SO",
]

# Places of service feeding ps1 .. ps9 (NULL is the last slot).
PLACE_SLOTS = [
    "Office", "Independent Lab", "Urgent Care", "Outpatient Hospital",
    "Inpatient Hospital", "Ambulance", "Other", "Home", None,
]

# Age bands at first claim and their indicator columns, NULL last.
AGE_INDICATORS = [
    ("age5", "0-9"), ("age15", "10-19"), ("age25", "20-29"),
    ("age35", "30-39"), ("age45", "40-49"), ("age55", "50-59"),
    ("age65", "60-69"), ("age75", "70-79"), ("age85", "80+"),
    ("ageMISS", None),
]

# Sex codes and their indicator columns, NULL last.
SEX_INDICATORS = [("sexMALE", "M"), ("sexFEMALE", "F"), ("sexMISS", None)]

# Category slot tables: (raw column, output prefix, vocabulary).
SLOT_TABLES = {
    "condition": ("PrimaryConditionGroup", "pcg", CONDITION_SLOTS),
    "specialty": ("Specialty", "sp", SPECIALTY_SLOTS),
    "procedure": ("ProcedureGroup", "pg", PROCEDURE_SLOTS),
    "place": ("PlaceSvc", "ps", PLACE_SLOTS),
}

# --------------------------------------------------------------------------
# Band maps: delivered label -> decoded integer. Labels match exactly.

# Months since first claim: band label -> upper bound in months.
DSFS_BANDS = {
    "0- 1 month": 1, "1- 2 months": 2, "2- 3 months": 3, "3- 4 months": 4,
    "4- 5 months": 5, "5- 6 months": 6, "6- 7 months": 7, "7- 8 months": 8,
    "8- 9 months": 9, "9-10 months": 10, "10-11 months": 11,
    "11-12 months": 12,
}

# Charlson comorbidity band -> score.
CHARLSON_BANDS = {"0": 0, "1-2": 2, "3-4": 4, "5+": 6}

# Length of stay label -> days.
LOS_BANDS = {
    "1 day": 1, "2 days": 2, "3 days": 3, "4 days": 4, "5 days": 5,
    "6 days": 6, "1- 2 weeks": 11, "2- 4 weeks": 21, "4- 8 weeks": 42,
    "26+ weeks": 180,
}

# Top codes: '<cap>+' decodes to cap.
PAY_DELAY_CAP = 162
DRUG_COUNT_CAP = 7
LAB_COUNT_CAP = 10

SERVICE_YEARS = ["Y1", "Y2", "Y3"]
# Calendar year of each service year.
SERVICE_YEAR_CALENDAR = {"Y1": 2024, "Y2": 2025, "Y3": 2026}

# Outcome tables: (table, feature year it labels, trainset flag).
OUTCOME_TABLES = [("days_y2", "Y1", 1), ("days_y3", "Y2", 1), ("days_y4", "Y3", 0)]

# --------------------------------------------------------------------------
# Feature names, in output order.


def slot_names(prefix: str, slots: list) -> list[str]:
    return [f"{prefix}{i}" for i in range(1, len(slots) + 1)]


DISTINCT_FEATURES = [
    ("no_Providers", "ProviderID"),
    ("no_Vendors", "Vendor"),
    ("no_PCPs", "PCP"),
    ("no_PlaceSvcs", "PlaceSvc"),
    ("no_Specialities", "Specialty"),
    ("no_PrimaryConditionGroups", "PrimaryConditionGroup"),
    ("no_ProcedureGroups", "ProcedureGroup"),
]

SUMMARY_FEATURES = (
    ["no_Claims"]
    + [name for name, _ in DISTINCT_FEATURES]
    + ["PayDelay_max", "PayDelay_min", "PayDelay_ave", "PayDelay_stdev"]
    + ["LOS_max", "LOS_min", "LOS_ave", "LOS_stdev"]
    + ["LOS_TOT_UNKNOWN", "LOS_TOT_SUPRESSED", "LOS_TOT_KNOWN"]
    + ["dsfs_max", "dsfs_min", "dsfs_range", "dsfs_ave", "dsfs_stdev"]
    + [
        "CharlsonIndexI_max", "CharlsonIndexI_min", "CharlsonIndexI_ave",
        "CharlsonIndexI_range", "CharlsonIndexI_stdev",
    ]
)

CONDITION_FEATURES = slot_names("pcg", CONDITION_SLOTS)
SPECIALTY_FEATURES = slot_names("sp", SPECIALTY_SLOTS)
PROCEDURE_FEATURES = slot_names("pg", PROCEDURE_SLOTS)
PLACE_FEATURES = slot_names("ps", PLACE_SLOTS)

CLAIM_FEATURES = (
    SUMMARY_FEATURES
    + CONDITION_FEATURES
    + SPECIALTY_FEATURES
    + PROCEDURE_FEATURES
    + PLACE_FEATURES
)

DEMOGRAPHIC_FEATURES = [n for n, _ in AGE_INDICATORS] + [n for n, _ in SEX_INDICATORS]
DRUG_FEATURES = ["drugCount_max", "drugCount_min", "drugCount_ave", "drugcount_months"]
LAB_FEATURES = ["labCount_max", "labCount_min", "labCount_ave", "labcount_months"]
FLAG_FEATURES = ["labNULL", "drugNULL"]

SPINE_COLUMNS = ["MemberID_mm", "YEAR_mm", "ClaimsTruncated", "DaysInHospital", "trainset"]

MATRIX_FEATURES = (
    DEMOGRAPHIC_FEATURES + CLAIM_FEATURES + DRUG_FEATURES + LAB_FEATURES + FLAG_FEATURES
)
MATRIX_COLUMNS = SPINE_COLUMNS + MATRIX_FEATURES
MODEL_FEATURES = ["ClaimsTruncated"] + MATRIX_FEATURES

# --------------------------------------------------------------------------
# Model defaults.

# Value that stands for a missing feature in the model input.
MISSING_SENTINEL = -9999.0
# Seeded split: hold a row out when md5('<seed>|<member>|<year>') lands below
# the hold-out percentage.
SPLIT_SEED = 1234
HOLDOUT_PERCENT = 20

# Boosting: least squares, 1,000 trees of depth 4, shrinkage 0.03 per tree,
# each tree on a random half of the rows, at least 50 rows per leaf.
GBT_TREES = 1000
GBT_DEPTH = 4
GBT_LEARNING_RATE = 0.03
GBT_SUBSAMPLE = 0.5
GBT_MIN_LEAF = 50
GBT_SEED = 1234
