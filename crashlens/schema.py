"""Declared column types of the six crash-extract tables and the labels the analyses match on.

Every table is keyed by ``CRASH_ID``; ``UNIT_NBR`` numbers vehicles inside a crash and ``PRSN_NBR``
persons inside a vehicle. Nothing makes any key unique, so every join on these keys is many-to-many.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_NAMES = ("units", "primary_persons", "charges", "damages", "endorsements", "restrictions")

_COUNT_COLUMNS = [
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
]

# Column name and SQL type of each table, in file order.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "units": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "bigint"),
        ("UNIT_DESC_ID", "string"),
        ("VEH_PARKED_FL", "string"),
        ("VEH_HNR_FL", "string"),
        ("VEH_LIC_STATE_ID", "string"),
        ("VIN", "string"),
        ("VEH_MOD_YEAR", "bigint"),
        ("VEH_COLOR_ID", "string"),
        ("VEH_MAKE_ID", "string"),
        ("VEH_MOD_ID", "string"),
        ("VEH_BODY_STYL_ID", "string"),
        ("EMER_RESPNDR_FL", "string"),
        ("FIN_RESP_TYPE_ID", "string"),
        ("VEH_DMAG_AREA_1_ID", "string"),
        ("VEH_DMAG_SCL_1_ID", "string"),
        ("VEH_DMAG_AREA_2_ID", "string"),
        ("VEH_DMAG_SCL_2_ID", "string"),
        ("VEH_TRVL_DIR_ID", "string"),
        ("CONTRIB_FACTR_1_ID", "string"),
        ("CONTRIB_FACTR_2_ID", "string"),
        ("CONTRIB_FACTR_3_ID", "string"),
        ("CONTRIB_FACTR_P1_ID", "string"),
        ("CONTRIB_FACTR_P2_ID", "string"),
    ]
    + [(c, "bigint") for c in _COUNT_COLUMNS],
    "primary_persons": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "bigint"),
        ("PRSN_NBR", "bigint"),
        ("PRSN_TYPE_ID", "string"),
        ("PRSN_OCCPNT_POS_ID", "string"),
        ("PRSN_INJRY_SEV_ID", "string"),
        ("PRSN_AGE", "bigint"),
        ("PRSN_ETHNICITY_ID", "string"),
        ("PRSN_GNDR_ID", "string"),
        ("PRSN_EJCT_ID", "string"),
        ("PRSN_REST_ID", "string"),
        ("PRSN_AIRBAG_ID", "string"),
        ("PRSN_HELMET_ID", "string"),
        ("PRSN_SOL_FL", "string"),
        ("PRSN_ALC_SPEC_TYPE_ID", "string"),
        ("PRSN_ALC_RSLT_ID", "string"),
        ("PRSN_BAC_TEST_RSLT", "double"),
        ("PRSN_DRG_RSLT_ID", "string"),
        ("DRVR_DRG_CAT_1_ID", "string"),
    ]
    + [(c, "bigint") for c in _COUNT_COLUMNS]
    + [
        ("DRVR_LIC_TYPE_ID", "string"),
        ("DRVR_LIC_STATE_ID", "string"),
        ("DRVR_LIC_CLS_ID", "string"),
        ("DRVR_ZIP", "string"),
    ],
    "charges": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "bigint"),
        ("PRSN_NBR", "bigint"),
        ("CHARGE", "string"),
        ("CITATION_NBR", "string"),
    ],
    "damages": [("CRASH_ID", "bigint"), ("DAMAGED_PROPERTY", "string")],
    "endorsements": [("CRASH_ID", "bigint"), ("UNIT_NBR", "bigint"), ("DRVR_LIC_ENDORS_ID", "string")],
    "restrictions": [("CRASH_ID", "bigint"), ("UNIT_NBR", "bigint"), ("DRVR_LIC_RESTRIC_ID", "string")],
}

COUNT_COLUMNS = tuple(_COUNT_COLUMNS)

_SPARK_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}


def struct_of(table: str) -> T.StructType:
    """The declared Spark schema of one of the six tables."""
    return T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in COLUMNS[table]])


def column_names(table: str) -> list[str]:
    return [name for name, _ in COLUMNS[table]]


# Licence types that count as a valid licence; anything else (including near-misses without the dot) does not.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Body styles of passenger cars and SUVs, as used by the alcohol analysis.
CAR_BODY_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "SPORT UTILITY VEHICLE")

# Body-style labels that are not a real style; the "OTHER" label has two spaces, and only that spelling is excluded.
BODY_STYLE_SENTINELS = ("", "NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Make labels that are not a real make.
MAKE_SENTINELS = ("", "NA")

# Damage-scale labels that never count as high damage, whatever their text order.
DAMAGE_SCALE_SENTINELS = ("NA", "NO DAMAGE", "INVALID VALUE")

# Damaged-property labels that mean no property was damaged.
NO_PROPERTY_DAMAGE = ("NONE", "NONE1")

INSURANCE_PROOF = "PROOF OF LIABILITY INSURANCE"

# Contributing-factor columns searched by the alcohol analysis (the other two are not searched).
ALCOHOL_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")

# All five contributing-factor columns of a vehicle.
FACTOR_COLUMNS = (
    "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID",
    "CONTRIB_FACTR_3_ID",
    "CONTRIB_FACTR_P1_ID",
    "CONTRIB_FACTR_P2_ID",
)

# Person types that are drivers.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")

# Crash id under which vehicles filed without a matched crash are stored.
PLACEHOLDER_CRASH_ID = 10000000

# Endorsements for hazardous materials or tank vehicles.
HAZMAT_ENDORSEMENTS = ("H - HAZARDOUS MATERIALS", "N - TANK VEHICLE", "X - TANK/HAZMAT")
