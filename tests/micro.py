"""A hand-sized extract (made up for the tests) whose answers were worked out by hand.

It holds the dirt the analyses must handle: null keys that meet after cleaning, an all-null row, labels
with stray case, a two-space sentinel, a ZIP with a leading zero and a blank ZIP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSONS = [
    (1, "DRIVER", "MALE", "WHITE", "NOT DEPLOYED", 1, "DRIVER LICENSE", "Texas", "78521"),
    (1, "DRIVER", "MALE", "WHITE", "DEPLOYED", 1, "COMMERCIAL DRIVER LIC.", "Texas", "78521"),
    (1, "PEDESTRIAN", "MALE", "HISPANIC", None, 1, None, "Ohio", "07030"),
    (2, "DRIVER", "FEMALE", "HISPANIC", "NOT DEPLOYED", 0, "DRIVER LICENSE", "Ohio", "UNKNOWN"),
    (2, "DRIVER", None, "HISPANIC", "DEPLOYED", None, "UNLICENSED", "Texas", None),
    (3, "DRIVER", "MALE", "WHITE", "NOT DEPLOYED", 2, "UNLICENSED", "Utah", "76010"),
    (None, None, None, None, None, None, None, None, None),
]
PERSONS_SCHEMA = (
    "CRASH_ID bigint, PRSN_TYPE_ID string, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, "
    "PRSN_AIRBAG_ID string, DEATH_CNT bigint, DRVR_LIC_TYPE_ID string, DRVR_LIC_STATE_ID string, DRVR_ZIP string"
)

UNITS = [
    (1, "PASSENGER CAR, 4-DOOR", "FORD", "RED", "TX", "Y", "PROOF OF LIABILITY INSURANCE", "DAMAGED 5", "NA",
     "UNDER INFLUENCE - ALCOHOL", None, None, 6, 1),
    (1, "MOTORCYCLE", "HONDA", "NA", "TX", "N", "PROOF OF LIABILITY INSURANCE", "NO DAMAGE", "DAMAGED 6",
     None, "UNDER INFLUENCE - ALCOHOL", None, 4, 1),
    (2, "SPORT UTILITY VEHICLE", "FORD", None, None, "Y", "PROOF OF LIABILITY INSURANCE", "DAMAGED 4",
     "INVALID VALUE", None, None, "UNDER INFLUENCE - ALCOHOL", None, 0),
    (2, "Police Motorcycle", "DODGE", "BLU", "OK", "N", "NA", "DAMAGED 7 HIGHEST", None, None, None, None, 3, 1),
    (3, "OTHER  (EXPLAIN IN NARRATIVE)", "NA", "RED", "TX", "Y", "PROOF OF LIABILITY INSURANCE", "DAMAGED 6",
     None, None, None, None, 1, 2),
    (4, "PICKUP", "TOYOTA", "RED", "TX", "N", "PROOF OF LIABILITY INSURANCE", "UNKNOWN", None, None, None, None,
     2, 0),
    (None, "PICKUP", "NISSAN", "RED", "TX", "N", "PROOF OF LIABILITY INSURANCE", "DAMAGED 5", None, None, None,
     None, 1, 0),
]
UNITS_SCHEMA = (
    "CRASH_ID bigint, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, VEH_COLOR_ID string, VEH_LIC_STATE_ID string, "
    "VEH_HNR_FL string, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, "
    "CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string, TOT_INJRY_CNT bigint, "
    "DEATH_CNT bigint"
)

CHARGES = [(1, "FAIL TO CONTROL SPEED"), (1, "SPEEDING"), (2, "UNSAFE SPEED"), (2, "speeding"), (3, "SPEEDING")]
CHARGES_SCHEMA = "CRASH_ID bigint, CHARGE string"

DAMAGES = [(1, "NONE"), (1, "NONE1"), (2, "NONE"), (4, "NONE1"), (4, "FENCE"), (None, "NONE")]
DAMAGES_SCHEMA = "CRASH_ID bigint, DAMAGED_PROPERTY string"


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "primary_persons": spark.createDataFrame(PERSONS, PERSONS_SCHEMA),
        "units": spark.createDataFrame(UNITS, UNITS_SCHEMA),
        "charges": spark.createDataFrame(CHARGES, CHARGES_SCHEMA),
        "damages": spark.createDataFrame(DAMAGES, DAMAGES_SCHEMA),
    }
