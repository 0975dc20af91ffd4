"""Declared schemas of the six crash tables.

Every column is nullable and no key is enforced: the extract delivers flat,
bounded tables that may repeat rows.  Column order matters because CSV fields
bind to columns by position.
"""

from __future__ import annotations

from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType


def _schema(columns: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


S, I, FL = StringType(), IntegerType(), FloatType()

# The seven per-row casualty counts shared by units and persons, in declared order.
COUNT_COLUMNS = [
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
]

CHARGES = _schema([
    ("CRASH_ID", S), ("UNIT_NBR", I), ("PRSN_NBR", I), ("CHARGE", S), ("CITATION_NBR", S),
])

DAMAGES = _schema([("CRASH_ID", S), ("DAMAGED_PROPERTY", S)])

ENDORSEMENTS = _schema([("CRASH_ID", S), ("UNIT_NBR", I), ("DRVR_LIC_ENDORS_ID", S)])

RESTRICTIONS = _schema([("CRASH_ID", S), ("UNIT_NBR", I), ("DRVR_LIC_RESTRIC_ID", S)])

PERSONS = _schema([
    ("CRASH_ID", S), ("UNIT_NBR", I), ("PRSN_NBR", I), ("PRSN_TYPE_ID", S), ("PRSN_OCCPNT_POS_ID", S),
    ("PRSN_INJRY_SEV_ID", S), ("PRSN_AGE", I), ("PRSN_ETHNICITY_ID", S), ("PRSN_GNDR_ID", S),
    ("PRSN_EJCT_ID", S), ("PRSN_REST_ID", S), ("PRSN_AIRBAG_ID", S), ("PRSN_HELMET_ID", S),
    ("PRSN_SOL_FL", S), ("PRSN_ALC_SPEC_TYPE_ID", S), ("PRSN_ALC_RSLT_ID", S), ("PRSN_BAC_TEST_RSLT", FL),
    ("PRSN_DRG_SPEC_TYPE_ID", S), ("PRSN_DRG_RSLT_ID", S), ("DRVR_DRG_CAT_1_ID", S), ("PRSN_DEATH_TIME", S),
    *[(c, I) for c in COUNT_COLUMNS],
    ("DRVR_LIC_TYPE_ID", S), ("DRVR_LIC_STATE_ID", S), ("DRVR_LIC_CLS_ID", S), ("DRVR_ZIP", S),
])

UNITS = _schema([
    ("CRASH_ID", S), ("UNIT_NBR", I), ("UNIT_DESC_ID", S), ("VEH_PARKED_FL", S), ("VEH_HNR_FL", S),
    ("VEH_LIC_STATE_ID", S), ("VIN", S), ("VEH_MOD_YEAR", I), ("VEH_COLOR_ID", S), ("VEH_MAKE_ID", S),
    ("VEH_MOD_ID", S), ("VEH_BODY_STYL_ID", S), ("EMER_RESPNDR_FL", S), ("OWNR_ZIP", S),
    ("FIN_RESP_PROOF_ID", S), ("FIN_RESP_TYPE_ID", S), ("VEH_DMAG_AREA_1_ID", S), ("VEH_DMAG_SCL_1_ID", S),
    ("FORCE_DIR_1_ID", S), ("VEH_DMAG_AREA_2_ID", S), ("VEH_DMAG_SCL_2_ID", S), ("FORCE_DIR_2_ID", S),
    ("VEH_INVENTORIED_FL", S), ("VEH_TRANSP_NAME", S), ("VEH_TRANSP_DEST", S), ("CONTRIB_FACTR_1_ID", S),
    ("CONTRIB_FACTR_2_ID", S), ("CONTRIB_FACTR_P1_ID", S), ("VEH_TRVL_DIR_ID", S), ("FIRST_HARM_EVT_INV_ID", S),
    *[(c, I) for c in COUNT_COLUMNS],
])

# Table kinds in the order the extract lists them; a feed file's name starts with its kind.
TABLE_SCHEMAS: dict[str, StructType] = {
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

TABLE_NAMES = list(TABLE_SCHEMAS)

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
TABLE_KEYS: dict[str, list[str]] = {
    "units": UNIT_KEY,
    "persons": PERSON_KEY,
    "charges": PERSON_KEY,
    "damages": ["CRASH_ID"],
    "endorsements": UNIT_KEY,
    "restrictions": UNIT_KEY,
}
