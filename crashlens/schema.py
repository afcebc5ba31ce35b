"""Declared schemas of the crash extract tables and the labels the analyses test.

Every extract table is a flat set of columns keyed by ``CRASH_ID``. Codes are
upper-case labels held as text despite their ``_ID`` suffix, and missing
values arrive both as NULL and as sentinel text such as ``NA``; a sentinel is
ordinary text, so readers must never map it to NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRASHES = _struct(
    ("CRASH_ID", _L),
    ("REPORT_VERSION", _I),
    ("RPT_STATUS", _S),
    ("CRASH_TS", _TS),
    ("RPT_CNTY_ID", _S),
    ("RPT_CITY_ID", _S),
    ("CRASH_SPEED_LIMIT", _I),
    ("WTHR_COND_ID", _S),
    ("LIGHT_COND_ID", _S),
    ("LATITUDE", _D),
    ("LONGITUDE", _D),
    ("LOAD_TS", _TS),
)

UNITS = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("UNIT_DESC_ID", _S),
    ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S),
    ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S),
    ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S),
    ("VEH_MAKE_ID", _S),
    ("VEH_MOD_ID", _S),
    ("VEH_BODY_STYL_ID", _S),
    ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_AREA_1_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_AREA_2_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S),
    ("CONTRIB_FACTR_2_ID", _S),
    ("VEH_TRVL_DIR_ID", _S),
    ("INCAP_INJRY_CNT", _I),
    ("NONINCAP_INJRY_CNT", _I),
    ("POSS_INJRY_CNT", _I),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
)

PERSONS = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S),
    ("PRSN_AGE", _I),
    ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_GNDR_ID", _S),
    ("PRSN_EJCT_ID", _S),
    ("PRSN_REST_ID", _S),
    ("PRSN_AIRBAG_ID", _S),
    ("PRSN_ALC_RSLT_ID", _S),
    ("PRSN_BAC_TEST_RSLT", _D),
    ("INCAP_INJRY_CNT", _I),
    ("NONINCAP_INJRY_CNT", _I),
    ("POSS_INJRY_CNT", _I),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
    ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_LIC_CLS_ID", _S),
    ("DRVR_ZIP", _S),
)

CHARGES = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("CHARGE", _S),
    ("CITATION_NBR", _S),
)

DAMAGES = _struct(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S))

ENDORSEMENTS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S))

RESTRICTIONS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S))

CODE_BOOK = _struct(
    ("CODE_ID", _L),
    ("FIELD_NAME", _S),
    ("CODE_VALUE", _S),
    ("CODE_DESC", _S),
)

#: Declared schema of every table, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "crashes": CRASHES,
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
    "code_book": CODE_BOOK,
}

#: Columns a table must carry for the analyses to run. The licence
#: endorsement and restriction tables are loaded by the report job but none of
#: the ten analyses reads a column of theirs, so they require nothing.
REQUIRED: dict[str, tuple[str, ...]] = {
    "crashes": ("CRASH_ID", "REPORT_VERSION", "RPT_STATUS", "CRASH_TS", "LOAD_TS"),
    "units": (
        "CRASH_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
        "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
        "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
    ),
    "persons": (
        "CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID",
        "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ),
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": (),
    "restrictions": (),
    "code_book": ("CODE_ID", "FIELD_NAME", "CODE_VALUE"),
}

#: The six tables of the state crash extract that the report job loads.
EXTRACT_TABLES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")

#: Every crash table, the report-version feed included.
ALL_CRASH_TABLES = EXTRACT_TABLES + ("crashes",)

# Labels the analyses compare against; all comparisons are exact and case-sensitive.
MALE = "MALE"
FEMALE = "FEMALE"
KILLED = "KILLED"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
HIT_AND_RUN_FLAG = "Y"
NA = "NA"
NO_DAMAGE_PROPERTY = "NONE"
LIABILITY_INSURANCE = "PROOF OF LIABILITY INSURANCE"
VOIDED = "VOIDED"

#: Licence types that count as a valid driver licence.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

#: Body-style values that mean "not known". The last one has two spaces;
#: the one-space spelling is a real style.
UNKNOWN_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

#: Ethnicity values that mean "not known".
UNKNOWN_ETHNICITIES = ("NA", "UNKNOWN")

#: Damage-scale values that sort above "DAMAGED 4" as text but carry no level.
DAMAGE_SCALE_NON_LEVELS = ("NA", "NO DAMAGE", "INVALID VALUE")

#: The damage-scale text that a qualifying level must exceed in binary order.
DAMAGE_SCALE_THRESHOLD = "DAMAGED 4"

#: Injury-severity labels that count as hurt (injured or killed).
INJURED_OR_KILLED = ("POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED")
NOT_INJURED = "NOT INJURED"

#: Severity values that carry no outcome.
UNKNOWN_SEVERITIES = ("UNKNOWN", "NA")

#: Per-unit and per-person injury counters.
COUNT_COLUMNS = ("INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT")
