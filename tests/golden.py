"""A six-crash extract small enough to work by hand. The rows are made up for the tests.

An empty field is NULL. The answers in ``test_golden.py`` were worked out by
hand from the analysis rules.
"""

UNITS = """CRASH_ID,VEH_MAKE_ID,VEH_BODY_STYL_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,ALFA,CAR,RED,TX,Y,5,1,ALCOHOL USE,NA,DAMAGED 5,NA,PROOF OF LIABILITY INSURANCE
1,BRAVO,MOTORCYCLE,BLU,TX,N,5,0,NA,NA,NA,DAMAGED 6,PROOF OF LIABILITY INSURANCE
2,CHARLIE,POLICE MOTORCYCLE,RED,98,Y,3,0,,ALCOHOL USE,DAMAGED 4,NO DAMAGE,PROOF OF LIABILITY INSURANCE
3,DELTA,CAR,NA,OK,N,0,3,ALCOHOL USE,NA,UNKNOWN,,PROOF OF LIABILITY INSURANCE
4,NA,UNKNOWN,RED,NA,N,9,0,NA,NA,DAMAGED 10,INVALID VALUE,PROOF OF LIABILITY INSURANCE
5,ECHO,OTHER  (EXPLAIN IN NARRATIVE),BLU,,Y,1,0,NA,NA,DAMAGED 7,NA,PROOF OF LIABILITY INSURANCE
6,FOXTROT,,RED,TX,Y,,8,NA,NA,DAMAGED 7,NA,NA
"""

PERSONS = """CRASH_ID,PRSN_GNDR_ID,DEATH_CNT,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ETHNICITY_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,MALE,1,KILLED,NOT DEPLOYED,E1,DRIVER LICENSE,TX,75001
1,FEMALE,0,NOT INJURED,DEPLOYED,E2,COMMERCIAL DRIVER LIC.,TX,75001
2,UNKNOWN,0,NOT INJURED,NOT DEPLOYED,E2,DRIVER LICENSE,TX,02134
3,MALE,1,KILLED,NOT DEPLOYED,E2,DRIVER LICENSE,OK,73301
3,MALE,1,KILLED,NOT DEPLOYED,NA,UNLICENSED,OK,
3,MALE,1,KILLED,DEPLOYED,UNKNOWN,UNLICENSED,OK,
4,MALE,3,KILLED,NOT DEPLOYED,E1,DRIVER LICENSE,,75002
5,,0,NOT INJURED,DEPLOYED,E1,DRIVER LICENSE,TX,75003
5,MALE,2,KILLED,DEPLOYED,E1,UNLICENSED,NM,75003
"""

CHARGES = """CRASH_ID,CHARGE
1,SPEEDING
1,UNSAFE SPEED
2,SPEEDING
3,SPEEDING
4,SPEEDING
4,speeding
5,SPEEDING
6,SPEEDING
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,FENCE
2,NONE
3,NONE
4,NONE
6,NONE
"""

TABLES = {"units": UNITS, "persons": PERSONS, "charges": CHARGES, "damages": DAMAGES}


def load(spark, folder) -> dict:
    """Writes the golden CSVs under ``folder`` and reads them with declared types."""
    from crashlens.sources.tables import read_csv_table

    out = {}
    for name, text in TABLES.items():
        path = folder / f"{name}.csv"
        path.write_text(text)
        out[name] = read_csv_table(spark, str(path), name)
    return out
