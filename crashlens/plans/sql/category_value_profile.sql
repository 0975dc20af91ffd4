-- Frequency of every value of every text column of units and persons.
SELECT table_name, column_name, value, CAST(n AS BIGINT) AS rows,
       (value IS NULL OR value IN ('NA', 'UNKNOWN')) AS placeholder
FROM (
SELECT 'units' AS table_name, column_name, value, count(*) AS n
FROM units UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        UNIT_DESC_ID,
        VEH_PARKED_FL,
        VEH_HNR_FL,
        VEH_LIC_STATE_ID,
        VEH_COLOR_ID,
        VEH_MAKE_ID,
        VEH_MOD_ID,
        VEH_BODY_STYL_ID,
        EMER_RESPNDR_FL,
        OWNR_ZIP,
        FIN_RESP_PROOF_ID,
        FIN_RESP_TYPE_ID,
        VEH_DMAG_AREA_1_ID,
        VEH_DMAG_SCL_1_ID,
        FORCE_DIR_1_ID,
        VEH_DMAG_AREA_2_ID,
        VEH_DMAG_SCL_2_ID,
        FORCE_DIR_2_ID,
        VEH_INVENTORIED_FL,
        VEH_TRANSP_NAME,
        VEH_TRANSP_DEST,
        CONTRIB_FACTR_1_ID,
        CONTRIB_FACTR_2_ID,
        CONTRIB_FACTR_P1_ID,
        VEH_TRVL_DIR_ID,
        FIRST_HARM_EVT_INV_ID
    ))
GROUP BY column_name, value
UNION ALL
SELECT 'persons' AS table_name, column_name, value, count(*) AS n
FROM persons UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        PRSN_TYPE_ID,
        PRSN_OCCPNT_POS_ID,
        PRSN_INJRY_SEV_ID,
        PRSN_ETHNICITY_ID,
        PRSN_GNDR_ID,
        PRSN_EJCT_ID,
        PRSN_REST_ID,
        PRSN_AIRBAG_ID,
        PRSN_HELMET_ID,
        PRSN_SOL_FL,
        PRSN_ALC_SPEC_TYPE_ID,
        PRSN_ALC_RSLT_ID,
        PRSN_DRG_SPEC_TYPE_ID,
        PRSN_DRG_RSLT_ID,
        DRVR_DRG_CAT_1_ID,
        PRSN_DEATH_TIME,
        DRVR_LIC_TYPE_ID,
        DRVR_LIC_STATE_ID,
        DRVR_LIC_CLS_ID,
        DRVR_ZIP
    ))
GROUP BY column_name, value
) t
