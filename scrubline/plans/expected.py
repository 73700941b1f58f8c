"""SQL statements of what some jobs return, for checking them with another engine.

Each statement reads the input tables by name and states the result of the
job of the same purpose with the shipped configuration, in DuckDB's dialect
(JSON functions, ``timezone``, ``epoch_us``).
"""

# Region of a city under the shipped roll-up groups (first group wins).
_REGION = """CASE WHEN City IN ('Liverpool', 'Manchester', 'Birmingham') THEN 'North England'
            WHEN City IN ('Oxford', 'Cambridge', 'York') THEN 'Mid-West England'
            ELSE 'South England & Wales' END"""

# Postcode before its first ordinary space, unless that space leads or is absent.
_FIRST_SECTION = """CASE WHEN instr(PostCode, ' ') > 1
            THEN substr(PostCode, 1, instr(PostCode, ' ') - 1)
            ELSE PostCode END"""

DEIDENTIFIED_RECORDS_SQL = f"""
SELECT PatientId, 'XXXXX' AS PatientName, City, {_FIRST_SECTION} AS PostCode, Disease, {_REGION} AS Region
FROM patient_records
WHERE PatientId IS NOT NULL AND PatientName IS NOT NULL
"""

TRANSFORMED_RECORDS_SQL = f"""
SELECT PatientId, 'XXXXX' AS PatientName, City, {_FIRST_SECTION} AS PostCode, Disease, {_REGION} AS Region
FROM patient_records
"""

COMPLETE_RECORDS_SQL = """
SELECT PatientId, PatientName, City, PostCode, Disease
FROM patient_records
WHERE PatientId IS NOT NULL AND PatientName IS NOT NULL
"""

RECORDS_WITH_REGION_SQL = f"""
SELECT PatientId, PatientName, City, PostCode, Disease, {_REGION} AS Region
FROM patient_records
"""

MASKED_RECORDS_SQL = """
SELECT PatientId, 'XXXXX' AS PatientName, City, PostCode, Disease
FROM patient_records
"""

CUT_POSTCODE_RECORDS_SQL = f"""
SELECT PatientId, PatientName, City, {_FIRST_SECTION} AS PostCode, Disease
FROM patient_records
"""

ALL_RECORDS_SQL = """
SELECT PatientId, PatientName, City, PostCode, Disease
FROM patient_records
"""

FIRST_TWENTY_RECORDS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, PatientId, PatientName, City, PostCode, Disease
FROM (
  SELECT *, row_number() OVER (ORDER BY PatientId ASC NULLS FIRST, PatientName ASC NULLS FIRST,
                                        City ASC NULLS FIRST, PostCode ASC NULLS FIRST,
                                        Disease ASC NULLS FIRST) AS rank
  FROM patient_records
  WHERE PatientId IS NOT NULL
) ranked
WHERE rank <= 20
"""

ENGLAND_WALES_LOCATIONS_SQL = """
SELECT lookup_id,
       json_extract_string(body, '$.result.admin_district') AS City,
       json_extract_string(body, '$.result.postcode') AS PostCode
FROM postcode_lookups
WHERE json_valid(body)
  AND json_extract_string(body, '$.result.country') IN ('England', 'Wales')
"""

DECLARED_FIELDS_SQL = """
SELECT CAST(field_no AS INTEGER) AS field_no, name,
       CASE type WHEN 'IntegerType' THEN 'int' ELSE 'string' END AS spark_type,
       nullable
FROM schema_fields
ORDER BY field_no
"""

ROLLUP_MEMBERS_SQL = """
WITH rollup_step AS (
  SELECT mapping FROM transform_steps
  WHERE type = 'Rollup'
  ORDER BY step_no
  LIMIT 1
), grp AS (
  SELECT generate_subscripts(mapping, 1) AS group_no, unnest(mapping) AS g FROM rollup_step
), members AS (
  SELECT group_no, g.label AS label, unnest(g.members) AS member FROM grp
)
SELECT member, arg_min(label, group_no) AS label
FROM members
WHERE member IS NOT NULL
GROUP BY member
"""

LATE_MESSAGES_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS ts FROM patient_messages
), w AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM m
)
SELECT "partition", "offset", ts AS "timestamp", epoch_us(earlier) - epoch_us(ts) AS lag_us
FROM w
WHERE ts < earlier
"""

FAILED_FETCHES_SQL = """
SELECT response_id, status_code, reason FROM (
  SELECT response_id, status_code,
         CASE WHEN status_code <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'no_record_array'
              WHEN coalesce(json_type(body, '$.record'), '') <> 'ARRAY' THEN 'no_record_array'
              WHEN json_array_length(body, '$.record') = 0 THEN 'empty'
         END AS reason
  FROM api_responses
) r
WHERE reason IS NOT NULL
"""

ALL_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM patient_messages
"""
