"""Reference SQL (DuckDB dialect, tables registered as views under their names) for queries it can state.

Used by the tests to check the Spark jobs against an independent formulation.
"""

ACCESS_REPORT_SQL = """
SELECT patient_id, user_id, action, count(*) AS events, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM access_log WHERE patient_id IS NOT NULL
GROUP BY patient_id, user_id, action
"""

DETECT_LEGACY_PANELS_SQL = """
WITH r AS (SELECT DISTINCT visit_no, az_id, child_az_id, "row", row2 FROM legacy_results)
SELECT az_id,
       count(DISTINCT CASE WHEN child_az_id <> az_id THEN child_az_id END) AS member_count,
       count(CASE WHEN child_az_id = az_id THEN 1 END) AS header_rows
FROM r GROUP BY az_id
HAVING count(DISTINCT CASE WHEN child_az_id <> az_id THEN child_az_id END) > 0
"""

PATIENT_HISTORY_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT ON (patient_id, version_at) * FROM patient_versions)
SELECT patient_id, version_at AS valid_from,
       lead(version_at) OVER (PARTITION BY patient_id ORDER BY version_at) AS valid_to,
       lead(version_at) OVER (PARTITION BY patient_id ORDER BY version_at) IS NULL AS is_current,
       mrn, last_name, first_name, email, health_card_number
FROM v
"""

ORACLE = {
    "access_report": ACCESS_REPORT_SQL,
    "detect_legacy_panels": DETECT_LEGACY_PANELS_SQL,
    "patient_history_intervals": PATIENT_HISTORY_INTERVALS_SQL,
}
