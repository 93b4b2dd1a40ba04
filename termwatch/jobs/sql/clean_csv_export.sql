WITH as_text AS (
    SELECT 'schools_clean' AS table_name, [UNPACK(COLUMNS(* EXCLUDE (record_no))::VARCHAR)] AS cells FROM clean_schools
    UNION ALL SELECT 'students_clean', [UNPACK(COLUMNS(* EXCLUDE (record_no))::VARCHAR)] FROM clean_students
    UNION ALL SELECT 'events_clean', [UNPACK(COLUMNS(* EXCLUDE (record_no))::VARCHAR)] FROM clean_events
    UNION ALL SELECT 'assessments_clean', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_assessments
)
SELECT
    table_name,
    count(cells) AS row_count,
    coalesce(sum(len(list_filter(cells, lambda cell: cell <> ''))), 0)::BIGINT AS filled_cells
FROM (SELECT unnest(['schools_clean', 'students_clean', 'events_clean', 'assessments_clean']) AS table_name)
LEFT JOIN as_text USING (table_name)
GROUP BY table_name
