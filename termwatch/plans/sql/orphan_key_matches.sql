-- Every missing key is compared with every known one. DuckDB's levenshtein counts bytes, so each pair is first
-- respelled with one byte per code point.
WITH known AS (
    SELECT unnest(['event_student', 'assessment_student']) AS relation, student_id AS candidate_key, school_id
    FROM clean_students
    UNION ALL
    SELECT 'event_school', school_id, school_id FROM clean_schools
), clues AS (
    SELECT 'event_student' AS relation, student_id AS missing_key, school_id FROM clean_events
    UNION ALL
    SELECT 'assessment_student', student_id, school_id FROM clean_assessments
    UNION ALL
    SELECT 'event_school', e.school_id, s.school_id FROM clean_events e JOIN clean_students s USING (student_id)
), measured AS (
    SELECT *, missing_key || candidate_key AS letters, levenshtein(
        array_to_string([chr(strpos(letters, c)::INT) FOR c IN split(missing_key, '') IF c <> ''], ''),
        array_to_string([chr(strpos(letters, c)::INT) FOR c IN split(candidate_key, '') IF c <> ''], '')
    )::INT AS distance
    FROM referential_integrity JOIN known USING (relation)
), closest AS (
    SELECT * FROM measured WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY relation, missing_key)
)
SELECT
    relation,
    missing_key,
    candidate_key,
    distance,
    count(candidate_key) OVER (PARTITION BY relation, missing_key) AS candidates,
    orphan_rows,
    coalesce(agreeing, 0) AS supporting_rows
FROM referential_integrity
LEFT JOIN closest USING (relation, missing_key, orphan_rows)
LEFT JOIN (SELECT *, count(*) AS agreeing FROM clues GROUP BY ALL) USING (relation, missing_key, school_id)
