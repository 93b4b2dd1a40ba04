-- Each uploaded line below the header, with its cells read in every type, and the reason to reject it if any.
WITH tokenized AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS tokens
    FROM upload_lines WHERE line_no > 1
), as_text AS (
    SELECT
        *,
        array_to_string(tokens, ',') = line_text AS well_formed,
        [nullif(if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), t), '') FOR t IN tokens] AS texts
    FROM tokenized
), as_numbers AS (
    SELECT
        *,
        [
            if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(t AS DOUBLE)),
                TRY_CAST(t AS DOUBLE), NULL)
            FOR t IN texts
        ] AS numbers,
        [MAP {'true': true, '1': true, 'false': false, '0': false}[lower(t)] FOR t IN texts] AS booleans,
        [
            if(regexp_full_match(t, '\d{4}-\d\d-\d\d( 00:00:00)?') AND t >= '0001', TRY_CAST(t[:10] AS DATE), NULL)
            FOR t IN texts
        ] AS dates,
        MAP {'students': 8, 'engagement_events': 4, 'assessments': 4}[dataset] AS date_cell,
        MAP {'schools': 8, 'students': 13, 'engagement_events': 11, 'assessments': 7}[dataset] AS width
    FROM as_text
)
SELECT
    *,
    [if(n = floor(n), TRY_CAST(n AS INT), NULL) FOR n IN numbers] AS ints,
    CASE dataset
        WHEN 'schools' THEN if(texts[1] IS NULL, 'school_id', NULL)
        WHEN 'students' THEN if(texts[1] IS NULL, 'student_id', NULL)
        WHEN 'assessments'
            THEN ['student_id', 'assessment_name', 'score'][list_position([texts[1], texts[3], numbers[5]::TEXT], NULL)]
        ELSE ['event_id', 'student_id', 'school_id', 'event_date'][list_position(texts, NULL)]
    END AS first_missing,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN len(texts) <> width THEN 'cell_count'
        WHEN texts[date_cell] IS NOT NULL AND dates[date_cell] IS NULL THEN 'invalid_date'
        WHEN first_missing IS NOT NULL THEN 'missing_value'
    END AS reason
FROM as_numbers
WHERE width IS NOT NULL
