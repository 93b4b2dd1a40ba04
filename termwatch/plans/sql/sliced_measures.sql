WITH indexed AS (
    SELECT c.region, c.school_type, engagement_index
    FROM clean_schools c LEFT JOIN school_engagement_rankings USING (school_id)
), settings AS (
    SELECT
        concat_ws(
            ',',
            if(grouping(region) = 0, 'region', NULL),
            if(grouping(school_type) = 0, 'school_type', NULL),
            if(grouping(grade) = 0, 'grade', NULL),
            if(grouping(socioeconomic_band) = 0, 'socioeconomic_band', NULL),
            if(grouping(device_access) = 0, 'device_access', NULL),
            if(grouping(internet_quality) = 0, 'internet_quality', NULL)
        ) AS slicers,
        region, school_type, grade, socioeconomic_band, device_access, internet_quality,
        count(*) AS students,
        count(*) FILTER (total_sessions > 0) AS active_students,
        avg(engagement_rate) AS active_day_rate,
        avg((dropped_out IS TRUE)::INT) AS dropout_rate,
        count(*) FILTER (risk_score >= 0.62) AS high_risk_students,
        avg(avg_assessment_score) AS avg_assessment_score
    FROM student_features
    GROUP BY CUBE (region, school_type, grade, socioeconomic_band, device_access, internet_quality)
    HAVING count(*) > 0
)
SELECT
    slicers, region, school_type, grade, socioeconomic_band, device_access, internet_quality,
    students, schools, active_students, active_day_rate, dropout_rate, high_risk_students, avg_assessment_score,
    engagement_index
FROM settings s, LATERAL (
    SELECT count(*) AS schools, avg(engagement_index) AS engagement_index
    FROM indexed i
    WHERE (NOT contains(s.slicers, 'region') OR i.region IS NOT DISTINCT FROM s.region)
        AND (NOT contains(s.slicers, 'school_type') OR i.school_type IS NOT DISTINCT FROM s.school_type)
)
