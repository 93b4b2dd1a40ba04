-- Every learner once for each setting of the slicers that matches them.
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
    region, school_type, grade, socioeconomic_band, device_access, internet_quality, student_id
FROM clean_students LEFT JOIN clean_schools USING (school_id)
GROUP BY student_id, CUBE (region, school_type, grade, socioeconomic_band, device_access, internet_quality)
