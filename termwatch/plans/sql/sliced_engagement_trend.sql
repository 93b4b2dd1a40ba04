WITH sized AS (
    SELECT *, count(*) OVER setting AS students
    FROM slicer_members
    WINDOW setting AS (
        PARTITION BY slicers, region, school_type, grade, socioeconomic_band, device_access, internet_quality
    )
), days AS (
    SELECT
        slicers, region, school_type, grade, socioeconomic_band, device_access, internet_quality, event_date, students,
        count(DISTINCT student_id) AS active_students,
        count(event_id) AS sessions
    FROM sized JOIN engagement_events USING (student_id)
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, active_students / students AS active_rate, avg(active_students / students) OVER week AS rolling_active_rate
FROM days
WINDOW week AS (
    PARTITION BY slicers, region, school_type, grade, socioeconomic_band, device_access, internet_quality
    ORDER BY event_date ROWS 6 PRECEDING
)
