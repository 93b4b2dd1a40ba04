WITH listed AS (
    SELECT
        roster_school_id AS school,
        count(*) AS roster_students,
        count(*) FILTER (school_id <> roster_school_id) AS misplaced_students
    FROM school_history
    WHERE valid_to IS NULL
    GROUP BY school
), attending AS (
    SELECT
        school_id AS school,
        count(*) FILTER (spell_no = 1) AS first_students,
        count(valid_from) AS arrivals,
        count(valid_to) AS departures,
        first_students + arrivals - departures AS last_students
    FROM school_history
    GROUP BY school
)
SELECT
    school AS school_id,
    coalesce(roster_students, 0) AS roster_students,
    coalesce(misplaced_students, 0) AS misplaced_students,
    coalesce(first_students, 0) AS first_students,
    coalesce(arrivals, 0) AS arrivals,
    coalesce(departures, 0) AS departures,
    coalesce(last_students, 0) AS last_students
FROM listed FULL JOIN attending USING (school)
WHERE school IS NOT NULL
