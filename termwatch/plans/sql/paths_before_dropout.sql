-- A path is grown by each follower's earliest next session of every type.
WITH RECURSIVE sizes AS (
    SELECT
        count(dropout_date) FILTER (dropped_out) AS all_dropouts,
        count(*) FILTER (NOT dropped_out) AS all_stayers,
        quantile_disc(dropout_date, 0.5) FILTER (dropped_out) AS median_date
    FROM clean_students
), windows AS (
    SELECT student_id, dropped_out, if(dropped_out, dropout_date, median_date) AS last_date
    FROM clean_students, sizes
    WHERE dropped_out IS NOT NULL
), steps AS MATERIALIZED (
    SELECT DISTINCT student_id, event_date, activity_type
    FROM clean_events JOIN windows USING (student_id)
    WHERE event_date BETWEEN last_date - 27 AND last_date
        AND activity_type IN ('lesson_view', 'quiz_attempt', 'assignment_submit', 'video_watch', 'discussion_post')
), followers AS (
    SELECT student_id, dropped_out, []::VARCHAR[] AS types, last_date - 28 AS reached FROM windows
    UNION ALL
    SELECT *
    FROM (
        SELECT student_id, dropped_out, list_append(types, activity_type) AS longer, min(event_date)
        FROM followers JOIN steps USING (student_id)
        WHERE event_date > reached
        GROUP BY ALL
    )
    QUALIFY count(*) FILTER (dropped_out) OVER (PARTITION BY longer)
        >= (SELECT greatest(5, 0.05 * all_dropouts) FROM sizes)
)
SELECT
    array_to_string(types, '>') AS path,
    len(types)::INT AS path_length,
    count(*) FILTER (dropped_out) AS dropouts,
    count(*) FILTER (NOT dropped_out) AS stayers,
    dropouts / all_dropouts AS dropout_support,
    stayers / nullif(all_stayers, 0) AS stayer_support,
    dropout_support / nullif(stayer_support, 0) AS lift
FROM followers, sizes
WHERE len(types) > 0
GROUP BY types, all_dropouts, all_stayers
