SELECT
    event_date,
    count(*) FILTER (fate = 'stored') AS stored_events,
    count(*) FILTER (fate = 'inserted') AS inserted_events,
    count(*) FILTER (fate = 'ignored') AS ignored_events,
    stored_events + inserted_events AS total_events,
    coalesce(sum(minutes_spent) FILTER (fate <> 'ignored'), 0) AS total_minutes
FROM merged_events
GROUP BY event_date
