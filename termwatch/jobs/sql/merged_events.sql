-- Stored and uploaded sessions together, each marked with what a merge does to it.
SELECT *, 'stored' AS fate FROM clean_events
UNION ALL BY NAME
SELECT *, if(event_id IN (SELECT event_id FROM clean_events), 'ignored', 'inserted') AS fate FROM load_event_files
