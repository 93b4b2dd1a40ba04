SELECT student_id, early_sessions, recent_sessions, engagement_momentum
FROM event_features
WHERE early_sessions > 0 OR recent_sessions > 0
