SELECT 'overview_kpis' AS table_name, count(*) AS row_count, sum(total_students)::DOUBLE AS control_total
FROM overview_kpis
UNION ALL SELECT 'engagement_trend', count(*), coalesce(sum(sessions), 0) FROM engagement_trend
UNION ALL SELECT 'school_comparison', count(*), coalesce(sum(engagement_index), 0) FROM school_comparison
UNION ALL SELECT 'overall_funnel', count(*), sum(learners) FROM overall_funnel
UNION ALL SELECT 'accuracy_vs_attempts', count(*), coalesce(sum(attempted_questions), 0) FROM accuracy_vs_attempts
