"""Names of the tables that jobs write to the output folder."""

QUALITY_REPORT = "quality_report"
ORPHAN_KEYS = "orphan_keys"
KEY_REPAIRS = "key_repairs"
EVENTS_REPAIRED = "events_repaired"
ASSESSMENTS_REPAIRED = "assessments_repaired"

SCHOOLS_CLEAN = "schools_clean"
STUDENTS_CLEAN = "students_clean"
EVENTS_CLEAN = "events_clean"
ASSESSMENTS_CLEAN = "assessments_clean"
CLEAN_TABLES = (SCHOOLS_CLEAN, STUDENTS_CLEAN, EVENTS_CLEAN, ASSESSMENTS_CLEAN)

FEATURES = "student_features"
SEGMENTS = "student_segments"
SEGMENT_SUMMARY = "segment_summary"
RANKINGS = "school_engagement_rankings"
FINDINGS = "key_findings"
TIMELINES = "learner_timelines"

SCHOOL_HISTORY = "school_history"
SESSIONS_BY_SCHOOL = "sessions_by_school"
RESULTS_BY_SCHOOL = "results_by_school"
ALLOCATION = "support_allocation"
ALLOCATION_SUMMARY = "support_places"
RELEASE = "deidentified_release"
RELEASE_REPORT = "deidentified_release_report"

OVERVIEW_CHART = "overview_kpis"
TREND_CHART = "engagement_trend"
SCHOOL_CHART = "school_comparison"
FUNNEL_CHART = "overall_funnel"
SCATTER_CHART = "accuracy_vs_attempts"
CHART_TABLES = (OVERVIEW_CHART, TREND_CHART, SCHOOL_CHART, FUNNEL_CHART, SCATTER_CHART)
