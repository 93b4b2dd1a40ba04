SELECT
    p.students,
    p.schools,
    p.dropout_rate,
    p.high_risk_rate,
    declining.dropout_rate AS declining_dropout_rate,
    improving.dropout_rate AS improving_dropout_rate,
    poor.dropout_rate AS poor_internet_dropout_rate,
    good.dropout_rate AS good_internet_dropout_rate,
    upper.dropout_rate AS top_quartile_dropout_rate,
    upper.engagement_rate AS top_quartile_engagement_rate,
    lower.dropout_rate AS bottom_quartile_dropout_rate,
    lower.engagement_rate AS bottom_quartile_engagement_rate,
    p.largest_segment,
    p.largest_segment_students,
    p.largest_segment_dropout_rate,
    best.school_name AS top_school_name,
    best.engagement_index AS top_school_index,
    worst.school_name AS bottom_school_name,
    worst.engagement_index AS bottom_school_index
FROM program_summary p
JOIN dropout_by_momentum declining ON declining.momentum = 'declining'
JOIN dropout_by_momentum improving ON improving.momentum = 'improving'
JOIN dropout_by_connectivity poor ON poor.connectivity = 'poor_internet'
JOIN dropout_by_connectivity good ON good.connectivity = 'good_internet'
JOIN school_quartile_comparison upper ON upper.quartile = 'top_quartile'
JOIN school_quartile_comparison lower ON lower.quartile = 'bottom_quartile'
JOIN school_extremes best ON best.extreme = 'top_school'
JOIN school_extremes worst ON worst.extreme = 'bottom_school'
