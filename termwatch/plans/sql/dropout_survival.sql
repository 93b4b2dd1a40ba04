SELECT * EXCLUDE (expected) FROM survival_days
