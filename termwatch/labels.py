"""Categorical label constants. Values in the data must match these strings exactly."""

# Roster values that indicate whether a learner has an access barrier.
POOR_INTERNET = "Poor"
GOOD_INTERNET = "Good"
SHARED_PHONE = "Shared phone"
LOW_BAND = "Low"

# Activity types of learning sessions.
LESSON = "lesson_view"
QUIZ = "quiz_attempt"
ASSIGNMENT = "assignment_submit"
VIDEO = "video_watch"
DISCUSSION = "discussion_post"
ACTIVITY_TYPES = (LESSON, QUIZ, ASSIGNMENT, VIDEO, DISCUSSION)

# The end-of-term assessment.
FINAL = "Final"

# Priority bands of the outreach queue, most urgent first.
CRITICAL = "Critical"
HIGH = "High"
MODERATE = "Moderate"
LOW = "Low"

# Recommended staff actions for learners in the outreach queue, most urgent first.
CALL_GUARDIAN = "Call or message guardian within 48 hours"
ASSIGN_SUPPORT = "Assign academic support"
SEND_NUDGE = "Send re-engagement nudge"
MONITOR = "Monitor"

# Learner segments in display order, and the outreach strategy for each.
NEEDS_REENGAGEMENT = "Needs Re-engagement"
ASSESSMENT_STRUGGLERS = "Assessment Strugglers"
STEADY_PARTICIPANTS = "Steady Participants"
HIGH_PERFORMERS = "High Performers"
SEGMENT_STRATEGIES = {
    NEEDS_REENGAGEMENT: "contact sequence and low-bandwidth reminders",
    ASSESSMENT_STRUGGLERS: "academic support or tutoring",
    STEADY_PARTICIPANTS: "maintain cadence",
    HIGH_PERFORMERS: "enrichment and peer leadership opportunities",
}
