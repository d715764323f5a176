"""Default settings that must be consistent across jobs."""

SEED = 42

DEPLOYED_VERSION = "0.3.0"
CANDIDATE_VERSION = "0.4.0"

# Minimum scores for classifying a lead as engaged and for selecting it for outreach, respectively.
DECISION_THRESHOLD = 0.5
OUTREACH_THRESHOLD = 0.769

# Target reply rate for outreach, and the baseline rate from contacting leads at random.
TARGET_PRECISION = 0.65
RANDOM_REPLY_RATE = 0.40

# Attribution window: a reply is attributed to a prediction if it arrives within this many days.
OUTCOME_HORIZON_DAYS = 14
