"""Lead schema definitions and constants shared by all jobs."""

NUMERIC_TYPES = {
    "llm_quality": "int",
    "llm_engagement": "double",
    "llm_decision_maker": "double",
    "llm_company_fit": "int",
    "companyfoundedon": "double",
}
NUMERIC_FIELDS = tuple(NUMERIC_TYPES)
ONE_HOT_FIELDS = (
    "llm_seniority",
    "llm_geography",
    "llm_business_type",
    "companysize",
    "companytype",
)
TARGET_ENCODED_FIELDS = (
    "llm_industry",
    "industry",
    "companyindustry",
    "languages",
    "location",
    "companylocation",
)
CATEGORICAL_FIELDS = ONE_HOT_FIELDS + TARGET_ENCODED_FIELDS
TEXT_FIELDS = ("summary", "skills", "jobtitle")
LEAD_FIELDS = NUMERIC_FIELDS + CATEGORICAL_FIELDS + TEXT_FIELDS
LEAD_TYPES = {name: NUMERIC_TYPES.get(name, "string") for name in LEAD_FIELDS}

# Contact export columns that contain PII, and campaign tracking columns that would leak the label.
PERSONAL_COLUMNS = (
    "email",
    "firstname",
    "lastname",
    "phone",
    "profileurl",
    "picture",
    "companypicture",
)
TRACKING_COLUMNS = ("_id", "emailstatus", "laststate", "status")

# Campaign states, also used as outreach activity names.
SENT_STATE = "networkSent"
REPLY_STATES = ("networkReplied", "networkInterested")
DONE_STATUS = "done"

UNKNOWN = "UNKNOWN"
ENGAGED = "engaged"
NOT_ENGAGED = "not_engaged"

# Fallback columns, in priority order, used when a contact field is missing from a file or table.
COLUMN_ALIASES = {"jobtitle": ("title", "position"), "companyindustry": ("industry",)}
