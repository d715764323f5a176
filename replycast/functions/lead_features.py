"""Stateless row-level lead features that require no fitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from replycast.fields import TEXT_FIELDS
from replycast.functions.numbers import (
    bucketize_exclusive,
    finite,
    first_match,
    flag,
    coalesce_zero,
    sum_columns,
)
from replycast.functions.text import count_list_items, contains_any_term

# Job title keywords for each role flag.
ROLE_TERMS = {
    "is_founder": ("founder", "ceo", "cto"),
    "is_director": ("director", "vp", "vice president"),
    "is_manager": ("manager", "lead", "head of"),
    "is_sales": ("sales", "business development"),
    "is_marketing": ("marketing", "growth", "cmo"),
    "is_tech_role": ("engineer", "developer", "architect", "cto"),
}

# Company sizes in ascending order, major business hubs, and two industry groups.
COMPANY_SIZES = (
    "2-10",
    "11-50",
    "51-200",
    "201-500",
    "501-1000",
    "1001-5000",
    "5001-10000",
)
MAJOR_HUBS = (
    "Paris, FR",
    "New York, US",
    "San Francisco, US",
    "London, GB",
    "Amsterdam, NL",
)
TECH_INDUSTRIES = ("Computer Software", "Information Technology & Services", "Internet")
CONSULTING_INDUSTRIES = ("Management Consulting", "Business Consulting")

# Reference year for company age, and the exclusive lower age bound of each maturity bucket.
AGE_REFERENCE_YEAR = 2025
MATURITY_AGES = {"established": 20, "mature": 10, "growth": 3}

TEXT_FEATURES = (
    "has_summary",
    "has_skills",
    "has_jobtitle",
    "summary_length",
    "skills_count",
    "jobtitle_length",
    *ROLE_TERMS,
)


def text_features(whole_words: bool = False) -> dict[str, Column]:
    """Build presence and length features for the profile text fields, and role flags from the job title.

    Role terms match substrings by default, so "Director" matches "cto". The saved models were trained that way;
    use ``whole_words`` only for analyses that do not feed those models.
    """
    return {
        **{f"has_{name}": flag(F.col(name).isNotNull()) for name in TEXT_FIELDS},
        "summary_length": coalesce_zero(F.length("summary")),
        "skills_count": count_list_items("skills"),
        "jobtitle_length": coalesce_zero(F.length("jobtitle")),
        **{
            role: flag(contains_any_term("jobtitle", terms, whole_words))
            for role, terms in ROLE_TERMS.items()
        },
    }


def company_features(year: int = AGE_REFERENCE_YEAR) -> dict[str, Column]:
    """Build size, age, location and industry features for the lead's company."""
    age = year - finite("companyfoundedon")
    country = F.nullif(
        F.regexp_extract("companylocation", r", ([A-Z]{2})\z", 1), F.lit("")
    )
    size_cases = {
        ordinal: F.col("companysize") == size
        for ordinal, size in enumerate(COMPANY_SIZES, start=1)
    }
    return {
        "companysize_ordinal": first_match(size_cases),
        "company_age": age,
        "company_maturity": bucketize_exclusive(age, MATURITY_AGES, "startup"),
        "is_major_hub": flag(F.col("companylocation").isin(*MAJOR_HUBS)),
        "company_country": country,
        "is_france": flag(country == "FR"),
        "is_us": flag(country == "US"),
        "same_location": flag(F.col("location") == F.col("companylocation")),
        "is_tech": flag(F.col("industry").isin(*TECH_INDUSTRIES)),
        "is_consulting": flag(F.col("industry").isin(*CONSULTING_INDUSTRIES)),
    }


def interaction_features(year: int = AGE_REFERENCE_YEAR) -> dict[str, Column]:
    """Build profile completeness features and the role and company interactions that tend to be predictive."""
    company = company_features(year)
    size = company["companysize_ordinal"]
    is_startup = company["company_age"] < 5
    is_tech = company["is_tech"] == 1
    in_hub = company["is_major_hub"] == 1
    profile_cols = (*TEXT_FIELDS, "languages")
    return {
        "has_languages": flag(F.col("languages").isNotNull()),
        "languages_count": count_list_items("languages"),
        "profile_completeness": sum_columns(
            flag(F.col(name).isNotNull()) for name in profile_cols
        )
        / len(profile_cols),
        "tech_large_company": flag(is_tech & (size >= 5)),
        "tech_startup": flag(is_tech & is_startup),
        "hub_large_company": flag(in_hub & (size >= 6)),
        "founder_in_startup": flag(
            contains_any_term("jobtitle", ROLE_TERMS["is_founder"]) & is_startup
        ),
    }
