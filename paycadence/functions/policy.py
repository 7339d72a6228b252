"""Business thresholds, label sets and category vocabularies.

Everything a rule compares against lives here, so a policy change is a data
change and not a code change. Defaults reproduce the published rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

DEFAULT_AS_OF = date(2026, 3, 2)

# Sentinel the registry uses for "no employment" in DAYS_EMPLOYED.
NO_EMPLOYMENT_SENTINEL = 365243

# Timing and amount labels of one payment row.
TIMING_LABELS = ("no_payment", "paid_day_unknown", "due_day_unknown", "early", "on_time", "late")
AMOUNT_LABELS = ("paid_missing", "due_missing", "partial", "full", "overpaid")

RISK_LEVELS = ("low", "medium", "high", "unknown")
PAYMENT_PROFILES = ("unknown", "early_payer", "on_time_payer", "low_delay", "moderate_delay", "high_delay")
REGISTRY_STATUSES = ("registered", "unregistered")
CONTACT_CHANNELS = ("unavailable", "email", "mobile", "phone", "unidentified")
CONTACT_PRIORITIES = ("top", "high", "medium", "review", "low")
CONTACT_ACTIONS = (
    "reinforced_reminder",
    "standard_reminder",
    "relationship_message",
    "gentle_reminder",
    "review_payment_data",
)
BUSINESS_GROUPS = ("priority", "review", "monitoring")
AGE_BANDS = ("under_25", "25_34", "35_44", "45_59", "60_plus", "age_unknown")
INCOME_BANDS = ("to_30k", "30k_60k", "60k_120k", "120k_240k", "over_240k", "income_unknown")
DUE_BANDS = ("within_1_day", "2_3_days", "4_5_days", "6_plus_days")
SEND_URGENCIES = ("high", "medium", "review_first", "low")
ELIGIBILITY_STATUSES = ("unregistered", "no_channel", "unknown_risk", "eligible", "outside_window")
TEMPLATES = ("high_risk", "medium_risk", "low_early_payer", "low_risk", "review")
HISTORY_PROFILES = ("delinquent", "recurrent_late", "irregular", "good")
SEVERITIES = ("low", "medium", "high")
BLOCK_REASONS = ("unregistered", "unknown_risk", "not_eligible", "not_applicable")
BASE_PRIORITIES = ("blocked", "high", "medium_high", "medium", "low")
AUTOMATION_STATUSES = ("blocked", "ready")
FINAL_CHANNELS = ("none",) + CONTACT_CHANNELS
FINAL_ACTIONS = (
    "registry_review",
    "risk_rule_review",
    "manual_assessment",
    "manual_review",
    "reinforced_reminder",
    "preventive_reminder",
    "gentle_reminder",
    "relationship_contact",
)

# Known raw registry category values, exact spelling, per raw column.
KNOWN_CATEGORIES: dict[str, tuple[str, ...]] = {
    "NAME_CONTRACT_TYPE": ("Cash loans", "Revolving loans"),
    "CODE_GENDER": ("F", "M"),
    "NAME_TYPE_SUITE": (
        "Unaccompanied", "Family", "Spouse, partner", "Children", "Other_A", "Other_B", "Group of people",
    ),
    "NAME_INCOME_TYPE": (
        "Working", "Commercial associate", "Pensioner", "State servant", "Unemployed", "Student",
        "Businessman", "Maternity leave",
    ),
    "NAME_EDUCATION_TYPE": (
        "Secondary / secondary special", "Higher education", "Incomplete higher", "Lower secondary",
        "Academic degree",
    ),
    "NAME_FAMILY_STATUS": ("Married", "Single / not married", "Civil marriage", "Separated", "Widow"),
    "NAME_HOUSING_TYPE": (
        "House / apartment", "With parents", "Municipal apartment", "Rented apartment", "Office apartment",
        "Co-op apartment",
    ),
    "OCCUPATION_TYPE": (
        "Laborers", "Core staff", "Accountants", "Managers", "Drivers", "Sales staff", "Cleaning staff",
        "Cooking staff", "Private service staff", "Medicine staff", "Security staff", "High skill tech staff",
        "Waiters/barmen staff", "Low-skill Laborers", "Realty agents", "Secretaries", "IT staff", "HR staff",
    ),
    "WEEKDAY_APPR_PROCESS_START": (
        "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY",
    ),
}

# Raw category column -> cleaned column name.
CATEGORY_COLUMNS: dict[str, str] = {
    "NAME_CONTRACT_TYPE": "contract_type",
    "CODE_GENDER": "gender",
    "NAME_TYPE_SUITE": "suite",
    "NAME_INCOME_TYPE": "income_type",
    "NAME_EDUCATION_TYPE": "education",
    "NAME_FAMILY_STATUS": "family_status",
    "NAME_HOUSING_TYPE": "housing",
    "OCCUPATION_TYPE": "occupation",
    "WEEKDAY_APPR_PROCESS_START": "weekday",
}

# Gender codes are recoded to words rather than lower-cased.
GENDER_WORDS = {"F": "female", "M": "male"}
NOT_INFORMED = "not_informed"

PAYMENT_METHODS = ("pix", "boleto", "card", "debit")


@dataclass(frozen=True)
class RiskPolicy:
    """Thresholds of the payment profile and the risk level."""

    high_late_pct: float = 30.0
    high_max_days_late: float = 30.0
    medium_late_pct: float = 10.0
    medium_avg_days_late: float = 5.0
    medium_max_days_late: float = 10.0
    low_delay_pct: float = 10.0
    moderate_delay_pct: float = 30.0
    top_priority_max_days_late: float = 30.0


@dataclass(frozen=True)
class ReminderPolicy:
    """Send window, instalment estimate bounds and contact slot ranges."""

    window_first_day: int = 1
    window_last_day: int = 7
    min_instalment: float = 50.0
    max_instalment: float = 20000.0
    # risk level -> (first day, number of days) for the hashed contact slot
    slot_ranges: dict = field(
        default_factory=lambda: {"high": (1, 3), "medium": (2, 4), "low": (3, 5)}
    )
    slot_default_day: int = 2


@dataclass(frozen=True)
class DecisionPolicy:
    """Thresholds of the history profile, base priority and final priority."""

    recurrent_late_pct: float = 30.0
    recurrent_avg_days_late: float = 5.0
    recurrent_max_days_late: float = 15.0
    irregular_late_pct: float = 10.0
    missing_days: int = 999
    high_priority_days: int = 1
    medium_high_days: int = 3
    medium_days: int = 5
    escalate_days: int = 2
    escalate_late_pct: float = 40.0


RISK = RiskPolicy()
REMINDER = ReminderPolicy()
DECISION = DecisionPolicy()
