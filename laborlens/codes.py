"""Fixed code tables used by the pipelines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wage-area allow-list of the original study: the 50 states, DC and Puerto
# Rico, except Maine (23), New Hampshire (33) and South Dakota (46).
LEGACY_WAGE_STATES = (
    "01", "02", "04", "05", "06", "08", "09", "10", "11", "12",
    "13", "15", "16", "17", "18", "19", "20", "21", "22", "24",
    "25", "26", "27", "28", "29", "30", "31", "32", "34", "35",
    "36", "37", "38", "39", "40", "41", "42", "44", "45", "47",
    "48", "49", "50", "51", "53", "54", "55", "56", "72",
)

# The three state codes the legacy allow-list leaves out.
LEGACY_EXCLUDED_STATES = ("23", "33", "46")

# Employment status (ESR) labels of the person survey.
STATUS_LABELS = {
    0: "N/A",
    1: "Civilian: At Work",
    2: "Civilian: Has Job, Not Working",
    3: "Unemployed",
    4: "Armed Forces: At Work",
    5: "Armed Forces: Not at Work",
    6: "Not in Labor Force",
}

# Consumer-price categories tracked by the inflation tables, with the column
# name each gets in the wide table.
PRICE_CATEGORIES = {
    "All items": "all_items",
    "All items less food and energy": "all_items_less_food_and_energy",
    "Food": "food",
    "Energy": "energy",
    "Shelter": "shelter",
    "Medical care services": "medical_care_services",
    "Transportation services": "transportation_services",
}

# Cost-index series holding wage and salary growth for all civilian workers.
WAGE_SERIES_ID = "CIU1010000000000A"


def status_label(esr: Column | str) -> Column:
    """Employment-status label for an ESR code; NULL for other codes."""
    c = F.col(esr) if isinstance(esr, str) else esr
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr
