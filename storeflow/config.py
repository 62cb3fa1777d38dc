"""Business constants and default parameters.

Everything a deployment may want to change (brand, VAT rate, fallback cost,
document prefixes, pay policy) lives here and is passed to operators as a
parameter, never read from inside an operator.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Brand whose branches a posting run, stock report and transfer report cover.
DEFAULT_BRAND = "NORA"

# VAT: percentage used on sales invoice lines and its factor on totals.
VAT_PERCENT = 11
VAT_FACTOR = "1.11"

# Unit cost used when the cost layers cannot cover a demand.
FALLBACK_UNIT_COST = 999.12

# Staged lines priced at or below this are triggers or free gifts.
GIFT_PRICE_MAX = 1

# Default posting window (inclusive calendar dates).
DEFAULT_START_DATE = "2024-01-01"
DEFAULT_END_DATE = "2024-03-31"

# Currency whose rate is always 1.
BASE_CURRENCY = "IDR"

# Document statuses as the ERP stores them.
SO_HEAD_STATUS = 4
SO_LINE_STATUS = 3
DO_HEAD_STATUS = 3
DO_LINE_STATUS = 3
GD_HEAD_STATUS = 3
GD_LINE_STATUS = 1
INV_HEAD_STATUS = 3
INV_LINE_STATUS = 3
EXPENSE_STATUS = 3
PO_HEAD_STATUS = 4
PO_LINE_STATUS = 1
PT_HEAD_STATUS = 3
PT_LINE_STATUS = 1

# Size limits of one transfer document and of one promotion request.
TRANSFER_LINES_PER_DOC = 300
PROMOTIONS_PER_REQUEST = 100

# Active-catalog rule: creators whose products count from MIN_ID upwards.
CATALOG_CREATORS = ("import_bot", "merch02", "ops03")
CATALOG_MIN_ID = 77471
CATALOG_LONG_SKU = 11

# Default run dates of the spreadsheet imports.
PROMO_RUN_DATE = _dt.date(2024, 2, 10)
TRANSFER_RUN_DATE = _dt.date(2024, 4, 1)


@dataclass(frozen=True)
class NumberScheme:
    """A document numbering scheme: prefix + period digits + counter digits.

    ``period_format`` is a Spark datetime pattern applied to the document's
    period date; ``digits`` is the width of the zero-padded counter.
    """

    name: str
    prefix: str
    period_format: str
    digits: int

    @property
    def period_len(self) -> int:
        return len(self.period_format)


# Numbering schemes of the ERP documents, as the ERP stores them.
SCHEMES = {
    "so": NumberScheme("so", "TRSO", "yyMMdd", 4),
    "do": NumberScheme("do", "TRDO", "yyMM", 7),
    "gd": NumberScheme("gd", "TR", "yyyyMM", 7),
    "po": NumberScheme("po", "TRPO", "yyMM", 7),
    "pt": NumberScheme("pt", "TRPT", "yyMM", 7),
    "tgdv": NumberScheme("tgdv", "TRGDV", "yyMM", 4),
}


@dataclass(frozen=True)
class PayPolicy:
    """Shift hours and pay rates of one attendance policy.

    Times are ``HH:MM``; ``meal_from`` of None means no meal is ever paid.
    ``weekend_rule`` is ``worked``, ``flat`` or ``depot``.
    """

    department: str
    policy: str
    time_in: str
    time_out: str
    overtime_from: str
    meal_from: str | None
    meal: int
    late1: int
    late2: int
    late3: int
    weekend_rule: str
    weekend_flat: int = 0


# Department pay policies (department, policy, in, out, overtime from,
# meal from, meal, late tiers for >15/>30/>60 minutes, weekend rule).
DEFAULT_PAY_POLICIES = (
    PayPolicy("Office", "office", "08:30", "17:30", "18:30", "20:00", 15000, 25000, 35000, 50000, "worked"),
    PayPolicy("Office Warehouse", "office_warehouse", "09:30", "19:00", "20:00", "21:00", 17000, 25000, 35000, 50000, "worked"),
    PayPolicy("Finance", "finance", "08:30", "17:30", "18:30", "20:00", 15000, 25000, 35000, 50000, "flat", 250000),
    PayPolicy("Depot", "depot", "10:00", "18:00", "20:00", None, 0, 15000, 25000, 40000, "depot"),
    PayPolicy("Retail Warehouse", "retail_warehouse", "08:30", "17:30", "18:30", "20:00", 17000, 25000, 35000, 50000, "worked"),
)

# Job titles that earn no overtime and pay no late deduction.
DEFAULT_EXEMPT_TITLES = ("security guard", "manager")

# Overtime pay: base amount, step amount and step length in minutes.
OVERTIME_BASE = 20000
OVERTIME_STEP = 10000
OVERTIME_STEP_MIN = 30

# Depot weekend rule: Saturday pays from 15:00 capped at 60,000, Sunday from 18:00.
DEPOT_SATURDAY_FROM = "15:00"
DEPOT_SATURDAY_CAP = 60000
DEPOT_SUNDAY_FROM = "18:00"

# Arrivals at or after this time of day are not charged as late.
LATE_CUTOFF = "12:00"

# Indonesian day names, Monday to Sunday.
DAY_NAMES_ID = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")

# Indonesian weekday names as typed in promotion sheets, Monday to Sunday,
# and the English names the POS expects.
WEEKDAYS_ID = ("senin", "selasa", "rabu", "kamis", "jumat", "sabtu", "minggu")
WEEKDAYS_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


@dataclass(frozen=True)
class ScheduleRules:
    """The older, schedule-driven attendance rule set.

    A row is priced only when its lower-cased shift contains one of
    ``shift_fragments`` (site-specific shift names can be added); its own
    list of exempt job titles applies.
    """

    # Shift-name fragments that select rows for the schedule-driven rules.
    shift_fragments: tuple = ("dayoff", "rs", "r")
    # Job titles the schedule-driven rules exempt.
    exempt_titles: tuple = (
        "direktur", "manager", "marketing manager", "sales marketing", "e-commerce operation",
        "e-commerce specialist",
    )
    meal_from: str = "20:00"
    meal: int = 15000
    meal_retail_warehouse: int = 17000
    late_tiers: tuple = (15000, 25000, 40000)
    overtime_offset_min: int = 60
