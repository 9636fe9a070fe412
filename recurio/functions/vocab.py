"""Fixed vocabularies the rule texts are read with.

Every list is in natural order; a word's number is its 1-based position.
"""

# English weekday names, ISO numbering: monday = 1 ... sunday = 7.
WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# English three-letter month tokens: jan = 1 ... dec = 12.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Full English month names: january = 1 ... december = 12.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

# The seven frequency labels the upstream system issues.
FREQUENCY_LABELS = ("Daily", "Every other Week", "Monthly", "Quarterly",
                    "Every 6 Months", "Annually", "One-Time")

# Text pattern types, in the order the text classifier tests them (first match wins).
# Each regex is matched anywhere in the lower-cased text.
TEXT_PATTERNS = (
    ("every business day", "daily_business"),
    ("every day", "daily"),
    (r"every \d+ weeks", "biweekly"),
    ("first business day", "first_business"),
    ("last business day", "last_business"),
    (r"day \d+ of every", "monthly_fixed"),
    ("first of every", "monthly_first"),
)
UNKNOWN_PATTERN = "unknown"

# Regexes for the parts of a rule text, applied to the lower-cased text.
DAY_OF_MONTH_RE = r"day (\d+) of every"
EFFECTIVE_RE = r"effective (\d{2})-([a-z]{3})-(\d{2})"
EFFECTIVE_DATE_RE = r"effective (\d{2}-[a-z]{3}-\d{2})"
LONG_EFFECTIVE_RE = r"effective (\d{1,2}) ([a-z]+) (\d{4})"
UNTIL_RE = r"until (\d{2}-[a-z]{3}-\d{2})"
OCCURRENCES_RE = r"for (\d+) occurrences"
WEEKDAY_RE = r"on (\w+)"
WEEK_INTERVAL_RE = r"every (\d+) weeks"
LOOSE_DAY_RE = r"day (\d+)"
