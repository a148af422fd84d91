"""Business constants and the default run date."""

from datetime import date

# The run date used when the caller provides none. No job reads the system clock, so every run is
# reproducible.
DEFAULT_RUN_DATE = date(2021, 4, 1)

# The sentinel end date of a version that is still open.
OPEN_END_DATE = date(2099, 12, 31)

# Exports can be lost, so a record missing from up to two consecutive exports counts as continuous.
MAX_EXPORT_STEP_DAYS = 3

# The country whose customers and vendors the warehouse covers.
HOME_MARKET = "VN"

# The customer code prefix that the visit planning system omits.
PLAN_CUSTOMER_PREFIX = "00"

# The assortment segments that have a dedicated flag column.
FLAGGED_SEGMENTS = ("COR", "REG", "STR", "EDR")
