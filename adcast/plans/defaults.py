"""Default parameters of the scheduled jobs."""

import datetime as dt

# The "today" of catalog refreshes and delivery audits.
AS_OF = dt.date(2024, 3, 31)
# Earliest day a catalog refresh reads.
MIN_DATE = dt.date(2022, 1, 1)
# The "now" of sheet uploads.
SHEET_AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)
# Days ahead of its start a line item may be uploaded.
LEAD_DAYS = 1000
LEGACY_LEAD_DAYS = 3

# Codes removed from names when deriving short names, before the month codes.
STOP_CODES = ("VD",)

# The network whose ad units the sheets may target.
NETWORK = "Red Aurora"
# Prefix of every generated line-item name.
MEDIA = "NET"
# Link to an order on the ad server.
ORDER_URL = "https://adserver.example/orders/{id}"
LINE_ITEM_URL = "https://adserver.example/line_items/{id}"
