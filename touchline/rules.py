"""Business rules shared across jobs."""

from touchline.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS

# Countries whose clicks are eligible for attribution, and the local time zone used for each country's users.
COUNTRIES = ("GB", "US")
TIME_ZONES = {"GB": "Europe/London", "US": "America/New_York"}

# Gateway paths whose responses count as a registration.
VERIFY_CODE_PATH = "/v1/api/common/validSmsCode"
THIRD_PARTY_PATH = "/v1/api/common/verifyThirdAccount"
SEND_CODE_PATH = "/v1/api/common/sendSmsV3"
REGISTRATION_PATHS = (VERIFY_CODE_PATH, THIRD_PARTY_PATH, SEND_CODE_PATH)

# Pairing window: how long a click or registration remains eligible for a match.
WAIT_MS = 20 * MINUTE_MS

# A click-to-registration lag below this threshold is too short to be human.
INSTANT_THRESHOLD_MS = 10 * SECOND_MS

# Lookback window for last-click and multi-touch attribution.
LOOKBACK_MS = 7 * DAY_MS

# Maximum skew between event time and arrival time, in either direction, that event-time jobs accept.
CLOCK_TOLERANCE_MS = HOUR_MS

# Sentinel id that a device sends when the user opts out of sharing the real one.
WITHHELD_DEVICE = "00000000-0000-0000-0000-000000000000"

# Placeholder ids that do not identify a device, compared after trimming and lowercasing.
PLACEHOLDER_DEVICES = ("", "unknown", WITHHELD_DEVICE)

# A device id with more users than this is treated as a placeholder rather than a shared device.
MAX_USERS_PER_DEVICE = 20

# Number of clicks from one device within a short period that counts as click flooding.
FLOOD_CLICK_THRESHOLD = 10

# Default for a channel or campaign that is missing from the catalogue.
UNKNOWN = "unknown"
