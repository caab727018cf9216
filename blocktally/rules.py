"""Business rules for the two daily reports, used as defaults throughout the library."""

from datetime import date, timedelta

# Reports are scheduled daily at 08:00 UTC starting on this date, with a one-day lookback.
REPORT_HOUR = 8
FIRST_REPORT_DATE = date(2022, 10, 20)
LOOKBACK = timedelta(days=1)

# The leaderboard lists up to 20 builders with more than 10 blocks, then a remainder row.
BLOCK_THRESHOLD = 10
LEADERBOARD_SIZE = 20
REMAINDER_LABEL = "others"

# The share report lists 10 organisations.
ORG_REPORT_SIZE = 10

# Report identifiers used in the outbox and run log, and the title line of each report's messages.
LEADERBOARD = "builder_leaderboard"
ORG_SHARE = "org_share"
TITLES = {
    LEADERBOARD: "Builders submitting to the relay, past 24 hours",
    ORG_SHARE: "Builder orgs submitting to the relay, past 24h",
}
