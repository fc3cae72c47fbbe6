"""Default parameters of the ranking model.

Every operator takes these as keyword defaults, so a caller can change a
limit, weight or horizon without touching code.
"""

from __future__ import annotations

import datetime as dt

# Cut sizes of the discovery stages.
SHORTLIST_SIZE = 30  # channels kept before enrichment and scoring
BRIDGE_SIZE = 25  # best-scoring channel names looked up on the network
FINAL_SIZE = 15  # rows kept by the cross-source merge
CHANNEL_REPORT_SIZE = 20  # rows in the narrow channel leaderboard
AUTHOR_REPORT_SIZE = 15  # rows in the author leaderboard
RECENT_UPLOADS = 5  # newest uploads per channel used for activity features
SAMPLE_TITLES = 3  # titles kept in a channel's sample
AUTHOR_SAMPLE_TITLES = 2  # titles kept in an author's sample
PROFILE_RESULTS = 3  # profile-search results inspected per name
VIDEO_SEARCH_TOP_K = 15  # videos kept per topic query
PAGE_SEARCH_TOP_K = 10  # pages kept per post query

# Reference date for recency, and the publication cut-off of topic search.
AS_OF = dt.date(2026, 7, 1)
PUBLISHED_SINCE = dt.date(2024, 1, 1)

# Scoring horizons and thresholds.
RECENCY_HORIZON_DAYS = 60.0
CADENCE_HORIZON_DAYS = 30.0
ENGAGEMENT_LOW = 0.10
ENGAGEMENT_HIGH = 0.20

# Weights of the channel score, added in this order:
# frequency, recency, cadence, engagement.
SCORE_WEIGHTS = (0.25, 0.25, 0.20, 0.30)
# Bonus for having a profile link, and for having any post.
BONUS_WEIGHTS = (0.1, 0.1)

# Values used when a channel has no uploads, or fewer than two.
NO_UPLOAD_DAYS = 9999
NO_CADENCE_DAYS = 999.0

# URL shapes of the video platform and of the professional network.
CHANNEL_URL_PREFIX = "https://youtube.com/channel/"
PROFILE_MARKER = "prolink.example/in/"
POST_MARKER = "prolink.example/posts/"
PROFILE_PAGE_SITE = "prolink.example/in"
PROFILE_SITE = f"site:{PROFILE_PAGE_SITE}"
TOPIC_HINT = "fermentation food content"

# Characters that count as whitespace when names are normalised: the same
# set Python's str.strip() removes (ASCII controls 9-13 and 28-31, space,
# next line, no-break space, ogham space, the U+2000 block of spaces, line
# and paragraph separators, narrow no-break, medium mathematical and
# ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
