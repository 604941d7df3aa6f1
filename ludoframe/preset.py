"""Domain constants of the catalogue pipeline.

Every operator takes these as parameters; this module only holds the values the
catalogue uses, so a different catalogue can pass its own.
"""

from __future__ import annotations

# Delimiter of the packed list columns of the stage tables.
SEP = "|,|"

# Text that stands for an empty packed list.
NA_TOKEN = "<NA>"

# Text of an unranked item's overall rank.
NOT_RANKED = "Not Ranked"

# Item pages are this prefix followed by the item id (games and expansions alike).
ITEM_URL_PREFIX = "https://catalogue.example.org/boardgame/"

# Calendar days of the catalogue are days in this zone.
BUSINESS_TZ = "Australia/Sydney"

# The six link kinds shredded into packed lists, in stage column order.
LINK_KINDS = ("category", "mechanic", "family", "designer", "publisher", "artist")

# Labels dropped from each bridge (exact, case-sensitive); "(Public Domain)" is kept for
# publishers on purpose.
DENIED_LABELS = {
    "category": ("<NA>",),
    "mechanic": ("<NA>",),
    "family": ("<NA>",),
    "artist": ("<NA>", "(Uncredited)"),
    "publisher": ("<NA>", "(Uncredited)"),
    "designer": ("<NA>", "(Uncredited)", "(Public Domain)", "(Reader Contribution)"),
}

# Item type recode: the stage's expansion type and its model name.
EXPANSION_STAGE_TYPE = "boardgameexpansion"
EXPANSION_TYPE = "expansion"
ITEM_TYPES = ("boardgame", "expansion")

# Complexity bands: strict upper edges, then the last band up to and including 5.
COMPLEXITY_BANDS = ((2.0, "Light"), (3.0, "Medium light"), (4.0, "Medium heavy"))
COMPLEXITY_TOP = (5.0, "Heavy")
COMPLEXITY_LABELS = ("Light", "Medium light", "Medium heavy", "Heavy")

# Poll options, and the vote count a player-count group needs before it has a winner.
POLL_OPTIONS = ("Best", "Recommended", "Not Recommended")
POLL_QUORUM = 5
OPEN_ENDED_SUFFIX = "+"

# Rating ranges checked on the item snapshot (bounds included).
RATING_RANGE = (1.0, 10.0)
COMPLEXITY_RANGE = (1.0, 5.0)

# Calendar dimension bounds.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"

# Ids per catalogue request.
REQUEST_BATCH_SIZE = 900

# Anchor text of the id-dump download link on the export page.
DOWNLOAD_LABEL = "Click to Download"

# Family label prefix that marks crowdfunded items.
CROWDFUNDING_PREFIX = "Crowdfunding"
