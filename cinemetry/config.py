"""Fixed values of the movie-streaming and usage data model, stated once."""

from __future__ import annotations

import datetime as dt

# Genre names by genre_id 1..24, in id order.
GENRES = (
    "action", "adventure", "animation", "biography", "comedy", "crime",
    "documentary", "drama", "family", "fantasy", "film_noir", "history",
    "horror", "lifestyle", "musical", "mystery", "news", "reality_tv",
    "romance", "sci_fi", "sport", "thriller", "war", "western",
)

# Overlapping genre groups used by the churn features: group -> genre ids.
GENRE_GROUPS = {
    "action_adventure": (1, 2, 6, 20, 22),
    "family_friendly": (3, 9, 15),
    "docu_crime": (6, 7, 13),
    "drama_romance": (8, 19),
}

# Generation bands by inclusive age range (lowest, highest); None is open.
AGE_BANDS = (
    ("Silent Generation", 76, None),
    ("Boomer", 57, 75),
    ("Gen X", 41, 56),
    ("Millenials", 25, 40),
    ("Gen Z", 9, 24),
)

# Month of reference for churn features and labels (first day of the month).
ANCHOR_MONTH = dt.date(2020, 12, 1)

# Calendar covered by the sales history: 2019-01-01 .. 2020-12-31.
HISTORY_START = dt.date(2019, 1, 1)
HISTORY_MONTHS = 24

# Sales before this day share one partition of the month-partitioned fact.
PARTITION_FLOOR = dt.date(2019, 1, 1)
OLD_HISTORY_MONTH = dt.date(2018, 12, 1)

# Mean Earth radius (km) and the international mile (km).
EARTH_RADIUS_KM = 6371.0088
MILE_KM = 1.609344

# Default seed of the keyed random draws.
DEFAULT_SEED = 20201201
