"""DataFrame transformations that hold all of the library's market logic and take no file paths.

Signatures use two kinds of bar table. ``stored`` is a raw table that may contain duplicates, nulls
and invalid prices. ``bars`` has one row per symbol and date, with a positive close, as returned by
``cleaning.closing_bars`` and ``cleaning.full_bars``.
"""
