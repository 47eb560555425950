"""Structured Streaming jobs that maintain tables incrementally.

Duplicates and late rows can arrive after any delay, and no row may be dropped, so watermarks do not
apply. Without a watermark, a state store grows without bound, so these jobs keep their state in
sorted tables instead. Each micro-batch writes only changed rows and reads only around its own time
ranges and keys, so its cost does not grow with the history.
"""
