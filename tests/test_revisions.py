import datetime as dt
from collections import Counter

from barwright.operators.revisions import point_in_time_view
from tests.comparing import collect_row_counts
from tests.markets import frame, make_bar_series


def test_point_in_time_view_returns_one_version_per_request_for_frequently_updated_bar(
    strained_spark,
):
    (bar,) = make_bar_series("A", [0.5])
    timestamps = [
        dt.datetime(2025, 1, 1) + dt.timedelta(minutes=offset) for offset in range(600)
    ]
    updates = [
        (n, timestamps[n], "upsert", *bar[:5], float(n), 1) for n in range(1, 600)
    ]
    requests = [
        (request_id, as_of, "A", None, None)
        for request_id, as_of in enumerate(timestamps)
    ]
    view_df = point_in_time_view(
        frame(strained_spark, "stock_bars", [bar]),
        frame(strained_spark, "bar_updates", updates),
        frame(strained_spark, "view_requests", requests),
    )
    assert collect_row_counts(view_df) == Counter(
        (n, bar[1], n or 0.5, n or None) for n in range(600)
    )
