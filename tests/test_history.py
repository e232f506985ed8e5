"""Driver terminals over time, and trips that find the terminal of their day."""

import datetime as dt
import tempfile

from haulkpi.plans import history
from tests.helpers import make_tables, ts


def test_trips_count_for_the_terminal_their_driver_belonged_to(spark):
    def copy(terminals):
        return make_tables(spark, drivers=[{"driver_id": i, "home_terminal": c, "last_name": c} for i, c in terminals]).drivers

    # made up for the test: 1 moves, 2 leaves and comes back, 3 is new, 4 never changes, 5 has no terminal at first
    copies = [copy([(1, "A"), (2, "B"), (4, "D"), (5, None), (None, "X")]), copy([(1, "C"), (4, "D"), (5, None)]),
              copy([(1, "C"), (2, "B"), (3, "A"), (4, "D"), (5, "E"), (5, "A")])]
    since = [dt.datetime(y, 1, 1) for y in (2022, 2023, 2024)]
    stored = history.store_driver_history(list(zip(since, copies)), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/drivers")
    a, b, c = since
    assert sorted(map(tuple, stored.collect()), key=str) == sorted([
        (None, "Unknown", None, None), (1, "A", a, b), (1, "C", b, None), (2, "B", a, b), (2, "B", c, None), (3, "A", c, None),
        (4, "D", a, None), (5, None, a, c), (5, "E", c, None)], key=str)

    trips = [(1, 1, "2022-12-31 23:59", 5.0), (1, 1, "2022-12-31 23:59", 5.0), (2, 1, "2023-01-01 00:00", None), (3, 2, "2023-06-01", 1.0),
             (4, 2, "2024-06-01", 1.0), (5, 3, "2022-06-01", 1.0), (6, 4, "2021-12-31", 1.0), (7, None, "2022-06-01", 1.0),
             (8, 4, None, 1.0), (9, 99, "2022-06-02", 1.0), (10, 5, "2022-06-01", 2.0), (11, 3, "2024-06-01", 1.0)]
    t = make_tables(spark, trips=[{"trip_id": i, "load_id": 1, "driver_id": d, "dispatch_date": day and ts(day), "actual_distance_miles": m}
                                  for i, d, day, m in trips])
    got = history.terminal_performance_monthly(t, stored).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("A", 2022, 12, 1, 1, 5.0), ("C", 2023, 1, 1, 1, 0.0), ("Unknown", 2023, 6, 1, 1, 1.0), ("B", 2024, 6, 1, 1, 1.0),
        ("A", 2024, 6, 1, 1, 1.0), ("Unknown", 2022, 6, 3, 2, 3.0), ("Unknown", 2021, 12, 1, 1, 1.0),
        ("Unknown", None, None, 1, 1, 1.0), (None, 2022, 6, 1, 1, 2.0)], key=str)
