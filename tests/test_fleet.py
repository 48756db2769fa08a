"""Fleet planning on hand-worked runs."""

from __future__ import annotations

import datetime as dt

from test_jobs import rows

from tablewise.plans import couriers, fleet, orders
from tablewise.plans.cleaning import clean_deliveries
from tablewise.sources import schemas

AT = dt.datetime


def runs(spark, *given):
    """(order, courier, pickup, distance, duration) as raw courier rows; delivered unless a reason follows."""
    return spark.createDataFrame([(*r[:5], r[5] if len(r) > 5 else None) for r in given], schemas.RUNNER_ORDERS)


def test_most_runs_on_the_road_at_once(spark):
    table = runs(
        spark,
        (1, 1, "2021-05-01 10:50:00", "1km", "20"),
        (2, 2, "2021-05-01 10:55:00", "1km", "15 mins"),  # both end at 11:10
        (3, 3, "2021-05-01 11:09:59", "1km", "1"),  # three at once, two of them from the hour before
        (4, 3, "2021-05-01 11:10:00", "1km", "1"),  # the first two have just ended
        (5, None, "2021-05-01 23:59:59", "1km", "61"),
        (5, None, "2021-05-01 23:59:59", "1km", "61"),
        (6, 1, "2021-05-02 01:00:59", "1km", "5"),  # the two of midnight have just ended
        (7, 1, "2021-05-02 03:00:00", "1km", "0"),
        (8, 1, "2021-05-02 03:00:00", "1km", "9", "Customer Cancellation"),
        (9, 1, "null", "1km", "9"),
    )
    assert rows(fleet.deliveries_under_way(table)) == {
        (AT(2021, 5, 1, 10), 2, 2): 1,
        (AT(2021, 5, 1, 11), 2, 3): 1,
        (AT(2021, 5, 1, 23), 2, 2): 1,
        (AT(2021, 5, 2, 1), 1, 1): 1,
    }
    loads = {(r.runner_id, r.hour_start): (r.runs, str(r.km)) for r in fleet.courier_hourly_load(table).collect()}
    assert loads[None, AT(2021, 5, 1, 23)] == (2, "2.00") and loads[1, AT(2021, 5, 2, 3)] == (1, "1.00")
    assert sum(n for n, _ in loads.values()) == 8


def test_speed_trend_is_the_change_in_thirty_days(spark):
    day = lambda n: f"{dt.date(2021, 1, 1) + dt.timedelta(days=n)} 12:00:00"
    table = runs(
        spark,
        *[(k, 1, day(15 * k), str(10 + k), "60") for k in range(5)],  # 1 km/h more every 15 days
        *[(k, 2, day(k), "7km", "11") for k in range(50)],  # the same speed throughout
        *[(k, 3, day(0), str(k + 1), "10") for k in range(3)],  # all at one time
        (1, 4, day(0), "0", "10"),
        (1, None, day(0), "5", "10"),
    )
    assert rows(fleet.courier_speed_trend(table)) == {(1, 5, 2.0): 1, (2, 50, 0.0): 1, (3, 3, None): 1}


def test_weeks_start_on_sunday_and_every_year_anew(spark):
    days = ["2020-12-31", "2021-01-01", "2021-01-02", "2021-01-03", "2021-01-09", "2021-01-10", "2023-01-01", "2000-12-31"]
    table = spark.createDataFrame([(k, dt.date.fromisoformat(d)) for k, d in enumerate(days)] + [(99, None)], schemas.RUNNERS)
    assert rows(fleet.signups_by_calendar_week(table)) == {
        (2020, 52, 1): 1, (2021, 0, 2): 1, (2021, 1, 2): 1, (2021, 2, 1): 1, (2023, 1, 1): 1, (2000, 53, 1): 1, (None, None, 1): 1,
    }


def test_low_ratings_with_their_delivered_runs(spark):
    table = runs(spark, (1, 7, "null", "2.5 km", "9 mins"), (1, 8, "null", "3", "9"), (2, 7, "null", "3", "9", "cancelled"))
    ratings = spark.createDataFrame([(1, 1, " Cold! "), (1, 3, "ok"), (2, 1, None), (3, 2, None), (1, 0, None)], schemas.RATINGS)
    got = couriers.low_rating_alerts(ratings, clean_deliveries(table)).collect()
    assert sorted((r.runner_id, r.rating, r.comments, str(r.distance), r.duration) for r in got) == [
        (7, 1, " Cold! ", "2.50", 9), (8, 1, " Cold! ", "3.00", 9)
    ]


def test_sessions_split_after_more_than_an_hour(spark):
    at = lambda minute: AT(2021, 1, 1, 10) + dt.timedelta(minutes=minute)
    given = [(1, 5, at(0)), (1, 5, at(0)), (1, None, at(-30)), (2, 5, at(30)), (3, 5, at(91)), (4, 6, None), (1, 6, at(2)), (5, 5, None)]
    table = spark.createDataFrame([(o, c, 1, None, None, t) for o, c, t in given], schemas.CUSTOMER_ORDERS)
    assert rows(orders.order_sessions(orders.timed_orders(table))) == {
        # Order 1 began half an hour earlier, in a row without a customer.
        (5, at(-30), at(30), 2, 3): 1,
        (5, at(91), at(91), 1, 1): 1,
        (6, at(-30), at(-30), 1, 1): 1,
    }
