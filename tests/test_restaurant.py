"""Sales, profiles and comments on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from test_jobs import rows

from tablewise.plans import feedback, members, sales
from tablewise.sources import schemas, store

DAY = dt.date
MENU = [(1, "Sushi", 10), (2, "Curry", 15), (3, "Tea", None)]


def test_monthly_sales_at_every_level(spark):
    bought = [
        ("A", DAY(2021, 1, 5), 1), ("A", DAY(2021, 1, 5), 1), ("B", DAY(2021, 1, 6), 2), (None, DAY(2021, 1, 7), 3),
        ("A", DAY(2021, 2, 1), 1), ("GUEST", DAY(2021, 4, 1), 1), ("GUEST", DAY(2021, 4, 2), 1),
        ("A", None, 1), ("A", DAY(2021, 1, 1), 9), ("A", DAY(2021, 1, 1), None),
    ]
    table, menu = spark.createDataFrame(bought, schemas.PURCHASES), spark.createDataFrame(MENU, schemas.MENU)
    month = lambda n: DAY(2021, n, 1)
    assert rows(sales.monthly_menu_sales(table, menu)) == dict.fromkeys(
        [
            ("product", month(1), 1, "Sushi", 2, 20, 1, None),
            ("product", month(1), 2, "Curry", 1, 15, 1, None),
            ("product", month(1), 3, "Tea", 1, 0, 0, None),
            ("product", month(2), 1, "Sushi", 1, 10, 1, -10),
            ("product", month(4), 1, "Sushi", 2, 20, 1, None),  # none were sold in March
            ("month", month(1), None, None, 4, 35, 2, None),
            ("month", month(2), None, None, 1, 10, 1, -25),
            ("month", month(4), None, None, 2, 20, 1, None),
            ("all", None, None, None, 7, 65, 3, None),
        ],
        1,
    )
    assert sales.monthly_menu_sales(table.limit(0), menu).count() == 0


def test_monthly_sales_move_each_buyer_once_a_product(spark, capsys):
    table, menu = spark.createDataFrame([("A", DAY(2021, 1, 5), 1)], schemas.PURCHASES), spark.createDataFrame(MENU, schemas.MENU)
    sales.monthly_menu_sales(table, menu).explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert any("customer_id" in line for line in moved)
    assert not any("customer_id" in line and "level" in line for line in moved)


def test_profiles_and_quarantine_are_stored_together(spark, tmp_path):
    root, home = str(tmp_path / "source"), str(tmp_path / "store")
    bought = [
        ("A", DAY(2021, 1, 5), 2), ("A", DAY(2021, 1, 5), 1), ("A", DAY(2021, 1, 1), 1), ("A", DAY(2021, 1, 9), 2),
        ("GUEST", DAY(2021, 1, 9), 3), ("A", None, 1), (None, DAY(2021, 1, 1), 1), ("B", DAY(2021, 1, 1), 9), ("B", DAY(2021, 1, 1), None),
    ]

    def load(purchases):
        tables = {"purchases": purchases, "menu": MENU, "members": [("C", DAY(2021, 3, 1)), ("C", DAY(2021, 2, 1)), ("A", None)]}
        for name, data in tables.items():
            spark.createDataFrame(data, schemas.RAW_TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        return members.refresh_loyalty_profiles(spark, root, home)

    c = ("C", DAY(2021, 2, 1), None, None, 0, 0, 0, 0, None)
    assert rows(load(bought)) == {
        ("A", None, DAY(2021, 1, 1), DAY(2021, 1, 9), 3, 4, 50, 700, 1): 1,  # twice each: the lower id is the favourite
        ("GUEST", None, DAY(2021, 1, 9), DAY(2021, 1, 9), 1, 1, 0, 0, 3): 1,
        c: 1,
    }
    stored = lambda member: store.read_stored(spark, members.PROFILES, root, home, member)
    assert rows(stored("quarantine")) == dict.fromkeys(bought[5:], 1)
    load([("B", None, 1)])
    assert rows(stored("quarantine")) == {("B", None, 1): 1}
    assert rows(stored("profiles")) == {c: 1, ("A", None, None, None, 0, 0, 0, 0, None): 1}


def test_days_before_and_after_joining(spark):
    bought = [
        ("A", DAY(2021, 1, 1), 1), ("A", DAY(2021, 1, 9), 1), ("A", DAY(2021, 1, 9), 2), ("A", DAY(2021, 1, 10), 2),
        ("A", DAY(2021, 1, 19), 9), ("A", DAY(2021, 1, 20), 1), ("GUEST", DAY(2021, 3, 1), 1), ("A", None, 1),
    ]
    # A's days are 1 to 20 January; C never bought; D's days end after the last purchase; E's date is unknown.
    joined = [("A", DAY(2021, 1, 11)), ("A", DAY(2021, 2, 11)), ("C", DAY(2021, 1, 31)), ("D", DAY(2021, 2, 21)), ("E", None)]
    args = [(joined, schemas.MEMBERS), (bought, schemas.PURCHASES), (MENU, schemas.MENU)]
    assert rows(members.joining_effect(*(spark.createDataFrame(*a) for a in args), days=10)) == {
        (DAY(2021, 1, 1), 2, 3, 2, 50, 10): 1
    }


def test_words_of_complaints(spark):
    given = [
        (1, "COLD cold pizza, it's cold"), (2, "Kältë! l’été 2x"), (2, ""), (5, "pizza 'good'"), (4, "it's good"),
        (3, None), (0, "cold"), (None, "cold"), (4, "\U0001f355"),
    ]
    table = spark.createDataFrame([(k, r, c) for k, (r, c) in enumerate(given)], schemas.RATINGS)
    assert rows(feedback.complaint_words(table)) == dict.fromkeys([(w, 1, 0, None) for w in ("cold", "kältë", "l’été", "x")], 1)
    # One in three low comments is more than one in four others.
    more = feedback.complaint_words(table.unionAll(table.where("order_id = 8")))
    assert {r.word: round(r.lift, 9) for r in more.where("lift is not null").collect()} == {"pizza": 1.333333333, "it's": 1.333333333}
    assert {r.word for r in feedback.complaint_words(table.where("rating < 3")).collect()} == {
        "cold", "pizza", "it's", "kältë", "l’été", "x"
    }
    assert feedback.complaint_words(table.where("rating > 2")).count() == 0


def test_comment_lengths(spark):
    given = [(5, " é\U0001f355 "), (5, "ab"), (5, "abc"), (5, "  \t"), (None, None), (9, "x" * 3000)]
    table = spark.createDataFrame([(1, r, c) for r, c in given], schemas.RATINGS)
    assert rows(feedback.comment_length_by_rating(table)) == {
        (5, 4, 3, 3.0, 4): 1, (None, 1, 0, None, None): 1, (9, 1, 1, 3000.0, 3000): 1
    }
