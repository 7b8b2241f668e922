"""Hand-computed cases at boundaries where rounding or loose matching would give another answer."""

import pytest

from marketlens.functions import parse_date
from marketlens.operators import diagnostics, quality, reports


def test_concentration_stops_exactly_at_the_share(spark):
    rows = [("2024-01", "a", 0.7), ("2024-01", "b", 0.1), ("2024-01", "c", 0.1), ("2024-01", "d", 0.1)]
    dealer = spark.createDataFrame(rows, "month_key string, dealer_id string, revenue_eur double")
    got = diagnostics.value_concentration(dealer).collect()
    assert [(r.rank, r.dealer_id, r.cumulative_revenue_eur, r.cumulative_share) for r in got] == [(1, "a", 0.7, 0.7), (2, "b", 0.8, 0.8)]
    listing = dealer.withColumnRenamed("dealer_id", "listing_id")
    assert [r.listing_id for r in diagnostics.listing_value_concentration(listing).collect()] == ["a", "b"]


def test_changes_that_cancel_out_have_no_shares(spark):
    rows = [("2024-01", "x", 1.0), ("2024-01", "y", 1.0), ("2024-01", "z", 1.0),
            ("2024-02", "x", 1.1), ("2024-02", "y", 1.2), ("2024-02", "z", 0.7)]
    streams = spark.createDataFrame(rows, "month_key string, revenue_stream string, revenue_eur double")
    got = diagnostics.change_contribution(streams).collect()
    assert [(r.revenue_stream, r.change, r.total_change, r.share_of_change) for r in got] == [
        ("x", 0.1, 0.0, None), ("y", 0.2, 0.0, None), ("z", -0.3, 0.0, None)]


@pytest.mark.parametrize("text", ["2024-01-05\n", "\n2024-01-05", "2024-01-05 "])
def test_a_date_has_nothing_around_it(spark, text):
    assert spark.createDataFrame([(text,)], "d string").select(parse_date("d")).first()[0] is None


def test_an_empty_id_is_an_orphan_even_if_the_parent_has_one(spark):
    searches = spark.createDataFrame([("s1",), ("",)], "search_id string")
    contacts = spark.createDataFrame([("s1",), ("",), (None,), ("s2",)], "search_id string")
    got = quality.orphan_contacts(contacts, searches).first()
    assert (got.rows_checked, got.violations) == (4, 3)


def test_lead_channels(spark):
    contacts = spark.createDataFrame(
        [("c1", "phone"), ("c1", "phone"), ("c2", "phone"), ("c3", "utm_source=x"), ("c4", None), ("", "chat")],
        "contact_id string, lead_channel string")
    sales = spark.createDataFrame([("c1",), ("c1",), ("c4",), ("",), (None,), ("c9",)], "contact_id string")
    got = [tuple(r) for r in diagnostics.lead_channel_effect(contacts, sales).collect()]
    assert got == [("chat", 1, 0, 0.0), ("other", 1, 0, 0.0), ("phone", 2, 2, 1.0)]


def test_revenue_per_active_listing(spark):
    dealers = spark.createDataFrame([("d1", "low"), ("d2", "low"), ("d3", None)], "dealer_id string, dealer_tier string")
    revenue = spark.sql("""SELECT * FROM VALUES
        ('d1', DATE'2024-01-05', 'fee', 10.1D), ('d2', DATE'2024-01-31', 'fee', -0.2D), ('d1', DATE'2024-01-09', NULL, 3.0D),
        ('d3', DATE'2024-01-05', 'fee', NULL), ('dx', DATE'2024-01-05', 'fee', 7.0D), (NULL, DATE'2024-01-05', 'fee', 7.0D),
        ('d1', NULL, 'fee', 7.0D) AS t(dealer_id, revenue_date, revenue_stream, amount_eur)""")
    active = spark.createDataFrame([("2024-01", "d1", 1), ("2024-01", "d2", 2), ("2024-02", "d1", 5)],
                                   "month_key string, dealer_id string, active_listings long")
    got = [tuple(r) for r in diagnostics.monetisation_per_listing_month(dealers, revenue, active).collect()]
    assert got == [("2024-01", "low", None, 3.0, 3, 1.0), ("2024-01", "low", "fee", 9.9, 3, 9.9 / 3),
                   ("2024-01", "unknown", "fee", 0.0, 0, 0.0)]


def test_dealers_by_value_and_risk(spark):
    dealers = spark.createDataFrame([("a", "low"), ("b", None), ("c", "mid"), ("d", "mid")], "dealer_id string, dealer_tier string")
    revenue = spark.sql("""SELECT * FROM VALUES
        ('a', DATE'2024-01-01', 0.1D), ('a', DATE'2024-12-31', 0.2D), ('a', DATE'2023-12-31', 0.6D), ('a', DATE'2025-01-01', 9.0D),
        ('b', DATE'2023-01-01', 5.0D), ('b', DATE'2022-12-31', 9.0D), ('c', DATE'2024-06-01', 0.3D), ('c', NULL, 9.0D),
        ('x', DATE'2024-06-01', 9.0D), (NULL, DATE'2024-06-01', 9.0D) AS t(dealer_id, revenue_date, amount_eur)""")
    got = [tuple(r) for r in diagnostics.dealer_value_risk(dealers, revenue, "2024-12").collect()]
    assert got == [("a", "low", 0.3, 0.6, -0.3, -0.5, 1, 2), ("c", "mid", 0.3, 0.0, 0.3, None, 2, 4),
                   ("b", None, 0.0, 5.0, -5.0, -1.0, 3, 1), ("d", "mid", 0.0, 0.0, 0.0, None, 4, 3)]


def test_key_profile_tells_copies_from_versions(spark):
    rows = [("a", "x", None), ("a", "x", None), ("a", None, "x"), ("b", "x", "y"), ("b", "x", "y"), (None, "", ""), (None, None, ""), ("c", "x", "y")]
    got = quality.key_counts(spark.createDataFrame(rows, "k string, p string, q string"), "k", "t").first()
    # a: two copies and another version; b: a copy; the missing key: two versions
    assert tuple(got) == ("t", 8, 4, 3, 4, 2, 2)


def test_revenue_pivot_has_a_column_for_each_stream(spark, monkeypatch):
    rows = [("2024-02", "fee", 2.0), ("2024-01", "fee", 1.1), ("2024-01", "Fee", 0.5), ("2024-02", " ", -3.0), (None, "fee", 9.0), ("2024-01", None, 9.0)]
    streams = spark.createDataFrame(rows, "month_key string, revenue_stream string, revenue_eur double")
    got = reports.revenue_pivot(streams)
    assert got.columns == ["month_key", "(blank)", "Fee", "fee #2"]
    assert [tuple(r) for r in got.collect()] == [("2024-01", 0.0, 0.5, 1.1), ("2024-02", -3.0, 0.0, 2.0)]
    chosen = reports.revenue_pivot(streams, streams_order=["fee"])
    assert [tuple(r) for r in chosen.collect()] == [("2024-01", 1.1), ("2024-02", 2.0)]
    monkeypatch.setattr(reports, "MOST_STREAMS", 2)
    with pytest.raises(ValueError, match="streams_order"):
        reports.revenue_pivot(streams)
