"""The funnel mart equals a brute-force evaluation of its rules on random small feeds
(all rows are generated for the test)."""

import datetime as dt
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.reporting import reporting_layer
from marketlens.operators.typed import typed_layer
from tests.feeds import feeds

DATES = ["2024-01-05", "2024-01-30", "2024-02-01", "2024-02-29", "2024-03-10", "2023-02-30", "", None, "n/a"]
USERS = ["u0", "u1", "u2", "u9", "", None]
LISTINGS = ["l0", "l1", "l2", "l9", "", None]


def month(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text).strftime("%Y-%m")
    except ValueError:
        return None


user_rows = st.lists(st.fixed_dictionaries({
    "user_id": st.sampled_from(["u0", "u1", "u2"]),
    "geo": st.sampled_from(["XA", "XB", " ", None]),
    "device": st.sampled_from(["mobile", "desktop"]),
    "user_type": st.sampled_from(["private", "dealer", None]),
}), max_size=5)
listing_rows = st.lists(st.fixed_dictionaries({
    "listing_id": st.sampled_from(["l0", "l1", "l2"]),
    "seller_type": st.sampled_from(["dealer", "private", None]),
    "dealer_id": st.sampled_from(["d0", "d1", "", None]),
}), max_size=5)
dealer_rows = st.just([{"dealer_id": "d0", "dealer_tier": "small"}, {"dealer_id": "d1", "dealer_tier": None}])


def events(date_key):
    return st.lists(st.fixed_dictionaries({
        date_key: st.sampled_from(DATES), "user_id": st.sampled_from(USERS), "lid": st.sampled_from(LISTINGS),
    }), max_size=12)


def brute_force(users, listings, dealers, searches, contacts, sales):
    tiers = {d["dealer_id"]: d["dealer_tier"] for d in dealers}
    cells = defaultdict(lambda: [0, 0, 0])
    for stage, rows, date_key in ((0, searches, "search_date"), (1, contacts, "contact_date"), (2, sales, "sale_date")):
        for r in rows:
            m = month(r[date_key])
            us = [u for u in users if r["user_id"] is not None and u["user_id"] == r["user_id"]] or [None]
            ls = [lst for lst in listings if r["lid"] is not None and lst["listing_id"] == r["lid"]] or [None]
            for u in us:
                for lst in ls:
                    dealer = (lst["dealer_id"] or None) if lst else None
                    tier = tiers.get(dealer) if dealer is not None else None
                    key = (m, u and u["geo"], u and u["device"], u and u["user_type"],
                           lst and lst["seller_type"], tier if tier is not None else "unknown")
                    cells[key][stage] += 1
    out = {}
    for key, (s, c, x) in cells.items():
        if s == 0:
            continue
        if any(k is None for k in key):
            c, x = 0, 0
        out[key] = (s, c, x)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(users=user_rows, listings=listing_rows, dealers=dealer_rows,
       searches=events("search_date"), contacts=events("contact_date"), sales=events("sale_date"))
def test_funnel_equals_brute_force(spark, users, listings, dealers, searches, contacts, sales):
    raw = feeds(
        spark, users=users, listings=listings, dealers=dealers,
        searches=[{"search_id": f"s{i}", "search_date": r["search_date"], "user_id": r["user_id"],
                   "primary_viewed_listing_id": r["lid"]} for i, r in enumerate(searches)],
        contacts=[{"contact_id": f"c{i}", "contact_date": r["contact_date"], "user_id": r["user_id"],
                   "listing_id": r["lid"]} for i, r in enumerate(contacts)],
        sales=[{"sale_id": f"x{i}", "sale_date": r["sale_date"], "user_id": r["user_id"], "listing_id": r["lid"]}
               for i, r in enumerate(sales)],
    )
    got = {tuple(r[:6]): (r.searches, r.contacts, r.sales)
           for r in reporting_layer(typed_layer(raw, dt.date(2025, 1, 31))).agg_funnel_month.collect()}
    assert got == brute_force(users, listings, dealers, searches, contacts, sales)
