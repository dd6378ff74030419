"""Nearest sellers against all pairs, and city names against a plain search over all spellings."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cartwright.operators import places
from cartwright.plans import marketplace as mp
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nearest_sellers_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(mp.nearest_sellers(spark, tables_dir), tables_dir, "nearest_sellers")


def test_the_date_line_and_the_poles_are_no_edges(spark):
    located = spark.createDataFrame([(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 0.0, 170.0), (4, 89.9, 0.0), (5, 89.9, 180.0), (6, None, 1.0)],
                                    "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double")
    customers = spark.createDataFrame([(1,), (4,), (6,), (7,)], "customer_zip_code_prefix long")
    sellers = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 5), ("e", 6), ("f", 4)], "seller_id string, seller_zip_code_prefix long")
    found = places.nearest_sellers(customers, sellers, located, k=2).orderBy("customer_zip_code_prefix", "rank").collect()
    assert [(row[0], row["seller_id"], round(row["km"])) for row in found] == [(1, "a", 22), (1, "b", 22), (4, "f", 0), (4, "d", 22)]
    every = places.nearest_sellers(customers, sellers, located, k=50)
    assert every.count() == 2 * 5  # fewer than asked for: all that have a place


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:at] + long[at + 1:] == short for at in range(len(long)))


def plain_names(rows):
    """The city of each (state, spelling), by comparing all spellings of a state."""
    count, zips = Counter((state, city) for state, city, _ in rows), defaultdict(set)
    for state, city, prefix in rows:
        zips[state, places.plain_form(city)].add(prefix)
    root = {form: form for form in zips}

    def top(form):
        while root[form] != form:
            form = root[form]
        return form

    for a, b in combinations(sorted(zips), 2):
        if a[0] == b[0] and zips[a] & zips[b] and one_apart(a[1], b[1]):
            root[max(top(a), top(b))] = min(top(a), top(b))
    groups = defaultdict(list)
    for state, city in count:
        groups[top((state, places.plain_form(city)))].append((-count[state, city], city))
    return {(state, city): (min(groups[top((state, places.plain_form(city)))])[1], n) for (state, city), n in count.items()}


def test_spellings_of_made_up_cities_match_all_pairs(spark):
    draw = random.Random(3)
    rows = [(draw.choice("AB"), "".join(draw.choices(["a", "b", "é", "e", "B", " ", " "], k=draw.randint(0, 5))), draw.randint(1, 6))
            for _ in range(400)]
    found = places.city_spellings(spark.createDataFrame(rows, "state string, city string, zip long"))
    assert {(row["state"], row["spelling"]): (row["city"], row["rows"]) for row in found.collect()} == plain_names(rows)


def test_spellings_of_the_tables_match_all_pairs(spark, sf001):
    rows = duck(sf001).execute(" UNION ALL ".join(
        f"SELECT {who}_state, {who}_city, {who}_zip_code_prefix FROM raw_{table}"
        for who, table in (("customer", "customers"), ("seller", "sellers"), ("geolocation", "geolocation")))).fetchall()
    found = mp.city_spellings(spark, sf001).collect()
    assert {(row["state"], row["spelling"]): (row["city"], row["rows"]) for row in found} == plain_names(rows)
    assert len({row["city"] for row in found}) < len(found)
