"""Duplicate customers against brute force over all pairs of invented names."""

import datetime as dt
import random

from strata.plans.people import match_duplicate_customers


def distance_at_most_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :]


def test_people_match_brute_force(spark):
    rng = random.Random(1)
    days = [None, dt.date(1900, 1, 1), dt.date(1980, 2, 3)]
    part = lambda: None if rng.random() < 0.05 else "".join(rng.choice("abÉé") for _ in range(rng.randrange(4)))
    rows = [(k, part(), part(), rng.choice(days)) for k in range(400)]
    names = {k: None if None in (f, l, d) else (d, f"{f} {l}".lower()) for k, f, l, d in rows}
    master = {k: k for k in names}

    def find(k):
        while master[k] != k:
            k = master[k]
        return k

    for a in names:
        for b in range(a):
            if names[a] and names[b] and names[a][0] == names[b][0] and distance_at_most_one(names[a][1], names[b][1]):
                low, high = sorted((find(a), find(b)))
                master[high] = low
    people = [find(k) for k in names]
    expected = sorted((k, find(k), people.count(find(k))) for k in names)
    df = spark.createDataFrame(rows, "cst_id bigint, cst_firstname string, cst_lastname string, bdate date").repartition(4)
    assert sorted(tuple(r) for r in match_duplicate_customers(df).collect()) == expected
    assert 10 < len(set(people)) < 300


def test_without_matches_everyone_is_alone(spark):
    df = spark.createDataFrame([(1, "Ann", "Lee", None), (2, None, "Lee", None)], "cst_id bigint, cst_firstname string, cst_lastname string, bdate date")
    assert sorted(tuple(r) for r in match_duplicate_customers(df).collect()) == [(1, 1, 1), (2, 2, 1)]
    assert match_duplicate_customers(df.limit(0)).collect() == []
