"""Identities, segments and medians against plain computations over made-up rows and the given tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from decimal import Decimal

import pytest

from ledgerlake.operators import identities
from ledgerlake.plans import customers as jobs
from ledgerlake.plans.lake import Lake

ACCOUNTS = "entity string, card_code string, card_name string, bill_to_country string"


def plain_groups(rows):
    """Golden id and size of each account's group, comparing all pairs."""
    words = [set(re.findall(r"[^\W_]+", name.lower())) for _, _, name, _ in rows]
    group = list(range(len(rows)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, (_, code, _, land) in enumerate(rows):
        for j in range(i):
            alike = words[i] and len(words[i] & words[j]) / len(words[i] | words[j]) >= 0.75
            if alike and (code == rows[j][1] or land is not None and land == rows[j][3]):
                group[top(i)] = top(j)
    members = {}
    for k, row in enumerate(rows):
        members.setdefault(top(k), []).append(row[:2])
    return sorted((*account, "|".join(min(found)), len(found)) for found in members.values() for account in found)


def linked(customers):
    return sorted(map(tuple, identities.link_customer_identities(customers, identities.matched_accounts(customers)).collect()))


def test_identities_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    pool = ["lumo", "spa", "care", "ltd", "Été", "nord", "42", "shop", "gmbh", "vita"]
    rows = [("A", "1", "Lumo Spa Care", "DE"), ("B", "9", "LUMO Care-Spa Ltd", "DE"), ("A", "2", "***", "DE"), ("B", "2", "***", "DE")]
    for k in range(250):
        name = " ".join(rng.choices(pool, k=rng.randint(1, 6)))
        rows.append((rng.choice("CDE"), f"{k // 2}", rng.choice([name, name.upper(), name.replace(" ", "-")]), rng.choice(["DE", "CH", "FR", None])))
    rows = list({row[:2]: row for row in rows}.values())
    assert linked(spark.createDataFrame(rows, ACCOUNTS)) == plain_groups(rows)
    assert linked(spark.createDataFrame([], ACCOUNTS)) == []


def test_a_name_of_thousands_and_a_long_chain_form_one_group_each(spark):
    same = [("A", f"s{k:05d}", "Common Name", "DE") for k in range(4000)]
    # Each name shares 6 of 8 words with the next one, so the ends are linked only through all others.
    chain = [("B", f"c{k:03d}", " ".join(f"w{j}" for j in range(k, k + 7)), "CH") for k in range(120)]
    customers = spark.createDataFrame(same + chain, ACCOUNTS)
    assert identities.matched_accounts(customers).count() == 3999 + 119
    assert {r[2:] for r in linked(customers)} == {("A|s00000", 4000), ("B|c000", 120)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_identities_of_the_given_accounts(spark, request, which):
    data = request.getfixturevalue(which)
    rows = [tuple(r) for r in Lake(spark, data).customers.select("entity", "card_code", "card_name", "bill_to_country").collect()]
    assert sorted(map(tuple, jobs.link_customer_identities(spark, data).collect())) == plain_groups(rows)
