"""Compare sketch estimates with exact results, using enough keys to saturate the sketches."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit, sequence, when

from kerbwatch.operators import sketches
from tests.support import day, rows, make_snapshot, make_ticket

# Key range per run. One is empty, one is tiny, and the last is disjoint from the others.
KEYS = {day(2 * n): range(15_000 * n, 15_000 * n + 70_000) for n in range(8)}
KEYS |= {day(3): range(0), day(5): range(3), day(40): range(10**6, 10**6 + 500)}


@pytest.fixture(scope="module")
def records(spark):
    key_ranges = [
        (report_date, keys.start, len(keys)) for report_date, keys in KEYS.items()
    ]
    runs = spark.createDataFrame(key_ranges, "report_date date, first long, size int")
    exploded_df = runs.select("*", explode(sequence(lit(0), 2 * runs.size)).alias("n"))
    key = when(
        exploded_df.n > 0, exploded_df["first"] + exploded_df.n % exploded_df.size
    ).cast("string")
    return exploded_df.select("report_date", key.alias("summons_number"))


def assert_within_tolerance(estimate, exact, scale):
    assert estimate >= 0 and abs(estimate - exact) <= max(0.025 * scale, 1)


def test_distinct_count_estimates_are_within_tolerance(records):
    estimates = rows(sketches.estimate_distinct_summonses(records))
    dates = sorted(KEYS)
    assert [row[0] for row in estimates] == dates
    for n, (_, rolling, cumulative) in enumerate(estimates, start=1):
        for estimate, window_dates in (
            (rolling, dates[:n][-7:]),
            (cumulative, dates[:n]),
        ):
            exact = len(
                set().union(*(KEYS[report_date] for report_date in window_dates))
            )
            assert_within_tolerance(estimate, exact, exact)


def test_churn_estimates_are_within_tolerance_for_all_run_pairs(records):
    estimates = rows(sketches.estimate_snapshot_churn(records))
    assert [row[:2] for row in estimates] == list(combinations(sorted(KEYS), 2))
    for earlier_date, later_date, *counts in estimates:
        earlier = set(KEYS[earlier_date])
        later = set(KEYS[later_date])
        for estimate, exact in zip(
            counts, (earlier & later, later - earlier, earlier - later)
        ):
            assert_within_tolerance(estimate, len(exact), len(earlier | later))


def test_quantile_estimates_are_input_values_within_rank_error(spark):
    rng = random.Random(4)
    balances = {
        "many": sorted(round(rng.lognormvariate(4, 1), 2) + 1 for _ in range(6000)),
        "same": [35.0] * 9,
        "one": [0.01],
    }
    tickets = [
        make_ticket(None, f"{b:.2f}", violation=v)
        for v, due in balances.items()
        for b in due
    ]
    tickets += [
        make_ticket("1", 0, violation="paid"),
        make_ticket("2", -9, violation="one"),
    ]
    estimates = rows(
        sketches.estimate_open_balance_quantiles(
            make_snapshot(spark, tickets).repartition(5)
        )
    )
    assert [row[:2] for row in estimates] == [("many", 6000), ("one", 1), ("same", 9)]
    for violation, size, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                n
                for n, b in enumerate(balances[violation], 1)
                if round(b, 2) == estimate
            ]
            assert (
                min(abs(rank - probability * size) for rank in ranks)
                <= 0.001 * size + 1
            )
