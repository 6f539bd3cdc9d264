"""History operators equal a plain ordering of each entity's versions in Python."""

import datetime as dt
import random

from reelhouse.operators.history import keep_changes, validity_intervals

UTC = dt.timezone.utc


def _versions(spark, seed):
    rnd = random.Random(seed)
    loads = [dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=rnd.randint(0, 300), hours=rnd.randint(0, 3)) for _ in range(12)]
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.choice(loads), rnd.choice([None, "x", "y"]), rnd.choice([None, 1, 2])))
    return spark.createDataFrame(rows, "k string, ts timestamp, a string, b int")


def _nulls_first(*values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def _ordered(df):
    """Each key's rows in the order of load time, then ``a`` and ``b``."""
    by_key = {}
    for r in df.collect():
        by_key.setdefault(r.k, []).append((r.ts, r.a, r.b))
    return {k: sorted(rows, key=lambda r: _nulls_first(*r)) for k, rows in by_key.items()}


def _as_multiset(rows):
    return sorted(rows, key=str)


def test_intervals_match_a_plain_ordering(spark):
    df = _versions(spark, 11)
    expected = []
    for k, rows in _ordered(df).items():
        for i, (ts, a, b) in enumerate(rows):
            last = i == len(rows) - 1
            end = None if last else rows[i + 1][0].date()
            expected.append((k, ts, a, b, ts.date(), end, int(last), i + 1))
    got = [tuple(r) for r in validity_intervals(df, "k", "ts", ["a", "b"]).collect()]
    assert _as_multiset(got) == _as_multiset(expected)


def test_keep_changes_matches_a_plain_ordering(spark):
    df = _versions(spark, 12)
    expected = []
    for k, rows in _ordered(df).items():
        previous = None
        for ts, a, b in rows:
            if previous != (a, b):
                expected.append((k, ts, a, b))
            previous = (a, b)
    got = [tuple(r) for r in keep_changes(df, "k", ["ts", "a", "b"], ["a", "b"]).collect()]
    assert _as_multiset(got) == _as_multiset(expected)


def test_intervals_meet_end_to_start(spark):
    df = _versions(spark, 13)
    out = validity_intervals(df, "k", "ts", ["a", "b"]).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: r.version_number)
        assert [r.version_number for r in rows] == list(range(1, len(rows) + 1))
        for prev, nxt in zip(rows, rows[1:]):
            assert prev.effective_end_date == nxt.effective_start_date
            assert prev.is_current_flag == 0
        assert rows[-1].effective_end_date is None and rows[-1].is_current_flag == 1
