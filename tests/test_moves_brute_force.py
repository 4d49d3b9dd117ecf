"""Session moves and path walks against a direct Python reading of the rules, on random
small tables full of copies, ties, null pages, a null session and hour boundaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shopsight.operators import page_flow as pf
from shopsight.schemas import USER_VISIT_ACTION


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    sessions = ["s1", "s2", "s3", None]
    rows = []
    for _ in range(n):
        session = rng.choice(sessions)
        hour = rng.choice([0, 0, 1, 2, 23])
        second = rng.choice([0, 0, 1, 59, 3599])
        time = f"2025-03-01 {hour:02d}:{second // 60:02d}:{second % 60:02d}"
        page = rng.choice([1, 2, 3, 2, 3, None])
        day = rng.choice(["2025-03-01", "2025-03-02", None])
        row = (day, 1, session, page, time, None, -1, -1, None, None, None, None, 1)
        rows.append(row)
        if rng.random() < 0.2:
            rows.extend([row] * rng.randint(1, 4))
    return rows


def _ordered_sessions(rows, tiebreak_date=False):
    by_session = {}
    for r in rows:
        by_session.setdefault(r[2], []).append(r)

    def key(r):
        ties = (r[0] is not None, r[0] or "") if tiebreak_date else ()
        return (r[4], r[3] is not None, r[3] or 0) + ties
    return {s: sorted(rs, key=key) for s, rs in by_session.items()}


def _brute_moves(rows, tiebreak_date=False):
    moves = Counter()
    for s, rs in _ordered_sessions(rows, tiebreak_date).items():
        for a, b in zip(rs, rs[1:]):
            moves[(s, a[3], b[3], a[4], b[4]) + ((a[0],) if tiebreak_date else ())] += 1
    return moves


def _brute_walks(rows, flow):
    walks = Counter()
    for s, rs in _ordered_sessions(rows).items():
        pages = [r[3] for r in rs]
        for i in range(len(pages) - len(flow) + 1):
            if pages[i:i + len(flow)] == flow:
                walks[s] += 1
    return walks


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_moves_match_brute_force(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = Counter(tuple(r) for r in pf.page_transitions(df).collect())
    assert got == _brute_moves(rows)
    by_day = Counter(tuple(r) for r in pf.page_transitions(df, extra=("date",)).collect())
    assert by_day == _brute_moves(rows, tiebreak_date=True)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("flow", [[2, 3], [1, 2, 3], [2, 2, 3], [3, 3, 3], [2]])
def test_path_walks_match_brute_force(spark, seed, flow):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = {r["session_id"]: r["completions"]
           for r in pf.path_completion_sessions(df, flow).collect()}
    assert got == dict(_brute_walks(rows, flow))


@pytest.mark.parametrize("seed", [1, 2])
def test_entry_exit_match_brute_force(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    entries, exits = Counter(), Counter()
    for rs in _ordered_sessions(rows).values():
        entries[rs[0][3]] += 1
        exits[rs[-1][3]] += 1
    got = {r["page_id"]: (r["entries"], r["exits"])
           for r in pf.page_entry_exit_counts(df).collect()}
    pages = set(entries) | set(exits)
    assert got == {p: (entries[p], exits[p]) for p in pages}


def test_copies_of_a_row_move_to_one_another(spark):
    # Made-up session: one row repeated 25 times between two other rows.
    rows = ([("2025-03-01", 1, "s", 1, "2025-03-01 00:00:00", None, -1, -1, None, None, None, None, 1)]
            + [("2025-03-01", 1, "s", 2, "2025-03-01 00:00:01", None, -1, -1, None, None, None,
                None, 1)] * 25
            + [("2025-03-01", 1, "s", 3, "2025-03-01 00:00:02", None, -1, -1, None, None, None,
                None, 1)])
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    assert Counter(tuple(r) for r in pf.page_transitions(df).collect()) == _brute_moves(rows)


def _brute_funnel(rows, flow):
    reached = [0] * len(flow)
    for rs in _ordered_sessions(rows).values():
        pages = [r[3] for r in rs]
        pos = -1
        for j, page in enumerate(flow):
            nxt = next((i for i in range(pos + 1, len(pages)) if pages[i] == page), None)
            if nxt is None:
                break
            reached[j] += 1
            pos = nxt
    return reached


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("flow", [[1, 2, 3], [2, 2, 3], [3, 3, 3, 1], [2]])
def test_funnel_matches_brute_force(spark, seed, flow):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = pf.path_funnel(df, flow).orderBy("step").collect()
    assert [r["sessions"] for r in got] == _brute_funnel(rows, flow)
    assert [r["page_id"] for r in got] == flow


def test_a_busy_hour_without_sessions_spreads_over_keys(spark):
    from pyspark.sql import functions as F

    rows = spark.range(36_000).select(
        F.lit(None).cast("string").alias("session_id"), (F.col("id") % 7).alias("page_id"),
        F.date_format(F.timestamp_seconds(F.floor(F.col("id") / 10) + 1_740_787_200), "yyyy-MM-dd HH:mm:ss").alias("action_time"))
    moves = pf.page_moves(rows)
    assert moves.count() == 35_999
    longest = moves.agg(F.max("from_row")).first()[0]
    assert longest <= 600  # the rows of one minute; the hour has 36,000


def test_frequent_paths_match_counting_all_stretches(spark):
    import random
    from collections import defaultdict

    from shopsight.operators.page_paths import frequent_page_paths
    from shopsight.schemas import USER_VISIT_ACTION

    r = random.Random(4)
    sessions = defaultdict(list)
    for k in range(40):
        # Made-up walks; every third one holds the same seven pages in a row, some across the hour.
        walk = [r.choice([1, 2, 3, None]) for _ in range(r.randint(1, 6))] + [5, 6, 6, 6, 7, 8, 9] * (k % 3 == 0)
        minute = r.choice([10, 57])
        for n, page in enumerate(walk):
            sessions[None if k < 4 else f"s{k}"].append((f"2025-03-{k % 4 + 1:02d} {10 + (minute + n) // 60}:{(minute + n) % 60:02d}:00", page))
    table = [dict.fromkeys(USER_VISIT_ACTION.fieldNames()) | dict(session_id=s, action_time=t, page_id=p)
             for s, rows in sessions.items() for t, p in rows]
    walked = defaultdict(set)
    for s, rows in sessions.items():
        pages = [p for _, p in sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1] or 0))]
        for a in range(len(pages)):
            for b in range(a + 2, len(pages) + 1):
                if None not in pages[a:b]:
                    walked["-".join(map(str, pages[a:b]))].add(s)
    n = len(sessions)
    expected = {path: (path.count("-") + 1, len(by), len(by) / n) for path, by in walked.items() if len(by) * 100 >= 10 * n}
    found = frequent_page_paths(spark.createDataFrame([tuple(x.values()) for x in table], USER_VISIT_ACTION), 10)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected
    assert "5-6-6-6-7-8-9" in expected
    assert frequent_page_paths(spark.createDataFrame([], USER_VISIT_ACTION)).count() == 0
