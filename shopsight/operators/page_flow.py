"""Moves between pages within sessions, and page-to-page conversion.

A session is the set of rows sharing a session_id (null is one session), ordered by
action_time as text, then page_id with nulls first. Each row and the next row of its
session form a move, over all pages: a move from a to x to b is no move from a to b.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.actions import WELL_FORMED_TIME
from shopsight.session import work_root

# Rows are bucketed by the first 13 characters of action_time (the clock hour). Text
# prefixes keep text order, so every row of a bucket sorts before every row of the next one.
BUCKET_CHARS = 13
# Rows without a session all count as one, far busier than any other: they are bucketed by minute.
NO_SESSION_BUCKET_CHARS = 16


def session_order(tiebreak: tuple[str, ...] = ()) -> list[Column]:
    """action_time as text, then page_id, then ``tiebreak`` columns, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("action_time", "page_id", *tiebreak)]


def action_runs(actions: DataFrame) -> DataFrame:
    """Rows equal in session, time and page collapsed to one run with ``copies``.

    The map-side partial aggregate folds any group of copies, however large, before the shuffle.
    """
    return (actions.groupBy("session_id", "action_time", "page_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def page_moves(actions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per move: session_id, from_page, to_page, from_time, to_time, ``extra`` (of the
    first row), ``from_row`` and ``to_row``.

    The table is shuffled once, by session and clock hour (minute, for rows without a session), so a
    key holds one session's rows of an hour, or all rows of a minute without a session. Each row moves
    to the next one of its hour. The last row of an hour moves to the first row of the session's next
    hour, found among one row per session and hour. ``from_row`` and ``to_row`` number the rows within
    their hour; with the time they identify a row of the session, so that consecutive moves can be chained.
    """
    bucket = F.when(F.col("session_id").isNull(), F.substring("action_time", 1, NO_SESSION_BUCKET_CHARS)).otherwise(
        F.substring("action_time", 1, BUCKET_CHARS))
    rows = actions.select("session_id", "action_time", "page_id", *extra, bucket.alias("bucket"))
    # Named here, the shuffle carries just these columns and serves both passes below.
    rows = rows.repartition("session_id", "bucket")
    within = Window.partitionBy("session_id", "bucket").orderBy(*session_order(extra))
    position = F.struct(F.col("page_id").alias("page"), F.col("action_time").alias("time"))
    ordered = rows.select(
        "session_id", "bucket", F.col("page_id").alias("from_page"),
        F.col("action_time").alias("from_time"), *extra,
        F.row_number().over(within).alias("from_row"),
        F.lead(position).over(within).alias("next"),
        F.first(position).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("start"))

    inside = ordered.where(F.col("next").isNotNull()).withColumn("to_row", F.col("from_row") + 1)
    across = Window.partitionBy("session_id").orderBy(F.col("bucket").asc_nulls_first())
    between = (ordered.where(F.col("next").isNull())
               .withColumn("next", F.lead("start").over(across))
               .where(F.col("next").isNotNull()).withColumn("to_row", F.lit(1)))
    return inside.unionByName(between).select(
        "session_id", "from_page", F.col("next.page").alias("to_page"), "from_time",
        F.col("next.time").alias("to_time"), *extra, "from_row", "to_row")


def page_transitions(actions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per move: session_id, from_page, to_page, from_time, to_time, ``extra``.

    Rows equal in time and page are further ordered by the ``extra`` columns, so a move
    carries the same ``extra`` values on every run.
    """
    return page_moves(actions, extra).drop("from_row", "to_row")


def page_visit_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per page (and ``by`` columns): page_id, visit_count; null page is one row."""
    return actions.groupBy(*by, "page_id").agg(F.count(F.lit(1)).alias("visit_count"))


def page_transition_counts(moves: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Moves per (from_page, to_page), both non-null; repeats within a session all count."""
    return (moves.where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
            .groupBy(*by, "from_page", "to_page")
            .agg(F.count(F.lit(1)).alias("transition_count")))


def flow_pairs(flow: list[int]) -> list[tuple[int, int]]:
    """The distinct adjacent pairs of a page path, in path order."""
    pairs: list[tuple[int, int]] = []
    for a, b in zip(flow, flow[1:]):
        if (int(a), int(b)) not in pairs:
            pairs.append((int(a), int(b)))
    return pairs


def is_flow_pair(flow: list[int]) -> Column:
    """True for a move equal to one of the path's adjacent pairs; null pages match none."""
    conds = [(F.col("from_page") == a) & (F.col("to_page") == b) for a, b in flow_pairs(flow)]
    return reduce(lambda x, y: x | y, conds, F.lit(False))


def path_transitions(moves: DataFrame, flow: list[int]) -> DataFrame:
    """Moves equal to an adjacent pair of ``flow``: session_id, from_page, to_page, from_time."""
    return moves.where(is_flow_pair(flow)).select("session_id", "from_page", "to_page", "from_time")


def flow_label(from_page: Column, to_page: Column) -> Column:
    """The 'a-b' label of a page pair."""
    return F.concat_ws("-", from_page.cast("string"), to_page.cast("string"))


def conversion_rate(moves: Column, visits: Column) -> Column:
    """Moves over visits as an unrounded fraction; null when there are no visits."""
    return F.try_divide(moves.cast("double"), visits)


def conversion_rates(transition_counts: DataFrame, visit_counts: DataFrame,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Join move counts to the visit count of their first page and divide.

    Output: ``by``, from_page, to_page, transition_count, visit_count, conversion_rate
    (an unrounded fraction). ``by`` keys match null to null.
    """
    visits = visit_counts.select(*[F.col(c).alias(f"__v_{c}") for c in by],
                                 F.col("page_id").alias("__v_page"), "visit_count")
    cond = [transition_counts["from_page"] == visits["__v_page"]]
    cond += [transition_counts[c].eqNullSafe(visits[f"__v_{c}"]) for c in by]
    joined = transition_counts.join(visits, reduce(lambda x, y: x & y, cond), "inner")
    return joined.select(*by, "from_page", "to_page", "transition_count", "visit_count",
                         conversion_rate(F.col("transition_count"), F.col("visit_count"))
                         .alias("conversion_rate"))


def page_flow_conversion(actions: DataFrame, flow: list[int],
                         by: tuple[str, ...] = ()) -> DataFrame:
    """For each adjacent pair a-b of ``flow`` with a move: page_flow and conversion_rate,
    moves from a to b over visits of a (per ``by`` columns of the move's first row).

    Both counts shrink to at most one row per pair (or page) before they are joined, and
    only visits of pages that start a pair are counted.
    """
    moves = page_moves(actions, extra=by)
    wanted = moves.where(is_flow_pair(flow))
    counts = page_transition_counts(wanted, by)
    starts = sorted({a for a, _ in flow_pairs(flow)})
    visits = page_visit_counts(actions.where(F.col("page_id").isin(starts)), by)
    if not by:
        visits = F.broadcast(visits)
    rates = conversion_rates(counts, visits, by)
    return rates.select(*by, flow_label(F.col("from_page"), F.col("to_page")).alias("page_flow"),
                        "conversion_rate")


def page_pair_conversion_all(actions: DataFrame) -> DataFrame:
    """Every page pair with a move: transition_count, visit_count and conversion_rate."""
    counts = page_transition_counts(page_moves(actions))
    visits = page_visit_counts(actions).where(F.col("page_id").isNotNull())
    return conversion_rates(counts, visits)


def path_completion_sessions(actions: DataFrame, flow: list[int]) -> DataFrame:
    """Sessions whose consecutive pages walk ``flow`` exactly, with the number of walks.

    A walk is a chain of len(flow) - 1 moves, each equal to the next pair of the path and
    starting at the row where the previous one ended. Only moves on path pairs take part, and
    only in sessions that have a move on every pair, which are few. They are chained by
    equi-joins on the row they share (session, time and row number), keys that are unique per
    row, so no session is gathered in one task.
    Overlapping walks all count, and a null or repeated page breaks a walk.
    """
    flow = [int(p) for p in flow]
    if len(flow) == 1:
        hits = actions.where(F.col("page_id") == flow[0])
        return hits.groupBy("session_id").agg(F.count(F.lit(1)).alias("completions"))
    # Each checkpoint is read several times: by the pair check and the filter, then by every step.
    work_root(actions.sparkSession)
    moves = page_moves(actions).where(is_flow_pair(flow)).checkpoint(eager=True)
    every_pair = reduce(lambda x, y: x & y, [
        F.bool_or((F.col("from_page") == a) & (F.col("to_page") == b)) for a, b in flow_pairs(flow)])
    able = (moves.groupBy(F.col("session_id").alias("__s")).agg(every_pair.alias("able"))
            .where("able"))
    moves = (moves.join(able, moves["session_id"].eqNullSafe(able["__s"]), "left_semi")
             .checkpoint(eager=True))

    def step(j: int) -> DataFrame:
        m = moves.where((F.col("from_page") == flow[j]) & (F.col("to_page") == flow[j + 1]))
        return m.select(F.col("session_id").alias(f"s{j}"),
                        F.col("from_time").alias(f"ft{j}"), F.col("from_row").alias(f"fr{j}"),
                        F.col("to_time").alias(f"tt{j}"), F.col("to_row").alias(f"tr{j}"))

    chain = step(0)
    for j in range(1, len(flow) - 1):
        nxt = step(j)
        cond = (chain[f"s{j - 1}"].eqNullSafe(nxt[f"s{j}"])
                & chain[f"tt{j - 1}"].eqNullSafe(nxt[f"ft{j}"])
                & (chain[f"tr{j - 1}"] == nxt[f"fr{j}"]))
        chain = chain.join(nxt, cond, "inner").select("s0", *nxt.columns)
    return (chain.groupBy(F.col("s0").alias("session_id"))
            .agg(F.count(F.lit(1)).alias("completions")))


# Two to the 63rd: added to a page id so that every id, and null as 0, is a
# non-negative number that keeps the page order with nulls first.
PAGE_SHIFT = Decimal(2**63)
# Room for a shifted page id below the packed time digits.
PAGE_SPACE = Decimal(10**20)


def _dec(value: Decimal) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def _position_number(actions: DataFrame) -> Column:
    """(action_time, page_id) of a row with a well-formed time as one decimal number that
    sorts like the pair, nulls first; null for malformed or missing times."""
    from shopsight.operators.sessions import time_number

    page = F.coalesce(F.col("page_id").cast("decimal(38,0)") + _dec(PAGE_SHIFT) + _dec(Decimal(1)),
                      _dec(Decimal(0)))
    t = time_number(F.col("action_time")).cast("decimal(38,0)")
    return (t * _dec(PAGE_SPACE) + page).cast("decimal(38,0)")


def _page_of(position: Column) -> Column:
    """The page_id packed in a ``_position_number`` (null for the null page)."""
    rest = F.pmod(position, _dec(PAGE_SPACE))
    return F.when(rest > 0, (rest - _dec(Decimal(1)) - _dec(PAGE_SHIFT)).cast("bigint"))


def page_entry_exit_counts(actions: DataFrame) -> DataFrame:
    """Per page, the sessions entering (first row) and leaving (last row) on it.

    A row's (action_time, page_id) is packed into one decimal that sorts like the pair, so
    the first and last rows of every session come from a hash aggregate with map-side
    partial aggregation; no session is gathered in one task and nothing is sorted. Rows
    with malformed times, which do not pack, are reduced in a small separate aggregate and
    compared with the packed ends as (time, page) pairs.
    """
    packed = actions.select("session_id", _position_number(actions).alias("pos"))
    main = packed.groupBy("session_id").agg(F.min("pos").alias("__lo"), F.max("pos").alias("__hi"))

    from shopsight.operators.sessions import time_number, time_text

    pair = F.struct("action_time", "page_id")
    odd = (actions.where(F.col("action_time").isNull() | time_number(F.col("action_time")).isNull())
           .groupBy(F.col("session_id").alias("__s"))
           .agg(F.min(pair).alias("__omin"), F.max(pair).alias("__omax")))
    joined = main.join(odd, main["session_id"].eqNullSafe(odd["__s"]), "full")

    def as_pair(position: Column) -> Column:
        digits = F.floor(position / _dec(PAGE_SPACE)).cast("bigint")
        return F.when(position.isNotNull(), F.struct(
            time_text(digits).alias("action_time"), _page_of(position).alias("page_id")))

    first = F.least(as_pair(F.col("__lo")), F.col("__omin"))
    last = F.greatest(as_pair(F.col("__hi")), F.col("__omax"))
    marks = joined.select(F.explode(F.array(
        F.struct(first["page_id"].alias("page_id"), F.lit(1).alias("e"), F.lit(0).alias("x")),
        F.struct(last["page_id"].alias("page_id"), F.lit(0).alias("e"), F.lit(1).alias("x")),
    )).alias("m"))
    return (marks.groupBy(F.col("m.page_id").alias("page_id"))
            .agg(F.sum("m.e").cast("bigint").alias("entries"),
                 F.sum("m.x").cast("bigint").alias("exits")))


def page_dwell_seconds(actions: DataFrame) -> DataFrame:
    """Per page, how long sessions stay on it before their next action.

    Each move from a page gives the seconds between its row and the next row of the
    session; moves whose two times are not both well-formed 'yyyy-MM-dd HH:mm:ss' are left
    out. One row per non-null from_page with such a move: moves, avg_seconds and
    max_seconds.
    """
    moves = page_moves(actions).where(F.col("from_page").isNotNull())
    fmt = F.lit("yyyy-MM-dd HH:mm:ss")
    start = F.try_to_timestamp(F.col("from_time"), fmt)
    end = F.try_to_timestamp(F.col("to_time"), fmt)
    good = (F.col("from_time").rlike(WELL_FORMED_TIME) & F.col("to_time").rlike(WELL_FORMED_TIME)
            & start.isNotNull() & end.isNotNull())
    timed = moves.where(good).select(
        "from_page", (F.unix_seconds(end) - F.unix_seconds(start)).alias("gap"))
    return timed.groupBy(F.col("from_page").alias("page_id")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg("gap").alias("avg_seconds"),
        F.max("gap").cast("bigint").alias("max_seconds"))


def path_funnel(actions: DataFrame, flow: list[int]) -> DataFrame:
    """How many sessions reach each step of ``flow`` in order, detours allowed.

    A session reaches step 1 at its first row on flow[0], and step j at its first row on
    flow[j - 1] after the row where it reached step j - 1. One row per step: step (1-based),
    page_id, sessions, and share, the sessions over those reaching step 1.

    Each step is one aggregate and one join on the session of the previous step's reach
    (one row per session), so no session's rows are ever gathered and ordered in one
    task; copies of a row count as separate rows, one after another.
    """
    flow = [int(p) for p in flow]
    work_root(actions.sparkSession)
    # Every step reads the rows on the path's pages; they are found once.
    runs = action_runs(actions.where(F.col("page_id").isin(sorted(set(flow))))).checkpoint(eager=True)
    key = F.struct("action_time", "page_id")
    reached = []
    prev = None
    for j, page in enumerate(flow):
        on_page = runs.where(F.col("page_id") == page)
        if prev is None:
            first = on_page.groupBy("session_id").agg(F.min(key).alias("k"))
            first = first.select("session_id", "k", F.lit(0).cast("bigint").alias("i"))
        else:
            cand = on_page.join(prev.select(F.col("session_id").alias("__s"),
                                            F.col("k").alias("__k"), F.col("i").alias("__i")),
                                on_page["session_id"].eqNullSafe(F.col("__s")), "inner")
            later_run = key > F.col("__k")
            # The next copy of the very row that reached the previous step.
            same_run = (key == F.col("__k")) & (F.col("copies") > F.col("__i") + 1)
            cand = cand.where(later_run | same_run).select(
                "session_id", key.alias("k"),
                F.when(key == F.col("__k"), F.col("__i") + 1).otherwise(F.lit(0))
                .cast("bigint").alias("i"))
            first = cand.groupBy("session_id").agg(F.min(F.struct("k", "i")).alias("m")) \
                .select("session_id", F.col("m.k").alias("k"), F.col("m.i").alias("i"))
        first = first.checkpoint(eager=True) if len(flow) > 2 else first
        reached.append(first.agg(F.count(F.lit(1)).alias("sessions"))
                       .select(F.lit(j + 1).alias("step"), F.lit(page).cast("bigint").alias("page_id"),
                               "sessions"))
        prev = first
    steps = reduce(DataFrame.unionByName, reached)
    base = Window.orderBy("step")
    return steps.select("step", "page_id", "sessions",
                        F.try_divide(F.col("sessions").cast("double"),
                                     F.first("sessions").over(
                                         base.rowsBetween(Window.unboundedPreceding, 0)))
                        .alias("share"))
