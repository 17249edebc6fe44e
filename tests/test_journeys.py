import re
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from coview.plans import journeys, related_items
from coview.plans.clicks import click_views
from coview.plans.hot_items import categorised_sales, hot_rows
from tests.tables import write_tables


def top(counts, k=10):
    """``{(key, other): rank}`` of the ranks up to ``k``, ties included."""
    groups = defaultdict(list)
    for (key, other), n in counts.items():
        groups[key].append((n, other))
    ranked = {}
    for key, rows in groups.items():
        for n, other in rows:
            rank = 1 + sum(m > n for m, _ in rows)
            if rank <= k:
                ranked[key, other] = rank
    return ranked


def test_next_viewed_items(spark, odd):
    raw = spark.read.parquet(f"{odd}/session_views.parquet").where("tsid != '' and gno is not null").collect()
    sessions = defaultdict(list)
    for r in raw:
        sessions[r.tsid].append((r.view_time, str(r.gno)))
    moves = Counter()
    for views in sessions.values():
        items = [item for _, item in sorted(views)]
        moves.update((a, b) for a, b in zip(items, items[1:]) if a != b)
    totals = Counter()
    for (a, _), n in moves.items():
        totals[a] += n
    got = journeys.next_viewed_items(spark, odd).collect()
    assert {(r.item_id, r.next_item_id): r["rank"] for r in got} == top(moves)
    assert all(r.moves == moves[r.item_id, r.next_item_id] and abs(r.share - r.moves / totals[r.item_id]) < 1e-12 for r in got)


def test_viewed_then_bought(spark, scratch):
    # Made-up people: 7 buys B after viewing A, 8 before, 09 and 9 are one person, 0 is nobody.
    view = lambda user, hour, item: (datetime(2024, 4, 2).date(), "f", f"2024-04-02 {hour:02d}:00:00@c@uid={user}&ts_id=s@GET@200@/item/show?{item}")
    views = [view("7", 10, "A"), view("7", 12, "A"), view("8", 10, "A"), view("09", 10, "A"), view("0", 10, "A"), view("x", 1, "A")]
    sale = lambda n, buyer, time: (datetime(2024, 4, 2).date(), "t", n, f"PT{n},B,s,{buyer},5,90{n},1,{time},card")
    sales = [(datetime(2024, 4, 2).date(), "t", 0, "trans_id,g_no,seller_id,buyer_id,price,ctrl_no,g_num,trans_time,pay_type")]
    sales += [sale(1, "B7", "2024-04-02 10:00:00"), sale(2, "B008", "2024-04-02 09:59:59"), sale(3, "B9", "2024-04-03 00:00:00")]
    sales += [sale(4, "B0", "2024-04-03 00:00:00"), sale(5, "B8", "2024-04-03"), sale(6, "B7", "2024-04-02 11:00:00")]
    root = write_tables(spark, f"{scratch}/t", views=views)
    spark.createDataFrame(sales, "file_day date, file_name string, line_no int, line string").write.parquet(f"{root}/trans_lines.parquet")
    assert [tuple(r) for r in journeys.viewed_then_bought(spark, root).collect()] == [("A", "B", 2, 1)]


def test_session_recommendations(spark, sf001):
    lists = defaultdict(list)
    for r in related_items.related_items_exact_k(spark, sf001).collect():
        lists[r.item_id].append((r.position, r.neighbor_id))
    sessions = defaultdict(set)
    for r in related_items.session_views(spark, sf001).collect():
        sessions[r.session_id].add(r.item_id)
    want = set()
    for session, items in sessions.items():
        votes = defaultdict(list)
        for item in items:
            for position, other in lists[item]:
                if other not in items:
                    votes[other].append(position)
        best = sorted(votes, key=lambda c: (-len(votes[c]), min(votes[c]), c))[:10]
        want |= {(session, c, len(votes[c]), min(votes[c]), place) for place, c in enumerate(best, 1)}
    assert {tuple(r) for r in journeys.session_recommendations(spark, sf001).collect()} == want


def test_offers_travel_as_lists(spark):
    """Votes of a session are counted where its lists are, and in long sessions by several tasks, with the same result."""
    viewed = spark.createDataFrame([("s", "A"), ("s", "B"), ("s", "C"), ("t", "A"), ("u", "X")], "session_id string, item_id string")
    lists = spark.createDataFrame([("A", ["B", "D", "E"]), ("B", ["E", "A"]), ("C", ["E"])], "item_id string, neighbors array<string>")
    want = {("s", "E", 3, 1, 1), ("s", "D", 1, 2, 2), ("t", "B", 1, 1, 1), ("t", "D", 1, 2, 2), ("t", "E", 1, 3, 3)}
    for hot_rows in (1, 2, 100):
        assert {tuple(r) for r in journeys.session_offers(viewed, lists, hot_rows=hot_rows).collect()} == want
    plan = journeys.session_offers(viewed, lists)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(session_id#\d+, candidate", plan)


def test_item_session_reach(spark, sf001):
    categories = defaultdict(set)
    for r in hot_rows(categorised_sales(spark, sf001)).collect():
        categories[r.category].add(r.item_id)
    views = defaultdict(set)
    for r in click_views(spark, sf001).collect():
        views[r.session_id].add(r.item_id)
    got = {r.category: (r.sessions, r.reach) for r in journeys.item_session_reach(spark, sf001).collect()}
    want = {c: sum(bool(items & seen) for seen in views.values()) for c, items in categories.items()}
    assert got == {c: (n, n / len(views)) for c, n in want.items()}


def test_bought_together_follows_the_rules_of_related_items(spark, scratch):
    lines = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 30), (3, None), (None, 10)]
    df = spark.createDataFrame(lines, "l_orderkey long, l_partkey long").withColumn("l_comment", F.lit("x"))
    df.write.parquet(f"{scratch}/lineitem.parquet")
    got = {(r.item_id, r.neighbor_id): (r.overlap, r.norm, r.neighbor_norm, r["rank"]) for r in journeys.bought_together(spark, scratch).collect()}
    assert got == {("10", "20"): (1, 4, 4, 2), ("10", "30"): (1, 4, 1, 1), ("20", "10"): (2, 4, 4, 1), ("30", "10"): (1, 1, 4, 1)}


def test_a_view_is_one_row_for_many_marks(spark, monkeypatch):
    rows = []
    join = journeys.salted_join

    def counted(*args, **options):
        rows.append(join(*args, **options))
        return rows[-1]

    monkeypatch.setattr(journeys, "salted_join", counted)
    viewed = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "2"), ("", "3"), ("b", "9")], "session_id string, item_id string")
    marks = {("1", p) for p in range(130)} | {("2", p) for p in range(60, 70)} | {("3", 63)}
    found = journeys.sessions_by_mark(viewed, spark.createDataFrame(sorted(marks), "item_id string, place long"))
    assert {tuple(r) for r in found.collect()} == {(p, 1 + (60 <= p < 70) + (p == 63)) for p in range(130)}
    assert rows[0].count() == 3 + 2 + 2 + 1
