"""What shoppers do next: next views, purchases after views, and offers per session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import MISSING_ID, extract_session_id, integer_text, split_fields
from coview.operators.indexing import number_rows
from coview.operators.ordered import latest_value
from coview.operators.pairs import view_counts
from coview.operators.parsing import classify_click_lines, classify_transaction_lines
from coview.operators.ranking import gather_list, top_k
from coview.operators.skew import DEFAULT_HOT_ROWS, gather, hot_keys, lookup_join, salted_join
from coview.plans.clicks import click_lines, click_views
from coview.plans.defaults import AS_OF, LOG_END, LOG_START, NEIGHBORS_K
from coview.plans.hot_items import categorised_sales, feed_window, hot_rows
from coview.plans.related_items import (
    clean_views,
    rank_related_exact,
    reaching_pairs,
    related_items_from_export,
    session_views,
)
from coview.session import cut_lineage, load_table
from coview.sources.days import in_range

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _time(text: Column) -> Column:
    """A time in exactly :data:`TIME_FORMAT`; anything else is null."""
    exact = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(exact, F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def _person(digits: Column) -> Column:
    """A user number without leading zeros; null if it is zero or no number."""
    return F.when(digits.rlike(r"^[0-9]*[1-9][0-9]*\z"), F.ltrim(digits, F.lit("0")))


def _timed_lines(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Click lines of a day range with their ``fields``, ``time`` and ``person``."""
    fields = split_fields("line", "@")
    user = F.regexp_extract(F.get(fields, 2), r"(?:^|&)uid=([^&]*)", 1)
    lines = click_lines(spark, tables_dir).where(in_range("log_day", start, end))
    return lines.select(
        "log_day", "line", fields.alias("fields"), _time(F.get(fields, 0)).alias("time"), _person(user).alias("person")
    )


def _timed_views(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Item views with the columns of :func:`_timed_lines`, ``session_id`` and ``item_id``."""
    return classify_click_lines(_timed_lines(spark, tables_dir, start, end)).where(F.col("reject_reason").isNull())


def _timed_sales(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Sale lines ``(line, person, item_id, quantity, time)`` whose person and time are known."""
    fields = split_fields("line", ",")
    lines, header, _ = feed_window(spark, tables_dir, "transactions", start, end)
    buyer = F.regexp_extract(F.get(fields, 3), r"^B([0-9]+)\z", 1)
    sales = classify_transaction_lines(lines, header).where(F.col("reject_reason").isNull()).select(
        "line",
        _person(buyer).alias("person"),
        F.get(fields, 1).alias("item_id"),
        F.get(fields, 6).alias("quantity"),
        _time(F.get(fields, 7)).alias("time"),
    )
    return sales.where("person is not null and time is not null")


def bought_together(spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K) -> DataFrame:
    """Parts most often ordered with each part, scored as related items are, from the order lines."""
    return related_items_from_export(spark, f"{tables_dir.rstrip('/')}/lineitem.parquet", k=k)


def next_viewed_items(spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K) -> DataFrame:
    """The items that shoppers most often open directly after an item in the same session.

    ``share`` is the part of all moves away from the item that leads there.
    """
    raw = load_table(spark, tables_dir, "session_views")
    views = clean_views(raw.select(F.col("tsid").alias("session_id"), F.col("gno").cast("string").alias("item_id"), "view_time"))
    steps = latest_value(views, ["session_id"], ["view_time", "item_id"], F.col("item_id"), "left_item", own=False)
    moves = steps.where("left_item != item_id").select(
        F.col("left_item").alias("item_id"), F.col("item_id").alias("next_item_id")
    )
    counted = cut_lineage(moves.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("moves")))
    totals = counted.groupBy("item_id").agg(F.sum("moves").alias("total"))
    ranked = top_k(counted, ["item_id"], [F.desc("moves")], k).join(totals, "item_id")
    return ranked.select(
        "item_id", "next_item_id", "moves", (F.col("moves") / F.col("total")).alias("share"), F.col("rank").cast("int")
    )


def viewed_then_bought(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, k: int = NEIGHBORS_K
) -> DataFrame:
    """For each viewed item, the items that most of its viewers bought at or after the view.

    A person's first view of an item and last purchase of another decide whether
    any purchase followed a view, so each person has one row per item.
    """
    views = _timed_views(spark, tables_dir, start, end)
    seen = views.where("person is not null and time is not null").groupBy("person", "item_id").agg(F.min("time").alias("seen"))
    sales = _timed_sales(spark, tables_dir, start, end).withColumnRenamed("item_id", "bought_id")
    bought = sales.groupBy("person", "bought_id").agg(F.max("time").alias("bought"))

    pairs = salted_join(cut_lineage(seen), cut_lineage(bought), "person", spread_by=["item_id"]).where("bought >= seen")
    counted = pairs.groupBy("item_id", "bought_id").agg(F.count(F.lit(1)).alias("buyers"))
    return top_k(counted, ["item_id"], [F.desc("buyers")], k).select("item_id", "bought_id", "buyers", F.col("rank").cast("int"))


def session_recommendations(spark: SparkSession, tables_dir: str, *, k: int = NEIGHBORS_K) -> DataFrame:
    """Up to ``k`` items to offer each session, from the lists of the items it viewed.

    An item gets a vote from every viewed item whose list holds it; more votes
    come first, then the better place in those lists.
    """
    views = session_views(spark, tables_dir)
    ranked = rank_related_exact(reaching_pairs(views))
    lists = cut_lineage(gather_list(ranked, ["item_id"], "neighbor_id", ["position"], "neighbors"))
    return session_offers(cut_lineage(view_counts(views)).select("session_id", "item_id"), lists, k)


def session_offers(viewed: DataFrame, lists: DataFrame, k: int = NEIGHBORS_K, *, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The ``k`` best offers for each session, from distinct ``(session_id, item_id)`` and ``(item_id, neighbors)``, best first.

    Lists travel whole to their sessions and are counted there. Only sessions of
    over ``hot_rows`` items are counted by several tasks.
    """
    offered = lookup_join(viewed, lists, "item_id", how="left")
    # The viewed item itself takes place 0, which marks it as seen.
    entries = F.posexplode(F.concat(F.array("item_id"), F.coalesce("neighbors", F.array().cast("array<string>"))))

    def votes(rows: DataFrame) -> DataFrame:
        found = rows.select("session_id", entries.alias("position", "candidate")).groupBy("session_id", "candidate")
        return found.agg(F.count(F.lit(1)).alias("votes"), F.min("position").alias("best_position")).where("best_position > 0")

    hot = hot_keys(viewed, "session_id", hot_rows=hot_rows)
    if hot.isEmpty():
        found = votes(gather(offered, "session_id"))
    else:
        cold, large = (offered.join(F.broadcast(hot), "session_id", how) for how in ("left_anti", "left_semi"))
        found = votes(gather(cold, "session_id")).unionByName(votes(large))
    order = [F.desc("votes"), F.asc("best_position"), F.asc("candidate")]
    return top_k(found, ["session_id"], order, k, rank_col="place", exact=True).select(
        "session_id", F.col("candidate").alias("item_id"), "votes", "best_position", F.col("place").cast("int")
    )


def sessions_by_mark(viewed: DataFrame, marks: DataFrame) -> DataFrame:
    """``(place, sessions)``: sessions with an item of each mark, from ``(session_id, item_id)`` and ``(item_id, place)``.

    Marks are numbers from 0 on. An item's marks travel as the bits of a few numbers,
    so a view is one row for up to 64 of them.
    """
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    packed = marks.groupBy("item_id", F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    reached = salted_join(viewed, cut_lineage(packed), "item_id", spread_by=["session_id"])
    reached = reached.groupBy("session_id", "word").agg(F.bit_or("bits").alias("bits"))
    counts = [F.sum(F.getbit("bits", F.lit(k)).cast("long")) for k in range(64)]
    found = reached.groupBy("word").agg(F.array(*counts).alias("counts")).select("word", F.posexplode("counts").alias("k", "sessions"))
    return found.where("sessions > 0").select((F.col("word") * 64 + F.col("k")).alias("place"), "sessions")


def item_session_reach(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, start=LOG_START, end=LOG_END
) -> DataFrame:
    """Share of sessions that see at least one item of a category that sold lately."""
    sold = cut_lineage(hot_rows(categorised_sales(spark, tables_dir, as_of)).select("item_id", "category").distinct())
    viewed = cut_lineage(click_views(spark, tables_dir, start, end).select("session_id", "item_id").distinct())
    total = viewed.select("session_id").distinct().count()
    numbered = cut_lineage(number_rows(sold.select("category").distinct(), [F.asc("category")], "place"))
    seen = sessions_by_mark(viewed, sold.join(numbered, "category").select("item_id", "place")).join(numbered, "place")
    sessions = F.coalesce("sessions", F.lit(0))
    return numbered.select("category").join(seen, "category", "left").select(
        "category", sessions.alias("sessions"), F.try_divide(sessions.cast("double"), F.lit(total)).alias("reach")
    )


def cart_reminders(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Items that a person put in the cart and has not bought since, with the last time they did."""
    lines = _timed_lines(spark, tables_dir, start, end).where((F.size("fields") == 6) & F.get("fields", 5).contains("/cart?"))
    carts = lines.withColumn("item_id", F.regexp_extract(F.get("fields", 5), r"/cart\?([^&]*)", 1))
    carts = carts.where("item_id != '' and person is not null and time is not null")
    carted = carts.groupBy("person", "item_id").agg(F.max("time").alias("carted_at"))
    bought = _timed_sales(spark, tables_dir, start, end).groupBy("person", "item_id").agg(F.max("time").alias("bought_at"))
    waiting = carted.join(bought, ["person", "item_id"], "left").where("bought_at is null or bought_at < carted_at")
    return waiting.select(F.col("person").alias("person_id"), "item_id", "carted_at")


def search_term_items(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, k: int = NEIGHBORS_K
) -> DataFrame:
    """The items that most sessions open after searching for a term.

    A view belongs to the latest search of its session. Search texts may hold an
    ``@``, so their lines are read past the usual six fields.
    """
    in_session = (F.col("session_id") != MISSING_ID) & (F.col("session_id") != "") & F.col("time").isNotNull()
    asked = F.regexp_extract(F.rtrim("line", F.lit("@")), r"(?s)^(?:[^@]*@){5}.*?/search\?(.*)", 1)
    text = F.regexp_extract(asked, r"(?:^|&)q=([^&]*)", 1)
    term = F.trim(F.regexp_replace(F.lower(text), "[+ ]+", " "))
    lines = _timed_lines(spark, tables_dir, start, end).where(F.col("line").contains("/search?"))
    searches = lines.select(extract_session_id(F.get("fields", 2)).alias("session_id"), "time", term.alias("term"))
    searches = searches.where(in_session & (F.col("term") != "")).groupBy("session_id", "time").agg(F.min("term").alias("term"))

    views = _timed_views(spark, tables_dir, start, end).where(in_session)
    views = views.select("session_id", "time", F.substring_index("item_id", "&", 1).alias("item_id")).where("item_id != ''")
    # At the same time, the search comes first: its row has no item.
    events = searches.unionByName(views.distinct(), allowMissingColumns=True)
    opened = latest_value(events, ["session_id"], ["time", "item_id"], F.col("term"), "searched")
    opened = opened.where("item_id is not null and searched is not null")
    sessions = opened.select(F.col("searched").alias("term"), "item_id", "session_id").distinct()
    counted = sessions.groupBy("term", "item_id").agg(F.count(F.lit(1)).alias("sessions"))
    return top_k(counted, ["term"], [F.desc("sessions")], k).select("term", "item_id", "sessions", F.col("rank").cast("int"))


def sales_by_placement(spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    """Views of each placement, and the sales credited to it.

    A sale is credited to the placement through which its buyer last opened the
    item before buying. Repeated lines of either input count once.
    """
    once = lambda rows: rows.withColumn("line", F.sha2("line", 256)).dropDuplicates(["line"]).drop("line")
    placement = F.regexp_extract("item_id", r"^[^&]*&(?:.*?&)??ref=([^&]*)", 1)
    views = _timed_views(spark, tables_dir, start, end).where("person is not null and time is not null")
    views = views.select(
        "line", "person", F.substring_index("item_id", "&", 1).alias("item_id"), "time", placement.alias("placement")
    )
    views = cut_lineage(once(views))
    sales = once(_timed_sales(spark, tables_dir, start, end)).withColumn("sold", F.lit(True))
    opened = views.groupBy("person", "item_id", "time").agg(F.min("placement").alias("placement"))
    # At the same time, the view comes first: its row is not marked as sold.
    events = opened.unionByName(sales, allowMissingColumns=True)
    credited = latest_value(events, ["person", "item_id"], ["time", "sold"], F.col("placement"), "through")
    credited = credited.where("sold and through is not null").groupBy(F.col("through").alias("placement")).agg(
        F.count(F.lit(1)).alias("sale_lines"), F.sum(integer_text("quantity")).try_cast("long").alias("sold_quantity")
    )
    viewed = views.groupBy("placement").agg(F.count(F.lit(1)).alias("views"))
    return viewed.join(credited, "placement", "left").select(
        "placement", "views", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sale_lines", "sold_quantity")]
    )


def rebuilt_sessions(
    spark: SparkSession, tables_dir: str, start=LOG_START, end=LOG_END, *, pause: str = "30 minutes"
) -> DataFrame:
    """Item views, where those without a session id get sessions by client and pauses.

    A session ends when its client views nothing for longer than ``pause``. Its id
    is the client and the time of the first view. Views without a client or a
    valid time stay as they are.
    """
    views = _timed_views(spark, tables_dir, start, end)
    views = cut_lineage(views.select("log_day", "session_id", "item_id", F.get("fields", 1).alias("client"), "time"))
    loose = F.col("session_id").isin(MISSING_ID, "") & (F.col("client") != "") & F.col("time").isNotNull()
    loose = F.coalesce(loose, F.lit(False))
    timed = latest_value(views.where(loose), ["client"], ["time"], F.col("time"), "earlier", own=False)
    goes_on = F.coalesce(F.col("time") <= F.col("earlier") + F.expr(f"interval {pause}"), F.lit(False))
    timed = timed.withColumn("goes_on", goes_on)
    first = F.when(~F.col("goes_on"), F.col("time"))
    begun = latest_value(timed, ["client"], ["time", "goes_on"], first, "begin")
    named = F.concat("client", F.lit("-"), F.date_format("begin", "yyyyMMddHHmmss"))
    columns = ["log_day", "session_id", "item_id"]
    return views.where(~loose).select(columns).unionByName(begun.withColumn("session_id", named).select(columns))
