"""Whether recorded scans should have been let in, by groups, memberships and weekly hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.sources.tables import Tables

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
DAY_SECONDS = 86_400


def _seconds(time: Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text."""
    part = F.split(time, ":")
    return F.get(part, F.lit(0)).try_cast("int") * 3600 + F.get(part, F.lit(1)).try_cast("int") * 60 + F.get(part, F.lit(2)).try_cast("int")


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, start, end)`` with spans joined that overlap or share an end."""
    w = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("_opens", F.when(before.isNull() | (F.col("start") > before), 1).otherwise(0)).withColumn(
        "_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def weekly_hours(rules: DataFrame) -> DataFrame:
    """``(group_id, hours)`` for each group with an active rule.

    ``hours`` are the spans ``(day, start, end)`` in which some rule covers the
    time, both ends included; ``day`` counts from Monday as 0, times are
    seconds since midnight. Spans that overlap are merged, so their number is
    bounded by the seconds of a week whatever the number of rules. A rule over midnight
    covers the rest of its day and the start of the next.
    """
    all_days = F.array(*map(F.lit, WEEKDAYS))
    active = rules.filter("is_active AND group_id IS NOT NULL").select(
        "group_id", F.coalesce("days", all_days).alias("days"), _seconds(F.col("start_time")).alias("from"), _seconds(F.col("end_time")).alias("to"),
        F.coalesce("allow_cross_midnight", F.lit(False)).alias("over"))
    daily = active.select("*", F.explode("days").alias("name")).withColumn("day", F.array_position(all_days, F.col("name")) - 1).filter("day >= 0")
    span = lambda day, start, end: F.struct(day.cast("int").alias("day"), start.cast("int").alias("start"), end.cast("int").alias("end"))
    spans = F.when(F.col("from") <= F.col("to"), F.array(span(F.col("day"), F.col("from"), F.col("to")))).when(
        F.col("over") & (F.col("from") > F.col("to")),
        F.array(span(F.col("day"), F.col("from"), F.lit(DAY_SECONDS)), span((F.col("day") + 1) % 7, F.lit(0), F.col("to"))))
    covered = daily.select("group_id", F.explode(spans).alias("s")).select("group_id", "s.*").distinct()
    merged = _merged(covered, ["group_id", "day"])
    hours = merged.groupBy("group_id").agg(F.collect_list(F.struct("day", "start", "end")).alias("hours"))
    return active.select("group_id").distinct().join(hours, "group_id", "left").withColumn(
        "hours", F.coalesce("hours", F.array().cast("array<struct<day:int,start:int,end:int>>")))


def _controlled(devices: DataFrame, groups: DataFrame) -> DataFrame:
    """``(sn, group_id)``: the active groups of each scanner."""
    active = groups.filter("is_active").select(F.col("id").alias("group_id"), "device_id")
    return devices.select(F.col("id").alias("device_id"), "sn").join(active, "device_id").select("sn", "group_id").distinct()


def _badges(members: DataFrame, users: DataFrame) -> DataFrame:
    """``(group_id, badge, is_allowed)`` of all memberships whose user has a badge."""
    return members.join(users.select(F.col("id").alias("user_id"), F.col("user_id").alias("badge")), "user_id").filter(
        "badge IS NOT NULL").select("group_id", "badge", "is_allowed").distinct()


def access_timetable(devices: DataFrame, groups: DataFrame, members: DataFrame, users: DataFrame, rules: DataFrame) -> DataFrame:
    """When in the week each badge may pass each scanner: one row per weekday and stretch of time.

    Stretches are joined over all groups and rules and cut at midnight. A scan
    is allowed by :func:`audit_access_decisions` exactly when it falls into one.
    """
    all_week = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(0).alias("start"), F.lit(DAY_SECONDS).alias("end")) for d in range(7)])
    passes = _controlled(devices, groups).join(_badges(members, users).filter("is_allowed"), "group_id")
    hours = passes.join(weekly_hours(rules), "group_id", "left").select(
        "sn", F.col("badge").alias("user_id"), F.inline(F.coalesce("hours", all_week)))
    text = lambda c: F.format_string("%02d:%02d:%02d", F.expr(f"{c} div 3600"), F.expr(f"{c} div 60 % 60"), F.expr(f"{c} % 60"))
    return _merged(hours.distinct(), ["sn", "user_id", "day"]).select(
        "sn", "user_id", F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.col("day") + 1).alias("weekday"),
        text("start").alias("from_time"), text("`end`").alias("to_time"))


def audit_access_decisions(logs: DataFrame, devices: DataFrame, groups: DataFrame, members: DataFrame, users: DataFrame,
                           rules: DataFrame) -> DataFrame:
    """Each scan with the decision its scanner should have taken.

    ``allowed``, ``outside_hours``, ``not_permitted`` and ``not_member`` follow
    from the scanner's active groups, the best of them counting; ``no_group``
    says that it has none. A group without active rules is open at all hours.

    Groups and memberships are brought together per scanner and badge before
    the log is read, so each scan meets one row for its scanner and at most one
    for its badge there.
    """
    controlled = _controlled(devices, groups)
    doors = controlled.join(weekly_hours(rules), "group_id", "left").groupBy("sn").agg(
        F.collect_list(F.struct("group_id", "hours")).alias("groups"))
    passes = controlled.join(_badges(members, users), "group_id").groupBy("sn", F.col("badge").alias("user_id")).agg(
        F.collect_set(F.when(F.col("is_allowed"), F.col("group_id"))).alias("allowed"))
    at = F.col("device_date_time")
    time = F.hour(at) * 3600 + F.minute(at) * 60 + F.expr("extract(SECOND FROM device_date_time)")
    inside = lambda g: g["hours"].isNull() | F.exists(
        g["hours"], lambda h: (h["day"] == F.weekday(at)) & (time >= h["start"]) & (time <= h["end"]))
    open_now = F.exists("groups", lambda g: F.array_contains("allowed", g["group_id"]) & inside(g))
    decision = (F.when(F.col("groups").isNull(), "no_group").when(F.col("allowed").isNull(), "not_member")
                .when(F.size("allowed") == 0, "not_permitted").when(open_now, "allowed").otherwise("outside_hours"))
    return logs.select("id", "sn", "user_id", "device_date_time").join(doors, "sn", "left").join(passes, ["sn", "user_id"], "left").select(
        "id", "sn", "user_id", "device_date_time", decision.alias("decision"))


def audit_access_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scan of the access log, audited."""
    t = Tables(spark, tables_dir)
    return audit_access_decisions(t.device_access_logs, t.devices, t.access_groups, t.group_users, t.users, t.access_rules)


def access_timetable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week of every badge at every scanner."""
    t = Tables(spark, tables_dir)
    return access_timetable(t.devices, t.access_groups, t.group_users, t.users, t.access_rules)


AUDIT_ACCESS_DECISIONS_SQL = """
WITH g AS (SELECT DISTINCT d.sn, g.id AS group_id FROM access_groups g JOIN devices d ON d.id = g.device_id WHERE g.is_active),
m AS (SELECT gu.group_id, u.user_id AS badge, bool_or(coalesce(gu.is_allowed, false)) AS may
      FROM group_users gu JOIN users u ON u.id = gu.user_id WHERE u.user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT sn, user_id, device_date_time AS seen, CAST(device_date_time AS TIME) AS clock,
             strftime(device_date_time, '%a') AS today, strftime(device_date_time - INTERVAL 1 DAY, '%a') AS yesterday FROM device_access_logs),
r AS (SELECT group_id, days, CAST(start_time AS TIME) AS a, CAST(end_time AS TIME) AS b, coalesce(allow_cross_midnight, false) AS over_night
      FROM access_rules WHERE is_active),
judged AS (
  SELECT s.sn, s.user_id, s.seen,
         CASE WHEN m.group_id IS NULL THEN 1 WHEN NOT m.may THEN 2
              WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.group_id = g.group_id)
                OR EXISTS (SELECT 1 FROM r WHERE r.group_id = g.group_id AND (
                     (a <= b AND clock BETWEEN a AND b AND (days IS NULL OR list_contains(days, today)))
                     OR (a > b AND over_night AND clock >= a AND (days IS NULL OR list_contains(days, today)))
                     OR (a > b AND over_night AND clock <= b AND (days IS NULL OR list_contains(days, yesterday))))) THEN 4
              ELSE 3 END AS level
  FROM s JOIN g ON g.sn = s.sn LEFT JOIN m ON m.group_id = g.group_id AND m.badge = s.user_id),
best AS (SELECT sn, user_id, seen, max(level) AS level FROM judged GROUP BY ALL)
SELECT l.id, l.sn, l.user_id, l.device_date_time,
       CASE level WHEN 1 THEN 'not_member' WHEN 2 THEN 'not_permitted' WHEN 3 THEN 'outside_hours' WHEN 4 THEN 'allowed' ELSE 'no_group' END AS decision
FROM device_access_logs l LEFT JOIN best ON best.sn = l.sn AND best.user_id IS NOT DISTINCT FROM l.user_id AND best.seen = l.device_date_time
"""

ACCESS_TIMETABLE_SQL = """
WITH w AS (SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS day, unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS weekday),
p AS (SELECT DISTINCT d.sn, u.user_id, g.id AS group_id FROM devices d JOIN access_groups g ON g.device_id = d.id AND g.is_active
      JOIN group_users m ON m.group_id = g.id AND m.is_allowed JOIN users u ON u.id = m.user_id WHERE u.user_id IS NOT NULL),
r AS (SELECT group_id, day, epoch(CAST(start_time AS TIME)) AS a, epoch(CAST(end_time AS TIME)) AS b, coalesce(allow_cross_midnight, false) AS over_night
      FROM access_rules JOIN w ON days IS NULL OR list_contains(days, weekday) WHERE is_active),
h AS (SELECT group_id, day, a, b FROM r WHERE a <= b
      UNION SELECT group_id, day, a, 86400 FROM r WHERE a > b AND over_night
      UNION SELECT group_id, (day + 1) % 7, 0, b FROM r WHERE a > b AND over_night),
s AS (SELECT DISTINCT sn, user_id, day, a, b FROM p JOIN h USING (group_id)
      UNION SELECT sn, user_id, day, 0, 86400 FROM p, w WHERE group_id NOT IN (SELECT group_id FROM access_rules WHERE is_active AND group_id IS NOT NULL)),
m AS (SELECT *, max(b) OVER (PARTITION BY sn, user_id, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s),
n AS (SELECT *, sum(CASE WHEN a <= before THEN 0 ELSE 1 END) OVER (PARTITION BY sn, user_id, day ORDER BY a, b) AS run FROM m),
o AS (SELECT sn, user_id, day, CAST(min(a) AS BIGINT) AS a, CAST(max(b) AS BIGINT) AS b FROM n GROUP BY sn, user_id, day, run)
SELECT sn, user_id, weekday, printf('%02d:%02d:%02d', a // 3600, a // 60 % 60, a % 60) AS from_time,
       printf('%02d:%02d:%02d', b // 3600, b // 60 % 60, b % 60) AS to_time FROM o JOIN w USING (day)
"""
