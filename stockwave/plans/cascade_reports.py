"""Repost reports over the ``messages``, ``reposts``, ``users`` and
``message_texts`` tables of a folder.

Each ``*_SQL`` constant states the same report in plain SQL over views named
after the tables; tests compare the report with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import cascade as cas
from stockwave.operators import coverage, graph, reach, sketches, social
from stockwave.plans import jobs
from stockwave.session import scratch_path
from stockwave.sources.tables import read_table

WAVE_DEPTH = 3          # depth the wave reports trace to
COMPACT_DEPTH = 6       # depth of the compact (walk-counted) waves
SPREADER_DEPTH = 2      # deepest wave a spreader ranking looks at
TOP_K = 40              # rows in the spreader and influence rankings
SEEDS = 40              # users chosen for a campaign


def _social(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "messages"), read_table(spark, folder, "reposts")


def repost_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cas.repost_counts(read_table(spark, folder, "reposts"))


def next_wave(spark: SparkSession, folder: str) -> DataFrame:
    return cas.next_wave(*_social(spark, folder))


def wave_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cas.wave_counts(*_social(spark, folder), depth=0)


def cascade_waves(spark: SparkSession, folder: str) -> DataFrame:
    return cas.cascade_waves(*_social(spark, folder), max_depth=WAVE_DEPTH)


def cascade_waves_compact(spark: SparkSession, folder: str) -> DataFrame:
    return cas.cascade_waves_compact(*_social(spark, folder), max_depth=COMPACT_DEPTH)


def top_spreaders(spark: SparkSession, folder: str) -> DataFrame:
    compact = cas.cascade_waves_compact(*_social(spark, folder), max_depth=SPREADER_DEPTH)
    return cas.top_spreaders(compact, SPREADER_DEPTH, TOP_K)


def user_influence(spark: SparkSession, folder: str) -> DataFrame:
    compact = cas.cascade_waves_compact(*_social(spark, folder), max_depth=SPREADER_DEPTH)
    return cas.user_influence(compact, SPREADER_DEPTH, TOP_K)


def named_spreaders(spark: SparkSession, folder: str) -> DataFrame:
    return cas.named_spreaders(top_spreaders(spark, folder), read_table(spark, folder, "users"),
                               read_table(spark, folder, "message_texts"))


def wave_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cas.wave_profile(cas.cascade_waves_compact(*_social(spark, folder),
                                                      max_depth=WAVE_DEPTH))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return social.user_activity(*_social(spark, folder), read_table(spark, folder, "users"))


def user_reach(spark: SparkSession, folder: str) -> DataFrame:
    return social.user_reach(read_table(spark, folder, "reposts"))


def top_messages(spark: SparkSession, folder: str) -> DataFrame:
    return social.top_messages(read_table(spark, folder, "reposts"))


def author_stats(spark: SparkSession, folder: str) -> DataFrame:
    return social.author_stats(*_social(spark, folder))


def repost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return social.repost_anomalies(*_social(spark, folder))


def user_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return social.user_name_conflicts(read_table(spark, folder, "users"))


def reciprocal_reposts(spark: SparkSession, folder: str) -> DataFrame:
    return social.reciprocal_reposts(read_table(spark, folder, "reposts"))


def spreader_retention(spark: SparkSession, folder: str) -> DataFrame:
    return social.spreader_retention(read_table(spark, folder, "repost_log"))


def cascade_first_depth(spark: SparkSession, folder: str) -> DataFrame:
    return reach.first_depths(*_social(spark, folder))


def cascade_summary(spark: SparkSession, folder: str) -> DataFrame:
    messages, reposts = _social(spark, folder)
    return reach.cascade_summary(messages, reposts, reach.first_depths(messages, reposts))


def unreachable_reposts(spark: SparkSession, folder: str) -> DataFrame:
    messages, reposts = _social(spark, folder)
    return reach.unreachable_reposts(reposts, reach.first_depths(messages, reposts))


def cascade_back_edges(spark: SparkSession, folder: str) -> DataFrame:
    messages, reposts = _social(spark, folder)
    return reach.cascade_back_edges(reposts, reach.first_depths(messages, reposts))


def reach_by_depth(spark: SparkSession, folder: str) -> DataFrame:
    return reach.reach_by_depth(reach.first_depths(*_social(spark, folder)))


def influence_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank(read_table(spark, folder, "reposts"), iterations=20)


def repost_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(read_table(spark, folder, "reposts"))


def distinct_subscribers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_subscribers_approx(read_table(spark, folder, "reposts"))


def heavy_spreaders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_spreaders(read_table(spark, folder, "reposts"))


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return social.follow_suggestions(read_table(spark, folder, "reposts"))


def campaign_seeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """The users who together reach the most people, in the order to pick them."""
    return coverage.campaign_seeds(read_table(spark, folder, "reposts"), SEEDS)


def cascade_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each message spreads; the arrivals are written to the scratch folder."""
    return jobs.cascade_speed_job(read_table(spark, folder, "messages"), read_table(spark, folder, "repost_log"),
                                  scratch_path(spark, "arrivals"))



# ---------------------------------------------------------------------------
# Equivalent SQL
# ---------------------------------------------------------------------------

REPOST_COUNTS_SQL = """
SELECT user_id, message_id, count(*) AS repost_count FROM reposts GROUP BY user_id, message_id
"""

NEXT_WAVE_SQL = """
SELECT r.subscriber_id AS user_id, r.message_id
FROM messages m JOIN reposts r ON r.user_id = m.user_id AND r.message_id = m.message_id
"""

WAVE_COUNTS_SQL = f"""
SELECT m.user_id, m.message_id, c.repost_count, 0 AS depth
FROM messages m JOIN ({REPOST_COUNTS_SQL}) c
  ON c.user_id = m.user_id AND c.message_id = m.message_id
"""


def _walks_sql(max_depth: int) -> str:
    return f"""
WITH RECURSIVE w(user_id, message_id, depth) AS (
  SELECT user_id, message_id, 0 FROM messages
  WHERE user_id IS NOT NULL AND message_id IS NOT NULL
  UNION ALL
  SELECT r.subscriber_id, r.message_id, w.depth + 1
  FROM w JOIN reposts r ON r.user_id = w.user_id AND r.message_id = w.message_id
  WHERE w.depth < {max_depth} AND r.subscriber_id IS NOT NULL)
SELECT w.user_id, w.message_id, c.repost_count, CAST(w.depth AS INTEGER) AS depth
FROM w JOIN ({REPOST_COUNTS_SQL}) c ON c.user_id = w.user_id AND c.message_id = w.message_id
"""


CASCADE_WAVES_SQL = _walks_sql(WAVE_DEPTH)

CASCADE_WAVES_COMPACT_SQL = f"""
SELECT user_id, message_id, depth, repost_count, count(*) AS walks
FROM ({_walks_sql(COMPACT_DEPTH)}) x GROUP BY user_id, message_id, depth, repost_count
"""

TOP_SPREADERS_SQL = f"""
SELECT * FROM ({CASCADE_WAVES_SQL}) x WHERE depth <= {SPREADER_DEPTH}
ORDER BY repost_count DESC, depth, message_id, user_id LIMIT {TOP_K}
"""

USER_INFLUENCE_SQL = f"""
SELECT user_id, sum(repost_count) AS total_reposts, count(*) AS message_count
FROM (SELECT DISTINCT user_id, message_id, repost_count FROM ({CASCADE_WAVES_SQL}) x
      WHERE depth <= {SPREADER_DEPTH}) d
GROUP BY user_id ORDER BY total_reposts DESC, user_id LIMIT {TOP_K}
"""

NAMED_SPREADERS_SQL = f"""
SELECT t.user_id, t.message_id, t.repost_count, t.depth, u.first_name, u.last_name, m.text
FROM ({TOP_SPREADERS_SQL}) t
LEFT JOIN (SELECT DISTINCT user_id, first_name, last_name FROM users) u ON u.user_id = t.user_id
LEFT JOIN (SELECT DISTINCT message_id, text FROM message_texts) m ON m.message_id = t.message_id
"""

WAVE_PROFILE_SQL = f"""
SELECT message_id, depth, count(*) AS wave_rows, count(DISTINCT user_id) AS distinct_users,
       sum(repost_count) AS total_reposts
FROM ({CASCADE_WAVES_SQL}) x GROUP BY message_id, depth
"""

USER_ACTIVITY_SQL = """
WITH ids AS (SELECT user_id FROM messages WHERE user_id IS NOT NULL
             UNION SELECT user_id FROM reposts WHERE user_id IS NOT NULL
             UNION SELECT subscriber_id FROM reposts WHERE subscriber_id IS NOT NULL)
SELECT ids.user_id,
       (SELECT count(DISTINCT message_id) FROM messages m WHERE m.user_id = ids.user_id) AS authored,
       (SELECT count(*) FROM reposts r WHERE r.subscriber_id = ids.user_id) AS reposts_made,
       (SELECT count(*) FROM reposts r WHERE r.user_id = ids.user_id) AS reposted_from,
       EXISTS (SELECT 1 FROM users u WHERE u.user_id = ids.user_id) AS in_directory
FROM ids
"""

USER_REACH_SQL = """
SELECT user_id, count(*) AS repost_rows,
       count(DISTINCT CASE WHEN subscriber_id <> user_id THEN subscriber_id END)
         AS distinct_subscribers,
       count(DISTINCT message_id) AS messages
FROM reposts WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY repost_rows DESC, message_id) AS INTEGER) AS rank,
       message_id, repost_rows, distinct_subscribers
FROM (SELECT message_id, count(*) AS repost_rows,
             count(DISTINCT subscriber_id) AS distinct_subscribers
      FROM reposts WHERE message_id IS NOT NULL GROUP BY message_id) t
ORDER BY rank LIMIT 20
"""

AUTHOR_STATS_SQL = """
WITH a AS (SELECT DISTINCT user_id, message_id FROM messages
           WHERE user_id IS NOT NULL AND message_id IS NOT NULL)
SELECT a.user_id, count(*) AS messages,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM reposts r WHERE r.message_id = a.message_id))
         AS reposted_messages,
       CAST(coalesce(sum((SELECT count(*) FROM reposts r
                          WHERE r.message_id = a.message_id AND r.user_id = a.user_id)), 0)
            AS BIGINT) AS direct_reposts
FROM a GROUP BY a.user_id
"""

REPOST_ANOMALIES_SQL = """
SELECT r.message_id, count(*) AS total_rows,
       count(*) FILTER (WHERE subscriber_id = user_id) AS self_loops,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, subscriber_id FROM reposts r2
                                         WHERE r2.message_id IS NOT DISTINCT FROM r.message_id) d)
         AS repeated_rows,
       count(*) FILTER (WHERE subscriber_id IS NULL) AS null_subscribers,
       coalesce(bool_or(EXISTS (SELECT 1 FROM messages m WHERE m.message_id = r.message_id)), false)
         AS known
FROM reposts r GROUP BY r.message_id
"""

USER_NAME_CONFLICTS_SQL = """
SELECT e.user_id, e.entries, v.variants
FROM (SELECT user_id, count(*) AS entries FROM users WHERE user_id IS NOT NULL GROUP BY user_id) e
JOIN (SELECT user_id, count(*) AS variants
      FROM (SELECT DISTINCT user_id, first_name, last_name FROM users WHERE user_id IS NOT NULL) d
      GROUP BY user_id) v ON e.user_id = v.user_id
WHERE v.variants >= 2
"""

RECIPROCAL_REPOSTS_SQL = """
WITH d AS (SELECT subscriber_id AS a, user_id AS b, count(*) AS n FROM reposts
           WHERE user_id IS NOT NULL AND subscriber_id IS NOT NULL AND user_id <> subscriber_id
           GROUP BY 1, 2)
SELECT x.a AS user_a, x.b AS user_b, x.n AS a_from_b, y.n AS b_from_a
FROM d x JOIN d y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

SPREADER_RETENTION_SQL = """
SELECT user_id, count(*) AS messages, count(*) FILTER (WHERE times >= 2) AS messages_again,
       count(*) FILTER (WHERE times >= 2) / count(*) AS retention
FROM (SELECT subscriber_id AS user_id, message_id, count(DISTINCT event_time) AS times FROM repost_log
      WHERE subscriber_id IS NOT NULL AND message_id IS NOT NULL GROUP BY 1, 2) t
GROUP BY user_id
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT subscriber_id AS a, user_id AS b FROM reposts
           WHERE user_id IS NOT NULL AND subscriber_id IS NOT NULL AND user_id <> subscriber_id),
c AS (SELECT x.a AS user_id, y.b AS suggested_id, count(*) AS common FROM f x JOIN f y ON x.b = y.a
      WHERE x.a <> y.b AND NOT EXISTS (SELECT 1 FROM f z WHERE z.a = x.a AND z.b = y.b) GROUP BY 1, 2),
n AS (SELECT b, count(*) AS followers FROM f GROUP BY b)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, followers DESC, suggested_id) AS rank,
       suggested_id, common, followers
FROM c JOIN n ON n.b = c.suggested_id QUALIFY rank <= 10
"""
