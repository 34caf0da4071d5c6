"""SQL statements (DuckDB dialect) of the follow-graph queries.

Each constant states, over a view ``follow_edges`` of the raw export lines,
what the matching query in ``graph_queries`` returns. The tests run them in
DuckDB and compare results with the Spark queries.
"""

from __future__ import annotations

EDGES_CTE = """
WITH parts AS (
  SELECT line, src_file, string_split(line, chr(9)) AS p FROM follow_edges
),
edges AS (
  SELECT p[1] AS follower, p[2] AS followee, src_file
  FROM parts WHERE len(p) >= 2 AND p[1] <> '' AND p[2] <> ''
),
users AS (
  SELECT follower AS user_id FROM edges UNION SELECT followee FROM edges
),
pairs AS (
  SELECT DISTINCT follower, followee FROM edges
)
"""

GRAPH_SIZE_SQL = EDGES_CTE + """
SELECT (SELECT count(*) FROM users) AS num_vertices, (SELECT count(*) FROM pairs) AS num_edges
"""

FOLLOWER_COUNTS_SQL = EDGES_CTE + """
SELECT followee, count(*) AS count FROM edges GROUP BY followee
"""

FOLLOWING_COUNTS_SQL = EDGES_CTE + """
SELECT follower, count(*) AS lines, count(DISTINCT followee) AS distinct_followees
FROM edges GROUP BY follower
"""

DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
SELECT coalesce(c, 0) AS follower_count, count(*) AS users
FROM users LEFT JOIN (SELECT followee, count(*) AS c FROM edges GROUP BY followee) f
  ON f.followee = users.user_id
GROUP BY 1
"""

DANGLING_USERS_SQL = EDGES_CTE + """
SELECT DISTINCT followee AS user_id FROM edges
WHERE followee NOT IN (SELECT follower FROM edges)
"""

UNFOLLOWED_USERS_SQL = EDGES_CTE + """
SELECT follower AS user_id, count(*) AS following FROM edges
WHERE follower NOT IN (SELECT followee FROM edges)
GROUP BY follower
"""

ADJACENCY_LISTS_SQL = EDGES_CTE + """
SELECT u.user_id,
       coalesce(list(e.followee ORDER BY e.followee) FILTER (WHERE e.followee IS NOT NULL), []) AS followees,
       count(e.followee) AS out_degree
FROM users u LEFT JOIN edges e ON e.follower = u.user_id
GROUP BY u.user_id
"""

DUPLICATE_EDGES_SQL = EDGES_CTE + """
SELECT follower, followee, count(*) AS lines, count(DISTINCT src_file) AS files
FROM edges GROUP BY follower, followee HAVING count(*) >= 2
"""

SELF_FOLLOWS_SQL = EDGES_CTE + """
SELECT follower AS user_id, count(*) AS lines FROM edges
WHERE follower = followee GROUP BY follower
"""

MUTUAL_FOLLOW_PAIRS_SQL = EDGES_CTE + """
SELECT p.follower AS user_a, p.followee AS user_b
FROM pairs p JOIN pairs q ON q.follower = p.followee AND q.followee = p.follower
WHERE p.follower < p.followee
"""

GRAPH_RECIPROCITY_SQL = EDGES_CTE + """
SELECT count(*) AS relations,
       count(q.follower) AS reciprocated,
       CASE WHEN count(*) > 0 THEN count(q.follower) / count(*) END AS reciprocity
FROM pairs p LEFT JOIN pairs q ON q.follower = p.followee AND q.followee = p.follower
WHERE p.follower <> p.followee
"""

EDGE_TABLE_SQL = EDGES_CTE + """
SELECT follower, followee, count(*) AS lines FROM edges GROUP BY follower, followee
"""

EDGE_LINE_FLAWS_SQL = """
SELECT line, src_file,
  CASE
    WHEN line = '' THEN 'blank'
    WHEN len(string_split(line, chr(9))) = 1 THEN 'no_tab'
    WHEN string_split(line, chr(9))[1] = '' OR string_split(line, chr(9))[2] = '' THEN 'empty_id'
    WHEN len(string_split(line, chr(9))) > 2 THEN 'extra_fields'
  END AS reason
FROM follow_edges
WHERE line = '' OR len(string_split(line, chr(9))) <> 2
   OR string_split(line, chr(9))[1] = '' OR string_split(line, chr(9))[2] = ''
"""

TOP_FOLLOWED_SQL = EDGES_CTE + """
SELECT followee, count(*) AS count FROM edges GROUP BY followee
ORDER BY count DESC, followee LIMIT 100
"""


def _pagerank_sql(mode: str, rounds: int = 10, damping: float = 0.85) -> str:
    """Unrolled PageRank: one materialized CTE per round."""
    ctes = [
        """deg AS (SELECT u.user_id, count(e.follower) AS out_lines
        FROM users u LEFT JOIN edges e ON e.follower = u.user_id GROUP BY u.user_id)""",
        "n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM users)",
        "r0 AS MATERIALIZED (SELECT user_id, 1.0 / (SELECT n FROM n) AS rank FROM users)",
    ]
    for t in range(1, rounds + 1):
        prev = f"r{t - 1}"
        contrib = f"""SELECT e.followee AS user_id, sum(p.rank / d.out_lines) AS s
            FROM edges e JOIN {prev} p ON p.user_id = e.follower JOIN deg d ON d.user_id = e.follower
            GROUP BY e.followee"""
        dmass = f"""(SELECT coalesce(sum(p.rank), 0.0) FROM {prev} p JOIN deg d
            ON d.user_id = p.user_id WHERE d.out_lines = 0)"""
        base = f"({1.0 - damping} / (SELECT n FROM n) + {damping} * {dmass} / (SELECT n FROM n))"
        if mode == "report":
            body = f"SELECT c.user_id, {base} + {damping} * c.s AS rank FROM ({contrib}) c"
        else:
            body = f"""SELECT u.user_id, {base} + {damping} * coalesce(c.s, 0.0) AS rank
                FROM users u LEFT JOIN ({contrib}) c ON c.user_id = u.user_id"""
        ctes.append(f"r{t} AS MATERIALIZED ({body})")
    return EDGES_CTE + ", " + ",\n".join(ctes) + f"\nSELECT user_id, rank FROM r{rounds}\n"


PAGERANK_REPORT_SQL = _pagerank_sql("report")
PAGERANK_CONSERVING_SQL = _pagerank_sql("conserving")

SIMILAR_USERS_SQL = EDGES_CTE + """,
follows AS (SELECT * FROM pairs WHERE follower <> followee),
sizes AS (SELECT follower, count(*) AS n FROM follows GROUP BY follower),
shared AS (
  SELECT a.follower AS user_id, b.follower AS similar_user, count(*) AS common
  FROM follows a JOIN follows b ON a.followee = b.followee AND a.follower <> b.follower GROUP BY ALL
),
scored AS (
  SELECT user_id, similar_user, common, common / (a.n + b.n - common)::DOUBLE AS similarity
  FROM shared JOIN sizes a ON a.follower = user_id JOIN sizes b ON b.follower = similar_user
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_user) AS INTEGER) AS position,
       similar_user, common, similarity
FROM scored WHERE similarity >= 0.5 QUALIFY position <= 10
"""

_SUGGESTIONS = """
  SELECT a.follower AS user_id, b.followee AS candidate, count(*) AS score
  FROM follows a JOIN follows b ON a.followee = b.follower AND a.follower <> b.followee
  WHERE (a.follower, b.followee) NOT IN (SELECT (follower, followee) FROM follows) GROUP BY ALL
"""

WHO_TO_FOLLOW_SQL = EDGES_CTE + f""",
follows AS (SELECT * FROM pairs WHERE follower <> followee),
scored AS ({_SUGGESTIONS})
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate) AS INTEGER) AS position, candidate, score
FROM scored QUALIFY position <= 5
"""

SUGGESTION_BACKTEST_SQL = EDGES_CTE + f""",
hidden AS (SELECT * FROM pairs WHERE follower <> followee AND md5(follower || chr(9) || followee) LIKE '0%'),
follows AS (SELECT * FROM pairs WHERE follower <> followee AND md5(follower || chr(9) || followee) NOT LIKE '0%'),
scored AS ({_SUGGESTIONS}),
popular AS (SELECT followee AS candidate, count(*) AS score FROM follows GROUP BY followee),
testers AS (SELECT DISTINCT follower AS user_id FROM hidden),
offered AS (
  SELECT 'common_follows' AS method, user_id, candidate, score FROM scored
  UNION ALL
  SELECT 'popularity', user_id, candidate, score FROM testers, popular
  WHERE user_id <> candidate AND (user_id, candidate) NOT IN (SELECT (follower, followee) FROM follows)
),
best AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, candidate) <= 5),
found AS (SELECT method, count(*) AS hits FROM best JOIN hidden ON follower = user_id AND followee = candidate GROUP BY method),
asked AS (SELECT count(DISTINCT follower) AS users, count(*) AS held_out FROM hidden)
SELECT method, users, held_out, coalesce(hits, 0) AS hits, CASE WHEN held_out > 0 THEN coalesce(hits, 0) / held_out END AS recall
FROM (VALUES ('common_follows'), ('popularity')) m(method) CROSS JOIN asked LEFT JOIN found USING (method)
"""

SQL_BY_QUERY = {
    "similar_users_topk": SIMILAR_USERS_SQL,
    "who_to_follow": WHO_TO_FOLLOW_SQL,
    "who_to_follow_backtest": SUGGESTION_BACKTEST_SQL,
    "graph_size": GRAPH_SIZE_SQL,
    "follower_counts": FOLLOWER_COUNTS_SQL,
    "following_counts": FOLLOWING_COUNTS_SQL,
    "degree_distribution": DEGREE_DISTRIBUTION_SQL,
    "dangling_users": DANGLING_USERS_SQL,
    "unfollowed_users": UNFOLLOWED_USERS_SQL,
    "adjacency_lists": ADJACENCY_LISTS_SQL,
    "duplicate_edges": DUPLICATE_EDGES_SQL,
    "self_follows": SELF_FOLLOWS_SQL,
    "mutual_follow_pairs": MUTUAL_FOLLOW_PAIRS_SQL,
    "graph_reciprocity": GRAPH_RECIPROCITY_SQL,
    "edge_table_build": EDGE_TABLE_SQL,
    "edge_line_validation": EDGE_LINE_FLAWS_SQL,
    "top_followed": TOP_FOLLOWED_SQL,
    "pagerank_report": PAGERANK_REPORT_SQL,
    "pagerank_conserving": PAGERANK_CONSERVING_SQL,
}
