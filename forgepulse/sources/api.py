"""Forge API responses: unwrapping stored responses, and a paged-API data source.

A usable response has status 200, a body that parses as JSON and a connection
object at ``data.repository.<entity>`` (``...defaultBranchRef.target.history``
for commit history). Each element of the connection's ``edges`` becomes one
row; unusable responses go to quarantine with their status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EDGE = (
    "STRUCT<starredAt: STRING, node: STRUCT<id: STRING, createdAt: STRING, committedDate: STRING>>"
)
_CONNECTION = f"STRUCT<edges: ARRAY<{_EDGE}>, pageInfo: STRUCT<endCursor: STRING, hasNextPage: BOOLEAN>>"
BODY_DDL = (
    f"data STRUCT<repository: STRUCT<stargazers: {_CONNECTION}, forks: {_CONNECTION}, "
    f"watchers: {_CONNECTION}, issues: {_CONNECTION}, pullRequests: {_CONNECTION}, "
    f"defaultBranchRef: STRUCT<target: STRUCT<history: {_CONNECTION}>>>>"
)

# Connection name per entity; history sits under the default branch's target.
CONNECTIONS = ("stargazers", "forks", "watchers", "issues", "pullRequests", "history")

EDGE_COLUMNS = [
    "response_id", "edge_index", "repo", "entity", "node_id", "event_time", "end_cursor", "has_next_page",
]
EDGES_DDL = (
    "response_id BIGINT, edge_index INT, repo STRING, entity STRING, node_id STRING, "
    "event_time TIMESTAMP, end_cursor STRING, has_next_page BOOLEAN"
)


def _connection(body: Column, entity: Column) -> Column:
    repo = body["data"]["repository"]
    conn = F.when(entity == "history", repo["defaultBranchRef"]["target"]["history"])
    for name in CONNECTIONS[:-1]:
        conn = conn.when(entity == name, repo[name])
    return conn


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``_conn`` (the connection struct or NULL) and ``usable``."""
    # As the only element of an array, a body followed by other text does not parse.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"ARRAY<STRUCT<{BODY_DDL.replace('data STRUCT', 'data: STRUCT', 1)}>>", {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    conn = F.when(F.col("status") == 200, _connection(parsed, F.col("entity")))
    return responses.withColumn("_conn", conn).withColumn("usable", F.col("_conn").isNotNull())


def unwrap_edges(parsed: DataFrame) -> DataFrame:
    """One row per edge of each usable response, in array order (0-based ``edge_index``)."""
    usable = parsed.filter("usable")
    exploded = usable.select(
        "response_id", "repo", "entity", F.col("_conn.pageInfo").alias("_page"),
        F.posexplode("_conn.edges").alias("edge_index", "_edge"),
    )
    time_text = (
        F.when(F.col("entity") == "stargazers", F.col("_edge.starredAt"))
        .when(F.col("entity") == "history", F.col("_edge.node.committedDate"))
        .otherwise(F.col("_edge.node.createdAt"))
    )
    return exploded.select(
        "response_id",
        F.col("edge_index").cast("int").alias("edge_index"),
        "repo",
        "entity",
        F.col("_edge.node.id").alias("node_id"),
        F.try_to_timestamp(time_text).alias("event_time"),
        F.col("_page.endCursor").alias("end_cursor"),
        F.col("_page.hasNextPage").alias("has_next_page"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Responses without a usable connection, with their status and a reason."""
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.from_json(F.col("body"), "m MAP<STRING, STRING>").isNull(), F.lit("unparseable"))
        .otherwise(F.lit("no connection"))
    )
    return parsed.filter(~F.col("usable")).select(
        "response_id", "repo", "entity", "page", "fetched_at", "status", reason.alias("reason")
    )


# Reference SQL for DuckDB over ``api_responses``; the test suite compares the
# landed edges with this statement.

LAND_API_PAGES_SQL = """
WITH p AS (
  SELECT response_id, repo, entity, try(json(body)) AS j FROM api_responses WHERE status = 200),
c AS (
  SELECT response_id, repo, entity,
         CASE WHEN entity = 'history' THEN json_extract(j, '$.data.repository.defaultBranchRef.target.history')
              ELSE json_extract(j, '$.data.repository.' || entity) END AS conn
  FROM p WHERE j IS NOT NULL),
u AS (SELECT * FROM c WHERE json_type(conn) = 'OBJECT'),
e AS (
  SELECT response_id, repo, entity, conn, unnest(range(CAST(json_array_length(conn, '$.edges') AS BIGINT))) AS i
  FROM u WHERE json_type(conn, '$.edges') = 'ARRAY')
SELECT response_id, CAST(i AS INTEGER) AS edge_index, repo, entity,
       json_extract_string(conn, '$.edges[' || i || '].node.id') AS node_id,
       timezone('UTC', CAST(json_extract_string(conn, '$.edges[' || i || ']' ||
         CASE entity WHEN 'stargazers' THEN '.starredAt' WHEN 'history' THEN '.node.committedDate'
                     ELSE '.node.createdAt' END) AS TIMESTAMPTZ)) AS event_time,
       json_extract_string(conn, '$.pageInfo.endCursor') AS end_cursor,
       CAST(json_extract(conn, '$.pageInfo.hasNextPage') AS BOOLEAN) AS has_next_page
FROM e
"""
