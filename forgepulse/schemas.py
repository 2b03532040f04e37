"""Declared schemas of the landed tables.

The API's field selections fix these shapes; declaring them keeps a page with
all-null fields, or times written as text, from being inferred as something
else. Every field is nullable, as the API makes no promise.
"""

from __future__ import annotations

LANDING_DDL = "repo STRING, page INT, fetched_at TIMESTAMP"

STAR_NODE_DDL = (
    "STRUCT<id: STRING, login: STRING, name: STRING, bio: STRING, company: STRING, "
    "createdAt: TIMESTAMP, updatedAt: TIMESTAMP>"
)
WATCHER_NODE_DDL = (
    "STRUCT<id: STRING, login: STRING, name: STRING, company: STRING, "
    "createdAt: TIMESTAMP, updatedAt: TIMESTAMP>"
)
FORK_NODE_DDL = (
    "STRUCT<owner: STRUCT<login: STRING>, name: STRING, createdAt: TIMESTAMP, "
    "updatedAt: TIMESTAMP>"
)
LABELS_DDL = "STRUCT<edges: ARRAY<STRUCT<node: STRUCT<name: STRING>>>>"
COMMENTS_DDL = (
    "STRUCT<edges: ARRAY<STRUCT<node: STRUCT<body: STRING, "
    "author: STRUCT<login: STRING>>>>>"
)
ISSUE_NODE_DDL = (
    f"STRUCT<title: STRING, number: BIGINT, id: STRING, url: STRING, labels: {LABELS_DDL}, "
    f"state: STRING, stateReason: STRING, closed: BOOLEAN, body: STRING, "
    f"comments: {COMMENTS_DDL}, createdAt: TIMESTAMP, updatedAt: TIMESTAMP, "
    f"closedAt: TIMESTAMP, author: STRUCT<login: STRING>>"
)
PULL_NODE_DDL = (
    f"STRUCT<title: STRING, number: BIGINT, id: STRING, url: STRING, labels: {LABELS_DDL}, "
    f"createdAt: TIMESTAMP, updatedAt: TIMESTAMP, closedAt: TIMESTAMP, "
    f"mergedAt: TIMESTAMP, author: STRUCT<login: STRING>>"
)
PERSON_DDL = "STRUCT<name: STRING, email: STRING, date: TIMESTAMP>"
COMMIT_NODE_DDL = (
    f"STRUCT<id: STRING, message: STRING, author: {PERSON_DDL}, committer: {PERSON_DDL}, "
    f"authoredDate: TIMESTAMP, committedDate: TIMESTAMP, additions: BIGINT, "
    f"deletions: BIGINT, messageHeadline: STRING, messageBody: STRING>"
)

# Edge columns of each entity, after the landing columns.
EDGE_DDL = {
    "stars": f"starredAt TIMESTAMP, node {STAR_NODE_DDL}",
    "watchers": f"node {WATCHER_NODE_DDL}",
    "forks": f"node {FORK_NODE_DDL}",
    "issues": f"node {ISSUE_NODE_DDL}",
    "pulls": f"node {PULL_NODE_DDL}",
    "commits": f"node {COMMIT_NODE_DDL}",
}

# Landed table name of each entity.
RAW_TABLES = {
    "commits": "raw_commits",
    "issues": "raw_issues",
    "pulls": "raw_pulls",
    "forks": "raw_forks",
    "stars": "raw_stars",
    "watchers": "raw_watchers",
}

# The order in which reports list the six entities.
ENTITIES = ("commits", "issues", "pulls", "forks", "stars", "watchers")

# API connection name of each entity; commits come from the history connection.
API_ENTITY = {
    "stars": "stargazers",
    "watchers": "watchers",
    "forks": "forks",
    "issues": "issues",
    "pulls": "pullRequests",
    "commits": "history",
}

DOWNLOADS_DDL = (
    "date DATE, project STRING, version STRING, country_code STRING, "
    "installer STRING, type STRING, count BIGINT"
)

API_RESPONSES_DDL = (
    "response_id BIGINT, repo STRING, entity STRING, page INT, fetched_at TIMESTAMP, "
    "status INT, body STRING"
)


# Edge column names of each entity (``node``, and ``starredAt`` for stars).
EDGE_COLUMNS = {
    "stars": ["starredAt", "node"],
    "watchers": ["node"],
    "forks": ["node"],
    "issues": ["node"],
    "pulls": ["node"],
    "commits": ["node"],
}


def raw_schema(entity: str) -> str:
    """DDL of a landed entity table: landing columns, then edge columns."""
    return f"{LANDING_DDL}, {EDGE_DDL[entity]}"


def edge_schema(entity: str) -> str:
    """DDL of one edge as it appears in a page file."""
    return EDGE_DDL[entity]
