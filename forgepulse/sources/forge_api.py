"""A Spark data source that pages through the forge's GraphQL API, as a batch or as a stream.

One input partition per (repository, entity), so many repositories page in
parallel on the executors while each listing stays sequential (a page's
cursor comes from the page before). Every page is yielded as one row, and so is
every failed response; ``page`` counts the rows of a listing. The columns are
those of recorded exchanges, so ``forgepulse.jobs.lake.refresh_lake`` reads the
landed rows as they are. An issue's comments beyond its first 100 are fetched
page by page and put into the issue's row before it is yielded. A request
without a usable page (an error status, or a body without the connection) is
retried with the same cursor; when ``retries`` run out the read fails and names
the listing, so no listing is cut short silently.

A stream's offset holds each listing's cursor and page. Before a batch, the driver
asks for cursors alone, up to ``pages`` ahead in every listing; the executors then
fetch the pages between the old and the new cursor. A stream that was stopped
goes on after the last page it landed, and ends when no listing has another page.

Options: ``repos`` (comma-separated ``owner/name``), ``entities`` (default
all six), ``endpoint``, ``token_env`` (name of the environment variable holding
the token, on the executors and for a stream on the driver too), ``retries``
(default 2) and ``pages`` (default 20).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Generator, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SIZE = 100
SCHEMA = (
    "repo STRING, entity STRING, page INT, fetched_at TIMESTAMP, status INT, body STRING, "
    "exchange_id BIGINT, listing_id BIGINT, after_cursor STRING, attempt INT"
)
#: Listings whose cursors the driver asks for at the same time.
CURSOR_REQUESTS = 16
ENTITIES = ("stargazers", "watchers", "forks", "issues", "pullRequests", "history")

# Field selections of one edge per connection, as the API names them.
COMMENT_FIELDS = "{ edges { node { body author { login } } } pageInfo { endCursor hasNextPage } }"
LABELS = "labels(first: 100) { edges { node { name } } }"
EDGE_FIELDS = {
    "stargazers": "starredAt node { id login name bio company createdAt updatedAt }",
    "watchers": "node { id login name company createdAt updatedAt }",
    "forks": "node { owner { login } name createdAt updatedAt }",
    "issues": (
        f"node {{ title number id url {LABELS} state stateReason closed body "
        f"comments(first: {PAGE_SIZE}) {COMMENT_FIELDS} "
        "createdAt updatedAt closedAt author { login } }"
    ),
    "pullRequests": f"node {{ title number id url {LABELS} createdAt updatedAt closedAt mergedAt author {{ login }} }}",
    "history": (
        "node { id message author { name email date } committer { name email date } authoredDate "
        "committedDate additions deletions messageHeadline messageBody }"
    ),
}


#: The paging query of one issue's comments.
COMMENTS_QUERY = (
    "query($issue: ID!, $cursor: String) { node(id: $issue) { ... on Issue "
    f"{{ comments(first: {PAGE_SIZE}, after: $cursor) {COMMENT_FIELDS} }} }} }}"
)


def graphql_query(entity: str, edges: bool = True) -> str:
    """The paging query of one connection, 100 edges after ``$cursor``; without ``edges``, only where that page ends."""
    fields = f"edges {{ {EDGE_FIELDS[entity]} }} " if edges else ""
    conn = f"{{ {fields}pageInfo {{ endCursor hasNextPage }} }}"
    page = f"(first: {PAGE_SIZE}, after: $cursor)"
    if entity == "history":
        body = f"defaultBranchRef {{ target {{ ... on Commit {{ history{page} {conn} }} }} }}"
    else:
        body = f"{entity}{page} {conn}"
    return (
        "query($owner: String!, $name: String!, $cursor: String) "
        f"{{ repository(owner: $owner, name: $name) {{ {body} }} }}"
    )


def page_info(body: str, entity: str) -> dict | None:
    """``pageInfo`` of a response body, or None when it has no usable connection."""
    try:
        repo = json.loads(body)["data"]["repository"]
        conn = repo["defaultBranchRef"]["target"]["history"] if entity == "history" else repo[entity]
        return conn.get("pageInfo") or {}
    except (ValueError, KeyError, TypeError, AttributeError):
        return None


def comments_page(body: str) -> dict | None:
    """The comments connection of an answer to ``COMMENTS_QUERY``, or None when it has no usable one."""
    try:
        comments = json.loads(body)["data"]["node"]["comments"]
        return comments if isinstance(comments["edges"], list) and comments["pageInfo"] else None
    except (ValueError, KeyError, TypeError):
        return None


class HttpTransport:
    def __init__(self, endpoint: str, token_env: str):
        self.endpoint = endpoint
        self.token = os.environ.get(token_env, "")

    def fetch(self, repo: str, entity: str, cursor: str | None) -> tuple[int, str]:
        owner, name = repo.split("/", 1)
        return self._post(graphql_query(entity), {"owner": owner, "name": name, "cursor": cursor})

    def fetch_cursor(self, repo: str, entity: str, cursor: str | None) -> tuple[int, str]:
        owner, name = repo.split("/", 1)
        return self._post(graphql_query(entity, edges=False), {"owner": owner, "name": name, "cursor": cursor})

    def fetch_comments(self, issue: str, cursor: str | None) -> tuple[int, str]:
        return self._post(COMMENTS_QUERY, {"issue": issue, "cursor": cursor})

    def _post(self, query: str, variables: dict) -> tuple[int, str]:
        req = urllib.request.Request(
            self.endpoint, data=json.dumps({"query": query, "variables": variables}).encode(), method="POST",
            headers={"Authorization": f"bearer {self.token}", "Content-Type": "application/json"},
        )
        try:
            with urllib.request.urlopen(req, timeout=60) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class Listing(InputPartition):
    """One fetch of a repository's entity, from a place in it on; ``until`` is the page to stop after."""

    def __init__(self, repo: str, entity: str, cursor: str | None = None, page: int = 0, until: int | None = None):
        super().__init__((repo, entity, cursor, page, until))
        self.repo, self.entity, self.cursor, self.page, self.until = repo, entity, cursor, page, until


def _number(*names: object) -> int:
    """A positive 63-bit number that the names determine."""
    return int.from_bytes(hashlib.sha256(json.dumps(names).encode()).digest()[:8]) >> 1


class Pager:
    """Fetches listings with the options of the data source."""

    def __init__(self, options: dict, connect: Callable[[dict], object]):
        self.options, self.connect = options, connect
        self.repos = [r.strip() for r in options.get("repos", "").split(",") if r.strip()]
        self.entities = [e.strip() for e in options.get("entities", ",".join(ENTITIES)).split(",") if e.strip()]
        self.retries = int(options.get("retries", "2"))

    def listings(self) -> list[Listing]:
        return [Listing(r, e) for r in self.repos for e in self.entities]

    def _ask(self, listing: Listing, fetch: Callable[[], tuple[int, str]], find: Callable[[str], dict | None], after: str) -> Generator:
        """Yields time, status and body of each failed answer; returns the usable one's time and body, and what ``find`` sees in it."""
        for failures in itertools.count(1):
            status, body = fetch()
            at = dt.datetime.now(dt.timezone.utc)
            found = find(body) if status == 200 else None
            if found is not None:
                return at, body, found
            yield at, status, body
            if failures > self.retries:
                raise RuntimeError(
                    f"{listing.repo} {listing.entity}: {failures} requests after {after} gave no usable page, the last one status {status}"
                )
            time.sleep(min(60, 2 ** failures))

    def _with_all_comments(self, listing: Listing, transport, body: str) -> Generator:
        """Returns the page with the further comments of its issues; yields as ``_ask`` does."""
        page, changed = json.loads(body), False
        for edge in page["data"]["repository"]["issues"].get("edges") or []:
            issue = (edge or {}).get("node") or {}
            comments = issue.get("comments") or {}
            while (comments.get("pageInfo") or {}).get("hasNextPage"):
                cursor = comments["pageInfo"]["endCursor"]
                _, _, more = yield from self._ask(
                    listing, lambda: transport.fetch_comments(issue["id"], cursor), comments_page, f"comment cursor {cursor!r} of issue {issue['id']}"
                )
                comments["edges"] += more["edges"]
                comments["pageInfo"], changed = more["pageInfo"], True
        return json.dumps(page) if changed else body

    def _page(self, listing: Listing, transport, cursor: str | None) -> Generator:
        """Yields time, status and body of every answer, the page last; returns its ``pageInfo``."""
        at, body, info = yield from self._ask(
            listing, lambda: transport.fetch(listing.repo, listing.entity, cursor), lambda body: page_info(body, listing.entity), f"cursor {cursor!r}"
        )
        if listing.entity == "issues":
            body = yield from self._with_all_comments(listing, transport, body)
        yield at, 200, body
        return info

    def read(self, listing: Listing) -> Iterator[tuple]:
        transport, cursor, info = self.connect(self.options), listing.cursor, {}
        rows, listing_id = itertools.count(listing.page + 1), _number(listing.repo, listing.entity)

        def numbered(cursor: str | None) -> Generator:
            answers, attempt = self._page(listing, transport, cursor), 0
            while True:
                try:
                    at, status, body = next(answers)
                except StopIteration as end:
                    return end.value
                attempt += 1
                exchange_id = _number(listing.repo, listing.entity, cursor, attempt)
                yield listing.repo, listing.entity, next(rows), at, status, body, exchange_id, listing_id, cursor or "", attempt

        for done in itertools.count(listing.page + 1):
            info = yield from numbered(cursor)
            if not info.get("hasNextPage") or done == listing.until:
                return
            cursor = info.get("endCursor")

    def ahead(self, listing: Listing, pages: int) -> dict:
        """Where the listing is after up to ``pages`` more pages, found without fetching them."""
        transport, place = self.connect(self.options), {"cursor": listing.cursor, "page": listing.page, "more": True}
        while place["more"] and place["page"] < listing.page + pages:
            cursor = place["cursor"]
            answers = self._ask(
                listing, lambda: transport.fetch_cursor(listing.repo, listing.entity, cursor), lambda body: page_info(body, listing.entity), f"cursor {cursor!r}"
            )
            while True:
                try:
                    next(answers)
                except StopIteration as end:
                    info = end.value[2]
                    break
            place = {"cursor": info.get("endCursor"), "page": place["page"] + 1, "more": bool(info.get("hasNextPage"))}
        return place


def connect_http(options: dict) -> HttpTransport:
    return HttpTransport(options.get("endpoint", "https://api.github.com/graphql"), options.get("token_env", "FORGE_TOKEN"))


class ForgeApiReader(DataSourceReader):
    def __init__(self, options: dict, connect: Callable[[dict], object] = connect_http):
        self.pager = Pager(options, connect)

    def partitions(self) -> list[Listing]:
        return self.pager.listings()

    def read(self, partition: Listing) -> Iterator[tuple]:
        return self.pager.read(partition)


class ForgeApiStreamReader(DataSourceStreamReader):
    """Offsets map each listing, ``owner/name entity``, to its ``cursor``, its ``page`` and whether there is ``more``."""

    def __init__(self, options: dict, connect: Callable[[dict], object] = connect_http):
        self.pager = Pager(options, connect)
        self.pages = int(options.get("pages", "20"))
        self.reached = None

    def initialOffset(self) -> dict:
        return {f"{x.repo} {x.entity}": {"cursor": None, "page": 0, "more": True} for x in self.pager.listings()}

    def latestOffset(self) -> dict:
        start = self.initialOffset() if self.reached is None else self.reached
        places = [(*name.split(" "), place) for name, place in start.items()]

        def move(repo: str, entity: str, place: dict) -> dict:
            return self.pager.ahead(Listing(repo, entity, place["cursor"], place["page"]), self.pages) if place["more"] else place

        with ThreadPoolExecutor(CURSOR_REQUESTS) as pool:
            self.reached = dict(zip(start, pool.map(lambda p: move(*p), places)))
        return self.reached

    def partitions(self, start: dict, end: dict) -> list[Listing]:
        if self.reached is None:  # a restarted stream plans its last batch first
            self.reached = end
        return [
            Listing(*name.split(" "), start[name]["cursor"], start[name]["page"], place["page"])
            for name, place in end.items() if place["page"] > start[name]["page"]
        ]

    def read(self, partition: Listing) -> Iterator[tuple]:
        return self.pager.read(partition)


class ForgeApiDataSource(DataSource):
    """``spark.read`` or ``spark.readStream.format("forgeapi")``: API responses, one row per request.

    A subclass with another ``connect`` reaches the API in another way: it takes
    the options and returns an object with the methods of ``HttpTransport``.
    """

    connect = staticmethod(connect_http)

    @classmethod
    def name(cls) -> str:
        return "forgeapi"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ForgeApiReader(dict(self.options), self.connect)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ForgeApiStreamReader(dict(self.options), self.connect)


def _load(spark, reader, repos: list[str], entities: list[str] | None, source: type[DataSource], options: dict[str, str]):
    spark.dataSource.register(source)
    reader = reader.format(source.name()).option("repos", ",".join(repos)).options(**options)
    return (reader.option("entities", ",".join(entities)) if entities else reader).load()


def read_api(spark, repos: list[str], entities: list[str] | None = None, source: type[DataSource] = ForgeApiDataSource, **options: str):
    """API responses for ``repos`` x ``entities`` as a DataFrame (registers the source)."""
    return _load(spark, spark.read, repos, entities, source, options)


def stream_api(spark, repos: list[str], entities: list[str] | None = None, source: type[DataSource] = ForgeApiDataSource, **options: str):
    """The same responses as a stream, which resumes each listing where its checkpoint left it."""
    return _load(spark, spark.readStream, repos, entities, source, options)
