"""The live fetch, with a made-up API in place of the network."""

import json
from pathlib import Path

import pytest

from forgepulse.jobs import lake as J
from forgepulse.schemas import API_ENTITY
from forgepulse.sources.forge_api import ENTITIES, ForgeApiDataSource, read_api

REPOS = ["a/b", "a/empty", "c/d"]
PEOPLE = 250


def made_up_api(folder: Path) -> type[ForgeApiDataSource]:
    """An API whose listings hold 250 made-up edges; it logs each request and fails while a file ``down`` names the cursor."""
    log, down = str(folder / "requests"), str(folder / "down")

    class Transport:
        def answer(self, kind, repo, entity, cursor):
            import json
            import os

            with open(log, "a") as out:
                out.write(f"{kind} {repo} {entity} {cursor}\n")
            if os.path.exists(down) and open(down).read() == f"{kind} {cursor}":
                return 502, ""
            start = int(cursor or 0)
            end = min(start + 100, 0 if repo == "a/empty" else 250)
            at = "2026-01-01T00:00:00Z"
            edges = [{"starredAt": at, "node": {
                "id": f"{entity}{k}", "login": f"ann{k}", "name": f"n{k}", "owner": {"login": f"ann{k}"}, "author": {"login": f"ann{k}", "email": f"{k}"},
                "createdAt": at, "updatedAt": at, "committedDate": at}} for k in range(start, end)]
            page = {"edges": edges if kind == "page" else [], "pageInfo": {"endCursor": str(end), "hasNextPage": end < 250 and repo != "a/empty"}}
            found = {"defaultBranchRef": {"target": {"history": page}}} if entity == "history" else {entity: page}
            return 200, json.dumps({"data": {"repository": found}})

        def fetch(self, repo, entity, cursor):
            return self.answer("page", repo, entity, cursor)

        def fetch_cursor(self, repo, entity, cursor):
            return self.answer("cursor", repo, entity, cursor)

    class MadeUpApi(ForgeApiDataSource):
        connect = staticmethod(lambda options: Transport())

    return MadeUpApi


def requests(folder: Path) -> list[str]:
    found = (folder / "requests").read_text().splitlines()
    (folder / "requests").unlink()
    return [r for r in found if r.startswith("page")]


@pytest.mark.parametrize("fails_at", ["page 200", "cursor 100"])
def test_a_stopped_fetch_goes_on_after_its_last_page_and_feeds_the_lake(spark, tmp_path, fails_at):
    source, tables = made_up_api(tmp_path), str(tmp_path / "tables")
    (tmp_path / "down").write_text(fails_at)
    with pytest.raises(Exception, match="no usable page"):
        J.fetch_listings(spark, tables, REPOS, source=source, pages="1", retries="0")
    before = requests(tmp_path)
    assert f"page a/b forks {None}" in before
    (tmp_path / "down").unlink()
    J.fetch_listings(spark, tables, REPOS, source=source, pages="1", retries="0")
    after = requests(tmp_path)
    assert after and not [r for r in after if r.endswith("None")]
    rows = J.fetch_listings(spark, tables, REPOS, source=source, pages="1").collect()
    assert not (tmp_path / "requests").exists() or requests(tmp_path) == []
    pages = [(r.repo, r.entity, r.after_cursor) for r in rows]
    assert sorted(pages) == sorted((r, e, c) for r in REPOS for e in ENTITIES for c in (["", "100", "200"] if r != "a/empty" else [""]))
    assert len({r.exchange_id for r in rows}) == len(rows) and len({r.listing_id for r in rows}) == len(REPOS) * len(ENTITIES)

    summary = J.refresh_lake(spark, tables, lake_dir=str(tmp_path / "lake")).collect()
    assert {(r.repo, r.table_name): (r.pages, r.edges, r.rows, r.people) for r in summary} == {
        (repo, e): (1, 0, 0, 0) if repo == "a/empty" else (3, PEOPLE, PEOPLE, PEOPLE) for repo in REPOS for e in API_ENTITY
    }


def test_a_batch_read_gives_the_same_pages(spark, tmp_path):
    rows = read_api(spark, REPOS, ["forks", "history"], made_up_api(tmp_path)).collect()
    assert sorted((r.repo, r.entity, r.page) for r in rows) == sorted((r, e, p) for r in REPOS for e in ("forks", "history") for p in range(1, 2 if r == "a/empty" else 4))
    assert sum(len(json.loads(r.body)["data"]["repository"].get("forks", {}).get("edges", [])) for r in rows) == 2 * PEOPLE
