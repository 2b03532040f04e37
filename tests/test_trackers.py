from collections import Counter, defaultdict

import numpy as np
import pytest

from forgepulse.jobs import downloads as D
from forgepulse.plans import downloads as PD
from forgepulse.schemas import raw_schema
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
     (D.release_adoption, PD.RELEASE_ADOPTION_SQL),
])
def test_jobs_match_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duckdb_over(tables), sql)


def visits(issues) -> dict:
    """(repo, login) -> score and answered issues, by solving for the reader's long-run visits."""
    authors, commenters = defaultdict(set), defaultdict(set)
    for repo, node in issues:
        if node["id"] is not None:
            comments = [c["node"]["author"] for c in (node["comments"] or {"edges": []})["edges"]]
            authors[repo, node["id"]] |= {(node["author"] or {}).get("login")} - {None}
            commenters[repo, node["id"]] |= {c["login"] for c in comments if c} - {None}
    out = {}
    for repo in {r for r, _ in authors}:
        mine = [(authors[k], commenters[k]) for k in authors if k[0] == repo]
        people = sorted({p for a, c in mine for p in a | c})
        at, n = {p: k for k, p in enumerate(people)}, len(people)
        move, answered = np.zeros((n, n)), Counter()
        for a, c in mine:
            for author in a:
                for person in c - {author}:
                    move[at[author], at[person]] += 1
            answered.update({person for person in c if a - {person}})
        out_of = move.sum(axis=1, keepdims=True)
        move = np.where(out_of > 0, 0.85 * move / np.maximum(out_of, 1) + 0.15 / max(n, 1), 1 / max(n, 1))
        if n:
            score = np.linalg.lstsq(np.vstack([move.T - np.eye(n), np.ones(n)]), np.append(np.zeros(n), 1), rcond=None)[0]
            out |= {(repo, p): (score[k], answered[p]) for k, p in enumerate(people)}
    return out
