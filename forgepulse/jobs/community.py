"""Jobs on how people move through repositories, over the landed ``raw_*`` tables."""

from __future__ import annotations

from forgepulse.jobs.activity import raw_tables
from forgepulse.plans import community as P


def contributor_retention(spark, tables_dir):
    """Monthly contributor cohorts per repository and how many of them came back later."""
    return P.contributor_retention(**raw_tables(spark, tables_dir, ["issues", "pulls"]))


def stargazer_conversion(spark, tables_dir):
    """Per repository and star month, how many stargazers went on to contribute."""
    return P.stargazer_conversion(**raw_tables(spark, tables_dir, ["stars", "issues", "pulls"]))


def also_starred(spark, tables_dir, repo=P.DEFAULT_REPO):
    """Which other repositories one repository's stargazers also starred."""
    return P.also_starred(raw_tables(spark, tables_dir, ["stars"])["stars"], repo)
