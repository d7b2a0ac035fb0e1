"""The team slice: every focus-team analysis gives the same rows on it as on the whole clean league."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.functions.relations import SLICED_FEEDS, team_slice
from crease.plans import load
from crease.plans.load import materialized_team_slice
from crease.plans.report import team_analyses
from crease.sources.league import read_table
from tests.conftest import league_folder, normalised


@pytest.mark.parametrize("corrected", [False, True])
def test_every_team_analysis_is_unchanged_on_the_slice(spark, sample_root, clean_samples, corrected):
    whole = clean_samples(sample_root)
    sliced = team_slice(whole, read_table(spark, sample_root, "matches"), 2)
    on_whole = team_analyses(whole, corrected=corrected)
    on_slice = team_analyses(sliced, corrected=corrected)
    assert set(on_whole) == set(on_slice)
    for name, df in on_whole.items():
        assert normalised(on_slice[name].collect()) == normalised(df.collect()), name


def test_slice_keeps_only_the_teams_matches(spark, clean_samples):
    root = league_folder("odd")
    whole = clean_samples(root)
    raw_matches = read_table(spark, root, "matches")
    sliced = team_slice(whole, raw_matches, 2)
    mine = {r.match_id for r in raw_matches.where("team_1 = 2 or team_2 = 2").select("match_id").collect()}
    for name in SLICED_FEEDS:
        ids = {r.match_id for r in sliced.tables()[name].select("match_id").distinct().collect()}
        assert ids <= mine, name
        # Nothing of the team's matches is lost.
        expected = getattr(whole, name).where(F.col("match_id").isin(*mine)).count() if mine else 0
        assert sliced.tables()[name].count() == expected, name
    assert sliced.matches is whole.matches


def test_stored_slice_is_written_once_and_read_back(spark):
    root = league_folder("sf0.001")
    first = materialized_team_slice(spark, root, 2)
    second = materialized_team_slice(spark, root, 2)
    assert first.ball_by_ball.inputFiles() == second.ball_by_ball.inputFiles()
    assert first.ball_by_ball.where("team_batting != 2 and team_bowling != 2").count() == 0


def test_stored_slice_is_that_of_the_clean_league_without_cleaning_the_others(spark, clean_samples, scratch, monkeypatch):
    root = league_folder("odd")
    monkeypatch.setattr(load, "shared_work_dir", lambda spark: scratch)
    stored = materialized_team_slice(spark, root, 2)
    expected = team_slice(clean_samples(root), read_table(spark, root, "matches"), 2)
    for name in SLICED_FEEDS:
        assert normalised(stored.tables()[name].collect()) == normalised(expected.tables()[name].collect()), name
    columns = stored.dismissals.columns
    assert normalised(stored.dismissals.collect()) == normalised(expected.dismissals.select(*columns).collect())
    assert not [d for d in os.listdir(scratch) if d.startswith("clean-") and not d.startswith("clean-matches")]
