"""Reports over all current matches: standings of competitions and career totals of players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.cricket import DOCUMENT, balls, current_matches, match_detail, match_players, match_raw
from strata.session import read_table

COMPETITION = ("event_name", "season", "match_type", "gender")
BOWLED_OUT = 10
# Kinds of dismissal that are credited to the bowler.
BOWLER_WICKETS = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")
# Extras that the bowler doesn't answer for.
NOT_CONCEDED = ("byes", "legbyes", "penalty")
TOTALS = ("runs_scored", "balls_faced", "times_out", "balls_bowled", "runs_conceded", "wickets_taken")


def _without(*extras: str) -> Column:
    """Whether a delivery has none of these kinds of extras, as 1 or 0."""
    return (~F.coalesce(F.arrays_overlap(F.map_keys("_extras"), F.array(*map(F.lit, extras))), F.lit(False))).cast("long")


def innings_totals(current: DataFrame) -> DataFrame:
    """Runs and overs of every innings of a document; a side that is bowled out is charged all its overs."""
    overs, per_over = (F.try_variant_get("info", f"$.{name}", "int") for name in ("overs", "balls_per_over"))
    limits = current.select(*DOCUMENT, overs.alias("all_overs"), F.coalesce(per_over, F.lit(6)).alias("per_over"))
    played = balls(current).groupBy(*DOCUMENT, "innings", F.col("team").alias("batting")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("runs"), F.sum(_without("wides", "noballs")).alias("legal"),
        F.sum(F.coalesce(F.size("_wickets"), F.lit(0))).alias("wickets"))
    return played.join(limits, list(DOCUMENT)).select(*DOCUMENT, "batting", "runs", F.when(
        F.col("wickets") >= BOWLED_OUT, F.col("all_overs")).otherwise(F.col("legal") / F.col("per_over")).alias("overs"))


def match_standings(current: DataFrame) -> DataFrame:
    """Per competition, season and team: matches won, lost, tied and without result, points and net run rate.

    A win is worth 2 points, a tie or a match without result 1. The net run rate is the runs per over that a team made
    less those that it gave away, over all matches with a result or a tie; null if either side has no overs.
    """
    winner = F.col("winner")
    outcome = F.when(winner == F.col("team_name"), "won").when(winner != "NA", "lost").when(
        F.col("match_result") == "Tie", "tied").otherwise("no_result")
    documents = match_detail(current, *DOCUMENT[1:])
    sides = documents.withColumn("team_name", F.explode(F.array_distinct(F.array("first_team", "second_team")))).where(
        "team_name IS NOT NULL").select(*DOCUMENT, *COMPETITION, "team_name", outcome.alias("outcome"))
    own = F.col("batting").eqNullSafe(F.col("team_name"))
    counted = F.col("outcome") != "no_result"
    matches = sides.join(innings_totals(current), list(DOCUMENT), "left").groupBy(
        *DOCUMENT, *COMPETITION, "team_name", "outcome").agg(
        *[F.sum(F.when(counted & side, F.col(value))).alias(f"{value}_{name}")
          for name, side in (("made", own), ("given", ~own)) for value in ("runs", "overs")])
    rates = [F.try_divide(F.sum(f"runs_{name}").cast("double"), F.sum(f"overs_{name}")) for name in ("made", "given")]
    won, lost, tied, open_ = (F.count_if(F.col("outcome") == name) for name in ("won", "lost", "tied", "no_result"))
    return matches.groupBy(*COMPETITION, "team_name").agg(
        F.count("*").alias("played"), won.alias("won"), lost.alias("lost"), tied.alias("tied"), open_.alias("no_result"),
        (2 * won + tied + open_).alias("points"), (rates[0] - rates[1]).alias("net_run_rate"))


def _part(player: Column, bowling: bool, **totals: Column) -> Column:
    return F.struct(player.alias("player_name"), F.lit(bowling).alias("bowling"), *[
        F.coalesce(totals.get(name, F.lit(0)).cast("long"), F.lit(0).cast("long")).alias(name) for name in TOTALS])


def player_parts(current: DataFrame) -> DataFrame:
    """What each player did in the innings of a ``batting`` team: as batter, as the one given out, and as bowler."""
    conceded = F.col("total")
    for kind in NOT_CONCEDED:
        conceded -= F.coalesce(F.try_variant_get(F.try_element_at("_extras", F.lit(kind)), "$", "int"), F.lit(0))
    kinds = F.transform(F.coalesce("_wickets", F.array().cast("array<variant>")), lambda w: F.try_variant_get(w, "$.kind", "string"))
    taken = F.size(F.filter(kinds, lambda kind: kind.isin(*BOWLER_WICKETS)))
    parts = F.concat(
        F.array(_part(F.col("batter"), False, runs_scored=F.col("runs"), balls_faced=_without("wides")),
                _part(F.col("bowler"), True, balls_bowled=_without("wides", "noballs"), runs_conceded=conceded,
                      wickets_taken=taken)),
        F.transform(F.coalesce("_wickets", F.array().cast("array<variant>")), lambda w: _part(
            F.try_variant_get(w, "$.player_out", "string"), False, times_out=F.lit(1))))
    return balls(current).select(*DOCUMENT, F.col("team").alias("batting"), F.inline(parts)).groupBy(
        *DOCUMENT, "batting", "player_name", "bowling").agg(*[F.sum(name).alias(name) for name in TOTALS])


def player_career_stats(current: DataFrame) -> DataFrame:
    """Matches, batting and bowling totals of every listed player per team and match type.

    A player bats in the innings of the team that lists the name and bowls in those of other teams.
    """
    named = current.withColumn("match_type", F.try_variant_get("info", "$.match_type", "string"))
    squads = match_players(named, *DOCUMENT, "match_type").select(
        *DOCUMENT, "match_type", F.col("country").alias("team_name"), "player_name").distinct()
    fits = F.col("bowling") == (F.col("batting") != F.col("team_name"))
    matches = squads.join(player_parts(current), [*DOCUMENT, "player_name"], "left").groupBy(
        *DOCUMENT, "match_type", "team_name", "player_name").agg(
        *[F.coalesce(F.sum(F.when(fits, F.col(name))), F.lit(0)).alias(name) for name in TOTALS])
    return matches.groupBy("match_type", "team_name", "player_name").agg(
        F.count("*").alias("matches"), *[F.sum(name).alias(name) for name in TOTALS])


def match_standings_at(spark: SparkSession, base: str) -> DataFrame:
    return match_standings(current_matches(match_raw(read_table(spark, base, "match_files"))))


def player_career_stats_at(spark: SparkSession, base: str) -> DataFrame:
    return player_career_stats(current_matches(match_raw(read_table(spark, base, "match_files"))))
