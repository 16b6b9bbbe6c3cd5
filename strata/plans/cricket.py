"""Cricket warehouse: raw match documents, clean match rows, flattened deliveries, star schema.

Match files are staged JSON documents (meta, info, innings). The raw load
keeps each accepted document with file lineage; a file re-published under the
same name replaces the older version ("current matches"). Everything below
is derived from current matches with variant path access and explodes, so
flattening innings -> overs -> deliveries -> extras/wickets stays inside one
stage per match document with no shuffle.

Dimensions get surrogate keys from a range-partitioned dense numbering over
their natural keys, so the same natural key gets the same id in every
dimension and fact of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import parse_ymd
from strata.functions.json_cleaning import without_null_members
from strata.operators.partitioning import by_key
from strata.operators.quality import rows_with_duplicate_key
from strata.operators.relational import dense_sequence
from strata.session import read_table
from strata.sources.load_once import FileColumns, LoadOnce
from strata.sources.staged_json import split_documents

MISSING_PART = "missing_part"
PARTS = ("meta", "info", "innings")
# What tells the documents of current matches apart, also two versions of a file with the same time.
DOCUMENT = ("stg_file_name", "stg_file_hashkey", "stg_file_row_number")


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def classified_matches(files: DataFrame) -> DataFrame:
    units = split_documents(files)
    parts = {p: F.try_variant_get("doc", f"$.{p}", "variant") for p in PARTS}
    complete = parts["meta"].isNotNull()
    for p in PARTS:
        complete = complete & _present(parts[p])
    reason = F.coalesce(F.col("parse_error"), F.when(~complete, F.lit(MISSING_PART)))
    return units.select("*", reason.alias("reject_reason"))


def match_raw(files: DataFrame) -> DataFrame:
    """Accepted documents as meta, info and innings JSON text (null members removed), with lineage."""
    docs = classified_matches(files).filter(F.col("reject_reason").isNull())
    return docs.select(
        *[without_null_members(F.to_json(F.try_variant_get("doc", f"$.{p}", "variant"))).alias(p) for p in PARTS],
        F.col("file_name").alias("stg_file_name"), F.col("row_number").alias("stg_file_row_number"),
        F.col("file_md5").alias("stg_file_hashkey"), F.col("last_modified").alias("stg_modified_ts"))


def skipped_matches(files: DataFrame) -> DataFrame:
    """Files and documents the raw load skips, with the reason."""
    return (classified_matches(files).filter(F.col("reject_reason").isNotNull())
            .select("file_name", "file_md5", "row_number", F.col("reject_reason").alias("reason")))


class MatchRawLoad:
    """Land staged match files in the raw table below ``root``, each (file name, content) once; see ``LoadOnce``."""

    def __init__(self, spark: SparkSession, root: str):
        self.loads = LoadOnce(spark, root, FileColumns("stg_file_name", "stg_file_hashkey", "stg_modified_ts"))

    def run(self, files: DataFrame, load: str | None = None) -> int:
        """The number of rows added; ``load`` names the load, which then is done once."""
        return self.loads.run(files, lambda new, _: match_raw(new), skipped_matches, load)

    def table(self) -> DataFrame | None:
        return self.loads.table()

    def skipped(self) -> DataFrame | None:
        return self.loads.rejects()


def current_matches(raw: DataFrame) -> DataFrame:
    """Documents of the latest version of each file name, with ``info`` and ``innings`` as variants."""
    w = Window.partitionBy("stg_file_name").orderBy(F.col("stg_modified_ts").desc())
    # A rank-one filter is limited per task before the window's shuffle, so many versions of one name
    # are not sorted together; the surviving documents are spread again for the flattening.
    latest = by_key(raw.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r"),
                    "stg_file_name", "stg_file_row_number")
    return latest.select(*DOCUMENT, F.try_parse_json("info").alias("info"),
                         F.try_parse_json("innings").alias("innings"))


def _s(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _i(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "int")


def _detail_columns(i: Column) -> list[Column]:
    event_date = parse_ymd(_s(i, "$.dates[0]"))
    winner, result = _s(i, "$.outcome.winner"), _s(i, "$.outcome.result")
    decision = _s(i, "$.toss.decision")
    return [
        F.col("stg_file_name"), _i(i, "$.match_type_number").alias("match_type_number"),
        _s(i, "$.event.name").alias("event_name"),
        F.coalesce(_s(i, "$.event.match_number"), _s(i, "$.event.stage"), F.lit("NA")).alias("match_stage"),
        event_date.alias("event_date"), F.year(event_date).alias("event_year"),
        F.month(event_date).alias("event_month"), F.dayofmonth(event_date).alias("event_day"),
        *[_s(i, f"$.{c}").alias(c) for c in ("match_type", "season", "team_type", "overs", "city", "venue",
                                              "gender")],
        _s(i, "$.teams[0]").alias("first_team"), _s(i, "$.teams[1]").alias("second_team"),
        F.when(winner.isNotNull(), "Result Declared").when(result == "tie", "Tie")
        .when(result == "no result", "No Result").otherwise(result).alias("match_result"),
        F.coalesce(winner, F.lit("NA")).alias("winner"),
        _s(i, "$.toss.winner").alias("toss_winner"),
        F.concat(F.upper(F.substring(decision, 1, 1)), F.lower(F.substring(decision, 2, 1 << 30)))
        .alias("toss_decision")]


def match_detail(current: DataFrame, *document: str) -> DataFrame:
    """One clean row per current match; ``document`` names more columns of ``current`` to keep."""
    return current.select(*document, *_detail_columns(F.col("info")))


def match_players(current: DataFrame, *document: str) -> DataFrame:
    """One row per (match, team key, listed player); ``document`` names more columns of ``current`` to keep."""
    keep = ("stg_file_name", *(c for c in document if c != "stg_file_name"))
    squads = current.select(*keep, _i(F.col("info"), "$.match_type_number").alias("match_type_number"),
                            F.explode(F.try_variant_get("info", "$.players", "map<string,array<variant>>"))
                            .alias("country", "_names"))
    return squads.select(*keep, "match_type_number", "country", F.explode("_names").alias("_n")).select(
        *keep, "match_type_number", "country", F.try_variant_get("_n", "$", "string").alias("player_name"))


def balls(current: DataFrame) -> DataFrame:
    """One row per delivery, with positions, the match's teams and the raw extras and wickets."""
    inn = current.select(*DOCUMENT, *[_s(F.col("info"), f"$.teams[{k}]").alias(name) for k, name in
                                      enumerate(("first_team", "second_team"))],
                         _i(F.col("info"), "$.match_type_number").alias("match_type_number"),
                         F.posexplode(F.try_variant_get("innings", "$", "array<variant>")).alias("_ip", "_inn"))
    overs = inn.select("*", _s(F.col("_inn"), "$.team").alias("team"),
                       F.explode(F.try_variant_get("_inn", "$.overs", "array<variant>")).alias("_ov"))
    dels = overs.select("*", _i(F.col("_ov"), "$.over").alias("over"),
                        F.posexplode(F.try_variant_get("_ov", "$.deliveries", "array<variant>")).alias("_bp", "_d"))
    d = F.col("_d")
    return dels.select(
        *DOCUMENT, "first_team", "second_team", "match_type_number", (F.col("_ip") + 1).cast("int").alias("innings"),
        "team", "over", (F.col("_bp") + 1).cast("int").alias("ball"),
        _s(d, "$.bowler").alias("bowler"), _s(d, "$.batter").alias("batter"),
        _s(d, "$.non_striker").alias("non_striker"),
        _i(d, "$.runs.batter").alias("runs"), _i(d, "$.runs.extras").alias("extra_runs"),
        _i(d, "$.runs.total").alias("total"),
        F.try_variant_get(d, "$.extras", "map<string,variant>").alias("_extras"),
        F.try_variant_get(d, "$.wickets", "array<variant>").alias("_wickets"))


def match_deliveries(current: DataFrame) -> DataFrame:
    """Deliveries expanded by extras members and wickets (outer), first fielder only."""
    b = balls(current)
    ex = b.select("*", F.explode_outer(F.map_keys("_extras")).alias("_extra_type"))
    wk = ex.select("*", F.explode_outer("_wickets").alias("_w"))
    w = F.col("_w")
    return wk.select(
        "stg_file_name", "match_type_number", "innings", F.col("team").alias("country"), "over", "ball",
        "bowler", "batter", "non_striker", "runs", F.col("extra_runs").alias("extras"), "total",
        _s(w, "$.player_out").alias("player_out"), _s(w, "$.kind").alias("player_out_kind"),
        _s(w, "$.fielders[0].name").alias("player_out_fielders"))


def delivery_rows(current: DataFrame, *document: str) -> DataFrame:
    """One row per ball: extras types sorted and joined, first wicket; ``document`` as in ``match_players``."""
    b = balls(current)
    kinds = F.array_join(F.array_sort(F.map_keys("_extras")), ",")
    return b.select(
        "stg_file_name", *[c for c in document if c != "stg_file_name"], "innings", "team", "over", "ball", "bowler", "batter", "non_striker", "runs", "extra_runs",
        F.when(F.size(F.map_keys("_extras")) > 0, kinds).alias("extra_type"),
        _s(F.col("_wickets")[0], "$.player_out").alias("player_out"),
        _s(F.col("_wickets")[0], "$.kind").alias("player_out_kind"))


def _numbered(df: DataFrame, keys: list[str], id_name: str) -> DataFrame:
    order = [F.asc_nulls_last(k) for k in keys]
    return dense_sequence(df, order, name=id_name).withColumn(id_name, F.col(id_name).cast("int"))


def date_dim(detail: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last match date."""
    bounds = detail.agg(F.min("event_date").alias("d0"), F.max("event_date").alias("d1"))
    days = bounds.filter(F.col("d0").isNotNull()).select(
        F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("full_dt"))
    d = F.col("full_dt")
    dow = F.dayofweek(d) - 1
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_id"), "full_dt",
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), dow.cast("int").alias("dayofweek"), F.dayofmonth(d).alias("dayofmonth"),
        F.dayofyear(d).alias("dayofyear"), F.date_format(d, "EEE").alias("dayofweekname"),
        dow.isin(0, 6).alias("isweekend"))


def team_names(detail: DataFrame) -> DataFrame:
    return (detail.select(F.col("first_team").alias("team_name"))
            .union(detail.select(F.col("second_team").alias("team_name")))
            .filter(F.col("team_name").isNotNull()).distinct())


def team_dim(detail: DataFrame) -> DataFrame:
    return _numbered(team_names(detail), ["team_name"], "team_id").select("team_id", "team_name")


def player_names(players: DataFrame) -> DataFrame:
    return players.select(F.col("country").alias("team_name"), "player_name").distinct()


def player_dim(players: DataFrame, teams: DataFrame) -> DataFrame:
    numbered = _numbered(player_names(players), ["team_name", "player_name"], "player_id")
    return numbered.join(teams, "team_name", "left").select("player_id", "team_id", "team_name", "player_name")


def venue_names(detail: DataFrame) -> DataFrame:
    return (detail.filter(F.col("venue").isNotNull())
            .select(F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city")).distinct())


def venue_dim(detail: DataFrame) -> DataFrame:
    return _numbered(venue_names(detail), ["venue_name", "city"], "venue_id").select("venue_id", "venue_name", "city")


def referee_names(current: DataFrame, *document: str) -> DataFrame:
    """Distinct officials by name and type; ``document`` names more columns of ``current`` to keep."""
    def named(path: str, kind: str) -> DataFrame:
        return current.select(*document, F.explode(F.try_variant_get("info", path, "array<string>")).alias("referee_name"),
                              F.lit(kind).alias("referee_type"))
    return named("$.officials.umpires", "umpire").union(
        named("$.officials.match_referees", "match_referee")).distinct()


def referee_dim(current: DataFrame) -> DataFrame:
    return _numbered(referee_names(current), ["referee_name", "referee_type"], "referee_id").select(
        "referee_id", "referee_name", "referee_type")


def match_type_names(detail: DataFrame) -> DataFrame:
    return detail.select("match_type").filter(F.col("match_type").isNotNull()).distinct()


def match_type_dim(detail: DataFrame) -> DataFrame:
    return _numbered(match_type_names(detail), ["match_type"], "match_type_id").select("match_type_id", "match_type")


SIDE_MEASURES = ("overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes",
                 "total_score", "wicket_lost")


def match_fact(current: DataFrame, *more: str) -> DataFrame:
    """Per match, both sides' overs, balls, extras, boundaries, score and wickets.

    One aggregation of the balls measures both sides of a document; ``more`` names further columns of
    ``match_detail`` to keep.
    """
    extras, wickets = F.size(F.map_keys("_extras")) > 0, F.coalesce(F.size("_wickets"), F.lit(0))
    measures = []
    for side, team in (("a", "first_team"), ("b", "second_team")):
        own = F.col("team") == F.col(team)
        values = (F.size(F.collect_set(F.when(own, F.col("over")))), F.count_if(own), F.count_if(own & extras),
                  F.sum(F.when(own, F.col("extra_runs"))), F.count_if(own & (F.col("runs") == 4)),
                  F.count_if(own & (F.col("runs") == 6)), F.sum(F.when(own, F.col("total"))), F.sum(F.when(own, wickets)))
        measures += [v.alias(f"{m}_by_team_{side}") for m, v in zip(SIDE_MEASURES, values, strict=True)]
    sides = balls(current).groupBy(*DOCUMENT).agg(*measures)
    i = F.col("info")
    fact = current.select(*DOCUMENT[1:], *_detail_columns(i), _i(i, "$.overs").alias("total_overs"),
                          _i(i, "$.balls_per_over").alias("balls_per_over")).join(sides, list(DOCUMENT), "left")
    return fact.select(
        "stg_file_name", "match_type_number", "event_date", "match_type", "venue",
        F.col("first_team").alias("team_a"), F.col("second_team").alias("team_b"), "total_overs", "balls_per_over",
        *[F.coalesce(F.col(f"{m}_by_team_{side}"), F.lit(0)).cast("int").alias(f"{m}_by_team_{side}")
          for side in "ab" for m in SIDE_MEASURES],
        "toss_winner", "toss_decision", "match_result", "winner", *more)


def star_checks(current: DataFrame, detail: DataFrame, players: DataFrame) -> DataFrame:
    """Key checks: required keys, unique match numbers, deliveries naming listed players."""
    spark = detail.sparkSession
    not_null = detail.filter(F.col("match_type_number").isNull()).agg(F.count(F.lit(1)).alias("n"))
    unique = rows_with_duplicate_key(detail, ["match_type_number"]).agg(F.count(F.lit(1)).alias("n"))
    players_nn = players.filter(F.col("match_type_number").isNull() | F.col("country").isNull()
                                | F.col("player_name").isNull()).agg(F.count(F.lit(1)).alias("n"))
    b = balls(current).select("stg_file_name", "stg_file_row_number", "innings", "over", "ball", "batter", "bowler",
                              "non_striker").withColumn("_ball", F.monotonically_increasing_id())
    names = b.select("_ball", "stg_file_name", F.explode(F.array("batter", "bowler", "non_striker")).alias("_name"))
    listed = current.select("stg_file_name", F.explode(F.try_variant_get(
        "info", "$.players", "map<string,array<string>>")).alias("_team", "_names")).select(
        "stg_file_name", F.explode("_names").alias("_name")).distinct()
    missing = names.join(listed, ["stg_file_name", "_name"], "left_anti").select("_ball").distinct()
    fk = missing.agg(F.count(F.lit(1)).alias("n"))
    checks = [("detail_key_not_null", not_null), ("detail_key_unique", unique), ("players_not_null", players_nn),
              ("delivery_player_fk", fk)]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("n").cast("bigint").alias("failing_rows"))
        out = row if out is None else out.union(row)
    return out if out is not None else spark.createDataFrame([], "check_name string, failing_rows bigint")


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_matches(match_raw(read_table(spark, base, "match_files")))


def match_raw_load_at(spark: SparkSession, base: str) -> DataFrame:
    return match_raw(read_table(spark, base, "match_files"))


def match_detail_at(spark: SparkSession, base: str) -> DataFrame:
    return match_detail(_current(spark, base))


def match_players_at(spark: SparkSession, base: str) -> DataFrame:
    return match_players(_current(spark, base))


def match_deliveries_at(spark: SparkSession, base: str) -> DataFrame:
    return match_deliveries(_current(spark, base))


def delivery_fact_at(spark: SparkSession, base: str) -> DataFrame:
    return delivery_rows(_current(spark, base))


def match_date_dim_at(spark: SparkSession, base: str) -> DataFrame:
    return date_dim(match_detail(_current(spark, base)))


def match_team_dim_at(spark: SparkSession, base: str) -> DataFrame:
    return team_dim(match_detail(_current(spark, base)))


def match_player_dim_at(spark: SparkSession, base: str) -> DataFrame:
    cur = _current(spark, base)
    return player_dim(match_players(cur), team_dim(match_detail(cur)))


def match_venue_dim_at(spark: SparkSession, base: str) -> DataFrame:
    return venue_dim(match_detail(_current(spark, base)))


def match_referee_dim_at(spark: SparkSession, base: str) -> DataFrame:
    return referee_dim(_current(spark, base))


def match_type_dim_at(spark: SparkSession, base: str) -> DataFrame:
    return match_type_dim(match_detail(_current(spark, base)))


def match_fact_at(spark: SparkSession, base: str) -> DataFrame:
    return match_fact(_current(spark, base))


def match_star_checks_at(spark: SparkSession, base: str) -> DataFrame:
    cur = _current(spark, base)
    return star_checks(cur, match_detail(cur), match_players(cur))
