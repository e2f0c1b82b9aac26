"""One entry point per named query: ``query(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``, or
what ``published`` returns: that folder and the rows ingested since.
Each function reads what it needs, runs the job lazily and returns the
result; the caller decides whether to collect, count or write it.  Jobs
whose purpose is to store something (a state table, a model, an appended
table) write under the session's checkpoint folder and return the stored
result read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside import schemas
from ringside.functions import normalize_name
from ringside.plans import (
    attribution,
    career,
    cleaning,
    common_opponents as opponents,
    extended,
    forecasts,
    matchups,
    method_forecasts,
    models,
    names,
    odds_jobs,
    page_jobs,
    profile_refresh,
    ratings,
    refresh,
    reports,
    round_trip,
    training_losses,
)
from ringside.session import checkpoint_root, work_dir
from ringside.sources import odds, pages, tables
from ringside.sources.tables import Root
from ringside.streaming import odds_stream, page_stream


# Raised whenever a kept table is computed in another way, so that older ones are not read.
KEPT_VERSION = 3
BOUT_TABLES = ("bouts", "name_aliases")
STATE_TABLES = (*BOUT_TABLES, "fighters")


def _kept_home(spark: SparkSession, root: Root, inputs: tuple[str, ...] = STATE_TABLES) -> str:
    """Folder of what was computed from the present files of the tables ``inputs``."""
    return f"{checkpoint_root(spark)}/ringside/kept/v{KEPT_VERSION}/{tables.content_tag(spark, root, inputs)}"


def _kept(spark: SparkSession, root: Root, name: str, build: Callable[[], DataFrame],
          inputs: tuple[str, ...] = STATE_TABLES) -> DataFrame:
    """A table computed once and read by all later jobs, until one of its input tables changes."""
    return tables.keep(spark, f"{_kept_home(spark, root, inputs)}/{name}", build)


def _lasting_path(spark: SparkSession, root: Root, name: str) -> str:
    """Where the appended table ``name`` of one folder of tables stays from run to run."""
    tag = hashlib.sha1(tables.folders(root)[0].rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ringside/lasting/{tag}/{name}"


def _bouts(spark: SparkSession, root: Root) -> DataFrame:
    return tables.read_table(spark, root, "bouts")


def _fighters(spark: SparkSession, root: Root) -> DataFrame:
    return tables.nan_to_null(tables.read_table(spark, root, "fighters"))


def _aliases(spark: SparkSession, root: Root) -> DataFrame:
    return tables.read_table(spark, root, "name_aliases")


def _clean(spark: SparkSession, root: Root) -> DataFrame:
    return cleaning.clean_bouts(_bouts(spark, root), _aliases(spark, root))


def _stored_clean(spark: SparkSession, root: Root) -> DataFrame:
    """Clean bouts, stored once for jobs that read them more than once, so that bouts are de-duplicated once."""
    return _kept(spark, root, "clean_bouts", lambda: _clean(spark, root), BOUT_TABLES)


def _side_rows(spark: SparkSession, root: Root) -> DataFrame:
    """Bout sides for jobs that read them once: filters and columns reach the scan."""
    return career.side_rows(_clean(spark, root))


def _sides(spark: SparkSession, root: Root) -> DataFrame:
    """Bout sides of the stored clean bouts: every career pass reads them more
    than once (to find the long careers, then for the rows).  They repeat every
    bout from both sides, so they are worked out anew rather than stored too."""
    return career.side_rows(_stored_clean(spark, root))


# -- typed and clean tables --------------------------------------------------


def typed_bouts(spark: SparkSession, root: Root) -> DataFrame:
    """Raw bouts in declared types, one row per stored row; written as a table and read back."""
    return tables.store(tables.typed_bouts(_bouts(spark, root)), "typed_bouts")


def apply_name_aliases(spark: SparkSession, root: Root) -> DataFrame:
    """Bouts with namesakes renamed by (name, weight class) on both sides and the winner."""
    df = cleaning.apply_name_aliases(tables.typed_bouts(_bouts(spark, root)), _aliases(spark, root))
    return df.select("bout_id", "weight_class", "fighter1", "fighter2", "winner")


def clean_bouts(spark: SparkSession, root: Root) -> DataFrame:
    """Decided, dated, de-duplicated bouts with aliased names and minutes fought."""
    return cleaning.clean_bouts_view(_clean(spark, root))


def bout_sides(spark: SparkSession, root: Root) -> DataFrame:
    """One row per (bout, fighter) with own and received stats."""
    return career.bout_sides_view(_side_rows(spark, root))


def bout_side_outcomes(spark: SparkSession, root: Root) -> DataFrame:
    """Method-of-result flags for each bout side."""
    return career.outcomes_view(_side_rows(spark, root))


def active_fighters(spark: SparkSession, root: Root) -> DataFrame:
    """Distinct names in raw bouts with their row counts and profile presence."""
    return cleaning.active_fighters(_bouts(spark, root), _fighters(spark, root))


def mens_cohort(spark: SparkSession, root: Root) -> DataFrame:
    """Names with at least one bout outside the women's divisions."""
    return cleaning.mens_cohort(_bouts(spark, root))


def clean_fighter_profiles(spark: SparkSession, root: Root) -> DataFrame:
    """One clean profile per fighter seen in bouts."""
    return cleaning.clean_fighter_profiles(_fighters(spark, root), _bouts(spark, root), _aliases(spark, root))


def impute_reach(spark: SparkSession, root: Root) -> DataFrame:
    """Reach filled from height by least squares, with the fitted line."""
    kept = cleaning.kept_profiles(_fighters(spark, root), _bouts(spark, root), _aliases(spark, root))
    return cleaning.impute_reach(kept).select(
        "fighter", "height_cm", "reach_filled", "imputed", "slope", "intercept"
    )


# -- career state --------------------------------------------------------------


def pre_bout_record(spark: SparkSession, root: Root) -> DataFrame:
    """Record, streaks, career time, strike rate and layoff going into each bout."""
    return career.pre_bout_record(_sides(spark, root))


def _state_totals(spark: SparkSession, root: Root) -> DataFrame:
    """The compact state as stored; ``career.with_rates`` makes it whole."""
    build = lambda: career.with_totals(career.compact_state(_sides(spark, root)))
    return _kept(spark, root, "compact_state", build, BOUT_TABLES)


def _stored_compact_state(spark: SparkSession, root: Root) -> DataFrame:
    return career.with_rates(_state_totals(spark, root))


def _career_counts(spark: SparkSession, root: Root) -> DataFrame:
    """The compact state for jobs that need only its counts: as stored, or else only these are worked out."""
    stored = tables.kept(spark, f"{_kept_home(spark, root, BOUT_TABLES)}/compact_state")
    state = career.compact_state(_sides(spark, root)) if stored is None else stored
    return state.select("fighter", "wins", "losses")


def compact_state(spark: SparkSession, root: Root) -> DataFrame:
    """The 54 compact pre-bout features per (bout, fighter), stored for training and scoring."""
    return _stored_compact_state(spark, root)


def published(spark: SparkSession, root: Root) -> Root:
    """The tables in ``root`` with all that the last refresh added, for use as any job's ``root``.

    State, snapshots, training set and models of these tables are stored already.
    """
    return tables.published(spark, _lasting_path(spark, root, "published")) or root


def _arrivals(spark: SparkSession, root: Root, name: str) -> str:
    """A folder with the rows that ingesting the present pages adds to table ``name``."""
    ingest, inputs = {
        "bouts": (ingest_bout_pages, ("bouts", "crawl_pages")),
        "fighters": (ingest_fighter_pages, ("fighters", "crawl_pages")),
    }[name]

    def build() -> DataFrame:
        ingest(spark, root)
        rows = spark.read.parquet(_lasting_path(spark, root, f"ingested_{name}"))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields])

    path = tables.keep_path(spark, f"{_kept_home(spark, root, inputs)}/arrived_{name}", build, f"/{name}.parquet")
    return path.rsplit("/", 1)[0]


def _touched_careers(spark: SparkSession, root: Root, arrived: str, live: Root) -> DataFrame:
    def build() -> DataFrame:
        return refresh.touched_careers(_bouts(spark, live), _bouts(spark, arrived), _aliases(spark, root))

    return _kept(spark, live, "touched_careers", build, BOUT_TABLES)


def _refreshed_state(spark: SparkSession, root: Root, arrived: str, live: Root) -> DataFrame:
    """The state of the ``live`` tables, of which only the careers with ``arrived`` bouts are computed."""
    def build() -> DataFrame:
        careers = _touched_careers(spark, root, arrived, live)
        return career.with_totals(refresh.refreshed_state(_stored_compact_state(spark, root), careers))

    return career.with_rates(_kept(spark, live, "compact_state", build, BOUT_TABLES))


def refresh_career_state(spark: SparkSession, root: Root) -> DataFrame:
    """Bring the stored compact state up to date with newly ingested bouts; returns every row that changed.

    Training and scoring read the new state through ``published``.
    """
    arrived = _arrivals(spark, root, "bouts")
    live = (*tables.folders(root), arrived)
    old, new = _stored_compact_state(spark, root), _refreshed_state(spark, root, arrived, live)
    build = lambda: refresh.state_changes(old, new, _touched_careers(spark, root, arrived, live))
    changes = _kept(spark, live, "state_changes", build, BOUT_TABLES)
    tables.publish(spark, _lasting_path(spark, root, "published"), live)
    return changes


def refresh_predictions(spark: SparkSession, root: Root) -> DataFrame:
    """Bring all that predictions rest on up to date with new pages; returns how each request's forecast moved.

    New bouts and profiles are ingested, then state, snapshots, training set and
    model are built and published together.
    """
    arrived = _arrivals(spark, root, "bouts")
    live = (*tables.folders(root), arrived, _arrivals(spark, root, "fighters"))
    _refreshed_state(spark, root, arrived, live)
    _snapshots(spark, live)
    forecast = lambda r: models.side_forecasts(
        state_as_of_requests(spark, r), models.score_requests(_saved_model(spark, r, "boosted"), matchup_diff(spark, r))
    )
    moved = _kept(spark, live, "forecast_moves", lambda: refresh.forecast_moves(forecast(root), forecast(live)),
                  (*STATE_TABLES, "matchup_requests"))
    tables.publish(spark, _lasting_path(spark, root, "published"), live)
    return moved


def prior_knockouts(spark: SparkSession, root: Root) -> DataFrame:
    """Knockout-loss history before each bout."""
    return career.prior_knockouts(_sides(spark, root))


def recent_form(spark: SparkSession, root: Root) -> DataFrame:
    """Win share over the latest three earlier bouts."""
    return career.recent_form(_sides(spark, root))


def result_ratios(spark: SparkSession, root: Root) -> DataFrame:
    """Extended result-based career ratios before each bout."""
    return extended.result_ratios(_sides(spark, root))


def control_ratios(spark: SparkSession, root: Root) -> DataFrame:
    """Latest-bout control and takedown ratios and their career means."""
    return extended.control_ratios(_sides(spark, root))


def accuracy_defense(spark: SparkSession, root: Root) -> DataFrame:
    """Career strike accuracy and defense ratios and their running means."""
    return extended.accuracy_defense(_sides(spark, root))


def last3_averages(spark: SparkSession, root: Root) -> DataFrame:
    """Means of the 93 per-bout inputs over the latest three earlier bouts."""
    return extended.last3_averages(_extended_rows(spark, root))


def career_extremes(spark: SparkSession, root: Root) -> DataFrame:
    """Running best and worst of the 93 per-bout inputs before each bout."""
    return extended.career_extremes(_extended_rows(spark, root))


# -- pairing, training rows, snapshots ------------------------------------------


def _profiles(spark: SparkSession, root: Root) -> DataFrame:
    return clean_fighter_profiles(spark, root)


def _profile_with_record(spark: SparkSession, root: Root, state: DataFrame) -> DataFrame:
    return matchups.outside_record(_profiles(spark, root), state)


def outside_record(spark: SparkSession, root: Root) -> DataFrame:
    """Wins and losses earned outside the stored bouts, per clean profile."""
    return matchups.outside_record(_profiles(spark, root), _career_counts(spark, root)).select(
        "fighter", "stored_wins", "stored_losses", "wins_outside", "losses_outside"
    )


def mirrored_labels(spark: SparkSession, root: Root) -> DataFrame:
    """Every clean bout in both orientations with the side's result."""
    return matchups.mirrored_labels(_side_rows(spark, root))


def balanced_bout_labels(spark: SparkSession, root: Root) -> DataFrame:
    """One labelled row per clean bout, winner slotted by a seeded coin flip."""
    return matchups.balanced_bout_labels(_clean(spark, root))


def state_diff(spark: SparkSession, root: Root) -> DataFrame:
    """Slot-1 minus slot-2 compact features per labelled bout."""
    labels = matchups.balanced_bout_labels(_stored_clean(spark, root))
    return matchups.state_diff(labels, _state_totals(spark, root), career.with_rates)


def profile_diff(spark: SparkSession, root: Root) -> DataFrame:
    """Slot-1 minus slot-2 height, reach, outside record and age per labelled bout."""
    labels = matchups.balanced_bout_labels(_stored_clean(spark, root))
    profile = _profile_with_record(spark, root, _career_counts(spark, root))
    return matchups.profile_diff(labels, profile).select(
        "bout_id", "event_date", "fighter1", "fighter2", *matchups.PROFILE_DIFFS
    )


def _training_set(spark: SparkSession, root: Root) -> DataFrame:
    def build() -> DataFrame:
        state = _state_totals(spark, root)
        labels = matchups.balanced_bout_labels(_stored_clean(spark, root))
        return matchups.compact_training_set(labels, state, _profile_with_record(spark, root, state), career.with_rates)

    return _kept(spark, root, "training_set", build)


def compact_training_set(spark: SparkSession, root: Root) -> DataFrame:
    """Labelled bouts with the 59 difference features, complete rows only."""
    return _training_set(spark, root)


def training_rows_after_year(spark: SparkSession, root: Root, year: int = 2010) -> DataFrame:
    """Training rows dated after 1 January of ``year``; features use the full history."""
    return matchups.after_year(_training_set(spark, root), year)


def _snapshots(spark: SparkSession, root: Root) -> DataFrame:
    def build() -> DataFrame:
        state = _state_totals(spark, root)
        return matchups.snapshot_table(state, _profile_with_record(spark, root, state))

    return career.with_rates(_kept(spark, root, "snapshot_table", build))


def snapshot_table(spark: SparkSession, root: Root) -> DataFrame:
    """Stored complete-case snapshots (state plus profile) that scoring looks up."""
    return _snapshots(spark, root)


def _requests(spark: SparkSession, root: Root) -> DataFrame:
    return tables.read_table(spark, root, "matchup_requests")


def _asked_snapshots(spark: SparkSession, root: Root) -> DataFrame:
    """The snapshots of the requests' fighters: out of those of all if these are stored, else only theirs are worked out."""
    stored = tables.kept(spark, f"{_kept_home(spark, root)}/snapshot_table")

    def build() -> DataFrame:
        state = tables.kept(spark, f"{_kept_home(spark, root, BOUT_TABLES)}/compact_state")
        if state is None:
            state = career.with_totals(career.compact_state(matchups.asked_careers(_requests(spark, root), _sides(spark, root))))
        else:
            state = matchups.asked_careers(_requests(spark, root), state)
        return matchups.snapshot_table(state, _profile_with_record(spark, root, state))

    if stored is None:
        stored = _kept(spark, root, "asked_snapshots", build, (*STATE_TABLES, "matchup_requests"))
    return career.with_rates(stored)


def state_as_of_requests(spark: SparkSession, root: Root) -> DataFrame:
    """Each request side's latest snapshot on or before the requested date."""
    found = matchups.state_as_of(_requests(spark, root), _asked_snapshots(spark, root), ["wins"])
    return matchups.state_as_of_view(found)


def matchup_diff(spark: SparkSession, root: Root) -> DataFrame:
    """Scoring rows for requested match-ups, each side at its own date."""
    return matchups.matchup_diff(_requests(spark, root), _asked_snapshots(spark, root))


def common_opponents(spark: SparkSession, root: Root) -> DataFrame:
    """How the two of each request did against each other and against the opponents they share."""
    pairs = tables.store(opponents.pair_records(balanced_bout_labels(spark, root)), "pair_records")
    return opponents.common_opponents(_requests(spark, root), pairs)


def conform_features(spark: SparkSession, root: Root) -> DataFrame:
    """Scoring rows in exact training feature order, without keys or label."""
    return matchups.conform_features(matchup_diff(spark, root))


def training_row_losses(spark: SparkSession, root: Root) -> DataFrame:
    """For each stored bout whether it reaches the training set, or what lost it; a summary by year is stored."""
    sides = _sides(spark, root)
    state = _stored_compact_state(spark, root)
    typed = tables.typed_bouts(_bouts(spark, root))
    found = training_losses.training_row_losses(
        typed, _stored_clean(spark, root), sides, state, _profile_with_record(spark, root, state)
    )
    found = tables.store(found, "training_row_losses")
    tables.store(training_losses.losses_by_year(found), "training_row_losses_by_year")
    return found


# -- reports -----------------------------------------------------------------------


def fighter_history(spark: SparkSession, root: Root, names: list[str] | None = None) -> DataFrame:
    """Chosen fighters' clean bouts in career order (default: the three busiest)."""
    return reports.fighter_history(_sides(spark, root), names)


def fighter_leaderboard(spark: SparkSession, root: Root, k: int = 100) -> DataFrame:
    """Fighters ranked by stored wins."""
    return reports.fighter_leaderboard(_side_rows(spark, root), k)


def fighter_career_summary(spark: SparkSession, root: Root) -> DataFrame:
    """One career summary row per fighter."""
    return reports.fighter_career_summary(_sides(spark, root))


def fighter_ratings(spark: SparkSession, root: Root) -> DataFrame:
    """All fighters rated by whom they beat and lost to."""
    return ratings.fighter_ratings(tables.store(balanced_bout_labels(spark, root), "rated_bouts"))


def resolve_fighter_names(spark: SparkSession, root: Root) -> DataFrame:
    """Every spelling of a fighter's name in bouts, profiles, odds and requests, with one name for all."""
    raw_fighters = tables.read_table(spark, root, "fighters")
    return names.resolve_fighter_names(
        _bouts(spark, root), raw_fighters, _snapshots_table(spark, root), _requests(spark, root)
    )


def streak_breakers(spark: SparkSession, root: Root, min_streak: int = 3) -> DataFrame:
    """Bouts that ended a win streak of at least ``min_streak``, with both pre-bout records."""
    return reports.streak_breakers(_sides(spark, root), min_streak)


def method_mix_by_class_year(spark: SparkSession, root: Root) -> DataFrame:
    """Share of bouts by method class per weight class and year."""
    return reports.method_mix_by_class_year(_clean(spark, root))


def missing_value_profile(spark: SparkSession, root: Root) -> DataFrame:
    """Missing values per column of the raw bouts and fighters tables."""
    return reports.missing_value_profile({"bouts": _bouts(spark, root), "fighters": _fighters(spark, root)})


def _metrics(spark: SparkSession, root: Root) -> DataFrame:
    return tables.nan_to_null(tables.read_table(spark, root, "run_metrics"))


def fold_means(spark: SparkSession, root: Root) -> DataFrame:
    """Mean fold metrics per parameter set."""
    return reports.fold_means(_metrics(spark, root))


def rank_runs(spark: SparkSession, root: Root) -> DataFrame:
    """The five runs with the best mean AUC, and the best one."""
    return reports.rank_runs(_metrics(spark, root))


# -- odds ------------------------------------------------------------------------------


def _snapshots_table(spark: SparkSession, root: Root) -> DataFrame:
    return tables.read_table(spark, root, "odds_snapshots")


def flatten_odds_current(spark: SparkSession, root: Root) -> DataFrame:
    """Current-odds payloads, one row per event, bookmaker, market and outcome."""
    return odds.flatten_current(_snapshots_table(spark, root))


def flatten_odds_history(spark: SparkSession, root: Root) -> DataFrame:
    """Historical-odds payloads in the same one-row-per-outcome layout."""
    return odds.flatten_history(_snapshots_table(spark, root))


def odds_dates(spark: SparkSession, root: Root) -> DataFrame:
    """Dates that already have stored odds, with snapshot and outcome counts."""
    return odds_jobs.odds_dates(_snapshots_table(spark, root))


def bouts_missing_odds(spark: SparkSession, root: Root) -> DataFrame:
    """Label dates after the cut-off without a stored odds snapshot."""
    return odds_jobs.bouts_missing_odds(mirrored_labels(spark, root), _snapshots_table(spark, root))


def bout_odds(spark: SparkSession, root: Root) -> DataFrame:
    """Historical bookmaker prices attached to labelled bouts."""
    return odds_jobs.bout_odds(mirrored_labels(spark, root), _snapshots_table(spark, root))


def favourite_win_rate(spark: SparkSession, root: Root) -> DataFrame:
    """How often the bookmakers' favourite won, per bookmaker."""
    return odds_jobs.favourite_win_rate(bout_odds(spark, root))


def upset_rate_by_price_band(spark: SparkSession, root: Root) -> DataFrame:
    """How often the underdog won, by implied-probability band and year."""
    return odds_jobs.upset_rate_by_price_band(bout_odds(spark, root))


def bookmaker_margin(spark: SparkSession, root: Root) -> DataFrame:
    """Mean bookmaker overround per bookmaker and month."""
    return odds_jobs.bookmaker_margin(_snapshots_table(spark, root))


def odds_backfill(spark: SparkSession, root: Root) -> DataFrame:
    """Backfill bout odds for backlog dates into a stored table; returns the table."""
    out = _lasting_path(spark, root, "bout_odds")
    odds_jobs.backfill_bout_odds(
        spark, mirrored_labels(spark, root), _snapshots_table(spark, root), out, out + "_rejects"
    )
    return spark.read.schema(odds_jobs.BOUT_ODDS_SCHEMA).parquet(out)


def odds_current_ingest(spark: SparkSession, root: Root) -> DataFrame:
    """Append current-odds quotes to a stored quotes table; returns the table."""
    out = _lasting_path(spark, root, "odds_quotes")
    odds_jobs.ingest_current_quotes(spark, _snapshots_table(spark, root), out, out + "_rejects")
    return spark.read.schema(odds.QUOTES_SCHEMA).parquet(out)


# -- pages --------------------------------------------------------------------------------


def _pages(spark: SparkSession, root: Root) -> DataFrame:
    return tables.read_table(spark, root, "crawl_pages")


def extract_listing_links(spark: SparkSession, root: Root) -> DataFrame:
    """Links inside statistics table cells of stored listing pages."""
    return pages.listing_links(_pages(spark, root))


def extract_event_cards(spark: SparkSession, root: Root) -> DataFrame:
    """Date and bout links of each stored event page."""
    return pages.event_cards(_pages(spark, root))


def extract_bout_results(spark: SparkSession, root: Root) -> DataFrame:
    """Header fields of each stored bout page; unusable pages go to a table of rejects."""
    parsed = tables.store(pages.bout_pages(_pages(spark, root)), "parsed_bout_pages")
    tables.store(page_jobs.bout_rejects(parsed), "bout_rejects")
    return page_jobs.bout_results(parsed)


def extract_bout_totals(spark: SparkSession, root: Root) -> DataFrame:
    """Per-side totals row of each stored bout page."""
    return page_jobs.bout_totals(pages.bout_pages(_pages(spark, root)))


def extract_strike_breakdown(spark: SparkSession, root: Root) -> DataFrame:
    """Significant strikes by target and position per side, per bout page."""
    return page_jobs.strike_breakdown(pages.bout_pages(_pages(spark, root)))


def extract_profiles(spark: SparkSession, root: Root) -> DataFrame:
    """Stored fighter profile pages in the fighters layout."""
    return pages.profiles(_pages(spark, root))


def unseen_page_urls(spark: SparkSession, root: Root) -> DataFrame:
    """Links on listing and event pages not yet stored as bouts."""
    return page_jobs.unseen_page_urls(_pages(spark, root), _bouts(spark, root))


def ingest_bout_pages(spark: SparkSession, root: Root) -> DataFrame:
    """New bouts rows from stored pages, appended to a lasting table; returns that table."""
    target = _lasting_path(spark, root, "ingested_bouts")
    page_jobs.ingest_bout_pages(spark, _pages(spark, root), _bouts(spark, root), target, target + "_rejects")
    return spark.read.schema(schemas.BOUTS).parquet(target).select("id", "event_url", "event_date", "fighter1", "fighter2", "winner", "win_method_type")


def ingest_fighter_pages(spark: SparkSession, root: Root) -> DataFrame:
    """New fighters rows from stored profile pages, appended to a lasting table; returns that table."""
    target = _lasting_path(spark, root, "ingested_fighters")
    added = page_jobs.ingest_fighter_pages(spark, _pages(spark, root), _fighters(spark, root), target,
                                           target + "_rejects")
    return spark.read.schema(added.schema).parquet(target)


def _newest_profile_values(spark: SparkSession, root: Root) -> DataFrame:
    def build() -> DataFrame:
        parsed = tables.store(pages.profiles(_pages(spark, root)), "parsed_profiles")
        rejects = _lasting_path(spark, root, "profile_rejects")
        tables.append_new_rows(spark, page_jobs.profile_rejects(parsed), rejects, ["page_id"])
        return profile_refresh.newest_values(parsed)

    return _kept(spark, root, "newest_profile_values", build, ("crawl_pages",))


def refreshed_fighters(spark: SparkSession, root: Root) -> DataFrame:
    """The fighters table with every known profile brought up to date from its pages; stored once."""
    build = lambda: profile_refresh.refreshed_fighters(
        tables.read_table(spark, root, "fighters"), _newest_profile_values(spark, root)
    )
    return _kept(spark, root, "refreshed_fighters", build, ("fighters", "crawl_pages"))


def refresh_fighter_profiles(spark: SparkSession, root: Root) -> DataFrame:
    """Bring stored profiles up to date from newer pages; returns every changed field.

    The updated table is what ``refreshed_fighters`` reads.  Pages without a name
    go to a table of rejects.
    """
    refreshed_fighters(spark, root)
    return profile_refresh.profile_changes(_fighters(spark, root), _newest_profile_values(spark, root))


# -- models ----------------------------------------------------------------------------------


def _split(spark: SparkSession, root: Root) -> DataFrame:
    return models.split(_training_set(spark, root))


def _model_path(spark: SparkSession, root: Root, kind: str) -> str:
    """Where the model of the present tables is saved; trains it if none is."""

    def build() -> DataFrame:
        path = work_dir(spark, f"{kind}_model")
        models.train(_split(spark, root), kind, path)
        return spark.createDataFrame([(path,)], "path string")

    return _kept(spark, root, f"{kind}_model_v{models.MODEL_VERSION}", build).first()["path"]


def _saved_model(spark: SparkSession, root: Root, kind: str) -> PipelineModel:
    return PipelineModel.load(_model_path(spark, root, kind))


def assemble_and_split(spark: SparkSession, root: Root) -> DataFrame:
    """Reproducible ~80/20 train/test split of the compact training set by bout."""
    return _split(spark, root).select("bout_id", "is_test", "win")


def standardize_features(spark: SparkSession, root: Root) -> DataFrame:
    """Per-feature mean and population deviation fitted on training rows only."""
    return models.fit_scaling(_split(spark, root).filter(~F.col("is_test")))


def train_boosted_model(spark: SparkSession, root: Root) -> DataFrame:
    """Train and save the boosted-tree pipeline that scoring loads; report its accuracies and test AUC.

    Tables that have not changed since keep the model they have.
    """
    return models.training_report(spark, _saved_model(spark, root, "boosted"), _split(spark, root), "boosted")


def train_network_model(spark: SparkSession, root: Root) -> DataFrame:
    """Train and save the network pipeline that scoring loads; report its accuracies and test AUC.

    Tables that have not changed since keep the model they have.
    """
    return models.training_report(spark, _saved_model(spark, root, "network"), _split(spark, root), "network")


def evaluate_models(spark: SparkSession, root: Root) -> DataFrame:
    """Score the test rows with both saved models."""
    rows = _split(spark, root)
    saved = {k: _saved_model(spark, root, k) for k in ("boosted", "network")}
    return models.evaluation_report(spark, saved, rows)


def model_calibration(spark: SparkSession, root: Root) -> DataFrame:
    """Held-out calibration of the saved boosted model: predicted bands against observed win rates."""
    rows = _split(spark, root)
    model = _saved_model(spark, root, "boosted")
    return models.calibration(model, rows.filter(F.col("is_test")))


def cross_validate_networks(spark: SparkSession, root: Root) -> DataFrame:
    """Five-fold metrics of four network settings, kept as a metrics table; the best is refitted and saved."""
    best = f"{_kept_home(spark, root)}/network_cv_best"
    build = lambda: models.cross_validate(spark, _training_set(spark, root), best_path=best)
    return _kept(spark, root, f"run_metrics_v{models.MODEL_VERSION}", build)


def learning_curve(spark: SparkSession, root: Root) -> DataFrame:
    """Per-iteration losses of the saved models."""
    rows = _split(spark, root)
    saved = {k: _saved_model(spark, root, k) for k in ("boosted", "network")}
    # One value per optimizer iteration (at most maxIter + 1): a bounded collect.
    history = spark.read.parquet(f"{_model_path(spark, root, 'network')}_history").orderBy("iteration")
    histories = {"network": [r["train_loss"] for r in history.collect()]}
    return models.learning_curves(spark, saved, rows, histories)


def feature_attribution(spark: SparkSession, root: Root) -> DataFrame:
    """Global mean-absolute Shapley summary of the boosted model; per-row table stored."""
    rows = _split(spark, root)
    model = _saved_model(spark, root, "boosted")
    per_row = tables.store(attribution.contributions(model, rows), "feature_contributions")
    return models.attribution_summary(per_row)


def score_matchups(spark: SparkSession, root: Root) -> DataFrame:
    """Probability that fighter1 beats fighter2 per request, from the saved boosted model."""
    model = _saved_model(spark, root, "boosted")
    scores = models.score_requests(model, matchup_diff(spark, root))
    return tables.store(scores, "matchup_scores")


# -- forecasts by models that know earlier bouts only -----------------------------------------


def _model_before(spark: SparkSession, root: Root, day: dt.date) -> PipelineModel | None:
    """The model fitted on bouts before ``day``, saved for later runs; none without such bouts."""

    def build() -> DataFrame:
        model, path = forecasts.fit_before(_training_set(spark, root), day), None
        if model is not None:
            path = work_dir(spark, "forecast_model")
            model.write().save(path)
        return spark.createDataFrame([(path,)], "path string")

    path = _kept(spark, root, f"model_before_{day}_v{models.MODEL_VERSION}", build).first()["path"]
    return path and PipelineModel.load(path)


def betting_backtest(spark: SparkSession, root: Root) -> DataFrame:
    """Whether betting on the model would have paid, each year's bouts being predicted from earlier years.

    A summary by year is stored beside the bets.
    """
    state = _state_totals(spark, root)
    prices = forecasts.best_prices(bout_odds(spark, root), balanced_bout_labels(spark, root))
    pairs = prices.withColumnsRenamed({"fighter": "fighter1", "opponent": "fighter2"})
    profile = _profile_with_record(spark, root, state)
    rows = tables.store(forecasts.features(pairs, state, profile, career.with_rates), "priced_bouts")
    years = [r[0] for r in rows.select(F.year("event_date")).distinct().collect()]  # a row for each year with odds
    _training_set(spark, root)
    fits = [partial(_model_before, spark, root, dt.date(year, 1, 1)) for year in years]
    found = [
        forecasts.with_chance(rows.filter(F.year("event_date") == year), model)
        for year, model in zip(years, models.side_by_side(spark, fits))
    ] or [forecasts.with_chance(rows, None)]
    settled = forecasts.settle(reduce(DataFrame.unionByName, found))
    settled = tables.store(settled.withColumnsRenamed({"fighter1": "fighter", "fighter2": "opponent"}), "bets")
    tables.store(forecasts.returns_by_year(settled), "returns_by_year")
    return settled.select("bout_id", "event_date", "fighter", "opponent", "won", "fighter_price", "opponent_price",
                          "win_prob", "bet", "profit")


def upcoming_card_forecast(spark: SparkSession, root: Root, as_of: dt.date | None = None) -> DataFrame:
    """The next scheduled bouts with both records, the model's chance and the bookmakers'.

    ``as_of`` is the day of the forecast: by default that of the latest current odds.
    """
    snapshots = _snapshots_table(spark, root)
    as_of = as_of or forecasts.latest_card_date(snapshots) or dt.date.max
    events = tables.store(forecasts.scheduled(snapshots, as_of), "scheduled_events")
    names = events.select(F.explode(F.array(normalize_name("e.home_team"), normalize_name("e.away_team"))).alias("fighter"))
    careers = tables.store(forecasts.careers_at(_sides(spark, root), names, as_of), "careers")
    profile = _profile_with_record(spark, root, _stored_compact_state(spark, root))
    card = forecasts.forecast_card(events, careers, profile, _model_before(spark, root, as_of))
    return tables.store(card, "card_forecast")


def method_forecast(spark: SparkSession, root: Root) -> DataFrame:
    """Each fighter's chance to win by knockout, submission, decision or otherwise, for the latest fifth of bouts.

    The model knows earlier bouts only and is saved; forecasts of the requested
    match-ups are stored beside.
    """
    ways = _stored_clean(spark, root).select("bout_id", method_forecasts.way_won().alias("way"))
    bouts = _training_set(spark, root).filter("fighter1 <> fighter2").join(ways, "bout_id")
    bouts = tables.store(bouts, "bouts_with_ways")
    day = method_forecasts.last_fitted_day(bouts)
    if day is None:
        return spark.createDataFrame([], "bout_id long, event_date date, fighter string, ko double, sub double, "
                                         "decision double, other double, result string")

    def build() -> DataFrame:
        path = work_dir(spark, "method_model")
        method_forecasts.fit(bouts.filter(F.col("event_date") <= F.lit(day))).write().save(path)
        return spark.createDataFrame([(path,)], "path string")

    model = PipelineModel.load(_kept(spark, root, f"method_model_v{models.MODEL_VERSION}", build).first()["path"])
    tables.store(method_forecasts.forecast(model, matchup_diff(spark, root), "request_id"), "matchup_method_forecasts")
    return tables.store(method_forecasts.bout_forecasts(model, bouts.filter(F.col("event_date") > F.lit(day))), "method_forecasts")


# -- extended layout ------------------------------------------------------------------------


def _extended_rows(spark: SparkSession, root: Root) -> DataFrame:
    """The extended state for jobs that read some of its columns once: as stored, or else only these are worked out."""
    stored = tables.kept(spark, f"{_kept_home(spark, root)}/extended_state")
    return extended.extended_state(_sides(spark, root)) if stored is None else stored


def _extended_store(spark: SparkSession, root: Root) -> tuple[DataFrame, DataFrame]:
    def build() -> DataFrame:
        profile = _profile_with_record(spark, root, _career_counts(spark, root))
        return matchups.extended_store(extended.extended_state(_sides(spark, root)), profile)

    labels = _kept(spark, root, "mirrored_labels", lambda: matchups.mirrored_labels(_sides(spark, root)), BOUT_TABLES)
    return _kept(spark, root, "extended_state", build), labels


def extended_state_store(spark: SparkSession, root: Root) -> DataFrame:
    """Build and store the extended state (417 features + profile) and the mirrored labels."""
    stored, _ = _extended_store(spark, root)
    return stored


def three_view_features(spark: SparkSession, root: Root) -> DataFrame:
    """Mirrored training rows with every extended feature in three views."""
    stored, labels = _extended_store(spark, root)
    return matchups.three_view(labels, stored, extended.EXTENDED_FEATURES)


def extended_training_set(spark: SparkSession, root: Root, mens_only: bool = True, year: int | None = None) -> DataFrame:
    """The 1,270-column extended training set from the stored state and labels."""
    stored, labels = _extended_store(spark, root)
    # The state knows fighters by their final names, so the cohort must too.
    renamed = cleaning.apply_name_aliases(_bouts(spark, root), _aliases(spark, root))
    cohort = cleaning.renamed_mens_cohort(renamed) if mens_only else None
    return matchups.three_view(labels, stored, extended.EXTENDED_FEATURES, cohort=cohort, year=year)


def matchup_three_view(spark: SparkSession, root: Root) -> DataFrame:
    """Extended three-view features for requested match-ups at each side's date."""
    stored = tables.kept(spark, f"{_kept_home(spark, root)}/extended_state")
    if stored is None:  # the careers asked for will do
        asked = matchups.asked_careers(_requests(spark, root), _sides(spark, root))
        profile = _profile_with_record(spark, root, _career_counts(spark, root))
        stored = tables.store(matchups.extended_store(extended.extended_state(asked), profile), "asked_careers")
    complete = stored.na.drop(how="any")
    return matchups.matchup_three_view(_requests(spark, root), complete, extended.EXTENDED_FEATURES)


# -- exchange files and streams ---------------------------------------------------------------


def csv_round_trip(spark: SparkSession, root: Root) -> DataFrame:
    """Export bouts and fighters to header CSV, seed them back, and count per-column losses."""
    home = work_dir(spark, "csv_round_trip")
    parts = []
    for name in ("bouts", "fighters"):
        df = tables.read_table(spark, root, name)
        parts.append(round_trip.round_trip_table(spark, name, df, schemas.TABLES[name], f"{home}/csv/{name}",
                                                 f"{home}/seeded/{name}"))
    out = parts[0].unionByName(parts[1])
    return tables.store(out, "csv_round_trip_report")


def _stream_labels(spark: SparkSession, root: Root):
    labels = tables.store(mirrored_labels(spark, root), "stream_labels")
    return lambda: labels


def _arriving_files(spark: SparkSession, root: Root, name: str) -> dict[str, str]:
    """Folder and file pattern of a stored table, which is one file or a folder of part files."""
    folder = tables.folders(root)[0]
    path = tables.table_path(folder, name)
    if tables.is_folder(spark, path):
        return {"source_dir": path, "file_glob": "*.parquet"}
    return {"source_dir": folder, "file_glob": f"{name}.parquet"}


def stream_odds_ingest(spark: SparkSession, root: Root) -> DataFrame:
    """Odds ingest as a stream over the stored snapshots, run, stopped and restarted; returns the quotes.

    The second start resumes from the checkpoint and must add nothing.
    """
    paths = odds_stream.OddsStreamPaths(work_dir(spark, "odds_stream"))
    labels = _stream_labels(spark, root)
    files = _arriving_files(spark, root, "odds_snapshots")
    for _ in range(2):
        query = odds_stream.start_odds_stream(spark, labels_fn=labels, paths=paths, **files)
        query.awaitTermination()
    return odds_stream.stored_quotes(spark, paths)


def stream_page_ingest(spark: SparkSession, root: Root) -> DataFrame:
    """Page ingest as a stream over the stored crawl pages, run, stopped and restarted; returns added bouts."""
    paths = page_stream.PageStreamPaths(work_dir(spark, "page_stream"))
    files = _arriving_files(spark, root, "crawl_pages")
    for _ in range(2):
        query = page_stream.start_page_stream(spark, known_bouts=_bouts(spark, root), known_fighters=_fighters(spark, root),
                                              paths=paths, **files)
        query.awaitTermination()
    return page_stream.added_bouts(spark, paths).select("id", "event_url", "event_date", "fighter1", "fighter2")
