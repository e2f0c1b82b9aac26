"""Plain-SQL statements of what the table jobs return.

Each constant restates one job as a single SQL query over the stored tables
(registered as views under their table names), written with ordinary
``PARTITION BY fighter`` windows.  They are an independent formulation used
by the tests to cross-check the DataFrame jobs, which compute the same
results with the skew-safe two-level operators.  The dialect is DuckDB's.
"""

from __future__ import annotations

from ringside.schemas import OWN_STATS, STATS

_NORM = "regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"


def _norm(c: str) -> str:
    return _NORM.format(c=c)


def _control(c: str) -> str:
    pattern = "'^\\s*([0-9]+):([0-9]{1,2})\\s*$'"
    return (
        f"coalesce(try_cast(regexp_extract({c}, {pattern}, 1) AS INTEGER) * 60"
        f" + try_cast(regexp_extract({c}, {pattern}, 2) AS INTEGER), 0)"
    )


_STAT_PAIRS = ", ".join(f"{s}_1, {s}_2" for s in OWN_STATS if s != "control_time")

# Bouts typed, aliased (both sides and the winner), dated and decided, with
# re-scraped copies collapsed to the smallest id.
CLEAN_BOUTS_CTE = f"""
class_alias AS (
  SELECT name, weight_class, min(canonical) AS canonical FROM name_aliases GROUP BY name, weight_class
),
typed AS (
  SELECT id AS bout_id,
    CASE WHEN regexp_full_match(event_date, '[A-Za-z]+ [0-9]{{2}} [0-9]{{4}}')
         THEN CAST(try_strptime(event_date, '%B %d %Y') AS DATE) END AS event_date,
    win, trim(weight_class) AS weight_class,
    {_norm('fighter1')} AS n1, {_norm('fighter2')} AS n2, {_norm('winner')} AS nw,
    title_fight, performance_bonus, win_method_type, round_, time_minutes, time_seconds,
    {_STAT_PAIRS}, sig_strike_perc_1, sig_strike_perc_2, takedown_perc_1, takedown_perc_2,
    {_control('control_time_1')} AS control_time_1, {_control('control_time_2')} AS control_time_2,
    event_url, event_name
  FROM bouts
),
aliased AS (
  SELECT t.* EXCLUDE (n1, n2, nw),
    coalesce(a1.canonical, t.n1) AS fighter1,
    coalesce(a2.canonical, t.n2) AS fighter2,
    coalesce(aw.canonical, t.nw) AS winner
  FROM typed t
  LEFT JOIN class_alias a1 ON a1.name = t.n1 AND a1.weight_class = t.weight_class
  LEFT JOIN class_alias a2 ON a2.name = t.n2 AND a2.weight_class = t.weight_class
  LEFT JOIN class_alias aw ON aw.name = t.nw AND aw.weight_class = t.weight_class
),
decided AS (
  SELECT * FROM aliased WHERE event_date IS NOT NULL AND win IS DISTINCT FROM false
),
clean AS (
  SELECT * EXCLUDE (bout_id), min(bout_id) AS bout_id,
    round_even(CAST((round_ - 1) * 5 + time_minutes + time_seconds / 60.0 AS DOUBLE), 2) AS fight_duration
  FROM decided GROUP BY ALL
)"""


def _side_select(n: int) -> str:
    o = 2 if n == 1 else 1
    own = ", ".join(f"{s}_{n} AS {s}" for s in OWN_STATS)
    rec = ", ".join(f"{s}_{o} AS {s}_received" for s in OWN_STATS)
    return (
        f"SELECT bout_id, event_date, fighter{n} AS fighter, fighter{o} AS opponent,"
        f" coalesce(winner = fighter{n}, false) AS win, fight_duration, title_fight, performance_bonus,"
        f" win_method_type, weight_class, takedown_perc_{n} AS takedown_perc, {own}, {rec} FROM clean"
    )


SIDES_CTE = (
    CLEAN_BOUTS_CTE
    + f""",
sides AS (
  SELECT * FROM ({_side_select(1)} UNION ALL {_side_select(2)}) WHERE sig_head_landed IS NOT NULL
),
outcomes AS (
  SELECT *,
    win AND coalesce(win_method_type = 'KO/TKO', false) AS won_by_ko,
    win AND coalesce(win_method_type = 'Submission', false) AS won_by_sub,
    win AND coalesce(contains(win_method_type, 'Decision'), false) AS won_by_decision,
    NOT win AND coalesce(win_method_type = 'KO/TKO', false) AS lost_by_ko,
    NOT win AND coalesce(win_method_type = 'Submission', false) AS lost_by_sub,
    NOT win AND coalesce(contains(win_method_type, 'Decision'), false) AS lost_by_decision,
    coalesce(fight_duration > 15, false) AS championship_rounds_experience
  FROM sides
)"""
)

_W = "OVER (PARTITION BY fighter ORDER BY event_date, opponent, bout_id"
_PRIOR = f"{_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ORDERED = f"{_W})"

CLEAN_BOUTS_SQL = f"""WITH {CLEAN_BOUTS_CTE}
SELECT bout_id, event_date, fighter1, fighter2, winner, weight_class, win_method_type,
  title_fight, performance_bonus, round_, fight_duration
FROM clean"""

BOUT_SIDES_SQL = f"""WITH {SIDES_CTE}
SELECT bout_id, fighter, event_date, opponent, win, fight_duration, {", ".join(STATS)} FROM sides"""

BOUT_SIDE_OUTCOMES_SQL = f"""WITH {SIDES_CTE}
SELECT bout_id, fighter, won_by_ko, won_by_sub, won_by_decision, lost_by_ko, lost_by_sub,
  lost_by_decision, championship_rounds_experience FROM outcomes"""

# Running position and latest loss / win position, for the streaks.
_RANKED = f"""ranked AS (
  SELECT *, row_number() {_ORDERED} AS pos FROM outcomes
),
marked AS (
  SELECT *,
    coalesce(max(CASE WHEN NOT win THEN pos END) {_PRIOR}, 0) AS last_loss,
    coalesce(max(CASE WHEN win THEN pos END) {_PRIOR}, 0) AS last_win,
    lag(event_date) {_ORDERED} AS prev_date,
    lag(fight_duration) {_ORDERED} AS prev_duration,
    sum(CAST(round(fight_duration * 100) AS BIGINT)) {_PRIOR} / 100.0 AS prior_minutes
  FROM ranked
)"""


def _guarded_rate(stat: str) -> str:
    return (
        f"CASE WHEN lag({stat}) {_ORDERED} IS NULL OR prev_duration IS NULL OR prior_minutes = 0 THEN NULL"
        f" ELSE coalesce(sum({stat}) {_PRIOR}, 0) / prior_minutes END"
    )


PRE_BOUT_RECORD_SQL = f"""WITH {SIDES_CTE},
{_RANKED}
SELECT bout_id, fighter, event_date, opponent,
  coalesce(sum(CAST(win AS INTEGER)) {_PRIOR}, 0) AS wins,
  coalesce(sum(CAST(NOT win AS INTEGER)) {_PRIOR}, 0) AS losses,
  pos - 1 - last_loss AS win_streak,
  pos - 1 - last_win AS losing_streak,
  CASE WHEN prev_duration IS NULL THEN NULL ELSE prior_minutes END AS total_time_in_octagon,
  {_guarded_rate('sig_strikes')} AS sig_strikes_per_minute,
  date_diff('day', prev_date, event_date) / 30.0 AS months_since_last_fight
FROM marked
QUALIFY pos > 1"""


def _count(flag: str) -> str:
    return f"coalesce(sum(CAST({flag} AS INTEGER)) {_PRIOR}, 0)"


def _guarded_count(flag: str) -> str:
    return f"CASE WHEN lag({flag}) {_ORDERED} IS NULL THEN NULL ELSE {_count(flag)} END"


_COMPACT_SELECT = ",\n  ".join(
    [
        f"{_count('win')} AS wins",
        f"{_count('NOT win')} AS losses",
        "CASE WHEN prev_duration IS NULL THEN NULL ELSE prior_minutes END AS total_time_in_octagon",
        f"{_guarded_count('title_fight')} AS title_fights",
        f"{_guarded_count('performance_bonus')} AS performance_bonuses",
    ]
    + [
        f"{_count(f)} AS {f}"
        for f in ["won_by_ko", "won_by_sub", "won_by_decision", "lost_by_ko", "lost_by_sub", "lost_by_decision"]
    ]
    + [
        "pos - 1 - last_loss AS win_streak",
        "pos - 1 - last_win AS losing_streak",
        f"coalesce(sum(CAST(lost_by_ko AS INTEGER)) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING), 0)"
        " AS knocked_out_in_previous_fight",
        "date_diff('day', prev_date, event_date) / 30.0 AS months_since_last_fight",
    ]
    + [f"{_guarded_rate(s)} AS {s}_per_minute" for s in STATS]
    + [
        f"CASE WHEN lag(sig_head_landed_received) {_ORDERED} IS NULL THEN NULL"
        f" ELSE CAST(coalesce(sum(sig_head_landed_received) {_PRIOR}, 0) AS DOUBLE) END AS sig_strikes_to_head"
    ]
)

COMPACT_STATE_SQL = f"""WITH {SIDES_CTE},
{_RANKED}
SELECT bout_id, fighter, event_date, opponent,
  {_COMPACT_SELECT}
FROM marked
QUALIFY pos > 1"""

PRIOR_KNOCKOUTS_SQL = f"""WITH {SIDES_CTE},
{_RANKED}
SELECT bout_id, fighter, event_date, opponent,
  coalesce(sum(CAST(lost_by_ko AS INTEGER)) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING), 0)
    AS compact_value,
  {_count('lost_by_ko')} AS extended_value,
  coalesce(lag(lost_by_ko) {_ORDERED}, false) AS last_fight_ko
FROM marked
QUALIFY pos > 1"""

RECENT_FORM_SQL = f"""WITH {SIDES_CTE},
{_RANKED}
SELECT bout_id, fighter, event_date, opponent,
  avg(CAST(win AS INTEGER)) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent_form,
  CAST(least(pos - 1, 3) AS INTEGER) AS recent_bouts
FROM marked
QUALIFY pos > 1"""

ACTIVE_FIGHTERS_SQL = f"""WITH names AS (
  SELECT DISTINCT id, unnest([{_norm('fighter1')}, {_norm('fighter2')}]) AS fighter FROM bouts
),
counted AS (SELECT fighter, count(*) AS bout_rows FROM names WHERE fighter IS NOT NULL GROUP BY fighter),
profiles AS (SELECT DISTINCT {_norm('fighter_name')} AS fighter FROM fighters)
SELECT c.fighter, c.bout_rows, p.fighter IS NOT NULL AS has_profile
FROM counted c LEFT JOIN profiles p ON p.fighter = c.fighter"""

MENS_COHORT_SQL = f"""SELECT DISTINCT fighter FROM (
  SELECT unnest([{_norm('fighter1')}, {_norm('fighter2')}]) AS fighter
  FROM bouts WHERE weight_class IS NOT NULL AND NOT contains(weight_class, 'Women')
) WHERE fighter IS NOT NULL"""

APPLY_NAME_ALIASES_SQL = f"""WITH {CLEAN_BOUTS_CTE}
SELECT bout_id, weight_class, fighter1, fighter2, winner FROM aliased"""


def _nz(x: str) -> str:
    return f"(CASE WHEN ({x}) = 0 THEN 1 ELSE ({x}) END)"


def _rate(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / greatest({b}, 1)"


_ATTEMPTS = (
    "CASE WHEN takedown_perc IS NULL OR takedown_perc = 0 THEN 0"
    " ELSE coalesce(round_even(CAST(takedowns AS DOUBLE) / (CAST(takedown_perc AS DOUBLE) / 100.0), 0), 0) END"
)

CONTROL_RATIOS_SQL = f"""WITH {SIDES_CTE},
rows AS (
  SELECT *, row_number() {_ORDERED} AS pos,
    CAST(control_time AS DOUBLE) / {_nz('fight_duration')} AS cr,
    CAST(takedowns AS DOUBLE) / {_nz(_ATTEMPTS)} AS tr
  FROM sides
)
SELECT bout_id, fighter, event_date, opponent,
  lag(cr) {_ORDERED} AS control_ratio_prev,
  avg(cr) {_PRIOR} AS control_ratio_mean,
  lag(tr) {_ORDERED} AS takedown_success_ratio_prev,
  avg(tr) {_PRIOR} AS takedown_success_ratio_mean
FROM rows
QUALIFY pos > 1"""

_ACC = [
    ("sig_strikes", "sig_head_attempted + sig_body_attempted + sig_leg_attempted"),
    ("sig_head_landed", "sig_head_attempted"),
    ("sig_body_landed", "sig_body_attempted"),
    ("sig_leg_landed", "sig_leg_attempted"),
    ("sig_clinch_landed", "sig_clinch_attempted"),
    ("sig_ground_landed", "sig_ground_attempted"),
]
_UPTO = f"{_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _acc_ratio(landed: str, attempted: str, defense: bool) -> str:
    ratio = (
        f"CAST(coalesce(sum({landed}) {_UPTO}, 0) AS DOUBLE)"
        f" / {_nz(f'coalesce(sum({attempted}) {_UPTO}, 0)')}"
    )
    if defense:
        ratio = f"1 - {ratio}"
    return f"CASE WHEN ({landed}) IS NULL OR ({attempted}) IS NULL THEN NULL ELSE {ratio} END"


def _received(expr: str) -> str:
    for t in ("head", "body", "leg", "clinch", "ground"):
        expr = expr.replace(f"sig_{t}_attempted", f"sig_{t}_attempted_received")
    return expr


_ACC_COLS = []
for _l, _a in _ACC:
    _ACC_COLS.append(f"{_acc_ratio(_l, _a, False)} AS {_l}_accuracy")
    _ACC_COLS.append(f"{_acc_ratio(_l + '_received', _received(_a), True)} AS {_l}_received_defense")
_ACC_OUT = []
for _l, _ in _ACC:
    for _n in (f"{_l}_accuracy", f"{_l}_received_defense"):
        _ACC_OUT.append(f"lag({_n}) {_ORDERED} AS {_n}_prev")
        _ACC_OUT.append(f"avg({_n}) {_PRIOR} AS {_n}_avg")

ACCURACY_DEFENSE_SQL = f"""WITH {SIDES_CTE},
ratios AS (
  SELECT bout_id, fighter, event_date, opponent, row_number() {_ORDERED} AS pos,
    {", ".join(_ACC_COLS)}
  FROM sides
)
SELECT bout_id, fighter, event_date, opponent,
  {", ".join(_ACC_OUT)}
FROM ratios
QUALIFY pos > 1"""

_FIN = "(n_won_by_ko + n_won_by_sub)"
RESULT_RATIOS_SQL = f"""WITH {SIDES_CTE},
one AS (
  SELECT *, row_number() {_ORDERED} AS pos,
    coalesce(sum(CAST(win AS INTEGER)) {_PRIOR}, 0) AS n_wins,
    coalesce(sum(CAST(NOT win AS INTEGER)) {_PRIOR}, 0) AS n_losses,
    coalesce(sum(CAST(performance_bonus AS INTEGER)) {_PRIOR}, 0) AS n_bonus,
    coalesce(sum(CAST(round(fight_duration * 100) AS BIGINT)) {_PRIOR}, 0) / 100.0 AS minutes,
    coalesce(sum(CAST(won_by_ko AS INTEGER)) {_PRIOR}, 0) AS n_won_by_ko,
    coalesce(sum(CAST(won_by_sub AS INTEGER)) {_PRIOR}, 0) AS n_won_by_sub,
    coalesce(sum(CAST(won_by_decision AS INTEGER)) {_PRIOR}, 0) AS n_won_by_decision,
    coalesce(sum(CAST(lost_by_ko AS INTEGER)) {_PRIOR}, 0) AS n_lost_by_ko,
    coalesce(sum(CAST(lost_by_sub AS INTEGER)) {_PRIOR}, 0) AS n_lost_by_sub,
    coalesce(sum(CAST(lost_by_decision AS INTEGER)) {_PRIOR}, 0) AS n_lost_by_decision
  FROM outcomes
),
two AS (
  SELECT *,
    pos - coalesce(max(CASE WHEN NOT win THEN pos END) {_UPTO}, 0) AS streak_after,
    win AND n_losses > 0 AS comeback
  FROM one
),
three AS (
  SELECT *,
    coalesce(max(streak_after) {_PRIOR}, 0) AS longest,
    coalesce(sum(CAST(comeback AS INTEGER)) {_PRIOR}, 0) AS comebacks
  FROM two
)
SELECT bout_id, fighter, event_date, opponent, pos - 1 AS fights,
  {_rate('n_won_by_ko', 'pos - 1')} AS ko_win_rate,
  {_rate('n_lost_by_ko', 'pos - 1')} AS ko_loss_rate,
  {_rate('n_won_by_sub', 'pos - 1')} AS sub_win_rate,
  {_rate('n_lost_by_sub', 'pos - 1')} AS sub_loss_rate,
  {_rate('n_won_by_decision', 'pos - 1')} AS decision_win_rate,
  {_rate('n_lost_by_decision', 'pos - 1')} AS decision_loss_rate,
  {_rate('n_wins', 'pos - 1')} AS win_rate,
  {_rate(_FIN, 'pos - 1')} AS finish_rate,
  {_rate('minutes', 'pos - 1')} AS average_fight_duration,
  {_rate('n_bonus', 'pos - 1')} AS performance_bonus_rate,
  {_rate(_FIN, 'n_wins')} AS win_by_ko_or_sub_rate,
  CAST(n_wins AS DOUBLE) / {_nz('n_losses')} AS win_to_loss_ratio,
  comebacks AS comeback_wins,
  {_rate('comebacks', 'pos - 1')} AS comeback_win_rate,
  {_rate(_FIN, 'longest')} AS finish_to_win_streak_ratio,
  {_rate(_FIN, 'n_lost_by_ko + n_lost_by_sub')} AS finish_dominance_ratio
FROM three
WHERE pos > 1"""

FIGHTER_LEADERBOARD_SQL = f"""WITH {SIDES_CTE},
totals AS (SELECT fighter, count(*) FILTER (WHERE win) AS wins, count(*) AS bouts FROM sides GROUP BY fighter)
SELECT CAST(row_number() OVER (ORDER BY wins DESC, fighter) AS INTEGER) AS rank, fighter, wins, bouts
FROM totals ORDER BY wins DESC, fighter LIMIT 100"""

FIGHTER_HISTORY_SQL = f"""WITH {SIDES_CTE},
top AS (SELECT fighter FROM sides GROUP BY fighter ORDER BY count(*) DESC, fighter LIMIT 3)
SELECT fighter, CAST(row_number() {_ORDERED} AS INTEGER) AS seq, bout_id, event_date, opponent, win,
  win_method_type, fight_duration
FROM sides WHERE fighter IN (SELECT fighter FROM top)"""

FIGHTER_CAREER_SUMMARY_SQL = f"""WITH {SIDES_CTE},
ranked AS (SELECT *, row_number() {_ORDERED} AS pos FROM outcomes),
streaks AS (
  SELECT *, pos - coalesce(max(CASE WHEN NOT win THEN pos END) {_UPTO}, 0) AS streak FROM ranked
)
SELECT fighter, count(*) AS bouts, count(*) FILTER (WHERE win) AS wins, count(*) FILTER (WHERE NOT win) AS losses,
  min(event_date) AS first_bout, max(event_date) AS last_bout, max(streak) AS longest_win_streak,
  count(*) FILTER (WHERE won_by_ko OR won_by_sub) AS finishes,
  coalesce(sum(CAST(round(fight_duration * 100) AS BIGINT)), 0) / 100.0 AS minutes,
  CASE WHEN coalesce(sum(CAST(round(fight_duration * 100) AS BIGINT)), 0) = 0 THEN NULL
       ELSE coalesce(sum(sig_strikes), 0) / (sum(CAST(round(fight_duration * 100) AS BIGINT)) / 100.0) END
    AS sig_strikes_per_minute
FROM streaks GROUP BY fighter"""

METHOD_MIX_BY_CLASS_YEAR_SQL = f"""WITH {CLEAN_BOUTS_CTE},
kinds AS (
  SELECT weight_class, CAST(year(event_date) AS INTEGER) AS year,
    CASE WHEN win_method_type = 'KO/TKO' THEN 'ko' WHEN win_method_type = 'Submission' THEN 'sub'
         WHEN contains(win_method_type, 'Decision') THEN 'decision' ELSE 'other' END AS kind
  FROM clean
)
SELECT weight_class, year, count(*) AS bouts,
  count(*) FILTER (WHERE kind = 'ko') AS ko, count(*) FILTER (WHERE kind = 'sub') AS sub,
  count(*) FILTER (WHERE kind = 'decision') AS decision, count(*) FILTER (WHERE kind = 'other') AS other,
  (count(*) FILTER (WHERE kind = 'ko') + count(*) FILTER (WHERE kind = 'sub')) / count(*) AS finish_share
FROM kinds GROUP BY weight_class, year"""


def _missing_profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        cond = f"{name} IS NULL"
        if is_text:
            cond += f" OR regexp_replace({name}, '^\\s+|\\s+$', '', 'g') IN ('', '--', '---')"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows,"
            f" count(*) FILTER (WHERE {cond}) AS missing,"
            f" count(*) FILTER (WHERE {cond}) / count(*) AS missing_share FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _columns(schema) -> list[tuple[str, bool]]:
    from pyspark.sql import types as T

    return [(f.name, isinstance(f.dataType, T.StringType)) for f in schema.fields]


def _missing_value_profile_sql() -> str:
    from ringside.schemas import BOUTS, FIGHTERS

    return _missing_profile("bouts", _columns(BOUTS)) + "\nUNION ALL " + _missing_profile("fighters", _columns(FIGHTERS))


MISSING_VALUE_PROFILE_SQL = _missing_value_profile_sql()

FOLD_MEANS_SQL = """SELECT params, count(*) AS folds, avg(train_accuracy) AS train_accuracy,
  avg(test_accuracy) AS test_accuracy, avg(roc_auc) AS roc_auc
FROM run_metrics GROUP BY params"""

RANK_RUNS_SQL = """WITH per_run AS (
  SELECT run_id, avg(roc_auc) AS mean_auc, min(params) AS params FROM run_metrics GROUP BY run_id
  HAVING avg(roc_auc) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY mean_auc DESC, run_id) AS INTEGER) AS rank, run_id, params, mean_auc,
  row_number() OVER (ORDER BY mean_auc DESC, run_id) = 1 AS best
FROM per_run ORDER BY mean_auc DESC, run_id LIMIT 5"""

_EVENT_SHAPE = (
    '{"id":"VARCHAR","sport_key":"VARCHAR","sport_title":"VARCHAR","commence_time":"VARCHAR",'
    '"home_team":"VARCHAR","away_team":"VARCHAR","bookmakers":[{"key":"VARCHAR","title":"VARCHAR",'
    '"last_update":"VARCHAR","markets":[{"key":"VARCHAR","last_update":"VARCHAR",'
    '"outcomes":[{"name":"VARCHAR","price":"DOUBLE"}]}]}]}'
)


def _flatten_sql(historical: bool) -> str:
    if historical:
        events = f"json_transform(payload, '{{\"data\":[{_EVENT_SHAPE}]}}').data"
        first = "{"
    else:
        events = f"json_transform(payload, '[{_EVENT_SHAPE}]')"
        first = "["
    return f"""(WITH ev AS (
  SELECT snapshot_id, snapshot_date, unnest({events}) AS e
  FROM odds_snapshots WHERE left(ltrim(payload), 1) = '{first}' AND json_valid(payload)
), bk AS (SELECT *, unnest(e.bookmakers) AS b FROM ev),
mk AS (SELECT *, unnest(b.markets) AS m FROM bk),
oc AS (SELECT *, unnest(m.outcomes) AS o FROM mk)
SELECT snapshot_id, snapshot_date, e.id AS event_id, e.sport_key AS sport_key, e.sport_title AS sport_title,
  try_cast(e.commence_time AS TIMESTAMP) AS commence_time, e.home_team AS home_team, e.away_team AS away_team,
  b.key AS bookmaker_key, b.title AS bookmaker_title, try_cast(b.last_update AS TIMESTAMP) AS bookmaker_last_update,
  m.key AS market_key, try_cast(m.last_update AS TIMESTAMP) AS market_last_update,
  o.name AS outcome_name, o.price AS outcome_price
FROM oc)"""


FLATTEN_ODDS_CURRENT_SQL = f"SELECT * FROM {_flatten_sql(False)}"
FLATTEN_ODDS_HISTORY_SQL = f"SELECT * FROM {_flatten_sql(True)}"

ODDS_DATES_SQL = f"""WITH flat AS (SELECT * FROM {_flatten_sql(False)} UNION ALL SELECT * FROM {_flatten_sql(True)}),
snaps AS (SELECT snapshot_date, count(*) AS snapshots FROM odds_snapshots WHERE snapshot_date IS NOT NULL GROUP BY 1),
outs AS (SELECT snapshot_date, count(*) AS outcomes FROM flat GROUP BY 1)
SELECT s.snapshot_date, s.snapshots, coalesce(o.outcomes, 0) AS outcomes
FROM snaps s LEFT JOIN outs o USING (snapshot_date)"""

BOUTS_MISSING_ODDS_SQL = f"""WITH {SIDES_CTE}
SELECT event_date, count(*) AS bouts FROM sides
WHERE event_date > DATE '2022-01-01'
  AND event_date NOT IN (SELECT snapshot_date FROM odds_snapshots WHERE snapshot_date IS NOT NULL)
GROUP BY event_date"""

_BOUT_ODDS_BODY = f"""bout_odds AS (
  SELECT s.bout_id, s.event_date, s.fighter, s.opponent, s.win, h.snapshot_id, h.bookmaker_key,
    h.bookmaker_last_update, h.outcome_name, h.outcome_price
  FROM sides s JOIN {_flatten_sql(True)} h
    ON h.snapshot_date = s.event_date AND h.home_team = s.fighter AND h.away_team = s.opponent
  WHERE s.event_date > DATE '2022-01-01'
),
complete AS (
  SELECT * FROM bout_odds WHERE bout_id IS NOT NULL AND event_date IS NOT NULL AND fighter IS NOT NULL
    AND opponent IS NOT NULL AND win IS NOT NULL AND snapshot_id IS NOT NULL AND bookmaker_key IS NOT NULL
    AND bookmaker_last_update IS NOT NULL AND outcome_name IS NOT NULL AND outcome_price IS NOT NULL
)"""

BOUT_ODDS_SQL = f"""WITH {SIDES_CTE},
{_BOUT_ODDS_BODY}
SELECT * FROM complete"""

FAVOURITE_WIN_RATE_SQL = f"""WITH {SIDES_CTE},
{_BOUT_ODDS_BODY},
grp AS (
  SELECT bout_id, bookmaker_key, snapshot_id, any_value(win) AS win,
    min(outcome_price) FILTER (WHERE outcome_name = fighter) AS pf,
    min(outcome_price) FILTER (WHERE outcome_name <> fighter AND outcome_name = opponent) AS po
  FROM complete GROUP BY 1, 2, 3
)
SELECT bookmaker_key, count(*) AS priced, count(*) FILTER (WHERE (pf < po) = win) AS favourite_wins,
  count(*) FILTER (WHERE (pf < po) = win) / count(*) AS rate
FROM grp WHERE pf IS NOT NULL AND po IS NOT NULL AND pf <> po GROUP BY bookmaker_key"""

BOOKMAKER_MARGIN_SQL = f"""WITH flat AS (SELECT * FROM {_flatten_sql(False)} UNION ALL SELECT * FROM {_flatten_sql(True)}),
inst AS (
  SELECT snapshot_id, event_id, bookmaker_key, market_key,
    sum(1.0 / outcome_price) FILTER (WHERE outcome_price > 0) AS inv,
    count(*) FILTER (WHERE outcome_price > 0) AS n, min(commence_time) AS t
  FROM flat GROUP BY 1, 2, 3, 4
)
SELECT bookmaker_key, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS markets, avg(inv - 1) AS mean_overround
FROM inst WHERE n >= 2 GROUP BY 1, 2"""

# Bouts that ended a win streak of three or more, with both pre-bout records.
STREAK_BREAKERS_SQL = f"""WITH {SIDES_CTE},
{_RANKED},
rec AS (
  SELECT bout_id, fighter, event_date, opponent, win, pos,
    coalesce(sum(CAST(win AS INTEGER)) {_PRIOR}, 0) AS wins,
    coalesce(sum(CAST(NOT win AS INTEGER)) {_PRIOR}, 0) AS losses,
    pos - 1 - last_loss AS win_streak
  FROM marked
)
SELECT h.bout_id, h.event_date, h.fighter, h.win_streak AS streak, h.wins, h.losses, h.opponent,
  CAST(coalesce(o.wins, 0) AS BIGINT) AS opponent_wins, CAST(coalesce(o.losses, 0) AS BIGINT) AS opponent_losses
FROM rec h LEFT JOIN rec o
  ON o.bout_id = h.bout_id AND o.fighter = h.opponent AND o.pos > 1 AND o.fighter <> o.opponent
WHERE h.pos > 1 AND h.win_streak >= 3 AND h.win = false AND h.fighter <> h.opponent"""

# Underdog win rate per year and 10-point implied-probability band.
UPSET_RATE_BY_PRICE_BAND_SQL = f"""WITH {SIDES_CTE},
{_BOUT_ODDS_BODY},
grp AS (
  SELECT bout_id, bookmaker_key, snapshot_id, any_value(win) AS win, any_value(event_date) AS event_date,
    min(outcome_price) FILTER (WHERE outcome_name = fighter) AS pf,
    min(outcome_price) FILTER (WHERE outcome_name <> fighter AND outcome_name = opponent) AS po
  FROM complete GROUP BY 1, 2, 3
),
banded AS (
  SELECT year(event_date) AS year, CAST(floor(100.0 / greatest(pf, po) / 10) * 10 AS INTEGER) AS band_low_pct,
    CASE WHEN pf > po THEN win ELSE NOT win END AS upset
  FROM grp WHERE pf IS NOT NULL AND po IS NOT NULL AND pf <> po
)
SELECT year, band_low_pct, band_low_pct + 10 AS band_high_pct, count(*) AS priced,
  count(*) FILTER (WHERE upset) AS upsets, count(*) FILTER (WHERE upset) / count(*) AS upset_rate
FROM banded GROUP BY 1, 2"""
