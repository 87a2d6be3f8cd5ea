"""DuckDB statements restating what each batch job returns.

They read the input tables registered as views under their own names
(``raw_events``, ``run_log``) and are written independently of the Spark
plans: they use DuckDB's own ``strftime('%W')`` for weeks, ``quantile_cont``
for percentiles and plain SQL joins, so that a misreading in one is unlikely
to be repeated in the other.  The test suite compares every job with its
statement.  Rounding is half away from zero on exact integer ratios, spelled
by :mod:`funnelcast.functions.sqltext`.
"""

from __future__ import annotations

from funnelcast.functions.sqltext import mean_of_rounded as mor
from funnelcast.functions.sqltext import pct, rr, scaled
from funnelcast.operators.staging import STAGED_EVENTS_SQL, STAGING_REJECTS_SQL

STEPS = ("session_start", "signup", "profile_complete", "job_search", "job_apply", "interview_invite")

_STG = f"stg AS ({STAGED_EVENTS_SQL})"

_BASE = "base AS (SELECT user_id, min(device) AS device, min(source) AS source, " + ", ".join(
    f"min(CASE WHEN event_type = '{s}' THEN created_at END) AS ts_{s}" for s in STEPS
) + " FROM stg GROUP BY user_id)"

_ORDERED = (
    "ordered AS (SELECT user_id, CASE WHEN ts_session_start IS NOT NULL THEN 1 ELSE 0 END AS reached_session_start, "
    + ", ".join(
        f"CASE WHEN ts_{b} > ts_{a} THEN 1 ELSE 0 END AS reached_{b}" for a, b in zip(STEPS, STEPS[1:])
    )
    + " FROM base)"
)

_STRICT = (
    "strict AS (SELECT user_id, "
    + ", ".join(
        "CASE WHEN " + " AND ".join(f"reached_{s} = 1" for s in STEPS[:k]) + f" THEN 1 ELSE 0 END AS s{k}"
        for k in range(1, 7)
    )
    + " FROM ordered)"
)


def _metrics(source: str, keys: str = "") -> str:
    """Six step rows from per-user strict flags in ``source``, grouped by ``keys``."""
    sel = f"{keys}, " if keys else ""
    grp = f" GROUP BY {keys}" if keys else ""
    sums = ", ".join(f"CAST(sum(s{k}) AS BIGINT) AS r{k}" for k in range(1, 7))
    rows = " UNION ALL ".join(
        f"SELECT {sel}{k} AS step_num, '{STEPS[k - 1]}' AS step_name, r{k} AS reached, r{max(k - 1, 1)} AS prev FROM t"
        for k in range(1, 7)
    )
    return f"""
    SELECT {sel}CAST(step_num AS INTEGER) AS step_num, step_name, reached AS users_reached, prev AS users_at_prev_step,
           {pct('reached', 'prev')} AS conversion_rate_pct,
           {pct('prev - reached', 'prev')} AS drop_off_rate_pct,
           prev - reached AS users_dropped
    FROM (WITH t AS (SELECT {sel}{sums} FROM {source}{grp}) {rows}) x"""


STAGE_EVENTS = STAGED_EVENTS_SQL
STAGING_REJECTS = STAGING_REJECTS_SQL

FUNNEL_BASE = f"WITH {_STG}, {_BASE} SELECT * FROM base"
FUNNEL_ORDERED = f"WITH {_STG}, {_BASE}, {_ORDERED} SELECT * FROM ordered"
FUNNEL_STRICT = f"WITH {_STG}, {_BASE}, {_ORDERED}, {_STRICT} SELECT * FROM strict"
FUNNEL_METRICS = f"WITH {_STG}, {_BASE}, {_ORDERED}, {_STRICT} {_metrics('strict')}"
FILTERED_FUNNEL = FUNNEL_METRICS

_FM = f"fm AS ({_metrics('strict')})"
BIGGEST_DROPOFF = f"""WITH {_STG}, {_BASE}, {_ORDERED}, {_STRICT}, {_FM}
SELECT step_num, step_name, drop_off_rate_pct, users_dropped FROM fm
WHERE step_num > 1 AND drop_off_rate_pct IS NOT NULL
ORDER BY drop_off_rate_pct DESC, step_num LIMIT 1"""

DROPOFF_WATERFALL = f"""WITH {_STG}, {_BASE}, {_ORDERED}, {_STRICT}, {_FM}
SELECT step_num, step_name, users_dropped, drop_off_rate_pct,
  CASE WHEN drop_off_rate_pct IS NULL THEN NULL WHEN drop_off_rate_pct >= 100 THEN 'dark_red'
       WHEN drop_off_rate_pct >= 50 THEN 'orange' WHEN drop_off_rate_pct >= 25 THEN 'yellow' ELSE 'green' END AS table_band,
  CASE WHEN drop_off_rate_pct >= 40 THEN 'red' WHEN drop_off_rate_pct >= 20 THEN 'yellow' ELSE 'green' END AS chart_band
FROM fm WHERE step_num > 1"""

_COH_STRICT = (
    "cstrict AS (SELECT s.*, strftime(c.cohort_date, '%Y-%W') AS cohort_week FROM strict s "
    "JOIN (SELECT user_id, min(event_date) AS cohort_date FROM stg GROUP BY user_id) c USING (user_id))"
)
FUNNEL_BY_COHORT_WEEK = f"WITH {_STG}, {_BASE}, {_ORDERED}, {_STRICT}, {_COH_STRICT} {_metrics('cstrict', 'cohort_week')}"

_DIM_STRICT = "dstrict AS (SELECT s.*, b.device, b.source FROM strict s JOIN base b USING (user_id))"
_CHOICES = (
    "choices AS (SELECT d.v AS device_filter, s.v AS source_filter FROM "
    "(SELECT DISTINCT device AS v FROM base WHERE device IS NOT NULL UNION ALL SELECT NULL) d, "
    "(SELECT DISTINCT source AS v FROM base WHERE source IS NOT NULL UNION ALL SELECT NULL) s)"
)
_CHOICE_USERS = (
    "cu AS (SELECT c.device_filter, c.source_filter, u.* FROM choices c LEFT JOIN dstrict u "
    "ON (c.device_filter IS NULL OR u.device = c.device_filter) AND (c.source_filter IS NULL OR u.source = c.source_filter))"
)
FUNNEL_BY_DIMENSION = (
    f"WITH {_STG}, {_BASE}, {_ORDERED}, {_STRICT}, {_DIM_STRICT}, {_CHOICES}, {_CHOICE_USERS} "
    + _metrics("cu", "device_filter, source_filter")
)

_TTC = f"""ttc AS (SELECT user_id,
  {rr("date_diff('second', ts_session_start, ts_signup)", '60', 1)} AS mins_session_to_signup,
  {rr("date_diff('second', ts_signup, ts_profile_complete)", '60', 1)} AS mins_signup_to_profile,
  {rr("date_diff('second', ts_profile_complete, ts_job_search)", '60', 1)} AS mins_profile_to_search,
  {rr("date_diff('second', ts_job_search, ts_job_apply)", '60', 1)} AS mins_search_to_apply,
  {rr("date_diff('second', ts_job_apply, ts_interview_invite)", '86400', 1)} AS days_apply_to_invite
FROM base WHERE ts_session_start IS NOT NULL)"""
TIME_TO_CONVERT = f"WITH {_STG}, {_BASE}, {_TTC} SELECT * FROM ttc"

_GAPS = ("session_to_signup", "signup_to_profile", "profile_to_search", "search_to_apply")
AVG_TIME_TO_CONVERT = f"WITH {_STG}, {_BASE}, {_TTC} SELECT " + ", ".join(
    [f"{mor(f'CASE WHEN mins_{g} > 0 THEN mins_{g} END', 1, 1)} AS avg_{g}" for g in _GAPS]
    + [f"{mor('CASE WHEN days_apply_to_invite > 0 THEN days_apply_to_invite END', 1, 1)} AS avg_apply_to_invite"]
) + " FROM ttc"


def _histogram(transitions: tuple[str, ...]) -> str:
    pop = " UNION ALL ".join(
        f"SELECT '{t}' AS transition, {t} AS v FROM ttc WHERE mins_session_to_signup > 0 AND {t} IS NOT NULL"
        for t in transitions
    )
    return f"""WITH {_STG}, {_BASE}, {_TTC}, pop AS ({pop}),
cut AS (SELECT transition, quantile_cont(v, 0.95) AS cut FROM pop GROUP BY transition),
kept AS (SELECT p.transition, p.v FROM pop p JOIN cut c USING (transition) WHERE p.v <= c.cut),
st AS (SELECT transition, min(v) AS lo, max(v) AS hi FROM kept GROUP BY transition),
grid AS (SELECT transition, lo, hi, b AS bin FROM st, range(0, 40) r(b) WHERE hi > lo OR b = 0),
cnt AS (SELECT k.transition, CASE WHEN s.hi = s.lo THEN 0 ELSE least(CAST(floor((k.v - s.lo) / ((s.hi - s.lo) / 40.0)) AS INTEGER), 39) END AS bin,
               count(*) AS users FROM kept k JOIN st s USING (transition) GROUP BY ALL)
SELECT g.transition, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 40.0) END AS bin_start,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 40.0) END AS bin_end,
  CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM grid g LEFT JOIN cnt c ON g.transition = c.transition AND g.bin = c.bin"""


TIME_TO_CONVERT_HISTOGRAM = _histogram(("mins_session_to_signup",))
TIME_TO_CONVERT_HISTOGRAMS = _histogram(tuple(f"mins_{g}" for g in _GAPS))

_PROFILES = f"""prof AS (SELECT dropout_stage, device, source, count(*) AS users FROM (
  SELECT 'signup_dropout' AS dropout_stage, device, source FROM base WHERE ts_session_start IS NOT NULL AND ts_signup IS NULL
  UNION ALL SELECT 'profile_dropout', device, source FROM base WHERE ts_signup IS NOT NULL AND ts_profile_complete IS NULL
  UNION ALL SELECT 'apply_dropout', device, source FROM base WHERE ts_job_search IS NOT NULL AND ts_job_apply IS NULL) x
  GROUP BY ALL)"""
DROPOUT_PROFILES = f"""WITH {_STG}, {_BASE}, {_PROFILES}
SELECT dropout_stage, device, source, CAST(users AS BIGINT) AS users,
  {pct('users', 'sum(users) OVER (PARTITION BY dropout_stage)')} AS pct FROM prof"""
DROPOUT_BREAKDOWN = f"""WITH {_STG}, {_BASE}, {_PROFILES}
SELECT dropout_stage, 'device' AS dimension, device AS value, CAST(sum(users) AS BIGINT) AS users FROM prof WHERE device IS NOT NULL GROUP BY ALL
UNION ALL
SELECT dropout_stage, 'source', source, CAST(sum(users) AS BIGINT) FROM prof WHERE source IS NOT NULL GROUP BY ALL"""

# Users -----------------------------------------------------------------------

_USERS = f"""act AS (SELECT user_id, min(device) AS device, min(source) AS source,
    max(CASE WHEN event_type = 'profile_complete' THEN 1 ELSE 0 END) AS did_profile,
    max(CASE WHEN event_type = 'job_apply' THEN 1 ELSE 0 END) AS did_apply,
    max(CASE WHEN event_type = 'interview_invite' THEN 1 ELSE 0 END) AS got_invite,
    max(CASE WHEN event_type = 'ghosted_by_recruiter' THEN 1 ELSE 0 END) AS was_ghosted,
    max(CASE WHEN event_type = 'irrelevant_job_shown' THEN 1 ELSE 0 END) AS saw_irrelevant,
    CAST(count_if(event_type = 'job_view') AS BIGINT) AS job_views,
    CAST(count_if(event_type = 'job_apply') AS BIGINT) AS job_applies,
    CAST(count(*) AS BIGINT) AS total_events,
    min(created_at) AS first_seen_at, max(created_at) AS last_active_at
  FROM stg GROUP BY user_id),
latest AS (SELECT max(created_at) AS m FROM stg),
rec AS (SELECT act.*,
    {rr("date_diff('second', last_active_at, m)", '86400', 1)} AS days_since_active,
    {rr("date_diff('second', first_seen_at, m)", '86400', 1)} AS days_since_signup
  FROM act, latest),
users AS (SELECT user_id, device, source, did_profile, did_apply, got_invite, was_ghosted, saw_irrelevant,
    job_views, job_applies, total_events, first_seen_at, last_active_at, days_since_active, days_since_signup,
    CASE WHEN did_profile = 1 AND did_apply = 1 THEN 1 ELSE 0 END AS is_activated,
    CASE WHEN did_apply = 1 AND got_invite = 0 THEN 1 ELSE 0 END AS is_ghosted,
    CASE WHEN days_since_signup >= 90 AND days_since_active > 30 THEN 1 ELSE 0 END AS is_churned,
    {rr('job_applies', 'job_views + saw_irrelevant', 3)} AS relevance_score,
    CASE WHEN total_events >= 10 THEN 'high' WHEN total_events >= 3 THEN 'medium' ELSE 'low' END AS engagement_segment,
    {rr('got_invite', 'job_applies', 3)} AS recruiter_response_rate
  FROM rec)"""

USER_SUMMARY = f"WITH {_STG}, {_USERS} SELECT * FROM users"

_TIER_ORDER = "CASE engagement_segment WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END"

SEGMENT_COMPARISON = f"""WITH {_STG}, {_USERS}
SELECT engagement_segment, CAST(count(*) AS BIGINT) AS users,
  {pct('sum(is_activated)', 'count(*)')} AS activation_rate,
  {pct('sum(is_ghosted)', 'count(*)')} AS ghosting_rate,
  {pct('sum(is_churned)', 'count(*)')} AS churn_rate,
  {rr('sum(job_views)', 'count(*)', 1)} AS avg_job_views,
  {rr('sum(job_applies)', 'count(*)', 1)} AS avg_applies,
  {mor('relevance_score', 3, 3)} AS avg_relevance,
  {mor('recruiter_response_rate', 3, 1, 100)} AS avg_response_rate
FROM users GROUP BY engagement_segment"""

ENGAGEMENT_DISTRIBUTION = f"""WITH {_STG}, {_USERS},
t AS (SELECT * FROM (VALUES ('high'), ('medium'), ('low')) v(engagement_segment)),
c AS (SELECT engagement_segment, count(*) AS n FROM users GROUP BY ALL),
tot AS (SELECT count(*) AS total FROM users)
SELECT t.engagement_segment, CAST(coalesce(c.n, 0) AS BIGINT) AS users, {pct('coalesce(c.n, 0)', 'tot.total')} AS share_pct
FROM t LEFT JOIN c USING (engagement_segment), tot"""

DIMENSION_VALUES = f"""WITH {_STG}, {_BASE}
SELECT DISTINCT 'device' AS dimension, device AS value FROM base
UNION SELECT DISTINCT 'source', source FROM base"""

KPI_SUMMARY = f"""WITH {_STG}, {_USERS}
SELECT CAST(count(*) AS BIGINT) AS total_users,
  CAST(count_if(is_activated = 1) AS BIGINT) AS activated_users,
  {pct('count_if(is_activated = 1)', 'count(*)')} AS activation_rate_pct,
  CAST(count_if(is_ghosted = 1) AS BIGINT) AS ghosted_users,
  {pct('count_if(is_ghosted = 1)', 'count_if(did_apply = 1)')} AS ghosting_rate_pct,
  CAST(count_if(days_since_signup >= 90) AS BIGINT) AS churn_eligible_users,
  CAST(count_if(is_churned = 1) AS BIGINT) AS churned_users,
  {pct('count_if(is_churned = 1)', 'count_if(days_since_signup >= 90)')} AS churn_rate_pct,
  {mor('relevance_score', 3, 3)} AS avg_relevance_score,
  CAST(count_if(engagement_segment = 'high') AS BIGINT) AS high_engagement_users,
  CAST(count_if(engagement_segment = 'medium') AS BIGINT) AS medium_engagement_users,
  CAST(count_if(engagement_segment = 'low') AS BIGINT) AS low_engagement_users
FROM users"""

HEALTH_SCORE = f"""WITH k AS ({KPI_SUMMARY}),
h AS (SELECT {rr(f"350 * {scaled('activation_rate_pct', 1)} * 100 + 300 * (1000 - {scaled('ghosting_rate_pct', 1)}) * 100 + 250 * (1000 - {scaled('churn_rate_pct', 1)}) * 100 + 10000 * {scaled('avg_relevance_score', 3)}", '1000000', 1)} AS health_score,
  activation_rate_pct, ghosting_rate_pct, churn_rate_pct, avg_relevance_score FROM k)
SELECT *, CASE WHEN health_score IS NULL THEN NULL WHEN health_score >= 65 THEN 'green' WHEN health_score >= 45 THEN 'yellow' ELSE 'red' END AS score_band,
  CASE WHEN avg_relevance_score IS NULL THEN NULL WHEN avg_relevance_score < 0.3 THEN 'red' WHEN avg_relevance_score < 0.6 THEN 'yellow' ELSE 'green' END AS relevance_band
FROM h"""

_WEEKLY = f"""wk AS (SELECT event_week,
    CAST(count(DISTINCT CASE WHEN event_type = 'job_search' THEN user_id END) AS BIGINT) AS searchers,
    CAST(count(DISTINCT CASE WHEN event_type = 'job_apply' THEN user_id END) AS BIGINT) AS applicants,
    CAST(count(DISTINCT user_id) AS BIGINT) AS total_weekly_users
  FROM stg WHERE event_type IN ('job_search', 'job_apply') AND event_week IS NOT NULL GROUP BY event_week),
both_ AS (SELECT s.event_week, count(*) AS n FROM
    (SELECT DISTINCT event_week, user_id FROM stg WHERE event_type = 'job_search' AND event_week IS NOT NULL) s
    JOIN (SELECT DISTINCT event_week, user_id FROM stg WHERE event_type = 'job_apply' AND event_week IS NOT NULL) a
    USING (event_week, user_id) GROUP BY s.event_week),
ns AS (SELECT wk.event_week, CAST(coalesce(both_.n, 0) AS BIGINT) AS weekly_active_applicants, searchers, applicants, total_weekly_users
  FROM wk LEFT JOIN both_ USING (event_week)),
nsl AS (SELECT *, lag(weekly_active_applicants) OVER (ORDER BY event_week) AS prev_week_count,
    sum(weekly_active_applicants) OVER (ORDER BY event_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s4,
    count(*) OVER (ORDER BY event_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n4 FROM ns)"""

NORTH_STAR = f"""WITH {_STG}, {_WEEKLY}
SELECT event_week, weekly_active_applicants, searchers, applicants, total_weekly_users, prev_week_count,
  {pct('weekly_active_applicants - prev_week_count', 'prev_week_count')} AS wow_growth_pct,
  {rr('s4', 'n4', 1)} AS rolling_4w_avg FROM nsl"""

NORTH_STAR_HEADLINE = f"""WITH n AS ({NORTH_STAR})
SELECT (SELECT max(event_week) FROM n) AS latest_week,
  (SELECT weekly_active_applicants FROM n ORDER BY event_week DESC LIMIT 1) AS latest_value,
  (SELECT wow_growth_pct FROM n ORDER BY event_week DESC LIMIT 1) AS latest_growth_pct,
  (SELECT max(weekly_active_applicants) FROM n) AS peak_value,
  (SELECT CAST(sum(weekly_active_applicants) // count(*) AS BIGINT) FROM n) AS avg_value
WHERE (SELECT count(*) FROM n) > 0"""

_LTV = """ltv AS (SELECT user_id, engagement_segment, source, is_activated, is_ghosted, is_churned, got_invite, job_applies,
    CAST(150 * got_invite + 70 * job_applies + 30 * is_activated AS DOUBLE) AS estimated_ltv_usd,
    CAST(CASE source WHEN 'paid_ad' THEN 50 WHEN 'referral' THEN 30 WHEN 'email' THEN 20 ELSE 10 END AS DOUBLE) AS estimated_cac_usd
  FROM users)"""

AARRR_SUMMARY = f"""WITH {_STG}, {_USERS}, {_LTV}
SELECT 'Acquisition' AS metric, CAST(count(*) AS DOUBLE) AS value, 'Users who arrived on the platform' AS description FROM users
UNION ALL SELECT 'Activation', CAST(count_if(is_activated = 1) AS DOUBLE), 'Users who completed a profile and applied to a job' FROM users
UNION ALL SELECT 'Retention', CAST(count_if(days_since_signup >= 30 AND days_since_active <= 30) AS DOUBLE),
  'Users at least 30 days old who were active in the last 30 days' FROM users
UNION ALL SELECT 'Referral', CAST(count_if(source = 'referral') AS DOUBLE), 'Users acquired through referrals' FROM users
UNION ALL SELECT 'Revenue', CAST(coalesce(sum(estimated_ltv_usd), 0) AS DOUBLE), 'Total estimated lifetime value in USD' FROM ltv"""

# Ghosting and churn ----------------------------------------------------------

_MATRIX = f"""mx AS (SELECT is_ghosted, is_churned, CAST(count(*) AS BIGINT) AS user_count FROM users
  WHERE did_apply = 1 AND days_since_signup >= 90 GROUP BY ALL),
matrix AS (SELECT CAST(is_ghosted AS INTEGER) AS is_ghosted, CAST(is_churned AS INTEGER) AS is_churned, user_count,
  {pct('user_count', 'sum(user_count) OVER (PARTITION BY is_ghosted)')} AS pct_within_ghost_group FROM mx)"""

GHOSTING_CHURN_MATRIX = f"WITH {_STG}, {_USERS}, {_MATRIX} SELECT * FROM matrix"

CHURN_UPLIFT = f"""WITH {_STG}, {_USERS}, {_MATRIX},
c AS (SELECT coalesce(max(CASE WHEN is_ghosted = 1 AND is_churned = 1 THEN {scaled('pct_within_ghost_group', 1)} END), 0) AS g,
             coalesce(max(CASE WHEN is_ghosted = 0 AND is_churned = 1 THEN {scaled('pct_within_ghost_group', 1)} END), 0) AS n FROM matrix)
SELECT g / 10.0 AS ghosted_churn_pct, (1000 - g) / 10.0 AS ghosted_retained_pct,
       n / 10.0 AS not_ghosted_churn_pct, (1000 - n) / 10.0 AS not_ghosted_retained_pct, (g - n) / 10.0 AS uplift_points FROM c"""

CHURN_PATHWAY = f"""WITH {_STG}, {_USERS}, {_MATRIX},
t AS (SELECT count_if(is_ghosted = 1) AS gh, count_if(did_apply = 1) - count_if(is_ghosted = 1) AS ng FROM users),
c AS (SELECT coalesce(sum(CASE WHEN is_ghosted = 1 AND is_churned = 1 THEN user_count END), 0) AS cg,
             coalesce(sum(CASE WHEN is_ghosted = 0 AND is_churned = 1 THEN user_count END), 0) AS cn FROM matrix)
SELECT 'all_applicants' AS source, 'ghosted' AS target, CAST(gh AS BIGINT) AS users FROM t
UNION ALL SELECT 'all_applicants', 'not_ghosted', CAST(ng AS BIGINT) FROM t
UNION ALL SELECT 'ghosted', 'churned_after_ghosting', CAST(cg AS BIGINT) FROM c
UNION ALL SELECT 'ghosted', 'retained_after_ghosting', CAST(gh - cg AS BIGINT) FROM t, c
UNION ALL SELECT 'not_ghosted', 'churned_not_ghosted', CAST(cn AS BIGINT) FROM c
UNION ALL SELECT 'not_ghosted', 'retained_not_ghosted', CAST(ng - cn AS BIGINT) FROM t, c"""

RESPONSE_RATE_BY_SEGMENT = f"""WITH {_STG}, {_USERS}
SELECT engagement_segment, CAST(count(*) AS BIGINT) AS users,
  {mor('recruiter_response_rate', 3, 1, 100)} AS avg_response_rate_pct,
  {pct('sum(is_ghosted)', 'count(*)')} AS ghosting_rate_pct
FROM users WHERE job_applies > 0 GROUP BY engagement_segment"""

# Lifetime value --------------------------------------------------------------

LTV_PROXY = f"WITH {_STG}, {_USERS}, {_LTV} SELECT * FROM ltv"

LTV_CAC_SUMMARY = f"""WITH {_STG}, {_USERS}, {_LTV},
g AS (SELECT engagement_segment, source, CAST(count(*) AS BIGINT) AS users,
    {rr('sum(estimated_ltv_usd)', 'count(*)', 2)} AS avg_ltv,
    {rr('sum(estimated_cac_usd)', 'count(*)', 2)} AS avg_cac,
    {rr('sum(estimated_ltv_usd)', 'sum(estimated_cac_usd)', 2)} AS ltv_cac_ratio,
    CAST(sum(estimated_ltv_usd) AS DOUBLE) AS total_ltv FROM ltv GROUP BY ALL)
SELECT *, CASE WHEN ltv_cac_ratio IS NULL THEN NULL WHEN ltv_cac_ratio >= 3.0 THEN 'green' WHEN ltv_cac_ratio >= 1.5 THEN 'yellow' ELSE 'red' END AS ratio_band
FROM g"""

REVENUE_AT_RISK = f"""WITH {_STG}, {_USERS}, {_LTV}
SELECT CAST(count(*) AS BIGINT) AS users, CAST(coalesce(sum(estimated_ltv_usd), 0) AS DOUBLE) AS total_ltv,
  {rr('sum(estimated_ltv_usd)', 'count(*)', 2)} AS avg_ltv,
  CAST(coalesce(sum(CASE WHEN is_ghosted = 1 THEN estimated_ltv_usd END), 0) AS DOUBLE) AS ghosted_ltv,
  CAST(coalesce(sum(CASE WHEN is_churned = 1 THEN estimated_ltv_usd END), 0) AS DOUBLE) AS churned_ltv
FROM ltv"""

LTV_DISTRIBUTION = f"""WITH {_STG}, {_USERS}, {_LTV},
s AS (SELECT engagement_segment, CAST(count(*) AS BIGINT) AS n, min(estimated_ltv_usd) AS min_ltv,
    quantile_cont(estimated_ltv_usd, 0.25) AS q1, quantile_cont(estimated_ltv_usd, 0.5) AS median,
    quantile_cont(estimated_ltv_usd, 0.75) AS q3, max(estimated_ltv_usd) AS max_ltv,
    sum(CAST(estimated_ltv_usd AS BIGINT)) / count(*) AS mean_ltv FROM ltv GROUP BY ALL)
SELECT s.*, (SELECT min(estimated_ltv_usd) FROM ltv l WHERE l.engagement_segment = s.engagement_segment AND l.estimated_ltv_usd >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
            (SELECT max(estimated_ltv_usd) FROM ltv l WHERE l.engagement_segment = s.engagement_segment AND l.estimated_ltv_usd <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker
FROM s"""

# Cohorts ---------------------------------------------------------------------

_COHORTS = """coh AS (SELECT user_id, min(event_date) AS cohort_date, strftime(min(event_date), '%Y-%W') AS cohort_week,
    strftime(min(event_date), '%Y-%m') AS cohort_month FROM stg GROUP BY user_id),
act_days AS (SELECT DISTINCT s.user_id, c.cohort_week, c.cohort_date, s.event_date AS active_date,
    CAST((s.event_date - c.cohort_date) // 7 AS INTEGER) AS week_number
  FROM stg s JOIN coh c USING (user_id) WHERE s.event_date IS NOT NULL AND s.event_date >= c.cohort_date)"""

USER_COHORTS = f"WITH {_STG}, {_COHORTS} SELECT * FROM coh"
COHORT_ACTIVITY = f"WITH {_STG}, {_COHORTS} SELECT * FROM act_days"

_RETENTION = f"""ret AS (SELECT a.cohort_week, a.week_number, CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users,
    CAST(z.n AS BIGINT) AS cohort_size, {pct('count(DISTINCT a.user_id)', 'z.n')} AS retention_rate_pct
  FROM act_days a JOIN (SELECT cohort_week, count(*) AS n FROM coh WHERE cohort_week IS NOT NULL GROUP BY ALL) z USING (cohort_week)
  WHERE a.week_number BETWEEN 0 AND 11 GROUP BY a.cohort_week, a.week_number, z.n)"""

COHORT_RETENTION = f"WITH {_STG}, {_COHORTS}, {_RETENTION} SELECT * FROM ret"

BEHAVIORAL_RETENTION = f"""WITH {_STG}, {_USERS}, {_COHORTS},
grp AS (SELECT user_id, CASE WHEN is_activated = 1 AND is_ghosted = 0 THEN 'Activated & Responded'
    WHEN is_activated = 1 AND is_ghosted = 1 THEN 'Activated but Ghosted'
    WHEN is_activated = 0 AND did_apply = 1 THEN 'Applied but Not Activated' ELSE 'Never Applied' END AS behavior_group FROM users),
sz AS (SELECT behavior_group, count(*) AS n FROM grp GROUP BY ALL)
SELECT g.behavior_group, a.week_number, CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users, CAST(sz.n AS BIGINT) AS group_size,
  {pct('count(DISTINCT a.user_id)', 'sz.n')} AS retention_rate_pct
FROM act_days a JOIN grp g USING (user_id) JOIN sz USING (behavior_group)
WHERE a.week_number BETWEEN 0 AND 11 GROUP BY g.behavior_group, a.week_number, sz.n"""

RETENTION_HEALTH = f"""WITH {_STG}, {_COHORTS}, {_RETENTION},
h AS (SELECT cohort_week, max(cohort_size) AS cohort_size,
    max(CASE WHEN week_number = 1 THEN retention_rate_pct END) AS week1_retention,
    max(CASE WHEN week_number = 2 THEN retention_rate_pct END) AS week2_retention,
    max(CASE WHEN week_number = 4 THEN retention_rate_pct END) AS week4_retention,
    max(CASE WHEN week_number = 8 THEN retention_rate_pct END) AS week8_retention FROM ret GROUP BY cohort_week)
SELECT *, CASE WHEN week4_retention IS NULL THEN 'Insufficient Data' WHEN week4_retention >= 40 THEN 'Strong'
    WHEN week4_retention >= 20 THEN 'Moderate' WHEN week4_retention >= 10 THEN 'Weak' ELSE 'Critical' END AS retention_health,
  ({scaled('week1_retention', 1)} - {scaled('week4_retention', 1)}) / 10.0 AS week1_to_week4_decay
FROM h"""

RETENTION_MATRIX = f"WITH {_STG}, {_COHORTS}, {_RETENTION} SELECT cohort_week, " + ", ".join(
    f"coalesce(max(CASE WHEN week_number = {w} THEN retention_rate_pct END), 0.0) AS week_{w}" for w in range(12)
) + " FROM ret GROUP BY cohort_week"

RETENTION_CURVES = f"""WITH {_STG}, {_COHORTS}, {_RETENTION},
top AS (SELECT cohort_week FROM ret WHERE week_number > 0 GROUP BY cohort_week ORDER BY count(*) DESC, cohort_week LIMIT 4)
SELECT * FROM ret WHERE cohort_week IN (SELECT cohort_week FROM top)"""

RETENTION_OVERVIEW = f"""WITH {_STG}, {_COHORTS}, {_RETENTION}
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(max(week_number) AS INTEGER) AS max_week_number,
  {mor('CASE WHEN week_number = 1 THEN retention_rate_pct END', 1, 1)} AS week1_avg_retention,
  {mor('CASE WHEN week_number = 4 THEN retention_rate_pct END', 1, 1)} AS week4_avg_retention
FROM ret"""

COHORT_RETENTION_BY_SOURCE = f"""WITH {_STG}, {_COHORTS},
src AS (SELECT user_id, min(source) AS source FROM stg GROUP BY user_id),
j AS (SELECT a.*, s.source FROM act_days a JOIN src s USING (user_id) WHERE a.week_number BETWEEN 0 AND 11),
sz AS (SELECT source, cohort_week, count(*) AS n FROM j WHERE active_date = cohort_date GROUP BY ALL)
SELECT j.source, j.cohort_week, j.week_number, CAST(count(DISTINCT j.user_id) AS BIGINT) AS active_users, CAST(sz.n AS BIGINT) AS cohort_size,
  {pct('count(DISTINCT j.user_id)', 'sz.n')} AS retention_rate_pct
FROM j JOIN sz ON j.source IS NOT DISTINCT FROM sz.source AND j.cohort_week = sz.cohort_week
GROUP BY j.source, j.cohort_week, j.week_number, sz.n"""

RUN_HISTORY = """SELECT run_id, run_at, events_loaded, duration_seconds, status FROM run_log ORDER BY run_id DESC LIMIT 10"""

# Stored table of a rebuild -> the statement of the rows it holds.
_MART_STATEMENTS = {
    "stg_events": STAGE_EVENTS,
    "funnel_base": FUNNEL_BASE,
    "funnel_time_to_convert": TIME_TO_CONVERT,
    "funnel_ordered": FUNNEL_ORDERED,
    "funnel_strict": FUNNEL_STRICT,
    "funnel_metrics": FUNNEL_METRICS,
    "funnel_dropout_profiles": DROPOUT_PROFILES,
    "user_summary": USER_SUMMARY,
    "kpi_summary": KPI_SUMMARY,
    "ghosting_churn_matrix": GHOSTING_CHURN_MATRIX,
    "north_star_metric": NORTH_STAR,
    "ltv_proxy": LTV_PROXY,
    "ltv_cac_summary": LTV_CAC_SUMMARY,
    "aarrr_summary": AARRR_SUMMARY,
    "platform_health_score": HEALTH_SCORE,
    "user_cohorts": USER_COHORTS,
    "cohort_activity": COHORT_ACTIVITY,
    "cohort_retention": COHORT_RETENTION,
    "behavioral_cohort_retention": BEHAVIORAL_RETENTION,
    "cohort_retention_health": RETENTION_HEALTH,
}

# Row count of every stored table after a rebuild (or a refresh over the same rows).
MART_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) t{i}"
    for i, (name, sql) in enumerate(_MART_STATEMENTS.items())
)

# Query name -> statement.
BY_QUERY = {
    "stage_events": STAGE_EVENTS,
    "staging_rejects": STAGING_REJECTS,
    "funnel_base": FUNNEL_BASE,
    "funnel_ordered": FUNNEL_ORDERED,
    "funnel_strict": FUNNEL_STRICT,
    "funnel_metrics": FUNNEL_METRICS,
    "filtered_funnel": FILTERED_FUNNEL,
    "biggest_dropoff": BIGGEST_DROPOFF,
    "dropoff_waterfall": DROPOFF_WATERFALL,
    "funnel_by_cohort_week": FUNNEL_BY_COHORT_WEEK,
    "funnel_by_dimension": FUNNEL_BY_DIMENSION,
    "time_to_convert": TIME_TO_CONVERT,
    "avg_time_to_convert": AVG_TIME_TO_CONVERT,
    "time_to_convert_histogram": TIME_TO_CONVERT_HISTOGRAM,
    "time_to_convert_histograms": TIME_TO_CONVERT_HISTOGRAMS,
    "dropout_profiles": DROPOUT_PROFILES,
    "dropout_breakdown": DROPOUT_BREAKDOWN,
    "user_summary": USER_SUMMARY,
    "segment_comparison": SEGMENT_COMPARISON,
    "engagement_distribution": ENGAGEMENT_DISTRIBUTION,
    "dimension_values": DIMENSION_VALUES,
    "kpi_summary": KPI_SUMMARY,
    "health_score": HEALTH_SCORE,
    "north_star": NORTH_STAR,
    "north_star_headline": NORTH_STAR_HEADLINE,
    "aarrr_summary": AARRR_SUMMARY,
    "ghosting_churn_matrix": GHOSTING_CHURN_MATRIX,
    "churn_uplift": CHURN_UPLIFT,
    "churn_pathway": CHURN_PATHWAY,
    "response_rate_by_segment": RESPONSE_RATE_BY_SEGMENT,
    "ltv_proxy": LTV_PROXY,
    "ltv_cac_summary": LTV_CAC_SUMMARY,
    "revenue_at_risk": REVENUE_AT_RISK,
    "ltv_distribution": LTV_DISTRIBUTION,
    "user_cohorts": USER_COHORTS,
    "cohort_activity": COHORT_ACTIVITY,
    "cohort_retention": COHORT_RETENTION,
    "behavioral_retention": BEHAVIORAL_RETENTION,
    "retention_health": RETENTION_HEALTH,
    "retention_matrix": RETENTION_MATRIX,
    "retention_curves": RETENTION_CURVES,
    "retention_overview": RETENTION_OVERVIEW,
    "run_history": RUN_HISTORY,
    "cohort_retention_by_source": COHORT_RETENTION_BY_SOURCE,
}
