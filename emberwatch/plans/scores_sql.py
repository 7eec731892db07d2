"""Reference SQL (DuckDB dialect) for the district score, evaluation and alert jobs."""

from emberwatch.plans.zone_features_sql import SEVERITY_BODY, WINSOR_CTE, zscore_sql
from emberwatch.plans.zone_panel_sql import FIRE_SURGE_BODY, FIRE_SURGE_CTE, FUSED_CTE, canon

SCORED_CTE = f"""
{FIRE_SURGE_CTE},
scored AS (
  SELECT *, thermal_7d / (thermal_7d + 10.0) AS score,
         CAST(thermal_7d / (thermal_7d + 10.0) >= 0.3 AS INTEGER) AS predicted
  FROM fire_surge
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) t(a), (VALUES (0), (1)) u(p))
SELECT grid.actual, grid.predicted, CAST(count(s.district) AS BIGINT) AS n
FROM grid LEFT JOIN scored s ON s.surge_label = grid.actual AND s.predicted = grid.predicted
GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_CTE},
c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE surge_label = predicted) AS correct,
    count(*) FILTER (WHERE surge_label = 0 AND predicted = 0) AS tp0, count(*) FILTER (WHERE predicted = 0) AS pp0,
    count(*) FILTER (WHERE surge_label = 0) AS ap0,
    count(*) FILTER (WHERE surge_label = 1 AND predicted = 1) AS tp1, count(*) FILTER (WHERE predicted = 1) AS pp1,
    count(*) FILTER (WHERE surge_label = 1) AS ap1
  FROM scored
),
pc AS (
  SELECT '0' AS label, CASE WHEN pp0 = 0 THEN 0 ELSE tp0 / pp0 END AS p, CASE WHEN ap0 = 0 THEN 0 ELSE tp0 / ap0 END AS r,
         ap0 AS support, total FROM c
  UNION ALL
  SELECT '1', CASE WHEN pp1 = 0 THEN 0 ELSE tp1 / pp1 END, CASE WHEN ap1 = 0 THEN 0 ELSE tp1 / ap1 END, ap1, total FROM c
),
pcf AS (SELECT *, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f FROM pc)
SELECT label, p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support FROM pcf
UNION ALL
SELECT 'accuracy', correct / total, correct / total, correct / total, total FROM c
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), max(total) FROM pcf
UNION ALL
SELECT 'weighted avg', sum(p * support) / max(total), sum(r * support) / max(total), sum(f * support) / max(total),
       max(total) FROM pcf
"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT DISTINCT score AS t FROM scored),
pr AS (
  SELECT t.t,
    (SELECT count(*) FILTER (WHERE surge_label = 1) FROM scored WHERE score >= t.t) AS tp,
    (SELECT count(*) FROM scored WHERE score >= t.t) AS pp,
    (SELECT count(*) FILTER (WHERE surge_label = 1) FROM scored) AS pos
  FROM t
),
m AS (
  SELECT t, CASE WHEN pp = 0 THEN 0 ELSE tp / pp END AS precision, CASE WHEN pos = 0 THEN 0 ELSE tp / pos END AS recall
  FROM pr
)
SELECT t AS threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) AS f1
FROM m ORDER BY f1 DESC, t ASC LIMIT 1
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_CTE},
cuts AS (SELECT * FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) v(t)),
c AS (
  SELECT cuts.t, count(s.district) FILTER (WHERE s.score > cuts.t) AS pp,
         count(s.district) FILTER (WHERE s.score > cuts.t AND s.surge_label = 1) AS tp,
         count(s.district) FILTER (WHERE s.surge_label = 1) AS pos
  FROM cuts, scored s GROUP BY cuts.t
)
SELECT CAST(t AS DOUBLE) AS threshold, CASE WHEN pp = 0 THEN 0 ELSE tp / pp END AS precision,
       CASE WHEN pos = 0 THEN 0 ELSE tp / pos END AS recall, CAST(pp AS BIGINT) AS n_pred
FROM c
"""

REGRESSION_REPORT_SQL = f"""
WITH {FIRE_SURGE_CTE},
pairs AS (
  SELECT district, date, CAST(lead(thermal_count) OVER (PARTITION BY district ORDER BY date) AS DOUBLE) AS actual,
         thermal_7d / 7.0 AS predicted
  FROM fire_surge
),
rows AS (SELECT *, predicted - actual AS error FROM pairs WHERE actual IS NOT NULL)
SELECT district, date, actual, predicted, error, CAST(NULL AS DOUBLE) AS mse, CAST(NULL AS DOUBLE) AS mae FROM rows
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, avg(error * error), avg(abs(error)) FROM rows
"""

SMOOTH_CTE = f"""
{SCORED_CTE},
smooth AS (
  SELECT district, date, score AS probability,
    avg(score) OVER (PARTITION BY district ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smoothed_prob
  FROM scored
)"""

SMOOTH_SCORES_SQL = f"""
WITH {SMOOTH_CTE}
SELECT district, date, probability, smoothed_prob, CAST(smoothed_prob > 0.6 AS INTEGER) AS predicted FROM smooth
"""

SURGE_ALERTS_SQL = f"""
WITH {SMOOTH_CTE}
SELECT district, date, probability, 'Surge Alert' AS alert_type, 'Predicted surge risk exceeds threshold' AS message
FROM smooth WHERE probability > 0.8
"""

ENSEMBLE_ALERTS_SQL = f"""
WITH {SMOOTH_CTE},
r AS (
  SELECT s.district, s.date, s.score, s.predicted AS classifier, m.smoothed_prob,
    (s.thermal_7d - min(s.thermal_7d) OVER (PARTITION BY s.district))
      / (max(s.thermal_7d) OVER (PARTITION BY s.district) - min(s.thermal_7d) OVER (PARTITION BY s.district) + 0.000001)
      AS regressor
  FROM scored s JOIN smooth m USING (district, date)
)
SELECT district, date, regressor, classifier, regressor > 0.6 AND classifier = 1 AS alert,
       0.6 * smoothed_prob + 0.4 * regressor > 0.6 AS blend_alert
FROM r
"""

CASCADE_CTE = f"""
{FUSED_CTE},
{FIRE_SURGE_BODY},
{SEVERITY_BODY},
probs AS (
  SELECT f.district, f.date, f.thermal_7d / (f.thermal_7d + 10.0) AS fire_prob,
         (4 - s.points) / 6.0 AS prob_low, 1 / 3.0 AS prob_moderate, s.points / 6.0 AS prob_high
  FROM fire_surge f JOIN severity s USING (district, date)
),
cascade AS (
  SELECT *, CAST(fire_prob >= 0.3 AS INTEGER) AS fire_pred,
    CASE WHEN fire_prob >= 0.3 THEN
      CASE WHEN prob_low >= prob_moderate AND prob_low >= prob_high THEN 'Low'
           WHEN prob_moderate >= prob_high THEN 'Moderate' ELSE 'High' END END AS severity_pred
  FROM probs
)"""

SCORE_CASCADE_SQL = f"""
WITH {CASCADE_CTE}
SELECT district, date, fire_prob, fire_pred, prob_low, prob_moderate, prob_high, severity_pred FROM cascade
"""

PREDICTIONS_CTE = f"""
{CASCADE_CTE},
predictions AS (
  SELECT district, date, CAST(date + INTERVAL 2 DAY AS DATE) AS forecast_date, fire_prob, severity_pred,
         0.0 AS prob_low, prob_moderate, prob_high, 'v3' AS model_version
  FROM cascade
)"""

PREDICTION_TABLE_SQL = f"WITH {PREDICTIONS_CTE} SELECT * FROM predictions"

SEVERITY_ALERTS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT district, date, prob_high,
  'Mobilize rapid response teams, water units, and coordinate with district control room.' AS action
FROM predictions WHERE date = DATE '2024-03-15' AND severity_pred = 'High'
"""

ZONE_TREND_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT date, 'fire_prob' AS measure, fire_prob AS value FROM predictions WHERE district = 'Aranmoor'
UNION ALL
SELECT date, 'prob_high', prob_high FROM predictions WHERE district = 'Aranmoor'
"""

ZONE_RISK_LAYER_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT z.district, z.part, p.fire_prob, p.severity_pred
FROM zones z LEFT JOIN predictions p ON {canon('p.district')} = {canon('z.district')} AND p.date = DATE '2024-03-15'
"""

# Names in the order that breaks ties in absolute contribution.
_DRIVERS = ["ndvi", "rainfall", "temperature", "wind", "thermal_count"]
_ITEMS = ", ".join(f"{{'name': '{n}', 'v': {n}_norm, 'i': {i}}}" for i, n in enumerate(_DRIVERS))

TOP_DRIVERS_SQL = f"""
WITH {FUSED_CTE}, {WINSOR_CTE}, {FIRE_SURGE_BODY},
z AS (
  SELECT district, date, {", ".join(zscore_sql(n) for n in _DRIVERS)}
  FROM clipped
),
items AS (
  SELECT z.district, z.date, unnest([{_ITEMS}]) AS it
  FROM z JOIN fire_surge s ON s.district = z.district AND s.date = z.date WHERE s.surge_label = 1
),
ranked AS (
  SELECT district, date, it.name AS name,
    row_number() OVER (PARTITION BY district, date ORDER BY it.v IS NULL, abs(it.v) DESC, it.i) AS r
  FROM items
)
SELECT district, date, string_agg(name, ', ' ORDER BY r) AS drivers FROM ranked WHERE r <= 3 GROUP BY district, date
"""
