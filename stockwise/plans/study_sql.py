"""Reference SQL (DuckDB dialect) for the statistical study.

DuckDB has no incomplete beta or error function, so the reference p-values
integrate the null density of r (for correlations) or the normal density (for
the Mann-Whitney z) with Simpson's rule on 20,000 intervals.
"""

from stockwise.plans.features_sql import FEATURE_CTES

STUDY_CTES = f"""{FEATURE_CTES},
product_delay_downtime AS (
  SELECT d.product_key, d.avg_delay, d.purchases, w.avg_downtime, w.runs
  FROM (SELECT product_key, AVG(delay_days)::DOUBLE AS avg_delay, COUNT(*)::BIGINT AS purchases
        FROM purchase_delivery_metrics GROUP BY product_key) d
  JOIN (SELECT product_key, AVG(downtime_hours)::DOUBLE AS avg_downtime,
               COUNT(*)::BIGINT AS runs
        FROM fact_production WHERE downtime_hours IS NOT NULL GROUP BY product_key) w
  USING (product_key)),
delay_groups AS (
  SELECT *, CASE WHEN avg_delay > m THEN 'High Delay' ELSE 'Low Delay' END AS delay_group,
         m AS median_delay
  FROM product_delay_downtime CROSS JOIN (SELECT median(avg_delay)::DOUBLE AS m
                                          FROM product_delay_downtime) mm),
product_stockout_risk AS (
  SELECT lt.product_key, lt.avg_lead_time, r.stockout_risk,
         CASE WHEN r.stockout_risk = 1 THEN 'At Risk' ELSE 'Safe' END AS risk_label
  FROM product_lead_time lt
  JOIN (SELECT product_key,
               MAX(CASE WHEN current_stock < reorder_level THEN 1 ELSE 0 END)::INT AS stockout_risk
        FROM fact_inventory GROUP BY product_key) r USING (product_key))"""


def _corr_p(r: str, n: str) -> str:
    """Two-sided p of a correlation r over n pairs by Simpson's rule on the null
    density (1 - x^2)^((n - 4) / 2) / B(1/2, (n - 2) / 2) over [|r|, 1]."""
    return f"""(SELECT CASE WHEN {r} IS NULL OR {n} < 3 THEN NULL
                  WHEN abs({r}) >= 1 THEN 0.0
                  ELSE 2 * (1 - abs({r})) / 20000 / 3 * SUM(
                    (CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
                    * CASE WHEN i = 20000 AND {n} < 4 THEN 0
                           ELSE exp(({n} - 4) / 2.0 * ln(greatest(1e-300,
                                1 - pow(abs({r}) + (1 - abs({r})) * i / 20000, 2)))) END)
                    / exp(lgamma(0.5) + lgamma(({n} - 2) / 2.0) - lgamma(({n} - 1) / 2.0))
             END FROM range(0, 20001) t(i))"""


def _upper_normal(z: str) -> str:
    """1 - Phi(z) by Simpson's rule on the normal density over [z, z + 40]."""
    return f"""(SELECT CASE WHEN {z} IS NULL THEN NULL ELSE
               CASE WHEN {z} < 0 THEN 1 - 40.0 / 20000 / 3 * SUM(
                      (CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
                      * exp(-pow(-{z} + 40.0 * i / 20000, 2) / 2) / sqrt(2 * pi()))
                    ELSE 40.0 / 20000 / 3 * SUM(
                      (CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
                      * exp(-pow({z} + 40.0 * i / 20000, 2) / 2) / sqrt(2 * pi())) END END
             FROM range(0, 20001) t(i))"""


def _describe(src: str, col: str, label: str) -> str:
    return f"""SELECT {label}, COUNT({col})::BIGINT AS count, round_even(AVG({col}), 2) AS mean,
  round_even(STDDEV_SAMP({col}), 2) AS std, round_even(MIN({col}), 2) AS min,
  round_even(quantile_cont({col}, 0.25), 2) AS p25, round_even(quantile_cont({col}, 0.5), 2) AS p50,
  round_even(quantile_cont({col}, 0.75), 2) AS p75, round_even(MAX({col}), 2) AS max
FROM {src}"""


PRODUCT_DELAY_DOWNTIME_SQL = f"WITH {STUDY_CTES}\nSELECT * FROM product_delay_downtime"

DELAY_DOWNTIME_DESCRIBE_SQL = f"""WITH {STUDY_CTES}
{_describe('product_delay_downtime', 'avg_delay', "'avg_delay' AS variable")}
UNION ALL
{_describe('product_delay_downtime', 'avg_downtime', "'avg_downtime' AS variable")}"""

_CORR = """(CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0
            THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END)"""

DELAY_DOWNTIME_PEARSON_SQL = f"""WITH {STUDY_CTES},
t AS (SELECT COUNT(*)::BIGINT AS n, {_CORR.format(x='avg_delay', y='avg_downtime')} AS r
      FROM product_delay_downtime)
SELECT n, r, p, p < 0.05 AS significant FROM (SELECT n, r, {_corr_p('r', 'n')} AS p FROM t)"""

DELAY_MEDIAN_SPLIT_SQL = f"""WITH {STUDY_CTES}
SELECT delay_group, COUNT(*)::BIGINT AS products, AVG(avg_downtime)::DOUBLE AS mean_downtime,
       ANY_VALUE(median_delay) AS median_delay
FROM delay_groups GROUP BY delay_group"""

DELAY_DOWNTIME_MANN_WHITNEY_SQL = f"""WITH {STUDY_CTES},
ranked AS (SELECT delay_group, RANK() OVER (ORDER BY avg_downtime)
                  + (COUNT(*) OVER (PARTITION BY avg_downtime) - 1) / 2.0 AS rk
           FROM delay_groups),
ties AS (SELECT SUM(c * c * c - c)::DOUBLE AS tt FROM
           (SELECT COUNT(*) AS c FROM delay_groups GROUP BY avg_downtime)),
s AS (SELECT COUNT(*) FILTER (WHERE delay_group = 'High Delay')::DOUBLE AS n1,
             COUNT(*) FILTER (WHERE delay_group = 'Low Delay')::DOUBLE AS n2,
             SUM(rk) FILTER (WHERE delay_group = 'High Delay') AS r1 FROM ranked),
u AS (SELECT n1, n2, CASE WHEN n1 > 0 AND n2 > 0 THEN r1 - n1 * (n1 + 1) / 2 END AS u,
             n1 * n2 / 12.0 * ((n1 + n2 + 1) - tt / ((n1 + n2) * (n1 + n2 - 1))) AS var
      FROM s CROSS JOIN ties),
z AS (SELECT *, CASE WHEN u IS NOT NULL AND var > 0
                     THEN (u - n1 * n2 / 2.0 - 0.5) / sqrt(var) END AS z FROM u)
SELECT n1::BIGINT AS n_high, n2::BIGINT AS n_low, u, p, p < 0.05 AS significant
FROM (SELECT *, {_upper_normal('z')} AS p FROM z)"""

DELAY_DOWNTIME_TREND_LINE_SQL = f"""WITH {STUDY_CTES}
SELECT COUNT(*)::BIGINT AS n,
       CASE WHEN var_samp(avg_delay) > 0 THEN covar_samp(avg_delay, avg_downtime)
            / var_samp(avg_delay) END AS slope,
       AVG(avg_downtime) - (CASE WHEN var_samp(avg_delay) > 0 THEN
            covar_samp(avg_delay, avg_downtime) / var_samp(avg_delay) END) * AVG(avg_delay)
       AS intercept
FROM product_delay_downtime"""

PRODUCT_STOCKOUT_RISK_SQL = f"WITH {STUDY_CTES}\nSELECT * FROM product_stockout_risk"

LEAD_TIME_BY_RISK_DESCRIBE_SQL = f"""WITH {STUDY_CTES}
{_describe('product_stockout_risk', 'avg_lead_time', 'risk_label')} GROUP BY risk_label"""

LEAD_TIME_STOCKOUT_POINT_BISERIAL_SQL = f"""WITH {STUDY_CTES},
t AS (SELECT COUNT(*)::BIGINT AS n, COUNT(*) FILTER (WHERE stockout_risk = 1)::BIGINT AS at_risk,
             {_CORR.format(x='stockout_risk', y='avg_lead_time')} AS r
      FROM product_stockout_risk)
SELECT n, at_risk, r, p, p < 0.05 AS significant,
       CASE WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' ELSE 'none' END AS direction
FROM (SELECT *, {_corr_p('r', 'n')} AS p FROM t)"""


def _fences(src: str, col: str) -> str:
    return f"""(SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
   FROM (SELECT quantile_cont({col}::DOUBLE, 0.25) AS q1, quantile_cont({col}::DOUBLE, 0.75) AS q3
         FROM {src}))"""


def _summary(name: str, src: str, col: str) -> str:
    return f"""SELECT '{name}' AS measure, f.q1, f.q3, f.lower_fence, f.upper_fence,
  COUNT(*) FILTER (WHERE {col} < f.lower_fence OR {col} > f.upper_fence)::BIGINT AS outliers,
  COUNT(*)::BIGINT AS rows,
  100.0 * COUNT(*) FILTER (WHERE {col} < f.lower_fence OR {col} > f.upper_fence) / COUNT(*)
  AS outlier_pct
FROM {src} CROSS JOIN {_fences(src, col)} f GROUP BY ALL"""


IQR_OUTLIER_SUMMARY_SQL = f"""WITH {STUDY_CTES}
{_summary('shipment_cost', 'shipment_enriched', 'shipment_cost')}
UNION ALL
{_summary('downtime_hours', 'fact_production', 'downtime_hours')}"""

DOWNTIME_OUTLIERS_SQL = f"""WITH {STUDY_CTES}
SELECT p.* FROM fact_production p CROSS JOIN {_fences('fact_production', 'downtime_hours')} f
WHERE p.downtime_hours < f.lower_fence OR p.downtime_hours > f.upper_fence"""

SHIPMENT_COST_OUTLIERS_SQL = f"""WITH {STUDY_CTES}
SELECT s.* FROM shipment_enriched s CROSS JOIN {_fences('shipment_enriched', 'shipment_cost')} f
WHERE s.shipment_cost < f.lower_fence OR s.shipment_cost > f.upper_fence"""

DOWNTIME_ROOT_CAUSES_SQL = f"""WITH {STUDY_CTES}
SELECT COALESCE(p.downtime_reason, 'Unknown') AS downtime_reason, COUNT(*)::BIGINT AS outliers
FROM fact_production p CROSS JOIN {_fences('fact_production', 'downtime_hours')} f
WHERE p.downtime_hours < f.lower_fence OR p.downtime_hours > f.upper_fence
GROUP BY 1 ORDER BY outliers DESC, downtime_reason"""


def _box(measure: str, src: str, col: str, grp: str) -> str:
    return f"""SELECT '{measure}' AS measure, g.grp, g.n, g.q1, g.median, g.q3,
  MIN(v) FILTER (WHERE v >= g.q1 - 1.5 * (g.q3 - g.q1)) AS lower_whisker,
  MAX(v) FILTER (WHERE v <= g.q3 + 1.5 * (g.q3 - g.q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE v < g.q1 - 1.5 * (g.q3 - g.q1) OR v > g.q3 + 1.5 * (g.q3 - g.q1))::BIGINT
  AS outliers
FROM (SELECT {grp} AS grp, {col}::DOUBLE AS v FROM {src} WHERE {col} IS NOT NULL) x
JOIN (SELECT {grp} AS grp, COUNT(*)::BIGINT AS n, quantile_cont({col}::DOUBLE, 0.25) AS q1,
             quantile_cont({col}::DOUBLE, 0.5) AS median, quantile_cont({col}::DOUBLE, 0.75) AS q3
      FROM {src} WHERE {col} IS NOT NULL GROUP BY 1) g USING (grp)
GROUP BY ALL"""


BOX_PLOT_SUMMARIES_SQL = f"""WITH {STUDY_CTES}
{_box('avg_downtime', 'delay_groups', 'avg_downtime', 'delay_group')}
UNION ALL
{_box('avg_lead_time', 'product_stockout_risk', 'avg_lead_time', 'risk_label')}
UNION ALL
{_box('shipment_cost', 'shipment_enriched', 'shipment_cost', "'all'")}
UNION ALL
{_box('downtime_hours', 'fact_production', 'downtime_hours', "'all'")}"""
