-- Accuracy and weighted F1 of predicting each source's most frequent severity.
WITH per_source AS (SELECT source, severity, count(*) AS n FROM model_features GROUP BY ALL),
modes AS (SELECT source, arg_min(severity, (-n, severity)) AS prediction FROM per_source GROUP BY ALL),
r AS (SELECT f.severity AS t, m.prediction AS p FROM model_features f LEFT JOIN modes m ON f.source = m.source),
k AS (SELECT t AS k FROM r UNION SELECT p FROM r),
pc AS (SELECT k.k, count_if(r.t = k.k) AS actual, count_if(r.p = k.k) AS predicted, count_if(r.t = k.k AND r.p = k.k) AS tp FROM k, r GROUP BY k.k),
f AS (SELECT actual, tp, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec, CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS rec FROM pc)
SELECT CAST(sum(actual) AS BIGINT) AS n, sum(tp) / sum(actual) AS accuracy,
  sum(actual * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(actual) AS weighted_f1 FROM f
