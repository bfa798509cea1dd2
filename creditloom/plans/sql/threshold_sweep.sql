-- uses: usable_scores
SELECT model_name, step::INT AS step, step * 0.001::DOUBLE AS threshold,
    count(*) FILTER (target = 0 AND NOT flagged) AS tn,
    count(*) FILTER (target = 0 AND flagged) AS fp,
    count(*) FILTER (target = 1 AND NOT flagged) AS fn,
    count(*) FILTER (target = 1 AND flagged) AS tp,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM (
    SELECT *, score >= step * 0.001::DOUBLE AS flagged
    FROM (SELECT *, unnest(range(1000)) AS step FROM usable_scores)
)
GROUP BY model_name, step
