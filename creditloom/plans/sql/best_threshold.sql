-- uses: threshold_sweep
SELECT model_name, tp + fn AS n_positive, tn + fp AS n_negative,
    CASE WHEN hard_label_auc IS NOT NULL THEN step END AS step,
    CASE WHEN hard_label_auc IS NOT NULL THEN threshold END AS threshold,
    hard_label_auc
FROM threshold_sweep AS candidates
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, candidates.step
) = 1
