-- uses: roc_auc, best_threshold, threshold_sweep
SELECT model_name, (row_number() OVER (ORDER BY auc DESC, model_name))::INT AS place, auc,
    threshold, hard_label_auc, tn, fp, fn, tp, f1, (tn + tp) / (tn + fp + fn + tp) AS accuracy
FROM threshold_sweep
SEMI JOIN best_threshold USING (model_name, step)
JOIN roc_auc USING (model_name)
