-- uses: threshold_sweep
SELECT model_name, tn, fp, fn, tp, (tn + tp) / (tn + fp + fn + tp) AS accuracy, f1, hard_label_auc
FROM threshold_sweep
WHERE threshold = 0.5
