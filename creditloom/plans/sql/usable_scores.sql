SELECT model_name, target, score
FROM holdout_scores
WHERE model_name IS NOT NULL AND target IN (0, 1) AND NOT isnan(score)
