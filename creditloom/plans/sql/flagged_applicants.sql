-- uses: best_threshold
SELECT uid, model_name, target, score, threshold
FROM holdout_scores JOIN best_threshold USING (model_name)
WHERE score >= threshold AND NOT isnan(score)
