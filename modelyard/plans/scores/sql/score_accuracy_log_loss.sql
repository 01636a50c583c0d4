SELECT model_id, epoch_no, count(*) AS n, avg(((score > 0.5) = (truth = 1))::INT) AS accuracy,
    avg(-ln(least(greatest(CASE WHEN truth = 1 THEN score ELSE 1 - score END, 1e-7), 1 - 1e-7))) AS log_loss
FROM validation_scores
WHERE is_binary AND score IS NOT NULL AND truth IN (0, 1)
GROUP BY ALL
