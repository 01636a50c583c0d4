SELECT model_id, epoch_no, target_name, count(*) AS n, count(*) FILTER (truth < 0 OR score < 0) AS n_negative,
    avg(abs(truth - score)) AS mae,
    avg(CASE WHEN truth >= 0 AND score >= 0 THEN pow(ln(1 + truth) - ln(1 + score), 2) END) AS msle
FROM validation_scores
WHERE NOT is_binary AND truth IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
