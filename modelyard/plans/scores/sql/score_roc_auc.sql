WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, epoch_no, target_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, epoch_no, target_name, score) - 1) / 2 AS mid_rank
    FROM validation_scores
    WHERE is_binary AND score IS NOT NULL AND truth IN (0, 1)
),
areas AS (
    SELECT model_id, epoch_no, target_name,
        count(*) FILTER (truth = 1) AS n_positive, count(*) FILTER (truth = 0) AS n_negative,
        (sum(mid_rank) FILTER (truth = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked
    GROUP BY model_id, epoch_no, target_name
)
SELECT *, avg(auc) OVER (PARTITION BY model_id, epoch_no) AS mean_auc FROM areas
