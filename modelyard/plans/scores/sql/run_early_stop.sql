WITH kept AS (
    SELECT * FROM training_log
    WHERE val_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no
        ORDER BY logged_at DESC, val_loss, val_error NULLS LAST) = 1
),
judged AS (
    SELECT *, row_number() OVER run AS place,
        coalesce(val_loss < min(val_loss) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM kept
    WINDOW run AS (PARTITION BY run_id ORDER BY epoch_no)
),
waits AS (
    SELECT *, place - max(place) FILTER (improves) OVER (PARTITION BY run_id ORDER BY epoch_no) AS waited FROM judged
),
stops AS (
    SELECT *, min(epoch_no) FILTER (waited = patience) OVER (PARTITION BY run_id, patience) AS stop_epoch
    FROM (SELECT *, unnest([2, 5]) AS patience FROM waits)
)
SELECT run_id, patience, stop_epoch, max(epoch_no) AS best_epoch, min(val_loss) AS best_loss
FROM stops
WHERE improves AND (stop_epoch IS NULL OR epoch_no <= stop_epoch)
GROUP BY ALL
