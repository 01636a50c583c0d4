WITH kept AS (
    SELECT * FROM training_log
    WHERE val_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no
        ORDER BY logged_at DESC, val_loss, val_error NULLS LAST) = 1
)
SELECT run_id, count(*) OVER (PARTITION BY run_id) AS n_epochs, epoch_no AS best_epoch, val_loss AS best_loss,
    100 - 100 * val_error AS accuracy_percent
FROM kept
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch_no) = 1
