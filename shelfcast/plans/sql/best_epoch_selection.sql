WITH epochs AS (
    SELECT *, row_number() OVER w AS place, min(val) OVER w AS best_val_loss,
           val < coalesce(min(val) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM (SELECT DISTINCT run_id, epoch, start_lr, CASE WHEN isfinite(val_loss) THEN val_loss END AS val
          FROM epoch_logs)
    WINDOW w AS (PARTITION BY run_id ORDER BY epoch)
), counted AS (
    SELECT *, (place - max(if(improves, place, 0)) OVER (PARTITION BY run_id ORDER BY epoch))::INT AS stale FROM epochs
), kept AS (
    SELECT * FROM counted QUALIFY max(stale) OVER (PARTITION BY run_id ORDER BY epoch) < 5
                               OR epoch = min(epoch) FILTER (stale = 5) OVER (PARTITION BY run_id)
)
SELECT run_id, epoch, stale, best_val_loss,
       greatest(1e-5, start_lr * pow(0.2, count_if(stale IN (2, 4)) OVER (PARTITION BY run_id ORDER BY epoch)))
           AS next_lr,
       coalesce(epoch = max(epoch) FILTER (improves) OVER (PARTITION BY run_id), false) AS is_best, stale = 5 AS stopped
FROM kept
