-- uses: calendar_days
SELECT DISTINCT s.* EXCLUDE (remark), c.day
FROM till_scans s JOIN calendar_days c ON s.sold_at::DATE = c.date
WHERE units IS NOT NULL
