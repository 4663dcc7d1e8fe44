WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, lsn) AS copy FROM line_changes
    ) AS numbered WHERE copy = 1
)
SELECT CAST(commit_ts AS DATE) AS commit_day, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(commit_ts) > 3600000000) AS late_changes,
       CAST(floor(max(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM firsts GROUP BY 1
