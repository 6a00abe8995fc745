WITH identical AS (
    SELECT * EXCLUDE (ingestion_ts_ms, folder_date),
        count(*) AS copies, count(*) FILTER (folder_date <> epoch_ms(timestamp_ms)::DATE) AS misfiled
    FROM stored_offline_events
    GROUP BY ALL
)
SELECT epoch_ms(timestamp_ms)::DATE AS date,
    sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, sum(misfiled)::BIGINT AS misfiled_rows,
    sum(shortfall * copies)::BIGINT AS shortfall_before, sum(shortfall)::BIGINT AS shortfall_after
FROM identical
GROUP BY 1
