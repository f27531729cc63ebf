SELECT file_name, count(*) AS rows_loaded, count(*) - count(ts) AS null_ts_rows,
       count(DISTINCT receipt_id) AS receipts, coalesce(sum(qty), 0)::BIGINT AS units
FROM {_till_records}
GROUP BY ALL
