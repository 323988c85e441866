WITH ${vendor}
SELECT file_name, bytes AS body_bytes, modified_at, bytes > 400 AS large_enough, in_latest_batch
FROM feed_files
