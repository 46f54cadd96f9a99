-- Each record of those tables now and at the previous run, with that run's watermark.
WITH records AS (
    SELECT source_table, id, max(polled_at) AS polled_at,
           arg_max(content, polled_at) AS content,
           arg_max(content, polled_at) FILTER (polled_at <= TIMESTAMP '2026-03-01') AS old_content,
           arg_max(is_open, polled_at) FILTER (polled_at <= TIMESTAMP '2026-03-01') AS was_open
    FROM id_table_states
    GROUP BY ALL
), marked AS (
    SELECT *, max(id) FILTER (old_content IS NOT NULL) OVER (PARTITION BY source_table) AS watermark
    FROM records
)
SELECT *, coalesce(id > watermark, true) AS is_new FROM marked
