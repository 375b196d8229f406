-- series_traffic: reference result in DuckDB SQL over the stored tables.
SELECT (epoch_us(b) // 1000000 // 20) * 20 * 1000 AS t, sum(document_size)::DOUBLE / 20 AS traffic
FROM (SELECT *, make_timestamptz(epoch_us(timestamp) // 5000000 * 5000000) AS b FROM requests) AS r
WHERE b >= TIMESTAMPTZ '2026-04-30 21:00:00+00' AND b <= TIMESTAMPTZ '2026-05-01 03:00:00+00'
GROUP BY 1
ORDER BY t
