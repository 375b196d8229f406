-- series_zero_fill: reference result in DuckDB SQL over the stored tables.
SELECT g.t, coalesce(s.rps, 0.0) AS rps
FROM (SELECT unnest(generate_series(
    epoch_us(TIMESTAMPTZ '2026-04-30 21:00:00+00') // 1000000 // 60 * 60000, epoch_us(TIMESTAMPTZ '2026-05-01 03:00:00+00') // 1000000 // 60 * 60000, 60000)) AS t) AS g
LEFT JOIN (SELECT (epoch_us(b) // 1000000 // 60) * 60 * 1000 AS t, count(*) / 60.0 AS rps
FROM (SELECT *, make_timestamptz(epoch_us(timestamp) // 5000000 * 5000000) AS b FROM requests) AS r
WHERE b >= TIMESTAMPTZ '2026-04-30 21:00:00+00' AND b <= TIMESTAMPTZ '2026-05-01 03:00:00+00' AND schema = 'https'
GROUP BY 1) AS s ON s.t = g.t
ORDER BY g.t
