SELECT CAST(make_timestamp(epoch_us(exported_at)) AS DATE) AS export_day, state, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(exported_at) > 86400000000) AS late_rows,
       max(received_at) AS last_received_at
FROM {{delivered_stations}}
GROUP BY ALL
