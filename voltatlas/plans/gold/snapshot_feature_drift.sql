WITH figures AS (
    SELECT state, data_year < 2026 AS is_history,
           unnest(['total_sales', 'ev_sales', 'total_sales_yoy_growth_pct', 'ev_sales_yoy_growth_pct',
                   'ev_share_pct', 'district_encoded']) AS feature,
           unnest([total_sales, ev_sales, total_sales_yoy_growth_pct, ev_sales_yoy_growth_pct, ev_share_pct,
                   CAST(round(CAST(CAST(district_encoded AS VARCHAR) AS DECIMAL(38, 22)), 6) AS DOUBLE)]) AS value
    FROM {{market_features}}
    WHERE data_year <= 2026
), edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM figures WHERE is_history AND value IS NOT NULL GROUP BY 1)
), binned AS (
    SELECT feature, unnest([state, NULL]) AS state, is_history,
           if(value IS NULL, 10, coalesce(len(list_filter(edges, lambda edge: edge < value)), 0)) AS bin
    FROM figures LEFT JOIN edges USING (feature)
), shares AS (
    SELECT feature, state,
           count(*) FILTER (is_history) AS history_rows, count(*) FILTER (NOT is_history) AS snapshot_rows,
           (count(*) FILTER (is_history AND bin = number) + 0.5) / (history_rows + 5.5) AS p,
           (count(*) FILTER (NOT is_history AND bin = number) + 0.5) / (snapshot_rows + 5.5) AS q
    FROM binned, range(11) AS bins(number)
    GROUP BY feature, state, number
)
SELECT feature, state, history_rows, snapshot_rows, sum((q - p) * ln(q / p)) AS psi
FROM shares
WHERE history_rows > 0 AND snapshot_rows > 0
GROUP BY ALL
