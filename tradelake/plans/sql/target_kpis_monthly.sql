, earning AS (
  SELECT 'feeds' AS source, cliente_id, data_hora, gross_value, fee_revenue FROM revenue
  UNION ALL
  SELECT 'history', cliente_id, timezone('UTC', data_hora), quantidade * preco, (quantidade * preco) * 0.0025
  FROM trade_history WHERE quantidade > 0 AND preco > 0
),
months AS (
  SELECT source, unnest(generate_series(date_trunc('month', min(data_hora)), date_trunc('month', max(data_hora)),
                                        INTERVAL 1 MONTH)) AS m
  FROM earning GROUP BY source
),
active AS (SELECT DISTINCT source, cliente_id, date_trunc('month', data_hora) AS m FROM earning),
per_month AS (
  SELECT months.source, months.m,
         (SELECT count(*) FROM active a WHERE a.source = months.source AND a.m = months.m) AS active_customers,
         (SELECT count(*) FROM active a WHERE a.source = months.source AND a.m = months.m - INTERVAL 1 MONTH) AS before,
         (SELECT count(*) FROM active a JOIN active b
            ON a.source = b.source AND a.cliente_id = b.cliente_id AND b.m = a.m + INTERVAL 1 MONTH
          WHERE b.source = months.source AND b.m = months.m) AS stayed
  FROM months
),
sums AS (
  SELECT months.source, months.m,
         sum(e.fee_revenue) FILTER (WHERE e.data_hora >= months.m) AS fees,
         avg(e.gross_value) FILTER (WHERE e.data_hora >= months.m) AS avg_ticket,
         sum(e.fee_revenue) / count(DISTINCT e.cliente_id) AS avg_ltv,
         count(*) FILTER (WHERE e.data_hora >= months.m + INTERVAL 1 MONTH - INTERVAL 30 DAYS)
           / nullif(count(DISTINCT e.cliente_id) FILTER (
               WHERE e.data_hora >= months.m + INTERVAL 1 MONTH - INTERVAL 30 DAYS), 0) AS avg_trades_30d
  FROM months JOIN earning e ON e.source = months.source AND e.data_hora < months.m + INTERVAL 1 MONTH
  GROUP BY months.source, months.m
)
SELECT source, CAST(m AS DATE) AS month, active_customers,
       100.0 * (before - stayed) / nullif(before, 0) AS churn_pct, avg_ltv,
       coalesce(fees, 0) AS fee_total,
       100.0 * (coalesce(fees, 0) - lag(coalesce(fees, 0)) OVER w) / nullif(lag(coalesce(fees, 0)) OVER w, 0)
         AS fee_growth_pct,
       avg_trades_30d, avg_ticket
FROM per_month JOIN sums USING (source, m)
WINDOW w AS (PARTITION BY source ORDER BY m)
