SELECT month FROM monthly_sales GROUP BY month ORDER BY month NULLS LAST
