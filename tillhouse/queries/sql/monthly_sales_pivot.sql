SELECT store_id,
    sum(total_sales) FILTER (month = 'Jan') AS jan,
    sum(total_sales) FILTER (month = 'Feb') AS feb,
    sum(total_sales) FILTER (month = 'Mar') AS mar
FROM monthly_sales
GROUP BY store_id
ORDER BY store_id NULLS LAST
