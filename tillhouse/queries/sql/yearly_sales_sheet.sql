SELECT store_id, coalesce(COLUMNS(* EXCLUDE (store_id))::VARCHAR, '0.00')
FROM monthly_sales PIVOT (
    sum(total_sales) FOR month IN (
        'Jan' AS jan, 'Feb' AS feb, 'Mar' AS mar, 'Apr' AS apr, 'May' AS may, 'Jun' AS jun,
        'Jul' AS jul, 'Aug' AS aug, 'Sep' AS sep, 'Oct' AS oct, 'Nov' AS nov, 'Dec' AS "dec"
    )
)
ORDER BY store_id NULLS LAST
