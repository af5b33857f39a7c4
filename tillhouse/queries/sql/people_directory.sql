SELECT DISTINCT name, 'Employee' AS type FROM employees
UNION ALL
SELECT DISTINCT name, 'Customer' FROM customers
