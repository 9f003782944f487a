-- uses: customers
-- Party registrations per tenant and month (DuckDB).
SELECT tenant, strftime(Data_Inclusao, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS parties,
       CAST(count(CASE WHEN upper(VIP) = 'S' THEN 1 END) AS BIGINT) AS vip,
       CAST(count(CASE WHEN Status = 'Ativo' THEN 1 END) AS BIGINT) AS active
FROM customers GROUP BY 1, 2
