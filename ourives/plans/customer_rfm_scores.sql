-- uses: sales
-- Recency, frequency and monetary scores per identified customer, as of today (DuckDB).
WITH s AS (
    SELECT tenant, Cod_Cliente, max(Data) AS last_date,
           CAST(count(DISTINCT (Operacao, No_Oper)) AS BIGINT) AS frequency,
           CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS monetary
    FROM sales WHERE Cod_Cliente IS NOT NULL AND Cod_Cliente <> '000000000' GROUP BY 1, 2
), b AS (
    SELECT tenant, Cod_Cliente, CAST(current_date - last_date AS INTEGER) AS recency_days, frequency, monetary FROM s
), c AS (
    SELECT *, count(*) OVER (PARTITION BY tenant) AS n,
      count(*) OVER (PARTITION BY tenant ORDER BY recency_days) AS cr,
      count(*) OVER (PARTITION BY tenant ORDER BY frequency) AS cf,
      count(*) OVER (PARTITION BY tenant ORDER BY monetary) AS cm
    FROM b
), f AS (
    SELECT *,
      6 - CAST((5 * cr + n - 1) // n AS INTEGER) AS r_score,
      CAST((5 * cf + n - 1) // n AS INTEGER) AS f_score,
      CAST((5 * cm + n - 1) // n AS INTEGER) AS m_score
    FROM c
)
SELECT tenant, Cod_Cliente, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm
FROM f
