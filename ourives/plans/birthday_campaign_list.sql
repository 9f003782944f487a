-- uses: customers
-- Active customers with an e-mail born in the current month (DuckDB).
SELECT tenant, Cod_Cliente, Nome, Email, Dia_Nascimento, Cod_Vend, Consultora
FROM customers
WHERE Mes_Nascimento = month(current_date) AND Status = 'Ativo' AND Email IS NOT NULL AND Email <> ''
