-- Cleaned party master with parent and seller names, ages as of today (DuckDB).
SELECT p.tenant,
    rtrim(p.contaprinc) AS Cod_Conta_Principal,
    rtrim(coalesce(pp.rclis, p.rclis)) AS Conta_Principal,
    rtrim(p.grupos) AS Grupo, rtrim(p.iclis) AS Cod_Cliente, rtrim(p.rclis) AS Nome,
    rtrim(p.sexos) AS Sexo, rtrim(p.estcivils) AS Estado_Civil, rtrim(p.cpfs) AS CPF,
    CAST(p.nascs AS DATE) AS Data_Nascimento,
    CAST(year(current_date) - year(p.nascs) AS INTEGER) AS Idade,
    CAST(p.dtcasas AS DATE) AS Data_Casamento,
    CAST(year(current_date) - year(p.dtcasas) AS INTEGER) AS Idade_Casamento,
    rtrim(p.contavens) AS Cod_Vend, rtrim(s.rclis) AS Consultora,
    rtrim(p.ddds) AS DDD, rtrim(p.faxs) AS Cel, rtrim(p.tel1s) AS Tel1, rtrim(p.tel2s) AS Tel2,
    rtrim(p.tel3s) AS Tel3, lower(rtrim(p.emails)) AS Email, rtrim(p.conjuges) AS Conjuge,
    rtrim(p.cpfcs) AS CPF_Conjuge, rtrim(p.ceps) AS CEP, rtrim(p.endes) AS Endereco,
    rtrim(p.nums) AS Numero, rtrim(p.compls) AS Complemento, rtrim(p.bairs) AS Bairro,
    rtrim(p.cidas) AS Cidade, rtrim(p.estas) AS Estado, rtrim(p.paises) AS Pais,
    rtrim(p.fpubls) AS VIP, CAST(p.ultcomps AS DATE) AS Ultima_Compra,
    CAST(p.dataincs AS DATE) AS Data_Inclusao,
    CAST(year(current_date) - year(p.dataincs) AS INTEGER) AS Anos_Marca,
    CAST(p.dtalts AS DATE) AS Data_Alteracao, p.ctelems,
    CASE WHEN p.inativas = 0 THEN 'Ativo' ELSE 'Inativo' END AS Status,
    CAST(day(p.nascs) AS INTEGER) AS Dia_Nascimento,
    CAST(month(p.nascs) AS INTEGER) AS Mes_Nascimento
FROM parties p
LEFT JOIN parties s ON s.tenant = p.tenant AND upper(rtrim(s.iclis)) = upper(rtrim(p.contavens))
LEFT JOIN parties pp ON pp.tenant = p.tenant AND upper(rtrim(pp.iclis)) = upper(rtrim(p.contaprinc))
