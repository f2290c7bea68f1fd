-- Debit, credit and net totals per month and account over distinct lines.
WITH lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM ledger_entries)
    WHERE rn = 1)
SELECT (year(transaction_date) * 100 + month(transaction_date))::BIGINT AS transaction_month, account_code,
       count(*) AS lines,
       coalesce(sum(CASE WHEN upper(trim(d_c)) = 'D' THEN amount END), 0)::DECIMAL(38,0) AS debit_total,
       coalesce(sum(CASE WHEN upper(trim(d_c)) = 'C' THEN amount END), 0)::DECIMAL(38,0) AS credit_total,
       coalesce(sum(amount), 0)::DECIMAL(38,0) AS net_total
FROM lines GROUP BY ALL
