SELECT merchant_id, m.merchant_name AS registered_name,
       first(h.merchant_name ORDER BY uses DESC, h.merchant_name) AS top_name,
       count(*) AS named_rows, count(DISTINCT h.merchant_name) AS spellings,
       CAST(sum(CAST(
           regexp_replace(trim(lower(h.merchant_name), ' '), ' +', ' ', 'g')
           <> regexp_replace(trim(lower(m.merchant_name), ' '), ' +', ' ', 'g')
       AS INT)) AS BIGINT) AS mismatch_rows
FROM (SELECT *, count(*) OVER (PARTITION BY merchant_id, merchant_name) AS uses FROM txn_history) h
LEFT JOIN merchants m USING (merchant_id)
WHERE merchant_id IS NOT NULL AND h.merchant_name IS NOT NULL
GROUP BY merchant_id, m.merchant_name
