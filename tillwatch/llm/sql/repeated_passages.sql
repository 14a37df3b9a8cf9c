WITH docs AS MATERIALIZED ${document_words}, words AS (
    SELECT row_no, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50
                   THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), covered AS (
    SELECT row_no, place, word, coalesce(bool_or(is_repeat) OVER behind, false) AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM docs LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
