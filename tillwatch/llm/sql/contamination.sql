WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, ${alphanumeric_words} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, ${alphanumeric_words} AS words FROM benchmark
), phrases AS (
    SELECT item_id, words[place:place + 12] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS place FROM items)
    WHERE len(words) > 0
), windows AS (
    SELECT row_no, place, list(word) OVER ahead AS next_words
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), beginnings AS (
    SELECT row_no, place, next_words[1:width] AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(phrase)) FROM phrases)) AS width FROM windows)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM beginnings JOIN phrases USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id
