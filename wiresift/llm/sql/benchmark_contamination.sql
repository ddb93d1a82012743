-- The words of each document that lie in 13 consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark),
lowered AS (
    SELECT * REPLACE (translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text) FROM texts),
split AS (SELECT doc_id, item_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered),
words AS (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT *, list(word) OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
windows AS (SELECT item_id, passage FROM passages WHERE item_id IS NOT NULL AND (len(passage) = 13 OR place = 1)),
beginnings AS (
    SELECT doc_id, place, passage[:width] AS passage
    FROM passages JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON width <= len(passage)
    WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS place
    FROM beginnings JOIN windows USING (passage)),
sizes AS (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM split WHERE doc_id IS NOT NULL)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
